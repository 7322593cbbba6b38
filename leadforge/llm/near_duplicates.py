"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its distinct shingles, runs of five words by default. Shorter runs are
shared by unrelated texts too and link more of them. Two documents are linked when their
sets overlap by at least 80 %; linked documents form components, of which the document with the
smallest id is kept.

Banding needs many tables to find every link. Tensoring builds them from two small collections
of band hashes, ``left`` and ``right``: table (i, j) is keyed by the pair (left i, right j). With
14 bands of 3 minhashes on each side, 84 minhashes serve 196 tables of 6 minhashes each, which
would take 1,176 on their own. A pair overlapping by exactly 80 % shares no table with a
probability below 0.0001, one overlapping by 85 % below 0.00001.

Steps:

1. one pass over the texts leaves a row of about 150 bytes per document;
2. documents with equal sets are one node, so exact copies never reach a table;
3. bands that occur in one node only cannot match and are dropped before pairs are formed;
4. within a table key every node may be linked with the key's most typical node (the one that
   shares most keys), so candidates grow with the nodes, not with the square of a group. Every node
   is compared with its best candidate first. Only candidates still in another component follow;
5. candidates are confirmed on their full shingle sets;
6. nodes of keys that still join several components are compared by an exact search on their
   rarest shingles, which loses no link between two components.

The exact search sorts every set by how rare its shingles are. Sets that overlap by 80 % share a
shingle among the first fifth of the larger one and the first ninth of the smaller one, and what
follows the first shared shingle bounds their overlap. Texts that merely share a long passage
differ in their rare shingles and never meet, so a large group of them costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadforge.llm.components import connected_components
from leadforge.llm.shared import BitFilter, broadcast_value, store, text_bytes, text_slices
from leadforge.llm.wordhash import WHITE_SPACE, WordHasher, mix
from leadforge.session import read_table

BANDS = 14
BAND_SIZE = 3
PIVOTS = 1
RARITY_BUCKETS = 1 << 20
SIZE_STEP = 1.05
SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SIGNATURE_SEED = 20240229
STEP = np.uint64(0x9E3779B97F4A7C15)

FEATURES = "doc_id long, n_shingles long, set_a long, set_b long, left array<long>, right array<long>"


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of every run of ``length`` words; a shorter text is one shingle."""
    length = min(length, len(words))
    if length > 1:
        n = len(words) - length + 1
        shingles = words[:n]
        for i in range(1, length):
            shingles = shingles * STEP + words[i : i + n]
        words = mix(shingles)
    return np.unique(words)


def shingle_sets(texts: pa.Array, hasher: WordHasher, length: int) -> Iterator[np.ndarray]:
    """The shingle set of each text."""
    data, offsets = text_bytes(texts)
    words = hasher.words(data, offsets)
    for begin, end in zip(words.bounds[:-1], words.bounds[1:]):
        yield shingle_set(words.hashes[begin:end], length)


class BandHasher:
    """Minhashes of a set, folded into the two collections of band hashes."""

    def __init__(self):
        n = 2 * BANDS * BAND_SIZE
        draw = np.random.default_rng(SIGNATURE_SEED)
        self.factors = (draw.integers(0, 1 << 63, n, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        self.shifts = draw.integers(0, 1 << 63, n, dtype=np.uint64)
        self.places = np.arange(2 * BANDS, dtype=np.uint64)

    def bands(self, shingles: np.ndarray) -> np.ndarray:
        lows = np.full(len(self.factors), ~np.uint64(0))
        for start in range(0, len(shingles), 2048):
            part = shingles[start : start + 2048]
            np.minimum(lows, (part * self.factors[:, None] + self.shifts[:, None]).min(axis=1), out=lows)
        folded = self.places
        for minhashes in lows.reshape(2 * BANDS, BAND_SIZE).T:
            folded = mix(folded * np.uint64(0x9E3779B97F4A7C15) + minhashes)
        return folded


def document_features(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: its set's size, a 128-bit digest of the set, and its band hashes."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, bander = WordHasher(WHITE_SPACE), BandHasher()
        none = np.empty(0, np.uint64)
        for batch in text_slices(batches):
            sizes, digests, bands = [], [], []
            for shingles in shingle_sets(batch.column("text"), hasher, shingle_words):
                sizes.append(len(shingles))
                digests.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D)).sum(dtype=np.uint64)))
                bands.append(bander.bands(shingles) if len(shingles) else none)
            digest = np.array(digests, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.array([b[:BANDS].view(np.int64) for b in bands], pa.list_(pa.int64())),
                    pa.array([b[BANDS:].view(np.int64) for b in bands], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_shingles", "set_a", "set_b", "left", "right"],
            )

    return documents.select("doc_id", "text").mapInArrow(features, FEATURES)


def table_keys(nodes: DataFrame) -> DataFrame:
    """(key, node) for every table key whose left and right band both occur in several nodes."""
    bands = nodes.select(F.explode(F.concat("left", "right")).alias("band"))
    repeated = BitFilter.of(bands.groupBy("band").count().where("count > 1"), "band")
    shared = broadcast_value(nodes.sparkSession, repeated.words)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = BitFilter(shared.value)
        for batch in batches:
            left = batch.column("left").flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)
            right = batch.column("right").flatten().to_numpy().view(np.uint64).reshape(-1, BANDS)
            keep_left, keep_right = repeated.admits(left), repeated.admits(right)
            found, owners = [], []
            for i in np.flatnonzero(keep_left.any(axis=1) & keep_right.any(axis=1)):
                pairs = left[i][keep_left[i]][:, None] * np.uint64(0x9E3779B97F4A7C15) + right[i][keep_right[i]]
                found.append(mix(pairs.ravel()))
                owners.append(np.full(pairs.size, i))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)),
                     batch.column("node").take(pa.array(np.concatenate(owners)))],
                    names=["key", "node"],
                )

    return nodes.select("node", "left", "right").mapInArrow(keys, "key long, node long")


def candidate_pairs(members: DataFrame, typical: DataFrame) -> DataFrame:
    """(a, b, keys): pairs of a node and a typical node, and the number of keys under which they meet."""
    return (
        members.join(typical, "key").where("node <> pivot")
        .groupBy(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")).agg(F.count("*").alias("keys"))
    )


def best_partners(pairs: DataFrame) -> DataFrame:
    """For every node the pair with the partner that it shares most keys with: no more pairs than nodes."""
    sides = F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("partner")),
                              F.struct(F.col("b").alias("node"), F.col("a").alias("partner"))))
    best = (
        pairs.select("keys", sides.alias("side")).groupBy("side.node")
        .agg(F.max(F.struct("keys", F.col("side.partner").alias("partner"))).alias("best"))
    )
    return best.select(F.least("node", "best.partner").alias("a"), F.greatest("node", "best.partner").alias("b")).distinct()


def typical_nodes(members: DataFrame) -> DataFrame:
    """(key, pivot): the few nodes of each key that share most keys with others."""
    typical = members.groupBy("node").agg(F.sum("size").alias("shared"))
    order = Window.partitionBy("key").orderBy(F.desc("shared"), "node")
    return (
        members.join(typical, "node")
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PIVOTS)
        .select("key", F.col("node").alias("pivot"))
    )


def needed_sets(pairs: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """(node, shingles) of every node in ``pairs``: its full shingle set as bytes."""
    spark = pairs.sparkSession
    needed = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    place = F.xxhash64("node")
    wanted = broadcast_value(spark, BitFilter.of(needed.select(place.alias("h")), "h").words)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, admitted = WordHasher(WHITE_SPACE), BitFilter(wanted.value)
        for batch in batches:
            batch = batch.filter(pa.array(admitted.admits(batch.column("h").to_numpy().view(np.uint64))))
            for part in text_slices(iter([batch])):
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"),
                     pa.array([s.tobytes() for s in shingle_sets(part.column("text"), hasher, shingle_words)], pa.binary())],
                    names=["node", "shingles"],
                )

    return (
        documents.where("doc_id is not null")
        .select(F.col("doc_id").cast("long").alias("node"), "text").withColumn("h", place)
        .mapInArrow(sets, "node long, shingles binary")
        .join(needed, "node", "left_semi")
    )


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets overlap by at least 80 %."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column("set_a"), batch.column("set_b")):
                one = np.frombuffer(one.as_buffer(), np.uint64)
                other = np.frombuffer(other.as_buffer(), np.uint64)
                both = np.concatenate([one, other])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                linked.append(100 * common >= SIMILAR_PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a"))
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b"))
    smaller, larger = F.least(*(F.length(c) for c in ("set_a", "set_b"))), F.greatest(*(F.length(c) for c in ("set_a", "set_b")))
    return (
        pairs.join(one, "a").join(other, "b").where(100 * smaller >= SIMILAR_PERCENT * larger)
        .select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long").distinct()
    )


def unsettled_nodes(members: DataFrame, typical: DataFrame, components: DataFrame) -> DataFrame:
    """(node, component, weight) of nodes whose component shares a key with one it has not all met.

    A key's typical nodes have met all others, and one node left over has nobody to meet.
    ``weight`` is the number of such nodes in the component.
    """
    rest = (
        members.where(F.col("size") > PIVOTS + 1).select("key", "node")
        .join(typical.select("key", F.col("pivot").alias("node")), ["key", "node"], "left_anti")
        .join(components, "node", "left")
        .select("key", "node", F.coalesce("component", "node").alias("component"))
    )
    groups = rest.select("key", "component").distinct()
    mixed = groups.groupBy("key").count().where("count > 1").select("key")
    apart = groups.join(mixed, "key", "left_semi").select("component").distinct()
    nodes = store(rest.select("node", "component").distinct().join(apart, "component", "left_semi"), "unsettled")
    return nodes.join(nodes.groupBy("component").agg(F.count("*").alias("weight")), "component")


def shingle_counts(sets: DataFrame) -> np.ndarray:
    """How many sets hold a shingle of each bucket; the table's size is fixed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            column = batch.column("shingles").cast(pa.large_binary())
            ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] // 8
            shingles = np.frombuffer(column.buffers()[2], np.uint64, int(ends[-1]))
            for start in range(int(ends[0]), len(shingles), RARITY_BUCKETS):
                part = shingles[start : start + RARITY_BUCKETS] % np.uint64(RARITY_BUCKETS)
                counts += np.bincount(part.astype(np.int64), minlength=RARITY_BUCKETS)
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), pa.array(counts[buckets])], names=["bucket", "n"])

    rows = sets.select("shingles").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(key, node, component, weight, n, left, finds): where sets that may be linked meet.

    A set waits (``finds`` is false) under the shingles of its first ninth, with its own size
    class, and looks for sets that are not larger under those of its first fifth, in the size
    classes that can still reach the overlap. ``left`` counts the shingles from there on.
    """
    rarity = broadcast_value(sets.sparkSession, shingle_counts(sets))

    def size_class(n):
        return np.floor(np.log(np.maximum(n, 1)) / np.log(SIZE_STEP)).astype(np.int64)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles in enumerate(batch.column("shingles")):
                shingles = np.frombuffer(shingles.as_buffer(), np.uint64)
                n = len(shingles)
                order = np.lexsort((shingles, rarity.value[shingles % np.uint64(RARITY_BUCKETS)]))
                first = shingles[order[: n // 5 + 1]]
                left = n - np.arange(len(first))
                reach = size_class(np.minimum(n, 2.25 * left - n + 1e-6))
                places = [(size_class(n), np.flatnonzero(9 * left >= 8 * n), False)]
                for size in range(size_class(0.8 * n - 1e-6), reach.max() + 1):
                    places.append((size, np.flatnonzero(reach >= size), True))
                keys = np.concatenate([mix(first[at] + np.array([size], np.uint64) * STEP) for size, at, _ in places])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)),
                     *(pa.repeat(batch.column(c)[i], len(keys)) for c in ("node", "component", "weight")),
                     pa.repeat(pa.scalar(n, pa.int64()), len(keys)),
                     pa.array(np.concatenate([left[at] for _, at, _ in places])),
                     pa.array(np.concatenate([np.full(len(at), finds) for _, at, finds in places]))],
                    names=["key", "node", "component", "weight", "n", "left", "finds"],
                )

    return sets.mapInArrow(entries, "key long, node long, component long, weight long, n long, left long, finds boolean")


def rare_pairs(sets: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of nodes in different components that may overlap by 80 %.

    Under each key only nodes outside its largest component look at the others, so the members of
    a large component are not compared with one another.
    """
    entries = store(rare_shingles(sets), "rare-shingles")
    rank = F.struct("weight", "component")
    keys = entries.groupBy("key").agg(F.max(rank).alias("main"), F.min(rank).alias("least")).where("main <> least")
    shared = store(entries.join(keys.select("key", F.col("main.component").alias("main")), "key"), "shared-shingles")
    one, other = shared.where("component <> main").alias("one"), shared.alias("other")
    reach = F.least("one.left", "other.left")
    may_link = (
        (F.col("one.key") == F.col("other.key")) & (F.col("one.component") != F.col("other.component"))
        & (F.col("one.finds") != F.col("other.finds")) & (9 * reach >= 4 * (F.col("one.n") + F.col("other.n")))
    )
    return one.join(other, may_link).select(
        F.least("one.node", "other.node").alias("a"), F.greatest("one.node", "other.node").alias("b")
    ).distinct()


def apart(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose nodes are not in one component yet."""
    for side in ("a", "b"):
        known = components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
        pairs = pairs.join(known, side, "left")
    same = F.coalesce("a_component", "a") == F.coalesce("b_component", "b")
    return pairs.where(~same).drop("a_component", "b_component")


def linked_components(nodes: DataFrame, documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(node, component) of every node with a link to another one.

    First every node is compared with its best partner only. That joins most copies; what is left to
    compare are pairs between different components.
    """
    keys = table_keys(nodes)
    sizes = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    members = store(keys.join(sizes, "key"), "table-keys")
    typical = store(typical_nodes(members), "typical-nodes")
    pairs = store(candidate_pairs(members, typical), "candidates")
    sets = store(needed_sets(pairs, documents, shingle_words), "shingle-sets")
    best = store(best_partners(pairs), "best-partners")
    links = store(confirmed_links(best, sets), "links")
    components = connected_components(links)
    others = store(apart(pairs.select("a", "b").join(best, ["a", "b"], "left_anti"), components), "candidates")
    links = store(links.union(confirmed_links(others, sets)), "links")
    components = store(connected_components(links), "linked-components")
    unsettled = unsettled_nodes(members, typical, components)
    if unsettled.isEmpty():
        return components
    more = confirmed_links(store(rare_pairs(sets.join(unsettled, "node")), "candidates"), sets)
    return connected_components(links.union(more))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and whether it is kept.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. A text without words
    has an empty set and is linked with nothing. Rows that share a doc_id are separate texts, but a
    link of one counts for the others. Rows without a doc_id are linked with nothing, have no
    component and are kept. An empty table gives an empty result.
    """
    features = store(document_features(documents, shingle_words), "shingle-features")
    digest = ["n_shingles", "set_a", "set_b"]
    nodes = store(
        features.where("doc_id is not null and n_shingles > 0").groupBy(*digest)
        .agg(F.min("doc_id").alias("node"), F.any_value("left").alias("left"), F.any_value("right").alias("right")),
        "shingle-nodes",
    )
    named = nodes.select(*digest, "node").join(linked_components(nodes, documents, shingle_words), "node", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "node", "doc_id"))
    return features.join(named, digest, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of every document, by two-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=2)

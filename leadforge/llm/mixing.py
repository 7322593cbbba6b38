"""Mixing sources to target weights by proportionate-fair scheduling.

Each source has a number of shares. Its documents are cut into blocks, and block k of a source is
given a release time and a deadline: the slots in which a steady stream at the source's weight
would begin and finish that block. In every slot the released block with the earliest deadline is
taken. At any point each source is then less than one block away from its exact weight.

No document is dropped or repeated: when a source runs out, the others share its slots in
proportion. Blocks are scheduled in cycles of as many slots as there are shares. At the end of a
cycle every stream is at a whole block, so cycles are scheduled apart from each other, in
parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadforge.llm.shared import let, store
from leadforge.session import read_table

BLOCK_ROWS = 64
ROW_CELLS = 4096
MOST_SHARES = 10


def balanced_shares(rows: Column, most_rows: Column) -> Column:
    """Shares that grow with the square root of a source's rows: 10 for the largest, 1 at least."""
    return F.greatest(F.round(MOST_SHARES * F.sqrt(rows / most_rows)), F.lit(1)).cast("long")


def block_slots(sources: DataFrame) -> DataFrame:
    """(source, block, slot) for every block of ``sources`` (source, shares, blocks).

    The sources travel as one array, so there should be thousands of them at most.
    """
    everything = sources.agg(F.collect_list(F.struct("source", "shares", "blocks")).alias("all"))
    cycles = F.array_max(F.transform("all", lambda s: F.ceil(s.blocks / s.shares)))
    zero = F.lit(0).cast("long")

    def streamed(present: Column, source: Column, blocks: Column) -> Column:
        """Slots used by all streams, times ``source.shares``, when ``source`` is done with ``blocks``."""
        return F.aggregate(present, zero, lambda n, s: n + F.least(s.shares * blocks, s.here * source.shares))

    def windows(present: Column) -> Column:
        """Every block of a cycle as (deadline, release, source, place), earliest deadline first."""
        return F.array_sort(F.flatten(F.transform(present, lambda s: F.transform(
            F.sequence(zero, s.here - 1),
            lambda place: F.struct(
                F.ceil(streamed(present, s, place + 1) / s.shares).alias("deadline"),
                F.floor(streamed(present, s, place) / s.shares).alias("release"),
                s.source.alias("source"), place.alias("place"),
            ),
        ))))

    def earliest_deadline_first(blocks: Column) -> Column:
        """The blocks in the order of their slots."""
        return F.aggregate(
            F.sequence(zero, F.size(blocks) - F.lit(1).cast("long")),
            F.struct(blocks.alias("left"), F.filter(blocks, lambda b: F.lit(False)).alias("done")),
            lambda state, slot: let(
                F.filter(state.left, lambda b: b.release <= slot)[0],
                lambda taken: F.struct(
                    F.filter(state.left, lambda b: b != taken).alias("left"),
                    F.concat(state.done, F.array(taken)).alias("done"),
                ),
            ),
            lambda state: state.done,
        )

    per_cycle = (
        everything.where(F.size("all") > 0)
        .select("all", F.explode(F.sequence(zero, cycles - 1)).alias("cycle")).repartition("cycle")
        .select(
            "cycle",
            F.aggregate("all", zero, lambda n, s: n + F.least(s.blocks, s.shares * F.col("cycle"))).alias("before"),
            F.filter(
                F.transform("all", lambda s: F.struct(
                    s.source.alias("source"), s.shares.alias("shares"),
                    F.least(s.shares, s.blocks - s.shares * F.col("cycle")).alias("here"),
                )),
                lambda s: s.here > 0,
            ).alias("present"),
        )
    )
    slots = per_cycle.select(
        "cycle", "before", F.posexplode(let(windows(F.col("present")), earliest_deadline_first)).alias("slot", "taken")
    )
    shares = sources.select("source", "shares")
    return slots.select("cycle", (F.col("before") + F.col("slot")).alias("slot"), "taken.source", "taken.place").join(
        shares, "source"
    ).select("source", (F.col("cycle") * F.col("shares") + F.col("place")).alias("block"), "slot")


def cell_slots(cells: DataFrame, slots: DataFrame, block_rows: int) -> DataFrame:
    """(source, cell, offset, slots): where a cell's rows begin in its source, and its blocks' slots.

    Joined by cell, the documents need no other shuffle than the one that ranks them.
    """
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.select("source", "cell", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    first, last = (F.floor(at / block_rows) for at in (F.col("offset"), F.col("offset") + F.col("count") - 1))
    return (
        offsets.select("source", "cell", "offset", F.explode(F.sequence(first, last)).alias("block"))
        .join(slots, ["source", "block"]).groupBy("source", "cell", "offset")
        .agg(F.sort_array(F.collect_list(F.struct("block", "slot"))).alias("slots"))
    )


def mix_sources(documents: DataFrame, shares: dict[str, int] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``documents`` with ``mix_slot`` and ``mix_rank``; ordered by both they are the mixture.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; all its columns are kept, except that
    columns already named mix_slot or mix_rank are replaced. ``shares`` gives whole numbers per
    source (1 for sources not named); without it they follow the square root of the sources'
    sizes. Within a source the order is by a hash of id and text. Rows without a source form a
    source of their own. Every row gets a place, repeated ones too; an empty table stays empty.
    """
    kept = [c for c in documents.columns if c.lower() not in ("mix_slot", "mix_rank")]
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = documents.select(
        source.alias("source"), F.xxhash64("doc_id", "text").alias("order"), F.struct(*kept).alias("document")
    ).withColumn("cell", F.pmod("order", F.lit(ROW_CELLS)))
    cells = store(rows.groupBy("source", "cell").count(), "source-cells")
    sizes = cells.groupBy("source").agg(F.sum("count").alias("rows"))
    if shares is None:
        given = balanced_shares(F.col("rows"), F.max("rows").over(Window.partitionBy()))
    else:
        given = F.coalesce(*[F.when(F.col("source") == f"={s}", F.lit(n)) for s, n in shares.items()], F.lit(1))
    slots = block_slots(sizes.select(
        "source", given.cast("long").alias("shares"), F.ceil(F.col("rows") / block_rows).alias("blocks")
    ))
    placed = cell_slots(cells, slots, block_rows)
    rank = F.row_number().over(Window.partitionBy("source", "cell").orderBy("order")) - 1
    ranked = rows.withColumn("rank", rank).join(placed, ["source", "cell"]).withColumn("rank", F.col("offset") + F.col("rank"))
    slot = F.get("slots", (F.floor(F.col("rank") / block_rows) - F.floor(F.col("offset") / block_rows)).cast("int"))
    return ranked.select("document.*", slot["slot"].alias("mix_slot"), F.col("rank").alias("mix_rank"))


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its place in a mixture of the sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))

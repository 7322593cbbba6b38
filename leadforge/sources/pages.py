"""Landed responses of the contact search API.

A landed page row holds ``page_id``, ``landed_at``, ``request_after`` (the cursor sent) and the
raw JSON ``body``: ``{"results": [record, ...], "paging": {"next": {"after": ...}}}``. A record
is ``{id, createdAt, updatedAt, properties, archived}``.

The body is parsed once, with ``results`` read as an array of raw JSON texts. Each record is
then parsed against a fixed schema; its text stays available for key-presence checks, exact
JSON typing of property values and for quarantining records that cannot be loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadforge.functions import has_text, parse_change_time, parse_iso_instant

# The property that carries a record's change time.
CHANGE_TIME_PROPERTY = "hs_lastmodifieddate"

BODY_SCHEMA = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.StringType())),
        T.StructField(
            "paging",
            T.StructType(
                [T.StructField("next", T.StructType([T.StructField("after", T.StringType())]))]
            ),
        ),
    ]
)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("updatedAt", T.StringType()),
        T.StructField("archived", T.BooleanType()),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("request_after", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Page rows with the parsed body: ``results`` (array of record texts, NULL when absent),
    ``records`` (0 when absent) and ``next_after`` (the cursor the page hands out)."""
    body = F.from_json(F.col("body"), BODY_SCHEMA)
    parsed = pages.withColumn("__body", body)
    results = F.col("__body.results")
    return parsed.select(
        *[c for c in pages.columns],
        results.alias("results"),
        F.when(results.isNull(), F.lit(0)).otherwise(F.size(results)).cast("long").alias("records"),
        F.col("__body.paging.next.after").alias("next_after"),
    )


def scan_record_pages(pages: DataFrame) -> DataFrame:
    """One row per element of each body's ``results`` array.

    Columns: ``page_id``, ``landed_at``, ``record_index`` (0-based), ``record_json`` (the
    record's JSON text), ``id_key_present`` and the parsed ``id``, ``createdAt``,
    ``updatedAt`` (raw text), ``archived`` and ``properties`` (value text per key; numbers and
    booleans as JSON text, JSON null as NULL). Missing or empty ``results`` give no rows, and a
    page landed twice yields its records again under its own ``page_id``.
    """
    parsed = parse_pages(pages).select("page_id", "landed_at", "results")
    exploded = parsed.select(
        "page_id", "landed_at", F.posexplode("results").alias("record_index", "record_json")
    )
    rec = F.from_json(F.col("record_json"), RECORD_SCHEMA)
    return exploded.select(
        "page_id",
        "landed_at",
        F.col("record_index").cast("int").alias("record_index"),
        "record_json",
        F.array_contains(F.json_object_keys("record_json"), "id").alias("id_key_present"),
        rec["id"].alias("id"),
        rec["createdAt"].alias("createdAt"),
        rec["updatedAt"].alias("updatedAt"),
        rec["archived"].alias("archived"),
        rec["properties"].alias("properties"),
    )


def property_text(name: str) -> Column:
    """Text of one property of a scanned record (NULL when absent or JSON null)."""
    return F.col("properties").getItem(name)


def record_change_time() -> Column:
    """Change time of a scanned record: its change-time property, epoch millis or ISO text."""
    return parse_change_time(property_text(CHANGE_TIME_PROPERTY))


def rejection_reason() -> Column:
    """Why a scanned record cannot be loaded, or NULL when it has a usable id."""
    return (
        F.when(~F.col("id_key_present"), F.lit("missing id"))
        .when(F.col("id").isNull(), F.lit("null id"))
        .when(~has_text("id"), F.lit("empty id"))
    )


def envelope_instants() -> list[Column]:
    """Parsed ``createdAt`` / ``updatedAt`` instants of a scanned record."""
    return [
        parse_iso_instant(F.col("createdAt")).alias("createdAt"),
        parse_iso_instant(F.col("updatedAt")).alias("updatedAt"),
    ]


def property_values(records: DataFrame) -> DataFrame:
    """One row per (record, property key) with the key's JSON value type.

    Columns: ``page_id``, ``record_index``, ``name``, ``json_type`` (``null``, ``integer``,
    ``boolean``, ``number`` for numbers with a fraction or exponent, or ``other`` for strings,
    objects, arrays, and integers of more than 64 bits, which only text keeps whole).
    Values are typed by parsing the record text as a variant, which keeps the JSON types.
    """
    # A record whose properties are not an object has no keys (try_ keeps the query alive).
    props = F.expr("try_variant_get(try_parse_json(record_json), '$.properties', 'map<string,variant>')")
    pairs = records.select("page_id", "record_index", F.explode(props).alias("name", "value"))
    kind = F.expr("schema_of_variant(value)")
    json_type = (
        F.when(F.expr("is_variant_null(value)"), F.lit("null"))
        .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.lit("integer"))
        .when(kind == "BOOLEAN", F.lit("boolean"))
        .when(kind.rlike(r"^DECIMAL\((19|[23][0-9]),0\)$"), F.lit("other"))
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit("number"))
        .otherwise(F.lit("other"))
    )
    return pairs.select("page_id", "record_index", "name", json_type.alias("json_type"))


def infer_property_types(records: DataFrame) -> DataFrame:
    """Column type per property name from every landed JSON value.

    ``bigint`` when every non-null value is an integer or boolean, ``double`` when all are
    numbers or booleans and at least one number is not an integer, otherwise ``string``
    (including names whose values are all null). Also counts ``valued_records``.
    """
    typed = property_values(records)
    agg = typed.groupBy("name").agg(
        F.count(F.when(F.col("json_type") != "null", 1)).alias("valued_records"),
        F.count(F.when(F.col("json_type") == "other", 1)).alias("__other"),
        F.count(F.when(F.col("json_type") == "number", 1)).alias("__number"),
    )
    data_type = (
        F.when((F.col("valued_records") == 0) | (F.col("__other") > 0), F.lit("string"))
        .when(F.col("__number") > 0, F.lit("double"))
        .otherwise(F.lit("bigint"))
    )
    return agg.select("name", data_type.alias("data_type"), "valued_records")

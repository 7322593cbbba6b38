"""Profiles and audits of the raw contact table and the owner dimension.

These jobs size deduplication, expose dirty values the reports compare exactly, and check the
owner dimension before it multiplies report rows. All are single-pass aggregations with
map-side combine; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import (
    calendar_date,
    cast_timestamp,
    classify_channel,
    elapsed_days,
    is_integer_text,
    trim_white_space,
)
from leadforge.operators.relational import count_row_copies, duplicate_groups, filter_not_null, latest_per_key
from leadforge.plans.contacts import RESPONSE_COLUMNS, lead_table
from leadforge.session import prepare, read_table

# Integer-text columns the lead table casts.
INTEGER_TEXT_COLUMNS = ("num_notes", "hs_email_open", "hs_email_click", "num_contacted_notes")

# Relative standard deviation asked of the HyperLogLog++ distinct counts: the estimates then
# stay well inside a 5% error band.
APPROX_DISTINCT_RSD = 0.01

# Accuracy of percentile_approx: rank error at most rows / accuracy.
APPROX_PERCENTILE_ACCURACY = 10_000


def source_traffic_values(raw: DataFrame) -> DataFrame:
    """Distinct raw traffic-source texts (NULL and the empty string included)."""
    return raw.select("source_traffic").distinct()


def traffic_channel_mapping(raw: DataFrame) -> DataFrame:
    """Each raw traffic-source text, the channel it maps to, and how many versions carry it."""
    counted = raw.groupBy("source_traffic").agg(F.count(F.lit(1)).alias("versions"))
    return counted.select(
        "source_traffic", classify_channel("source_traffic").alias("traffic"), "versions"
    )


def latest_version_per_contact(raw: DataFrame) -> DataFrame:
    """Newest version of every id (creation time or not) with its version count."""
    counts = raw.groupBy("id").agg(F.count(F.lit(1)).alias("versions"))
    slim = raw.select("id", "createdAt", "updatedAt", "hs_lead_status", "lifecyclestage")
    tie = [F.col(c).asc_nulls_last() for c in ("createdAt", "hs_lead_status", "lifecyclestage")]
    latest = latest_per_key(slim, ["id"], "updatedAt", tie_break=tie)
    return latest.join(counts, "id")


def contact_version_counts(raw: DataFrame) -> DataFrame:
    """Versions, distinct versions and change-time span per contact id.

    Distinct rows are counted by first collapsing exact repeats (an aggregate on the id, the
    change time and a digest of the row, combining map-side), then counting per id, so no id's
    rows are ever gathered into one task's memory and whole rows never cross the shuffle.
    """
    distinct_rows = count_row_copies(raw, ["id", "updatedAt"], "copies")
    return distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.min("updatedAt").alias("first_updated"),
        F.max("updatedAt").alias("last_updated"),
    )


def duplicate_version_audit(raw: DataFrame) -> DataFrame:
    """Groups of stored rows that are exact repeats: id, updatedAt and the number of copies."""
    return duplicate_groups(raw, ["id", "updatedAt"], "copies")


def integer_text_audit(raw: DataFrame, columns=INTEGER_TEXT_COLUMNS) -> DataFrame:
    """NULL and malformed counts of the integer-text columns, in one scan."""
    aggs = []
    for c in columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"))
        aggs.append(F.count(F.when(F.col(c).isNotNull() & ~is_integer_text(c), 1)).alias(f"{c}__bad"))
    wide = raw.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("null_rows"),
                    F.col(f"{c}__bad").alias("bad_rows"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(stacked.alias("s")).select("s.*")


def status_value_profile(raw: DataFrame) -> DataFrame:
    """Each exact lead-status and lifecycle-stage text with its version count and a normalised form."""
    pairs = raw.select(
        F.explode(
            F.array(
                F.struct(F.lit("hs_lead_status").alias("field"), F.col("hs_lead_status").alias("value")),
                F.struct(F.lit("lifecyclestage").alias("field"), F.col("lifecyclestage").alias("value")),
            )
        ).alias("p")
    ).select("p.*")
    counted = pairs.groupBy("field", "value").agg(F.count(F.lit(1)).alias("versions"))
    return counted.select("field", "value", "versions", F.lower(trim_white_space("value")).alias("normalized"))


def owner_dimension_check(owners: DataFrame) -> DataFrame:
    """Owner ids that occur in more than one row, with their row and distinct-row counts."""
    distinct_rows = count_row_copies(owners, ["id"], "copies")
    per_id = distinct_rows.groupBy("id").agg(
        F.sum("copies").alias("owner_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("owner_rows") > 1)


def approx_campaign_reach(raw: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct contacts ever tagged with each campaign (HyperLogLog++)."""
    return (
        filter_not_null(raw, ["utm_campaign"])
        .groupBy("utm_campaign")
        .agg(F.approx_count_distinct("id", rsd).alias("approx_contacts"))
    )


def approx_daily_changed_contacts(raw: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Versions and estimated distinct contacts changed per UTC day.

    The sketch is a fixed-size aggregation buffer merged map-side, so the catch-all contact
    that holds a large share of rows adds nothing beyond its partial sketches.
    """
    return (
        filter_not_null(raw, ["updatedAt"])
        .groupBy(calendar_date("updatedAt").alias("change_date"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.approx_count_distinct("id", rsd).alias("approx_contacts"),
        )
    )


def approx_response_time_quantiles(
    leads: DataFrame, accuracy: int = APPROX_PERCENTILE_ACCURACY
) -> DataFrame:
    """Lead count and approximate median and 90th percentile of response days per team."""
    days = elapsed_days("created_at", cast_timestamp("last_activity_date"))
    base = filter_not_null(leads, ["team_id", "last_activity_date"]).select(
        "team_id", days.alias("days")
    )
    agg = base.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("leads"),
        F.percentile_approx("days", [0.5, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "team_id",
        "leads",
        F.col("q")[0].cast("long").alias("p50"),
        F.col("q")[1].cast("long").alias("p90"),
    )


# ---------------------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "contact_versions")


def source_traffic_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw traffic-source texts."""
    return source_traffic_values(_contacts(spark, data_dir))


def traffic_channel_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic-source text to channel mapping with version counts."""
    return traffic_channel_mapping(_contacts(spark, data_dir))


def latest_version_per_contact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored version of every contact id (creation time or not) with its version count."""
    return latest_version_per_contact(_contacts(spark, data_dir))


def contact_version_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored and distinct versions per contact id with the span of their change times."""
    return contact_version_counts(_contacts(spark, data_dir))


def duplicate_version_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of stored contact rows that are exact repeats, with their copy counts."""
    return duplicate_version_audit(_contacts(spark, data_dir))


def integer_text_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and malformed values of the four integer-text counters the lead table casts."""
    return integer_text_audit(_contacts(spark, data_dir))


def status_value_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exact lead-status and lifecycle-stage text with its version count and normalised form."""
    return status_value_profile(_contacts(spark, data_dir))


def owner_dimension_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner ids listed in more than one owner row, with row and distinct-row counts."""
    prepare(spark)
    return owner_dimension_check(read_table(spark, data_dir, "owners"))


def approx_campaign_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contacts per campaign."""
    return approx_campaign_reach(_contacts(spark, data_dir))


def approx_daily_changed_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct contacts changed per day."""
    return approx_daily_changed_contacts(_contacts(spark, data_dir))


def approx_response_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate response-day quantiles per team."""
    leads = lead_table(_contacts(spark, data_dir), columns=RESPONSE_COLUMNS)
    return approx_response_time_quantiles(leads)

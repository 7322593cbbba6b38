"""What the stored contact versions tell about the past: status periods, conversions and their causes.

The contact table keeps every version that was ever loaded, while the lead reports read only the
newest. These jobs go through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.operators.relational import deal_in_order, with_neighbour
from leadforge.session import prepare, read_table

# Column of a period -> contact column. States that disagree are compared in this order.
STATE_FIELDS = {
    "lead_status": "hs_lead_status",
    "lifecycle_stage": "lifecyclestage",
    "contact_owner_id": "hubspot_owner_id",
    "team_id": "hubspot_team_id",
}


def contact_status_history(raw: DataFrame) -> DataFrame:
    """From when to when each combination of status, stage, owner and team held for each contact.

    Where rows of one instant disagree, the greatest state holds, NULL being the least text. A
    state that returns later begins a new period. Contacts are dealt out by id and time together,
    so one with a large share of all versions is spread over several tasks.
    """
    state = F.struct(*(F.col(source).alias(name) for name, source in STATE_FIELDS.items()))
    instants = (
        raw.where("updatedAt is not null")
        .groupBy(F.col("id").alias("contact_id"), F.col("updatedAt").alias("valid_from")).agg(F.max(state).alias("state"))
    )
    dealt = deal_in_order(instants, ["contact_id", "valid_from"])
    before = with_neighbour(dealt, "contact_id", "valid_from", ["state"], "before")
    begins = before.where(F.col("before").isNull() | ~F.col("before.state").eqNullSafe(F.col("state"))).drop("before")
    periods = with_neighbour(begins, "contact_id", "valid_from", [], "after", later=True)
    return periods.select("contact_id", "state.*", "valid_from", F.col("after.valid_from").alias("valid_to"))


def team_backlog_history(raw: DataFrame) -> DataFrame:
    """Contacts in each lead status per team at the end of every day since the first change.

    A period adds its contact on the day it begins and takes it away on the day it ends, so the
    counts come from sums per day, and no contact is repeated for every day that it waits.
    """
    periods = contact_status_history(raw)
    first, last = F.to_date("valid_from"), F.to_date("valid_to")
    changes = periods.select("team_id", "lead_status", F.explode(F.array(
        F.struct(first.alias("day"), F.lit(1).alias("change")), F.struct(last.alias("day"), F.lit(-1).alias("change"))
    )).alias("c")).select("team_id", "lead_status", "c.*").where("day is not null")
    daily = changes.groupBy("team_id", "lead_status", "day").agg(F.sum("change").alias("change"))
    group = Window.partitionBy("team_id", "lead_status").orderBy("day")
    standing = daily.select(
        "team_id", "lead_status", "day", F.sum("change").over(group).alias("contacts"), F.lead("day").over(group).alias("next_day")
    ).where("contacts > 0")
    # A status without later changes holds until the last day on which anything changed.
    end = raw.agg(F.max(F.to_date("updatedAt"))).first()[0]
    until = F.coalesce(F.date_sub("next_day", 1), F.lit(end).cast("date"))
    return standing.select(F.explode(F.sequence("day", until)).alias("day"), "team_id", "lead_status", "contacts")


def conversions(raw: DataFrame) -> DataFrame:
    """(id, converted_at): when each contact first became a customer."""
    is_customer = F.col("lifecyclestage") == "customer"
    return raw.where(is_customer & F.col("updatedAt").isNotNull()).groupBy("id").agg(F.min("updatedAt").alias("converted_at"))


def campaign_attribution(raw: DataFrame) -> DataFrame:
    """Customers credited to the campaigns that touched them before they converted.

    ``first_touch`` and ``last_touch`` credit the earliest and latest campaign, in equal parts where
    several share that instant; ``linear`` credits all campaigns equally.
    """
    instants = raw.where("utm_campaign is not null and updatedAt is not null").select("id", "utm_campaign", "updatedAt").distinct()
    touches = (
        instants.join(conversions(raw), "id").where("updatedAt <= converted_at")
        .groupBy("id", "utm_campaign").agg(F.min("updatedAt").alias("first"), F.max("updatedAt").alias("last"))
    )
    contact = Window.partitionBy("id")
    marked = touches.select(
        "id", "utm_campaign", F.count("*").over(contact).alias("campaigns"),
        (F.col("first") == F.min("first").over(contact)).cast("int").alias("is_first"),
        (F.col("last") == F.max("last").over(contact)).cast("int").alias("is_last"),
    )
    return marked.select(
        "utm_campaign", (1 / F.col("campaigns")).alias("linear"),
        *((F.col(c) / F.sum(c).over(contact)).alias(name) for c, name in (("is_first", "first_touch"), ("is_last", "last_touch"))),
    ).groupBy("utm_campaign").agg(
        F.count("*").alias("customers"), *(F.sum(c).alias(c) for c in ("first_touch", "last_touch", "linear"))
    )


def lead_conversion_cohorts(raw: DataFrame) -> DataFrame:
    """Contacts by the month they were created in and the month they became customers in."""
    converted = F.when(F.col("lifecyclestage") == "customer", F.col("updatedAt"))
    months = (
        raw.groupBy("id").agg(F.min("createdAt").alias("created"), F.min(converted).alias("converted")).where("created is not null")
        .select(*(F.trunc(c, "month").alias(name) for c, name in (("created", "cohort_month"), ("converted", "conversion_month"))))
    )
    counted = months.groupBy("cohort_month", "conversion_month").agg(F.count("*").alias("contacts"))
    cohort = F.sum("contacts").over(Window.partitionBy("cohort_month"))
    return counted.withColumn("share", F.col("contacts") / cohort)


def contact_status_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status periods of every contact."""
    return contact_status_history(read_table(prepare(spark), data_dir, "contact_versions"))


def team_backlog_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per day, team and lead status."""
    return team_backlog_history(read_table(prepare(spark), data_dir, "contact_versions"))


def campaign_attribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of every campaign for won customers."""
    return campaign_attribution(read_table(prepare(spark), data_dir, "contact_versions"))


def lead_conversion_cohorts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions by month of creation."""
    return lead_conversion_cohorts(read_table(prepare(spark), data_dir, "contact_versions"))

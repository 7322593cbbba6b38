"""Contact cleaning and the lead reports built on it.

raw contact versions -> clean_contacts (current version per contact)
                     -> lead_table (renamed, typed, aged, channel-classified)
                     -> marketing_performance / team_performance and related reports.

Each report is one lazy DataFrame, so Catalyst plans the whole chain at once: the contact
table is scanned once with only the columns a report needs, the newest version per contact is
chosen with a map-side-limited window, and aggregations combine partially before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import (
    age_in_days,
    calendar_date,
    cast_int,
    cast_timestamp,
    classify_channel,
    count_if,
    elapsed_days,
    hour_of_day,
    safe_divide,
    trim_white_space,
    weekday_name,
)
from leadforge.operators.relational import (
    columns_first,
    current_rows,
    filter_not_null,
    latest_per_key,
    left_join_dimension,
)
from leadforge.session import prepare, read_table

# Reports age leads against this date unless told otherwise.
DEFAULT_AS_OF = dt.date(2026, 1, 10)

CONTACT_KEY_COLUMNS = ("id", "createdAt", "updatedAt")

# Columns of the warehouse contact table, in table order.
CONTACT_COLUMNS = (
    "id", "createdAt", "updatedAt", "hs_lastmodifieddate", "firstname", "lastname", "email",
    "phone", "qualified_score", "marketing_organic_lead_status", "hs_lead_status",
    "lifecyclestage", "hs_email_last_open_date", "hs_last_sales_activity_date", "num_notes",
    "hs_email_open", "hs_email_click", "num_contacted_notes", "utm_campaign", "utm_source",
    "utm_medium", "utm_term", "utm_content", "gclid", "source_traffic", "hubspot_owner_id",
    "hubspot_team_id", "state", "vehicle_make", "vehicle_model", "vehicle_year",
    "defect_description",
)


# Lead column -> the contact-table column it is derived from.
LEAD_SOURCES = {
    "contact_id": "id",
    "created_at": "createdAt",
    "updated_at": "updatedAt",
    "firstname": "firstname",
    "lastname": "lastname",
    "email": "email",
    "lead_status": "hs_lead_status",
    "qualified_score": "qualified_score",
    "marketing_organic_lead_status": "marketing_organic_lead_status",
    "lifecycle_stage": "lifecyclestage",
    "last_email_open": "hs_email_last_open_date",
    "last_activity_date": "hs_last_sales_activity_date",
    "num_notes": "num_notes",
    "num_emails_opened": "hs_email_open",
    "num_emails_clicked": "hs_email_click",
    "num_contacted_notes": "num_contacted_notes",
    "utm_campaign": "utm_campaign",
    "utm_source": "utm_source",
    "utm_medium": "utm_medium",
    "utm_term": "utm_term",
    "utm_content": "utm_content",
    "gclid": "gclid",
    "contact_owner_id": "hubspot_owner_id",
    "team_id": "hubspot_team_id",
    "lead_age_in_days": "createdAt",
    "traffic": "source_traffic",
}
LEAD_COLUMNS = tuple(LEAD_SOURCES)

# Lead columns each report reads.
MARKETING_COLUMNS = (
    "contact_id", "utm_campaign", "utm_source", "traffic", "utm_medium", "lifecycle_stage",
    "lead_status", "num_emails_clicked", "num_emails_opened",
)
TEAM_COLUMNS = (
    "contact_id", "created_at", "updated_at", "team_id", "contact_owner_id", "traffic",
    "lead_status", "last_activity_date",
)
DAILY_COLUMNS = ("contact_id", "created_at", "utm_campaign", "traffic", "lifecycle_stage")
HOURLY_COLUMNS = ("contact_id", "created_at", "team_id", "lead_status")
OWNER_COLUMNS = (
    "contact_id", "created_at", "updated_at", "contact_owner_id", "lead_status", "last_activity_date",
)
CHANNEL_COLUMNS = ("contact_id", "traffic", "lifecycle_stage", "lead_status")
RESPONSE_COLUMNS = ("contact_id", "created_at", "team_id", "last_activity_date")
ENRICHMENT_COLUMNS = ("contact_id", "contact_owner_id")
ORPHAN_COLUMNS = ("contact_id", "contact_owner_id", "team_id")
TEAM_NAME_COLUMNS = ("contact_id", "contact_owner_id", "lead_status", "lifecycle_stage")
MEDIUM_COLUMNS = ("contact_id", "utm_campaign", "utm_medium")


def lead_source_columns(lead_columns) -> list[str]:
    """Contact-table columns behind the given lead columns, in table order."""
    wanted = {LEAD_SOURCES[c] for c in lead_columns} | set(CONTACT_KEY_COLUMNS)
    return [c for c in CONTACT_COLUMNS if c in wanted]


def current_versions(raw: DataFrame, columns=None) -> DataFrame:
    """Newest version of every contact id that has a creation time (unsorted).

    Rows without ``createdAt`` are dropped before ranking, so an id whose newest row lacks a
    creation time keeps an older row, and an id with none at all disappears. With ``columns``
    the table is first projected to those columns (plus the keys): the scan then reads only
    them, and ties on ``updatedAt`` are broken over exactly the columns kept, so the choice is
    repeatable and never changes a result that reads only those columns.
    """
    if columns is not None:
        wanted = set(columns) | set(CONTACT_KEY_COLUMNS)
        raw = raw.select(*[F.col(f"`{c}`") for c in raw.columns if c in wanted])
    with_created = filter_not_null(raw, ["createdAt"])
    tie = [F.col(f"`{c}`").asc_nulls_last() for c in with_created.columns if c not in ("id", "updatedAt")]
    latest = latest_per_key(with_created, ["id"], "updatedAt", tie_break=tie)
    return columns_first(latest, CONTACT_KEY_COLUMNS)


def clean_contacts(raw: DataFrame) -> DataFrame:
    """Current version of every contact with a creation time, newest-created first."""
    return current_versions(raw).orderBy(F.col("createdAt").desc_nulls_last())


def lead_table(raw: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, columns=LEAD_COLUMNS) -> DataFrame:
    """Lead table from the current contacts (built on the unsorted current versions).

    ``columns`` names the lead columns to produce; only their source columns are read.
    """
    return leads_from_current(current_versions(raw, lead_source_columns(columns)), as_of, columns)


def leads_from_current(c: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, columns=LEAD_COLUMNS) -> DataFrame:
    """Lead columns of current contact versions (one row per contact).

    Renames CRM fields, casts the four integer-text counters (any non-integer text fails the
    query), ages each lead in calendar days to ``as_of`` and classifies the free-text traffic
    source into a marketing channel.
    """
    derived = {
        "num_notes": cast_int("num_notes"),
        "num_emails_opened": cast_int("hs_email_open"),
        "num_emails_clicked": cast_int("hs_email_click"),
        "num_contacted_notes": cast_int("num_contacted_notes"),
        "lead_age_in_days": age_in_days("createdAt", as_of),
        "traffic": classify_channel("source_traffic"),
    }
    return c.select(
        *[derived.get(name, F.col(LEAD_SOURCES[name])).alias(name) for name in LEAD_COLUMNS if name in set(columns)]
    )


def marketing_performance(leads: DataFrame) -> DataFrame:
    """Lead funnel and email click-through per campaign, source, channel and medium.

    The lead table holds one row per contact, so distinct contact counts are plain counts;
    that avoids the row-multiplying Expand that several distinct aggregates would need.
    """
    keys = ["utm_campaign", "utm_source", "traffic", "utm_medium"]
    agg = filter_not_null(leads, ["utm_campaign"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("num_leads"),
        count_if(F.col("lifecycle_stage") == "customer").alias("num_contacts_converted"),
        count_if(F.col("lead_status") == "Lost").alias("num_lost_leads"),
        F.sum("num_emails_clicked").alias("clicked"),
        F.sum("num_emails_opened").alias("opened"),
    )
    return agg.select(
        *keys,
        "num_leads",
        "num_contacts_converted",
        "num_lost_leads",
        safe_divide("num_contacts_converted", "num_leads").alias("conversion_rate"),
        safe_divide("clicked", "opened").alias("email_click_through_rate"),
    )


def _outcome_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("total_leads"),
        count_if(F.col("lead_status") == "Retained").alias("leads_converted"),
        count_if(F.col("lead_status") == "Lost").alias("leads_lost"),
    ]


def team_performance(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Outcomes and durations per creation instant, team, owner and channel, with owner names.

    Durations are whole 24-hour periods (truncated toward zero) from creation to the last
    update and to the last sales activity. The owner join runs after the aggregation and
    repeats a group once per matching owner row.
    """
    keys = ["created_at", "team_id", "contact_owner_id", "traffic"]
    grouped = filter_not_null(leads, ["team_id"]).groupBy(*keys).agg(
        *_outcome_aggregates(),
        F.avg(elapsed_days("created_at", "updated_at")).alias("avg_lead_conversion_time"),
        F.avg(elapsed_days("created_at", cast_timestamp("last_activity_date"))).alias(
            "avg_lead_response_time"
        ),
    )
    report = grouped.select(
        "created_at",
        hour_of_day("created_at").alias("hour"),
        weekday_name("created_at").alias("day"),
        "team_id",
        "contact_owner_id",
        "traffic",
        "total_leads",
        "leads_converted",
        "leads_lost",
        safe_divide("leads_converted", "total_leads").alias("conversion_rate"),
        safe_divide("leads_lost", "total_leads").alias("loss_rate"),
        "avg_lead_conversion_time",
        "avg_lead_response_time",
    )
    return left_join_dimension(
        report,
        owners,
        "contact_owner_id",
        "id",
        [("teams", "team_name"), ("firstName", "owner_firstName"), ("lastName", "owner_lastName")],
    )


def creation_dates(raw: DataFrame) -> DataFrame:
    """Distinct UTC creation dates of all stored versions, newest first, NULL last."""
    return raw.select(calendar_date("createdAt").alias("date")).distinct().orderBy(
        F.col("date").desc_nulls_last()
    )


def marketing_performance_daily(leads: DataFrame) -> DataFrame:
    """Daily leads and conversions per campaign and channel by UTC creation date."""
    keys = ["created_date", "utm_campaign", "traffic"]
    agg = (
        filter_not_null(leads, ["utm_campaign"])
        .withColumn("created_date", calendar_date("created_at"))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("num_leads"),
            count_if(F.col("lifecycle_stage") == "customer").alias("num_contacts_converted"),
        )
    )
    return agg.select(
        *keys,
        "num_leads",
        "num_contacts_converted",
        safe_divide("num_contacts_converted", "num_leads").alias("conversion_rate"),
    )


def team_hourly_lead_volume(leads: DataFrame) -> DataFrame:
    """Lead volume and outcomes per team, weekday and hour of creation."""
    return (
        filter_not_null(leads, ["team_id"])
        .groupBy(
            "team_id",
            weekday_name("created_at").alias("day"),
            hour_of_day("created_at").alias("hour"),
        )
        .agg(*_outcome_aggregates())
    )


def owner_performance(leads: DataFrame) -> DataFrame:
    """Outcomes and average durations per contact owner over all current leads."""
    agg = leads.groupBy("contact_owner_id").agg(
        *_outcome_aggregates(),
        F.avg(elapsed_days("created_at", "updated_at")).alias("avg_lead_conversion_time"),
        F.avg(elapsed_days("created_at", cast_timestamp("last_activity_date"))).alias(
            "avg_lead_response_time"
        ),
    )
    return agg.select(
        "contact_owner_id",
        "total_leads",
        "leads_converted",
        "leads_lost",
        safe_divide("leads_converted", "total_leads").alias("conversion_rate"),
        safe_divide("leads_lost", "total_leads").alias("loss_rate"),
        "avg_lead_conversion_time",
        "avg_lead_response_time",
    )


def channel_conversion(leads: DataFrame) -> DataFrame:
    """Leads, customers and losses per marketing channel."""
    agg = leads.groupBy("traffic").agg(
        F.count(F.lit(1)).alias("num_leads"),
        count_if(F.col("lifecycle_stage") == "customer").alias("num_contacts_converted"),
        count_if(F.col("lead_status") == "Lost").alias("num_lost_leads"),
    )
    return agg.select(
        "traffic",
        "num_leads",
        "num_contacts_converted",
        "num_lost_leads",
        safe_divide("num_contacts_converted", "num_leads").alias("conversion_rate"),
    )


def team_response_times(leads: DataFrame) -> DataFrame:
    """Per team: leads, leads with a sales activity, mean days from creation to that activity."""
    return (
        filter_not_null(leads, ["team_id"])
        .groupBy("team_id")
        .agg(
            F.count(F.lit(1)).alias("total_leads"),
            F.count("last_activity_date").alias("leads_with_activity"),
            F.avg(elapsed_days("created_at", cast_timestamp("last_activity_date"))).alias(
                "avg_lead_response_time"
            ),
        )
    )


def lead_owner_enrichment(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Every current lead with its owner's names and teams; unknown owners give NULLs."""
    base = leads.select("contact_id", "contact_owner_id")
    return left_join_dimension(
        base,
        owners,
        "contact_owner_id",
        "id",
        [("firstName", "owner_firstName"), ("lastName", "owner_lastName"), ("teams", "team_name")],
    )


def orphan_owner_leads(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Current leads whose owner id matches no owner record exactly."""
    known = owners.select(F.col("id").alias("__owner")).distinct()
    base = filter_not_null(leads, ["contact_owner_id"]).select(
        "contact_id", "contact_owner_id", "team_id"
    )
    return base.join(known, base["contact_owner_id"] == known["__owner"], "left_anti")


def owner_team_rollup(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Leads, customers, conversions and losses per team name of each lead's owner.

    Each lead counts once for every distinct team name its owner rows list (a repeated owner
    row does not count it twice); leads whose owner is unknown or lists no team fall in the
    NULL team. The owner side is broadcast after a size check, and leads are deduplicated per
    team before counting, both steps combining map-side.
    """
    owner_teams = owners.select(
        F.col("id").alias("__owner"), F.explode_outer("teams").alias("team_name")
    )
    joined = left_join_dimension(
        leads.select(*TEAM_NAME_COLUMNS), owner_teams, "contact_owner_id", "__owner", [("team_name", "team_name")]
    )
    per_team = joined.select("team_name", "contact_id", "lead_status", "lifecycle_stage").distinct()
    return per_team.groupBy("team_name").agg(
        F.count(F.lit(1)).alias("total_leads"),
        count_if(F.col("lifecycle_stage") == "customer").alias("customers"),
        count_if(F.col("lead_status") == "Retained").alias("leads_converted"),
        count_if(F.col("lead_status") == "Lost").alias("leads_lost"),
    )


def campaign_medium_variants(leads: DataFrame) -> DataFrame:
    """Per campaign and exact medium text: leads, the normalised medium, how many exact texts
    share that normal form in the campaign, and the share of the campaign's leads.

    Leads are counted per (campaign, medium) first; the per-campaign totals and variant counts
    are windows over those few aggregated rows per campaign, never over the leads themselves.
    """
    counted = (
        filter_not_null(leads, ["utm_campaign"])
        .groupBy("utm_campaign", "utm_medium")
        .agg(F.count(F.lit(1)).alias("leads"))
        .withColumn("normalized_medium", F.lower(trim_white_space("utm_medium")))
    )
    campaign = Window.partitionBy("utm_campaign")
    variant = Window.partitionBy("utm_campaign", "normalized_medium")
    return counted.select(
        "utm_campaign",
        "utm_medium",
        "normalized_medium",
        "leads",
        F.count(F.lit(1)).over(variant).alias("variants"),
        (F.col("leads") / F.sum("leads").over(campaign)).alias("share_of_campaign"),
    )


def campaign_source_variants(raw: DataFrame) -> DataFrame:
    """Leads per campaign and exact source text, with how many spellings share its normal form.

    The normal form of ``utm_source`` is its text in lower case without outer white space, that of
    ``source_traffic`` its marketing channel. A lead counts under every text of its current rows.
    """
    fields = F.array(
        F.struct(F.lit("utm_source").alias("field"), F.col("utm_source").alias("value"),
                 F.lower(trim_white_space("utm_source")).alias("normalized")),
        F.struct(F.lit("source_traffic").alias("field"), F.col("source_traffic").alias("value"),
                 classify_channel("source_traffic").alias("normalized")),
    )
    rows = current_rows(raw, ["utm_campaign", "utm_source", "source_traffic"]).where("utm_campaign is not null")
    sizes = rows.groupBy("utm_campaign").agg(F.count_distinct("id").alias("campaign_leads"))
    counted = (
        rows.select("id", "utm_campaign", F.explode(fields).alias("f")).select("id", "utm_campaign", "f.*").distinct()
        .groupBy("utm_campaign", "field", "value", "normalized").agg(F.count("*").alias("leads"))
    )
    variants = F.count("*").over(Window.partitionBy("utm_campaign", "field", "normalized"))
    return counted.withColumn("variants", variants).join(sizes, "utm_campaign").select(
        "utm_campaign", "field", "value", "normalized", "leads", "variants", (F.col("leads") / F.col("campaign_leads")).alias("share")
    )


# ---------------------------------------------------------------------------------------
# Jobs: (spark, data_dir) -> DataFrame


def _contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, "contact_versions")


def _leads(spark: SparkSession, data_dir: str, columns=LEAD_COLUMNS) -> DataFrame:
    return lead_table(_contacts(spark, data_dir), columns=columns)


def clean_contacts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every contact that has a creation time, newest-created first."""
    return clean_contacts(_contacts(spark, data_dir))


def lead_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead table of the current contacts, aged to 2026-01-10."""
    return _leads(spark, data_dir)


def marketing_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign funnel report over the current leads."""
    return marketing_performance(_leads(spark, data_dir, MARKETING_COLUMNS))


def team_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team outcome report over the current leads, with owner names."""
    leads = _leads(spark, data_dir, TEAM_COLUMNS)
    return team_performance(leads, read_table(spark, data_dir, "owners"))


def creation_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct creation dates in the raw contact table."""
    return creation_dates(_contacts(spark, data_dir))


def marketing_performance_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and conversions per UTC creation date, campaign and channel."""
    return marketing_performance_daily(_leads(spark, data_dir, DAILY_COLUMNS))


def team_hourly_lead_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, conversions and losses per team, weekday and hour of creation, for staffing."""
    return team_hourly_lead_volume(_leads(spark, data_dir, HOURLY_COLUMNS))


def owner_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, conversions, losses and mean days to update and to last activity per contact owner."""
    return owner_performance(_leads(spark, data_dir, OWNER_COLUMNS))


def channel_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, customers, losses and conversion rate per marketing channel over all current leads."""
    return channel_conversion(_leads(spark, data_dir, CHANNEL_COLUMNS))


def team_response_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, leads with a sales activity and mean days to that activity per team."""
    return team_response_times(_leads(spark, data_dir, RESPONSE_COLUMNS))


def lead_owner_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current lead with its owner's names and teams (unknown owners give NULLs)."""
    return lead_owner_enrichment(_leads(spark, data_dir, ENRICHMENT_COLUMNS), read_table(spark, data_dir, "owners"))


def orphan_owner_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current leads whose owner id matches no owner record exactly."""
    return orphan_owner_leads(_leads(spark, data_dir, ORPHAN_COLUMNS), read_table(spark, data_dir, "owners"))


def owner_team_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, customers, conversions and losses per team name of each lead's owner."""
    leads = _leads(spark, data_dir, TEAM_NAME_COLUMNS)
    return owner_team_rollup(leads, read_table(spark, data_dir, "owners"))


def campaign_medium_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per campaign and exact medium text, with the normalised medium and its share of the campaign."""
    return campaign_medium_variants(_leads(spark, data_dir, MEDIUM_COLUMNS))


def campaign_source_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads per campaign and exact source text, with the spellings that split its report rows."""
    return campaign_source_variants(_contacts(spark, data_dir))

"""Reference SQL (DuckDB dialect) stating what each contact report returns.

The queries read the input tables as views named after them and serve as independent checks
of the Spark jobs in ``leadforge.plans.contacts`` and ``leadforge.plans.contact_audits``.
Ties between versions of a contact resolve the same way as in the Spark jobs: newest
``updatedAt`` first, then every other column ascending with NULLs last.
"""

from leadforge.functions.scalars import CHANNEL_RULES
from leadforge.plans.contacts import (
    CHANNEL_COLUMNS,
    CONTACT_COLUMNS,
    DAILY_COLUMNS,
    ENRICHMENT_COLUMNS,
    HOURLY_COLUMNS,
    LEAD_COLUMNS,
    MARKETING_COLUMNS,
    MEDIUM_COLUMNS,
    ORPHAN_COLUMNS,
    OWNER_COLUMNS,
    RESPONSE_COLUMNS,
    TEAM_COLUMNS,
    TEAM_NAME_COLUMNS,
    lead_source_columns,
)

_CHANNEL_CASE = (
    "CASE "
    + " ".join(
        f"WHEN contains(lower(source_traffic), '{needle}') THEN '{label}'" for needle, label in CHANNEL_RULES
    )
    + " ELSE source_traffic END"
)

_LEAD_EXPRESSIONS = {
    "contact_id": "id",
    "created_at": '"createdAt"',
    "updated_at": '"updatedAt"',
    "lead_status": "hs_lead_status",
    "lifecycle_stage": "lifecyclestage",
    "last_email_open": "hs_email_last_open_date",
    "last_activity_date": "hs_last_sales_activity_date",
    "num_notes": "CAST(num_notes AS BIGINT)",
    "num_emails_opened": "CAST(hs_email_open AS BIGINT)",
    "num_emails_clicked": "CAST(hs_email_click AS BIGINT)",
    "num_contacted_notes": "CAST(num_contacted_notes AS BIGINT)",
    "contact_owner_id": "hubspot_owner_id",
    "team_id": "hubspot_team_id",
    "lead_age_in_days": "CAST(date_diff('day', CAST(timezone('UTC', \"createdAt\") AS DATE), DATE '2026-01-10') AS INTEGER)",
    "traffic": _CHANNEL_CASE,
}


def _tie_break(sources) -> str:
    return ", ".join(f'"{c}" ASC NULLS LAST' for c in sources if c not in ("id", "updatedAt"))


def _clean_cte(sources) -> str:
    """Newest version per contact with a creation time, over the given table columns."""
    cols = ", ".join(f'"{c}"' for c in sources)
    return f"""clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT {cols}, row_number() OVER (PARTITION BY id ORDER BY "updatedAt" DESC NULLS LAST, {_tie_break(sources)}) AS rn
    FROM contact_versions WHERE "createdAt" IS NOT NULL)
  WHERE rn = 1
)"""


def leads_cte(columns=LEAD_COLUMNS) -> str:
    """The lead table restricted to ``columns``, over the same current versions as the jobs."""
    select = ",\n    ".join(f"{_LEAD_EXPRESSIONS.get(c, c)} AS {c}" for c in LEAD_COLUMNS if c in set(columns))
    return f"""{_clean_cte(lead_source_columns(columns))},
leads AS (
  SELECT {select}
  FROM clean
)"""


_DAYS = "CAST(trunc((epoch_us({end}) - epoch_us({start})) / 86400000000.0) AS BIGINT)"


def _days(start: str, end: str) -> str:
    return _DAYS.format(start=start, end=end)


CLEAN_CONTACTS_SQL = f"""
WITH {_clean_cte(CONTACT_COLUMNS)}
SELECT * FROM clean ORDER BY "createdAt" DESC NULLS LAST
"""

LEAD_TABLE_SQL = f"""
WITH {leads_cte(LEAD_COLUMNS)}
SELECT * FROM leads
"""

MARKETING_PERFORMANCE_SQL = f"""
WITH {leads_cte(MARKETING_COLUMNS)}
SELECT utm_campaign, utm_source, traffic, utm_medium,
  count(DISTINCT contact_id) AS num_leads,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END) AS num_contacts_converted,
  count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END) AS num_lost_leads,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END)::DOUBLE / count(DISTINCT contact_id) AS conversion_rate,
  CAST(sum(num_emails_clicked) AS DOUBLE) / NULLIF(CAST(sum(num_emails_opened) AS DOUBLE), 0) AS email_click_through_rate
FROM leads WHERE utm_campaign IS NOT NULL
GROUP BY utm_campaign, utm_source, traffic, utm_medium
"""

TEAM_PERFORMANCE_SQL = f"""
WITH {leads_cte(TEAM_COLUMNS)},
grouped AS (
  SELECT created_at, team_id, contact_owner_id, traffic,
    count(DISTINCT contact_id) AS total_leads,
    count(DISTINCT CASE WHEN lead_status = 'Retained' THEN contact_id END) AS leads_converted,
    count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END) AS leads_lost,
    avg({_days('created_at', 'updated_at')}) AS avg_lead_conversion_time,
    avg({_days('created_at', 'CAST(last_activity_date AS TIMESTAMPTZ)')}) AS avg_lead_response_time
  FROM leads WHERE team_id IS NOT NULL
  GROUP BY created_at, team_id, contact_owner_id, traffic
)
SELECT g.created_at, CAST(hour(timezone('UTC', g.created_at)) AS INTEGER) AS hour,
  dayname(timezone('UTC', g.created_at)) AS day, g.team_id, g.contact_owner_id, g.traffic,
  g.total_leads, g.leads_converted, g.leads_lost,
  g.leads_converted::DOUBLE / g.total_leads AS conversion_rate,
  g.leads_lost::DOUBLE / g.total_leads AS loss_rate,
  g.avg_lead_conversion_time, g.avg_lead_response_time,
  o.teams AS team_name, o."firstName" AS "owner_firstName", o."lastName" AS "owner_lastName"
FROM grouped g LEFT JOIN owners o ON o.id = g.contact_owner_id
"""

CREATION_DATES_SQL = """
SELECT DISTINCT CAST(timezone('UTC', "createdAt") AS DATE) AS date
FROM contact_versions ORDER BY date DESC NULLS LAST
"""

MARKETING_PERFORMANCE_DAILY_SQL = f"""
WITH {leads_cte(DAILY_COLUMNS)}
SELECT CAST(timezone('UTC', created_at) AS DATE) AS created_date, utm_campaign, traffic,
  count(DISTINCT contact_id) AS num_leads,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END) AS num_contacts_converted,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END)::DOUBLE / count(DISTINCT contact_id) AS conversion_rate
FROM leads WHERE utm_campaign IS NOT NULL
GROUP BY 1, 2, 3
"""

TEAM_HOURLY_LEAD_VOLUME_SQL = f"""
WITH {leads_cte(HOURLY_COLUMNS)}
SELECT team_id, dayname(timezone('UTC', created_at)) AS day, CAST(hour(timezone('UTC', created_at)) AS INTEGER) AS hour,
  count(DISTINCT contact_id) AS total_leads,
  count(DISTINCT CASE WHEN lead_status = 'Retained' THEN contact_id END) AS leads_converted,
  count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END) AS leads_lost
FROM leads WHERE team_id IS NOT NULL
GROUP BY 1, 2, 3
"""

OWNER_PERFORMANCE_SQL = f"""
WITH {leads_cte(OWNER_COLUMNS)}
SELECT contact_owner_id,
  count(DISTINCT contact_id) AS total_leads,
  count(DISTINCT CASE WHEN lead_status = 'Retained' THEN contact_id END) AS leads_converted,
  count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END) AS leads_lost,
  count(DISTINCT CASE WHEN lead_status = 'Retained' THEN contact_id END)::DOUBLE / count(DISTINCT contact_id) AS conversion_rate,
  count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END)::DOUBLE / count(DISTINCT contact_id) AS loss_rate,
  avg({_days('created_at', 'updated_at')}) AS avg_lead_conversion_time,
  avg({_days('created_at', 'CAST(last_activity_date AS TIMESTAMPTZ)')}) AS avg_lead_response_time
FROM leads GROUP BY contact_owner_id
"""

CHANNEL_CONVERSION_SQL = f"""
WITH {leads_cte(CHANNEL_COLUMNS)}
SELECT traffic,
  count(DISTINCT contact_id) AS num_leads,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END) AS num_contacts_converted,
  count(DISTINCT CASE WHEN lead_status = 'Lost' THEN contact_id END) AS num_lost_leads,
  count(DISTINCT CASE WHEN lifecycle_stage = 'customer' THEN contact_id END)::DOUBLE / count(DISTINCT contact_id) AS conversion_rate
FROM leads GROUP BY traffic
"""

TEAM_RESPONSE_TIMES_SQL = f"""
WITH {leads_cte(RESPONSE_COLUMNS)}
SELECT team_id, count(DISTINCT contact_id) AS total_leads,
  count(DISTINCT CASE WHEN last_activity_date IS NOT NULL THEN contact_id END) AS leads_with_activity,
  avg({_days('created_at', 'CAST(last_activity_date AS TIMESTAMPTZ)')}) AS avg_lead_response_time
FROM leads WHERE team_id IS NOT NULL GROUP BY team_id
"""

LEAD_OWNER_ENRICHMENT_SQL = f"""
WITH {leads_cte(ENRICHMENT_COLUMNS)}
SELECT l.contact_id, l.contact_owner_id, o."firstName" AS "owner_firstName",
  o."lastName" AS "owner_lastName", o.teams AS team_name
FROM leads l LEFT JOIN owners o ON o.id = l.contact_owner_id
"""

ORPHAN_OWNER_LEADS_SQL = f"""
WITH {leads_cte(ORPHAN_COLUMNS)}
SELECT contact_id, contact_owner_id, team_id FROM leads l
WHERE contact_owner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM owners o WHERE o.id = l.contact_owner_id)
"""

SOURCE_TRAFFIC_VALUES_SQL = """
SELECT DISTINCT source_traffic FROM contact_versions
"""

TRAFFIC_CHANNEL_MAPPING_SQL = f"""
SELECT source_traffic, {_CHANNEL_CASE} AS traffic, count(*) AS versions
FROM contact_versions GROUP BY source_traffic
"""

_LATEST_TIE_BREAK = _tie_break(("createdAt", "hs_lead_status", "lifecyclestage"))

LATEST_VERSION_PER_CONTACT_SQL = f"""
SELECT id, "createdAt", "updatedAt", hs_lead_status, lifecyclestage, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "updatedAt" DESC NULLS LAST, {_LATEST_TIE_BREAK}) AS rn,
    count(*) OVER (PARTITION BY id) AS versions
  FROM contact_versions)
WHERE rn = 1
"""

CONTACT_VERSION_COUNTS_SQL = """
SELECT id, sum(copies)::BIGINT AS versions, count(*) AS distinct_versions,
  min("updatedAt") AS first_updated, max("updatedAt") AS last_updated
FROM (SELECT *, count(*) AS copies FROM contact_versions GROUP BY ALL)
GROUP BY id
"""

DUPLICATE_VERSION_AUDIT_SQL = """
SELECT id, "updatedAt", copies FROM (SELECT *, count(*) AS copies FROM contact_versions GROUP BY ALL)
WHERE copies > 1
"""

INTEGER_TEXT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
  count(*) FILTER (WHERE {c} IS NOT NULL AND NOT (regexp_full_match({c}, '[+-]?[0-9]+') AND TRY_CAST({c} AS BIGINT) IS NOT NULL)) AS bad_rows
FROM contact_versions"""
    for c in ("num_notes", "hs_email_open", "hs_email_click", "num_contacted_notes")
)

STATUS_VALUE_PROFILE_SQL = """
SELECT 'hs_lead_status' AS field, hs_lead_status AS value, count(*) AS versions,
  lower(trim(hs_lead_status)) AS normalized FROM contact_versions GROUP BY hs_lead_status
UNION ALL
SELECT 'lifecyclestage', lifecyclestage, count(*), lower(trim(lifecyclestage))
FROM contact_versions GROUP BY lifecyclestage
"""

OWNER_DIMENSION_CHECK_SQL = """
SELECT id, sum(copies)::BIGINT AS owner_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM owners GROUP BY ALL)
GROUP BY id HAVING sum(copies) > 1
"""

OWNER_TEAM_ROLLUP_SQL = f"""
WITH {leads_cte(TEAM_NAME_COLUMNS)},
owner_teams AS (SELECT id, unnest(CASE WHEN teams IS NULL OR len(teams) = 0 THEN [NULL] ELSE teams END) AS team_name FROM owners),
per_team AS (
  SELECT DISTINCT o.team_name, l.contact_id, l.lead_status, l.lifecycle_stage
  FROM leads l LEFT JOIN owner_teams o ON o.id = l.contact_owner_id)
SELECT team_name, count(*) AS total_leads,
  count(*) FILTER (WHERE lifecycle_stage = 'customer') AS customers,
  count(*) FILTER (WHERE lead_status = 'Retained') AS leads_converted,
  count(*) FILTER (WHERE lead_status = 'Lost') AS leads_lost
FROM per_team GROUP BY team_name
"""

CAMPAIGN_MEDIUM_VARIANTS_SQL = f"""
WITH {leads_cte(MEDIUM_COLUMNS)},
counted AS (
  SELECT utm_campaign, utm_medium, lower(trim(utm_medium)) AS normalized_medium, count(*) AS leads
  FROM leads WHERE utm_campaign IS NOT NULL GROUP BY utm_campaign, utm_medium)
SELECT utm_campaign, utm_medium, normalized_medium, leads,
  count(*) OVER (PARTITION BY utm_campaign, normalized_medium) AS variants,
  leads::DOUBLE / sum(leads) OVER (PARTITION BY utm_campaign) AS share_of_campaign
FROM counted
"""


CAMPAIGN_SOURCE_VARIANTS_SQL = f"""
WITH current AS (
  SELECT DISTINCT id, utm_campaign, utm_source, source_traffic
  FROM (SELECT * FROM contact_versions WHERE "createdAt" IS NOT NULL QUALIFY rank() OVER (PARTITION BY id ORDER BY "updatedAt" DESC NULLS LAST) = 1)
  WHERE utm_campaign IS NOT NULL
),
texts AS (
  SELECT id, utm_campaign, 'utm_source' AS field, utm_source AS value,
    lower(trim(utm_source, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS normalized FROM current
  UNION ALL
  SELECT id, utm_campaign, 'source_traffic', source_traffic, {_CHANNEL_CASE} FROM current
)
SELECT utm_campaign, field, value, normalized, count(DISTINCT id) AS leads,
  count(*) OVER (PARTITION BY utm_campaign, field, normalized) AS variants,
  count(DISTINCT id) / (SELECT count(DISTINCT id) FROM current c WHERE c.utm_campaign = t.utm_campaign) AS share
FROM texts t GROUP BY utm_campaign, field, value, normalized
"""

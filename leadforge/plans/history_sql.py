"""Reference SQL (DuckDB dialect) stating what each history job returns."""

_PERIODS = """
instants AS (
  SELECT id, "updatedAt" AS ts, hs_lead_status AS s, lifecyclestage AS l, hubspot_owner_id AS o, hubspot_team_id AS t
  FROM contact_versions WHERE "updatedAt" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, "updatedAt" ORDER BY s DESC NULLS LAST, l DESC NULLS LAST, o DESC NULLS LAST, t DESC NULLS LAST) = 1
),
begins AS (
  SELECT * FROM instants
  WINDOW w AS (PARTITION BY id ORDER BY ts)
  QUALIFY lag(ts) OVER w IS NULL OR lag(s) OVER w IS DISTINCT FROM s OR lag(l) OVER w IS DISTINCT FROM l
    OR lag(o) OVER w IS DISTINCT FROM o OR lag(t) OVER w IS DISTINCT FROM t
),
periods AS (
  SELECT id AS contact_id, s AS lead_status, l AS lifecycle_stage, o AS contact_owner_id, t AS team_id, ts AS valid_from,
    lead(ts) OVER (PARTITION BY id ORDER BY ts) AS valid_to
  FROM begins
)"""

CONTACT_STATUS_HISTORY_SQL = f"WITH {_PERIODS} SELECT * FROM periods"

TEAM_BACKLOG_HISTORY_SQL = f"""
WITH {_PERIODS},
days AS (
  SELECT CAST(unnest(generate_series(
    CAST(CAST(timezone('UTC', min(valid_from)) AS DATE) AS TIMESTAMP), CAST(CAST(timezone('UTC', max(valid_from)) AS DATE) AS TIMESTAMP),
    INTERVAL 1 DAY)) AS DATE) AS day
  FROM periods
)
SELECT day, team_id, lead_status, count(*) AS contacts
FROM days JOIN periods
  ON timezone('UTC', valid_from) < day + INTERVAL 1 DAY AND (valid_to IS NULL OR timezone('UTC', valid_to) >= day + INTERVAL 1 DAY)
GROUP BY ALL
"""

CAMPAIGN_ATTRIBUTION_SQL = """
WITH won AS (
  SELECT id, min("updatedAt") AS ts FROM contact_versions WHERE lifecyclestage = 'customer' AND "updatedAt" IS NOT NULL GROUP BY id
),
touches AS (
  SELECT DISTINCT v.id, v.utm_campaign, v."updatedAt" AS ts
  FROM contact_versions v JOIN won USING (id) WHERE v.utm_campaign IS NOT NULL AND v."updatedAt" <= won.ts
),
ends AS (SELECT id, min(ts) AS lo, max(ts) AS hi, count(DISTINCT utm_campaign) AS n FROM touches GROUP BY id),
firsts AS (SELECT t.id, utm_campaign, 1.0 / count(*) OVER (PARTITION BY t.id) AS c FROM touches t JOIN ends e ON t.id = e.id AND ts = lo),
lasts AS (SELECT t.id, utm_campaign, 1.0 / count(*) OVER (PARTITION BY t.id) AS c FROM touches t JOIN ends e ON t.id = e.id AND ts = hi),
shared AS (SELECT DISTINCT t.id, utm_campaign, 1.0 / n AS c FROM touches t JOIN ends e ON t.id = e.id)
SELECT utm_campaign, count(*) AS customers,
  coalesce((SELECT sum(c) FROM firsts f WHERE f.utm_campaign = s.utm_campaign), 0) AS first_touch,
  coalesce((SELECT sum(c) FROM lasts f WHERE f.utm_campaign = s.utm_campaign), 0) AS last_touch,
  sum(c) AS linear
FROM shared s GROUP BY utm_campaign
"""

LEAD_CONVERSION_COHORTS_SQL = """
WITH contacts AS (
  SELECT id, min("createdAt") AS created, min("updatedAt") FILTER (WHERE lifecyclestage = 'customer') AS converted
  FROM contact_versions GROUP BY id HAVING min("createdAt") IS NOT NULL
)
SELECT CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS cohort_month,
  CAST(date_trunc('month', timezone('UTC', converted)) AS DATE) AS conversion_month,
  count(*) AS contacts, count(*) / sum(count(*)) OVER (PARTITION BY cohort_month) AS share
FROM contacts GROUP BY cohort_month, conversion_month
"""

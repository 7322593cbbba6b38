"""Reference SQL (DuckDB dialect) for the final results of the streaming page jobs.

A stream over the whole landing table must end where a batch reading of the same pages ends,
so each statement reads ``contact_pages`` as a table.
"""

from leadforge.plans.contacts_sql import _CHANNEL_CASE
from leadforge.plans.page_audits_sql import RECORDS_CTE, _iso

# Newest version per contact id over landed records: greatest updatedAt (NULL last), then the
# later page and record.
_NEWEST = """
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, page_id DESC, record_index DESC) = 1"""

STREAMING_LATEST_CONTACTS_SQL = f"""
WITH {RECORDS_CTE},
typed AS (
  SELECT id, page_id, record_index,
    {_iso("json_extract_string(rec, '$.createdAt')")} AS created_at,
    {_iso("json_extract_string(rec, '$.updatedAt')")} AS updated_at,
    json_extract_string(rec, '$.properties.hs_lead_status') AS hs_lead_status,
    json_extract_string(rec, '$.properties.lifecyclestage') AS lifecyclestage
  FROM timed WHERE id IS NOT NULL AND trim(id) <> '')
SELECT id, created_at AS "createdAt", updated_at AS "updatedAt", hs_lead_status, lifecyclestage, page_id
FROM typed {_NEWEST}
"""

STREAMING_MARKETING_PERFORMANCE_SQL = f"""
WITH {RECORDS_CTE},
typed AS (
  SELECT id, page_id, record_index,
    {_iso("json_extract_string(rec, '$.createdAt')")} AS created_at,
    {_iso("json_extract_string(rec, '$.updatedAt')")} AS updated_at,
    json_extract_string(rec, '$.properties.utm_campaign') AS utm_campaign,
    json_extract_string(rec, '$.properties.utm_source') AS utm_source,
    json_extract_string(rec, '$.properties.utm_medium') AS utm_medium,
    json_extract_string(rec, '$.properties.source_traffic') AS source_traffic,
    json_extract_string(rec, '$.properties.lifecyclestage') AS lifecycle_stage,
    json_extract_string(rec, '$.properties.hs_lead_status') AS lead_status,
    CAST(json_extract_string(rec, '$.properties.hs_email_click') AS BIGINT) AS clicked,
    CAST(json_extract_string(rec, '$.properties.hs_email_open') AS BIGINT) AS opened
  FROM timed WHERE id IS NOT NULL AND trim(id) <> ''),
newest AS (SELECT * FROM typed WHERE created_at IS NOT NULL {_NEWEST}),
leads AS (SELECT *, {_CHANNEL_CASE} AS traffic FROM newest)
SELECT utm_campaign, utm_source, traffic, utm_medium,
  count(*) AS num_leads,
  count(*) FILTER (WHERE lifecycle_stage = 'customer') AS num_contacts_converted,
  count(*) FILTER (WHERE lead_status = 'Lost') AS num_lost_leads,
  (count(*) FILTER (WHERE lifecycle_stage = 'customer'))::DOUBLE / count(*) AS conversion_rate,
  CAST(sum(clicked) AS DOUBLE) / NULLIF(CAST(sum(opened) AS DOUBLE), 0) AS email_click_through_rate
FROM leads WHERE utm_campaign IS NOT NULL
GROUP BY utm_campaign, utm_source, traffic, utm_medium
"""

STREAMING_LANDING_MONITOR_SQL = f"""
WITH {RECORDS_CTE},
rejected AS (
  SELECT page_id, count(*) AS n FROM timed
  WHERE json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' OR trim(id) = ''
  GROUP BY page_id),
pages AS (
  SELECT p.page_id, CAST(timezone('UTC', p.landed_at) AS DATE) AS landed_date,
    coalesce(json_array_length(p.body, '$.results'), 0) AS records,
    coalesce(r.n, 0) AS rejected,
    first_value(p.page_id) OVER (PARTITION BY p.body ORDER BY p.landed_at, p.page_id) <> p.page_id AS replayed
  FROM contact_pages p LEFT JOIN rejected r ON r.page_id = p.page_id)
SELECT landed_date, count(*) AS pages, count(*) FILTER (WHERE records = 0) AS empty_pages,
  CAST(sum(records) AS BIGINT) AS records, CAST(sum(rejected) AS BIGINT) AS rejected,
  count(*) FILTER (WHERE replayed) AS replayed_pages
FROM pages GROUP BY landed_date
"""

RESUMABLE_PAGE_INGEST_SQL = f"""
WITH {RECORDS_CTE},
counts AS (
  SELECT page_id,
    count(*) FILTER (WHERE NOT (json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' OR trim(id) = '')) AS written,
    count(*) FILTER (WHERE json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' OR trim(id) = '') AS rejected
  FROM timed GROUP BY page_id)
SELECT p.page_id, p.landed_at, CAST(coalesce(json_array_length(p.body, '$.results'), 0) AS BIGINT) AS records,
  coalesce(c.written, 0) AS rows_written, coalesce(c.rejected, 0) AS rows_rejected
FROM contact_pages p LEFT JOIN counts c ON c.page_id = p.page_id
"""

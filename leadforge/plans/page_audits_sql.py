"""Reference SQL (DuckDB dialect) stating what the page, catalog and load-state audits return.

The input tables are views named after them. Records are the elements of each body's
``results`` array; times are compared and formatted in UTC.
"""

from leadforge.plans.page_audits import AUDIT_WINDOW, DEFAULT_FIRST_MARK, DEFAULT_UNTIL, REPORT_PROPERTIES

_ISO = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})"


def _ts(value) -> str:
    return f"TIMESTAMPTZ '{value.strftime('%Y-%m-%d %H:%M:%S')}+00'"


def _iso(expr: str) -> str:
    """ISO-8601 text with a zone -> instant, else NULL."""
    return f"CASE WHEN regexp_full_match({expr}, '{_ISO}') THEN TRY_CAST({expr} AS TIMESTAMPTZ) END"


def _change(expr: str) -> str:
    """Change-time text: all digits are epoch milliseconds, else an ISO instant."""
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN make_timestamptz(TRY_CAST({expr} AS BIGINT) * 1000) "
        f"ELSE {_iso(expr)} END"
    )


# One row per record occurrence with its JSON text and change-time text.
RECORDS_CTE = f"""
recs AS (
  SELECT p.page_id, p.landed_at, CAST(t.i AS INTEGER) AS record_index,
    json_extract(p.body, '$.results[' || t.i || ']') AS rec
  FROM contact_pages p,
    LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(p.body, '$.results'), 0) AS BIGINT))) AS i) t
),
timed AS (
  SELECT *, json_extract_string(rec, '$.id') AS id,
    json_extract_string(rec, '$.properties.hs_lastmodifieddate') AS raw_change,
    {_change("json_extract_string(rec, '$.properties.hs_lastmodifieddate')")} AS change_time
  FROM recs
)"""

# The contacts mark of the saved state: latest saved row, ties to the greatest mark.
MARKS_CTE = f"""
parsed_marks AS (
  SELECT target, after, saved_at, {_change("mark")} AS mark FROM load_marks
),
current_marks AS (
  SELECT target, mark, after, saved_at FROM parsed_marks
  QUALIFY row_number() OVER (PARTITION BY target ORDER BY saved_at DESC NULLS LAST, mark DESC NULLS LAST, after ASC NULLS LAST) = 1
),
contacts_mark AS (SELECT max(mark) AS mark FROM current_marks WHERE target = 'contacts')"""

REJECTED_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index,
  CASE WHEN json_type(rec, '$.id') IS NULL THEN 'missing id'
       WHEN json_type(rec, '$.id') = 'NULL' THEN 'null id'
       ELSE 'empty id' END AS reason
FROM timed
WHERE json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' OR trim(id) = ''
"""

CHANGE_TIME_NORMALIZATION_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index, raw_change AS raw, change_time,
  epoch_ms(change_time) AS change_millis,
  strftime(timezone('UTC', change_time), '%Y-%m-%dT%H:%M:%S.%gZ') AS change_iso
FROM timed WHERE raw_change IS NOT NULL
"""

CHANGED_IN_WINDOW_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index, id, change_time FROM timed
WHERE change_time >= {_ts(AUDIT_WINDOW[0])} AND change_time < {_ts(AUDIT_WINDOW[1])}
"""

PROPERTY_FLATTEN_SQL = f"""
WITH {RECORDS_CTE}
SELECT page_id, record_index, id,
  {_iso("json_extract_string(rec, '$.createdAt')")} AS "createdAt",
  {_iso("json_extract_string(rec, '$.updatedAt')")} AS "updatedAt",
  change_time AS hs_lastmodifieddate,
  {", ".join(f"json_extract_string(rec, '$.properties.{p}') AS {p}" for p in REPORT_PROPERTIES)}
FROM timed
"""

CURSOR_CHAIN_AUDIT_SQL = """
SELECT p.page_id, p.landed_at, p.request_after FROM contact_pages p
WHERE p.request_after IS NOT NULL AND p.request_after <> ''
  AND NOT EXISTS (
    SELECT 1 FROM contact_pages q
    WHERE json_extract_string(q.body, '$.paging.next.after') = p.request_after
      AND (q.landed_at < p.landed_at OR (q.landed_at = p.landed_at AND q.page_id < p.page_id)))
"""

LOAD_RUN_SUMMARY_SQL = """
WITH RECURSIVE parsed AS (
  SELECT page_id, landed_at, nullif(request_after, '') AS asked, nullif(json_extract_string(body, '$.paging.next.after'), '') AS handed,
    coalesce(json_array_length(body, '$.results'), 0) AS n
  FROM contact_pages),
followed AS (
  SELECT *, (SELECT q.page_id FROM parsed q WHERE q.handed = p.asked AND (q.landed_at, q.page_id) < (p.landed_at, p.page_id)
             ORDER BY q.landed_at DESC, q.page_id DESC LIMIT 1) AS follows
  FROM parsed p),
runs AS (
  SELECT page_id AS run_id, page_id FROM followed WHERE follows IS NULL
  UNION ALL
  SELECT r.run_id, f.page_id FROM runs r JOIN followed f ON f.follows = r.page_id)
SELECT run_id, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS pages, CAST(sum(n) AS BIGINT) AS records,
  bool_or(page_id = run_id AND asked IS NOT NULL) AS start_missing, bool_or(handed IS NULL) AS complete
FROM runs JOIN followed USING (page_id) GROUP BY run_id
"""

REPLAYED_PAGE_AUDIT_SQL = """
WITH ranked AS (
  SELECT page_id, landed_at, coalesce(json_array_length(body, '$.results'), 0) AS records,
    first_value(page_id) OVER (PARTITION BY body ORDER BY landed_at, page_id) AS first_page_id,
    first_value(landed_at) OVER (PARTITION BY body ORDER BY landed_at, page_id) AS first_landed
  FROM contact_pages)
SELECT page_id, first_page_id, landed_at,
  CAST(trunc((epoch_us(landed_at) - epoch_us(first_landed)) / 1000000.0) AS BIGINT) AS delay_seconds,
  CAST(records AS BIGINT) AS records
FROM ranked WHERE page_id <> first_page_id
"""

PAGE_TABLE_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE},
ids AS (SELECT id, count(*) AS page_records FROM timed WHERE id IS NOT NULL AND trim(id) <> '' GROUP BY id),
tbl AS (SELECT id, count(*) AS n FROM contact_versions GROUP BY id)
SELECT i.id, i.page_records, coalesce(t.n, 0) AS table_rows, coalesce(t.n, 0) = 0 AS new_contact
FROM ids i LEFT JOIN tbl t ON t.id = i.id
"""

CURRENT_LOAD_MARKS_SQL = f"""
WITH {MARKS_CTE}
SELECT target, mark, after, saved_at FROM current_marks
"""

PROPERTY_CATALOG_SCAN_SQL = """
WITH firsts AS (
  SELECT fetched_at, position, name FROM contact_properties
  QUALIFY row_number() OVER (PARTITION BY fetched_at, name ORDER BY position) = 1),
listed AS (
  SELECT fetched_at, CAST(row_number() OVER (PARTITION BY fetched_at ORDER BY position) - 1 AS INTEGER) AS ordinal, name
  FROM firsts),
appended AS (
  SELECT fetched_at, CAST(count(*) AS INTEGER) AS ordinal, 'hs_lastmodifieddate' AS name FROM listed
  GROUP BY fetched_at HAVING count(*) FILTER (WHERE name = 'hs_lastmodifieddate') = 0)
SELECT * FROM listed UNION ALL SELECT * FROM appended
"""

COLUMN_NAME_TRUNCATION_SQL = """
WITH names AS (SELECT DISTINCT name FROM contact_properties),
cut AS (SELECT name, substring(name, 1, 63) AS column_name FROM names)
SELECT name, column_name, count(*) OVER (PARTITION BY lower(column_name)) > 1 AS collides FROM cut
"""

CHANGE_HIGH_WATER_MARK_SQL = f"""
WITH {RECORDS_CTE}, {MARKS_CTE},
in_range AS (
  SELECT t.change_time FROM timed t, contacts_mark m
  WHERE t.change_time IS NOT NULL AND (m.mark IS NULL OR t.change_time >= m.mark) AND t.change_time < {_ts(DEFAULT_UNTIL)})
SELECT m.mark AS previous_mark,
  CASE WHEN max(r.change_time) IS NULL THEN m.mark
       WHEN m.mark IS NULL THEN max(r.change_time)
       ELSE greatest(max(r.change_time), m.mark) END AS new_mark,
  count(r.change_time) AS records_counted
FROM contacts_mark m LEFT JOIN in_range r ON true
GROUP BY m.mark
"""

EXTRACTION_SLICES_SQL = f"""
WITH {RECORDS_CTE}, {MARKS_CTE},
bounds AS (SELECT coalesce(mark, {_ts(DEFAULT_FIRST_MARK)}) AS start, {_ts(DEFAULT_UNTIL)} AS until FROM contacts_mark),
slices AS (
  SELECT CAST(row_number() OVER (ORDER BY s) - 1 AS INTEGER) AS slice_index, s AS slice_start,
    least(s + INTERVAL 168 HOUR, b.until) AS slice_end
  FROM bounds b, LATERAL (SELECT unnest(range(b.start, b.until, INTERVAL 168 HOUR)) AS s) r)
SELECT s.slice_index, s.slice_start, s.slice_end, count(t.change_time) AS records
FROM slices s LEFT JOIN timed t ON t.change_time >= s.slice_start AND t.change_time < s.slice_end
GROUP BY ALL
"""

LATE_RECORD_AUDIT_SQL = f"""
WITH {RECORDS_CTE}, {MARKS_CTE},
per_landing AS (
  SELECT p.landed_at, max(t.change_time) AS landing_max
  FROM (SELECT DISTINCT landed_at FROM contact_pages) p LEFT JOIN timed t ON t.landed_at = p.landed_at
  GROUP BY p.landed_at),
seen AS (
  SELECT landed_at, max(landing_max) OVER (ORDER BY landed_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen_before
  FROM per_landing),
marks AS (
  SELECT s.landed_at,
    CASE WHEN s.seen_before IS NULL THEN m.mark WHEN m.mark IS NULL THEN s.seen_before
         ELSE greatest(s.seen_before, m.mark) END AS mark_at_landing
  FROM seen s, contacts_mark m)
SELECT t.page_id, t.record_index, t.id, t.change_time, k.mark_at_landing,
  CAST(trunc((epoch_us(k.mark_at_landing) - epoch_us(t.change_time)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM timed t JOIN marks k ON k.landed_at = t.landed_at
WHERE t.change_time IS NOT NULL AND k.mark_at_landing IS NOT NULL AND t.change_time < k.mark_at_landing
"""

# Every (record occurrence, property key) with the JSON type of its value.
_PROPERTY_VALUES = f"""
{RECORDS_CTE},
props AS (
  SELECT k AS name, json_type(json_extract(rec, '$.properties'), '$."' || k || '"') AS t
  FROM timed, LATERAL (SELECT unnest(json_keys(rec, '$.properties')) AS k))"""

PROPERTY_TYPE_INFERENCE_SQL = f"""
WITH {_PROPERTY_VALUES}
SELECT name,
  CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0
         OR count(*) FILTER (WHERE t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'BOOLEAN', 'DOUBLE')) > 0 THEN 'string'
       WHEN count(*) FILTER (WHERE t = 'DOUBLE') > 0 THEN 'double'
       ELSE 'bigint' END AS data_type,
  count(*) FILTER (WHERE t <> 'NULL') AS valued_records
FROM props GROUP BY name
"""

PROPERTY_COVERAGE_SQL = f"""
WITH {_PROPERTY_VALUES},
scan AS ({PROPERTY_CATALOG_SCAN_SQL}),
listed AS (SELECT DISTINCT name FROM scan WHERE fetched_at = (SELECT max(fetched_at) FROM contact_properties)),
carried AS (SELECT name, count(*) FILTER (WHERE t <> 'NULL') AS valued_records FROM props GROUP BY name)
SELECT coalesce(l.name, c.name) AS name, l.name IS NOT NULL AS in_catalog, coalesce(c.valued_records, 0) AS valued_records
FROM listed l FULL OUTER JOIN carried c ON c.name = l.name
"""

CATALOG_SCHEMA_REPLAY_SQL = f"""
WITH scan AS ({PROPERTY_CATALOG_SCAN_SQL}),
existing AS (
  SELECT column_name, CAST(row_number() OVER () - 1 AS INTEGER) AS position
  FROM (DESCRIBE contact_versions)),
candidates AS (
  SELECT fetched_at, ordinal, substring(name, 1, 300) AS column_name FROM scan
  WHERE lower(substring(name, 1, 300)) NOT IN (SELECT lower(column_name) FROM existing)),
added AS (
  SELECT * FROM candidates
  QUALIFY row_number() OVER (PARTITION BY lower(column_name) ORDER BY fetched_at, ordinal) = 1)
SELECT column_name, position, CAST(NULL AS TIMESTAMPTZ) AS added_at FROM existing
UNION ALL
SELECT column_name, CAST((SELECT count(*) FROM existing) + row_number() OVER (ORDER BY fetched_at, ordinal) - 1 AS INTEGER),
  fetched_at FROM added
"""

"""Reference SQL (DuckDB dialect) for the report refresh (the stored row counts equal those of
the two report statements) and for the columns the script loader creates and fills."""

from leadforge.plans.contacts_sql import MARKETING_PERFORMANCE_SQL, TEAM_PERFORMANCE_SQL
from leadforge.plans.page_audits_sql import _PROPERTY_VALUES, _iso

REPORT_REFRESH_SQL = f"""
SELECT 'marketing_performance' AS table_name, count(*) AS rows FROM ({MARKETING_PERFORMANCE_SQL})
UNION ALL
SELECT 'team_performance', count(*) FROM ({TEAM_PERFORMANCE_SQL})
"""

_LOADABLE = "NOT (json_type(rec, '$.id') IS NULL OR json_type(rec, '$.id') = 'NULL' OR trim(id) = '')"

SCRIPT_CONTACT_LOAD_SQL = f"""
WITH {_PROPERTY_VALUES},
loadable AS (SELECT * FROM timed WHERE {_LOADABLE}),
typed AS (
  SELECT name,
    CASE WHEN count(*) FILTER (WHERE t <> 'NULL') = 0
           OR count(*) FILTER (WHERE t NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'BOOLEAN', 'DOUBLE')) > 0 THEN 'string'
         WHEN count(*) FILTER (WHERE t = 'DOUBLE') > 0 THEN 'double'
         ELSE 'bigint' END AS data_type
  FROM props GROUP BY name),
filled AS (
  SELECT k AS name, count(*) FILTER (WHERE json_type(json_extract(rec, '$.properties'), '$."' || k || '"') <> 'NULL') AS n
  FROM loadable, LATERAL (SELECT unnest(json_keys(rec, '$.properties')) AS k) GROUP BY k)
SELECT 'id' AS column_name, 'string' AS data_type, (SELECT count(*) FROM loadable) AS filled_rows
UNION ALL SELECT 'createdAt', 'timestamp', (SELECT count({_iso("json_extract_string(rec, '$.createdAt')")}) FROM loadable)
UNION ALL SELECT 'updatedAt', 'timestamp', (SELECT count({_iso("json_extract_string(rec, '$.updatedAt')")}) FROM loadable)
UNION ALL
SELECT substring(t.name, 1, 63), t.data_type, coalesce(f.n, 0) FROM typed t LEFT JOIN filled f ON f.name = t.name
WHERE lower(substring(t.name, 1, 63)) NOT IN ('id', 'createdat', 'updatedat')
"""

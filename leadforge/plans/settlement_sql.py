"""Reference SQL (DuckDB dialect) stating what the settlement profiles and lookups return.

The input tables are views named after them. The least-squares fit itself has no SQL form
(its weights are the minimum-norm solution); it is checked against a dense solver instead.
"""

CASE_COLUMNS = (
    "case_id", "vehicle", "Make", "Model", "Year", "Transmission", "Engine", "Electrical", "Brakes",
    "Structural", "HVAC", "Interior", "Exterior", "Battery", "Suspension", "Powertrain", "Steering",
    "State", "filed_on", "Amount",
)
NUMERIC = ("Year", "Transmission", "Engine", "Electrical", "Brakes", "Structural", "HVAC")
FLAGS = ("Transmission", "Engine", "Electrical", "Brakes", "Structural", "HVAC")

_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in CASE_COLUMNS)

SETTLEMENT_COMPLETE_CASES_SQL = f"""
SELECT * FROM settlement_cases WHERE {_COMPLETE}
"""

SETTLEMENT_SPLIT_SQL = f"""
SELECT case_id, CASE WHEN case_id % 5 = 0 THEN 'test' ELSE 'train' END AS part, count(*) AS case_rows
FROM settlement_cases WHERE {_COMPLETE} GROUP BY case_id
"""

SETTLEMENT_AMOUNTS_BY_MAKE_SQL = """
SELECT "Make", count(*) AS cases, count("Amount") AS amount_rows, avg("Amount") AS mean_amount,
  min("Amount") AS min_amount, max("Amount") AS max_amount, sum("Amount") AS total_amount
FROM settlement_cases GROUP BY "Make"
"""

DEFECT_RATES_BY_MAKE_SQL = "SELECT \"Make\", count(*) AS cases, " + ", ".join(
    f'avg(CAST("{c}" AS DOUBLE)) AS {c.lower()}_rate' for c in FLAGS
) + " FROM settlement_cases GROUP BY \"Make\""

CASE_DUPLICATE_AUDIT_SQL = """
SELECT case_id, sum(copies)::BIGINT AS case_rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM settlement_cases GROUP BY ALL)
GROUP BY case_id HAVING sum(copies) > 1
"""

AMOUNT_YEAR_TREND_SQL = """
SELECT count(*) AS rows,
  CASE WHEN count(DISTINCT "Year") < 2 THEN NULL ELSE regr_slope("Amount", CAST("Year" AS DOUBLE)) END AS slope,
  CASE WHEN count(DISTINCT "Year") < 2 THEN NULL ELSE regr_intercept("Amount", CAST("Year" AS DOUBLE)) END AS intercept
FROM settlement_cases WHERE "Year" IS NOT NULL AND "Amount" IS NOT NULL
"""

MAKE_LEVEL_EFFECTS_SQL = """
WITH per_make AS (
  SELECT "Make", count(*) AS cases, avg("Amount") AS mean_amount
  FROM settlement_cases WHERE "Make" IS NOT NULL AND "Amount" IS NOT NULL GROUP BY "Make")
SELECT "Make", cases, mean_amount, mean_amount - avg(mean_amount) OVER () AS effect FROM per_make
"""

ALIAS_CONFLICT_CHECK_SQL = """
SELECT original_entry, count(*) AS targets, sum(n)::BIGINT AS alias_rows
FROM (SELECT original_entry, make, model, count(*) AS n FROM vehicle_aliases GROUP BY ALL)
GROUP BY original_entry HAVING count(*) > 1
"""

CASE_VEHICLE_NORMALIZATION_SQL = """
WITH pairs AS (SELECT DISTINCT original_entry, make, model FROM vehicle_aliases),
usable AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY original_entry) = 1)
SELECT c.case_id, c.vehicle, u.make, u.model, u.original_entry IS NOT NULL AS matched
FROM settlement_cases c LEFT JOIN usable u ON c.vehicle = u.original_entry
"""

WEIGHTS_NORMALIZED_VIEW_SQL = """
SELECT layout, position, "Feature", "Coefficient",
  CASE WHEN "Feature" = 'Intercept' THEN 'intercept'
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Make_') THEN 'make'
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Model_') THEN 'model'
       WHEN layout = 'prefixed' AND starts_with("Feature", 'remainder__') THEN 'numeric'
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Make_') THEN 'make'
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Model_') THEN 'model'
       ELSE 'numeric' END AS kind,
  CASE WHEN "Feature" = 'Intercept' THEN NULL
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Make_') THEN 'Make'
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Model_') THEN 'Model'
       WHEN layout = 'prefixed' AND starts_with("Feature", 'remainder__') THEN substr("Feature", 12)
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Make_') THEN 'Make'
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Model_') THEN 'Model'
       ELSE "Feature" END AS column_name,
  CASE WHEN "Feature" = 'Intercept' THEN NULL
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Make_') THEN substr("Feature", 11)
       WHEN layout = 'prefixed' AND starts_with("Feature", 'cat__Model_') THEN substr("Feature", 12)
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Make_') THEN substr("Feature", 6)
       WHEN layout <> 'prefixed' AND starts_with("Feature", 'Model_') THEN substr("Feature", 7)
       END AS level
FROM estimator_weights
"""

_TRAIN = f"SELECT * FROM settlement_cases WHERE {_COMPLETE} AND case_id % 5 <> 0"

SETTLEMENT_DESIGN_COLUMNS_SQL = f"""
WITH train AS ({_TRAIN}),
makes AS (SELECT "Make" AS level, count(*) AS n FROM train GROUP BY 1),
models AS (SELECT "Model" AS level, count(*) AS n FROM train GROUP BY 1),
features AS (
  SELECT 0 AS block, 0 AS k, 'Intercept' AS "Feature", (SELECT count(*) FROM train) AS training_rows
  UNION ALL SELECT 1, row_number() OVER (ORDER BY level), 'cat__Make_' || level, n FROM makes
  UNION ALL SELECT 2, row_number() OVER (ORDER BY level), 'cat__Model_' || level, n FROM models
  UNION ALL SELECT 3, k, 'remainder__' || c, (SELECT count(*) FROM train)
    FROM (VALUES {", ".join(f"({i + 1}, '{c}')" for i, c in enumerate(NUMERIC))}) AS t(k, c)
)
SELECT CAST(row_number() OVER (ORDER BY block, k) - 1 AS INTEGER) AS position, "Feature", training_rows
FROM features
"""

_CASE_NUMERIC_UNION = " UNION ALL ".join(
    f"SELECT rid, '{c}' AS column_name, CAST(\"{c}\" AS DOUBLE) AS value FROM cases" for c in CASE_COLUMNS
    if c not in ("case_id", "vehicle", "Make", "Model", "State", "filed_on", "Amount")
)

SETTLEMENT_SCORING_SQL = f"""
WITH w AS ({WEIGHTS_NORMALIZED_VIEW_SQL}),
cases AS (SELECT row_number() OVER () AS rid, * FROM settlement_cases),
layouts AS (SELECT DISTINCT layout FROM w),
b0 AS (SELECT layout, sum("Coefficient") AS b FROM w WHERE kind = 'intercept' GROUP BY layout),
nan_levels AS (SELECT layout, kind FROM w WHERE kind IN ('make', 'model') AND level = 'nan' GROUP BY ALL),
case_values AS ({_CASE_NUMERIC_UNION}),
numeric_terms AS (
  SELECT v.rid, n.layout,
    CASE WHEN count(*) FILTER (WHERE v.value IS NULL) > 0 THEN NULL ELSE sum(v.value * n."Coefficient") END AS s
  FROM w n JOIN case_values v ON v.column_name = n.column_name
  WHERE n.kind = 'numeric'
  GROUP BY v.rid, n.layout
),
keyed AS (
  SELECT c.rid, c.case_id, l.layout,
    CASE WHEN c."Make" IS NULL AND EXISTS (SELECT 1 FROM nan_levels x WHERE x.layout = l.layout AND x.kind = 'make') THEN 'nan' ELSE c."Make" END AS make_key,
    CASE WHEN c."Model" IS NULL AND EXISTS (SELECT 1 FROM nan_levels x WHERE x.layout = l.layout AND x.kind = 'model') THEN 'nan' ELSE c."Model" END AS model_key
  FROM cases c, layouts l
)
SELECT k.case_id, k.layout,
  coalesce(b0.b, 0.0) + coalesce(mk."Coefficient", 0.0) + coalesce(md."Coefficient", 0.0)
    + CASE WHEN nt.rid IS NULL THEN 0.0 ELSE nt.s END AS score
FROM keyed k
LEFT JOIN b0 ON b0.layout = k.layout
LEFT JOIN w mk ON mk.layout = k.layout AND mk.kind = 'make' AND mk.level = k.make_key
LEFT JOIN w md ON md.layout = k.layout AND md.kind = 'model' AND md.level = k.model_key
LEFT JOIN numeric_terms nt ON nt.rid = k.rid AND nt.layout = k.layout
"""

ALIAS_COVERAGE_BY_MAKE_SQL = f"""
WITH n AS ({CASE_VEHICLE_NORMALIZATION_SQL.replace("SELECT c.case_id, c.vehicle,", 'SELECT c.case_id, c."Make", c.vehicle,')})
SELECT "Make", count(*) AS cases, count(vehicle) AS with_vehicle,
  count(*) FILTER (WHERE matched) AS matched_cases,
  CASE WHEN count(vehicle) = 0 THEN NULL ELSE (count(*) FILTER (WHERE matched))::DOUBLE / count(vehicle) END AS match_rate
FROM n GROUP BY "Make"
"""

# Types a CSV round trip must infer, per column of the exported cases.
_CSV_TYPES = {c: ("bigint" if c in ("case_id", "Year", *FLAGS, "Interior", "Exterior", "Battery", "Suspension", "Powertrain", "Steering")
                  else "double" if c == "Amount" else "date" if c == "filed_on" else "string") for c in CASE_COLUMNS}

SETTLEMENT_CSV_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, count(*) - count(\"{c}\") AS null_rows FROM settlement_cases"
    for c, t in _CSV_TYPES.items()
)

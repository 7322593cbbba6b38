"""Reference SQL (DuckDB dialect) stating what the jobs on lead values return."""

from leadforge.plans.lead_values import DEFECT_WORDS

_DEFECTS = " + ".join(
    f"CASE WHEN contains(lower(defect_description), '{word}') THEN coalesce((SELECT w FROM weights WHERE \"Feature\" = 'remainder__{defect}'), 0) ELSE 0 END"
    for defect, word in DEFECT_WORDS.items()
)

_ESTIMATES = f"""
weights AS (SELECT "Feature", sum("Coefficient") AS w FROM estimator_weights WHERE layout = 'prefixed' GROUP BY 1),
current AS (
  SELECT * FROM contact_versions WHERE "createdAt" IS NOT NULL QUALIFY rank() OVER (PARTITION BY id ORDER BY "updatedAt" DESC NULLS LAST) = 1
),
amounts AS (
  SELECT id, CASE WHEN regexp_full_match(trim(vehicle_year), '[0-9]{{4}}') THEN
    (SELECT w FROM weights WHERE "Feature" = 'Intercept') + coalesce(a.w, 0) + coalesce(b.w, 0)
    + TRY_CAST(trim(vehicle_year) AS INTEGER) * (SELECT w FROM weights WHERE "Feature" = 'remainder__Year') + {_DEFECTS} END AS amount
  FROM current
  LEFT JOIN weights a ON a."Feature" = 'cat__Make_' || coalesce(vehicle_make, 'nan')
  LEFT JOIN weights b ON b."Feature" = 'cat__Model_' || coalesce(vehicle_model, 'nan')
),
estimates AS (SELECT id AS contact_id, max(amount) AS estimated_amount FROM amounts GROUP BY id)"""

LEAD_SETTLEMENT_ESTIMATES_SQL = f"WITH {_ESTIMATES} SELECT * FROM estimates"

OFFLINE_CONVERSION_EXPORT_SQL = f"""
WITH {_ESTIMATES},
won AS (
  SELECT id, min("updatedAt") AS won_at FROM contact_versions WHERE lifecyclestage = 'customer' AND "updatedAt" IS NOT NULL GROUP BY id
),
clicks AS (
  SELECT v.id, v.gclid, won_at FROM contact_versions v JOIN won USING (id)
  WHERE v."updatedAt" <= won_at AND v.gclid <> ''
  QUALIFY row_number() OVER (PARTITION BY v.id ORDER BY v."updatedAt" DESC, v.gclid DESC) = 1
)
SELECT gclid, min(won_at) AS converted_at, count(*) AS contacts, max(estimated_amount) AS conversion_value
FROM clicks LEFT JOIN estimates ON id = contact_id GROUP BY gclid
"""

"""Reference SQL (DuckDB dialect) stating what the jobs on people return."""

_WHITE_SPACE = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

_PERSONS = f"""
versions AS (SELECT * FROM contact_versions WHERE "createdAt" IS NOT NULL),
current AS (SELECT * FROM versions QUALIFY rank() OVER (PARTITION BY id ORDER BY "updatedAt" DESC NULLS LAST) = 1),
keys AS (
  SELECT DISTINCT id, 'email ' || lower(trim(email, {_WHITE_SPACE})) AS key FROM current WHERE trim(email, {_WHITE_SPACE}) <> ''
  UNION
  SELECT DISTINCT id, 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') FROM current WHERE regexp_replace(phone, '[^0-9]', '', 'g') <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM keys a JOIN keys b USING (key)),
reached AS (
  SELECT DISTINCT id AS a, id AS b FROM current
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a
),
persons AS (SELECT a AS contact_id, min(b) AS person_id, count(*) AS contacts FROM reached GROUP BY a)"""

CONTACT_IDENTITY_GROUPS_SQL = f"WITH RECURSIVE {_PERSONS} SELECT * FROM persons"


def _newest(column: str, name: str) -> str:
    value = f'"{column}"'
    return (
        f"(list({value} ORDER BY \"updatedAt\" DESC NULLS LAST, {value} DESC) FILTER (WHERE {value} <> ''))[1] AS {name}"
    )


PERSON_RECORDS_SQL = f"""
WITH RECURSIVE {_PERSONS}
SELECT person_id, count(DISTINCT id) AS contacts, min("createdAt") AS created_at, max("updatedAt") AS updated_at,
  coalesce(bool_or(lifecyclestage = 'customer'), false) AS customer,
  {_newest("firstname", "firstname")}, {_newest("lastname", "lastname")}, {_newest("email", "email")},
  {_newest("phone", "phone")}, {_newest("state", "state")}, {_newest("hs_lead_status", "lead_status")},
  {_newest("hubspot_owner_id", "contact_owner_id")}, {_newest("hubspot_team_id", "team_id")}
FROM current JOIN persons ON id = contact_id
GROUP BY person_id
"""

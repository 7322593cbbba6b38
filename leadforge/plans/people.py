"""People behind the contacts: one person often fills in several forms under several ids.

Contacts that share an email address or a phone number are one person, also through others. Reports
that count contacts count such a person several times; these jobs let them count people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions import trim_white_space
from leadforge.operators.graph import linked_groups
from leadforge.operators.relational import current_rows
from leadforge.session import prepare, read_table, store_step

# Column of a person's record -> contact column it is filled from.
PERSON_FIELDS = {
    "firstname": "firstname",
    "lastname": "lastname",
    "email": "email",
    "phone": "phone",
    "state": "state",
    "lead_status": "hs_lead_status",
    "contact_owner_id": "hubspot_owner_id",
    "team_id": "hubspot_team_id",
}


def contact_keys(current: DataFrame) -> DataFrame:
    """(contact_id, key): normalised email addresses and phone numbers of each contact."""
    email = F.concat(F.lit("email "), F.nullif(F.lower(trim_white_space("email")), F.lit("")))
    phone = F.concat(F.lit("phone "), F.nullif(F.regexp_replace("phone", "[^0-9]", ""), F.lit("")))
    keys = current.select(F.col("id").alias("contact_id"), F.explode(F.array(email, phone)).alias("key"))
    return keys.where("key is not null").distinct()


def contact_links(keys: DataFrame) -> DataFrame:
    """Links (a, b) that join all contacts with the same key: each one with the key's first contact.

    There is one link per contact and key, however many contacts share the key.
    """
    shared = keys.groupBy("key").agg(F.min("contact_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    return keys.join(shared, "key").select("a", F.col("contact_id").alias("b")).where("a <> b")


def persons(current: DataFrame) -> DataFrame:
    """(contact_id, person_id) of every contact; a person is named by the least id among its contacts."""
    groups = linked_groups(contact_links(contact_keys(current)))
    contacts = current.select(F.col("id").alias("contact_id")).distinct()
    return contacts.join(groups.withColumnRenamed("node", "contact_id"), "contact_id", "left").select(
        "contact_id", F.coalesce("group", "contact_id").alias("person_id")
    )


def contact_identity_groups(raw: DataFrame) -> DataFrame:
    """Every contact with its person and how many contacts that person has."""
    found = store_step(persons(current_rows(raw, ["email", "phone"])), "persons")
    sizes = found.groupBy("person_id").agg(F.count("*").alias("contacts"))
    return found.join(sizes, "person_id").select("contact_id", "person_id", "contacts")


def newest_text(column: str) -> Column:
    """The text of the newest row that has one; the greatest of equally new ones."""
    filled = F.when(F.col(column) != "", F.struct("updatedAt", column))
    return F.max(filled)[column]


def person_records(raw: DataFrame) -> DataFrame:
    """One record per person: each field from the newest row of any of its contacts that fills it."""
    current = current_rows(raw, ["lifecyclestage", *PERSON_FIELDS.values()])
    rows = current.join(persons(current).withColumnRenamed("contact_id", "id"), "id")
    is_customer = F.coalesce(F.col("lifecyclestage") == "customer", F.lit(False))
    return rows.groupBy("person_id").agg(
        F.count_distinct("id").alias("contacts"),
        F.min("createdAt").alias("created_at"),
        F.max("updatedAt").alias("updated_at"),
        F.bool_or(is_customer).alias("customer"),
        *(newest_text(source).alias(name) for name, source in PERSON_FIELDS.items()),
    )


def contact_identity_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts that are the same person, by shared email addresses and phone numbers."""
    return contact_identity_groups(read_table(prepare(spark), data_dir, "contact_versions"))


def person_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All contacts of each person merged into one record."""
    return person_records(read_table(prepare(spark), data_dir, "contact_versions"))

"""What leads are worth: how likely they convert, what they could bring, and whom to call first."""

from __future__ import annotations

import posixpath

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadforge.functions import classify_channel, trim_white_space
from leadforge.operators.relational import current_rows, deal_in_order
from leadforge.plans.history import conversions
from leadforge.session import new_work_dir, prepare, read_table, store_step
from leadforge.sources.files import write_csv

# Penalty on the sum of squared weights, beside the mean log loss.
WEIGHT_PENALTY = 0.0005

# Defect column of the estimator -> word that mentions the defect in a lead's description.
DEFECT_WORDS = {
    "Transmission": "transmission",
    "Engine": "engine",
    "Electrical": "electrical",
    "Brakes": "brake",
    "Structural": "structural",
    "HVAC": "hvac",
}
CLOSED_STATUSES = ("Retained", "Lost")
EVERY_LEVEL = (1 << 31) - 1


def is_customer() -> Column:
    return F.coalesce(F.col("lifecyclestage") == "customer", F.lit(False))


def attribution_levels(raw: DataFrame) -> DataFrame:
    """(contact_id, part, converted, levels): each contact's marketing attribution as a set of texts.

    ``levels`` names every value of its current rows with its field; a missing value is a level too.
    """
    fields = {"utm_campaign": F.col("utm_campaign"), "utm_source": F.col("utm_source"),
              "utm_medium": F.col("utm_medium"), "traffic": classify_channel("source_traffic")}
    levels = F.array(*(F.coalesce(F.concat(F.lit(f"{name}="), value), F.lit(name)) for name, value in fields.items()))
    rows = current_rows(raw, ["utm_campaign", "utm_source", "utm_medium", "source_traffic", "lifecyclestage"])
    return rows.groupBy(F.col("id").alias("contact_id")).agg(
        F.when(F.col("id").rlike("[05]$"), "test").otherwise("train").alias("part"),
        F.bool_or(is_customer()).alias("converted"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(levels)))).alias("levels"),
    )


def lead_conversion_scores(raw: DataFrame) -> DataFrame:
    """How likely each lead becomes a customer, learned from the training part of all leads.

    Fits a penalised logistic regression on one indicator per attribution value. Leads with the
    same values are one weighted row, so the fit reads combinations of values rather than leads.
    If all training leads have the same outcome, that outcome is certain; without any training
    leads the probability is NULL.
    """
    leads = store_step(attribution_levels(raw), "lead-levels")
    train = leads.where("part = 'train'").groupBy("levels", F.col("converted").cast("double").alias("label")).agg(
        F.count("*").cast("double").alias("weight")
    )
    train = store_step(train, "lead-combinations")
    least, most = train.agg(F.min("label"), F.max("label")).first()
    columns = ["contact_id", "part", "converted"]
    if least == most:
        return leads.select(*columns, F.lit(least).cast("double").alias("probability"))
    indicators = CountVectorizer(inputCol="levels", outputCol="features", binary=True, vocabSize=EVERY_LEVEL).fit(train)
    # The library halves the penalty: its parameter is twice the factor of the squared weights.
    fit = LogisticRegression(
        weightCol="weight", regParam=2 * WEIGHT_PENALTY, standardization=False, tol=1e-10, maxIter=1000
    ).fit(indicators.transform(train))
    # A fresh fit refers to its session, which cannot be sent to executors once a write was observed in it.
    # The stored model holds the weights alone.
    path = new_work_dir(leads.sparkSession, "conversion-model")
    fit.save(path)
    fit = LogisticRegressionModel.load(path)
    scored = fit.transform(indicators.transform(leads))
    return scored.select(*columns, vector_to_array("probability")[1].alias("probability"))


def lead_settlement_estimates(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """The settlement each lead could bring, by the published coefficients with prefixed names.

    Make, model and year come from the lead's intake answers, defects from words in its description.
    A lead whose year is no four-digit number has no estimate; of several current rows the greatest
    estimate counts.
    """
    weights = weights.where("layout = 'prefixed'").groupBy("Feature").agg(F.sum("Coefficient").alias("weight"))
    names = ["Intercept", "remainder__Year", *(f"remainder__{d}" for d in DEFECT_WORDS)]
    single = {r.Feature: r.weight for r in weights.where(F.col("Feature").isin(names)).collect()}
    rows = current_rows(raw, ["vehicle_make", "vehicle_model", "vehicle_year", "defect_description"])
    for column in ("make", "model"):
        feature = F.concat(F.lit(f"cat__{column.title()}_"), F.coalesce(f"vehicle_{column}", F.lit("nan")))
        levels = weights.select(F.col("Feature").alias(f"{column}_feature"), F.col("weight").alias(column))
        rows = rows.join(levels, feature == F.col(f"{column}_feature"), "left")
    year = trim_white_space("vehicle_year")
    amount = F.lit(single.get("Intercept", 0.0)) + F.coalesce("make", F.lit(0.0)) + F.coalesce("model", F.lit(0.0))
    amount += year.try_cast("int") * single.get("remainder__Year", 0.0)
    description = F.lower("defect_description")
    for defect, word in DEFECT_WORDS.items():
        amount += F.when(description.contains(word), single.get(f"remainder__{defect}", 0.0)).otherwise(0.0)
    estimate = F.when(year.rlike("^[0-9]{4}$"), amount)
    return rows.groupBy(F.col("id").alias("contact_id")).agg(F.max(estimate).alias("estimated_amount"))


def lead_worklist(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Every owner's open leads, the most valuable first.

    A lead's value is its estimated settlement times its chance of converting. Leads are dealt out by
    owner and value together, so the list of one owner with a third of all leads is numbered by
    several tasks.
    """
    rows = current_rows(raw, ["hubspot_owner_id", "hs_lead_status", "lifecyclestage"])
    closed = is_customer() | F.coalesce(F.col("hs_lead_status").isin(*CLOSED_STATUSES), F.lit(False))
    open_leads = rows.groupBy(F.col("id").alias("contact_id")).agg(
        F.bool_or(closed).alias("closed"), F.array_distinct(F.collect_list(F.struct("hubspot_owner_id"))).alias("owners")
    ).where("not closed")
    listed = (
        open_leads.join(lead_conversion_scores(raw).select("contact_id", "probability"), "contact_id")
        .join(lead_settlement_estimates(raw, weights), "contact_id")
        .select(F.explode("owners.hubspot_owner_id").alias("contact_owner_id"), "contact_id", "probability", "estimated_amount",
                (F.col("probability") * F.col("estimated_amount")).alias("expected_amount"))
    )
    place = [F.col("contact_owner_id"), F.col("expected_amount").desc_nulls_last(), F.col("contact_id")]
    dealt = deal_in_order(listed, place)
    sizes = dealt.groupBy("contact_owner_id", "__part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("contact_owner_id").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        F.col("contact_owner_id").alias("owner"), F.col("__part").alias("part"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    here = Window.partitionBy("__part", "contact_owner_id").orderBy(*place[1:])
    numbered = dealt.withColumn("place", F.row_number().over(here))
    same = (F.col("part") == F.col("__part")) & F.col("owner").eqNullSafe(F.col("contact_owner_id"))
    return numbered.join(before, same).select(
        "contact_owner_id", "contact_id", "probability", "estimated_amount", "expected_amount",
        (F.col("place") + F.col("before")).alias("position"),
    )


def offline_conversions(raw: DataFrame, weights: DataFrame) -> DataFrame:
    """Won customers by the ad click that brought them.

    A contact's click is the last one known at its conversion. A click shared by several contacts is
    reported once, with the earliest conversion and the greatest estimated settlement.
    """
    clicks = raw.where("updatedAt is not null and gclid <> ''").select("id", "updatedAt", "gclid").distinct()
    last = (
        clicks.join(conversions(raw), "id").where("updatedAt <= converted_at")
        .groupBy("id", "converted_at").agg(F.max(F.struct("updatedAt", "gclid")).alias("last"))
    )
    values = lead_settlement_estimates(raw, weights).withColumnRenamed("contact_id", "id")
    return last.join(values, "id", "left").groupBy(F.col("last.gclid").alias("gclid")).agg(
        F.min("converted_at").alias("converted_at"), F.count("*").alias("contacts"), F.max("estimated_amount").alias("conversion_value")
    )


def offline_conversion_export(raw: DataFrame, weights: DataFrame, path: str) -> DataFrame:
    """Write the conversions as a headed CSV, replacing earlier output, and return them."""
    found = store_step(offline_conversions(raw, weights), "offline-conversions")
    write_csv(found, path)
    return found


def lead_conversion_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of converting for every current lead."""
    return lead_conversion_scores(read_table(prepare(spark), data_dir, "contact_versions"))


def lead_settlement_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated settlement of every current lead."""
    contacts = read_table(prepare(spark), data_dir, "contact_versions")
    return lead_settlement_estimates(contacts, read_table(spark, data_dir, "estimator_weights"))


def lead_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open leads of every owner in the order of their expected settlement."""
    contacts = read_table(prepare(spark), data_dir, "contact_versions")
    return lead_worklist(contacts, read_table(spark, data_dir, "estimator_weights"))


def offline_conversion_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export won customers with their ad clicks into a fresh folder."""
    contacts = read_table(prepare(spark), data_dir, "contact_versions")
    path = posixpath.join(new_work_dir(spark, "offline-conversions"), "csv")
    return offline_conversion_export(contacts, read_table(spark, data_dir, "estimator_weights"), path)

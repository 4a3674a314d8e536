"""Classification of live readings as normal, theft or fault based on load and time of day."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.rules import STATUSES
from wattwarden.functions.times import utc_date, utc_hour
from wattwarden.operators.holdout import SEED, TEST, TRAIN
from wattwarden.plans.feed.readings import deduplicate_readings, load_kw
from wattwarden.plans.models import forests
from wattwarden.plans.models.preprocessing import filter_train_rows
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import LOGS, READINGS

SCORED_LOGS = Table(LOGS.name)


def prepare_labelled_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a timestamp, load and known status, and assign the latest 20% of dates to ``test``.

    A time-based split evaluates the model as it is used in production: on unseen days.
    """
    labelled = readings.where(F.col("ts").isNotNull() & F.col("status").isin(*STATUSES))
    valid = deduplicate_readings(labelled, "status", "ts", "current_load").select(
        "reading_id", "status", "ts", load_kw()
    )
    valid = materialize(valid.where(F.col("load_kw").isNotNull()))
    dates = sorted(day for (day,) in valid.select(utc_date("ts")).distinct().collect())
    if len(dates) < 2:
        raise ValueError("Training needs usable readings of at least two dates")
    first_test_date = dates[-math.ceil(len(dates) / 5)]
    return valid.withColumn(
        "split_name", F.when(utc_date("ts") >= first_test_date, TEST).otherwise(TRAIN)
    )


def run_status_training(
    spark: SparkSession, readings_path: str, model_path: str, *, seed: int = SEED
) -> DataFrame:
    """Train and save a reading status classifier, and return its predictions for all valid readings."""
    dataset = prepare_labelled_readings(READINGS.read(spark, readings_path))
    features = _features(F.col("load_kw"))
    forest = forests.fit_forest(
        filter_train_rows(dataset).select(
            "*", forests.class_number("status", STATUSES)
        ),
        features,
        ["reading_id"],
        classes=len(STATUSES),
        trees=5,
        max_depth=8,
        seed=seed,
        featureSubsetStrategy="all",
        maxBins=128,
        minInstancesPerNode=20,
    )
    with Output(spark, model_path).commit() as commit:
        forests.save_forest(forest, commit, forests.READING_STATUS)
    return forests.with_probabilities(dataset, forest, features).select(
        "reading_id",
        "status",
        "split_name",
        forests.likeliest_class(STATUSES).alias("predicted_status"),
        F.round(F.array_max("probabilities") * 100).cast("int").alias("ml_confidence"),
    )


def run_confidence_backfill(
    spark: SparkSession, model_path: str, logs_path: str, output_path: str
) -> DataFrame:
    """Backfill missing confidence values using the saved status classifier, and write the updated log table.

    Confidence is the predicted probability of the log's recorded status, as a percentage. Existing values are
    preserved. Logs missing a timestamp, a finite load or a known status are not backfilled.
    """
    logs = LOGS.read(spark, logs_path)
    forest = forests.load_forest(spark, model_path, forests.READING_STATUS)
    is_scorable = F.isnotnull("ts") & finite_or_null("load_value").isNotNull()
    status_probability = F.get(
        "probabilities", forests.class_number("status", STATUSES).cast("int")
    )
    confidence = F.when(is_scorable, F.round(status_probability * 100).cast("int"))
    scored = forests.with_probabilities(
        logs, forest, _features(finite_or_null("load_value"))
    ).withColumns(
        {
            "predicted_status": F.when(is_scorable, forests.likeliest_class(STATUSES)),
            "filled": F.isnull("ml_confidence") & confidence.isNotNull(),
            "ml_confidence": F.coalesce("ml_confidence", confidence),
        }
    )
    scored = materialize(scored.drop("probabilities"))
    with Output(spark, output_path).commit() as commit:
        commit.replace(SCORED_LOGS, scored.select(logs.columns))
    return scored.select(
        "log_id", "status", "predicted_status", "ml_confidence", "filled"
    )


def _features(load: Column) -> Column:
    return F.array(fill_null(load, 0.0), fill_null(utc_hour("ts"), 0).cast("double"))


@query
def reading_status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's predicted status and confidence percentage."""
    return run_status_training(
        spark, READINGS.path_in(data_dir), create_scratch_folder(spark, "model")
    )


@query
def log_confidence_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's predicted status and its existing or backfilled confidence."""
    scratch_dir = create_scratch_folder(spark, "confidence")
    run_status_training(spark, READINGS.path_in(data_dir), f"{scratch_dir}/model")
    return run_confidence_backfill(
        spark, f"{scratch_dir}/model", LOGS.path_in(data_dir), f"{scratch_dir}/logs"
    )

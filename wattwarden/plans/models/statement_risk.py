"""Theft risk prediction for unrated statements, which the usage screen would otherwise show as low risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.rules import HIGH_RISK, LOW_RISK, RISKS
from wattwarden.functions.times import utc_date
from wattwarden.operators.holdout import SEED, build_stratified_split
from wattwarden.operators.ordered import (
    oldest_first,
    with_window_measures,
    previous,
    running_max,
    running_sum,
)
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.plans.models import forests
from wattwarden.plans.models.preprocessing import filter_train_rows
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.outputs import Output, Table
from wattwarden.sources.tables import STATEMENTS

UNRATED = "unrated"
# An out-of-range sentinel lets the trees split missing feature values from real ones.
MISSING_SENTINEL = -1000.0

RATED_STATEMENTS = Table(STATEMENTS.name)


def with_risk_features(statements: DataFrame) -> DataFrame:
    """Add the ``signs`` feature array: month, log-scaled units, and their differences from the meter's history.

    History (last, max and mean) covers strictly earlier statements only, so a statement without a timestamp
    has no history and is excluded from that of other statements.
    """
    units = finite_or_null("units")
    log_units = F.col("level")
    join_key = F.struct("meter_id", "ts")
    enriched = statements.withColumns(
        {"level": F.signum(units) * F.log1p(F.abs(units)), "at": join_key}
    )
    timestamped = enriched.where(F.col("ts").isNotNull())
    has_units = log_units.isNotNull().cast("int")
    windowed = with_window_measures(
        timestamped.groupBy("meter_id", "ts").agg(F.max(log_units).alias("level")),
        ["meter_id"],
        [oldest_first("ts")],
        {
            "last": previous(log_units),
            "total": running_sum(fill_null(log_units, 0.0)),
            "known": running_sum(has_units),
        },
        {
            "peak": running_max(F.col("last")),
            "usual": previous(F.try_divide("total", "known")),
        },
        sample_of=timestamped,
    )
    history = windowed.select(join_key.alias("at"), "last", "peak", "usual")
    features = [
        F.month(utc_date("ts")),
        "level",
        *(log_units - F.col(name) for name in ("last", "peak", "usual")),
    ]
    return salted_lookup_join(enriched, history, "at", spread_by="usage_id").select(
        *statements.columns,
        F.array(*(fill_null(feature, MISSING_SENTINEL) for feature in features)).alias(
            "signs"
        ),
    )


def run_risk_training(
    spark: SparkSession, statements_path: str, model_path: str, *, seed: int = SEED
) -> DataFrame:
    """Train and save a theft risk classifier on the rated statements from 80% of the meters."""
    statements = STATEMENTS.read(spark, statements_path)
    split = build_stratified_split(
        materialize(statements.select("meter_id").distinct()), "meter_id", seed=seed
    )
    split = (
        F.when(F.col("theft_risk").isin(*RISKS), split)
        .otherwise(UNRATED)
        .alias("split_name")
    )
    label = forests.class_number("theft_risk", RISKS)
    dataset = materialize(
        with_risk_features(statements).select("usage_id", split, label, "signs")
    )
    hyperparams = {"trees": 30, "max_depth": 6, "seed": seed, "minInstancesPerNode": 5}
    forest = forests.fit_forest(
        filter_train_rows(dataset), F.col("signs"), ["usage_id"], **hyperparams
    )
    with Output(spark, model_path).commit() as commit:
        forests.save_forest(forest, commit, forests.STATEMENT_RISK)
    return dataset.select("usage_id", "split_name")


def run_risk_rating(
    spark: SparkSession, model_path: str, statements_path: str, output_path: str
) -> DataFrame:
    """Backfill missing theft risk ratings using the saved classifier, and write the updated statement table.

    For backfilled rows, confidence is set to the predicted rating's probability as a percentage. Existing ratings
    are preserved, even if they are not recognised values.
    """
    statements = STATEMENTS.read(spark, statements_path)
    forest = forests.load_forest(spark, model_path, forests.STATEMENT_RISK)
    high_probability = F.col("high_probability")
    is_backfilled = F.col("filled")
    rated = materialize(
        forests.with_probabilities(
            with_risk_features(statements), forest, F.col("signs")
        )
        .select(
            *statements.columns, F.col("probabilities")[1].alias("high_probability")
        )
        .withColumn("filled", F.isnull("theft_risk"))
        .withColumns(
            {
                "theft_risk": F.coalesce(
                    "theft_risk",
                    F.when(high_probability > 0.5, HIGH_RISK).otherwise(LOW_RISK),
                ),
                "confidence": F.when(~is_backfilled, F.col("confidence")).otherwise(
                    F.round(
                        F.greatest(high_probability, 1 - high_probability) * 100
                    ).cast("int")
                ),
            }
        )
    )
    with Output(spark, output_path).commit() as commit:
        commit.replace(RATED_STATEMENTS, rated.select(statements.columns))
    return rated.select(
        "usage_id", "meter_id", "high_probability", "theft_risk", "confidence", "filled"
    )


@query
def statement_risk_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's probability of high theft risk and its existing or backfilled rating."""
    scratch_dir = create_scratch_folder(spark, "risk")
    statements_path = STATEMENTS.path_in(data_dir)
    splits = run_risk_training(spark, statements_path, f"{scratch_dir}/model")
    rated = run_risk_rating(
        spark, f"{scratch_dir}/model", statements_path, f"{scratch_dir}/statements"
    )
    return rated.join(splits, "usage_id").select(
        *rated.columns[:2], "split_name", *rated.columns[2:]
    )

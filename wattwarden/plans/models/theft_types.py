"""Theft type classification, trained on synthetic theft variants of real consumers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import finite_or_null, fill_null
from wattwarden.functions.series import array_sum
from wattwarden.operators.holdout import SEED, build_stratified_split
from wattwarden.plans.consumption.variants import THEFT_FACTORS, with_variants
from wattwarden.plans.models import forests
from wattwarden.plans.models.preprocessing import filter_train_rows
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.exports import get_export_path, label_column, read_export
from wattwarden.sources.outputs import Output, Table

THEFT_TYPES = tuple(THEFT_FACTORS)

TYPED_CASES = Table("typed_cases")


def with_shape_features(series_df: DataFrame) -> DataFrame:
    """Replace ``kwh`` with ``shape``: quantiles of consumption and of its absolute day-to-day changes.

    Each theft type scales consumption down by a different factor and adds a different amount of noise.
    Features use a log scale and only days with positive consumption, so they are robust to spikes and outages.
    """
    levels = F.col("levels")
    next_levels = F.slice(levels, 2, F.size(levels))
    abs_diffs = F.array_compact(
        F.zip_with(
            levels, next_levels, lambda level, next_level: F.abs(next_level - level)
        )
    )
    quantiles = (0.1, 0.25, 0.5, 0.75, 0.9)
    median_level = _quantile("levels", 0.5)
    features = [
        median_level,
        *(_quantile("levels", q) - median_level for q in quantiles if q != 0.5),
        *(_quantile("jumps", q) for q in quantiles),
    ]
    return (
        series_df.withColumn(
            "levels", F.transform(F.filter("kwh", lambda x: x > 0), lambda x: F.log(x))
        )
        .withColumns({"jumps": F.sort_array(abs_diffs), "levels": F.sort_array(levels)})
        .withColumn(
            "shape",
            F.array(*(fill_null(finite_or_null(feature), 0.0) for feature in features)),
        )
        .drop("kwh", "levels", "jumps")
    )


def run_type_training(
    spark: SparkSession, input_path: str, model_path: str, *, seed: int = SEED
) -> DataFrame:
    """Train and save a theft type classifier. All variants of a consumer are assigned to the same split."""
    export = read_export(spark, input_path)
    split_col = build_stratified_split(export.labels(), "cons_no", seed=seed).alias(
        "split_name"
    )
    variants_df = with_variants(export.series(), seed).select(
        "cons_no", "theft_type", split_col, "kwh"
    )
    features_df = materialize(with_shape_features(variants_df))
    forest = forests.fit_forest(
        filter_train_rows(features_df).select(
            "*", forests.class_number("theft_type", THEFT_TYPES)
        ),
        F.col("shape"),
        ["cons_no", "theft_type"],
        classes=len(THEFT_TYPES),
        trees=20,
        max_depth=8,
        seed=seed,
    )
    with Output(spark, model_path).commit() as commit:
        forests.save_forest(forest, commit, forests.THEFT_TYPE)
    return forests.with_probabilities(features_df, forest, F.col("shape")).select(
        "cons_no",
        "theft_type",
        "split_name",
        forests.likeliest_class(THEFT_TYPES).alias("predicted_type"),
    )


def run_case_typing(
    spark: SparkSession, model_path: str, input_path: str, output_path: str
) -> DataFrame:
    """Predict the theft type of each flagged consumer with the saved classifier and write the results.

    ``type_probability`` is the probability of ``likely_type`` conditional on theft. A high ``normal_probability``
    means the series shows little evidence of any type. All three are null if no day has positive consumption.
    """
    cases_df = read_export(spark, input_path).where(label_column() == 1).series()
    forest = forests.load_forest(spark, model_path, forests.THEFT_TYPE)
    features_df = with_shape_features(
        cases_df.withColumn("consuming_days", F.size(F.filter("kwh", lambda x: x > 0)))
    )
    normal_type, *theft_types = THEFT_TYPES
    prediction_cols = {
        "likely_type": forests.likeliest_class(theft_types),
        "type_probability": F.try_divide(
            F.array_max("probabilities"), array_sum(F.col("probabilities"))
        ),
        "normal_probability": F.col(normal_type),
    }
    predictions_df = (
        forests.with_probabilities(features_df, forest, F.col("shape"))
        .withColumns(
            {
                normal_type: F.col("probabilities")[0],
                "probabilities": F.slice("probabilities", 2, len(theft_types)),
            }
        )
        .withColumns(
            {
                name: F.when(F.col("consuming_days") > 0, expr)
                for name, expr in prediction_cols.items()
            }
        )
    )
    with Output(spark, output_path).commit() as commit:
        return commit.replace(
            TYPED_CASES,
            predictions_df.select("cons_no", "consuming_days", *prediction_cols),
        )


def _quantile(sorted_array_col: str, q: float) -> Column:
    return F.get(sorted_array_col, F.floor(F.size(sorted_array_col) * q).cast("int"))


@query
def theft_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier and predict each variant's theft type from its consumption series."""
    return run_type_training(
        spark, get_export_path(data_dir), create_scratch_folder(spark, "model")
    )


@query
def theft_case_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the theft type of each consumer flagged by an inspection, using a saved classifier."""
    folder = create_scratch_folder(spark, "cases")
    run_type_training(spark, get_export_path(data_dir), f"{folder}/model")
    return run_case_typing(
        spark, f"{folder}/model", get_export_path(data_dir), f"{folder}/cases"
    )

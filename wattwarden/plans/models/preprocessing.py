"""Training data preprocessing: stratified split, standard scaling, and [0, 1] sequences for recurrent models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.operators.holdout import (
    SEED,
    TEST_FRACTION,
    TRAIN,
    build_stratified_split,
)
from wattwarden.operators.scaling import MinMaxScaler, StandardScaler
from wattwarden.reporting import report
from wattwarden.session import materialize, create_scratch_folder
from wattwarden.sources.exports import Export, get_export_path, load_export, read_export
from wattwarden.sources.outputs import Output, Table

TRAINING_SEQUENCES = Table("training_sequences")


def split_name(
    labels: DataFrame, seed: int = SEED, test_share: float = TEST_FRACTION
) -> Column:
    """Return a column that randomly assigns consumers to ``train`` or ``test``, stratified by label.

    Exactly ``test_share`` (20% by default) of each label's consumers are assigned to ``test``.
    """
    return build_stratified_split(
        labels, "cons_no", "label", test_share=test_share, seed=seed
    ).alias("split_name")


def split_series(export: Export, seed: int = SEED) -> DataFrame:
    """Materialize the classifier input: series with a ``split_name`` and missing values filled with 0."""
    return materialize(
        export.series(fill=0.0).select(
            "cons_no", "label", split_name(export.labels(), seed), "kwh"
        )
    )


def prepare_train_series(export: Export, split: Column) -> DataFrame:
    """Materialize only the training rows of `split_series`, using the given `split_name` column.

    Test consumers' values are neither parsed nor materialized.
    """
    return materialize(
        filter_train_rows(
            export.series(fill=0.0).select("cons_no", "label", split, "kwh")
        )
    )


def filter_train_rows(dataset: DataFrame) -> DataFrame:
    """Filter to the training split, the only rows that scalers and models may be fitted on."""
    return dataset.where(F.col("split_name") == TRAIN)


def run_sequences(spark: SparkSession, input_path: str, output_path: str) -> Output:
    """Min-max scale each day to [0, 1] and write one univariate sequence per consumer."""
    export = read_export(spark, input_path)
    series = materialize(export.series(fill=0.0))
    scaler = MinMaxScaler.fit(series, export.days)
    timesteps = F.transform(scaler.scale("kwh"), lambda value: F.array(value))
    output = Output(spark, output_path)
    with output.commit() as commit:
        scaler.save(commit)
        sequences = commit.replace(
            TRAINING_SEQUENCES,
            series.select("cons_no", "label", timesteps.alias("features")),
        )
    values = F.flatten("features")
    summary_stats = sequences.agg(
        F.count("*").alias("sequences"),
        F.max(F.size("features")).alias("steps"),
        F.lit(1).alias("values_per_step"),
        F.min(F.array_min(values)).alias("least_value"),
        F.max(F.array_max(values)).alias("greatest_value"),
    )
    report("Training sequences", summary_stats)
    return output


def run_standard_scaling(
    spark: SparkSession, input_path: str, scaler_path: str, *, seed: int = SEED
) -> DataFrame:
    """Fit a standard scaler on the training split, save it, then reload it to scale all consumers."""
    export = read_export(spark, input_path)
    series = split_series(export, seed)
    with Output(spark, scaler_path).commit() as commit:
        StandardScaler.fit(filter_train_rows(series), export.days).save(commit)
    return series.withColumn(
        "features", StandardScaler.load(spark, scaler_path).scale("kwh")
    ).drop("kwh")


@query
def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stratified 80/20 train/test split of consumers, with exact counts per label."""
    labels = load_export(spark, data_dir).labels()
    return labels.select("*", split_name(labels))


@query
def sequence_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one univariate sequence per consumer, with each day scaled to [0, 1]."""
    output = run_sequences(
        spark, get_export_path(data_dir), create_scratch_folder(spark, "sequences")
    )
    return output.read(TRAINING_SEQUENCES)


@query
def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all consumers' daily values using statistics from the training split."""
    return run_standard_scaling(
        spark, get_export_path(data_dir), create_scratch_folder(spark, "scaler")
    )

"""Streaming inference: score consumers with the saved theft classifier as their export files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattwarden.catalog import query
from wattwarden.plans.models.preprocessing import split_name, prepare_train_series
from wattwarden.plans.models.theft import TheftModel
from wattwarden.session import create_scratch_folder
from wattwarden.sources.exports import (
    Export,
    csv_read_options,
    get_export_path,
    is_parquet,
    load_export,
    read_export,
)
from wattwarden.sources.outputs import Output, Table
from wattwarden.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    RunningJob,
    start_file_sinks,
    stream_files,
)

THEFT_SCORES = Table("theft_scores")


def start_scoring(
    spark: SparkSession,
    input_path: str,
    model_path: str,
    scaler_path: str,
    output_path: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> RunningJob:
    """Start a job that appends a theft score for every consumer in incoming export files, without refitting.

    The stream's format and schema are inferred from the files already at ``input_path``.
    """
    model = TheftModel.load(spark, model_path, scaler_path)
    export = read_export(spark, input_path)
    if is_parquet(spark, input_path):
        export_stream = stream_files(
            spark, input_path, export.wide.schema, pace, "parquet"
        )
    else:
        export_stream = stream_files(
            spark, input_path, export.wide.schema, pace, "csv", **csv_read_options()
        )
    scores = model.score(Export.of(export_stream).series(fill=0.0), export.days)
    return start_file_sinks({THEFT_SCORES: scores}, Output(spark, output_path), pace)


@query
def stream_theft_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a classifier, then use it in a streaming job to score every consumer's theft probability."""
    export = load_export(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "scoring")
    split = split_name(export.labels())
    model_path = f"{scratch_dir}/model"
    TheftModel.fit(prepare_train_series(export, split), export.days).save(
        spark, model_path, model_path
    )
    job = start_scoring(
        spark,
        get_export_path(data_dir),
        model_path,
        model_path,
        f"{scratch_dir}/scores",
    )
    return (
        job.wait()
        .read(THEFT_SCORES)
        .join(export.labels().select("cons_no", split), "cons_no")
        .select("cons_no", "label", "split_name", "theft_probability", "prediction")
    )

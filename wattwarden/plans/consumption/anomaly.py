"""First detection stage: z-score outlier detection on each consumer's mean consumption."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.catalog import query
from wattwarden.functions.numbers import fill_null, percent, stable_mean, z_score
from wattwarden.functions.series import array_mean, drop_missing
from wattwarden.operators import metrics
from wattwarden.operators.ordered import rank_small_table
from wattwarden.reporting import report
from wattwarden.session import materialize
from wattwarden.sources.exports import get_export_path, load_export, read_export

Z_THRESHOLD = 2.0
LIST_LENGTH = 10
MAX_PASSES = 10


class Baseline(NamedTuple):
    """Mean, population standard deviation, min and max of per-consumer means; all None for empty input."""

    mean: float | None
    deviation: float | None
    least: float | None
    greatest: float | None

    @classmethod
    def of(cls, means: DataFrame) -> Baseline:
        """Compute the baseline from ``mean_consumption``, weighting all consumers equally."""
        column = "mean_consumption"
        return cls(
            *means.agg(
                stable_mean(column), F.stddev_pop(column), F.min(column), F.max(column)
            ).first()
        )

    def z_score(self) -> Column:
        """Return the z-score of ``mean_consumption`` relative to this baseline."""
        return z_score(
            F.col("mean_consumption"),
            _double_literal(self.mean),
            _double_literal(self.deviation),
        )

    def flags_anyone(self, threshold: float) -> bool:
        """Return whether any consumer in the baseline has an absolute z-score above the threshold."""
        if self.mean is None:
            return False
        return (
            max(self.greatest - self.mean, self.mean - self.least)
            / (self.deviation or 1.0)
            > threshold
        )


class Scan(NamedTuple):
    """Anomaly scan result: every input row with ``mean_consumption``, ``z_score`` and ``is_anomaly``."""

    scores: DataFrame
    baseline: Baseline
    threshold: float

    def most_suspicious(
        self, length: int = LIST_LENGTH, *, absolute: bool = False
    ) -> DataFrame:
        """Return the top consumers by z-score, or by absolute z-score to include unusually low usage."""
        rounded_z = _round_for_display("z_score")
        ranked = rank_small_table(
            self._top(length, absolute), _suspicion(absolute), "rank_no"
        )
        return ranked.select(
            "rank_no",
            "cons_no",
            "label",
            _round_for_display("mean_consumption").alias("mean_consumption"),
            rounded_z.alias("z_score"),
            F.when(F.abs(rounded_z) > self.threshold, "Anomaly Detected")
            .otherwise("Normal")
            .alias("verdict"),
        )

    def summary(self, length: int = LIST_LENGTH) -> DataFrame:
        """Return the baseline, percentage flagged, and precision at ``length`` by signed and absolute z-score."""

        def precision_pct(absolute: bool) -> Column:
            return (
                self._top(length, absolute)
                .agg(F.count_if(F.col("label") == 1) * 100.0 / length)
                .scalar()
            )

        return self.scores.agg(
            F.count("*").alias("consumers"),
            _double_literal(self.baseline.mean).alias("global_mean"),
            _double_literal(self.baseline.deviation).alias("global_std"),
            F.count_if("is_anomaly").alias("flagged"),
            percent(F.count_if("is_anomaly"), F.count("*")).alias("flagged_pct"),
            precision_pct(absolute=False).alias("signed_precision_pct"),
            precision_pct(absolute=True).alias("absolute_precision_pct"),
        )

    def _top(self, length: int, absolute: bool) -> DataFrame:
        return (
            self.scores.where(F.col("z_score").isNotNull())
            .orderBy(*_suspicion(absolute))
            .limit(length)
        )


def compute_series_means(series: DataFrame) -> DataFrame:
    """Replace ``kwh`` with ``mean_consumption`` and materialize the narrow result to avoid reparsing cells."""
    non_null_series = series.withColumn("kwh", drop_missing("kwh"))
    return materialize(
        non_null_series.withColumn("mean_consumption", array_mean(F.col("kwh"))).drop(
            "kwh"
        )
    )


def scan(series: DataFrame, threshold: float = Z_THRESHOLD) -> Scan:
    """Score all series. An all-null series gets a null z-score and is excluded from the baseline."""
    means = compute_series_means(series)
    baseline = Baseline.of(means)
    scores = means.withColumn("z_score", baseline.z_score())
    return Scan(
        scores.withColumn(
            "is_anomaly", _exceeds_threshold(F.col("z_score"), threshold)
        ),
        baseline,
        threshold,
    )


def detect_outliers_iteratively(
    series: DataFrame, threshold: float = Z_THRESHOLD, max_passes: int = MAX_PASSES
) -> DataFrame:
    """Repeat the scan, excluding flagged consumers, until no outliers remain or ``max_passes`` is reached.

    A few very large consumers inflate the standard deviation and mask other outliers. Each pass runs one
    aggregation over the materialized means and keeps only its baseline, so no table is rewritten between passes.
    """
    means = compute_series_means(series.drop("label")).where(
        F.col("mean_consumption").isNotNull()
    )
    z_scores: list[Column] = []
    remaining = means
    for _ in range(max_passes):
        baseline = Baseline.of(remaining)
        z_scores.append(baseline.z_score())
        if not baseline.flags_anyone(threshold):
            break
        remaining = remaining.where(F.abs(z_scores[-1]) <= threshold)
    flagged_round = F.coalesce(
        *(
            F.when(F.abs(z) > threshold, pass_no)
            for pass_no, z in enumerate(z_scores, 1)
        )
    )
    final_z_score = F.element_at(
        F.array(*z_scores), fill_null("flagged_round", len(z_scores))
    )
    return means.withColumn("flagged_round", flagged_round).withColumn(
        "z_score", final_z_score
    )


def run_scan(
    spark: SparkSession,
    input_path: str,
    *,
    threshold: float = Z_THRESHOLD,
    length: int = LIST_LENGTH,
    absolute: bool = False,
) -> DataFrame:
    """Scan an export for anomalies, report a summary and return the most suspicious consumers."""
    if length < 1:
        raise ValueError(
            "The list of suspicious consumers must have room for at least one"
        )
    result = scan(read_export(spark, input_path).series(), threshold)
    precision_pct = F.col(
        "absolute_precision_pct" if absolute else "signed_precision_pct"
    )
    theft_count = F.round(precision_pct * length / 100).cast("int")
    report(
        "Anomaly scan",
        result.summary(length).withColumn("theft_in_list", theft_count),
        places=4,
    )
    return result.most_suspicious(length, absolute=absolute)


def _exceeds_threshold(z: Column, threshold: Column | float) -> Column:
    return fill_null(F.abs(z) > threshold, False)


def _suspicion(absolute: bool) -> list[Column]:
    return [-(F.abs("z_score") if absolute else F.col("z_score")), F.col("cons_no")]


def _round_for_display(column: str) -> Column:
    """Round half-even to four decimal places, rounding to ten first so floating-point error can't break ties."""
    return F.bround(F.bround(column, 10), 4)


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


@query
def anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers by z-score of mean consumption."""
    return run_scan(spark, get_export_path(data_dir))


@query
def absolute_anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten consumers by absolute z-score of mean consumption."""
    return run_scan(spark, get_export_path(data_dir), absolute=True)


@query
def consumer_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each consumer's z-score and anomaly flag."""
    return scan(load_export(spark, data_dir).series()).scores


@query
def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan's baseline, percentage flagged, and precision at 10 by signed and absolute z-score."""
    return scan(load_export(spark, data_dir).series()).summary()


@query
def scan_confusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan's accuracy and false positive and false negative rates at z-score thresholds 1, 2 and 3."""
    scores = scan(load_export(spark, data_dir).series()).scores
    return metrics.with_error_rates(
        metrics.confusion_by_threshold(scores, F.abs("z_score"), [1, 2, 3])
    )


@query
def scan_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scan's precision, recall and F1 for each class."""
    scores = scan(load_export(spark, data_dir).series()).scores
    predictions = scores.withColumn("prediction", F.col("is_anomaly").cast("int"))
    return metrics.classification_report(metrics.confusion_matrix(predictions))


@query
def repeated_anomaly_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the iterative scan pass that flagged each consumer, if any, and the consumer's final z-score."""
    return detect_outliers_iteratively(load_export(spark, data_dir).series())

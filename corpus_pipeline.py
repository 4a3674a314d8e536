"""Corpus pipeline: language identification, quality filtering, deduplication, source mixing and tokenization.

Each stage reads the full output of the previous one, and all but the last return the ``documents`` columns.
Every stage returns empty output for empty input, drops extra columns regardless of their names, processes texts
without truncation, and passes null or duplicate ids through.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.jaccard import drop_near_duplicates
from wattwarden.llm.language import identify_languages, learn_languages
from wattwarden.llm.mixing import plan_mix
from wattwarden.llm.quality import (
    score_quality,
    fit_quality_baselines,
    compute_text_metrics,
)
from wattwarden.llm.queries import encode_with_digests, read_table, rotating_weights
from wattwarden.session import materialize_steps

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or don't match any corpus language with enough confidence.

    This includes null and empty texts. A null ``lang`` is filled with the prediction, so the next stage scores the
    document against that language's baseline. A corpus with no labels to train on is returned unfiltered.
    """
    model = learn_languages(docs)
    if model.languages:
        docs = identify_languages(docs, model).where(
            F.col("score") >= MIN_LANGUAGE_SCORE
        )
        docs = docs.withColumn("lang", F.coalesce("lang", "lang_pred"))
    return docs.select(DOCUMENT_COLUMNS)


def keep_normal_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source.

    Null or empty texts fail the base rules. A null language or source is its own group, and duplicate rows get the
    same result. Metrics are computed twice, for fitting and for scoring, to avoid shuffling or rewriting the texts.
    """
    metrics_df = compute_text_metrics(docs.select(DOCUMENT_COLUMNS))
    return (
        score_quality(metrics_df, fit_quality_baselines(metrics_df))
        .where("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster (nulls last).

    Duplicate rows collapse to one. Texts that are null or have no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight into shuffled shards, using each document at most three times.

    The null source sorts last, duplicate rows count as separate documents, and texts without words are never sampled.
    """
    return (
        plan_mix(docs.select(DOCUMENT_COLUMNS), rotating_weights)
        .rows()
        .select(DOCUMENT_COLUMNS)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and add audit digests of the token ids and decoded text. A null text has no tokens."""
    return encode_with_digests(docs)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_normal_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    steps = (partial(stage, spark, sf_dir=sf_dir) for _, stage in PIPELINE_STAGES)
    return materialize_steps(read_table(spark, sf_dir, "documents"), steps)

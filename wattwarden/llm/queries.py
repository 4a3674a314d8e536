"""Queries that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.bpe import round_trip
from wattwarden.llm.digests import (
    EMPTY_SHA256,
    prepare_digest_columns,
    concat_sha256_by_key,
)
from wattwarden.llm.jaccard import jaccard_join
from wattwarden.llm.language import identify_languages, learn_languages
from wattwarden.llm.main_text import extract_main_text
from wattwarden.llm.mixing import plan_mix
from wattwarden.llm.packing import pack_documents
from wattwarden.llm.prefix_forest import nearest_neighbours
from wattwarden.llm.prefix_trie import NODE_COLUMNS, build_trie
from wattwarden.llm.quality import (
    score_quality,
    fit_quality_baselines,
    compute_text_metrics,
)
from wattwarden.llm.repair import repair_conversations, repair_report
from wattwarden.llm.token_counts import Tokenizer, count_tokens
from wattwarden.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from wattwarden.llm.window_cuts import WindowCosts
from wattwarden.session import materialize, create_scratch_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "word_bpe_49k.json"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
PACKING_COSTS = WindowCosts(
    CONTEXT_TOKENS, unpadded_lengths=tuple(1 << power for power in range(11))
)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``conversations``, ``embeddings`` or ``pages`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.where("vec_id % 20 = 0"), k=20)


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by matching its URL and aliases against `URL_RULES`."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    return encode_with_digests(read_table(spark, data_dir, "documents")).drop("ids")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_tokens, ids_sha256, decoded_sha256, ids``, hashing ids as little-endian 32-bit integers."""
    return round_trip(docs.select("doc_id", "text"), RANKS_FILE).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the context limit. Starts with an empty cache."""
    tokenizer = Tokenizer.load(COUNTING_TOKENIZER_FILE, by_words=True)
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer,
        create_scratch_folder(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text metrics and score them against the baseline for its language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    metrics = materialize(compute_text_metrics(docs).drop("text"))
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    scored = score_quality(metrics, fit_quality_baselines(metrics))
    return scored.select("doc_id", *metric_cols, "base_failed", "kept", "distance")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = learn_languages(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return (
        jaccard_join(read_table(spark, data_dir, "documents"))
        .classes()
        .select("doc_id", "class_id", "n_links")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized data mix weighted by `rotating_weights`."""
    return plan_mix(
        read_table(spark, data_dir, "documents"), rotating_weights
    ).accounts()


def build_repair_report_with_digests(
    turns: DataFrame, conversations: DataFrame
) -> DataFrame:
    """Build the `repair_report` for each ``conv_id`` in ``conversations``, with a digest of its repaired ``role:text`` lines.

    Conversations without turns get zero counts, an empty audit and the digest of the empty string.
    """
    segments = repair_conversations(turns)
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)),
        "\n",
    )
    segments = materialize(
        segments.withColumns(prepare_digest_columns(F.col("is_whole"), lines)).drop(
            "turns"
        )
    )
    digests = concat_sha256_by_key(
        segments, "conv_id", "segment", "\n"
    ).withColumnRenamed("sha256", "repaired_sha256")
    report = repair_report(segments).join(digests, "conv_id")
    full_report = (
        conversations.select("conv_id").distinct().join(report, "conv_id", "left")
    )
    return full_report.fillna(0, report.columns[1:]).fillna(
        {"audit": "", "repaired_sha256": EMPTY_SHA256}
    )


def build_trie_with_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the `build_trie` nodes, each with a digest of the sorted ids of the conversations that end at it."""
    trie = build_trie(turns, conversations)
    # Pre-aggregate ids into blocks to keep the row count low for nodes where many conversations end.
    blocks = trie.ends.groupBy("ending", F.shiftright("conv_id", 12).alias("block"))
    parts = blocks.agg(
        F.array_join(
            F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
        ).alias("part")
    )
    digests = concat_sha256_by_key(
        parts.withColumns(prepare_digest_columns(F.lit(False), F.col("part"))),
        "ending",
        "block",
        ",",
    )
    # Most nodes have a null ending. Give them unique join keys to avoid skewing them into one task.
    join_key = F.coalesce("ending", F.concat_ws(" ", "conv_id", "depth").cast("binary"))
    nodes = trie.nodes.withColumn("ending", join_key).join(digests, "ending", "left")
    return nodes.select(
        *NODE_COLUMNS, F.coalesce("sha256", F.lit(EMPTY_SHA256)).alias("ends_sha256")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of up to 2,048 tokens and return each piece's position and token id checksum."""
    docs = read_table(spark, data_dir, "documents")
    pieces = pack_documents(
        docs, PACKING_TOKENIZER_FILE, END_OF_DOCUMENT_ID, PACKING_COSTS
    )
    checksum = F.crc32("packed_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def rotating_weights(sources: Sequence[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [index % 3 + 1 for index in range(len(sources))]

"""Count tokens using a cache keyed by content digest and tokenizer digest.

A corpus is recounted after every filter and every new crawl, but most of its texts do not change. The cache
lookup joins on digests only, each uncached text is encoded once, and the new counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import PurePath

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattwarden.llm.joins import deduplicate_by_key
from wattwarden.llm.tasks import (
    BoundedCache,
    make_arrow_udf,
    digest,
    broadcast_lazy_object,
    read_tokenizer,
    sanitize_text,
)
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize
from wattwarden.sources import files

LIBRARIES = {".json": "tokenizers", ".model": "sentencepiece"}
CACHE_SCHEMA = "content_digest binary, n_tokens bigint"
REMEMBERED_WORDS = 1_000_000

_SPACING_PROBE = "  It's 42  words,\tor\r\nso .\x0b\x0c\n\n end "


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer file. ``by_words`` means a text's token count equals the sum of its per-word counts."""

    library: str
    content: bytes
    by_words: bool

    @classmethod
    def load(cls, path: str, *, by_words: bool = False) -> Tokenizer:
        """Read a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file.

        Set ``by_words`` if the tokenizer splits on whitespace and discards it. Texts that differ only in whitespace
        then share a cache entry, and frequent words are encoded once. The flag is validated against a sample text.
        """
        if (suffix := PurePath(path).suffix) not in LIBRARIES:
            raise ValueError(f"{path} is no {' or '.join(LIBRARIES)} tokenizer")
        tokenizer = cls(LIBRARIES[suffix], read_tokenizer(path), by_words)
        if by_words:
            counter = _build_token_counter(
                tokenizer.library, tokenizer.content, by_words=False
            )
            if counter(_SPACING_PROBE) != sum(map(counter, _SPACING_PROBE.split())):
                raise ValueError(
                    f"{path} gives white space tokens of its own, so it can't count by words"
                )
        return tokenizer

    @property
    def version(self) -> str:
        """A digest of everything that affects token counts: the file, the library version and the normalisation."""
        config = f"{self.library} {metadata.version(self.library)} by_words={self.by_words}\n"
        return hashlib.sha256(config.encode() + self.content).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if doing so cannot change the token count."""
        return (
            F.trim(F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " "))
            if self.by_words
            else text
        )


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    cache_path: str,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` (true on a cache hit) for each row of ``docs``.

    Full texts are counted, without added special tokens, truncation or padding. Null text is treated as empty.
    Ids are passed through, so rows with null or duplicate ids are preserved. Extra columns are ignored.

    The cache is an append-only Parquet directory partitioned by tokenizer version and created on first use. It
    supports one writer at a time. An interrupted run leaves valid entries, and duplicate entries are allowed.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_path}/tokenizer_digest={tokenizer.version}"
    texts_df = docs.select(
        F.col(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    key = digest(tokenizer.normalised(F.col("text")))
    keyed_df = materialize(
        texts_df.select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            key.alias("key"),
        )
    )

    key_counts_df = keyed_df.groupBy("key").agg(F.count("*").alias("copies"))
    cache_by_key = _read_cache(spark, partition_path).groupBy(
        F.col("content_digest").alias("key")
    )
    lookup_df = materialize(
        key_counts_df.join(
            cache_by_key.agg(F.min("n_tokens").alias("n_tokens")), "key", "left"
        )
    )
    counts_df = lookup_df.where("n_tokens IS NOT NULL").select(
        "key", "n_tokens", F.lit(True).alias("cached")
    )

    if not lookup_df.where("n_tokens IS NULL").isEmpty():
        misses_df = deduplicate_by_key(
            texts_df.select("text"),
            key,
            lookup_df.withColumn("wanted", F.isnull("n_tokens")),
        )
        new_counts_df = materialize(
            misses_df.select(
                "key", _count(spark, tokenizer, F.col("row.text")).alias("n_tokens")
            )
        )
        new_counts_df.withColumnRenamed("key", "content_digest").write.mode(
            "append"
        ).parquet(partition_path)
        counts_df = counts_df.unionByName(
            new_counts_df.withColumn("cached", F.lit(False))
        )
    return salted_lookup_join(keyed_df, counts_df, "key", spread_by="doc_id").select(
        "doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cache(spark: SparkSession, partition_path: str) -> DataFrame:
    if files.exists(spark, partition_path):
        return spark.read.schema(CACHE_SCHEMA).parquet(partition_path)
    return spark.createDataFrame([], CACHE_SCHEMA).limit(0)


def _count(spark: SparkSession, tokenizer: Tokenizer, text: Column) -> Column:
    get_counter = broadcast_lazy_object(
        spark,
        _build_token_counter,
        tokenizer.library,
        tokenizer.content,
        tokenizer.by_words,
    )
    return make_arrow_udf(
        spark,
        lambda texts: pa.array(map(get_counter(), texts.to_pylist()), pa.int64()),
        "long",
    )(text)


def _build_token_counter(
    library: str, content: bytes, by_words: bool
) -> Callable[[str], int]:
    if by_words:
        counter = _build_token_counter(library, content, by_words=False)
        word_cache = BoundedCache(lambda word: counter(word.decode()), REMEMBERED_WORDS)
        return lambda text: sum(map(word_cache.__getitem__, text.encode().split()))
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(processor.encode(text))
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    return lambda text: len(model.encode(text, add_special_tokens=False))

"""SHA-256 digests of multi-part texts that may be too large to fit in a task's memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.llm.tasks import map_partition_rows

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def prepare_digest_columns(is_single_part: Column, text: Column) -> dict[str, Column]:
    """Build the input columns for `concat_sha256_by_key`. Single-part texts are hashed before the shuffle."""
    return {
        "part": F.when(~is_single_part, text),
        "sha256": F.when(is_single_part, F.sha2(text, 256)),
    }


def concat_sha256_by_key(
    parts: DataFrame, key_col: str, order_col: str, separator: str
) -> DataFrame:
    """Return ``sha256`` per key: the hex digest of its non-empty parts in ``order_col`` order, joined by ``separator``.

    SHA-256 can't be computed from partial digests, so each key's parts are streamed through one task, one at a time.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256()
            prefix = ""
            precomputed_digest = None
            for _, _, part, precomputed_digest in group:
                if part:
                    hasher.update((prefix + part).encode())
                    prefix = separator
            yield key, precomputed_digest or hasher.hexdigest()

    sorted_parts = (
        parts.select(key_col, order_col, "part", "sha256")
        .repartition(key_col)
        .sortWithinPartitions(key_col, order_col)
    )
    return map_partition_rows(
        sorted_parts, hash_partition, sorted_parts.select(key_col, "sha256").schema
    )

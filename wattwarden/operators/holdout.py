"""Stratified train/test splits with exact sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.operators.ordered import group_total, with_window_measures, position

TRAIN, TEST = "train", "test"
TEST_FRACTION = 0.2
SEED = 42


def build_stratified_split(
    df: DataFrame,
    id_col: str,
    label_col: str | None = None,
    *,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> Column:
    """Build an expression that assigns each row to a split, with exactly ``test_share`` of each label in test.

    Rows are ranked by a seeded hash of their unique ID, and only the cutoff for each label is collected.
    The expression compares a row with that cutoff, so applying it shuffles no wide rows, also works on
    a stream, and gives the same split regardless of input order or partitioning.
    """
    if not test_share:
        return F.lit(TRAIN)
    group_cols = [label_col] if label_col else []
    id_hash = F.xxhash64(F.lit(seed), id_col)
    ranked_df = with_window_measures(
        df.select(id_col, *group_cols),
        group_cols,
        [id_hash, F.col(id_col)],
        {"_rank": position(), "_all": group_total(F.lit(1))},
    )
    cutoffs_df = ranked_df.where(F.col("_rank") == F.round(F.col("_all") * test_share))
    in_test = F.lit(False)
    for cutoff in cutoffs_df.withColumn("_draw", id_hash).collect():
        within_cutoff = (id_hash < cutoff["_draw"]) | (
            (id_hash == cutoff["_draw"]) & (F.col(id_col) <= cutoff[id_col])
        )
        in_test |= (
            within_cutoff & (F.col(label_col) == cutoff[label_col])
            if label_col
            else within_cutoff
        )
    return F.when(in_test, TEST).otherwise(TRAIN)

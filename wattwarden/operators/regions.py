"""Connected-component labelling of grid cells.

Cells are merged within small square tiles first. Only the cells on a tile's border can be adjacent to
another tile, so only they continue to the next level, whose tiles are sixteen times wider. A region that
spans the whole grid is found in four passes, and the tile size bounds each task's input: 65,536 cells at
the first level, and the borders of 256 tiles at each later one.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattwarden.operators import kernels
from wattwarden.operators.skew import salted_lookup_join
from wattwarden.session import materialize

# Row and column indices must lie in [-GRID_RADIUS, GRID_RADIUS).
GRID_RADIUS = 1 << 18
TILE_WIDTHS = (1 << 8, 1 << 12, 1 << 16, 2 * GRID_RADIUS)

# Cell IDs are in row-major order. The padding keeps a row's last cell from being adjacent to the next row's first.
_STRIDE = 4 * GRID_RADIUS


def with_region(cells_df: DataFrame, row: str, column: str) -> DataFrame:
    """Add ``region_row``, ``region_column`` and ``region_cells`` to a table of distinct cells.

    A region is a connected component of cells that share an edge or corner (8-connectivity). It is
    identified by its first cell in row-major order.
    """
    cell_id = (
        (F.col(row).cast("bigint") + GRID_RADIUS) * _STRIDE
        + F.col(column)
        + GRID_RADIUS
    )
    indexed_df = cells_df.withColumn("cell", cell_id)
    regions_df = materialize(_find_connected_regions(indexed_df.select("cell")))
    sizes_df = regions_df.groupBy("region").agg(F.count("*").alias("region_cells"))
    region_row, region_column = _decode_coordinates("region")
    return indexed_df.join(
        salted_lookup_join(regions_df, sizes_df, "region", spread_by="cell"), "cell"
    ).select(
        *cells_df.columns,
        (region_row - GRID_RADIUS).cast("int").alias("region_row"),
        (region_column - GRID_RADIUS).cast("int").alias("region_column"),
        "region_cells",
    )


def _find_connected_regions(cells_df: DataFrame) -> DataFrame:
    row, column = _decode_coordinates("cell")
    merge = partial(kernels.merge_touching_cells, _STRIDE)
    active_df = cells_df.withColumn("part", F.col("cell"))
    levels = []
    for width in TILE_WIDTHS:
        tiled_df = active_df.withColumn(
            "tile", F.floor(row / width) * _STRIDE + F.floor(column / width)
        )
        level_df = materialize(
            tiled_df.groupBy("tile").applyInArrow(
                merge, "cell long, part long, merged long"
            )
        )
        levels.append(level_df.select("part", "merged"))
        on_border = (row % width).isin(0, width - 1) | (column % width).isin(
            0, width - 1
        )
        active_df = level_df.where(on_border).select(
            "cell", F.col("merged").alias("part")
        )

    # Propagate final labels down from the widest level, so the tile size bounds the frequency of any join key.
    labels_df = levels.pop().withColumnRenamed("merged", "region")
    for level_df in reversed(levels):
        changed_df = (
            labels_df.where(F.col("part") != F.col("region"))
            .distinct()
            .withColumnRenamed("part", "merged")
        )
        labels_df = level_df.join(changed_df, "merged", "left").select(
            "part", F.coalesce("region", "merged").alias("region")
        )
    return labels_df.withColumnRenamed("part", "cell")


def _decode_coordinates(cell_col: str) -> tuple[Column, Column]:
    return F.floor(F.col(cell_col) / _STRIDE), F.col(cell_col) % _STRIDE

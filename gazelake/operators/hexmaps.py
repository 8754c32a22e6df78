"""Hexbin maps of gaze position and pupil size.

Samples are pre-aggregated per cell before any shuffle. Each window partition in this module holds the cells of
one map, so its size is bounded by the grid.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    try_divide,
    when,
)

from gazelake.functions.gaze import gaze, is_in_region
from gazelake.functions.hexgrid import HexGrid
from gazelake.functions.statistics import clamp
from gazelake.operators.columns import stack
from gazelake.operators.distributions import describe, value_counts
from gazelake.operators.groups import join_group_stats
from gazelake.operators.sequences import EVENT_CHUNK_BITS, with_chunk
from gazelake.schemas import EYES, SESSION_KEYS
from gazelake.scratch import materialize

# Minimum share of a map's samples that a cell needs to be kept.
MIN_SHARE = 0.001

# Source column template for each pupil measure.
PUPIL_MEASURES = {"raw": "{eye}_pupil_size", "normalized": "med_{eye}_pupil_norm_fix"}

_EYE_MAP_KEYS = ["session_id", "eye"]
_PUPIL_MAP_KEYS = [*_EYE_MAP_KEYS, "measure"]


def gaze_cells(
    df: DataFrame, grid: HexGrid, eyes: Sequence[str], **extra_columns: str
) -> DataFrame:
    """Return one row per sample and eye whose gaze lies on the grid.

    ``extra_columns`` maps output names to source column templates with an ``{eye}`` placeholder.
    """
    templates = {"x": "{eye}_gaze_x", "y": "{eye}_gaze_y", **extra_columns}
    columns_by_eye = {
        eye: {
            name: col(template.format(eye=eye)) for name, template in templates.items()
        }
        for eye in eyes
    }
    x, y = col("x"), col("y")
    return (
        df.select("session_id", stack("eye", columns_by_eye))
        .where(is_in_region(grid.region, x, y))
        .select(*_EYE_MAP_KEYS, grid.cell(x, y).alias("cell_id"), *extra_columns)
    )


def filter_dense_cells(
    cells: DataFrame, grid: HexGrid, map_keys: Sequence[str], min_share: float
) -> DataFrame:
    """Add each cell's center and share of the map's samples (``hex_ncount``), then drop cells below ``min_share``."""
    metric_cols = [name for name in cells.columns if name not in (*map_keys, "cell_id")]
    share = col("count") / F.sum("count").over(Window.partitionBy(*map_keys))
    enriched_cells = cells.select(
        *map_keys,
        "cell_id",
        *grid.center(col("cell_id")),
        *metric_cols,
        share.alias("hex_ncount"),
    )
    return enriched_cells.where(col("hex_ncount") >= min_share)


def gaze_maps(
    df: DataFrame,
    grid: HexGrid,
    eyes: Sequence[str] = EYES,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Count samples per cell for each session and eye. Shares are not renormalized after dropping sparse cells."""
    cell_counts = gaze_cells(df, grid, eyes).groupBy(*_EYE_MAP_KEYS, "cell_id").count()
    return filter_dense_cells(cell_counts, grid, _EYE_MAP_KEYS, min_share)


def gaze_maps_from_counts(
    counts: DataFrame, grid: HexGrid, min_share: float = MIN_SHARE
) -> DataFrame:
    """Build :func:`gaze_maps` from a pre-aggregated ``count`` per ``eye``. Off-grid rows have a null ``cell_id``."""
    cell_counts = (
        counts.dropna(subset="cell_id")
        .groupBy(*_EYE_MAP_KEYS, "cell_id")
        .agg(F.sum("count").alias("count"))
    )
    return filter_dense_cells(cell_counts, grid, _EYE_MAP_KEYS, min_share)


def samples_in_dense_cells(
    df: DataFrame, grid: HexGrid, eye: str = "comb", min_share: float = MIN_SHARE
) -> DataFrame:
    """Return the samples in dense cells, with each cell's center, count and share. Input gaze must lie on the grid.

    A cell's statistics are replicated to each time chunk (about 15 minutes) in which it has samples. Including
    the chunk in the join key spreads a long session's hot cell across many tasks.
    """
    cell_keys = ["session_id", "cell_id"]
    binned_df = with_chunk(df, bits=EVENT_CHUNK_BITS).withColumn(
        "cell_id", grid.cell(*gaze(eye))
    )
    chunk_counts = materialize(binned_df.groupBy(*cell_keys, "chunk").count())
    dense_cells = filter_dense_cells(
        chunk_counts.groupBy(*cell_keys).agg(F.sum("count").alias("count")),
        grid,
        SESSION_KEYS,
        min_share,
    )
    return binned_df.join(
        materialize(
            join_group_stats(chunk_counts.drop("count"), dense_cells, cell_keys)
        ),
        [*cell_keys, "chunk"],
    ).drop("chunk")


def picture_maps(
    df: DataFrame, grid: HexGrid, min_share: float = MIN_SHARE
) -> DataFrame:
    """Build one map per picture, aggregated across all sessions. The input's combined gaze must lie on the grid."""
    cell_counts = df.groupBy("stimuli", grid.cell(*gaze("comb")).alias("cell_id")).agg(
        count("*").alias("count"), count_distinct("session_id").alias("session_count")
    )
    return filter_dense_cells(cell_counts, grid, ["stimuli"], min_share)


def pupil_maps(
    df: DataFrame,
    grid: HexGrid,
    measures: Sequence[str] = tuple(PUPIL_MEASURES),
    eyes: Sequence[str] = EYES,
    min_share: float = MIN_SHARE,
    skip_raw_nulls: bool = False,
) -> DataFrame:
    """Compute the exact median and standard deviation of pupil size per session, eye, measure and dense cell.

    Normalized sizes can be null for whole trials, so their nulls are skipped. A null raw size while gaze is
    tracked is a data error, and sets the cell's statistics to null unless ``skip_raw_nulls`` is set.
    """
    pupil_sizes = gaze_cells(
        df, grid, eyes, **{measure: PUPIL_MEASURES[measure] for measure in measures}
    )
    pupil_sizes = pupil_sizes.unpivot(
        [*_EYE_MAP_KEYS, "cell_id"], list(measures), "measure", "value"
    )
    return pupil_maps_from_counts(
        value_counts(pupil_sizes, [*_PUPIL_MAP_KEYS, "cell_id"], "value"),
        grid,
        min_share,
        skip_raw_nulls,
    )


def pupil_maps_from_counts(
    counts: DataFrame,
    grid: HexGrid,
    min_share: float = MIN_SHARE,
    skip_raw_nulls: bool = False,
) -> DataFrame:
    """Build :func:`pupil_maps` from a materialized ``count`` of each ``value`` per session, eye, measure and cell."""
    cell_keys = [*_PUPIL_MAP_KEYS, "cell_id"]
    is_valid = lit(skip_raw_nulls) | (col("measure") != "raw") | (col("nulls") == 0)
    cell_stats = describe(counts, cell_keys).select(
        *cell_keys,
        (col("n") + col("nulls")).alias("count"),
        when(is_valid, col("median")).alias("pupil_med"),
        when(is_valid, col("sd")).alias("pupil_sd"),
    )
    return filter_dense_cells(cell_stats, grid, _PUPIL_MAP_KEYS, min_share)


def pivot_measures(maps: DataFrame) -> DataFrame:
    """Pivot the raw and normalized :func:`pupil_maps` of a single eye to one row per cell."""
    agg_exprs = [
        F.max(when(col("measure") == measure, col(f"pupil_{stat}"))).alias(
            f"{prefix}_{stat}"
        )
        for measure, prefix in (("raw", "pupil"), ("normalized", "norm"))
        for stat in ("med", "sd")
    ]
    return maps.groupBy(
        "session_id", "cell_id", "hex_x", "hex_y", "count", "hex_ncount"
    ).agg(*agg_exprs)


def clamp_maps(maps: DataFrame, margin: float = 0.2) -> DataFrame:
    """Clamp each :func:`pupil_maps` statistic to color scale limits: its range less ``margin`` of it at each end."""
    map_keys = [*_EYE_MAP_KEYS, "measure", "statistic"]
    min_value, max_value = (
        agg_func("value").over(Window.partitionBy(map_keys))
        for agg_func in (F.min, F.max)
    )
    inset = margin * (max_value - min_value)
    return (
        maps.unpivot(
            [*_EYE_MAP_KEYS, "measure", "cell_id"],
            ["pupil_med", "pupil_sd"],
            "statistic",
            "value",
        )
        .select(
            *map_keys,
            "cell_id",
            "value",
            (min_value + inset).alias("limit_low"),
            (max_value - inset).alias("limit_high"),
        )
        .withColumn("clamped", clamp(col("value"), col("limit_low"), col("limit_high")))
    )


def map_similarity(maps: DataFrame) -> DataFrame:
    """Compute the cosine similarity between each session's single-eye map and the sum of all other sessions' maps.

    The leave-one-out sum is the study total minus the session's own map, which avoids a pairwise self-join.
    """
    session_share = col("hex_ncount")
    total_share = col("pooled")
    maps = materialize(maps.select("session_id", "cell_id", "hex_ncount"))
    totals = maps.groupBy("cell_id").agg(
        F.sum(session_share).alias("pooled"), count("*").alias("listings")
    )
    total_sq_norm, total_rows = totals.agg(
        F.sum(total_share * total_share), F.sum("listings")
    ).first()
    others_share = total_share - session_share
    others_sq_norm = lit(total_sq_norm) - F.sum(
        total_share * total_share - others_share * others_share
    )
    cosine = try_divide(
        F.sum(session_share * others_share),
        sqrt(F.sum(session_share * session_share) * others_sq_norm),
    )
    similarity = when(count("*") < lit(total_rows), clamp(cosine, lit(0.0), lit(1.0)))
    # The totals have at most one row per grid cell, so they are safe to broadcast.
    return (
        maps.join(broadcast(totals), "cell_id")
        .groupBy(SESSION_KEYS)
        .agg(count("*").alias("cells"), similarity.alias("similarity"))
    )

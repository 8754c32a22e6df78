"""Find each picture's gaze hotspots by k-means clustering of the gaze positions from all sessions."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    hypot,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from gazelake.functions.gaze import gaze
from gazelake.models.iteration import iterate_until_converged
from gazelake.operators.groups import arranged_for_joins
from gazelake.scratch import materialize

_GRID_PX = 4
_CONVERGENCE_TOLERANCE_PX = 0.5
_RESTARTS = 3

# Round the centers so that they do not depend on Spark's floating-point summation order.
_DECIMALS = 6


def find_gaze_hotspots(
    samples: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return up to ``num_clusters`` centers per picture, at most one per distinct position, numbered left to right.

    Gaze positions must lie within a bounded region. Centers are initialized by clustering a coarse grid over that
    region, which fits in a single task regardless of the sample count. Lloyd iterations over all positions then
    refine them, and one iteration is usually enough.
    """
    x, y = gaze("comb")
    points = materialize(samples.groupBy("stimuli", x.alias("x"), y.alias("y")).count())
    initial_centers = materialize(_init_centers_from_grid(points, num_clusters, seed))
    with arranged_for_joins(
        points, initial_centers, ["stimuli"], ["x", "y"]
    ) as join_points:
        converged = iterate_until_converged(
            initial_centers,
            lambda state: _lloyd_iteration(
                join_points(state.select("stimuli", "centers")), num_clusters
            ),
        )
    return converged.select(
        "*", posexplode("clusters").alias("index", "cluster")
    ).select(
        "stimuli",
        (col("index") + 1).alias("hotspot"),
        "picture_samples",
        col("cluster.center.x").alias("center_x"),
        col("cluster.center.y").alias("center_y"),
        "cluster.samples",
        "cluster.spread",
    )


def _weighted_mean(column: str) -> Column:
    """Return an aggregate expression for the mean of ``column``, weighted by each position's sample ``count``."""
    return F.sum(col("count") * col(column)) / F.sum("count")


def _init_centers_from_grid(
    points: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    def cluster_cells(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["column", "row"])
        positions = cells[["x", "y"]].to_numpy()
        weights = cells["count"].to_numpy(float)
        rng = np.random.default_rng(seed)
        _, centers = min(
            (_kmeans(positions, weights, num_clusters, rng) for _ in range(_RESTARTS)),
            key=lambda fit: fit[0],
        )
        return pd.DataFrame(
            {"stimuli": key[0], "x": centers[:, 0], "y": centers[:, 1]}
        ).round(_DECIMALS)

    column, row = (floor(col(axis) / _GRID_PX) for axis in "xy")
    return (
        points.groupBy("stimuli", column.alias("column"), row.alias("row"))
        .agg(
            *[F.round(_weighted_mean(axis), _DECIMALS).alias(axis) for axis in "xy"],
            F.sum("count").alias("count")
        )
        .groupBy("stimuli")
        .applyInPandas(cluster_cells, "stimuli string, x double, y double")
        .groupBy("stimuli")
        .agg(sort_array(collect_list(struct("x", "y"))).alias("centers"))
    )


def _kmeans(
    positions: np.ndarray,
    weights: np.ndarray,
    num_clusters: int,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ initialization and return the cost and the centers."""

    def compute_sq_distances(centers: np.ndarray) -> np.ndarray:
        return (positions[:, 0] - centers[:, :1]) ** 2 + (
            positions[:, 1] - centers[:, 1:]
        ) ** 2

    centers, sampling_weights = np.empty((0, 2)), weights
    while len(centers) < num_clusters and sampling_weights.any():
        centers = np.vstack(
            [
                centers,
                rng.choice(positions, p=sampling_weights / sampling_weights.sum()),
            ]
        )
        sampling_weights = weights * compute_sq_distances(centers).min(axis=0)
    cost = np.inf
    while True:
        sq_distances = compute_sq_distances(centers)
        previous_cost, cost, labels = (
            cost,
            sq_distances.min(axis=0) @ weights,
            sq_distances.argmin(axis=0),
        )
        if cost >= previous_cost:
            return cost, centers
        cluster_weights = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * axis) for axis in positions.T]
        )
        centers = sums[cluster_weights > 0] / cluster_weights[cluster_weights > 0, None]


def _lloyd_iteration(points: DataFrame, num_clusters: int) -> DataFrame:
    """Assign each point to the nearest center in its ``centers`` column and compute the updated centers.

    A center moves to its cluster's mean if the shift exceeds the tolerance, and empty clusters are dropped. If a
    picture has too few centers, the farthest point among its multi-position clusters is added as a new center.
    """
    centers = [get("centers", index) for index in range(num_clusters)]
    offsets = [(col("x") - center["x"], col("y") - center["y"]) for center in centers]
    sq_distances = array(*[dx * dx + dy * dy for dx, dy in offsets])
    nearest = get(
        "centers",
        (array_position(sq_distances, array_min(sq_distances)) - 1).cast("int"),
    )
    assigned = points.withColumns(
        {"center": nearest, "squared": array_min(sq_distances)}
    )

    mean = struct(
        *[F.round(_weighted_mean(axis), _DECIMALS).alias(axis) for axis in "xy"]
    )
    shift = hypot(mean["x"] - col("center.x"), mean["y"] - col("center.y"))
    clusters = assigned.groupBy("stimuli", "center").agg(
        F.sum("count").alias("samples"),
        sqrt(_weighted_mean("squared")).alias("spread"),
        when(shift > _CONVERGENCE_TOLERANCE_PX, mean).alias("moved"),
        when(
            count("*") > 1, F.max(struct("squared", struct("x", "y").alias("point")))
        ).alias("remotest"),
    )
    added_center = when(count("*") < num_clusters, F.max("remotest")["point"])
    next_centers = array_append(collect_list(coalesce("moved", "center")), added_center)
    return clusters.groupBy("stimuli").agg(
        F.sum("samples").alias("picture_samples"),
        sort_array(collect_list(struct("center", "samples", "spread"))).alias(
            "clusters"
        ),
        sort_array(array_compact(next_centers)).alias("centers"),
        ((count("moved") == 0) & added_center.isNull()).alias("settled"),
    )

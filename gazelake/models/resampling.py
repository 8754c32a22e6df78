"""Bootstrap confidence bands and a cluster-based permutation test over participants.

Participants are partitioned into blocks. Each task resamples one block with NumPy and Spark sums the partial
results, so no task has to hold all participants. Random generators are seeded from the data's keys, which makes
the draws deterministic across task retries and independent of input order.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    floor,
    percentile,
    pmod,
    row_number,
    size,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from gazelake.operators.responses import paired_contrast, t_statistic
from gazelake.operators.sequences import with_running_count
from gazelake.scratch import materialize

PARTICIPANTS_PER_TASK = 256

_EPOCHS_PER_TASK = 8
_MASS_TOLERANCE = 1e-9


def _create_rng(*entropy: int) -> np.random.Generator:
    return np.random.default_rng([int(part) % 2**64 for part in entropy])


def bootstrap_bands(
    time_courses: DataFrame,
    num_resamples: int = 5000,
    confidence_level: float = 0.95,
    seed: int = 0,
    block_size: int = PARTICIPANTS_PER_TASK,
) -> DataFrame:
    """Compute percentile bootstrap bands for the mean participant ``dilation`` per cohort, trial type and epoch."""
    keys = ["cohort", "trial_type", "epoch"]
    time_courses = materialize(time_courses.withColumn("group", to_json(struct(*keys))))

    def resample_block(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        group, group_seed, total, block_index = key
        values = block.sort_values("preceding")["dilation"].to_numpy()
        draws = _block_draw_counts(
            (seed, group_seed), total, block_index, block_size, num_resamples
        )
        counts = _create_rng(seed, group_seed, block_index).multinomial(
            draws, np.full(len(values), 1 / len(values))
        )
        return pd.DataFrame(
            {
                "group": group,
                "resample": np.arange(num_resamples),
                "share": counts @ values / total,
            }
        )

    # Any deterministic participant order works; hashing gives evenly sized chunks.
    chunked = time_courses.withColumn("chunk", pmod(xxhash64("participant_id"), 1024))
    bands = (
        with_running_count(chunked, ["group"], ["participant_id"])
        .where(col("total") > 1)
        .groupBy(
            "group", xxhash64("group"), "total", floor(col("preceding") / block_size)
        )
        .applyInPandas(resample_block, "group string, resample long, share double")
        .groupBy("group", "resample")
        .agg(F.sum("share").alias("mean"))
        .groupBy("group")
        .agg(
            percentile(
                "mean", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
            ).alias("band")
        )
    )
    return (
        time_courses.groupBy("group", *keys)
        .agg(
            count("*").alias("participant_count"),
            avg("dilation").alias("mean_dilation"),
        )
        .join(bands, "group", "left")
        .select(
            *keys,
            "participant_count",
            "mean_dilation",
            col("band")[0].alias("ci_low"),
            col("band")[1].alias("ci_high"),
        )
    )


def _block_draw_counts(
    seed: tuple[int, ...],
    total: int,
    block_index: int,
    block_size: int,
    num_resamples: int,
) -> np.ndarray:
    """Return how many of each resample's ``total`` draws fall into the given block.

    The block range is bisected repeatedly, splitting the draws binomially at each step. Each split has its own
    deterministic seed, so all tasks compute the same splits and their counts add up to an exact bootstrap sample.
    """
    draws = np.full(num_resamples, total)
    low = 0
    high = math.ceil(total / block_size)
    while high - low > 1:
        mid = (low + high) // 2
        left_fraction = (
            (mid - low)
            * block_size
            / (min(high * block_size, total) - low * block_size)
        )
        left_draws = _create_rng(*seed, low, high).binomial(draws, left_fraction)
        draws, low, high = (
            (left_draws, low, mid)
            if block_index < mid
            else (draws - left_draws, mid, high)
        )
    return draws


def cluster_test(
    differences: DataFrame,
    num_permutations: int = 10_000,
    threshold: float = 2.0,
    seed: int = 0,
    block_size: int = PARTICIPANTS_PER_TASK,
) -> DataFrame:
    """Run the cluster-mass permutation test (Maris and Oostenveld, 2007) on per-epoch paired differences.

    A cluster is a run of consecutive epochs whose t-statistics exceed the threshold in the same direction, and its
    mass is their sum. Its p-value is the fraction of random per-participant sign flips that produce any cluster
    with at least the same absolute mass.
    """
    differences = materialize(differences)
    contrast = materialize(
        paired_contrast(differences).where(col("participant_count") > 1)
    )
    sums = _permutation_sums(
        differences.join(contrast, "epoch", "left_semi"),
        num_permutations,
        seed,
        block_size,
    )

    # Sign flips preserve the sum of squares. This form reproduces the observed t exactly when no signs are flipped.
    n = col("participant_count")
    unflipped_sum = col("kept")
    flipped_sum = col("flipped")
    observed_variance = col("sd_diff") * col("sd_diff")
    variance = observed_variance + 4 * unflipped_sum * flipped_sum / (n * (n - 1))
    std_dev = when(variance > 1e-14 * observed_variance, sqrt(variance))
    permuted = sums.join(contrast, "epoch").withColumn(
        "t", t_statistic((unflipped_sum - flipped_sum) / n, std_dev, n)
    )
    max_masses = (
        _find_clusters(permuted, ["relabelling"], threshold)
        .groupBy("relabelling")
        .agg(F.max(F.abs("mass")).alias("mass"))
    )

    num_extreme = size(
        F.filter("by_chance", lambda mass: mass >= F.abs("mass") - _MASS_TOLERANCE)
    )
    return (
        _find_clusters(contrast, [], threshold)
        .withColumn("by_chance", max_masses.agg(collect_list("mass")).scalar())
        .select(
            "first_epoch",
            "last_epoch",
            "mass",
            ((num_extreme + 1) / (num_permutations + 1)).alias("p_value"),
        )
    )


def _permutation_sums(
    differences: DataFrame, num_permutations: int, seed: int, block_size: int
) -> DataFrame:
    """Sum the unflipped and the sign-flipped differences separately for each permutation and epoch."""
    num_blocks = (
        differences.select("participant_id").distinct().count() // block_size + 1
    )

    def permute_block(block: pd.DataFrame) -> pd.DataFrame:
        pivoted = block.pivot(
            index="participant_id", columns="epoch", values="difference"
        ).fillna(0.0)
        flips = np.column_stack(
            [
                _create_rng(seed, participant_id).random(num_permutations) < 0.5
                for participant_id in pivoted.index
            ]
        )
        return pd.DataFrame(
            {
                "relabelling": np.repeat(
                    np.arange(num_permutations), len(pivoted.columns)
                ),
                "epoch": np.tile(pivoted.columns, num_permutations),
                "kept": (~flips @ pivoted.to_numpy()).ravel(),
                "flipped": (flips @ pivoted.to_numpy()).ravel(),
            }
        )

    return (
        differences.groupBy(
            pmod(xxhash64("participant_id"), num_blocks),
            floor(col("epoch") / _EPOCHS_PER_TASK),
        )
        .applyInPandas(
            permute_block, "relabelling long, epoch int, kept double, flipped double"
        )
        .groupBy("relabelling", "epoch")
        .agg(F.sum("kept").alias("kept"), F.sum("flipped").alias("flipped"))
    )


def _find_clusters(t_stats: DataFrame, keys: list[str], threshold: float) -> DataFrame:
    partition_keys = [*keys, "side"]
    run_id = col("epoch") - row_number().over(
        Window.partitionBy(partition_keys).orderBy("epoch")
    )
    return (
        t_stats.where(F.abs("t") > threshold)
        .withColumn("side", col("t") > 0)
        .withColumn("run", run_id)
        .groupBy(*partition_keys, "run")
        .agg(
            F.min("epoch").alias("first_epoch"),
            F.max("epoch").alias("last_epoch"),
            F.sum("t").alias("mass"),
        )
    )

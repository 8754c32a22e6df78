"""Per-session box plot statistics and outlier detection for pupil size."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullifzero,
    struct,
    try_divide,
    when,
)

from gazelake.functions.gaze import is_gaze_in_region
from gazelake.operators.baselines import RATIO_KINDS, baseline_divisor_columns
from gazelake.operators.columns import stack
from gazelake.operators.distributions import (
    describe,
    lower_hinge,
    quantile,
    upper_hinge,
    value_counts,
)
from gazelake.operators.groups import join_group_stats, join_salted
from gazelake.operators.timeline import Timeline
from gazelake.schemas import EYE_LABELS, SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize
from gazelake.settings import Region

# A value is an outlier if it lies more than this many interquartile ranges (IQRs) outside the box.
IQR_MULTIPLIER = 1.5

_BOX_KEYS = ["session_id", "measure", "eye"]


def _tukey_fences(lower_col: str, upper_col: str) -> tuple[Column, Column]:
    margin = IQR_MULTIPLIER * (col(upper_col) - col(lower_col))
    return col(lower_col) - margin, col(upper_col) + margin


def _columns_by_eye(template: str) -> dict[str, Column]:
    return {label: col(template.format(eye=eye)) for eye, label in EYE_LABELS.items()}


def _all_not_null(values: list[Column]) -> Column:
    return reduce(operator.and_, [value.isNotNull() for value in values])


def has_all_pupil_sizes() -> Column:
    return _all_not_null(list(_columns_by_eye("{eye}_pupil_size").values()))


def _box_counts(size_counts: DataFrame, baselines: DataFrame) -> DataFrame:
    """Count occurrences of each raw and normalised pupil size. Sizes are counted per trial before normalisation."""
    size = col("pupil_size")

    def normalize_by(stat: str) -> dict[str, Column]:
        divisors = _columns_by_eye(f"fix_{stat}_{{eye}}_pupil_size")
        eye_divisor = coalesce(
            *[when(col("eye") == eye, divisor) for eye, divisor in divisors.items()]
        )
        is_usable = col("complete") & _all_not_null(
            [nullifzero(divisor) for divisor in divisors.values()]
        )
        return {"usable": is_usable, "value": try_divide(size, eye_divisor)}

    measures = {
        f"{kind}_norm": normalize_by(stat) for kind, stat in RATIO_KINDS.items()
    }
    return materialize(
        join_group_stats(
            size_counts,
            baselines.select(*TRIAL_KEYS, *baseline_divisor_columns()),
            TRIAL_KEYS,
            "left",
        )
        .select(
            "*",
            stack("measure", {"raw": {"usable": lit(True), "value": size}, **measures}),
        )
        .where("usable")
        .groupBy(*_BOX_KEYS, "value")
        .agg(F.sum("count").alias("count"))
    )


def pupil_box_summary(
    samples: DataFrame,
    baselines: DataFrame,
    skip_nulls: bool = False,
    interpolate: bool = False,
) -> DataFrame:
    """Compute Tukey's hinges, median, whiskers and outlier counts per session, measure and eye.

    Normalised measures use only rows with a normalised value for all three eyes, so that the eyes are comparable.
    Outlier counts are null for a group containing a null size unless ``skip_nulls`` is set. With ``interpolate``,
    the box spans the interpolated quartiles instead of the hinges.
    """
    per_eye = stack(
        "eye",
        {
            eye: {"pupil_size": size}
            for eye, size in _columns_by_eye("{eye}_pupil_size").items()
        },
    )
    sizes = samples.select(
        *TRIAL_KEYS, has_all_pupil_sizes().alias("complete"), per_eye
    )
    return box_summary_from_counts(
        sizes.groupBy(sizes.columns).count(), baselines, skip_nulls, interpolate
    )


def box_summary_from_counts(
    size_counts: DataFrame,
    baselines: DataFrame,
    skip_nulls: bool = False,
    interpolate: bool = False,
) -> DataFrame:
    """Compute :func:`pupil_box_summary` from a pre-aggregated row ``count`` per trial, ``eye``, ``pupil_size`` and
    ``complete`` flag (see :func:`has_all_pupil_sizes`)."""
    counts = _box_counts(size_counts, baselines)
    lower, upper = (
        (quantile(0.25), quantile(0.75)) if interpolate else (lower_hinge, upper_hinge)
    )
    hinges = materialize(
        describe(counts, _BOX_KEYS, lower=lower, upper=upper).drop(
            "mean", "sd", "min", "max"
        )
    )

    value, (low_fence, high_fence) = col("value"), _tukey_fences("lower", "upper")
    within_fences = when(value.between(low_fence, high_fence), value)

    def count_outliers(is_outlier: Column) -> Column:
        return when(
            lit(skip_nulls) | (F.max("nulls") == 0),
            F.sum(is_outlier.cast("int") * col("count")),
        )

    return (
        join_salted(counts, hinges, _BOX_KEYS, ["value"])
        .groupBy(_BOX_KEYS)
        .agg(
            F.max("n").alias("n"),
            count_outliers(value > high_fence).alias("pos"),
            count_outliers(value < low_fence).alias("neg"),
            F.min(within_fences).alias("min"),
            F.max("lower").alias("lower"),
            F.max("median").alias("med"),
            F.max("upper").alias("upper"),
            F.max(within_fences).alias("max"),
        )
    )


def pupil_quartile_outliers(timeline: Timeline, screen: Region) -> DataFrame:
    """Return the on-screen samples whose raw pupil size lies outside their session's Tukey fences.

    The fences use interpolated quartiles, which are attached to the timeline to avoid joining the samples by session.
    """
    keys = ["session_id", "eye"]
    eyes = _columns_by_eye("{eye}_pupil_size")
    sizes = timeline.rows(is_gaze_in_region(screen)).unpivot(
        SESSION_KEYS, [eyes[eye].alias(eye) for eye in eyes], "eye", "size"
    )
    stats = describe(
        value_counts(sizes, keys, "size"), keys, q1=quantile(0.25), q3=quantile(0.75)
    )
    box = struct("q1", col("median").alias("med"), "q3")
    stat_cols = {
        (eye, name): f"{eye}_{name}" for eye in eyes for name in ("q1", "med", "q3")
    }
    session_quartiles = stats.groupBy(SESSION_KEYS).agg(
        *[
            F.max(when(col("eye") == eye, box[name])).alias(column)
            for (eye, name), column in stat_cols.items()
        ]
    )
    per_eye = {
        eye: {
            "pupil_size": size,
            **{name: col(stat_cols[eye, name]) for name in ("q1", "med", "q3")},
        }
        for eye, size in eyes.items()
    }
    size, (low_fence, high_fence) = col("pupil_size"), _tukey_fences("q1", "q3")
    return (
        timeline.attach(materialize(session_quartiles), SESSION_KEYS)
        .rows(is_gaze_in_region(screen))
        .select("session_id", "timestamp_ms", "row_no", "trial", stack("eye", per_eye))
        .withColumn(
            "side", when(size > high_fence, "pos").when(size < low_fence, "neg")
        )
        .where(col("side").isNotNull())
        .select(
            *keys,
            "timestamp_ms",
            "row_no",
            "trial",
            "pupil_size",
            "side",
            "q1",
            "med",
            "q3",
        )
    )

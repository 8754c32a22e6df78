"""Split each trial's stimulus block into fixed-duration epochs and aggregate them.

Epochs start at the trial's first stimulus sample, and the last full epoch includes its end boundary. The remaining
samples form the *tail*. If the tail's sample count exceeds half the epoch width in milliseconds, it becomes its own
epoch; otherwise it is merged into the last non-empty epoch. A block shorter than one epoch is assigned to epoch 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    forall,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    try_add,
    try_divide,
    when,
)

from gazelake.functions.numbers import integer_divide
from gazelake.functions.ticks import BUCKET_MS, last_tick, tick_count, ticks_through
from gazelake.operators.baselines import RATIO_KINDS, baseline_divisor_columns
from gazelake.operators.columns import build_aggregates, stack
from gazelake.operators.groups import join_group_stats
from gazelake.operators.timeline import Timeline
from gazelake.schemas import (
    EPOCH_KEYS,
    EYES,
    TRACKER_EYES,
    TRIAL_KEYS,
    gaze_and_pupil_columns,
)

_EPOCH_STATISTICS = {"mean": "avg", "med": "median", "sd": "stddev_samp"}

# Trial-level columns needed to assign a sample to its epoch.
_EPOCH_LAYOUT_COLUMNS = ["stim_w", "onset_ms", "full_epochs", "full_until_ms", "na_rep"]


def epoch_layouts(stimulus: Timeline, widths: Sequence[int]) -> DataFrame:
    """Compute the epoch boundaries and tail assignment per trial and epoch width ``stim_w``.

    ``num_na`` is the tail's sample count, ``max_epoch`` is the last non-empty full epoch, and ``na_rep`` is the
    tail's epoch. Reads only ``stimulus.stretches``, and uses ``ticks`` only from each trial's last few buckets.
    """
    spans = (
        stimulus.stretches.groupBy(TRIAL_KEYS)
        .agg(
            F.sum("samples").alias("n"),
            F.min("first_ms").alias("onset_ms"),
            (F.max("last_ms") - F.min("first_ms")).alias("span_ms"),
        )
        .withColumn("stim_w", explode(lit(list(widths))))
        .withColumn(
            "full_epochs",
            greatest(integer_divide(col("span_ms"), col("stim_w")), lit(1)),
        )
        .withColumn(
            "full_until_ms",
            col("onset_ms") + least(col("full_epochs") * col("stim_w"), "span_ms"),
        )
    )
    # The tail is shorter than an epoch. Keep every bucket it can overlap, plus one for the last sample before it.
    recency_rank = dense_rank().over(
        Window.partitionBy(TRIAL_KEYS).orderBy(desc("bucket"))
    )
    last_buckets = stimulus.stretches.select(
        *TRIAL_KEYS, "samples", "ticks", recency_rank.alias("recency")
    )
    last_buckets = last_buckets.where(col("recency") <= max(widths) // BUCKET_MS + 3)

    full_epoch_ticks = ticks_through(col("ticks"), col("full_until_ms"))
    return (
        last_buckets.join(spans, TRIAL_KEYS)
        .groupBy(spans.columns)
        .agg(
            F.sum(col("samples") - tick_count(full_epoch_ticks)).alias("num_na"),
            _full_epoch_index(F.max(last_tick(full_epoch_ticks))).alias("max_epoch"),
        )
        .withColumn(
            "na_rep",
            try_add("max_epoch", (2 * col("num_na") > col("stim_w")).cast("int")),
        )
    )


def unnumbered_trials(stimulus: Timeline, width: int) -> DataFrame:
    """Return the trials whose epoch index overflows a 32-bit integer, with their span and a ``reason``.

    Only a corrupt timestamp can make a stimulus last that long. This must not fail the whole study, and no
    samples are dropped: those beyond the maximum index get a null ``epoch``.
    """
    spans = stimulus.stretches.groupBy(TRIAL_KEYS).agg(
        (F.max("last_ms") - F.min("first_ms")).alias("span_ms")
    )
    overflows_int = integer_divide(col("span_ms"), width) >= 2**31 - 1
    return spans.where(overflows_int).withColumn(
        "reason", lit("epoch_number_out_of_range")
    )


def _full_epoch_index(timestamp: Column) -> Column:
    """Return the 1-based full epoch index, or null on integer overflow (see :func:`unnumbered_trials`)."""
    return least(
        integer_divide(timestamp - col("onset_ms"), col("stim_w")) + 1, "full_epochs"
    ).try_cast("int")


def _with_epoch(df: DataFrame) -> DataFrame:
    is_tail = col("timestamp_ms") > col("full_until_ms")
    epoch = when(is_tail, col("na_rep")).otherwise(
        _full_epoch_index(col("timestamp_ms"))
    )
    return df.withColumns({"epoch": epoch, "is_tail": is_tail})


def epoch_rows(
    stimulus: Timeline, width: int, condition: Column | None = None
) -> DataFrame:
    """Return samples matching ``condition``, with ``epoch`` and ``is_tail``. Boundaries are based on all samples."""
    layouts = epoch_layouts(stimulus, [width]).select(
        *TRIAL_KEYS, *_EPOCH_LAYOUT_COLUMNS
    )
    return _with_epoch(stimulus.attach(layouts).rows(condition)).drop(
        *_EPOCH_LAYOUT_COLUMNS
    )


def epoch_rows_by_width(
    stimulus: Timeline, widths: Sequence[int], condition: Column | None = None
) -> DataFrame:
    """Compute :func:`epoch_rows` for several widths in a single pass; ``stim_w`` identifies the width."""
    layouts = (
        epoch_layouts(stimulus, widths)
        .groupBy(TRIAL_KEYS)
        .agg(collect_list(struct(*_EPOCH_LAYOUT_COLUMNS)).alias("cuts"))
    )
    df = stimulus.attach(layouts).rows(condition).select("*", inline("cuts"))
    return _with_epoch(df).drop("cuts", *_EPOCH_LAYOUT_COLUMNS[1:])


def summarize_epochs(
    df: DataFrame, attributes: Sequence[str], eyes: Sequence[str] = EYES
) -> DataFrame:
    """Compute the mean, median and standard deviation of gaze and pupil size per epoch.

    An attribute that varies within an epoch takes its minimum value. An epoch spans less than twice the
    epoch width, so exact medians are cheap.
    """
    dtypes = dict(df.dtypes)
    return df.groupBy(EPOCH_KEYS).agg(
        *[
            (_min_by_name if dtypes[name].startswith("array") else F.min)(name).alias(
                name
            )
            for name in attributes
        ],
        *build_aggregates(
            gaze_and_pupil_columns(eyes), _EPOCH_STATISTICS, "stim_{stat}_{column}"
        ),
        count("*").alias("stim_n"),
    )


def _min_by_name(listed: str) -> Column:
    """Aggregate an array column of ``name``/``value`` structs, keeping the minimum value for each name."""
    entries = array_distinct(flatten(sort_array(collect_set(listed))))
    return F.filter(
        entries,
        lambda entry: forall(
            entries, lambda other: (entry["name"] != other["name"]) | (entry <= other)
        ),
    )


def normalize_epochs(
    epochs: DataFrame, baselines: DataFrame, eyes: Sequence[str] = EYES
) -> DataFrame:
    """Add the median and standard deviation of pupil size, normalized by the baseline median and baseline mean.

    All samples in an epoch share the same divisor, so the aggregates are divided instead of the samples.
    Note that ``stim_mean_*_pupil_norm_fix`` is also a median: the median of the mean-normalized sizes.
    """
    expr_templates = (
        "try_divide(stim_med_{eye}_pupil_size, {baseline}) AS stim_{kind}_{eye}_pupil_norm_fix",
        "try_divide(stim_sd_{eye}_pupil_size, abs({baseline})) AS stim_sd_{kind}_{eye}_pupil_norm_fix",
    )
    ratios = [
        template.format(kind=kind, eye=eye, baseline=f"fix_{stat}_{eye}_pupil_size")
        for kind, stat in RATIO_KINDS.items()
        for template in expr_templates
        for eye in eyes
    ]
    joined = join_group_stats(
        epochs,
        baselines.select(*TRIAL_KEYS, *baseline_divisor_columns(eyes)),
        TRIAL_KEYS,
        "left",
    )
    return joined.selectExpr(
        f"* EXCEPT (stim_n, {', '.join(baseline_divisor_columns(eyes))})",
        *ratios,
        "stim_n",
    )


def normalize_legacy_epochs(
    epochs: DataFrame, fixation: DataFrame, prefixation: DataFrame
) -> DataFrame:
    """Add each eye's median pupil size relative to the medians of both legacy baselines."""
    ratios = [
        try_divide(
            f"stim_med_{eye}_pupil_size", f"{baseline}_median_{eye}_pupil_size"
        ).alias(f"stim_med_{eye}_pupil_norm_{baseline}")
        for eye in TRACKER_EYES
        for baseline in ("fix", "pf")
    ]
    baselines = fixation.join(prefixation, TRIAL_KEYS, "full")
    return join_group_stats(epochs, baselines, TRIAL_KEYS, "left").select(
        *epochs.columns, *ratios
    )


def epoch_series(epochs: DataFrame) -> DataFrame:
    """Unpivot raw and normalized median pupil size to one row per epoch, eye and measure."""
    measures_by_eye = {
        eye: {
            "raw": col(f"stim_med_{eye}_pupil_size"),
            "normalized": col(f"stim_med_{eye}_pupil_norm_fix"),
        }
        for eye in EYES
    }
    return epochs.select(*EPOCH_KEYS, stack("eye", measures_by_eye)).unpivot(
        [*EPOCH_KEYS, "eye"], None, "measure", "value"
    )

"""Tracking quality metrics: how many samples have gaze data, and how many fall within the expected regions.

:func:`block_counts` makes one pass over the samples; every other table here is derived from those counts.
This includes a session's design, whose blocks are inferred from the data rather than from a fixed list of names.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from gazelake.functions.gaze import is_tracked, is_gaze_in_region
from gazelake.functions.numbers import percent
from gazelake.operators.columns import stack
from gazelake.operators.groups import join_group_stats
from gazelake.schemas import EYES, SESSION_KEYS, TRIAL_KEYS
from gazelake.settings import Region

# Blocks common to every experiment. The pivoted tables have columns for these.
VIEWING_BLOCKS = ("fixation", "stimulus")

# Maps each region to its count column suffix and the blocks during which gaze is expected there.
_REGIONS = {
    "screen": ("on_screen", VIEWING_BLOCKS),
    "stimulus": ("in_stimulus", ("stimulus",)),
}

_TRIALS_PER_PAGE = 4096


def is_scored_block() -> Column:
    """True for every block except the response, during which participants need not look at the screen."""
    return col("block") != "response"


def block_counts(
    samples: DataFrame,
    screen: Region,
    stimulus_area: Region,
    eyes: Sequence[str] = EYES,
) -> DataFrame:
    """Count rows per trial and block: in total, and per eye those tracked, on screen and in the stimulus area."""
    eye_counts = [
        count_if(condition).alias(f"{eye}_{name}")
        for eye in eyes
        for name, condition in (
            ("tracked", is_tracked(eye)),
            ("on_screen", is_gaze_in_region(screen, eye)),
            ("in_stimulus", is_gaze_in_region(stimulus_area, eye)),
        )
    ]
    return samples.groupBy(*TRIAL_KEYS, "block").agg(count("*").alias("n"), *eye_counts)


def _sum_for_blocks(column: str, block_filter: Column) -> Column:
    return F.sum(when(block_filter, col(column)).otherwise(0))


def _value_for_block(column: str, block: str) -> Column:
    return F.max(when(col("block") == block, col(column)))


def _region_percent(eye: str, region: str) -> Column:
    suffix, blocks = _REGIONS[region]
    block_filter = col("block").isin(*blocks)
    return percent(
        _sum_for_blocks(f"{eye}_{suffix}", block_filter),
        _sum_for_blocks(f"{eye}_tracked", block_filter),
    )


def _trial_count() -> Column:
    return F.max("trial").cast("long") + 1


def is_expected_block() -> Column:
    """True for blocks in the session design: scored blocks with a non-negative trial number."""
    return is_scored_block() & (col("trial") >= 0)


def _is_lost() -> Column:
    """True for expected blocks whose rounded tracking percentage is 0. Absent blocks do not count as lost."""
    return is_expected_block() & (percent(col("comb_tracked"), col("n")) == 0)


def _distinct_scored_blocks() -> Column:
    """Collect the distinct scored blocks. The array size is bounded by the number of columns in the session's log."""
    return sort_array(collect_set(when(is_scored_block(), col("block"))))


def session_designs(counts: DataFrame) -> DataFrame:
    """Return each session's ``trial_count`` (highest trial number of any block, plus one) and scored ``blocks``."""
    return counts.groupBy(SESSION_KEYS).agg(
        _trial_count().alias("trial_count"), _distinct_scored_blocks().alias("blocks")
    )


def designed_blocks(counts: DataFrame) -> DataFrame:
    """Expand :func:`session_designs` to one row per expected trial and block.

    Trial numbers are generated in pages so that no single row or task holds all trials of a long session.
    """
    last_trial = col("trial_count") - 1
    page_start = col("page")
    return (
        session_designs(counts)
        .where(last_trial >= 0)
        .withColumn(
            "page", explode(sequence(lit(0), last_trial, lit(_TRIALS_PER_PAGE)))
        )
        .repartition("session_id", "page")
        .withColumn(
            "trial",
            explode(
                sequence(
                    page_start, least(page_start + _TRIALS_PER_PAGE - 1, last_trial)
                )
            ),
        )
        .select(
            "session_id", col("trial").cast("int"), explode("blocks").alias("block")
        )
    )


def tracking_by_block_type(counts: DataFrame) -> DataFrame:
    """Aggregate tracking across trials per session and scored block, with counts of lost and absent trials."""
    block_totals = counts.groupBy("session_id", "block").agg(
        F.sum("n").alias("n"),
        F.sum("comb_tracked").alias("tracked"),
        count_if(_is_lost()).alias("lost_trials"),
        count_if(is_expected_block()).alias("present"),
        _trial_count().alias("trial_count"),
    )
    expected_trials = greatest(
        F.max("trial_count").over(Window.partitionBy(SESSION_KEYS)), lit(0)
    )
    metrics = [
        "n",
        "tracked",
        percent(col("tracked"), col("n")).alias("perc"),
        "lost_trials",
    ]
    absent_trials = (expected_trials - col("present")).alias("absent_trials")
    return block_totals.select("session_id", "block", *metrics, absent_trials).where(
        is_scored_block()
    )


def tracking_by_block(counts: DataFrame) -> DataFrame:
    """Return the row count, tracked count and tracked percentage per expected block; null for absent blocks."""
    return (
        designed_blocks(counts)
        .join(counts, [*TRIAL_KEYS, "block"], "left")
        .select(*TRIAL_KEYS, "block", "n", col("comb_tracked").alias("tracked"))
        .withColumn("perc", percent(col("tracked"), col("n")))
    )


def tracking_by_trial(counts: DataFrame) -> DataFrame:
    """Pivot :func:`tracking_by_block` to one row per trial, with fixation and stimulus columns."""
    metrics = [
        _value_for_block(metric, block).alias(f"{metric}_{block}")
        for block in VIEWING_BLOCKS
        for metric in ("n", "tracked", "perc")
    ]
    return tracking_by_block(counts).groupBy(TRIAL_KEYS).agg(*metrics)


def missing_block_labels(counts: DataFrame) -> DataFrame:
    """Label trials whose fixation or stimulus has rows but no gaze. ``missing`` is null if the other block is absent."""
    no_fixation, no_stimulus = (col(block) == 0 for block in VIEWING_BLOCKS)
    label = (
        when(no_fixation & no_stimulus, "everything")
        .when(no_fixation & ~no_stimulus, "fixation")
        .when(no_stimulus & ~no_fixation, "stimulus")
    )
    return (
        counts.where(col("trial") >= 0)
        .groupBy(TRIAL_KEYS)
        .agg(
            *[
                _value_for_block("comb_tracked", block).alias(block)
                for block in VIEWING_BLOCKS
            ]
        )
        .where(no_fixation | no_stimulus)
        .select(*TRIAL_KEYS, label.alias("missing"))
    )


def gaze_in_regions(counts: DataFrame, eyes: Sequence[str] = EYES) -> DataFrame:
    """Return the percentage of each eye's tracked rows that fall within each region, per session."""
    metrics = [
        _region_percent(eye, region).alias(f"{eye}_{region}")
        for region in _REGIONS
        for eye in eyes
    ]
    region_columns = {
        region: {f"{eye}_avg_within": col(f"{eye}_{region}") for eye in eyes}
        for region in _REGIONS
    }
    return (
        counts.groupBy(SESSION_KEYS)
        .agg(*metrics)
        .select("session_id", stack("region", region_columns))
    )


def session_tracking_summary(
    counts: DataFrame, eyes: Sequence[str] = EYES
) -> DataFrame:
    """Summarize each session: tracking across scored blocks, expected and lost block counts, and gaze per region."""
    total = _sum_for_blocks("n", is_scored_block())
    tracked = _sum_for_blocks("comb_tracked", is_scored_block())
    return counts.groupBy(SESSION_KEYS).agg(
        _trial_count().alias("trial_count"),
        total.alias("n"),
        tracked.alias("tracked"),
        percent(tracked, total).alias("perc"),
        (greatest(_trial_count(), lit(0)) * size(_distinct_scored_blocks())).alias(
            "designed_blocks"
        ),
        count_if(_is_lost()).alias("missing_blocks"),
        *[
            _region_percent(eye, region).alias(f"{eye}_{suffix}_pct")
            for region, (suffix, _) in _REGIONS.items()
            for eye in eyes
        ],
    )


def overview(
    by_block: DataFrame, session_summary: DataFrame, screen_maps: DataFrame
) -> DataFrame:
    """Join :func:`tracking_by_block` to the session summary and the sample count of the combined-eye screen map."""
    map_counts = (
        screen_maps.where(col("eye") == "comb")
        .groupBy(SESSION_KEYS)
        .agg(F.sum("count").alias("mapped_samples"))
    )
    metrics = session_summary.select(
        "session_id",
        col("perc").alias("overall_perc"),
        "designed_blocks",
        "missing_blocks",
    )
    return join_group_stats(
        by_block,
        metrics.join(map_counts, SESSION_KEYS, "left").fillna(0, "mapped_samples"),
        SESSION_KEYS,
    )


def tracking_rollup(
    figures: DataFrame, recordings: DataFrame, participants: DataFrame
) -> DataFrame:
    """Aggregate :func:`session_tracking_summary` by site and cohort, with subtotals and each group's worst session."""
    levels = array(*map(lit, ("site_cohort", "site", "cohort", "all")))
    worst_session = F.min(struct("perc", "session_id"))
    return (
        figures.where(col("n") > 0)
        .join(
            recordings.select("session_id", "site", "participant_id"),
            SESSION_KEYS,
            "left",
        )
        .join(participants.select("participant_id", "cohort"), "participant_id", "left")
        .cube("site", "cohort")
        .agg(
            get(levels, grouping_id().cast("int")).alias("level"),
            count("*").alias("session_count"),
            F.sum("n").alias("n"),
            F.sum("tracked").alias("tracked"),
            percent(F.sum("tracked"), F.sum("n")).alias("perc"),
            worst_session["perc"].alias("worst_perc"),
            worst_session["session_id"].alias("worst_session_id"),
        )
        .select(
            "level",
            "site",
            "cohort",
            "session_count",
            "n",
            "tracked",
            "perc",
            "worst_perc",
            "worst_session_id",
        )
    )

"""Unit tests for the main job's processing rules, using inputs small enough to verify by hand."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from gazelake.operators import baselines, blocks, epochs, outliers, tracking
from gazelake.operators.columns import MissingColumnsError
from gazelake.plans.legacy import LegacyStudy
from gazelake.plans.study import Study
from gazelake.queries.preprocessing import preprocess_study_asof
from gazelake.settings import (
    AS_OF_SETTINGS,
    STIMULUS_AREA,
    LegacySettings,
    LogLayout,
    Region,
    StudySettings,
)
from gazelake.sources.tables import read_tables
from tests.building import logged, sample, make_study, table, values
from tests.comparing import assert_tables_equal

NOISY_FIXATION_SAMPLES = [
    sample(1, 10.0),
    sample(2, 20.0),
    sample(3, 30.0),
    sample(4, 40.0, x=None),
    sample(5, 50.0),
    sample(6, 60.0, x=2000.0),
]


@pytest.mark.parametrize(
    ("settings", "last_block"),
    [(StudySettings(), "fixation"), (AS_OF_SETTINGS, "stimulus")],
)
def test_marker_between_samples_is_dropped_only_with_exact_matching(
    spark, settings, last_block
):
    study = make_study(
        spark,
        map(sample, (9, 10, 12, 14)),
        [logged(0, fixation=10, stimulus=13)],
        settings,
    )
    assert values(study.combined(), "timestamp_ms", "block") == [
        (10, "fixation"),
        (12, "fixation"),
        (14, last_block),
    ]


def test_markers_with_same_timestamp_each_match_the_sample(spark):
    study = make_study(
        spark,
        map(sample, (1024, 1024, 1025)),
        [logged(0, fixation=1024, stimulus=1024)],
    )
    assert values(study.combined(), "timestamp_ms", "block") == [
        (1024, "fixation"),
        (1024, "stimulus"),
        (1025, "stimulus"),
    ]


@pytest.mark.parametrize(("inherit", "second"), [(True, 0.5), (False, None)])
def test_missing_attribute_is_forward_filled_across_any_time_gap(
    spark, inherit, second
):
    log = [logged(0, fixation=0, key_resp_rt=0.5), logged(1, fixation=10**12)]
    study = make_study(
        spark,
        map(sample, (0, 10**12, 2**63 - 1)),
        log,
        StudySettings(inherit_attributes=inherit),
    )
    assert values(study.combined(), "trial", "key_resp_rt") == [
        (0, 0.5),
        (1, second),
        (1, second),
    ]


@pytest.mark.parametrize(
    ("window", "expected"),
    [(3, (33.333333, 30, 15.275252, 2)), (10, (27.5, 25, 17.078251, -4))],
)
def test_baseline_excludes_off_screen_samples(spark, window, expected):
    study = make_study(
        spark,
        NOISY_FIXATION_SAMPLES,
        [logged(0, fixation=1)],
        StudySettings(baseline_window=window),
    )
    stat_cols = [f"fix_{stat}_comb_pupil_size" for stat in ("mean", "median", "sd")]
    assert values(study.baselines(), *stat_cols, "missing_samples") == [
        pytest.approx(expected)
    ]


@pytest.mark.parametrize(("times", "missing"), [(200, 0), (199, 0), (198, -1)])
def test_baseline_window_starting_at_tied_rows_skips_no_samples(spark, times, missing):
    log = [logged(0, fixation=0), logged(0, fixation=0, stimulus=times) | {"row_no": 2}]
    study = make_study(spark, map(sample, range(times + 1)), log)
    baseline_df = study.baselines()
    for df in (
        baseline_df,
        study.normalized(),
        baselines.baseline_panels(baseline_df),
        study.sweep([200], [200]),
    ):
        assert set(values(df, "missing_samples")) == {(missing,)}


def test_legacy_baseline_applies_window_before_filtering(spark):
    labels = {"session_id": 1, "block": "fixationtime"}
    string_rows = [
        {name: str(value) for name, value in row.items()}
        | labels
        | {"timestamp_ms": row["timestamp_ms"]}
        for row in NOISY_FIXATION_SAMPLES
    ]
    study = LegacyStudy.of(
        table(spark, "legacy_samples", string_rows), LegacySettings(fixation_window=3)
    )
    assert values(
        study.fixation_baselines(), "fix_median_average_pupil_size", "fix_n"
    ) == [(55, 2)]


@pytest.mark.parametrize(
    ("times", "width", "sizes"),
    [
        (range(801), 200, [200, 200, 200, 201]),
        (range(901), 200, [200, 200, 200, 301]),
        (range(902), 200, [200, 200, 200, 201, 101]),
        (range(0, 1000, 2), 200, [100, 100, 100, 200]),
        (range(50), 200, [50]),
        ([0, 1, 2, 900_001, 900_002], 10, [5]),
        ([0, *range(10_001, 14_999)], 5000, [1, 4998]),
    ],
    ids=[
        "right edge",
        "tail merges",
        "tail splits",
        "slow clock",
        "short block",
        "gap",
        "tail of many buckets",
    ],
)
def test_epoch_sizes(spark, times, width, sizes):
    timeline = make_study(spark, map(sample, times), [logged(0, stimulus=0)]).timeline
    actual = Counter(
        epoch for (epoch,) in values(epochs.epoch_rows(timeline, width), "epoch")
    )
    assert actual == dict(enumerate(sizes, start=1))


def test_corrupt_timestamp_is_reported_without_failing_the_job(spark):
    study = make_study(spark, map(sample, (0, 1, 10**15)), [logged(0, stimulus=0)])
    assert values(study.epochs(), "epoch", "stim_n") == [(None, 1), (1, 2)]
    assert values(study.unnumbered_trials()) == [
        (1, 0, 10**15, "epoch_number_out_of_range")
    ]


def test_mean_normalized_pupil_is_aggregated_by_median_per_epoch(spark):
    samples = [
        sample(time, pupil) for time, pupil in enumerate((30.0, 30.0, 30.0, 120.0))
    ]
    study = make_study(spark, samples, [logged(0, fixation=0, stimulus=1)])
    assert values(study.epochs(), "stim_mean_comb_pupil_norm_fix") == [(1,)]


def test_region_bounds_are_inclusive(spark):
    points = [(540.0, 0.0), (1380.0, 540.0), (1380.1, 540.0), (None, 5.0)]
    study = make_study(
        spark,
        [sample(time, x=x, y=y) for time, (x, y) in enumerate(points)],
        [logged(0, stimulus=0)],
    )
    assert values(study.stimulus_rows(STIMULUS_AREA), "timestamp_ms") == [(0,), (1,)]


def test_missing_block_labels(spark):
    tracked_counts = [(5, 0), (0, 5), (0, 0), (0,), (5,)]
    rows = [
        (1, trial, block, count)
        for trial, counts in enumerate(tracked_counts)
        for block, count in zip(tracking.VIEWING_BLOCKS, counts)
    ]
    labels = tracking.missing_block_labels(
        spark.createDataFrame(rows, ["session_id", "trial", "block", "comb_tracked"])
    )
    assert values(labels, "trial", "missing") == [
        (0, "stimulus"),
        (1, "fixation"),
        (2, "everything"),
        (3, None),
    ]


def test_baseline_panels_use_equal_width_position_bins(spark):
    study = make_study(
        spark,
        map(sample, range(4)),
        [logged(3 * time, fixation=time) for time in range(4)],
    )
    assert values(baselines.baseline_panels(study.baselines()), "panel") == [
        (1,),
        (2,),
        (3,),
        (3,),
    ]


def test_boxplot_hinges_differ_from_quartiles(spark):
    samples = [
        sample(time, pupil)
        for time, pupil in enumerate((1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None))
    ]
    study = make_study(spark, samples, [logged(0, stimulus=0)])
    boxplot_cols = ("min", "lower", "med", "upper", "max", "pos", "neg")
    assert (
        values(study.pupil_boxes(), *boxplot_cols)
        == [(1, 2, 3.5, 5, 5, None, None)] * 3
    )
    assert (
        values(study.pupil_boxes(skip_nulls=True), *boxplot_cols)
        == [(1, 2, 3.5, 5, 5, 1, 0)] * 3
    )
    outlier_df = outliers.pupil_quartile_outliers(study.timeline, study.settings.screen)
    assert values(outlier_df, "pupil_size", "q1", "q3") == [(100, 2.25, 4.75)] * 3


def test_block_summary_uses_custom_columns_stats_and_name_template(spark):
    timeline = make_study(
        spark, NOISY_FIXATION_SAMPLES, [logged(0, fixation=1)]
    ).timeline
    summary = blocks.summarize_blocks(
        timeline, "^left_gaze", ["max", "nulls"], "{column}_{stat}"
    )
    assert summary.columns[6:] == [
        "left_gaze_x_max",
        "left_gaze_x_nulls",
        "left_gaze_y_max",
        "left_gaze_y_nulls",
    ]
    assert values(summary) == [(1, 0, "fixation", 6, 1, 6, 2000, 1, 300, 0)]


def test_ratios_are_invariant_to_row_order_duplicates_other_sessions_and_scale(
    spark, odd_study
):
    samples, log = read_tables(spark, odd_study, "gaze_samples", "trial_log")
    session_df = samples.where("session_id = 3")
    session_df = (
        session_df.union(session_df)
        .repartition(7)
        .withColumn("average_pupil_size", col("average_pupil_size") * 3.7)
    )
    columns = [
        "trial",
        "epoch",
        "stim_n",
        "stim_med_comb_pupil_norm_fix",
        "stim_sd_mean_comb_pupil_norm_fix",
    ]
    assert_tables_equal(
        Study.of(session_df, log).epochs().select(columns),
        Study.of(samples, log).epochs().where("session_id = 3").select(columns),
    )


def test_detects_and_applies_custom_log_layout(spark):
    columns = [
        "session_id",
        "row_no",
        "stimuli",
        "valence",
        "loop_n",
        "et_cuetime",
        "et_cue_off",
        "answer_rt",
        "notes",
    ]
    layout = LogLayout.detect(columns, trial="loop_n")
    assert layout == LogLayout(
        "loop_n", ("et_cuetime", "et_cue_off"), ("stimuli", "valence", "answer_rt")
    )
    log = spark.createDataFrame([(1, 1, "a.png", "sad", 0, 1, 3, 0.4, "")], columns)
    samples = table(spark, "gaze_samples", map(sample, range(5))).withColumns(
        {"ip_index": lit(1), "average_velocity_x": lit(2.0)}
    )
    combined = Study.of(samples, log, StudySettings(log=layout)).combined()
    assert "ip_index" not in combined.columns
    assert values(combined, "timestamp_ms", "block", "valence", "comb_velocity_x") == [
        (1, "cue", "sad", 2),
        (2, "cue", "sad", 2),
    ]


def test_missing_columns_are_listed_in_error(spark):
    samples = table(spark, "gaze_samples", [])
    log = table(spark, "trial_log", [])
    with pytest.raises(MissingColumnsError, match="gaze samples: left_gaze_y"):
        Study.of(samples.drop("left_gaze_y"), log)
    with pytest.raises(MissingColumnsError, match="trial log: et_stim_off, stimuli"):
        Study.of(samples, log.drop("stimuli", "et_stim_off"))


@pytest.mark.parametrize(
    "make",
    [
        lambda: StudySettings(epoch_ms=0),
        lambda: StudySettings(match="near"),
        lambda: Region(5, 5, 0, 1),
    ],
)
def test_invalid_settings_are_rejected(make):
    with pytest.raises(ValueError):
        make()

"""Tests for upsampling lower-frequency eye tracker recordings to 1 ms intervals."""

import math

from gazelake import cli
from gazelake.operators import timeline
from gazelake.operators.upsampling import upsample_to_milliseconds
from gazelake.plans.study import Study
from tests.building import logged, sample, table, values
from tests.comparing import assert_tables_equal

TICKS_PER_MINUTE = 2**16


def test_interpolates_short_gaps_across_chunks_but_not_missing_values(
    spark, monkeypatch
):
    pupil_sizes = {-2: 100.0, 2: 0.0, 4: math.nan, 6: 50.0, 17: 70.0, 27: 80.0}
    rows = [
        sample(TICKS_PER_MINUTE + time, size) | {"left_in_blink": int(time == 2)}
        for time, size in pupil_sizes.items()
    ]
    extreme_timestamp_rows = [sample(-(2**63), 1.0), sample(2**63 - 1, 2.0)]
    samples_df = table(spark, "gaze_samples", rows * 3 + extreme_timestamp_rows)
    resampled_df = upsample_to_milliseconds(samples_df)

    actual_rows = values(
        resampled_df, "timestamp_ms", "measured", "average_pupil_size", "left_in_blink"
    )
    assert [(time - TICKS_PER_MINUTE, *rest) for time, *rest in actual_rows[1:-1]] == [
        *[(-2, True, 100, 0), (-1, False, 75, 0), (0, False, 50, 0), (1, False, 25, 0)],
        *[
            (2, True, 0, 1),
            (3, False, None, 1),
            (4, True, None, 0),
            (5, False, None, 0),
            (6, True, 50, 0),
        ],
        *[(time, time in pupil_sizes, 53 + time, 0) for time in range(17, 28)],
    ]
    assert_tables_equal(
        upsample_to_milliseconds(resampled_df).drop("measured"),
        resampled_df.drop("measured"),
    )
    monkeypatch.setattr(timeline, "FLOOD_ROWS", 1)
    assert_tables_equal(upsample_to_milliseconds(samples_df), resampled_df)


def test_main_job_matches_markers_between_original_samples_after_resampling(
    spark, tmp_path, capsys
):
    sample_rows = [
        sample(time, 400.0 if time <= 300 else 500.0) for time in range(0, 701, 4)
    ]
    table(spark, "gaze_samples", sample_rows).write.parquet(
        f"{tmp_path}/gaze_samples.parquet"
    )
    table(spark, "trial_log", [logged(0, fixation=1, stimulus=301)]).write.parquet(
        f"{tmp_path}/trial_log.parquet"
    )
    cli.main(["resample", str(tmp_path), str(tmp_path / "output")])
    epochs_df = Study.load(spark, capsys.readouterr().out.strip()).epochs()
    assert values(epochs_df, "epoch", "stim_n", "stim_med_comb_pupil_norm_fix") == [
        (1, 201, 1.25),
        (2, 199, 1.25),
    ]

"""Tests for interest area dwell statistics when pupil sizes have high cardinality within a trial."""

from pyspark.sql.functions import input_file_name

from gazelake.operators import interest_areas
from gazelake.operators.distributions import describe
from tests.building import values


def test_high_cardinality_pupil_sizes_are_counted_in_small_tasks(spark, monkeypatch):
    session, captured_dfs = spark.newSession(), []
    # Simulate a large study, where there are no idle cores and AQE would not shrink tasks to increase parallelism.
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    monkeypatch.setattr(
        interest_areas,
        "describe",
        lambda df, keys: captured_dfs.append(df) or describe(df, keys),
    )
    samples = session.range(1_000_000).selectExpr(
        *[
            "1L AS session_id",
            "int(id % 100) AS trial",
            "id AS timestamp_ms",
            "'a.png' AS stimuli",
        ],
        *["5D AS comb_gaze_x", "5D AS comb_gaze_y", "double(id) AS comb_pupil_size"],
    )
    baselines = session.range(100).selectExpr(
        "1L AS session_id", "int(id) AS trial", "2D AS fix_median_comb_pupil_size"
    )
    areas = session.sql(
        "SELECT 'a.png' stimuli, 1 area_id, 'face' area_name, 0 x_min, 9 x_max, 0 y_min, 9 y_max"
    )
    dwell = values(
        interest_areas.area_dwell(samples, baselines, areas),
        "trial",
        "samples",
        "pupil_med",
    )
    assert dwell == [(trial, 10_000, (499_950 + trial) / 2) for trial in range(100)]
    assert (
        max(
            size
            for _, size in captured_dfs[0].groupBy(input_file_name()).count().collect()
        )
        < 700_000
    )

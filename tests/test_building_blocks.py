"""Test column functions and generic operators against Python reference implementations."""

import math
import operator
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from gazelake.functions import student, ticks
from gazelake.functions.hexgrid import HexGrid
from gazelake.functions.numbers import percent
from gazelake.operators import distributions, timeline
from gazelake.operators.distributions import describe, quantile, value_counts
from gazelake.operators.runs import collapse_runs, with_chunk_position
from gazelake.operators.sequences import (
    forward_fill,
    with_nearest_values,
    with_running_count,
    with_chunk,
)
from gazelake.settings import SCREEN
from tests.building import values


def test_percent_rounds_half_to_even(spark):
    ratios_df = spark.createDataFrame(
        [(1, 32), (3, 32), (2, 3), (0, 0)], ["part", "whole"]
    )
    assert values(
        ratios_df.select(percent(col("part"), col("whole")).alias("percent"))
    ) == [(None,), (3.12,), (9.38,), (66.67,)]


def test_hex_grid_assigns_points_to_nearest_center(spark):
    rng, grid = Random(0), HexGrid(SCREEN)
    points = [(rng.uniform(0, 1920), rng.uniform(0, 1080)) for _ in range(2000)] + [
        (0.0, 0.0),
        (1920.0, 1080.0),
    ]
    actual = np.array(
        values(
            spark.createDataFrame(points, ["x", "y"]).select(
                "x", "y", *grid.center(grid.cell(col("x"), col("y")))
            )
        )
    )
    centers = (
        np.array(
            [
                (column + row % 2 / 2, row * math.sqrt(3) / 2)
                for row in range(37)
                for column in range(31)
            ]
        )
        / 30
    )
    normalized = actual / (1920, 1080, 1920, 1080)
    nearest = np.linalg.norm(normalized[:, None, :2] - centers, axis=2).argmin(axis=1)
    assert normalized[:, 2:] == pytest.approx(centers[nearest])


def test_student_distribution_matches_closed_forms_and_tables():
    t = np.array([0.0, 0.01, 0.7, 3.0, 50.0, 1e5])
    assert student.two_sided_tail(t, np.full(6, 1.0)) == pytest.approx(
        1 - 2 / np.pi * np.arctan(t), rel=1e-9
    )
    assert student.two_sided_tail(t, np.full(6, 2.0)) == pytest.approx(
        2 / (2 + t**2 + t * np.sqrt(2 + t**2)), rel=1e-9
    )
    normal_tails = [math.erfc(value / math.sqrt(2)) for value in t]
    assert student.two_sided_tail(t, np.full(6, 1e13)) == pytest.approx(
        normal_tails, rel=1e-9
    )
    t_table_values = [12.706204736, 4.302652730, 2.228138852, 1.983971519, 1.959963985]
    assert student.critical_value(
        0.95, np.array([1, 2, 10, 100, 1e13])
    ) == pytest.approx(t_table_values, rel=1e-9)


@pytest.mark.parametrize("start", [-1024, 0, 2**63 - 1024, -(2**63)])
def test_tick_bitmaps_have_set_semantics(spark, start):
    times = [start + offset for offset in (0, 1, 63, 64, 500, 1023)]
    bucket_df = timeline.clock_buckets(
        spark.createDataFrame(
            [(1, time) for time in times * 2], ["session_id", "timestamp_ms"]
        )
    )
    assert values(bucket_df.drop("ticks")) == [(1, start, start, start + 1023, 6, 6)]
    limits = sorted(
        {-(2**63), start + 2, start + 63, start + 64, start + 1023, 2**63 - 1}
    )
    cases_df = bucket_df.withColumn("limit", explode(lit(limits)))
    filtered_ticks = col("rest")
    result_columns = [
        ticks.tick_offsets(filtered_ticks["words"]),
        ticks.tick_count(filtered_ticks),
        ticks.first_tick(filtered_ticks),
        ticks.last_tick(filtered_ticks),
    ]
    for filter_ticks, predicate in (
        (ticks.ticks_from, operator.ge),
        (ticks.ticks_through, operator.le),
    ):
        for limit, *actual in (
            cases_df.withColumn("rest", filter_ticks(col("ticks"), col("limit")))
            .select("limit", *result_columns)
            .collect()
        ):
            expected = [time for time in times if predicate(time, limit)]
            assert actual == [
                [time - start for time in expected],
                len(expected),
                min(expected, default=None),
                max(expected, default=None),
            ]


def test_window_operators_work_across_chunk_boundaries(spark):
    rng = Random(1)
    positions = sorted(rng.sample(range(-300, 300), 200))
    sparse_values = [rng.choice([None] * 9 + [position]) for position in positions]
    df = with_chunk(
        spark.createDataFrame(
            [(key, *row) for key in "ab" for row in zip(positions, sparse_values)],
            "key string, at long, mark long",
        ),
        "at",
        3,
    )

    def reference_forward_fill(sequence: list) -> list:
        return list(accumulate(sequence, lambda acc, x: acc if x is None else x))

    nearest_df = with_nearest_values(
        df,
        ["key"],
        ["at"],
        earlier={"before": col("mark")},
        later={"after": col("mark")},
    )
    expected = list(
        zip(
            positions,
            [None, *reference_forward_fill(sparse_values)],
            [*reference_forward_fill(sparse_values[::-1])[-2::-1], None],
        )
    )
    assert values(nearest_df.where("key = 'b'"), "at", "before", "after") == expected
    assert values(
        forward_fill(df, ["key"], ["at"], ["mark"]).where("key = 'a'"), "at", "mark"
    ) == list(zip(positions, reference_forward_fill(sparse_values)))
    counts_df = with_running_count(df, ["key"], ["at"], 2).where("key = 'a'")
    assert values(counts_df, "at", "preceding", "total") == [
        (position, 2 * index, 400) for index, position in enumerate(positions)
    ]


def test_runs_merge_across_chunks_only_when_contiguous(spark):
    chunk_size = 2**16
    excluded_times = {3 * chunk_size, 4 * chunk_size - 4096}
    step = 4096
    times = [
        time
        for time in range(-chunk_size - step, 6 * chunk_size, step)
        if time != 5 * chunk_size
    ]
    samples_df = spark.createDataFrame(
        [(1, time, time not in excluded_times, time) for time in times],
        ["key", "timestamp_ms", "member", "level"],
    )
    runs_df = collapse_runs(
        with_chunk_position(samples_df, ["key"]).where("member"),
        ["key"],
        step,
        ends=["level"],
    )
    spans = [
        (-chunk_size - step, 3 * chunk_size - step),
        (3 * chunk_size + step, 4 * chunk_size - 2 * step),
        (4 * chunk_size, 5 * chunk_size - step),
        (5 * chunk_size + step, 6 * chunk_size - step),
    ]
    expected = [
        (start, end, (end - start) // step + 1, start, end) for start, end in spans
    ]
    assert (
        values(runs_df, "start_ms", "end_ms", "samples", "first_level", "last_level")
        == expected
    )


@pytest.mark.parametrize("max_values_per_task", [0, 50, 10**6])
def test_describe_is_exact(spark, monkeypatch, max_values_per_task):
    monkeypatch.setattr(distributions, "MAX_VALUES_PER_TASK", max_values_per_task)
    rng = np.random.default_rng(2)
    groups = [
        rng.normal(size=3001),
        rng.integers(-3, 4, 500),
        1e9 + rng.normal(size=40),
        10.0 ** rng.uniform(-99, 99, 60),
        [0.1] * 7,
    ]
    rows = [
        (key, float(value)) for key, group in enumerate(groups) for value in group
    ] + [(0, None), (5, None), (6, 2.0)]
    actual = values(
        describe(
            value_counts(spark.createDataFrame(rows, ["key", "x"]), ["key"], "x"),
            ["key"],
            decile=quantile(0.1),
        )
    )
    for key, group in enumerate(groups):
        expected_stats = (
            np.mean(group),
            np.std(group, ddof=1),
            *np.quantile(group, [0, 1, 0.5, 0.1]),
        )
        assert actual[key] == pytest.approx(
            (key, len(group), int(key == 0), *expected_stats), rel=1e-9
        )
    assert actual[4][4] == 0
    assert actual[5:] == [
        (5, 0, 1, None, None, None, None, None, None),
        (6, 1, 0, 2, None, 2, 2, 2, 2),
    ]


@pytest.mark.parametrize(
    ("broadcast_limit", "flood"), [(10**9, 10**6), (0, 10**6), (0, 10)]
)
def test_deduplication_strategies_return_same_rows(
    spark, monkeypatch, broadcast_limit, flood
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(timeline, "FLOOD_ROWS", flood)
    rows = [(1, time, time / 2) for time in range(0, 5000, 7)]
    samples_df = spark.createDataFrame(
        rows + rows[3:5] * 200, ["session_id", "timestamp_ms", "size"]
    )
    assert values(timeline.Timeline.of(samples_df).rows()) == rows

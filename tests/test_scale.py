"""Tests for the query plan properties that the library relies on to scale."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    expr,
    input_file_name,
    lit,
    spark_partition_id,
)

from gazelake.operators import groups, timeline
from gazelake.operators.baselines import last_samples
from gazelake.operators.groups import arranged_for_joins, join_group_stats, join_salted
from gazelake.operators.upsampling import upsample_to_milliseconds
from gazelake.plans.study import Study
from gazelake.queries import discover_queries
from gazelake.streaming.monitoring import SampleStore
from tests.building import logged, sample, make_study, table, values
from tests.plans import (
    get_pre_aggregation_shuffle_keys,
    get_physical_plan,
    get_output_row_counts,
)


@pytest.fixture(scope="module")
def large_study(large_scale, odd_study) -> Study:
    return Study.load(large_scale, odd_study)


def test_labelling_shuffles_samples_once_and_never_by_session_alone(large_study):
    plan = get_physical_plan(large_study.combined().drop("recording_session_label"))
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == ["slot"] * 2
    assert not re.search("Window|Sort|Broadcast", plan)


@pytest.mark.parametrize(
    ("copies", "broadcast_limit"), [(2, "-1"), (1, "-1"), (2, "10m")]
)
def test_partition_size_stays_bounded_as_sample_count_grows(
    spark, monkeypatch, copies, broadcast_limit
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    timestamps = range(0, 500_000, 500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    study = make_study(
        session, map(sample, [*timestamps] * copies), [logged(0, stimulus=100_000)]
    )
    rows = (
        study.stimulus_rows()
        .select("timestamp_ms", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.timestamp_ms for row in rows) == [
        ts for ts in timestamps if ts >= 100_000
    ]
    assert max(Counter(row.task for row in rows).values()) * copies < 150
    assert study.timeline.row_count >= len(timestamps) * copies


def _make_sparse_duplicates(spark):
    """Return a Spark session, unique timestamps, and the same timestamps with the first two duplicated.

    The session's broadcast threshold fits a few slots but not the timeline's intervals.
    """
    session = spark.newSession()
    timestamps = [*range(0, 200_000, 500)]
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    return session, timestamps, timestamps + timestamps[:2]


@pytest.mark.parametrize(
    "stage",
    [
        Study.stimulus_rows,
        Study.normalized,
        lambda study: study.timeline.unlabelled_rows(),
    ],
)
def test_only_buckets_with_duplicates_are_deduplicated_when_intervals_are_shuffled(
    spark, stage
):
    session, timestamps, with_duplicates = _make_sparse_duplicates(spark)
    study = make_study(session, map(sample, with_duplicates), [logged(0, stimulus=0)])
    df = stage(study)
    assert (
        sorted(row.timestamp_ms for row in df.collect()) == timestamps
        and not study.timeline.fits_broadcast
    )
    assert set(
        get_output_row_counts(
            df, r"Aggregate\(keys?=\[slot\S* session_id\S* timestamp_ms"
        )
    ) == {3}


def test_sample_store_sorts_large_input_partition_in_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 50)
    _, timestamps, with_duplicates = _make_sparse_duplicates(spark)
    store = SampleStore(spark, str(tmp_path))
    store.process(
        table(spark, "gaze_samples", map(sample, with_duplicates)).coalesce(1),
        batch_id=0,
    )
    assert values(store.result(), "timestamp_ms") == [(ts,) for ts in timestamps]
    assert (
        max(
            row_count
            for _, row_count in store.result()
            .groupBy(input_file_name())
            .count()
            .collect()
        )
        < 100
    )


def test_task_size_grows_up_to_a_limit_to_avoid_map_side_sort(spark):
    task_counts = [
        groups.task_count(spark, row_count)
        for row_count in (0, 10**8, 6 * 10**8, 10**10, 10**11)
    ]
    assert task_counts == [None, 200, 200, 2500, 25_000]


def test_multiple_passes_share_one_shuffle_and_unpersist_on_exit(large_study):
    with large_study.for_several_passes() as cached_study:
        counts = cached_study.block_counts()
        counts.collect()
        join_to_scan_plan = (
            get_physical_plan(counts)
            .split("ShuffledHashJoin")[1]
            .split("InMemoryTableScan")[0]
        )
        assert (
            cached_study.timeline.samples.is_cached
            and "Exchange" not in join_to_scan_plan
        )
    assert not cached_study.timeline.samples.is_cached


def test_upsampling_shuffles_samples_once_by_session_and_minute(large_scale):
    upsampled = upsample_to_milliseconds(
        table(large_scale, "gaze_samples", map(sample, [0, 4, 4, 8]))
    )
    assert re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(upsampled)
    ) == ["session_id, chunk"]


@pytest.mark.parametrize(
    "stage", [Study.epochs, Study.normalized, Study.normalized_stimulus_rows]
)
def test_baselines_and_downstream_stages_share_one_scan_and_exchange(
    large_study, stage
):
    df = stage(large_study)
    df.collect()
    assert get_pre_aggregation_shuffle_keys(
        get_physical_plan(df), "average_pupil_size"
    ) == ["slot"]
    assert "ReusedExchange" in get_physical_plan(df)


@pytest.mark.parametrize(
    ("query", "keys"),
    [
        ("approx_pupil_quantiles", ["slot"]),
        ("pupil_position_correction", ["slot"]),
        ("hex_dense_samples", ["slot", "session_id, cell_id, chunk"]),
    ],
)
def test_shuffle_keys_avoid_skew_from_long_sessions(
    large_scale, odd_study, query, keys
):
    assert (
        get_pre_aggregation_shuffle_keys(
            get_physical_plan(discover_queries()[query](large_scale, odd_study)),
            "average_pupil_size",
        )
        == keys
    )


def test_fits_broadcast_uses_session_threshold_and_includes_attached_columns(spark):
    session = spark.newSession()
    study_timeline = make_study(
        session, map(sample, range(0, 20_000, 500)), [logged(0, stimulus=0)]
    ).timeline
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    notes = session.createDataFrame(
        [(1, 0, "n" * 1000)], "session_id long, trial int, note string"
    )
    assert (
        study_timeline.fits_broadcast
        and not study_timeline.attach(notes).fits_broadcast
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    assert not study_timeline.fits_broadcast


def test_salted_join_spreads_hot_key_and_repeated_joins_shuffle_once(large_scale):
    df = large_scale.range(9000).withColumn("key", expr("if(id % 3 = 0, -1, id % 50)"))
    key_counts = df.groupBy("key").count()
    salted = join_salted(df, key_counts, ["key"], ["id"])
    assert values(salted) == values(join_group_stats(df, key_counts, ["key"]))
    assert "salt" in next(
        line for line in get_physical_plan(salted).splitlines() if "Exchange" in line
    )
    with arranged_for_joins(df, key_counts, ["key"], ["id"]) as join_fn:
        joined = join_fn(key_counts)
        assert len(joined.collect()) == 9000
        assert (
            "Exchange"
            not in get_physical_plan(joined)
            .split("ShuffledHashJoin")[1]
            .split("InMemoryTableScan")[0]
        )


def test_heavily_duplicated_rows_are_combined_map_side_even_outside_trials(
    large_scale, monkeypatch
):
    monkeypatch.setattr(timeline, "FLOOD_ROWS", 50)
    df = make_study(
        large_scale, map(sample, [0] * 99 + [5000, 5000]), [logged(0, stimulus=5000)]
    ).stimulus_rows()
    assert "REPARTITION_BY_COL" not in get_physical_plan(df)
    assert values(df, "timestamp_ms") == [(5000,)]


def test_normalization_adds_no_extra_join_on_samples(large_study):
    top_join = next(
        line
        for line in get_physical_plan(large_study.normalized()).splitlines()
        if "Join" in line
    )
    assert "[slot]" in top_join


def test_main_job_avoids_python_udfs_and_applies_window_limit_before_shuffle(
    large_study,
):
    plan = get_physical_plan(large_study.epochs())
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)
    assert (
        len(re.findall(r"\bWindow \[", plan))
        == len(re.findall("WindowGroupLimit .* Partial", plan))
        == 2
    )


@pytest.mark.parametrize(
    ("query", "measures"),
    [
        ("epoch_assign", set()),
        (
            "old_new_contrast",
            {"average_gaze_x", "average_gaze_y", "average_pupil_size"},
        ),
        ("gaze_pupil_fit", {"average_gaze_x", "average_gaze_y", "average_pupil_size"}),
    ],
)
def test_scans_prune_unused_measure_columns(spark, odd_study, query, measures):
    scanned_cols = ",".join(
        re.findall(
            r"FileScan parquet \[(.*?)\]",
            get_physical_plan(discover_queries()[query](spark, odd_study)),
        )
    )
    assert set(re.findall(r"(?:average|left|right)_\w+", scanned_cols)) == measures


def test_skewed_join_partition_is_split_despite_downstream_aggregate_on_join_key(
    large_scale,
):
    session = large_scale.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(100_000, numPartitions=8).withColumn(
        "key", expr("if(id % 10 = 0, id, -1)")
    )
    means = df.groupBy("key").agg(avg("id").alias("mean"))
    above_mean = (
        join_group_stats(df, means, ["key"])
        .groupBy("key")
        .agg(count_if(col("id") > col("mean")))
    )
    assert dict(above_mean.collect())[-1] == 45_000
    assert "skew=true" in get_physical_plan(above_mean)


def test_large_baseline_window_uses_salted_top_n(spark):
    df = spark.range(5000).select(
        lit(1).alias("session_id"),
        (col("id") % 2).alias("trial"),
        col("id").alias("timestamp_ms"),
    )
    window_df = last_samples(df, 1500)
    assert "salt" in get_physical_plan(window_df)
    assert values(window_df, "timestamp_ms") == [(ts,) for ts in range(2000, 5000)]

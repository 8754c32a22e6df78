"""Tests for the streaming jobs with out-of-order, duplicate and late data, including crash recovery and restarts."""

import re
from collections import Counter
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit

from gazelake import cli
from gazelake.settings import StudySettings
from gazelake.sources import keyed_tables
from gazelake.sources.keyed_tables import KeyedTable, compact
from gazelake.sources.outputs import CheckpointMismatchError, Output
from gazelake.sources.tables import read_table, stream_table
from gazelake.streaming.job import MINUTE_KEY
from gazelake.streaming.monitoring import LossAlerts, SampleStore, TrackingWindows
from gazelake.streaming.preprocessing import (
    EpochTable,
    LabelledSamples,
    RunningBaselines,
)
from tests.building import logged, sample, table, values
from tests.comparing import assert_tables_equal, run_reference_query
from tests.plain_csv import delivered_epochs, load_reference_deliveries


def split_into_three_batches(data_dir: str, table_name: str) -> list[pa.Table]:
    """Split a randomly ordered table into three overlapping batches. The last only has rows with session_id < 4."""
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet")
    batch_size = rows.num_rows // 3
    remaining = rows.slice(2 * batch_size)
    in_last_batch = pc.less(remaining["session_id"], 4)
    second_batch = pa.concat_tables(
        [rows.slice(batch_size, batch_size), remaining.filter(pc.invert(in_last_batch))]
    )
    return [
        rows.slice(0, batch_size),
        second_batch,
        pa.concat_tables(
            [
                remaining.filter(in_last_batch),
                rows.slice(0, batch_size // 4).filter(pc.field("session_id") < 4),
            ]
        ),
    ]


def append_batch(source_dir: Path, table_name: str, batch: pa.Table) -> None:
    table_dir = source_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def test_labels_match_reference_when_log_arrives_before_and_after_samples(
    spark, odd_study, tmp_path
):
    samples = split_into_three_batches(odd_study, "gaze_samples")
    log = split_into_three_batches(odd_study, "trial_log")
    for new_samples, new_log in (
        (samples[0], log[0]),
        (pa.concat_tables(samples[1:]), log[1]),
        (samples[0][:0], log[2]),
    ):
        append_batch(tmp_path, "gaze_samples", new_samples)
        append_batch(tmp_path, "trial_log", new_log)
        streams = [
            stream_table(spark, str(tmp_path), name)
            for name in ("gaze_samples", "trial_log")
        ]
        result = LabelledSamples(spark, str(tmp_path / "output")).catch_up(*streams)
    assert_tables_equal(result, run_reference_query("stream_label_samples", odd_study))


def test_late_off_marker_removes_labels(spark, tmp_path):
    job = LabelledSamples(spark, str(tmp_path))
    batches = [
        (map(sample, (5, 500_000)), [logged(0, stimulus=0)]),
        ([], [logged(1, fix_off=9)]),
    ]
    for batch_id, (samples, log) in enumerate(batches):
        job.process(
            table(spark, "gaze_samples", samples),
            table(spark, "trial_log", log),
            batch_id=batch_id,
        )
    assert values(job.result(), "timestamp_ms", "block") == [(5, "stimulus")]


def test_late_sample_merges_adjacent_alerts(spark, tmp_path):
    job = LossAlerts(spark, str(tmp_path))
    boundary_ms = 2**16
    untracked = [
        sample(time, x=None) for time in range(boundary_ms - 400, boundary_ms + 401, 50)
    ]
    job.process(table(spark, "gaze_samples", untracked[:8] + untracked[9:]), batch_id=0)
    assert job.result().count() == 2
    job.process(table(spark, "gaze_samples", [untracked[8]]), batch_id=1)
    assert values(job.result()) == [(1, boundary_ms - 400, boundary_ms + 400, 17)]


def test_reprocessing_a_batch_is_idempotent(spark, tmp_path):
    job = SampleStore(spark, str(tmp_path))
    batch = table(spark, "gaze_samples", map(sample, (1, 2, 2)))
    for batch_id in (0, 0, 1):
        job.process(batch, batch_id=batch_id)
    assert values(job.result(), "timestamp_ms") == [(1,), (2,)]


def test_job_resumes_from_snapshot_after_compaction(spark, tmp_path):
    job = TrackingWindows(spark, str(tmp_path))
    batches = [
        table(spark, "gaze_samples", map(sample, times))
        for times in ((1, 500_000), (1, 2), (2, 3))
    ]
    job.process(batches[0], batch_id=0)
    job.process(batches[1], batch_id=1)
    job.compact()
    for batch_id in (0, 2):
        job.process(batches[batch_id], batch_id=batch_id)
    assert [
        (version.number, version.is_snapshot) for version in job.output.versions()
    ] == [(1, True), (2, False)]
    assert values(job.result(), "window_start_ms", "n") == [
        (-1000, 3),
        (0, 3),
        (499_000, 1),
        (500_000, 1),
    ]


def test_epochs_of_unchanged_sessions_are_not_rewritten(spark, odd_study, tmp_path):
    job = EpochTable(read_table(spark, odd_study, "trial_log"), str(tmp_path))
    samples = read_table(spark, odd_study, "gaze_samples")
    for batch_id, session_id in enumerate((3, 4)):
        job.process(samples.where(samples.session_id == session_id), batch_id=batch_id)
    assert set(values(job.output.latest().read("epochs"), "session_id")) == {(4,)}
    assert set(values(job.result(), "session_id")) == {(3,), (4,)}


def count_scanned_rows(df) -> int:
    """Run the query and count the rows its file scans output after partition, row group and page pruning."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_lookup_after_compaction_prunes_partitions_and_skips_other_minutes(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    state = KeyedTable(Output(session, str(tmp_path)), "state", MINUTE_KEY)
    minutes = session.range(1600).select(
        lit(1).alias("session_id"), col("id").alias("chunk")
    )
    for batch in (
        minutes.where("chunk < 800"),
        minutes.where("chunk BETWEEN 700 AND 1598"),
    ):
        with state.output.publish() as version:
            state.write(version, batch)
    compact(state.output, [state])
    hit_df, miss_df = (
        state.lookup(minutes.where(col("chunk") == chunk), minutes.schema)
        for chunk in (750, 1599)
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*shelf",
        hit_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        values(hit_df) == [(1, 750)]
        and count_scanned_rows(hit_df) < 200
        and count_scanned_rows(miss_df) == 0
    )


def test_lookup_of_scattered_keys_scans_small_fraction_of_state(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    state = KeyedTable(Output(session, str(tmp_path)), "state", MINUTE_KEY)
    minutes = session.range(120_000).selectExpr(
        "id div 60 AS session_id", "id % 60 AS chunk"
    )
    with state.output.publish() as version:
        state.write(version, minutes)
    compact(state.output, [state])
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_keys = minutes.where("(session_id * 60 + chunk) % 2401 = 7")
    actual = state.lookup(lookup_keys, minutes.schema)
    assert (
        values(actual) == values(lookup_keys)
        and lookup_keys.count() == 50
        and count_scanned_rows(actual) < 120_000 / 20
    )
    monkeypatch.setattr(keyed_tables, "MAX_RANGES", 3)
    assert values(state.lookup(lookup_keys, minutes.schema)) == values(lookup_keys)


def test_auto_compaction_merges_versions_and_preserves_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_tables, "FOLD", 2)
    state = KeyedTable(Output(spark, str(tmp_path)), "state", ["id"])
    for i in range(7):
        with state.output.publish() as version:
            state.write(
                version, spark.range(i, i + 1), touched=spark.range(2 if i == 4 else 0)
            )
        keyed_tables.compact_if_needed(state.output, [state])
    assert [(version.since, version.number) for version in state.output.versions()] == [
        (0, 3),
        (4, 5),
        (6, 6),
    ]
    assert values(state.read()) == [(2,), (3,), (4,), (5,), (6,)]


def test_stream_fails_when_output_does_not_match_checkpoint(spark, odd_study, tmp_path):
    job = SampleStore(spark, str(tmp_path))
    job.process(table(spark, "gaze_samples", [sample(1)]), batch_id=0)
    with pytest.raises(StreamingQueryException, match="CheckpointMismatchError"):
        job.catch_up(stream_table(spark, odd_study, "gaze_samples"))


def test_has_batch_accepts_only_last_or_next_batch_from_same_writer(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with output.publish(4, writer="one"):
        pass
    assert output.has_batch(4, "one") and not output.has_batch(5, "one")
    for batch_id, writer in ((4, "another"), (5, ""), (2, "one"), (6, "one")):
        with pytest.raises(CheckpointMismatchError):
            output.has_batch(batch_id, writer)


def test_new_trial_in_long_session_does_not_read_earlier_samples(
    spark, tmp_path, monkeypatch
):
    starts = [trial * 10**6 for trial in range(4)]
    log = [
        logged(trial, fixation=start, stimulus=start + 2, stim_off=start + 4)
        for trial, start in enumerate(starts)
    ]
    samples = [
        sample(start + offset, 100.0 + offset)
        for start in starts
        for offset in range(5)
    ]
    job = EpochTable(table(spark, "trial_log", log), str(tmp_path))
    job.process(table(spark, "gaze_samples", samples[:15]), batch_id=0)

    original_lookup = KeyedTable.lookup
    rows_read = Counter()

    def spy_lookup(state, lookup_keys, schema):
        df = original_lookup(state, lookup_keys, schema)
        rows_read[state.name] += df.count()
        return df

    monkeypatch.setattr(KeyedTable, "lookup", spy_lookup)
    job.process(table(spark, "gaze_samples", samples[15:]), batch_id=1)
    assert rows_read["samples"] == 0 and rows_read["clock"] == 3
    assert set(values(job.output.latest().read("epochs"), "trial")) == {(3,)}
    assert values(job.result(), "trial", "stim_med_comb_pupil_size") == [
        (trial, 102.5) for trial in range(4)
    ]


def test_stream_command_writes_loss_alerts(spark, odd_study, tmp_path):
    cli.main(["stream", odd_study, str(tmp_path), "alerts"])
    assert_tables_equal(
        LossAlerts(spark, str(tmp_path)).result(),
        run_reference_query("stream_loss_alerts", odd_study),
    )


def test_running_baselines_reject_exact_matching(spark, tmp_path):
    with pytest.raises(ValueError, match="asof"):
        RunningBaselines(table(spark, "trial_log", []), str(tmp_path), StudySettings())


def expected_status(data_dir: str) -> list[dict]:
    reference = load_reference_deliveries(data_dir)
    accepted, rejected = (
        Counter(row["delivery_id"] for row in rows)
        for rows in (reference.samples, reference.rejected)
    )
    status_rows = []
    for session_id, delivery_id in reference.latest().items():
        dilations = [
            row["stim_med_comb_pupil_norm_fix"]
            for row in delivered_epochs(data_dir)
            if row["session_id"] == session_id
        ]
        non_null_dilations = [
            dilation for dilation in dilations if dilation is not None
        ]
        status_rows.append(
            {
                "session_id": session_id,
                "delivery_id": delivery_id,
                "delivery_count": sum(
                    row["session_id"] == session_id for row in reference.deliveries
                ),
                "accepted_lines": accepted[delivery_id],
                "rejected_lines": rejected[delivery_id],
                "epoch_rows": len(dilations),
                "mean_dilation": (
                    fmean(non_null_dilations) if non_null_dilations else None
                ),
            }
        )
    return status_rows


def test_streaming_a_partitioned_table_picks_up_new_partitions(
    spark, odd_study, tmp_path
):
    samples = read_table(spark, odd_study, "gaze_samples")
    for batch in (samples.where("session_id < 4"), samples.where("session_id >= 3")):
        batch.write.partitionBy("session_id").mode("append").parquet(
            str(tmp_path / "gaze_samples.parquet")
        )
        job = SampleStore(spark, str(tmp_path / "output"))
        result = job.catch_up(stream_table(spark, str(tmp_path), "gaze_samples"))
    assert_tables_equal(result, run_reference_query("stream_sample_store", odd_study))

"""Tests for CSV delivery ingestion against a reference parser, and for the downstream preprocessing job."""

import pytest

from gazelake.plans import ingest
from gazelake.queries import ingestion
from gazelake.sources.deliveries import SampleFiles
from gazelake.sources.outputs import Output
from gazelake.sources.tables import read_table, read_tables
from tests.building import values
from tests.comparing import assert_tables_equal, run_reference_query
from tests.plain_csv import delivered_epochs, load_reference_deliveries
from tests.plans import get_pre_aggregation_shuffle_keys, get_physical_plan


@pytest.mark.parametrize(
    ("query", "part"),
    [
        (ingestion.clean_csv_headers, "headers"),
        (ingestion.empty_column_profile, "profile"),
        (ingestion.ingest_sample_csv, "samples"),
        (ingestion.rejected_sample_lines, "rejected"),
        (ingestion.ingest_trial_log_csv, "log"),
    ],
)
def test_ingestion_matches_reference_parser(spark, study, query, part):
    assert_tables_equal(
        query(spark, study), getattr(load_reference_deliveries(study), part)
    )


def test_ingestion_is_idempotent_and_retains_rejected_lines(
    large_scale, odd_study, tmp_path
):
    for _ in range(2):
        ingest.ingest_samples(
            *read_tables(large_scale, odd_study, "deliveries", "delivery_lines"),
            str(tmp_path)
        )
    latest = Output(large_scale, str(tmp_path)).latest()
    assert_tables_equal(
        latest.read("samples"), load_reference_deliveries(odd_study).samples
    )
    assert_tables_equal(
        latest.read("rejected_lines"), load_reference_deliveries(odd_study).rejected
    )


def test_malformed_log_records_are_quarantined(spark, odd_study, tmp_path):
    version = ingest.ingest_logs(
        read_table(spark, odd_study, "deliveries"), str(tmp_path)
    )
    assert (
        version.read("rejected_records").count()
        == load_reference_deliveries(odd_study).misfit_records
        > 0
    )


def test_sessions_without_epochs_are_listed(spark, odd_study, tmp_path):
    version = ingest.preprocess_deliveries(
        *read_tables(spark, odd_study, "deliveries", "delivery_lines"), str(tmp_path)
    )
    actual = values(version.read("sessions_without_epochs"), "session_id", "reason")
    assert actual == [
        (1, "no_log"),
        (2, "no_samples"),
        (32, "no_samples"),
        (33, "no_samples"),
    ]


def expected_merged_epochs(folder: str, columns: list[str]) -> list[dict]:
    replaced_ids = {row["session_id"] for row in delivered_epochs(folder)}
    unchanged = [
        row
        for row in run_reference_query("preprocess_study", folder).to_pylist()
        if row["session_id"] not in replaced_ids
    ]
    return [
        {name: row.get(name) for name in columns}
        for row in unchanged + delivered_epochs(folder)
    ]


def test_lines_are_shuffled_twice_by_delivery_and_chunk(large_scale, odd_study):
    lines = SampleFiles(
        *read_tables(large_scale, odd_study, "deliveries", "delivery_lines")
    ).classified()
    assert (
        get_pre_aggregation_shuffle_keys(get_physical_plan(lines), "line_text")
        == ["delivery_id, chunk"] * 2
    )


def test_duplicate_timestamps_are_rejected_regardless_of_line_distance(spark):
    lines = [
        (1, 1, "timestamp"),
        (1, 9, "5"),
        (1, 9, "5"),
        (1, 10, "5.0"),
        (1, 10**6, "5"),
        (1, 2, "5,"),
    ]
    files = SampleFiles(
        spark.createDataFrame([(1, 1)], ["delivery_id", "session_id"]),
        spark.createDataFrame(lines, ["delivery_id", "line_no", "line_text"]),
    )
    expected = [
        (2, "field_count"),
        (9, None),
        (10, "repeated_timestamp"),
        (10**6, "repeated_timestamp"),
    ]
    assert values(files.classified(), "line_no", "reason") == expected

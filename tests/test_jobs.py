"""Tests for the outputs written by the batch jobs."""

import gzip
from collections import Counter
from pathlib import Path

import pytest
from gazelake.plans import legacy, preprocess
from gazelake.queries.preprocessing import resume_study_run
from gazelake.scratch import materialize, scratch_scope, run_concurrently
from gazelake.sources.outputs import Output
from gazelake.sources.tables import read_table
from tests.building import values
from tests.comparing import run_reference_query


def nullify_csv_na_values(df):
    return df.replace(["", "NA"], None)


RESUMABLE_RUN_OUTPUTS = {
    "combined": "combine_recording",
    "baselines": "fixation_baseline",
    "epochs": "preprocess_study",
}


def expected_ledger(folder: str) -> list[dict]:
    combined, baselines, epochs = (
        Counter(run_reference_query(name, folder)["session_id"].to_pylist())
        for name in RESUMABLE_RUN_OUTPUTS.values()
    )
    ledger = []
    for row in run_reference_query("study_inventory", folder).to_pylist():
        session_id = row["session_id"]
        status_checks = {
            "no_samples": row["samples"],
            "no_log": row["logged_trials"],
            "not_aligned": combined[session_id],
            "no_epochs": epochs[session_id],
        }
        status = next(
            (
                failure_status
                for failure_status, count in status_checks.items()
                if not count
            ),
            "done",
        )
        counts = {
            "combined_rows": combined[session_id],
            "baseline_rows": baselines[session_id],
            "epoch_rows": epochs[session_id],
        }
        if row["samples"] or row["log_rows"]:
            ledger.append(
                {"session_id": session_id, "status": status, "samples": row["samples"]}
                | counts
            )
    return ledger


def test_latest_raises_when_no_run_has_completed(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no run has completed"):
        Output(spark, str(tmp_path / "nothing")).latest()


def test_scratch_tables_use_checkpoint_dir_and_scope_cleans_up_only_its_own(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    outer_df = materialize(session.range(3))
    with scratch_scope():
        run_concurrently(
            session,
            lambda: materialize(session.range(4)),
            lambda: materialize(session.range(5)),
        )
        assert len(list(tmp_path.glob("gazelake/*"))) == 3
    assert len(list(tmp_path.glob("gazelake/*"))) == 1
    assert outer_df.count() == 3

"""End-to-end tests for ingesting raw files of any layout into the combined table, epochs and quality report."""

import csv
from operator import itemgetter

import pytest
from py4j.java_gateway import GatewayClient

from gazelake import cli
from gazelake.plans import raw_study
from gazelake.queries import ingestion
from gazelake.sources import combined_files
from gazelake.sources.file_trees import AmbiguousParticipantError
from gazelake.sources.outputs import Version
from gazelake.sources.raw_files import RawFiles
from gazelake.sources.tables import read_tables
from tests.building import values, write_recording_files
from tests.comparing import assert_tables_equal, run_reference_query
from tests.plain_csv import (
    combined_under_own_headers,
    log_order,
    saved_columns,
    tracking_overview,
)


def test_deliveries_are_combined_using_per_file_headers(spark, study):
    sort_key = itemgetter("delivery_id", "timestamp_ms", "row_no", "marker_pos")
    actual = ingestion.combine_delivered_files(spark, study).toArrow()
    expected = sorted(combined_under_own_headers(study), key=sort_key)
    assert actual.column_names == list(expected[0]) and actual.num_rows == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key), expected
    ):
        assert actual_row == expected_row


def test_participants_in_same_directory_use_separate_logs_and_columns(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "lab [1]"
    write_recording_files(input_dir / "raw", "A_12", "sad", 500)
    write_recording_files(input_dir / "raw", "B_12", "glad", 600)
    (input_dir / "no log_et.csv").write_text("timestamp\n1\n")
    (input_dir / "empty_stim.csv").write_text("")
    cli.main(
        [
            "raw-files",
            str(input_dir),
            str(tmp_path / "output"),
            "--trial-column",
            "loop_this_n",
            "--save-combined",
        ]
    )
    version = Version(spark, capsys.readouterr().out.strip())

    assert values(version.read("participants")) == [
        ("A_12", "done", 702, 2, 1, 100, 1.25),
        ("B_12", "done", 702, 2, 1, 100, 1.5),
        ("empty", "no_sample_file", 0, 0, None, None, None),
        ("no log", "no_log_file", 0, 0, None, None, None),
    ]
    attributes = [("stimuli", "a,b.png"), ("valence", "glad")]
    epochs = values(
        version.read("epochs", participant="B_12"), "epoch", "stim_n", "attributes"
    )
    assert epochs == [(1, 201, attributes), (2, 199, attributes)]
    assert values(
        version.read("tracking", participant="A_12"), "n_fixation", "n_stimulus"
    ) == [(300, 400)]
    *_, last_row = rows = list(
        csv.DictReader(
            (input_dir / "raw" / "A_12_combined.csv").read_text().splitlines()
        )
    )
    get_fields = itemgetter(
        "timestamp_ms", "block", "stimuli", "valence", "comb_velocity_x"
    )
    assert len(rows) == 702 and get_fields(last_row) == (
        "701",
        "rating",
        "a,b.png",
        "sad",
        "350.5",
    )

    cli.main(
        [
            "combined-files",
            str(input_dir),
            str(tmp_path / "again"),
            "--attributes",
            "stimuli",
            "valence",
            "absent",
        ]
    )
    rerun = Version(spark, capsys.readouterr().out.strip())
    for table in ("epochs", "headline", "baselines", "pupil_boxes"):
        common_cols = [
            name
            for name in version.read(table).columns
            if name not in ("session_id", "attributes")
        ]
        assert_tables_equal(
            rerun.read(table).select(common_cols),
            version.read(table).select(common_cols),
        )
    assert values(rerun.read("epochs", epoch=1), "valence", "absent") == [
        ("glad", None),
        ("sad", None),
    ]


def test_file_pair_command_writes_epochs_and_normalized_samples(
    spark, tmp_path, capsys
):
    write_recording_files(tmp_path, "p", "sad", 500)
    path_args = [
        str(tmp_path / "p_et.csv"),
        str(tmp_path / "output"),
        "--log",
        str(tmp_path / "p_stim.csv"),
    ]
    cli.main(
        [
            "file-pair",
            *path_args,
            "--participant",
            "007 b",
            "--trial-column",
            "loop_this_n",
            "--save-normalized",
        ]
    )
    epochs = Version(spark, capsys.readouterr().out.strip()).read("epochs")
    actual = values(
        epochs, "participant", "epoch", "stim_n", "stim_med_comb_pupil_norm_fix"
    )
    assert actual == [("007 b", 1, 201, 1.25), ("007 b", 2, 199, 1.25)]

    header, first, *middle, last = (
        (tmp_path / "007 b_normalized.csv").read_text().splitlines()
    )
    assert header == (
        "timestamp_ms,row_no,trial,block,stimuli,valence,comb_gaze_x,comb_gaze_y,"
        "comb_pupil_size,med_comb_pupil_norm_fix,mean_comb_pupil_norm_fix,comb_velocity_x,missing_samples"
    )
    assert first == '0,1,0,fixation,"a,b.png",sad,900.0,300.0,400.0,1.0,1.0,0.0,0'
    assert last == '701,1,0,rating,"a,b.png",sad,900.0,300.0,500.0,1.25,1.25,350.5,0'
    assert len(middle) == 700 and not list(tmp_path.glob("*_combined.csv"))


def test_duplicate_participant_across_file_pairs_raises(spark, tmp_path):
    for visit in ("first", "second"):
        write_recording_files(tmp_path / visit, "p_41", "sad", 500)
    with pytest.raises(AmbiguousParticipantError, match="'p_41'.*first.*second"):
        RawFiles.below(spark, str(tmp_path))


def test_line_numbers_are_consecutive_across_input_splits(spark, tmp_path):
    lines = ["timestamp,note", *(f"{time},é" for time in range(3000)), "", "last"]
    for participant, line_ending in (("visit 007", "\n"), ("visit 12", "\r\n")):
        raw_dir = tmp_path / f"lab 1+{participant}" / "raw"
        raw_dir.mkdir(parents=True)
        (raw_dir / f"{participant}_et.csv").write_bytes(
            line_ending.join(lines).encode()
        )
    (raw_dir / "visit 12_stim.csv").write_text('stimuli\n"a\nb"\n')
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "4096")

    files = RawFiles.below(small_split_session, str(tmp_path))
    deliveries = files.deliveries()
    numbered_lines = files.lines()
    assert values(deliveries, "participant", "log_csv") == [
        ("visit 007", None),
        ("visit 12", 'stimuli\n"a\nb"\n'),
    ]
    actual = values(
        numbered_lines.join(deliveries, "delivery_id"),
        "participant",
        "line_no",
        "line_text",
    )
    assert actual == [
        (name, *line)
        for name in ("visit 007", "visit 12")
        for line in enumerate(lines, start=1)
    ]


def test_pairing_jvm_calls_do_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    calls = []
    original_send = GatewayClient.send_command

    def spy_send_command(client, command, *args, **kwargs):
        calls.append(command)
        return original_send(client, command, *args, **kwargs)

    monkeypatch.setattr(GatewayClient, "send_command", spy_send_command)
    call_counts = {}
    for num_pairs in (2, 300):
        for i in range(num_pairs):
            site_dir = tmp_path / str(num_pairs) / f"site {i % 7}"
            site_dir.mkdir(parents=True, exist_ok=True)
            (site_dir / f"p{i}_et.csv").touch()
            (site_dir / f"p{i}_stim.csv").touch()
        calls.clear()
        manifest = RawFiles.below(spark, str(tmp_path / str(num_pairs))).manifest
        call_counts[num_pairs] = sum(not command.startswith("m\n") for command in calls)
        assert manifest.dropna().select("delivery_id").distinct().count() == num_pairs
    assert call_counts[300] <= call_counts[2]


def test_delivery_quality_report_matches_reference(large_scale, odd_study, tmp_path):
    inputs = read_tables(large_scale, odd_study, "deliveries", "delivery_lines")
    version = raw_study.report_delivery_quality(*inputs, str(tmp_path))
    assert_tables_equal(
        version.read("overview").drop("session_id"), tracking_overview(odd_study)
    )


def test_saved_deliveries_keep_only_their_populated_columns(
    large_scale, odd_study, tmp_path, monkeypatch
):
    monkeypatch.setattr(combined_files, "ROWS_PER_FILE", 100)
    inputs = read_tables(large_scale, odd_study, "deliveries", "delivery_lines")
    version = raw_study.save_deliveries(*inputs, str(tmp_path))
    assert_tables_equal(
        version.read("combined_columns").drop("session_id"), saved_columns(odd_study)
    )
    files = version.read("combined_files").collect()
    assert any(file.part > 1 for file in files)
    for file in files:
        with open(file.file.removeprefix("file:"), newline="") as csv_file:
            assert sum(1 for _ in csv.DictReader(csv_file)) == file.rows


@pytest.mark.parametrize(
    ("definition", "plainly"),
    [
        ("raw_log_order_check", log_order),
        ("tracking_overview", tracking_overview),
        ("combined_columns", saved_columns),
    ],
)
def test_reference_sql_matches_reference_csv_parser(study, definition, plainly):
    assert_tables_equal(run_reference_query(definition, study), plainly(study))


def test_check_logs_command_does_not_require_sample_files(spark, tmp_path, capsys):
    logs = {
        "backward": 'note,ET_cue,et_probe_off\n"two\nlines",5,9\nno marker,,\nx,8,junk\ny,8,8.0\n',
        "empty": "",
        "sound": "etProbe\r\n1\r\n2\r\n",
    }
    for name, text in logs.items():
        (tmp_path / f"{name}_stim.csv").write_text(text)
    cli.main(["check-logs", str(tmp_path), str(tmp_path / "output")])
    assert values(
        Version(spark, capsys.readouterr().out.strip()).read("log_order")
    ) == [
        (
            f"file:{tmp_path}/backward_stim.csv",
            ["et_cue", "et_probe_off"],
            5,
            1,
            1,
            False,
        ),
        (f"file:{tmp_path}/empty_stim.csv", [], 0, 0, 0, True),
        (f"file:{tmp_path}/sound_stim.csv", ["et_probe"], 2, 0, 0, True),
    ]

"""Tests for CSV reads across input splits with per-file headers, named file writes, and the legacy CSV job."""

import csv
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from gazelake import cli
from gazelake.operators.columns import MissingColumnsError
from gazelake.plans.legacy import preprocess_legacy_files
from gazelake.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    TEXT,
    TRACKER_EYES,
    gaze_and_pupil_columns,
    schema,
)
from gazelake.sources import csv_files
from gazelake.sources.csv_files import CsvFiles, read_by_header
from gazelake.sources.file_trees import AmbiguousParticipantError, FileTree
from gazelake.sources.legacy_files import LegacyFiles
from gazelake.sources.outputs import Version
from gazelake.sources.text_files import write_text_files
from tests.building import values
from tests.plain_csv import BOM, clean_names, records

LEGACY_LABELS = (
    "timestamp,trials_this_n,block,stimuli,group,key_resp_rt,key_resp_corr,correct_ans"
)
LEGACY_HEADER = ",".join([LEGACY_LABELS, *gaze_and_pupil_columns(TRACKER_EYES)])


@pytest.fixture(scope="module")
def small_splits(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "40k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_records_match_reference_parser_across_split_boundaries(small_splits, tmp_path):
    rng = random.Random(0)
    # Deliberately fuzz the parser with a random mix of quotes, commas and line endings.
    fuzzed = "".join(
        rng.choices(
            ['"', '""', ",", "\n", "\r\n", "é", " b"], [2, 1, 4, 3, 1, 3, 1], k=90_000
        )
    )
    texts = {
        "jumbled": f'{BOM}"Two\r\nLines",b\n{fuzzed}end',
        "long cell": 'a,b\n1,"' + "x,y\n" * 20_000 + '"\n2,5" screen\n3,last',
        "plain": "\r\n\r\nB,A\r\n" + "".join(f'"{i}, ok",{i}\r\n' for i in range(9000)),
        "header only": "a",
        "empty": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    tree = FileTree(small_splits, str(tmp_path))
    files = CsvFiles(tree, tree.files())

    parsed = {
        f"file:{tmp_path}/{name}": records(text.removeprefix(BOM))
        for name, text in texts.items()
    }
    headers = {
        file: clean_names(rows[0]) if rows else None for file, rows in parsed.items()
    }
    assert dict(values(files.headers, "file", "names")) == headers
    actual = files.records().select("file", "cells", "fits").collect()
    assert sorted(
        (file, [cell.strip(" ") for cell in cells], fits)
        for file, cells, fits in actual
    ) == sorted(
        (file, cells, len(cells) == len(rows[0]))
        for file, rows in parsed.items()
        for cells in rows[1:]
    )
    assert (
        tree.lines()
        .where(col("file").endswith("plain"))
        .select("split")
        .distinct()
        .count()
        > 3
    )


def test_read_by_header_conforms_different_columns_to_target_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Trial,inBlink,note,other\n0,TRUE,"x, y",?\n1.0,0, NA ,?\nTrial,inBlink,note,other'
    )
    (tmp_path / "b.csv").write_text("size,in_blink,trial\n2.5e2,1.0,2\n.,junk,3\n")
    tree = FileTree(spark, str(tmp_path))
    target_schema = schema(trial=INT, in_blink=BOOLEAN, size=DOUBLE, note=TEXT)
    actual = values(
        read_by_header(tree, tree.files(), target_schema, required=["trial"])
    )
    assert actual == [
        (0, True, None, "x, y"),
        (1, False, None, None),
        (2, True, 250, None),
        (3, None, None, None),
    ]
    (tmp_path / "c.csv").write_text("trial,size\n4")
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="does not fit the header of .*c.csv: 4"
    ):
        read_by_header(tree, tree.files(), target_schema, required=["trial"]).count()


def test_unclosed_quote_raises_after_max_record_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_LINES", 50)
    (tmp_path / "cut.csv").write_text('a,b\n1,2\n3,"oops\n' + "4,5\n" * 60)
    tree = FileTree(spark, str(tmp_path))
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="opens in line 3 of .*cut.csv is not closed",
    ):
        CsvFiles(tree, tree.files())


def test_write_text_files_is_atomic_and_does_not_overwrite(spark, tmp_path):
    paths = [(0, f"file:{tmp_path}/a b/new/x.csv"), (1, f"file:{tmp_path}/y.csv")]
    files = spark.createDataFrame(paths, "file_id long, file string")
    lines = spark.range(6).selectExpr(
        "id % 2 AS file_id", "-id AS position", "string(id) AS line"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="lost"):
        write_text_files(
            files,
            lines.withColumn("line", expr("if(line = '5', raise_error('lost'), line)")),
        )
    assert not list(tmp_path.iterdir())

    (tmp_path / "y.csv").write_text("the user's")
    (_, first_path), (_, second_path) = values(write_text_files(files, lines))
    assert first_path == paths[0][1] and second_path.startswith(f"file:{tmp_path}/y-")
    written = {
        f"file:{path}": path.read_text()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert written == {
        first_path: "4\n2\n0\n",
        second_path: "5\n3\n1\n",
        paths[1][1]: "the user's",
    }


def write_legacy_file(path: Path, header: str = LEGACY_HEADER) -> None:
    blocks = (
        [("NA", "NA", 250)] * 10
        + [(0, "fixationtime", 400)] * 10
        + [(0, "stimulustime", 500)] * 10
    )
    lines = [
        f"{time},{trial},{block},a.png,young,0.5,1,left,{'960,' * 3}{'540,' * 3}{size},{size},{size}"
        for time, (trial, block, size) in enumerate([*blocks, (0, "texttime", 1)])
    ]
    path.parent.mkdir(parents=True)
    path.write_text("\n".join([header, *lines]))


def test_legacy_job_accepts_single_file_with_any_name(spark, tmp_path, capsys):
    write_legacy_file(tmp_path / "p 07" / "raw" / "export.csv")
    cli.main(
        [
            "legacy-files",
            str(tmp_path / "p 07" / "raw" / "export.csv"),
            str(tmp_path / "output"),
            "--explore",
        ]
    )
    ratio_columns = [
        "stim_med_average_pupil_norm_fix",
        "stim_med_average_pupil_norm_pf",
    ]
    version = Version(spark, capsys.readouterr().out.strip())
    assert values(version.read("epoch_series")) == [("p 07", 0, 1, 1.25, 2, 10)]
    assert values(version.read("figures"), "session_id") == [("p 07",)]
    epochs = version.read("epochs")
    assert values(epochs, "session_id", "group_label", "stim_n", *ratio_columns) == [
        ("p 07", "young", 10, 1.25, 2)
    ]
    (saved,) = csv.DictReader(
        (tmp_path / "p 07" / "preprocessed" / "epoch_summary.csv")
        .read_text()
        .splitlines()
    )
    assert [saved[name] for name in ratio_columns] == ["1.25", "2.0"]


def test_legacy_files_reject_missing_columns_and_ambiguous_participants(
    spark, tmp_path
):
    write_legacy_file(
        tmp_path / "one" / "7" / "raw" / "raw_combined.csv",
        LEGACY_HEADER.replace("block", "phase"),
    )
    with pytest.raises(MissingColumnsError, match="7/raw/raw_combined.csv: block$"):
        LegacyFiles(spark, str(tmp_path))
    write_legacy_file(tmp_path / "other" / "7" / "raw_combined.csv")
    with pytest.raises(AmbiguousParticipantError, match="'7'.*one.*other"):
        LegacyFiles(spark, str(tmp_path))

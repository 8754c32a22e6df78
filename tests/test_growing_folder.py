"""Tests for incremental processing of raw files as participants are added, modified and deleted between runs."""

import pytest
from pyspark.sql.functions import col, lit

from gazelake.plans.growing_folder import IncrementalFolderProcessor
from gazelake.settings import LogLayout, StudySettings
from gazelake.sources.file_trees import FileTree
from gazelake.sources.outputs import Output
from gazelake.sources.raw_files import RawFiles
from tests.building import mount_folder, values, write_recording_files
from tests.failing import SimulatedCrash, dying_after

SETTINGS = StudySettings(log=LogLayout(trial="loop_this_n"))


def test_update_reprocesses_only_changed_participants_and_recovers_from_crash(
    spark, tmp_path
):
    input_dir = tmp_path / "lab"
    root = mount_folder(spark, tmp_path)
    processor = IncrementalFolderProcessor(spark, f"{root}/output")
    output = Output(spark, f"{root}/output")

    def update() -> int:
        return processor.update(RawFiles.below(spark, f"{root}/lab"), SETTINGS)

    def read_participants() -> list[tuple]:
        return values(
            processor.read("participants"), "participant", "status", "mean_dilation"
        )

    for participant in ("kept", "late log", "redone", "withdrawn"):
        write_recording_files(input_dir, participant, "sad", 500)
    log_path = (input_dir / "late log_stim.csv").rename(tmp_path / "log.csv")
    assert update() == 4
    before = read_participants()
    assert [status for _, status, _ in before] == [
        "done",
        "no_log_file",
        "done",
        "done",
    ]
    assert update() == 0 and len(output.versions()) == 1

    log_path.rename(input_dir / "late log_stim.csv")
    write_recording_files(input_dir, "redone", "glad", 1000)
    write_recording_files(input_dir / "site 2", "new", "glad", 600)
    with dying_after("rejected_lines"), pytest.raises(SimulatedCrash):
        update()
    assert read_participants() == before
    assert update() == 3

    for file in input_dir.glob("withdrawn_*"):
        file.unlink()
    assert update() == 0
    dilations = {"kept": 1.25, "late log": 1.25, "new": 1.5, "redone": 2.5}
    assert read_participants() == [
        (participant, "done", dilation) for participant, dilation in dilations.items()
    ]
    epochs = values(
        processor.read("epochs"), "participant", "stim_med_comb_pupil_norm_fix", "epoch"
    )
    assert epochs == [(*pair, epoch) for pair in dilations.items() for epoch in (1, 2)]
    v1, v2, _ = (version.name for version in output.versions())
    assert dict(values(processor.ledger(), "participant", "version")) == dict.fromkeys(
        dilations, v2
    ) | {"kept": v1}


def test_settings_change_reprocesses_all_participants_once_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    def write_manifest(files, version, settings):
        version.write(
            "participants",
            files.manifest.withColumn("epoch_ms", lit(settings.epoch_ms)),
        )

    monkeypatch.setattr(
        "gazelake.plans.growing_folder.write_participant_tables", write_manifest
    )
    input_dir = tmp_path / "lab"
    processor = IncrementalFolderProcessor(spark, str(tmp_path / "output"))
    input_dir.mkdir()
    assert (
        processor.update(RawFiles.below(spark, str(input_dir))) == 0
        and processor.read("participants").isEmpty()
    )

    participants = [f"p{i:02d}" for i in range(60)]
    for participant in participants:
        (input_dir / f"{participant}_et.csv").touch()
    files = RawFiles.below(spark, str(input_dir))
    assert (
        processor.update(files)
        == processor.update(files, StudySettings(epoch_ms=100), pairs_per_wave=20)
        == 60
    )
    assert values(processor.read("participants"), "participant", "epoch_ms") == [
        (name, 100) for name in participants
    ]
    batch_sizes = [
        size
        for (size,) in values(processor.ledger().groupBy("version").count(), "count")
    ]
    assert len(batch_sizes) == 3 and max(batch_sizes) <= 30


def test_filtered_tree_scans_only_selected_files(spark, tmp_path):
    for i in range(40):
        (tmp_path / f"p {i}+é.csv").write_text(str(i))
    tree = FileTree(spark, str(tmp_path))
    lines = tree.only(tree.files().where(col("file").rlike(r"p [12]\d\+"))).lines()
    assert sorted(int(line.line_text) for line in lines.collect()) == list(
        range(10, 30)
    )
    scan = lines._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 20

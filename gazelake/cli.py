"""Command line for the jobs. On a cluster, pass this file to ``spark-submit``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import astuple

from pyspark.sql import SparkSession

from gazelake.operators.coverage import TOLERANCE
from gazelake.operators.upsampling import MAX_GAP_MS
from gazelake.plans import ingest, legacy, preprocess, raw_study, reports
from gazelake.plans.growing_folder import PAIRS_PER_BATCH, IncrementalFolderProcessor
from gazelake.plans.resume import ResumableRun
from gazelake.plans.study import Study
from gazelake.queries import discover_queries
from gazelake.session import build_session
from gazelake.settings import (
    SCREEN,
    STIMULUS_AREA,
    LegacySettings,
    LogLayout,
    Region,
    StudySettings,
)
from gazelake.sources.outputs import Output
from gazelake.sources.raw_files import LOG_SUFFIX, SAMPLE_SUFFIX, RawFiles
from gazelake.sources.tables import read_table, read_tables, stream_table
from gazelake.streaming.monitoring import (
    LossAlerts,
    SampleStore,
    SiteGazeMaps,
    TrackingWindows,
)
from gazelake.streaming.preprocessing import (
    DeliveryInbox,
    EpochTable,
    LabelledSamples,
    RunningBaselines,
)

Arguments = argparse.Namespace

# Each streaming job with the table that it takes as fixed, if any, and those that it reads as streams.
_STREAMING_JOBS = {
    "samples": (SampleStore, None, ["gaze_samples"]),
    "tracking": (TrackingWindows, None, ["gaze_samples"]),
    "alerts": (LossAlerts, None, ["gaze_samples"]),
    "maps": (SiteGazeMaps, "recordings", ["gaze_samples"]),
    "labels": (LabelledSamples, None, ["gaze_samples", "trial_log"]),
    "baselines": (RunningBaselines, "trial_log", ["gaze_samples"]),
    "epochs": (EpochTable, "trial_log", ["gaze_samples"]),
    "inbox": (DeliveryInbox, "delivery_lines", ["deliveries"]),
}


def _settings(arguments: Arguments) -> StudySettings:
    return StudySettings(
        baseline_window=arguments.baseline_window,
        epoch_ms=arguments.epoch_ms,
        screen=Region(*arguments.screen),
        stimulus_area=Region(*arguments.stimulus_area),
        match="asof" if arguments.as_of else "exact",
        inherit_attributes=not arguments.as_of,
        log=LogLayout(
            arguments.trial_column,
            tuple(arguments.markers),
            tuple(arguments.attributes),
        ),
    )


def _build_legacy_settings(arguments: Arguments) -> LegacySettings:
    return LegacySettings(
        arguments.fixation_window, arguments.prefixation_window, arguments.epoch_ms
    )


def _load_study(spark: SparkSession, arguments: Arguments) -> Study:
    return Study.load(spark, arguments.input, _settings(arguments))


def _preprocess_and_report(files: RawFiles, arguments: Arguments) -> None:
    saving = arguments.save_combined, arguments.save_normalized
    raw_study.preprocess_raw_files(
        files, arguments.output, _settings(arguments), *saving
    )


def _preprocess(spark: SparkSession, arguments: Arguments) -> None:
    """from samples and trial logs to epochs and quality figures"""
    inputs = read_tables(spark, arguments.input, "gaze_samples", "trial_log")
    preprocess.preprocess(
        *inputs, arguments.output, _settings(arguments), arguments.save_samples
    )


def _resume(spark: SparkSession, arguments: Arguments) -> None:
    """the main job in waves of sessions, going on where an earlier start stopped"""
    inputs = read_tables(spark, arguments.input, "gaze_samples", "trial_log")
    ResumableRun(*inputs, arguments.output, _settings(arguments)).start(arguments.waves)


def _deliveries(spark: SparkSession, arguments: Arguments) -> None:
    """the main job on the tables of delivered CSV text"""
    inputs = read_tables(spark, arguments.input, "deliveries", "delivery_lines")
    ingest.preprocess_deliveries(*inputs, arguments.output, _settings(arguments))


def _raw_files(spark: SparkSession, arguments: Arguments) -> None:
    """the main job and the report on a tree of raw CSV files, each read under its own header"""
    files = RawFiles.below(
        spark, arguments.input, arguments.sample_suffix, arguments.log_suffix
    )
    _preprocess_and_report(files, arguments)


def _file_pair(spark: SparkSession, arguments: Arguments) -> None:
    """the same for one participant, whose sample file is the input"""
    files = RawFiles.of_pair(
        spark, arguments.participant, arguments.input, arguments.log
    )
    _preprocess_and_report(files, arguments)


def _update_files(spark: SparkSession, arguments: Arguments) -> None:
    """the main job and the report for just those raw files of a tree that are new or have changed"""
    files = RawFiles.below(
        spark, arguments.input, arguments.sample_suffix, arguments.log_suffix
    )
    IncrementalFolderProcessor(spark, arguments.output).update(
        files, _settings(arguments), arguments.pairs_per_wave
    )


def _combined_files(spark: SparkSession, arguments: Arguments) -> None:
    """the main job and the report again, from combined CSV files that were saved earlier"""
    raw_study.reprocess_combined_files(
        spark, arguments.input, arguments.output, _settings(arguments)
    )


def _check_logs(spark: SparkSession, arguments: Arguments) -> None:
    """whether the block times of one raw trial log, or of all in a tree, ever run backwards"""
    raw_study.check_log_files(
        spark, arguments.input, arguments.output, arguments.log_suffix
    )


def _resample(spark: SparkSession, arguments: Arguments) -> None:
    """a copy of the study in which slower trackers have a sample for every millisecond"""
    samples, trial_log = read_tables(
        spark, arguments.input, "gaze_samples", "trial_log"
    )
    preprocess.resample(samples, arguments.output, arguments.max_gap_ms, trial_log)


def _export(spark: SparkSession, arguments: Arguments) -> None:
    """the combined and normalised samples as CSV per session"""
    preprocess.export_stages(
        _load_study(spark, arguments), arguments.output, compress=not arguments.plain
    )


def _report(spark: SparkSession, arguments: Arguments) -> None:
    """the tables of the quality report"""
    report = (
        reports.combined_eye_report
        if arguments.combined_eye
        else reports.quality_report
    )
    report(_load_study(spark, arguments), arguments.output)


def _coverage(spark: SparkSession, arguments: Arguments) -> None:
    """whether each logged block has as many samples as it lasted"""
    inputs = read_tables(spark, arguments.input, "gaze_samples", "trial_log")
    reports.check_coverage(
        *inputs, arguments.output, _settings(arguments), arguments.tolerance
    )


def _legacy(spark: SparkSession, arguments: Arguments) -> None:
    """epochs of recordings that were archived already labelled"""
    job = legacy.explore_legacy if arguments.explore else legacy.preprocess_legacy
    job(
        read_table(spark, arguments.input, "legacy_samples"),
        arguments.output,
        _build_legacy_settings(arguments),
    )


def _legacy_files(spark: SparkSession, arguments: Arguments) -> None:
    """the same for one labelled CSV file or a tree of them, with three summary files for each"""
    settings = _build_legacy_settings(arguments)
    legacy.preprocess_legacy_files(
        spark, arguments.input, arguments.output, settings, arguments.explore
    )


def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """a streaming job on the tables' new files, going on where it stopped"""
    job_class, fixed_table, streamed_tables = _STREAMING_JOBS[arguments.name]
    job = job_class(
        read_table(spark, arguments.input, fixed_table) if fixed_table else spark,
        arguments.output,
    )
    streams = [stream_table(spark, arguments.input, name) for name in streamed_tables]
    trigger = (
        {"processingTime": arguments.every}
        if arguments.every
        else {"availableNow": True}
    )
    job.start(*streams, **trigger).awaitTermination()


def _query(spark: SparkSession, arguments: Arguments) -> None:
    """any ready-made query, saved under its name"""
    with Output(spark, arguments.output).publish() as version:
        version.write(
            arguments.name, discover_queries()[arguments.name](spark, arguments.input)
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "gazelake", description="Gaze and pupil analytics for whole studies."
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def command(
        job: Callable[[SparkSession, Arguments], None],
        *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.strip("_").replace("_", "-"), help=job.__doc__, parents=options
        )
        added.add_argument("input", help="the folder or file to read")
        added.add_argument("output", help="the folder to publish in")
        added.set_defaults(job=job)
        return added

    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--baseline-window",
        type=int,
        default=StudySettings.baseline_window,
        metavar="SAMPLES",
    )
    rules.add_argument("--epoch-ms", type=int, default=StudySettings.epoch_ms)
    rules.add_argument(
        "--as-of", action="store_true", help="lose no marker and inherit no attribute"
    )
    edges = ("X_MIN", "X_MAX", "Y_MIN", "Y_MAX")
    rules.add_argument(
        "--screen", type=float, nargs=4, default=astuple(SCREEN), metavar=edges
    )
    rules.add_argument(
        "--stimulus-area",
        type=float,
        nargs=4,
        default=astuple(STIMULUS_AREA),
        metavar=edges,
    )
    rules.add_argument("--trial-column", default=LogLayout.trial, metavar="COLUMN")
    study = argparse.ArgumentParser(add_help=False, parents=[rules])
    study.add_argument(
        "--markers", nargs="+", default=LogLayout.markers, metavar="COLUMN"
    )
    study.add_argument(
        "--attributes", nargs="+", default=LogLayout.attributes, metavar="COLUMN"
    )
    files = argparse.ArgumentParser(add_help=False, parents=[rules])
    files.add_argument(
        "--save-combined",
        action="store_true",
        help="save the labelled samples beside their input",
    )
    files.add_argument(
        "--save-normalized",
        action="store_true",
        help="save them there with their pupil ratios",
    )
    files.set_defaults(markers=(), attributes=())

    command(_preprocess, study).add_argument(
        "--save-samples", action="store_true", help="save the samples as CSV too"
    )
    command(_resume, study).add_argument("--waves", type=int, default=8)
    command(_deliveries, study)
    tree = argparse.ArgumentParser(add_help=False)
    tree.add_argument("--sample-suffix", default=SAMPLE_SUFFIX)
    tree.add_argument("--log-suffix", default=LOG_SUFFIX)
    command(_raw_files, files, tree)
    pair = command(_file_pair, files)
    pair.add_argument(
        "--log", required=True, metavar="FILE", help="the participant's trial log"
    )
    pair.add_argument("--participant", required=True, metavar="ID")
    update = command(_update_files, rules, tree)
    update.add_argument("--pairs-per-wave", type=int, default=PAIRS_PER_BATCH)
    update.set_defaults(markers=(), attributes=())
    command(_combined_files, study)
    command(_check_logs).add_argument("--log-suffix", default=LOG_SUFFIX)
    command(_resample).add_argument("--max-gap-ms", type=int, default=MAX_GAP_MS)
    command(_export, study).add_argument(
        "--plain", action="store_true", help="write .csv instead of .csv.gz"
    )
    command(_report, study).add_argument(
        "--combined-eye", action="store_true", help="the short report"
    )
    command(_coverage, study).add_argument(
        "--tolerance", type=float, default=TOLERANCE, metavar="SHARE"
    )
    archive = argparse.ArgumentParser(add_help=False)
    archive.add_argument(
        "--fixation-window",
        type=int,
        default=LegacySettings.fixation_window,
        metavar="SAMPLES",
    )
    archive.add_argument(
        "--prefixation-window",
        type=int,
        default=LegacySettings.prefixation_window,
        metavar="SAMPLES",
    )
    archive.add_argument("--epoch-ms", type=int, default=LegacySettings.epoch_ms)
    archive.add_argument(
        "--explore", action="store_true", help="add the exploratory statistics"
    )
    command(_legacy, archive)
    command(_legacy_files, archive)
    stream = command(_stream)
    stream.add_argument("name", choices=_STREAMING_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, for instance every '10 seconds'",
    )
    command(_query).add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print the last version folder that it published."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    arguments.job(spark, arguments)
    print(Output(spark, arguments.output).latest().folder)


if __name__ == "__main__":
    main()

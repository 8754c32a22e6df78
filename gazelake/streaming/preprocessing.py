"""Streaming versions of the main job's stages, updated incrementally as input arrives."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    median,
    shiftright,
    stddev_samp,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from gazelake.functions.gaze import is_gaze_in_region
from gazelake.operators import baselines
from gazelake.operators.alignment import align
from gazelake.operators.columns import relocate_columns
from gazelake.operators.groups import join_group_stats
from gazelake.operators.responses import DILATION_COLUMN
from gazelake.operators.samples import clean_samples
from gazelake.operators.sequences import SAMPLE_CHUNK_BITS, with_chunk
from gazelake.operators.timeline import Timeline, clock_buckets
from gazelake.plans.ingest import process_deliveries, with_row_counts
from gazelake.plans.study import Study
from gazelake.schemas import (
    DOUBLE,
    INT,
    LONG,
    SAMPLE_KEYS,
    SESSION_KEYS,
    TRIAL_KEYS,
    gaze_and_pupil_columns,
    schema,
)
from gazelake.scratch import materialize, run_concurrently
from gazelake.settings import AS_OF_SETTINGS, StudySettings
from gazelake.sources.outputs import Version
from gazelake.streaming.job import MINUTE_KEY, StreamJob


def _require_as_of(settings: StudySettings) -> None:
    if settings.match != "asof":
        raise ValueError(
            "this job needs match='asof': with exact matching, a late sample can relabel any other"
        )


class EpochTable(StreamJob):
    """Maintains the epoch summary from a stream of samples and a static trial log.

    A late sample can match a previously unmatched marker and relabel everything after it. Each batch therefore
    realigns the stored clock buckets of its sessions, which are a thousandth the size of their samples. Only trials
    whose segments changed are recomputed, and only the minutes of samples they cover are read.
    """

    def __init__(
        self,
        trial_log: DataFrame,
        output_folder: str,
        settings: StudySettings = StudySettings(),
    ) -> None:
        super().__init__(trial_log.sparkSession, output_folder)
        self._trial_log = trial_log
        self._settings = settings
        self._samples = self.sample_table("samples", MINUTE_KEY)
        self._clock = self.table("clock", MINUTE_KEY, shelved_by=SESSION_KEYS)
        self._trials = self.table("trials", TRIAL_KEYS, shelved_by=SESSION_KEYS)
        self._epochs = self.table("epochs", TRIAL_KEYS, shelved_by=SESSION_KEYS)

    def prepare(self, df: DataFrame) -> DataFrame:
        return clean_samples(df).select(*SAMPLE_KEYS, *gaze_and_pupil_columns())

    def update(self, batch_df: DataFrame, version: Version) -> None:
        new_samples = self._samples.write_evenly(version, with_chunk(batch_df))
        timeline, sessions = self._realigned(new_samples, version)
        changed_df = self._changed_trials(timeline, sessions, version)
        timeline = replace(
            timeline,
            stretches=join_group_stats(
                timeline.stretches, changed_df, TRIAL_KEYS, "left_semi"
            ),
        )
        stored_samples = self._samples.lookup(
            with_chunk(timeline.stretches, "bucket"), new_samples.schema
        )
        study = Study(
            timeline.over(stored_samples.unionByName(new_samples)), self._settings
        )
        self._epochs.write(version, study.epochs(), changed_df)

    def _realigned(
        self, new_samples: DataFrame, version: Version
    ) -> tuple[Timeline, DataFrame]:
        """Realign the sessions with new samples. Return their fixation and stimulus segments and the session keys."""
        timestamps = new_samples.select(*MINUTE_KEY, "timestamp_ms")
        buckets = clock_buckets(
            self._samples.lookup(timestamps, timestamps.schema).unionByName(timestamps)
        )
        updated_df = self._clock.write(version, with_chunk(buckets, "bucket"))
        sessions = updated_df.select(SESSION_KEYS).distinct()
        unchanged_df = self._clock.lookup(sessions, updated_df.schema).join(
            updated_df, list(MINUTE_KEY), "left_anti"
        )
        trial_log = join_group_stats(
            self._trial_log, sessions, SESSION_KEYS, "left_semi"
        )
        timeline = align(
            new_samples, trial_log, self._settings, unchanged_df.unionByName(updated_df)
        )
        return timeline.blocks("fixation", "stimulus"), sessions

    def _changed_trials(
        self, timeline: Timeline, sessions: DataFrame, version: Version
    ) -> DataFrame:
        """Return added, removed or modified trials. Samples are append-only, so their count reveals any change."""
        segment = struct(
            "row_no",
            "block",
            *self._settings.log.attributes,
            "first_ms",
            "last_ms",
            "samples",
        )
        current_df = timeline.stretches.groupBy(TRIAL_KEYS).agg(
            bit_xor(xxhash64(to_json(segment))).alias("fingerprint")
        )
        union_df = current_df.unionByName(
            self._trials.lookup(sessions, current_df.schema)
        )
        changed_df = materialize(
            union_df.groupBy(union_df.columns)
            .count()
            .where("count = 1")
            .select(TRIAL_KEYS)
            .distinct()
        )
        self._trials.write(
            version,
            join_group_stats(current_df, changed_df, TRIAL_KEYS, "left_semi"),
            changed_df,
        )
        return changed_df

    def result(self) -> DataFrame:
        return self._epochs.read()


class RunningBaselines(StreamJob):
    """Maintains each trial's baseline from a stream of samples and a static trial log.

    A sample evicted from a baseline window can never re-enter it, so the window is the only state needed.
    """

    def __init__(
        self,
        trial_log: DataFrame,
        output_folder: str,
        settings: StudySettings = AS_OF_SETTINGS,
    ) -> None:
        super().__init__(trial_log.sparkSession, output_folder)
        _require_as_of(settings)
        self._trial_log = trial_log
        self._settings = settings
        self._baselines = self.table("baselines", TRIAL_KEYS)

    def prepare(self, df: DataFrame) -> DataFrame:
        on_screen_df = clean_samples(df).where(is_gaze_in_region(self._settings.screen))
        return on_screen_df.select(*SAMPLE_KEYS, "comb_pupil_size")

    def update(self, batch_df: DataFrame, version: Version) -> None:
        window_size = self._settings.baseline_window
        pupil = col("comb_pupil_size")
        trial_log = join_group_stats(
            self._trial_log,
            batch_df.select(SESSION_KEYS).distinct(),
            SESSION_KEYS,
            "left_semi",
        )
        fixation = align(batch_df, trial_log, self._settings).blocks("fixation")
        new_samples = baselines.last_samples(fixation.rows(), window_size).select(
            *TRIAL_KEYS, "timestamp_ms", pupil
        )

        window_type = ArrayType(schema(timestamp_ms=LONG, comb_pupil_size=DOUBLE))
        stored_df = self._baselines.lookup(
            fixation.stretches, schema(session_id=LONG, trial=INT, window=window_type)
        )
        candidates = (
            stored_df.select(*TRIAL_KEYS, inline("window"))
            .unionByName(new_samples)
            .repartition(*TRIAL_KEYS)
            .distinct()
        )
        summaries = (
            baselines.last_samples(candidates, window_size)
            .groupBy(TRIAL_KEYS)
            .agg(
                count("*").alias("window_n"),
                F.min("timestamp_ms").alias("first_ms"),
                F.max("timestamp_ms").alias("last_ms"),
                avg(pupil).alias("pupil_mean"),
                median(pupil).alias("pupil_median"),
                stddev_samp(pupil).alias("pupil_sd"),
                collect_list(struct("timestamp_ms", pupil)).alias("window"),
            )
        )
        self._baselines.write(version, summaries)

    def result(self) -> DataFrame:
        return self._baselines.read().drop("window")


class LabelledSamples(StreamJob):
    """Maintains labelled samples from two input streams: the samples and the trial log.

    Each batch relabels the minutes that received new samples, plus each session's stored minutes from its
    earliest new marker onward.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        settings: StudySettings = AS_OF_SETTINGS,
    ) -> None:
        super().__init__(spark, output_folder)
        _require_as_of(settings)
        self._settings = settings
        self._samples = self.sample_table("samples", MINUTE_KEY)
        self._minutes = self.table("minutes", MINUTE_KEY, shelved_by=SESSION_KEYS)
        self._trial_log = self.table("trial_log", SESSION_KEYS, accumulates=True)
        self._labelled = self.sample_table("labelled", MINUTE_KEY, accumulates=False)

    def prepare(self, samples: DataFrame, trial_log: DataFrame) -> DataFrame:
        """Union the two streams, so that each batch advances them together under a single checkpoint."""
        pupil_samples = clean_samples(samples).select(*SAMPLE_KEYS, "comb_pupil_size")
        return pupil_samples.select(struct("*").alias("sample")).unionByName(
            trial_log.select(struct("*").alias("log_row")), allowMissingColumns=True
        )

    def update(self, batch_df: DataFrame, version: Version) -> None:
        new_samples, new_log = run_concurrently(
            version.spark,
            lambda: self._samples.write_evenly(
                version, with_chunk(batch_df.dropna(subset="sample").select("sample.*"))
            ),
            lambda: self._trial_log.write(
                version, batch_df.dropna(subset="log_row").select("log_row.*")
            ),
        )
        minutes = self._minutes.write(
            version, new_samples.select(*MINUTE_KEY).distinct()
        )
        minutes = materialize(
            minutes.unionByName(self._minutes_after(new_log, minutes.schema)).distinct()
        )
        samples = self._samples.lookup(minutes, new_samples.schema).unionByName(
            new_samples
        )
        trial_log = self._trial_log.lookup(minutes, new_log.schema).unionByName(new_log)
        labelled_df = (
            align(samples, trial_log, self._settings)
            .rows()
            .select(
                *MINUTE_KEY,
                "timestamp_ms",
                "trial",
                "block",
                (col("timestamp_ms") - col("marker_ms")).alias("ms_in_block"),
                "stimuli",
                "comb_pupil_size",
            )
        )
        self._labelled.write(version, labelled_df, minutes)

    def _minutes_after(self, new_log: DataFrame, key_schema: StructType) -> DataFrame:
        earliest_chunk = shiftright(
            F.min(array_min(array(*self._settings.log.markers))), SAMPLE_CHUNK_BITS
        )
        changes = new_log.groupBy(SESSION_KEYS).agg(
            earliest_chunk.alias("first_changed")
        )
        stored_minutes = join_group_stats(
            self._minutes.lookup(changes, key_schema), changes, SESSION_KEYS
        )
        return stored_minutes.where(col("chunk") >= col("first_changed")).select(
            *MINUTE_KEY
        )

    def result(self) -> DataFrame:
        return self._labelled.read().drop("chunk")


class DeliveryInbox(StreamJob):
    """Validates every incoming delivery and runs the main job on the latest delivery of each session.

    :meth:`result` returns each session's status; :meth:`epochs` returns the epoch table.
    """

    def __init__(
        self,
        lines: DataFrame,
        output_folder: str,
        settings: StudySettings = StudySettings(),
    ) -> None:
        super().__init__(lines.sparkSession, output_folder)
        self._lines, self._settings = lines, settings
        self._receipts = self.table("receipts", SESSION_KEYS, accumulates=True)
        self._epochs = self.table("epochs", SESSION_KEYS)
        self._status = self.table("status", SESSION_KEYS)

    def update(self, batch_df: DataFrame, version: Version) -> None:
        batch_df = materialize(batch_df.dropDuplicates(["delivery_id"]))
        new_receipts = self._receipts.write(
            version, batch_df.select("session_id", "delivery_id", "delivered_at")
        )
        latest_df = (
            self._receipts.lookup(new_receipts, new_receipts.schema)
            .unionByName(new_receipts)
            .groupBy(SESSION_KEYS)
            .agg(
                F.max(struct("delivered_at", "delivery_id"))["delivery_id"].alias(
                    "delivery_id"
                ),
                count_distinct("delivery_id").alias("delivery_count"),
            )
        )
        superseded_df = materialize(
            new_receipts.join(latest_df, "delivery_id", "left_anti")
        )
        new_latest_df = new_receipts.join(superseded_df, "delivery_id", "left_anti")
        epochs = process_deliveries(
            batch_df, self._lines, version, self._settings, superseded_df
        )
        epochs = self._epochs.write(version, epochs, new_latest_df)

        row_count_tables = {
            "accepted_lines": "samples",
            "rejected_lines": "rejected_lines",
        }
        epoch_metrics = [
            count("*").alias("epoch_rows"),
            avg(DILATION_COLUMN).alias("mean_dilation"),
        ]
        new_stats = (
            with_row_counts(
                new_latest_df.select("delivery_id"), version, **row_count_tables
            )
            .join(
                epochs.groupBy("delivery_id").agg(*epoch_metrics), "delivery_id", "left"
            )
            .fillna(0, ["epoch_rows"])
        )
        stored_stats = self._status.lookup(new_receipts, new_stats.schema).join(
            new_latest_df, "delivery_id", "left_anti"
        )
        status_df = latest_df.join(new_stats.unionByName(stored_stats), "delivery_id")
        self._status.write(
            version, relocate_columns(status_df, {"session_id": ["delivery_id"]})
        )

    def result(self) -> DataFrame:
        return self._status.read()

    def epochs(self) -> DataFrame:
        return self._epochs.read()

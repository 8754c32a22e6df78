"""Streaming jobs that let the operator monitor whole recordings live. None of them requires the trial log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, pmod, try_divide

from gazelake.functions.gaze import gaze, is_tracked, is_gaze_in_region
from gazelake.functions.hexgrid import HexGrid
from gazelake.operators.runs import (
    merge_partial_runs,
    with_chunk_position,
    partial_runs,
)
from gazelake.operators.samples import clean_samples
from gazelake.operators.sequences import with_chunk
from gazelake.schemas import SAMPLE_KEYS, SESSION_KEYS
from gazelake.scratch import materialize
from gazelake.settings import SCREEN, Region, require_positive
from gazelake.sources.keyed_tables import KeyedTable
from gazelake.sources.outputs import Version
from gazelake.streaming.job import MINUTE_KEY, SampleDeduplicator, StreamJob


def _upsert_totals(
    table: KeyedTable, increments: DataFrame, group_cols: list[str], version: Version
) -> None:
    """Add a batch's per-group sums to the stored running totals."""
    increments = materialize(increments)
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in group_cols
    ]
    totals = (
        table.lookup(increments, increments.schema)
        .unionByName(increments)
        .groupBy(group_cols)
        .agg(*sums)
    )
    table.write(version, totals)


class SampleStore(StreamJob):
    """Cleans, deduplicates and stores incoming samples."""

    def __init__(self, spark: SparkSession, output_folder: str) -> None:
        super().__init__(spark, output_folder)
        self._seen = SampleDeduplicator(self)
        self._samples = self.sample_table("samples", SESSION_KEYS)

    def prepare(self, df: DataFrame) -> DataFrame:
        return clean_samples(df)

    def update(self, batch_df: DataFrame, version: Version) -> None:
        self._samples.write(
            version, self._seen.admit(batch_df, version, for_sorting=True)
        )

    def result(self) -> DataFrame:
        return self._samples.read()


class TrackingWindows(StreamJob):
    """Aggregates gaze loss, blinks and mean pupil size over sliding windows of each session's event time."""

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        slide_ms: int = 1000,
        slides_per_window: int = 2,
        screen: Region = SCREEN,
    ) -> None:
        super().__init__(spark, output_folder)
        require_positive(slide_ms=slide_ms, slides_per_window=slides_per_window)
        self._slide_ms = slide_ms
        self._slides_per_window = slides_per_window
        self._screen = screen
        self._seen = SampleDeduplicator(self)
        self._windows = self.table("windows", MINUTE_KEY)

    def prepare(self, df: DataFrame) -> DataFrame:
        return clean_samples(df).select(
            *SAMPLE_KEYS, *gaze("comb"), "comb_in_blink", "comb_pupil_size"
        )

    def update(self, batch_df: DataFrame, version: Version) -> None:
        timestamp = col("timestamp_ms")
        aggregations = {
            "n": count("*"),
            "tracked": count_if(is_tracked()),
            "on_screen": count_if(is_gaze_in_region(self._screen)),
            "blinking": count_if("comb_in_blink"),
            "pupil_sum": F.sum("comb_pupil_size"),
            "pupil_count": count("comb_pupil_size"),
        }
        # Pre-aggregate per slide, so only the partial sums are exploded into the overlapping windows.
        window_starts = array(
            *[
                col("slide") - lag * self._slide_ms
                for lag in range(self._slides_per_window)
            ]
        )
        increments = (
            self._seen.admit(batch_df, version)
            .groupBy(
                "session_id",
                (timestamp - pmod(timestamp, self._slide_ms)).alias("slide"),
            )
            .agg(*[expr.alias(name) for name, expr in aggregations.items()])
            .select(
                "session_id",
                explode(window_starts).alias("window_start_ms"),
                *aggregations
            )
        )
        _upsert_totals(
            self._windows,
            with_chunk(increments, "window_start_ms"),
            [*MINUTE_KEY, "window_start_ms"],
            version,
        )

    def result(self) -> DataFrame:
        windows = self._windows.read().withColumn(
            "mean_pupil", try_divide("pupil_sum", "pupil_count")
        )
        return windows.drop("chunk", "pupil_sum", "pupil_count")


class SiteGazeMaps(StreamJob):
    """Maintains a cumulative heatmap of on-screen gaze per site. Sessions with no known site share one heatmap."""

    def __init__(
        self, recordings: DataFrame, output_folder: str, grid: HexGrid = HexGrid(SCREEN)
    ) -> None:
        super().__init__(recordings.sparkSession, output_folder)
        self._sites = recordings.select("session_id", "site")
        self._grid = grid
        self._seen = SampleDeduplicator(self)
        self._maps = self.table("maps", ["site"])

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            clean_samples(df)
            .where(is_gaze_in_region(self._grid.region))
            .select(*SAMPLE_KEYS, *gaze("comb"))
        )

    def update(self, batch_df: DataFrame, version: Version) -> None:
        increments = (
            self._seen.admit(batch_df, version)
            .groupBy("session_id", self._grid.cell(*gaze("comb")).alias("cell_id"))
            .count()
            .join(self._sites, SESSION_KEYS, "left")
            .groupBy("site", "cell_id")
            .agg(F.sum("count").alias("count"))
        )
        _upsert_totals(self._maps, increments, ["site", "cell_id"], version)

    def result(self) -> DataFrame:
        return self._maps.read().select(
            "site", "cell_id", *self._grid.center(col("cell_id")), "count"
        )


class LossAlerts(StreamJob):
    """Detects runs of gaze loss. Lost samples at most ``max_step_ms`` apart belong to the same run, even with
    tracked samples between them. A run lasting at least ``min_duration_ms`` triggers an alert.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_folder: str,
        max_step_ms: int = 50,
        min_duration_ms: int = 300,
    ) -> None:
        super().__init__(spark, output_folder)
        self._max_step_ms = max_step_ms
        self._min_duration_ms = min_duration_ms
        self._lost = self.sample_table("lost_samples", MINUTE_KEY)
        self._pieces = self.table("pieces", MINUTE_KEY, shelved_by=SESSION_KEYS)
        self._alerts = self.table("alerts", SESSION_KEYS)

    def prepare(self, df: DataFrame) -> DataFrame:
        return clean_samples(df).where(~is_tracked()).select(SAMPLE_KEYS)

    def update(self, batch_df: DataFrame, version: Version) -> None:
        """Recompute partial runs for the affected minutes, then merge them with those of the other minutes."""
        lost_df = self._lost.write(version, with_chunk(batch_df.distinct()))
        indexed_df = with_chunk_position(
            self._lost.lookup(lost_df, lost_df.schema).unionByName(lost_df),
            SESSION_KEYS,
        )
        updated_df = self._pieces.write(
            version, partial_runs(indexed_df, SESSION_KEYS, self._max_step_ms)
        )

        sessions = updated_df.select(SESSION_KEYS)
        unchanged_df = self._pieces.lookup(sessions, updated_df.schema).join(
            updated_df, list(MINUTE_KEY), "left_anti"
        )
        runs = merge_partial_runs(
            updated_df.unionByName(unchanged_df), SESSION_KEYS, self._max_step_ms
        )
        alerts = runs.where(col("end_ms") - col("start_ms") >= self._min_duration_ms)
        self._alerts.write(version, alerts, sessions)

    def result(self) -> DataFrame:
        return self._alerts.read().withColumnRenamed("samples", "lost_samples")

"""The stages of the main job, each exposed as a DataFrame over all sessions of a study."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    median,
    percentile_approx,
    try_divide,
)

from gazelake.functions.gaze import is_gaze_in_region
from gazelake.functions.hexgrid import HexGrid
from gazelake.operators import baselines, epochs, outliers, tracking
from gazelake.operators.alignment import align
from gazelake.operators.columns import relocate_columns
from gazelake.operators.groups import join_group_stats
from gazelake.operators.samples import clean_samples
from gazelake.operators.tallies import GazeCounts, PupilCounts
from gazelake.operators.timeline import Timeline
from gazelake.schemas import EPOCH_KEYS, EYES, TRIAL_KEYS, gaze_and_pupil_columns
from gazelake.settings import Region, StudySettings, require_positive
from gazelake.sources.tables import read_table


@dataclass(frozen=True)
class Study:
    """Samples aligned with their trial logs.

    Creating a study runs the alignment, which reads only the sample timestamps. Stages are lazy and shuffle
    the samples at most once. Any ``eyes`` argument must include the combined eye.
    """

    timeline: Timeline
    settings: StudySettings
    saved_baselines: DataFrame | None = None

    @classmethod
    def of(
        cls,
        samples: DataFrame,
        trial_log: DataFrame,
        settings: StudySettings = StudySettings(),
    ) -> Study:
        """Align samples with the trial log. Fails fast with ``MissingColumnsError`` if a required column is missing."""
        return cls(align(clean_samples(samples), trial_log, settings), settings)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, settings: StudySettings = StudySettings()
    ) -> Study:
        return cls.of(
            read_table(spark, folder, "gaze_samples"),
            read_table(spark, folder, "trial_log"),
            settings,
        )

    @property
    def spark(self) -> SparkSession:
        return self.timeline.samples.sparkSession

    def using_baselines(self, saved_baselines: DataFrame) -> Study:
        """Return a study that reuses a saved copy of :meth:`baselines` instead of recomputing them."""
        return replace(self, saved_baselines=saved_baselines)

    @contextmanager
    def for_several_passes(self, eyes: Sequence[str] = EYES) -> Iterator[Study]:
        """Yield a study limited to gaze and pupil measures, whose stages share one shuffle within the context."""
        with self.timeline.for_several_passes(gaze_and_pupil_columns(eyes)) as timeline:
            yield replace(self, timeline=timeline)

    def in_waves(self, rows_per_batch: int) -> Iterator[Study]:
        """Split the study into batches of whole sessions, each with about ``rows_per_batch`` labelled samples.

        Each batch is a session id range, so its filter is pushed down to the scan.
        """
        session_id = col("session_id")
        intervals = self.timeline.stretches
        num_batches = math.ceil(
            (intervals.agg(F.sum("samples")).first()[0] or 0) / rows_per_batch
        )
        if num_batches <= 1:
            yield self
            return
        quantiles = [i / num_batches for i in range(1, num_batches)]
        upper_bounds, max_session_id = intervals.agg(
            percentile_approx(session_id, quantiles), F.max(session_id)
        ).first()
        for lower, upper in pairwise([None, *sorted({*upper_bounds, max_session_id})]):
            batch_filter = (
                session_id <= upper
                if lower is None
                else (session_id > lower) & (session_id <= upper)
            )
            yield replace(
                self,
                timeline=self.timeline.over(
                    self.timeline.samples.where(batch_filter)
                ).where(batch_filter),
            )

    def combined(self) -> DataFrame:
        """Return every sample within a trial, labelled with its log row, block, trial and trial attributes."""
        return self._labels_first(self.timeline.rows())

    def stimulus_rows(self, gaze_region: Region | None = None) -> DataFrame:
        """Return the combined rows of the stimulus blocks, optionally filtered to combined gaze in ``gaze_region``."""
        return self.timeline.blocks("stimulus").rows(_gaze_filter(gaze_region))

    def picture_rows(self) -> DataFrame:
        """Return the stimulus rows with a non-null picture name and gaze inside the stimulus area."""
        picture_timeline = self.timeline.blocks("stimulus").where(
            col("stimuli").isNotNull()
        )
        return picture_timeline.rows(is_gaze_in_region(self.settings.stimulus_area))

    def block_counts(self, eyes: Sequence[str] = EYES) -> DataFrame:
        """Return the counts per trial and block from which all tracking tables are derived."""
        return tracking.block_counts(
            self.timeline.rows(),
            self.settings.screen,
            self.settings.stimulus_area,
            eyes,
        )

    def gaze_tally(self) -> GazeCounts:
        """Eagerly compute the counts for the tracking tables and screen maps in a single pass."""
        return GazeCounts.of(
            self.timeline.rows(),
            HexGrid(self.settings.screen),
            self.settings.stimulus_area,
        )

    def pupil_tally(self) -> PupilCounts:
        """Eagerly compute the counts for the picture maps, box plots and pupil time course in a single pass."""
        epoch_samples = epochs.epoch_rows(
            self.timeline.blocks("stimulus"), self.settings.epoch_ms
        )
        return PupilCounts.of(
            epoch_samples, self.settings.screen, HexGrid(self.settings.stimulus_area)
        )

    def baseline_statistics(self, eyes: Sequence[str] = EYES) -> DataFrame:
        """Return each trial's pupil statistics over its baseline window."""
        if self.saved_baselines is not None:
            return self.saved_baselines
        return baselines.summarize_baselines(
            self._baseline_window(self.settings.baseline_window), eyes=eyes
        )

    def baselines(self) -> DataFrame:
        """Return :meth:`baseline_statistics` with the number of samples skipped in each window."""
        if self.saved_baselines is not None:
            return self.saved_baselines
        fixation_timeline = self.timeline.blocks("fixation")
        return baselines.with_missing_samples(
            self.baseline_statistics(), fixation_timeline, self.settings.baseline_window
        )

    def normalized(self) -> DataFrame:
        """Return the combined rows with each eye's pupil size relative to the trial's baseline median and mean."""
        study = replace(self, timeline=self.timeline.shuffled_once())
        divisors = study.baselines().select(
            *TRIAL_KEYS, *baselines.baseline_divisor_columns(), "missing_samples"
        )
        return baselines.with_pupil_ratios(
            self._labels_first(study.timeline.attach(divisors).rows())
        )

    def normalized_stimulus_rows(
        self, gaze_region: Region | None = None, eyes: Sequence[str] = EYES
    ) -> DataFrame:
        """Return the gaze and pupil columns of :meth:`stimulus_rows`, with pupil ratios added."""
        study = self._shuffled_once(eyes, gaze_region)
        divisors = study.baseline_statistics(eyes).select(
            *TRIAL_KEYS, *baselines.baseline_divisor_columns(eyes)
        )
        stimulus_timeline = study.timeline.blocks("stimulus").attach(divisors)
        return baselines.with_pupil_ratios(
            stimulus_timeline.rows(_gaze_filter(gaze_region)), eyes
        )

    def epochs(self, eyes: Sequence[str] = EYES) -> DataFrame:
        """Return gaze and pupil statistics per stimulus epoch, using only samples with gaze on the picture."""
        settings = self.settings
        study = self._shuffled_once(eyes, self.settings.stimulus_area)
        epoch_samples = epochs.epoch_rows(
            study.timeline.blocks("stimulus"),
            settings.epoch_ms,
            is_gaze_in_region(settings.stimulus_area),
        )
        epoch_stats = epochs.summarize_epochs(
            epoch_samples, settings.log.attributes, eyes
        )
        return epochs.normalize_epochs(
            epoch_stats, study.baseline_statistics(eyes), eyes
        )

    def unnumbered_trials(self) -> DataFrame:
        """Return the trials where corrupt timestamps leave some samples without an epoch, with the reason."""
        return epochs.unnumbered_trials(
            self.timeline.blocks("stimulus"), self.settings.epoch_ms
        )

    def pupil_boxes(
        self, skip_nulls: bool = False, interpolate: bool = False
    ) -> DataFrame:
        """Return box plot statistics for the raw and normalised pupil sizes of the on-screen stimulus rows."""
        study = self._shuffled_once(EYES, self.settings.screen)
        on_screen_samples = study.stimulus_rows(self.settings.screen)
        return outliers.pupil_box_summary(
            on_screen_samples, study.baseline_statistics(), skip_nulls, interpolate
        )

    def sweep(self, windows: Sequence[int], widths: Sequence[int]) -> DataFrame:
        """Return the combined eye's epochs for every combination of baseline window ``fix_l`` and epoch width ``stim_w``.

        The two parameters are independent until the final division, so the sweep scans the samples no more often
        than a single run, regardless of the grid size.
        """
        windows = sorted(set(windows))
        widths = sorted(set(widths))
        require_positive(window=windows[0], width=widths[0])
        baseline_keys = [*TRIAL_KEYS, "fix_l"]
        study = self._shuffled_once(["comb"], self.settings.stimulus_area)
        baseline_samples = study._baseline_window(windows[-1]).withColumn(
            "fix_l", explode(lit(windows))
        )
        baseline_stats = baselines.summarize_baselines(
            baseline_samples.where(col("place") <= col("fix_l")),
            baseline_keys,
            ["comb"],
        )
        baseline_stats = baselines.with_missing_samples(
            baseline_stats,
            self.timeline.blocks("fixation"),
            col("fix_l"),
            baseline_keys,
        )

        is_on_picture = is_gaze_in_region(self.settings.stimulus_area)
        epoch_stats = (
            epochs.epoch_rows_by_width(
                study.timeline.blocks("stimulus"), widths, is_on_picture
            )
            .groupBy("stim_w", *EPOCH_KEYS)
            .agg(
                count("*").alias("stim_n"),
                median("comb_pupil_size").alias("stim_med_comb_pupil_size"),
            )
            .select(explode(lit(windows)).alias("fix_l"), "*")
        )
        pupil_ratio = try_divide(
            "stim_med_comb_pupil_size", "fix_median_comb_pupil_size"
        )
        return join_group_stats(
            epoch_stats, baseline_stats, baseline_keys, "left"
        ).select(
            *epoch_stats.columns,
            pupil_ratio.alias("stim_med_comb_pupil_norm_fix"),
            "missing_samples",
        )

    def _shuffled_once(self, eyes: Sequence[str], gaze_region: Region | None) -> Study:
        """Return a study whose baseline windows and samples in ``gaze_region`` (all if ``None``) share one shuffle."""
        if self.saved_baselines is not None:
            return self
        sample_filter = (
            None
            if gaze_region is None
            else is_gaze_in_region(self.settings.screen)
            | is_gaze_in_region(gaze_region)
        )
        return replace(
            self,
            timeline=self.timeline.shuffled_once(
                gaze_and_pupil_columns(eyes), sample_filter
            ),
        )

    def _baseline_window(self, size: int) -> DataFrame:
        return baselines.baseline_window(
            self.timeline.blocks("fixation"), size, self.settings.screen
        )

    def _labels_first(self, df: DataFrame) -> DataFrame:
        label_columns = [
            "row_no",
            "block",
            "trial",
            "recording_session_label",
            *self.settings.log.attributes,
        ]
        existing_columns = set(df.columns)
        return relocate_columns(
            df.drop("marker_ms"),
            {
                "timestamp_ms": [
                    name for name in label_columns if name in existing_columns
                ]
            },
        )


def _gaze_filter(region: Region | None) -> Column | None:
    return None if region is None else is_gaze_in_region(region)

"""Two pre-aggregations of the samples that, together with the baselines, feed every table of the quality report.

Each is computed in one pass with map-side partial aggregation, then materialised. Neither needs the baselines: all
samples in a trial share the same divisor, so pupil sizes are counted first and normalised afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, percentile, try_divide, when

from gazelake.functions.gaze import is_in_region, is_gaze_in_region
from gazelake.functions.hexgrid import HexGrid
from gazelake.operators import hexmaps, outliers
from gazelake.operators.columns import stack
from gazelake.operators.groups import join_group_stats
from gazelake.operators.tracking import is_scored_block
from gazelake.schemas import EPOCH_KEYS, EYE_LABELS, EYES, TRIAL_KEYS
from gazelake.scratch import materialize
from gazelake.settings import Region


@dataclass(frozen=True)
class GazeCounts:
    """Row ``count`` per trial, block and eye, grouped by that eye's gaze location: the ``tracked`` flag, the
    ``cell_id`` (null when off screen) and the ``in_stimulus`` flag."""

    counts: DataFrame
    grid: HexGrid

    @classmethod
    def of(
        cls, combined: DataFrame, screen_grid: HexGrid, stimulus_area: Region
    ) -> GazeCounts:
        x, y = col("gaze_x"), col("gaze_y")
        grouped = combined.select(
            *TRIAL_KEYS, "block", _unpivot_eyes("gaze_x", "gaze_y")
        ).groupBy(
            *[*TRIAL_KEYS, "block", "eye"],
            (x.isNotNull() & y.isNotNull()).alias("tracked"),
            _cell_id(screen_grid),
            is_in_region(stimulus_area, x, y).alias("in_stimulus"),
        )
        return cls(materialize(grouped.count()), screen_grid)

    def block_counts(self) -> DataFrame:
        """Return the same table as ``tracking.block_counts``."""

        def count_rows(eye: str, condition: Column) -> Column:
            return F.sum(
                when((col("eye") == eye) & condition, col("count")).otherwise(0)
            )

        flags = {
            "tracked": col("tracked"),
            "on_screen": col("cell_id").isNotNull(),
            "in_stimulus": col("in_stimulus"),
        }
        per_eye = [
            count_rows(eye, condition).alias(f"{eye}_{name}")
            for eye in EYES
            for name, condition in flags.items()
        ]
        return self.counts.groupBy(*TRIAL_KEYS, "block").agg(
            count_rows("comb", lit(True)).alias("n"), *per_eye
        )

    def screen_maps(self) -> DataFrame:
        """Return each eye's gaze map of the screen over all scored blocks."""
        return hexmaps.gaze_maps_from_counts(
            self.counts.where(is_scored_block()), self.grid
        )


@dataclass(frozen=True)
class PupilCounts:
    """Row ``count`` per stimulus epoch and eye, grouped by ``pupil_size`` and that eye's ``cell_id`` on the picture.

    Rows are also grouped by whether the combined gaze was ``on_screen`` and ``on_picture``, and by whether
    they are ``complete``, meaning every eye has a pupil size.
    """

    counts: DataFrame
    grid: HexGrid

    @classmethod
    def of(
        cls, epoch_rows: DataFrame, screen: Region, picture_grid: HexGrid
    ) -> PupilCounts:
        flags = {
            "on_screen": is_gaze_in_region(screen),
            "on_picture": is_gaze_in_region(picture_grid.region),
            "complete": outliers.has_all_pupil_sizes(),
        }
        per_eye = epoch_rows.withColumns(flags).select(
            *EPOCH_KEYS, *flags, _unpivot_eyes("gaze_x", "gaze_y", "pupil_size")
        )
        is_used = (
            col("on_screen")
            | col("on_picture")
            | is_in_region(picture_grid.region, col("gaze_x"), col("gaze_y"))
        )
        grouped = per_eye.where(is_used).groupBy(
            *EPOCH_KEYS, *flags, "eye", _cell_id(picture_grid), "pupil_size"
        )
        return cls(materialize(grouped.count()), picture_grid)

    def stimulus_maps(self) -> DataFrame:
        return hexmaps.gaze_maps_from_counts(self.counts, self.grid)

    def pupil_maps(self, baselines: DataFrame) -> DataFrame:
        """Return the same table as ``hexmaps.pupil_maps``."""
        cell_keys = ["session_id", "eye", "cell_id"]
        sizes = _unpivot_raw_and_normalized(
            self.counts.dropna(subset="cell_id"), baselines, [*cell_keys, "count"]
        )
        counts = sizes.groupBy(*cell_keys, "measure", "value").agg(
            F.sum("count").alias("count")
        )
        return hexmaps.pupil_maps_from_counts(materialize(counts), self.grid)

    def boxes(self, baselines: DataFrame) -> DataFrame:
        """Return the same table as ``outliers.pupil_box_summary``."""
        return outliers.box_summary_from_counts(
            self.counts.where("on_screen").replace(EYE_LABELS, subset="eye"), baselines
        )

    def course(self, baselines: DataFrame) -> DataFrame:
        """Return the same table as ``epochs.epoch_series``. Epochs are short, so an exact median is cheap."""
        median = percentile("pupil_size", 0.5, col("count")).alias("pupil_size")
        medians = (
            self.counts.where("on_picture").groupBy(*EPOCH_KEYS, "eye").agg(median)
        )
        return _unpivot_raw_and_normalized(medians, baselines, [*EPOCH_KEYS, "eye"])


def _unpivot_eyes(*measures: str) -> Column:
    return stack(
        "eye",
        {
            eye: {measure: col(f"{eye}_{measure}") for measure in measures}
            for eye in EYES
        },
    )


def _cell_id(grid: HexGrid) -> Column:
    x, y = col("gaze_x"), col("gaze_y")
    return when(is_in_region(grid.region, x, y), grid.cell(x, y)).alias("cell_id")


def _unpivot_raw_and_normalized(
    sizes: DataFrame, baselines: DataFrame, id_cols: list[str]
) -> DataFrame:
    """Unpivot each ``pupil_size`` into two ``value`` rows: raw, and normalised by its eye's baseline median."""
    median_cols = {eye: f"fix_median_{eye}_pupil_size" for eye in EYES}
    size = col("pupil_size")
    baseline = coalesce(
        *[when(col("eye") == eye, col(median_cols[eye])) for eye in EYES]
    )
    measures = {
        "raw": {"value": size},
        "normalized": {"value": try_divide(size, baseline)},
    }
    joined = join_group_stats(
        sizes, baselines.select(*TRIAL_KEYS, *median_cols.values()), TRIAL_KEYS, "left"
    )
    return joined.select(*id_cols, stack("measure", measures))

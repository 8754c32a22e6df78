"""Per-study configuration: screen geometry, log layout and analysis windows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql.types import StructType

from gazelake.operators.columns import match_columns
from gazelake.schemas import INT, LOG_FILE_SCHEMA, LONG, TEXT, schema


@dataclass(frozen=True)
class Region:
    """A rectangle in screen pixels with inclusive bounds; y increases downwards."""

    x_min: float
    x_max: float
    y_min: float
    y_max: float

    def __post_init__(self) -> None:
        if not (self.x_min < self.x_max and self.y_min < self.y_max):
            raise ValueError(f"{self} has no area")

    @property
    def center(self) -> tuple[float, float]:
        return (self.x_min + self.x_max) / 2, (self.y_min + self.y_max) / 2

    def widened(self, margin: float) -> Region:
        return Region(
            self.x_min - margin,
            self.x_max + margin,
            self.y_min - margin,
            self.y_max + margin,
        )


# Bounds of the full screen and of the picture area in the current and legacy studies.
SCREEN = Region(0, 1920, 0, 1080)
STIMULUS_AREA = Region(540, 1380, 0, 540)
LEGACY_STIMULUS_AREA = Region(540, 1380, 270, 810)

# Trial log column name patterns: the prefix of marker columns and the substrings that identify answer columns.
MARKER_PREFIX = "et_"
ANSWER_NAME_PARTS = ("et_", "key", "_rt", "correct")


@dataclass(frozen=True)
class LogLayout:
    """Names of the trial log columns that hold the trial number, block start markers and trial attributes."""

    trial: str = "remember_loop_this_trial_n"
    markers: tuple[str, ...] = (
        "et_fixationtime",
        "et_fix_off",
        "et_stimulustime",
        "et_stim_off",
        "et_responsetime",
    )
    attributes: tuple[str, ...] = (
        "stimuli",
        "trial_type",
        "correct_ans",
        "key_resp_corr",
        "key_resp_rt",
    )

    @classmethod
    def detect(cls, columns: Sequence[str], trial: str = trial) -> LogLayout:
        """Infer another experiment's log layout from its column names.

        Marker columns start with ``et_``. Attributes are the condition columns (those between ``stimuli``
        and the trial number column) plus the answer columns.
        """
        markers = match_columns(columns, starts_with=MARKER_PREFIX)
        attribute_candidates = match_columns(
            columns, between=("stimuli", trial), contains=ANSWER_NAME_PARTS
        )
        return cls(
            trial,
            tuple(markers),
            tuple(
                name for name in attribute_candidates if name not in (trial, *markers)
            ),
        )

    @property
    def blocks(self) -> tuple[str, ...]:
        """The block name for each marker, e.g. ``fixation`` for ``et_fixationtime``."""
        return tuple(
            marker.replace(MARKER_PREFIX, "", 1).replace("time", "", 1)
            for marker in self.markers
        )

    @property
    def file_schema(self) -> StructType:
        """The raw log schema: standard columns, then layout-specific ones, with extra attributes typed as strings."""
        column_types = (
            {self.trial: INT}
            | dict.fromkeys(self.markers, LONG)
            | dict.fromkeys(self.attributes, TEXT)
        )
        return StructType(
            [
                *LOG_FILE_SCHEMA,
                *(
                    field
                    for field in schema(**column_types)
                    if field.name not in LOG_FILE_SCHEMA.names
                ),
            ]
        )


def require_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class StudySettings:
    """Parameters of the main job.

    ``baseline_window`` is measured in samples. With ``match="exact"``, a marker applies only if a sample has the
    same timestamp; with ``"asof"``, it labels samples at or after its timestamp. ``inherit_attributes``
    forward-fills missing trial attributes, such as a response time, from the previous trial.
    """

    baseline_window: int = 200
    epoch_ms: int = 200
    screen: Region = SCREEN
    stimulus_area: Region = STIMULUS_AREA
    match: Literal["exact", "asof"] = "exact"
    inherit_attributes: bool = True
    log: LogLayout = LogLayout()

    def __post_init__(self) -> None:
        require_positive(baseline_window=self.baseline_window, epoch_ms=self.epoch_ms)
        if self.match not in ("exact", "asof"):
            raise ValueError(f"match must be 'exact' or 'asof', not {self.match!r}")


@dataclass(frozen=True)
class LegacySettings:
    """Parameters of the job for pre-labelled legacy recordings. Window sizes are measured in samples."""

    fixation_window: int = 100
    prefixation_window: int = 200
    epoch_ms: int = 200
    screen: Region = SCREEN
    stimulus_area: Region = LEGACY_STIMULUS_AREA

    def __post_init__(self) -> None:
        require_positive(
            fixation_window=self.fixation_window,
            prefixation_window=self.prefixation_window,
            epoch_ms=self.epoch_ms,
        )


AS_OF_SETTINGS = StudySettings(match="asof", inherit_attributes=False)

"""Column names and declared schemas of the study's tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SESSION_KEYS = ["session_id"]
SAMPLE_KEYS = ["session_id", "timestamp_ms"]
TRIAL_KEYS = ["session_id", "trial"]
EPOCH_KEYS = ["session_id", "trial", "epoch"]
MARKER_KEYS = ["session_id", "row_no", "block_pos"]

# The binocular channel is named "average" in tracker exports and "comb" in the current study's outputs.
TRACKER_EYES = ("average", "left", "right")
EYES = ("comb", "left", "right")
EYE_LABELS = {"comb": "Combined", "left": "Left", "right": "Right"}

BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def is_flag(column: str) -> bool:
    return column.endswith(("in_blink", "in_saccade"))


_PER_EYE_MEASURES = ("gaze_x", "gaze_y", "in_blink", "in_saccade", "pupil_size")
TRACKER_MEASURES = [
    "average_acceleration_x",
    *(f"{eye}_{measure}" for eye in TRACKER_EYES for measure in _PER_EYE_MEASURES),
]

# Measures aggregated by the main job and the reports, in output column order.
SUMMARY_MEASURES = ("gaze_x", "gaze_y", "pupil_size")


def gaze_and_pupil_columns(eyes: Sequence[str] = EYES) -> list[str]:
    return [f"{eye}_{measure}" for measure in SUMMARY_MEASURES for eye in eyes]


# Metadata columns exported by the tracker. Columns prefixed with "ip" are also metadata.
METADATA_COLUMNS = (
    "data_file",
    "eye_tracked",
    "sample_index",
    "sample_message",
    "trial_index",
    "trial_label",
    "trial_start_time",
)

LEGACY_ATTRIBUTES = (
    "stimuli",
    "group_label",
    "key_resp_rt",
    "key_resp_corr",
    "correct_ans",
)

GAZE_SAMPLES_SCHEMA = schema(
    session_id=LONG,
    timestamp_ms=LONG,
    recording_session_label=TEXT,
    **{name: INT if is_flag(name) else DOUBLE for name in TRACKER_MEASURES},
)

LOG_FILE_SCHEMA = schema(
    stimuli=TEXT,
    trial_type=TEXT,
    correct_ans=TEXT,
    remember_loop_this_trial_n=INT,
    et_fixationtime=LONG,
    et_fix_off=LONG,
    et_stimulustime=LONG,
    et_stim_off=LONG,
    et_responsetime=LONG,
    key_resp_corr=INT,
    key_resp_rt=DOUBLE,
    frame_rate=DOUBLE,
    notes=TEXT,
)

TRIAL_LOG_SCHEMA = StructType([*schema(session_id=LONG, row_no=LONG), *LOG_FILE_SCHEMA])

DELIVERIES_SCHEMA = schema(
    delivery_id=LONG,
    session_id=LONG,
    delivered_at=TimestampNTZType(),
    folder=TEXT,
    log_csv=TEXT,
)

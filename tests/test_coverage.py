"""Test logged block durations against hand-computed expected values."""

import pytest

from gazelake.operators.coverage import logged_blocks
from gazelake.operators.markers import trial_markers
from tests.building import logged, sample, table, values

# This 500 Hz tracker samples only at even timestamps, so an exact-match join drops markers at odd timestamps.
LOG = [
    logged(0, fixation=0, fix_off=200, stimulus=300, stim_off=700, response=800),
    logged(1, fixation=1000, fix_off=1201, stimulus=1301, stim_off=1700),
    logged(2, stimulus=2000),
]
SAMPLES = [
    sample(time, x=None if time < 50 else 960.0)
    for time in range(0, 2100, 2)
    if not 400 <= time < 600
]


def test_block_durations_with_repeated_trials_tied_markers_long_gaps_and_corrupt_timestamps(
    spark,
):
    log = [
        logged(0, fixation=0, stimulus=0, response=50),
        logged(0, fixation=100, stimulus=130, response=10**9) | {"row_no": 7},
        logged(-1, fixation=-90, stimulus=-40),
        logged(0, fixation=-(2**63), stimulus=2**62, response=2**62 + 5)
        | {"session_id": 2},
    ]
    assert values(logged_blocks(trial_markers(table(spark, "trial_log", log)))) == [
        (1, 0, "fixation", 2, 30),
        (1, 0, "stimulus", 2, 50 + 10**9 - 130),
        (2, 0, "fixation", 1, None),
        (2, 0, "stimulus", 1, 5),
    ]

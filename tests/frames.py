"""Inputs for the brute-force checks, built from the reference SQL so they are independent of the code under test."""

from functools import cache

import numpy as np
import pandas as pd

from gazelake.settings import SCREEN, Region
from tests.comparing import run_reference_query


@cache
def frame(definition: str, folder: str) -> pd.DataFrame:
    return run_reference_query(definition, folder).to_pandas()


def within(df: pd.DataFrame, region: Region, eye: str = "comb") -> pd.DataFrame:
    x, y = df[f"{eye}_gaze_x"], df[f"{eye}_gaze_y"]
    return df[
        x.between(region.x_min, region.x_max) & y.between(region.y_min, region.y_max)
    ]


def stimulus_rows(folder: str, region: Region) -> pd.DataFrame:
    return within(
        frame("combine_recording", folder).query("block == 'stimulus'"), region
    )


def distance_pupil_pairs(folder: str) -> dict[int, np.ndarray]:
    samples_df = within(
        frame("legacy_prepare_samples", folder), SCREEN, "average"
    ).dropna(subset="average_pupil_size")
    return {
        session_id: session_df[["average_gaze_dist", "average_pupil_size"]].to_numpy().T
        for session_id, session_df in samples_df.groupby("session_id")
    }

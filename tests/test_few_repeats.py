"""Tests for deduplication in studies with few duplicate samples and too many time ranges to broadcast."""

import pyarrow.parquet as pq
import pytest

from gazelake.queries import discover_queries
from tests.building import logged, sample, values
from tests.odd_study import make_arrow_table

_SESSIONS, _TIMES = (1, 2), range(0, 200_000, 500)


def _write_study(folder, duplicate_times) -> str:
    """Write a study with two sessions, one trial per session and two samples per bucket."""
    area = {
        "area_id": 1,
        "stimuli": "a.png",
        "x_min": 900,
        "x_max": 1000,
        "y_min": 0,
        "y_max": 400,
    }
    samples = [
        sample(time, 500.0 + time % 7, 600.0 + time % 690)
        for time in [*_TIMES, *duplicate_times]
    ]
    trial = logged(0, fixation=0, stimulus=50_000, response=190_000, stimuli="a.png")
    per_session = {
        "gaze_samples": samples,
        "trial_log": [trial],
        "recordings": [{"site": "north"}],
    }
    tables = {
        name: [row | {"session_id": n} for n in _SESSIONS for row in rows]
        for name, rows in per_session.items()
    }
    folder.mkdir()
    for name, rows in (tables | {"interest_areas": [area]}).items():
        pq.write_table(make_arrow_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        "approx_pupil_quantiles",
        "stream_gaze_map",
        "resume_study_run",
        "align_samples_asof",
        "interest_area_dwell",
        "hex_pupil_raw",
        "hex_density_stimulus",
        "stream_sample_store",
        "hex_density_screen",
        "calibration_offset",
        "fixation_baseline",
        "baseline_panels",
        "baseline_drift",
    ],
)
def test_deduplicates_only_buckets_containing_duplicates(
    spark, tmp_path, monkeypatch, query
):
    expected = values(
        discover_queries()[query](spark, _write_study(tmp_path / "clean", []))
    )
    session = spark.newSession()
    dataframe_cls = type(spark.range(0))
    dedup_input_counts = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    drop_duplicates = dataframe_cls.dropDuplicates

    def spy_drop_duplicates(df, columns=None):
        if "slot" in df.columns:
            dedup_input_counts.append(df.count())
        return drop_duplicates(df, columns)

    monkeypatch.setattr(dataframe_cls, "dropDuplicates", spy_drop_duplicates)
    actual = values(
        discover_queries()[query](
            session, _write_study(tmp_path / "repeated", [49_000, 60_000, 60_000])
        )
    )
    assert expected and actual == [pytest.approx(row) for row in expected]
    assert 0 < max(dedup_input_counts) <= 7 * len(_SESSIONS)

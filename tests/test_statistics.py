"""Tests that compare statistics not expressible in SQL against NumPy references on the same rows."""

import itertools

import numpy as np
import pandas as pd
import pytest

from gazelake.functions.student import critical_value, two_sided_tail
from gazelake.models import resampling
from gazelake.plans.legacy import explore_legacy
from gazelake.queries import audits, legacy, maps
from gazelake.settings import LEGACY_STIMULUS_AREA, STIMULUS_AREA
from gazelake.sources.tables import read_table
from tests.comparing import assert_tables_equal, run_reference_query
from tests.frames import distance_pupil_pairs, frame, stimulus_rows, within


def test_center_fraction_and_correlation_match_numpy(spark, study):
    expected, pairs = [], distance_pupil_pairs(study)
    for session, rows in frame("legacy_prepare_samples", study).groupby("session_id"):
        tracked = rows[rows.block != "instructions"].dropna(
            subset=["average_gaze_x", "average_gaze_y"]
        )
        distance, pupil = pairs.get(session, ([], []))
        n = len(pupil)
        r = (
            np.corrcoef(distance, pupil)[0, 1]
            if n >= 3 and np.ptp(distance) and np.ptp(pupil)
            else None
        )
        t_test = dict.fromkeys(["t", "p_value", "conf_low", "conf_high"])
        if r is not None and 1 - r**2 >= 1e-12:
            t = r * np.sqrt((n - 2) / (1 - r**2))
            t_test |= {
                "t": t,
                "p_value": max(
                    two_sided_tail(np.array([t]), np.array([n - 2.0]))[0], 1e-12
                ),
            }
            if n > 3:
                t_test |= zip(
                    ["conf_low", "conf_high"],
                    np.tanh(
                        np.arctanh(r) + np.array([-1, 1]) * 1.959964 / np.sqrt(n - 3)
                    ),
                )
        center_fraction = (
            len(within(tracked, LEGACY_STIMULUS_AREA, "average")) / len(tracked)
            if len(tracked)
            else None
        )
        expected.append(
            {
                "session_id": session,
                "tracked_n": len(tracked),
                "center_fraction": center_fraction,
                "pair_n": n,
                "r": r,
            }
            | t_test
        )
    assert_tables_equal(legacy.legacy_exploration(spark, study), expected)


def test_explore_legacy_writes_epoch_series_fit_and_density_tables(
    spark, odd_study, tmp_path
):
    version = explore_legacy(
        read_table(spark, odd_study, "legacy_samples"), str(tmp_path)
    )
    assert_tables_equal(
        version.read("epoch_series"),
        run_reference_query("legacy_epoch_series", odd_study),
    )
    assert_tables_equal(
        version.read("pupil_fit"), legacy.gaze_pupil_fit(spark, odd_study)
    )
    assert_tables_equal(
        version.read("gaze_density"), legacy.gaze_density(spark, odd_study)
    )


def test_least_squares_confidence_band_matches_numpy(spark, study):
    expected = []
    for session, (distance, pupil) in distance_pupil_pairs(study).items():
        n = len(pupil)
        if n < 3 or not np.ptp(distance):
            continue
        slope, intercept = np.polyfit(distance, pupil, 1)
        residual_se = np.linalg.norm(pupil - intercept - slope * distance) / np.sqrt(
            n - 2
        )
        band_scale = critical_value(0.95, np.array([n - 2.0]))[0] * residual_se
        for point, x in enumerate(
            np.linspace(distance.min(), distance.max(), 80), start=1
        ):
            fitted = intercept + slope * x
            margin = band_scale * np.sqrt(
                1 / n + (x - distance.mean()) ** 2 / (n * distance.var())
            )
            fit_row = {
                "session_id": session,
                "point": point,
                "n": n,
                "intercept": intercept,
                "slope": slope,
            }
            expected.append(
                fit_row
                | {
                    "distance": x,
                    "fitted": fitted,
                    "band_low": fitted - margin,
                    "band_high": fitted + margin,
                }
            )
    assert_tables_equal(legacy.gaze_pupil_fit(spark, study), expected)


def test_density_error_is_within_one_percent_of_exact_kde_peak(spark, study):
    curves = dict(
        list(
            legacy.gaze_density(spark, study)
            .toPandas()
            .sort_values("point")
            .groupby(["session_id", "axis"])
        )
    )
    samples = (
        frame("legacy_prepare_samples", study)
        .query("block != 'instructions'")
        .dropna(subset="average_gaze_x")
    )
    for session, rows in samples.groupby("session_id"):
        gaze_xy = rows[["average_gaze_x", "average_gaze_y"]]
        grid = np.linspace(gaze_xy.min(axis=None), gaze_xy.max(axis=None), 512)
        for axis in "xy":
            positions = rows[f"average_gaze_{axis}"].dropna()
            if positions.nunique() < 2:
                continue
            iqr = positions.quantile(0.75) - positions.quantile(0.25)
            bandwidth = (
                0.9
                * min(positions.std(), iqr / 1.34 or np.inf)
                * len(positions) ** -0.2
            )
            exact_kde = np.exp(
                -(((grid[:, None] - positions.to_numpy()) / bandwidth) ** 2) / 2
            ).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
            curve = curves.pop((session, axis))
            assert np.allclose(curve.location, grid) and np.allclose(
                curve.bandwidth, bandwidth
            )
            assert (
                curve.density.min() >= 0
                and np.abs(curve.density - exact_kde).max() <= 0.01 * exact_kde.max()
            )
    assert not curves


def test_approximate_quantiles_are_within_rank_error_bound(spark, study):
    actual = audits.approx_pupil_quantiles(spark, study).toPandas().fillna({"site": ""})
    sites = pd.read_parquet(f"{study}/recordings.parquet").set_index("session_id").site
    samples = frame("clean_samples", study)
    by_site = dict(list(samples.groupby(samples.session_id.map(sites).fillna(""))))
    assert len(actual) == 7 * sum(
        rows.filter(like="pupil_size").notna().any().sum() for rows in by_site.values()
    )
    for site, eye, percent, n, quantile in actual.itertuples(index=False):
        pupil_sizes = by_site[site][f"{eye}_pupil_size"].dropna()
        assert n == len(pupil_sizes) and (pupil_sizes == quantile).any()
        assert (pupil_sizes < quantile).sum() - 1 <= (percent / 100 + 0.001) * n
        assert (pupil_sizes <= quantile).sum() + 1 >= (percent / 100 - 0.001) * n


def test_approximate_coverage_is_close_to_exact_distinct_counts(spark, study):
    actual = {
        row.stimuli: row for row in maps.approx_gaze_coverage(spark, study).collect()
    }
    for stimulus, rows in stimulus_rows(study, STIMULUS_AREA).groupby("stimuli"):
        _, sample_count, *estimates = actual.pop(stimulus)
        pixel_count = len(
            np.floor(rows[["comb_gaze_x", "comb_gaze_y"]]).drop_duplicates()
        )
        assert sample_count == len(rows) and estimates == pytest.approx(
            [pixel_count, rows.session_id.nunique()], rel=0.05, abs=2
        )
    assert not actual


@pytest.mark.parametrize("block_size", [2, 256])
def test_bootstrap_band_matches_exhaustive_resampling(spark, block_size):
    dilations = [0.9, 1.0, 1.01, 1.07, 1.2, 1.33, 2.5]
    rows = [
        (None, "old", 1, participant_id, value)
        for participant_id, value in enumerate(dilations, start=-3)
    ]
    time_courses = spark.createDataFrame(
        rows,
        "cohort string, trial_type string, epoch int, participant_id long, dilation double",
    )
    band = resampling.bootstrap_bands(time_courses, block_size=block_size).first()
    bounds = np.quantile(
        sum(np.ix_(*[dilations] * 7)) / 7,
        [0.01, 0.04, 0.96, 0.99],
        method="inverted_cdf",
    )
    assert (
        bounds[0] <= band.ci_low <= bounds[1] and bounds[2] <= band.ci_high <= bounds[3]
    )
    repartitioned = resampling.bootstrap_bands(
        time_courses.repartition(5), block_size=block_size
    ).first()
    assert (repartitioned.ci_low, repartitioned.ci_high) == pytest.approx(
        (band.ci_low, band.ci_high), rel=1e-12
    )


def reference_clusters(differences: pd.DataFrame) -> list[tuple[int, int, float]]:
    t = (
        differences.mean() / differences.sem().where(differences.std() >= 1e-12)
    ).reindex(range(differences.columns.max() + 1))
    runs = [
        (sign, list(run))
        for sign, run in itertools.groupby(
            t.index, lambda epoch: int(t[epoch] > 2) - int(t[epoch] < -2)
        )
    ]
    return [(run[0], run[-1], t[run].sum()) for sign, run in runs if sign]


def assert_close_to_exact_test(actual: list, differences: pd.DataFrame) -> None:
    sign_flips = itertools.product([1, -1], repeat=len(differences))
    max_masses = np.array(
        [
            max(
                (
                    abs(mass)
                    for *_, mass in reference_clusters(differences.mul(signs, axis=0))
                ),
                default=0,
            )
            for signs in sign_flips
        ]
    )
    assert [tuple(row[:3]) for row in sorted(actual)] == [
        pytest.approx(cluster) for cluster in reference_clusters(differences)
    ]
    for row in actual:
        assert row.p_value == pytest.approx(
            (max_masses >= abs(row.mass) - 1e-9).mean(), abs=0.02
        )


@pytest.mark.parametrize("block_size", [3, 256])
def test_cluster_p_values_match_exact_permutation_test(spark, block_size):
    effects = {1: 0, 2: 1.2, 3: 1.5, 4: -1.8, 5: 0, 7: 1.4, 8: 1.4, 9: 1.1, 11: 2}
    differences = pd.DataFrame(
        np.random.default_rng(3).normal(list(effects.values()), 1, (8, 9)),
        columns=list(effects),
    )
    differences.loc[:2, 9] = np.nan
    differences.loc[0, 12], differences.loc[:1, 13], differences.loc[:1, 15] = (
        1.0,
        0.25,
        [0.3, 0.4],
    )
    long_pdf = (
        differences.stack()
        .dropna()
        .rename_axis(["participant_id", "epoch"])
        .reset_index(name="difference")
    )
    actual = resampling.cluster_test(
        spark.createDataFrame(
            long_pdf, "participant_id long, epoch int, difference double"
        ),
        block_size=block_size,
    ).collect()
    assert len(actual) >= 4
    assert_close_to_exact_test(actual, differences)

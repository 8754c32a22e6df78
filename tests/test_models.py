"""Test fitted models against brute-force references, invariants, synthetic ground truth and held-out accuracy."""

import itertools

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from gazelake.functions import student
from gazelake.models import (
    decoding,
    growth_curves,
    hotspots,
    pupil_surface,
    saccades,
    trimming,
    viewing_states,
)
from gazelake.models.cohorts import MEASURES, compare_cohorts_age_adjusted
from gazelake.operators.distributions import value_counts
from gazelake.operators.samples import clean_samples
from gazelake.operators.timeline import deduplicate_samples
from gazelake.plans import modelling
from gazelake.plans.study import Study
from gazelake.queries import models
from gazelake.schemas import EYES
from gazelake.settings import SCREEN, STIMULUS_AREA
from gazelake.sources.tables import read_table
from tests.building import sample, table, values
from tests.comparing import assert_tables_equal, run_reference_query
from tests.frames import distance_pupil_pairs, frame, stimulus_rows, within

GAZE_COLUMNS = ["comb_gaze_x", "comb_gaze_y"]


def reference_trimmed_stats(sizes: pd.Series) -> dict:
    inliers, rounds = sizes, 0
    while (
        is_outlier := (inliers - inliers.mean()).abs() > 3 * inliers.std() + 1e-9
    ).any():
        inliers, rounds = inliers[~is_outlier], rounds + 1
    stats = {
        "kept_min": inliers.min(),
        "kept_max": inliers.max(),
        "kept_mean": inliers.mean(),
        "kept_sd": inliers.std() if len(inliers) > 1 else None,
    }
    return {"n": len(sizes), "rounds": rounds, "kept": len(inliers)} | stats


def test_outlier_trimming_matches_reference(spark, study):
    expected = [
        {"session_id": session, "eye": eye} | reference_trimmed_stats(sizes)
        for session, rows in stimulus_rows(study, SCREEN).groupby("session_id")
        for eye in EYES
        if len(sizes := rows[f"{eye}_pupil_size"].dropna())
    ]
    assert_tables_equal(models.trim_pupil_outliers(spark, study), expected)


@pytest.mark.parametrize("max_values_per_task", [0, 20])
def test_outlier_trimming_handles_histograms_exceeding_task_limit(
    spark, max_values_per_task
):
    groups = [
        np.random.default_rng(4).standard_t(3, 400).round(2),
        [7.0],
        [0.1] * 30 + [1e9],
        np.arange(50.0),
    ]
    df = spark.createDataFrame(
        [(key, float(size)) for key, group in enumerate(groups) for size in group],
        ["key", "size"],
    )
    actual = trimming.trim_outliers(
        value_counts(df, ["key"], "size"),
        ["key"],
        max_values_per_task=max_values_per_task,
    )
    assert_tables_equal(
        actual,
        [
            {"key": key} | reference_trimmed_stats(pd.Series(group))
            for key, group in enumerate(groups)
        ],
    )


def huber_loss(residuals: np.ndarray, cutoff: float) -> float:
    return np.where(
        np.abs(residuals) <= cutoff,
        residuals**2 / 2,
        cutoff * (np.abs(residuals) - cutoff / 2),
    ).sum()


def test_robust_regression_minimizes_huber_loss(spark, study):
    fits = {
        row.session_id: row
        for row in models.robust_gaze_pupil_fit(spark, study).collect()
    }
    for session, (distance, pupil) in distance_pupil_pairs(study).items():
        if len(pupil) < 3 or not np.ptp(distance):
            continue
        residuals = pupil - np.polyval(np.polyfit(distance, pupil, 1), distance)
        cutoff = 1.345 * np.linalg.norm(residuals) / np.sqrt(len(pupil) - 2)
        for _ in range(300 if cutoff > 1e-9 else 0):
            weights = cutoff / np.maximum(np.abs(residuals), cutoff)
            residuals = pupil - np.polyval(
                np.polyfit(distance, pupil, 1, w=np.sqrt(weights)), distance
            )
        fit = fits.pop(session)
        assert (fit.n, fit.cutoff, fit.loss) == pytest.approx(
            (len(pupil), cutoff, huber_loss(residuals, cutoff)), rel=1e-9, abs=1e-9
        )
        assert huber_loss(
            pupil - fit.intercept - fit.slope * distance, cutoff
        ) == pytest.approx(fit.loss, rel=1e-9, abs=1e-9)
    assert not fits


def assert_stable_clusters(actual: pd.DataFrame, rows: pd.DataFrame) -> None:
    assert set(actual.stimuli) == set(rows.stimuli.dropna())
    for picture, clusters in actual.sort_values(["center_x", "center_y"]).groupby(
        "stimuli"
    ):
        points = rows.loc[rows.stimuli == picture, GAZE_COLUMNS].to_numpy()
        assert list(clusters.hotspot) == [1, 2, 3, 4][: len(np.unique(points, axis=0))]
        sq_distances = (
            (points[:, None] - clusters[["center_x", "center_y"]].to_numpy()) ** 2
        ).sum(axis=2)
        for index, cluster in enumerate(clusters.itertuples()):
            in_cluster = sq_distances.argmin(axis=1) == index
            assert (cluster.samples, cluster.picture_samples) == (
                in_cluster.sum(),
                len(points),
            )
            assert (
                np.linalg.norm(
                    points[in_cluster].mean(axis=0)
                    - (cluster.center_x, cluster.center_y)
                )
                <= 1
            )
            assert cluster.spread == pytest.approx(
                np.sqrt(sq_distances[in_cluster, index].mean())
            )


def test_hotspots_form_stable_clusters(spark, study):
    assert_stable_clusters(
        models.gaze_hotspots(spark, study).toPandas(),
        stimulus_rows(study, STIMULUS_AREA),
    )


def test_hotspots_are_deterministic_for_few_or_densely_packed_points(spark):
    pictures = {
        "one": [(600.1, 7.3)] * 3,
        "twins": [(600.0, 1.0), (600.0 + 1e-9, 1.0)],
        "one cell": np.random.default_rng(5).uniform(600, 603.9, (80, 2)).tolist(),
        "even": [(600.0 + 3 * x, 3.0 * y) for x in range(12) for y in range(12)],
    }
    rows = pd.DataFrame(
        [(name, *point) for name, points in pictures.items() for point in points],
        columns=["stimuli", *GAZE_COLUMNS],
    )
    actual = hotspots.find_gaze_hotspots(spark.createDataFrame(rows))
    assert_stable_clusters(actual.toPandas(), rows)
    assert_tables_equal(
        hotspots.find_gaze_hotspots(spark.createDataFrame(rows[::-1]).repartition(3)),
        actual,
    )


def with_surface(rows: pd.DataFrame) -> pd.DataFrame:
    (x, y), pupil = (
        rows[GAZE_COLUMNS] - rows[GAZE_COLUMNS].mean()
    ).to_numpy().T / 100, rows.comb_pupil_size
    terms = np.column_stack(
        [x**0, x, y, x * x, x * y, y * y][
            : 6 if len(rows[GAZE_COLUMNS].drop_duplicates()) >= 100 else 1
        ]
    )
    expected = terms @ np.linalg.lstsq(terms, pupil, rcond=1e-12)[0]
    return rows.assign(
        expected_pupil=expected, corrected_pupil=pupil - expected + pupil.mean()
    )


def test_position_correction_matches_reference(spark, study):
    rows = within(frame("combine_recording", study), SCREEN).dropna(
        subset="comb_pupil_size"
    )
    actual = models.pupil_position_correction(spark, study)
    expected = pd.concat(
        with_surface(session) for _, session in rows.groupby("session_id")
    )
    assert_tables_equal(actual, expected[actual.columns].to_dict("records"))


def test_position_correction_handles_collinear_gaze(spark):
    x = np.linspace(100, 1500, 300)
    gaze_paths = [
        (x, 0 * x + 300.1),
        (0 * x + 0.1, x / 2),
        (x, 0.3 * x + 7),
        (x, (0.3 * x).round(1)),
        (np.arange(300) % 2 * 50.0, x / 2),
    ]
    sizes = np.random.default_rng(6).normal(500 + x / 50, 5)
    sessions = [
        pd.DataFrame(
            {
                "session_id": key,
                "row": range(300),
                **dict(zip(GAZE_COLUMNS, path)),
                "comb_pupil_size": sizes,
            }
        )
        for key, path in enumerate(gaze_paths)
    ]
    df = spark.createDataFrame(pd.concat(sessions))
    expected = pd.concat(map(with_surface, sessions))
    actual = pupil_surface.with_pupil_correction(
        df.join(pupil_surface.fit_surfaces(df), "session_id")
    )
    assert_tables_equal(
        actual.select(*expected.columns), expected.to_dict("records"), tolerance=1e-7
    )


def pairwise_auc(scores: pd.Series, is_old: pd.Series) -> float:
    return (
        np.sign(
            np.subtract.outer(scores[is_old].to_numpy(), scores[~is_old].to_numpy())
        ).mean()
        + 1
    ) / 2


def make_synthetic_time_courses(trials: int = 700) -> pd.DataFrame:
    rng = np.random.default_rng(7)
    rows = pd.DataFrame(
        itertools.product(range(trials), range(1, 6)), columns=["trial", "epoch"]
    )
    is_old = rows.trial % 2 == 0
    level = rng.normal(1, 0.02, trials)[rows.trial]
    dilation = (
        level
        + 0.01 * rows.epoch * is_old
        + rng.normal(0, 0.02, len(rows))
        + 40 * (rng.random(len(rows)) < 0.004)
    )
    return rows.assign(
        session_id=rows.trial // 10 - 20,
        trial_type=np.where(is_old, "old", "new"),
        dilation=dilation,
    )


def test_decoder_outperforms_mean_dilation_without_label_leakage(spark):
    time_courses = make_synthetic_time_courses()
    scores = decoding.cross_validate(spark.createDataFrame(time_courses)).scores
    actual = scores.toPandas().set_index("trial").sort_index()
    auc = pairwise_auc(actual.score, actual.is_old)
    assert auc >= pairwise_auc(
        time_courses.groupby("trial").dilation.mean(), actual.is_old
    )
    assert decoding.compute_roc_auc(scores).first().auc == pytest.approx(auc)

    time_courses.loc[time_courses.session_id % 5 == 2, "trial_type"] = "new"
    relabelled = decoding.cross_validate(spark.createDataFrame(time_courses)).scores
    assert_tables_equal(
        *(df.where("fold = 2").drop("is_old") for df in (relabelled, scores)),
        tolerance=1e-7,
    )


def test_decoder_preserves_differences_between_large_dilations(spark):
    time_courses = make_synthetic_time_courses()
    noise = np.random.default_rng(11).normal(0, 0.01, len(time_courses))
    time_courses["dilation"] = (
        np.where(time_courses.trial_type == "old", 1.41, 1.31) + noise
    )
    assert (
        decoding.compute_roc_auc(
            decoding.cross_validate(spark.createDataFrame(time_courses)).scores
        )
        .first()
        .auc
        == 1
    )


def test_decoder_returns_neutral_score_for_single_class_training_data(spark):
    time_courses = make_synthetic_time_courses(20).query(
        "session_id == -20 or trial_type == 'old'"
    )
    scores = decoding.cross_validate(spark.createDataFrame(time_courses)).scores
    assert set(values(scores.where("session_id = -20"), "fold", "score")) == {(0, 0.5)}


def f1_score(actual: pd.Series, predicted: pd.Series) -> float:
    return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())


def test_saccade_classifier_outperforms_velocity_threshold_on_held_out_sessions(
    spark, study, tmp_path
):
    samples = read_table(spark, study, "gaze_samples")
    version = modelling.train_saccade_classifier(samples, str(tmp_path))
    rows = (
        frame("clean_samples", study)
        .dropna(subset=[*GAZE_COLUMNS, "comb_in_saccade"])
        .sort_values(["session_id", "timestamp_ms"])
    )
    actual = rows.merge(
        version.read("predictions").toPandas(), how="outer", validate="1:1"
    )
    assert (
        len(actual) == len(rows) and (actual.in_saccade == actual.comb_in_saccade).all()
    )
    assert (actual.held_out == (actual.session_id % 5 == 1)).all()

    held_out = actual[actual.held_out]
    deltas = held_out.groupby("session_id")[[*GAZE_COLUMNS, "timestamp_ms"]].diff()
    exceeds_threshold = (
        np.hypot(deltas.comb_gaze_x, deltas.comb_gaze_y) > deltas.timestamp_ms
    )
    score = f1_score(held_out.in_saccade, held_out.predicted)
    assert score >= f1_score(held_out.in_saccade, exceeds_threshold)
    _, precision, recall = version.read("held_out").first()
    assert 2 / (1 / precision + 1 / recall) == pytest.approx(score)

    unlabelled = deduplicate_samples(clean_samples(samples)).drop("comb_in_saccade")
    rescored = saccades.predict_saccades(
        saccades.movement_features(unlabelled),
        PipelineModel.load(version.path("model")),
    )
    assert (
        version.read("predictions")
        .join(rescored, ["session_id", "timestamp_ms", "predicted"], "left_anti")
        .isEmpty()
    )


def test_movement_features_span_chunks_and_single_class_skips_training(spark):
    rows = [
        sample(2**16 + step, x=100.0 + 4 * step) | {"average_in_saccade": 1}
        for step in range(-2, 2)
    ]
    samples = clean_samples(table(spark, "gaze_samples", rows))
    speeds = values(
        saccades.movement_features(samples), "timestamp_ms", "speed_in", "speed_out"
    )
    assert [levels for _, *levels in speeds] == [[-1, 12], [12, 12], [12, 12], [12, -1]]
    assert (
        values(
            saccades.fit_saccade_classifier(samples, lit(False)).predictions,
            "predicted",
        )
        == [(False,)] * 4
    )


def test_saccades_are_detected_at_low_sampling_rate(spark):
    rows = [
        sample(100 * step, x=100.0 + 700 * (step // 4 % 2))
        | {"session_id": session, "average_in_saccade": int(step > 0 and step % 4 == 0)}
        for session in (1, 2)
        for step in range(1400)
    ]
    fit = saccades.fit_saccade_classifier(
        clean_samples(table(spark, "gaze_samples", rows)), col("session_id") == 1
    )
    assert values(fit.scores, "precision", "recall") == [(1, 1)]


TRUE_VIEWING_MODEL = viewing_states.ViewingModel(
    start=np.array([0.2, 0.8]),
    transitions=np.array([[0.9, 0.1], [0.4, 0.6]]),
    means=np.array([[5.8, 3.0], [4.8, 5.2]]),
    variances=np.full((2, 2), 0.16),
)


def test_forward_backward_matches_sum_over_all_state_paths():
    model = TRUE_VIEWING_MODEL
    features = np.random.default_rng(8).normal((5.3, 4.1), 0.2, (5, 2))
    density = np.exp(-((features[:, None] - model.means) ** 2).sum(axis=2) / 0.32) / (
        2 * np.pi * 0.16
    )
    state_probs = np.zeros((5, 2))
    transition_counts = np.zeros((2, 2))
    total = 0
    for states in itertools.product(range(2), repeat=5):
        steps = list(itertools.pairwise(states[1:]))
        path_prob = (
            model.start[list(states[:2])].prod()
            * np.prod([model.transitions[step] for step in steps])
            * density[range(5), states].prod()
        )
        state_probs[range(5), states] += path_prob
        np.add.at(transition_counts, tuple(zip(*steps)), path_prob)
        total += path_prob
    actual = model.posteriors(features, np.array([1, 4]))
    assert all(
        map(
            np.allclose,
            actual,
            (state_probs / total, transition_counts / total, np.log(total)),
        )
    )


def make_ambiguous_dwells(spark, lengths):
    """Return dwells and their features, placed between the true states so only neighbouring dwells disambiguate them."""
    rng = np.random.default_rng(12)
    rows = pd.DataFrame(
        [
            (1, trial, dwell + 1)
            for trial, length in enumerate(lengths)
            for dwell in range(length)
        ]
    )
    rows.columns = ["session_id", "trial", "dwell_no"]
    durations = rng.integers(150, 260, len(rows))
    amplitudes = rng.integers(50, 70, len(rows))
    positions = pd.Series(amplitudes, dtype=float).groupby(rows.trial).cumsum()
    dwells = spark.createDataFrame(
        rows.assign(start_ms=0, end_ms=durations, mean_x=positions, mean_y=0.0)
    )
    return dwells, np.log1p(np.column_stack([durations, amplitudes]))


@pytest.mark.parametrize("leg_length", [viewing_states.SEGMENT_LENGTH, 9])
def test_segmented_trial_matches_unsegmented_posteriors(spark, leg_length):
    lengths = np.array([600, 1, 18, 10])
    dwells, features = make_ambiguous_dwells(spark, lengths)
    state_probs, transition_counts, log_likelihood = TRUE_VIEWING_MODEL.posteriors(
        features, lengths
    )
    paths = viewing_states.build_scan_paths(dwells, (0.0, 0.0), leg_length)
    counts = viewing_states.expected_counts(paths, TRUE_VIEWING_MODEL)
    assert counts["moves"] == pytest.approx(transition_counts.ravel(), rel=0, abs=1e-9)
    assert counts["starts"] == pytest.approx(
        state_probs[np.cumsum(lengths) - lengths].sum(axis=0), rel=0, abs=1e-9
    )
    assert counts["likelihood"] == pytest.approx([log_likelihood], rel=0, abs=1e-9)
    labelled = values(
        viewing_states.label_dwells(paths, TRUE_VIEWING_MODEL),
        "trial",
        "dwell_no",
        "state",
        "probability",
    )
    expected = np.column_stack(
        [state_probs.argmax(axis=1) + 1, state_probs.max(axis=1)]
    )
    assert np.array(labelled)[:, 2:] == pytest.approx(expected, rel=0, abs=1e-9)


def test_viewing_model_raises_when_not_converged(spark):
    paths = viewing_states.build_scan_paths(
        make_ambiguous_dwells(spark, [30])[0], (0.0, 0.0)
    )
    with pytest.raises(RuntimeError, match="not converged"):
        viewing_states.fit_viewing_model(paths, tolerance=1e-12, max_passes=2)


def test_viewing_model_recovers_ground_truth_states(spark):
    rng = np.random.default_rng(9)
    true_model = TRUE_VIEWING_MODEL
    rows = []
    for trial, length in enumerate([1, 600, *[8] * 200]):
        x, state_probs = 0.0, true_model.start
        for dwell in range(1, length + 1):
            state = rng.choice(2, p=state_probs)
            duration, amplitude = np.expm1(rng.normal(true_model.means[state], 0.4))
            x = x + amplitude
            state_probs = true_model.transitions[state]
            rows.append(
                (1, trial, dwell, 0, int(duration), float(x), 0.0, int(state) + 1)
            )
    dwells = spark.createDataFrame(
        rows,
        [
            "session_id",
            "trial",
            "dwell_no",
            "start_ms",
            "end_ms",
            "mean_x",
            "mean_y",
            "planted",
        ],
    )
    paths = viewing_states.build_scan_paths(dwells, (0.0, 0.0))
    model = viewing_states.fit_viewing_model(paths, states=2)
    assert model.transitions == pytest.approx(
        true_model.transitions, abs=0.05
    ) and model.means == pytest.approx(true_model.means, abs=0.05)
    labelled = viewing_states.label_dwells(paths, model).toPandas()
    assert (
        len(labelled) == len(rows)
        and (labelled.state == labelled.planted).mean() > 0.99
    )


def test_every_dwell_is_assigned_a_state(spark, odd_study, tmp_path):
    version = modelling.train_viewing_states(
        Study.load(spark, odd_study), str(tmp_path)
    )
    assert_tables_equal(
        version.read("dwells").drop("state", "probability"),
        run_reference_query("gaze_dwells", odd_study),
    )
    assert set(values(version.read("dwells"), "state")) <= set(
        values(version.read("states"), "state")
    )
    assert np.allclose(
        version.read("transitions").toPandas().groupby("from_state").probability.sum(),
        1,
    )


@pytest.mark.parametrize("trial_types", [2, 100])
def test_growth_curves_match_dense_generalised_least_squares(spark, trial_types):
    rng, trials = np.random.default_rng(10), 600
    trial, epoch = np.array(
        [(n, e) for n in range(trials) for e in rng.permutation(6)[: 3 + n % 2] + 1]
    ).T
    participant = (2 * rng.integers(0, 30, trials) + np.arange(trials) % 2)[trial]
    picture = (rng.zipf(1.3, trials) % 25)[trial]
    trial_type = trial // 2 % trial_types
    true_sds = {
        "participant_sd": 0.04,
        "picture_sd": 0.03,
        "trial_sd": 0.03,
        "residual_sd": 0.02,
    }
    levels = [participant, picture, trial, np.arange(len(trial))]
    noise = sum(
        rng.normal(0, sd, len(trial))[level]
        for sd, level in zip(true_sds.values(), levels)
    )
    dilation = 1 + (0.03 + 0.02 * (trial_type % 2)) * np.log(epoch) + noise
    labels = {
        "stimuli": picture.astype(str),
        "cohort": np.where(participant % 2, "patient", None),
        "trial_type": trial_type,
    }
    keys = {
        "session_id": participant,
        "trial": trial,
        "epoch": epoch,
        "participant_id": participant,
    }
    rows = pd.DataFrame(keys | labels | {"dilation": dilation}).astype(
        {"trial_type": str}
    )
    fit = growth_curves.fit_growth_curves(spark.createDataFrame(rows))
    actual = rows.merge(fit.curves.toPandas(), how="left")
    fitted_sds = actual.loc[0, list(true_sds)].to_numpy(float)
    assert fitted_sds == pytest.approx(
        list(true_sds.values()), rel=0.35 if trial_types == 2 else 0.6
    )

    curve_indicators = np.eye(2 * trial_types)[2 * trial_type + participant % 2]
    design = np.hstack(
        [curve_indicators * np.log(epoch)[:, None] ** power for power in range(3)]
    )
    precision = np.linalg.inv(
        sum(sd**2 * (level[:, None] == level) for sd, level in zip(fitted_sds, levels))
    )
    covariance = np.linalg.inv(design.T @ precision @ design)
    fitted = design @ (covariance @ (design.T @ (precision @ dilation)))
    assert actual.fitted_dilation.to_numpy() == pytest.approx(fitted, abs=1e-5)
    assert actual.std_error.to_numpy() == pytest.approx(
        np.sqrt(((design @ covariance) * design).sum(axis=1)), rel=1e-3
    )
    effects = fitted_sds[0] ** 2 * np.bincount(
        participant, precision @ (dilation - fitted)
    )
    assert [effect for _, effect in values(fit.participant_effects)] == pytest.approx(
        effects, abs=1e-5
    )
    assert (
        fit.coefficients.count() == 6 * trial_types
        and fit.picture_effects.count() == 25
    )


def test_growth_curves_handle_sparse_conditions(spark, odd_study):
    curves = models.mixed_growth_curves(spark, odd_study).toPandas()
    assert (
        curves.cohort.isna().any()
        and not curves.duplicated(["cohort", "trial_type", "epoch"]).any()
    )
    assert np.isfinite(curves.select_dtypes("number")).all(axis=None)
    assert (
        np.average(
            (curves.fitted_dilation - curves.observed_dilation).abs(),
            weights=curves.trial_count,
        )
        < 0.05
    )


def test_cohort_comparison_matches_least_squares_and_returns_null_for_undefined_p_values(
    spark,
):
    rng = np.random.default_rng(13)
    is_patient = np.arange(20) % 2
    age = rng.integers(20, 80, 20)
    baseline = 500 - 30 * is_patient - 2 * age + rng.normal(0, 25, 20)
    rows = [
        (
            ["control", "patient"][patient],
            years,
            float(size),
            1 + patient / 10 + years / 100,
            patient * 0.5 or None,
        )
        for patient, years, size in zip(is_patient.tolist(), age.tolist(), baseline)
    ]
    participants = spark.createDataFrame(
        [*rows, ("control", None, 1.0, None, None)], ["cohort", "age_years", *MEASURES]
    )
    noisy_fit, perfect_fit, single_cohort = values(
        compare_cohorts_age_adjusted(participants)
    )

    design = np.column_stack([np.ones(20), is_patient, age])
    (_, difference, _), (rss,), *_ = np.linalg.lstsq(design, baseline)
    std_error = np.sqrt(rss / 17 * np.linalg.inv(design.T @ design)[1, 1])
    (p_value,) = student.two_sided_tail(
        np.array([difference / std_error]), np.array([17.0])
    )
    means = baseline[1::2].mean(), (baseline[::2].sum() + 1) / 11
    assert noisy_fit == pytest.approx(
        ("baseline", 10, 11, *means, 20, difference, std_error, p_value)
    )
    assert perfect_fit[5:] == pytest.approx((20, 0.1, 0, None))
    assert single_cohort == ("old_new_effect", 10, 0, 0.5, None, 10, None, None, None)

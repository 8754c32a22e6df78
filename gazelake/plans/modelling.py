"""Jobs that train models and publish them with their evaluation metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod

from gazelake.functions.gaze import is_gaze_in_region
from gazelake.models import (
    cohorts,
    decoding,
    growth_curves,
    pupil_surface,
    saccades,
    viewing_states,
)
from gazelake.operators import movements, responses
from gazelake.operators.samples import clean_samples
from gazelake.operators.timeline import deduplicate_samples
from gazelake.plans.study import Study
from gazelake.schemas import SESSION_KEYS, TRIAL_KEYS
from gazelake.scratch import materialize
from gazelake.sources.outputs import Output, Version


def _has_on_screen_pupil(study: Study) -> Column:
    return is_gaze_in_region(study.settings.screen) & col("comb_pupil_size").isNotNull()


def train_pupil_surfaces(study: Study, output_folder: str) -> Version:
    """Fit pupil size as a function of gaze position for each session and publish the ``surfaces`` table."""
    with Output(study.spark, output_folder).publish() as version:
        version.write(
            "surfaces",
            pupil_surface.fit_surfaces(
                study.timeline.rows(_has_on_screen_pupil(study))
            ),
        )
    return version


def correct_pupils(study: Study, surfaces: DataFrame) -> DataFrame:
    """Return on-screen samples with a non-null pupil size, adding the size corrected for gaze position."""
    corrected_df = pupil_surface.with_pupil_correction(
        study.timeline.attach(surfaces, SESSION_KEYS).rows(_has_on_screen_pupil(study))
    )
    id_columns = ["session_id", "timestamp_ms", "row_no", "block", "trial"]
    return corrected_df.select(
        *id_columns, "comb_pupil_size", "expected_pupil", "corrected_pupil"
    )


def train_trial_decoder(study: Study, output_folder: str) -> Version:
    """Cross-validate the decoder and publish per-trial ``scores``, their ROC AUC in ``held_out``, and the ``model``."""
    with Output(study.spark, output_folder).publish() as version:
        cv_result = decoding.cross_validate(
            responses.epoch_dilations(study.epochs(["comb"]))
        )
        version.write(
            "held_out",
            decoding.compute_roc_auc(version.write("scores", cv_result.scores)),
        )
        if cv_result.model is not None:
            cv_result.model.save(version.path("model"))
    return version


def train_saccade_classifier(samples: DataFrame, output_folder: str) -> Version:
    """Publish the ``model``, its ``predictions``, and its precision and recall on the ``held_out`` sessions."""
    with Output(samples.sparkSession, output_folder).publish() as version:
        fit_result = saccades.fit_saccade_classifier(
            deduplicate_samples(clean_samples(samples)), pmod("session_id", 5) == 1
        )
        version.write_all(
            {"predictions": fit_result.predictions, "held_out": fit_result.scores}
        )
        if fit_result.model is not None:
            fit_result.model.save(version.path("model"))
    return version


def train_viewing_states(
    study: Study, output_folder: str, num_states: int = 3
) -> Version:
    """Publish the hidden viewing ``states``, their ``transitions``, and the ``dwells`` labelled by state."""
    with Output(study.spark, output_folder).publish() as version:
        dwells = materialize(movements.gaze_dwells(study.stimulus_rows()))
        scan_paths = viewing_states.build_scan_paths(
            dwells, study.settings.screen.center
        )
        model = viewing_states.fit_viewing_model(scan_paths, num_states)
        version.write_all(
            {
                "states": model.states_table(study.spark),
                "transitions": model.transitions_table(study.spark),
                "dwells": viewing_states.label_dwells(scan_paths, model),
            }
        )
    return version


def train_growth_curves(
    study: Study, recordings: DataFrame, participants: DataFrame, output_folder: str
) -> Version:
    """Publish the fitted ``curves`` and ``coefficients``, and the ``participant_effects`` and ``picture_effects``."""
    with Output(study.spark, output_folder).publish() as version:
        session_cohorts = responses.with_cohort(
            recordings.select("session_id", "participant_id"), participants
        )
        fit_result = growth_curves.fit_growth_curves(
            responses.epoch_dilations(study.epochs(["comb"])).join(
                session_cohorts, SESSION_KEYS
            )
        )
        version.write_all(vars(fit_result))
    return version


def compare_cohorts(
    study: Study, recordings: DataFrame, participants: DataFrame, output_folder: str
) -> Version:
    """Aggregate usable trials to one row per participant and publish ``participants`` and the cohort ``comparison``."""
    with Output(
        study.spark, output_folder
    ).publish() as version, study.for_several_passes(["comb"]) as shared_study:
        baseline_stats = materialize(shared_study.baseline_statistics(["comb"]))
        trials = responses.trial_dilations(
            responses.epoch_dilations(
                shared_study.using_baselines(baseline_stats).epochs(["comb"])
            )
        )
        trial_statuses = responses.trial_usability(
            baseline_stats, shared_study.block_counts(["comb"]), baseline_stats
        )
        usable_trials = trials.join(
            trial_statuses.where(col("status") == "usable"), TRIAL_KEYS, "left_semi"
        ).join(baseline_stats, TRIAL_KEYS)
        participant_measures = version.write(
            "participants",
            cohorts.compute_participant_measures(
                usable_trials, recordings, participants
            ),
        )
        version.write(
            "comparison", cohorts.compare_cohorts_age_adjusted(participant_measures)
        )
    return version

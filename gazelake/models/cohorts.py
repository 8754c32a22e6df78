"""Final study analysis: per-participant measures and an age-adjusted comparison of patients and controls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    regr_avgx,
    regr_avgy,
    regr_count,
    regr_sxx,
    regr_sxy,
    sqrt,
    try_divide,
    when,
)

from gazelake.functions.statistics import has_multiple_values
from gazelake.functions.student import t_p_value
from gazelake.operators.columns import stack
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize

MEASURES = ("baseline", "dilation", "old_new_effect")

_COHORTS = ("patient", "control")
_MIN_P_VALUE = 1e-12
# Standard errors below this threshold are floating-point noise, so the p-value is left null.
_MIN_STANDARD_ERROR = 1e-9


def compute_participant_measures(
    trials: DataFrame, recordings: DataFrame, participants: DataFrame
) -> DataFrame:
    """Aggregate trial-level dilation and baseline into ``MEASURES`` per patient or control, weighting trials equally."""
    old_mean, new_mean = (
        avg(when(col("trial_type") == label, col("mean_dilation")))
        for label in ("old", "new")
    )
    measures = (
        trials.join(recordings.select("session_id", "participant_id"), SESSION_KEYS)
        .groupBy("participant_id")
        .agg(
            count("*").alias("trials"),
            avg("fix_median_comb_pupil_size").alias("baseline"),
            avg("mean_dilation").alias("dilation"),
            (old_mean - new_mean).alias("old_new_effect"),
        )
    )
    eligible = participants.where(col("cohort").isin(*_COHORTS)).select(
        "participant_id", "cohort", "age_years"
    )
    return eligible.join(measures, "participant_id")


def compare_cohorts_age_adjusted(measures: DataFrame) -> DataFrame:
    """Return one row per measure with both cohort means, their age-adjusted difference and its t-test.

    The difference comes from an ANCOVA that fits parallel least-squares lines over age. It requires at least four
    participants of known age, both cohorts to be represented, and age to vary within at least one cohort.
    """
    fits = materialize(
        measures.select(
            stack("measure", {name: _ancova_aggregates(col(name)) for name in MEASURES})
        )
    )
    is_patient = (col("cohort") == "patient").cast("int")
    fitted = (
        col("intercept")
        + col("adjusted_diff") * is_patient
        + col("slope") * col("age_years")
    )
    # Sum the squared residuals directly so that a perfect fit has zero standard error.
    residual_sums = (
        measures.unpivot(["cohort", "age_years"], list(MEASURES), "measure", "value")
        .join(broadcast(fits), "measure")
        .groupBy("measure")
        .agg(F.sum((col("value") - fitted) ** 2).alias("squares"))
    )
    dof = col("adjusted_n") - 3
    std_error = col("std_error")
    p_value = t_p_value(
        when(std_error >= _MIN_STANDARD_ERROR, col("adjusted_diff") / std_error), dof
    )
    return (
        fits.join(residual_sums, "measure", "left")
        .withColumn("std_error", sqrt(try_divide("squares", dof) * col("leverage")))
        .withColumn(
            "p_value",
            when(
                std_error >= _MIN_STANDARD_ERROR, greatest(p_value, lit(_MIN_P_VALUE))
            ),
        )
        .drop("intercept", "slope", "leverage", "squares")
    )


def _ancova_aggregates(measure: Column) -> dict[str, Column]:
    """Build aggregate expressions for the cohort sizes, cohort means and ANCOVA coefficients.

    ``leverage`` is the variance of the adjusted difference per unit of residual variance.
    """
    values = [when(col("cohort") == cohort, measure) for cohort in _COHORTS]
    age = col("age_years")
    counts, mean_ages, mean_values, sxx, sxy = (
        [agg_func(value, age) for value in values]
        for agg_func in (regr_count, regr_avgx, regr_avgy, regr_sxx, regr_sxy)
    )
    patient_ages_vary, control_ages_vary = (
        has_multiple_values(when(value.isNotNull(), age)) for value in values
    )
    slope = when(
        (sum(counts) >= 4) & (patient_ages_vary | control_ages_vary),
        try_divide(sum(sxy), sum(sxx)),
    )
    age_diff = mean_ages[0] - mean_ages[1]
    return {
        "patients": count(values[0]),
        "controls": count(values[1]),
        "patient_mean": avg(values[0]),
        "control_mean": avg(values[1]),
        "adjusted_n": sum(counts),
        "adjusted_diff": mean_values[0] - mean_values[1] - slope * age_diff,
        "intercept": mean_values[1] - slope * mean_ages[1],
        "slope": slope,
        "leverage": sum(try_divide(lit(1), n) for n in counts)
        + try_divide(age_diff**2, sum(sxx)),
    }

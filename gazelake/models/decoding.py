"""Classify trials as old (picture seen before) or new from their pupil time course."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    max_by,
    min_by,
    pmod,
    regr_slope,
    try_divide,
)

from gazelake.operators.sequences import with_running_count
from gazelake.schemas import TRIAL_KEYS
from gazelake.scratch import materialize, run_concurrently

FOLDS = 5

# Outliers well beyond this scale, e.g. from a blink in an epoch or baseline, are compressed but keep their rank order.
_CHANGE_SCALE = 0.25
_FEATURES = (
    "change_of_mean",
    "mean_change",
    "first_change",
    "last_change",
    "peak_change",
    "trend",
)


@dataclass(frozen=True)
class DecodingResult:
    """Out-of-fold ``score`` per trial, and the model fitted on all trials (``None`` unless both classes occur)."""

    scores: DataFrame
    model: PipelineModel | None


def _compress_dilation(dilation: Column) -> Column:
    """Apply a scaled softsign to the change from baseline. It is strictly increasing, so it introduces no ties."""
    return (dilation - 1) / (1 + F.abs(dilation - 1) / _CHANGE_SCALE)


def extract_trial_features(time_course: DataFrame) -> DataFrame:
    """Summarize the shape of each trial's dilation time course. These features are the model's only inputs."""
    change = _compress_dilation(col("dilation"))
    feature_exprs = (
        _compress_dilation(avg("dilation")),
        avg(change),
        min_by(change, "epoch"),
        max_by(change, "epoch"),
        F.max(change),
        coalesce(regr_slope(change, "epoch"), lit(0.0)),
    )
    features = [
        expr.alias(name) for name, expr in zip(_FEATURES, feature_exprs, strict=True)
    ]
    return time_course.groupBy(TRIAL_KEYS).agg(
        F.min("trial_type").alias("trial_type"), *features
    )


def score_trials(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``score``, the predicted probability that the picture was old, or 0.5 if ``model`` is ``None``."""
    if model is None:
        return features.withColumn("score", lit(0.5))
    # Round for reproducibility: the last digits of a fit depend on task completion order.
    score = F.round(vector_to_array(col("probability"))[1], 8)
    return model.transform(features).select(*features.columns, score.alias("score"))


def cross_validate(time_course: DataFrame, num_folds: int = FOLDS) -> DecodingResult:
    """Score each old or new trial with logistic regression, using k-fold cross-validation grouped by session."""
    fold = col("fold")
    trials = materialize(
        extract_trial_features(time_course)
        .where(col("trial_type").isin("old", "new"))
        .withColumns(
            {
                "is_old": col("trial_type") == "old",
                "fold": pmod("session_id", num_folds).cast("int"),
            }
        )
    )
    training_sets = [
        trials,
        *[trials.where(fold != held_out) for held_out in range(num_folds)],
    ]
    final_model, *fold_models = run_concurrently(
        time_course.sparkSession,
        *[partial(_fit_classifier, train_df) for train_df in training_sets]
    )
    scored = [
        score_trials(trials.where(fold == held_out), model)
        for held_out, model in enumerate(fold_models)
    ]
    return DecodingResult(
        reduce(DataFrame.unionByName, scored).select(
            *TRIAL_KEYS, "is_old", "fold", "score"
        ),
        final_model,
    )


def _fit_classifier(trials: DataFrame) -> PipelineModel | None:
    if trials.select("is_old").distinct().count() < 2:
        return None
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        LogisticRegression(regParam=0.05),
    ]
    model = Pipeline(stages=stages).fit(
        trials.withColumn("label", col("is_old").cast("double"))
    )
    # Drop the training summary: it references the SparkSession, which is not serializable after running an Observation.
    model.stages[-1]._java_obj.setSummary(trials.sparkSession._jvm.scala.Option.empty())
    return model


def compute_roc_auc(scores: DataFrame) -> DataFrame:
    """Return one row with the class counts and ROC AUC. Ties count as half; the AUC is null if a class is missing."""
    old_count, new_count = col("old"), col("new")
    counts = scores.groupBy("score").agg(
        count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    )
    counts = counts.withColumns(
        {"study": col("score").isNotNull(), "chunk": floor(col("score") * 1024)}
    )
    ranked = with_running_count(counts, ["study"], ["score"], new_count)
    u_statistic = F.sum(old_count * (col("preceding") + new_count / 2))
    return ranked.agg(
        F.sum(old_count).alias("old_trials"),
        F.sum(new_count).alias("new_trials"),
        try_divide(
            u_statistic, F.sum(old_count).cast("double") * F.sum(new_count)
        ).alias("auc"),
    )

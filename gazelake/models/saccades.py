"""Saccade classification from gaze movement, for recordings that were exported without the tracker's flags."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    lit,
    log2,
    sqrt,
    struct,
    try_divide,
    try_subtract,
    when,
)

from gazelake.functions.gaze import gaze, is_tracked
from gazelake.functions.statistics import clamp
from gazelake.operators.sequences import with_nearest_values, with_chunk
from gazelake.schemas import SESSION_KEYS
from gazelake.scratch import materialize

_FEATURES = ["speed_in", "speed_out", "acceleration"]


@dataclass(frozen=True)
class SaccadeFit:
    """Training result: ``predicted`` flags for all labelled samples, holdout metrics, and the model, if fitted."""

    predictions: DataFrame
    scores: DataFrame
    model: PipelineModel | None


def movement_features(
    samples: DataFrame, passthrough_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Compute binned acceleration and speed features for each distinct tracked sample.

    Speeds are measured from the previous tracked sample and to the next one, regardless of the time gap.
    """
    x, y = gaze("comb")
    point = struct(x.alias("x"), y.alias("y"), "timestamp_ms")
    tracked = samples.where(is_tracked()).select(
        "session_id", "timestamp_ms", x, y, "comb_acceleration_x", *passthrough_columns
    )
    with_neighbours = with_nearest_values(
        with_chunk(tracked),
        SESSION_KEYS,
        ["timestamp_ms"],
        {"before": point},
        {"after": point},
    )

    def bin_speed(neighbour: str) -> Column:
        elapsed = try_subtract("timestamp_ms", f"{neighbour}.timestamp_ms").cast(
            "double"
        )
        dx = x - col(f"{neighbour}.x")
        dy = y - col(f"{neighbour}.y")
        return _log_scale_bin(
            sqrt(dx * dx + dy * dy) / F.abs(elapsed), 2**-4, 2**5, per_octave=2
        )

    acceleration = _log_scale_bin(
        F.abs("comb_acceleration_x"), 2**4, 2**14, per_octave=1
    )
    features = [
        feature.alias(name)
        for feature, name in zip(
            (bin_speed("before"), bin_speed("after"), acceleration), _FEATURES
        )
    ]
    return with_neighbours.select(
        "session_id", "timestamp_ms", *passthrough_columns, *features
    )


def _log_scale_bin(
    value: Column, min_value: float, max_value: float, per_octave: int
) -> Column:
    """Return the zero-based bin index of the value on a logarithmic scale, or -1 if the value is null."""
    octaves = log2(clamp(value, lit(min_value), lit(max_value)) / min_value)
    return coalesce(ceil(octaves * per_octave), lit(-1)).cast("tinyint")


def predict_saccades(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``predicted`` to the output of :func:`movement_features`. It is always false if ``model`` is None."""
    if model is None:
        return features.withColumn("predicted", lit(False))
    return model.transform(features).select(
        *features.columns, (col("prediction") == 1).alias("predicted")
    )


def fit_saccade_classifier(samples: DataFrame, held_out: Column) -> SaccadeFit:
    """Train a decision tree to predict the tracker's saccade flag, on the distinct samples that are not ``held_out``.

    The binned features have only a few thousand combinations. The tree is trained on these, weighted by their
    counts, which is equivalent to training on every sample.
    """
    labelled = materialize(
        movement_features(samples, ("comb_in_saccade",))
        .withColumnRenamed("comb_in_saccade", "in_saccade")
        .dropna(subset="in_saccade")
        .withColumn("held_out", held_out)
    )
    # Write the small counts table as a single sorted file so that training is deterministic.
    counts = materialize(
        labelled.groupBy(*_FEATURES, "in_saccade", "held_out")
        .count()
        .repartition(1)
        .sortWithinPartitions(*_FEATURES, "in_saccade")
    )
    training = counts.where(~col("held_out")).withColumn(
        "label", col("in_saccade").cast("double")
    )
    model = None
    if training.select("label").distinct().count() == 2:
        tree = DecisionTreeClassifier(weightCol="count", maxDepth=6, seed=0)
        model = Pipeline(
            stages=[VectorAssembler(inputCols=_FEATURES, outputCol="features"), tree]
        ).fit(training)

    def count_samples_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    actual = col("in_saccade")
    predicted = col("predicted")
    true_positives = count_samples_where(actual & predicted)
    scores = predict_saccades(counts.where("held_out"), model).agg(
        F.sum("count").alias("samples"),
        try_divide(true_positives, count_samples_where(predicted)).alias("precision"),
        try_divide(true_positives, count_samples_where(actual)).alias("recall"),
    )
    return SaccadeFit(predict_saccades(labelled, model).drop(*_FEATURES), scores, model)

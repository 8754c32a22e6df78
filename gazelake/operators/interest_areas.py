"""Dwell and transition metrics for the rectangular areas of interest (AOIs) defined on each picture."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, try_divide

from gazelake.functions.gaze import gaze, is_tracked
from gazelake.operators.distributions import describe, materialize_counts
from gazelake.operators.sequences import with_nearest_values, with_chunk
from gazelake.schemas import TRIAL_KEYS
from gazelake.scratch import materialize

_PRESENTATION_KEYS = [*TRIAL_KEYS, "stimuli"]


def _area_hits(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Join each sample to every area of its picture that contains its combined gaze position."""
    x, y = gaze("comb")
    is_in_area = x.between(col("x_min"), col("x_max")) & y.between(
        col("y_min"), col("y_max")
    )
    return df.join(areas, "stimuli").where(is_in_area)


def area_dwell(df: DataFrame, baselines: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the sample count and share, time to first look, and median pupil size per presentation and area.

    Pupil size is normalized by the trial's baseline. Areas that were never looked at are included.
    """
    area_keys = [*TRIAL_KEYS, "area_id"]
    presentations = df.groupBy(_PRESENTATION_KEYS).agg(
        count_if(is_tracked()).alias("tracked"), F.min("timestamp_ms").alias("onset_ms")
    )
    pupil_size_counts = materialize_counts(
        _area_hits(df, areas)
        .groupBy(*area_keys, col("comb_pupil_size").alias("value"))
        .agg(count("*").alias("count"), F.min("timestamp_ms").alias("entered_ms"))
    )
    area_stats = pupil_size_counts.groupBy(area_keys).agg(
        F.sum("count").alias("samples"), F.min("entered_ms").alias("entered_ms")
    )
    return (
        presentations.join(
            baselines.select(*TRIAL_KEYS, "fix_median_comb_pupil_size"),
            TRIAL_KEYS,
            "left",
        )
        .join(areas.select("stimuli", "area_id", "area_name"), "stimuli")
        .join(area_stats, area_keys, "left")
        .join(
            describe(pupil_size_counts, area_keys).select(*area_keys, "median"),
            area_keys,
            "left",
        )
        .fillna(0, ["samples"])
        .select(
            *area_keys,
            "stimuli",
            "area_name",
            "samples",
            try_divide("samples", "tracked").alias("share"),
            (col("entered_ms") - col("onset_ms")).alias("first_look_ms"),
            try_divide("median", "fix_median_comb_pupil_size").alias("pupil_med"),
        )
    )


def area_transitions(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute gaze transition counts and probabilities between areas across the whole study.

    Where areas overlap, the lowest ``area_id`` is used. Samples outside all areas are ignored.
    """
    area_sequence = (
        with_chunk(_area_hits(df, areas))
        .repartition(*_PRESENTATION_KEYS, "chunk")
        .groupBy(*_PRESENTATION_KEYS, "chunk", "timestamp_ms")
        .agg(F.min("area_id").alias("to_area_id"))
    )
    transition_counts = materialize(
        with_nearest_values(
            area_sequence,
            _PRESENTATION_KEYS,
            ["timestamp_ms"],
            earlier={"from_area_id": col("to_area_id")},
        )
        .where(col("from_area_id") != col("to_area_id"))
        .groupBy("from_area_id", "to_area_id", "stimuli")
        .agg(
            count("*").alias("transitions"),
            count_distinct("session_id").alias("session_count"),
        )
    )
    outgoing_totals = transition_counts.groupBy("from_area_id").agg(
        F.sum("transitions").alias("departures")
    )
    return (
        transition_counts.join(outgoing_totals, "from_area_id")
        .withColumn("probability", col("transitions") / col("departures"))
        .drop("departures")
    )

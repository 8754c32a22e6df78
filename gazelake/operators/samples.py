"""Convert raw tracker samples to the schema used by the analyses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from gazelake.functions.gaze import distance_from_center
from gazelake.functions.numbers import finite_or_null, parse_flag, parse_number
from gazelake.operators.columns import match_columns, require_columns
from gazelake.schemas import (
    METADATA_COLUMNS,
    LEGACY_ATTRIBUTES,
    SAMPLE_KEYS,
    TRACKER_MEASURES,
    is_flag,
)
from gazelake.settings import SCREEN, Region


def clean_samples(samples: DataFrame) -> DataFrame:
    """Drop metadata columns, rename ``average`` to ``comb``, cast flags to boolean and set non-finite values to null.

    Unrecognised columns are placed after the standard measures. Duplicate rows are kept.
    """
    require_columns(samples, [*SAMPLE_KEYS, *TRACKER_MEASURES], "the gaze samples")
    dtypes = dict(
        samples.drop(
            *METADATA_COLUMNS, *match_columns(samples.columns, starts_with="ip")
        ).dtypes
    )
    known_cols = [
        name
        for name in (*SAMPLE_KEYS, "recording_session_label", *TRACKER_MEASURES)
        if name in dtypes
    ]

    def clean_column(name: str) -> Column:
        value = (
            finite_or_null(f"`{name}`")
            if dtypes[name] in ("double", "float")
            else col(name)
        )
        return (value.cast("boolean") if is_flag(name) else value).alias(
            name.replace("average", "comb", 1)
        )

    return samples.select(
        *map(
            clean_column,
            [*known_cols, *(name for name in dtypes if name not in known_cols)],
        )
    )


def parse_legacy_samples(samples: DataFrame, screen: Region = SCREEN) -> DataFrame:
    """Parse the archived string measures, and assign unlabelled samples to trial 0 and block ``instructions``."""
    label_cols = [*SAMPLE_KEYS, "trials_this_n", "block", *LEGACY_ATTRIBUTES]
    require_columns(samples, [*label_cols, *TRACKER_MEASURES], "the legacy samples")
    return samples.select(
        *SAMPLE_KEYS,
        coalesce("trials_this_n", lit(0)).alias("trial"),
        coalesce("block", lit("instructions")).alias("block"),
        *LEGACY_ATTRIBUTES,
        *[
            (parse_flag if is_flag(name) else parse_number)(name).alias(name)
            for name in TRACKER_MEASURES
        ],
    ).withColumns(
        {
            "key_resp_rt": finite_or_null("key_resp_rt"),
            "average_gaze_dist": distance_from_center(screen, "average"),
        }
    )

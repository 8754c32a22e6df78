"""Helpers for selecting, validating and reordering columns by name."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr, inline, lit, struct

Patterns = str | tuple[str, ...]


class MissingColumnsError(ValueError):
    """Raised when an input table is missing required columns."""


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumnsError(
            f"required columns are missing from {description}: {', '.join(missing)}"
        )


def match_columns(
    columns: Sequence[str],
    *,
    starts_with: Patterns = (),
    ends_with: Patterns = (),
    contains: Patterns = (),
    between: tuple[str, str] | None = None,
) -> list[str]:
    """Return the columns matching any criterion, in table order. ``between`` takes inclusive bounds in either order."""
    substrings = (contains,) if isinstance(contains, str) else contains
    first, last = sorted(map(columns.index, between)) if between else (0, -1)
    columns_in_range = columns[first : last + 1]
    return [
        name
        for name in columns
        if name in columns_in_range
        or name.startswith(starts_with)
        or name.endswith(ends_with)
        or any(substring in name for substring in substrings)
    ]


def relocate_columns(
    df: DataFrame, columns_by_anchor: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Move each list of columns directly after its anchor column."""
    moved = {name for names in columns_by_anchor.values() for name in names}
    remaining = [name for name in df.columns if name not in moved]
    return df.select(
        *[
            name
            for anchor in remaining
            for name in (anchor, *columns_by_anchor.get(anchor, ()))
        ]
    )


def build_aggregates(
    columns: Iterable[str], statistics: Mapping[str, str], template: str
) -> list[Column]:
    """Build an aggregate expression per column and statistic, aliased by a template with ``{stat}`` and ``{column}``.

    ``statistics`` maps each ``stat`` to the name of a SQL aggregate function.
    """
    return [
        expr(f"{function}(`{column}`) AS `{template.format(stat=stat, column=column)}`")
        for column in columns
        for stat, function in statistics.items()
    ]


def stack(label_column: str, variants: Mapping[str, Mapping[str, Column]]) -> Column:
    """Unpivot several columns at once into one row per variant, with the variant name in ``label_column``."""
    rows = [
        struct(
            lit(variant).alias(label_column),
            *[value.alias(name) for name, value in values.items()],
        )
        for variant, values in variants.items()
    ]
    return inline(array(*rows))


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, which prevents Catalyst from inlining it into later filters."""
    return df.withColumn(name, explode(array(value)))

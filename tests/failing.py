"""Fault injection for simulating a crash partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame

from gazelake.sources.outputs import Version


class SimulatedCrash(Exception):
    """Raised to simulate a node failure or a killed application."""


@contextmanager
def dying_after(last_table: str) -> Iterator[None]:
    """Patch Version.write to raise SimulatedCrash immediately after the given table is written."""
    original_write = Version.write

    def write_then_crash(
        version: Version, table: str, df: DataFrame, *partition_by: str, **options: int
    ) -> DataFrame:
        written_df = original_write(version, table, df, *partition_by, **options)
        if table == last_table:
            raise SimulatedCrash
        return written_df

    with patch.object(Version, "write", write_then_crash):
        yield

"""Checksums of id groups, for comparing two runs without listing the members of each group."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, collect_set, shiftright, sort_array
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_ID_RANGE_BITS = 12
_GROUPS_PER_BATCH = 10_000


def compute_id_list_digests(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
    """Return a ``digest`` per ``key_col``: the hex SHA-256 of its distinct ids, sorted ascending and comma-separated.

    Id ranges are sorted and serialized in parallel. The hash must consume those chunks sequentially,
    so a single task streams each group's chunks without holding the whole group in memory.
    """
    ids_csv = array_join(sort_array(collect_set(id_col)).cast("array<string>"), ",")
    chunks_df = df.groupBy(
        key_col, shiftright(id_col, _ID_RANGE_BITS).alias("range")
    ).agg(ids_csv.alias("piece"))
    schema = StructType([df.schema[key_col]]).add("digest", "string")
    arrow_schema = to_arrow_schema(schema)

    def hash_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_rows = (
            row
            for batch in batches
            for row in zip(batch[key_col].to_pylist(), batch["piece"].to_pylist())
        )
        groups = groupby(sorted_rows, itemgetter(0))
        digests = (
            {key_col: key, "digest": _joined_sha256(chunk for _, chunk in group)}
            for key, group in groups
        )
        while output_rows := list(islice(digests, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        chunks_df.repartition(key_col)
        .sortWithinPartitions(key_col, "range")
        .mapInArrow(hash_groups, schema)
    )


def _joined_sha256(chunks: Iterable[str]) -> str:
    hasher, separator = hashlib.sha256(), ""
    for chunk in chunks:
        hasher.update((separator + chunk).encode())
        separator = ","
    return hasher.hexdigest()

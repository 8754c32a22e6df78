"""Corpus-wide aggregates for each shard's keys, such as shingle document frequencies or word counts.

Equivalent to ``groupBy(key).agg(...)`` joined back to the rows, for key counts on the order of the corpus word count.
Each shard pre-aggregates its keys and sends them as one array per hash bucket instead of one row per key.
Responses preserve the request order, so they omit the keys. The texts are shuffled once. There are about as
many buckets as shards, so a bucket receives about as many keys as a shard holds.
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gazelake.llm.arrays import flatten_lists, to_list_array
from gazelake.llm.corpus import Shards, sort_shard
from gazelake.llm.routing import Routing

# Maps each metric to its Spark type and reducer (np.add or np.minimum). Sums saturate at the type's maximum.
AggregationSpec = Mapping[str, tuple[str, np.ufunc]]
Totals = Mapping[str, np.ndarray]


class ShardAggregator(Protocol):
    """Partial aggregation over one shard's distinct keys. Must be deterministic, as it is built more than once."""

    def partials(self) -> tuple[np.ndarray, pa.RecordBatch]:
        """Return the key hashes and a batch of ``key`` and metrics. Keys match on both hash bucket and ``key``."""

    def finish(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        """Return the shard's result, given each metric's corpus-wide totals in the order of the shard's keys."""


def with_corpus_totals(
    shards: Shards,
    aggregator_factory: Callable[[pa.Table], ShardAggregator],
    key_type: str,
    figures: AggregationSpec,
    schema: str,
    mask_totals: Callable[[Totals], Totals] = dict,
) -> DataFrame:
    """Pre-aggregate each shard, combine the metrics in ``figures`` by key, and finalize each shard with the totals.

    ``mask_totals`` can blank out totals that no shard will read, so that the responses compress better.
    """
    routing = Routing.among(shards.count)
    make_bucket = partial(_BucketAggregator, figures=figures)
    response_schema = ", ".join(
        [
            "shard int",
            "sender int",
            *[f"{name} array<{figures[name][0]}>" for name in figures],
        ]
    )

    def aggregate_level(
        df: DataFrame,
        factory: Callable[[pa.Table], ShardAggregator],
        level: int,
        result_schema: str,
    ) -> DataFrame:
        """Finalize the groups at one routing level, using the key totals computed by the next level."""
        is_last = level + 1 == routing.levels

        def build_requests(group: pa.Table) -> pa.Table:
            (hashes, partials), sender = (
                factory(group).partials(),
                group["shard"][0].as_py(),
            )
            if not is_last:
                partials = partials.append_column(
                    "route", pa.array((hashes % routing.groups).astype(np.int32))
                )
            order, offsets, receivers = routing.deal(hashes, sender, level)
            columns = {
                name: to_list_array(partials[name].take(order), offsets)
                for name in partials.column_names
            }
            return pa.table(
                {
                    "shard": receivers,
                    "sender": np.full_like(receivers, sender),
                    **columns,
                }
            )

        def finalize_group(group: pa.Table, responses: pa.Table) -> pa.Table:
            aggregator, responses = factory(group), responses.sort_by("sender")
            order, _, _ = routing.deal(
                aggregator.partials()[0], group["shard"][0].as_py(), level
            )
            inverse = np.empty_like(order)
            inverse[order] = np.arange(len(order))
            return aggregator.finish(
                {
                    name: flatten_lists(responses[name])[0].to_numpy()[inverse]
                    for name in figures
                }
            )

        groups = routing.grouped(df)
        request_schema = f"{response_schema}, key array<{key_type}>" + (
            "" if is_last else ", route array<int>"
        )
        requests_df = groups.applyInArrow(build_requests, request_schema)
        if is_last:
            buckets = routing.grouped(requests_df)
            responses_df = buckets.applyInArrow(
                lambda table: make_bucket(table).answers(mask_totals), response_schema
            )
        else:
            responses_df = aggregate_level(
                requests_df, make_bucket, level + 1, response_schema
            )
        return groups.cogroup(routing.grouped(responses_df)).applyInArrow(
            finalize_group, result_schema
        )

    return aggregate_level(
        shards.rows, lambda shard: aggregator_factory(sort_shard(shard)), 0, schema
    )


class _BucketAggregator:
    """Aggregates the keys routed to one bucket. At intermediate levels it also acts as a ``ShardAggregator``."""

    def __init__(self, requests: pa.Table, figures: AggregationSpec) -> None:
        self._questions = requests.sort_by("sender")
        self._keys, self._offsets = flatten_lists(self._questions["key"])
        codes = self._keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        if "route" in requests.column_names:
            codes = np.unique(codes << 32 | self._values("route"), return_inverse=True)[
                1
            ]
        self._codes = codes
        self._sums = {
            name: self._combined(self._values(name), reducer)
            for name, (_, reducer) in figures.items()
        }

    def partials(self) -> tuple[np.ndarray, pa.RecordBatch]:
        _, first_idx = np.unique(self._codes, return_index=True)
        return self._values("route")[first_idx], pa.record_batch(
            {"key": self._keys.take(first_idx), **self._sums}
        )

    def finish(self, totals: Mapping[str, np.ndarray]) -> pa.Table:
        columns = {
            name: to_list_array(values[self._codes], self._offsets)
            for name, values in totals.items()
        }
        return pa.table(
            {
                "shard": self._questions["sender"],
                "sender": self._questions["shard"],
                **columns,
            }
        )

    def answers(self, mask_totals: Callable[[Totals], Totals]) -> pa.Table:
        """Build the responses at the last level, where the bucket's aggregates are the corpus-wide totals."""
        return self.finish(mask_totals(self._sums))

    def _values(self, name: str) -> np.ndarray:
        return flatten_lists(self._questions[name])[0].to_numpy()

    def _combined(self, values: np.ndarray, reducer: np.ufunc) -> np.ndarray:
        dtype_max = np.iinfo(values.dtype).max
        aggregates = np.full(
            self._codes.max() + 1, dtype_max if reducer is np.minimum else 0, np.int64
        )
        reducer.at(aggregates, self._codes, values.astype(np.int64))
        return np.minimum(aggregates, dtype_max).astype(values.dtype)

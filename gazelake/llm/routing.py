"""Shuffle keys from many shards to an equal number of buckets, batched into a few large arrays per shard.

With a million shards and a million buckets, each array would hold a single key, and a hot key's bucket would
receive data from every shard. Above ``FAN_OUT`` shards, keys are therefore routed through multiple levels and
partially aggregated at each one, as in a tree aggregation. This limits each group's fan-in to ``FAN_OUT``.
"""

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, GroupedData

from gazelake.llm.arrays import run_offsets
from gazelake.llm.corpus import group_round_robin

FAN_OUT = 4096


@dataclass(frozen=True)
class Routing:
    """A multi-level shuffle plan. Group ids have one base-``fan_out`` digit per level. Each level routes a key by
    replacing that digit of its current group id with the corresponding digit of the key's hash.
    """

    levels: int
    fan_out: int

    @classmethod
    def among(cls, num_shards: int) -> "Routing":
        levels = next(
            levels for levels in itertools.count(1) if FAN_OUT**levels >= num_shards
        )
        return cls(
            levels,
            next(
                fan_out
                for fan_out in itertools.count(1)
                if fan_out**levels >= num_shards
            ),
        )

    @property
    def groups(self) -> int:
        return self.fan_out**self.levels

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows by the group id in their ``shard`` column."""
        return group_round_robin(df, "shard", self.groups)

    def deal(
        self, hashes: np.ndarray, sender: int, level: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Partition keys by receiver. Return the stable sort indices, per-receiver offsets and receiver ids."""
        stride = self.fan_out**level
        digits = (hashes // stride % self.fan_out).astype(
            np.min_scalar_type(self.fan_out)
        )
        order = np.argsort(digits, kind="stable")
        offsets = run_offsets(digits[order])
        digit_deltas = (
            digits[order[offsets[:-1]]].astype(np.int32)
            - sender // stride % self.fan_out
        )
        return order, offsets, sender + digit_deltas * stride

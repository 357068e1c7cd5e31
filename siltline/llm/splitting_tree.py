"""Assign exact per-source block quotas to equal-capacity shards using a tree of multivariate hypergeometric draws.

Each node holds a contiguous range of shards and a block count per source. The left child samples its share of those
blocks without replacement, and the right child gets the remainder. The leaves have the same distribution as a global
random shuffle split into shards (Sanders et al., 2018), but each node has its own seed, so subtrees can be computed
in separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from siltline.llm.batches import ship_library
from siltline.sources.records import from_records

LEVELS_PER_TASK = 8
_NODE_SCHEMA = (
    "shard int, shard_count int, quotas array<bigint>, first_draws array<bigint>"
)


class Node(NamedTuple):
    """A range of shards starting at ``shard``, with the count and start index of its consecutive draws per source."""

    shard: int
    shard_count: int
    quotas: Sequence[int]
    first_draws: Sequence[int]

    def descendants(self, levels: int, seed: int) -> Iterator[Node]:
        """Yield the nodes ``levels`` below this one, and any leaves reached before that depth."""
        if not levels or self.shard_count == 1:
            yield self
            return
        quotas = np.array(self.quotas, np.int64)
        n_left = self.shard_count // 2
        rng = np.random.default_rng([seed, self.shard, self.shard_count])
        sampled = rng.multivariate_hypergeometric(
            quotas, int(quotas.sum()) * n_left // self.shard_count
        )
        left = Node(self.shard, n_left, sampled, self.first_draws)
        right = Node(
            self.shard + n_left,
            self.shard_count - n_left,
            quotas - sampled,
            sampled + self.first_draws,
        )
        yield from left.descendants(levels - 1, seed)
        yield from right.descendants(levels - 1, seed)


def assign_draws_to_shards(
    spark: SparkSession, quotas: Sequence[int], shards: int, seed: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``draw``. Draws are numbered consecutively from 0, in source order."""
    ship_library(spark)

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fields in batch.to_pylist():
                descendants = Node(**fields).descendants(LEVELS_PER_TASK, seed)
                yield pa.RecordBatch.from_pylist(
                    [node._asdict() for node in descendants], batch.schema
                )

    root = Node(0, shards, quotas, list(accumulate(quotas, initial=0))[:-1])
    nodes = from_records(spark, [root] if any(quotas) else [], _NODE_SCHEMA).mapInArrow(
        expand_nodes, _NODE_SCHEMA
    )
    for _ in range(LEVELS_PER_TASK, (shards - 1).bit_length(), LEVELS_PER_TASK):
        nodes = nodes.repartition(
            spark.sparkContext.defaultParallelism, "shard"
        ).mapInArrow(expand_nodes, _NODE_SCHEMA)
    ranges = nodes.selectExpr(
        "shard", "inline(arrays_zip(quotas, first_draws)) AS (quota, first)"
    ).filter("quota > 0")
    return ranges.selectExpr(
        "explode(sequence(first, first + quota - 1)) AS draw", "shard"
    )

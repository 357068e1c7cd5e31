"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from n-gram counts.

Each byte is modelled as eight binary decisions. Each decision, conditioned on the earlier bits of its byte, has a
context tree over the preceding 0, 1, ... bytes. A node's weighted probability is the mean of its Krichevsky-Trofimov
(KT) estimate and the product of its children's weighted probabilities. This depends only on each node's zero and one
counts, so the whole tree can be derived from counts of *n-grams*: a byte plus its longest context. A bit is predicted
by mixing the estimates of all nodes on its path, weighted by the posterior probability that the context ends there.

The subtree under each two-byte context is independent and is computed in a single task from at most
256^(depth - 1) n-grams. Only the top two levels, at most 255 * 257 nodes, are collected and broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.llm.batches import (
    flatten_strings,
    offsets_to_run_ids,
    run_starts,
    ship_library,
    rebatch_by_key,
)

DEPTH = 4
DEPTHS = range(2, 7)

# This byte never occurs in UTF-8. It marks the end of each text and pads the context before its start.
_BOUNDARY = 0xFF
_SHARED_LEVELS = 2
_GRAMS_PER_BATCH = 50_000
_LOG_GAMMA_TABLE = np.array([math.inf, *(math.lgamma(n / 2) for n in range(1, 256))])


class _Level(NamedTuple):
    """Nodes at one depth, sorted by key: a sentinel 1 bit, the bit prefix, then the context bytes, nearest first."""

    keys: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Pack each byte and end-of-text marker, preceded by its ``depth`` context bytes, into a little-endian integer."""
    data, offsets = flatten_strings(texts)
    padded = np.insert(data, np.repeat(offsets, depth + 1), _BOUNDARY)
    padded = np.pad(padded, (0, 8))
    windows = np.ndarray(len(padded) - 8, "<i8", padded, strides=(1,))
    # The first boundary byte after a text is its end marker. The rest are context padding, so no n-gram ends on them.
    is_ngram = np.ones(len(windows), bool)
    padding_starts = offsets + np.arange(len(offsets)) * (depth + 1)
    is_ngram[np.maximum(padding_starts[:, None] - np.arange(depth), 0)] = False
    is_ngram[padding_starts[-1] :] = False
    ngrams = windows[is_ngram]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.array(ngrams), offsets + np.arange(len(offsets))


def score_ngrams(ngrams_df: DataFrame, depth: int) -> DataFrame:
    """Compute a ``score`` for each n-gram (``term``, ``uses``, ``count``): the log10 probability of its last byte.

    Expects materialized input. The tree is fitted to ``count``, so unseen n-grams back off to shorter contexts.
    """
    spark = ngrams_df.sparkSession
    ship_library(spark)
    subtree_key = F.shiftright("term", 8 * (depth - _SHARED_LEVELS)).bitwiseAND(
        (1 << 8 * _SHARED_LEVELS) - 1
    )
    partitioned_df = (
        ngrams_df.withColumn("subtree", subtree_key)
        .repartition("subtree")
        .sortWithinPartitions("subtree")
    )

    def aggregate_subtrees(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtree", _GRAMS_PER_BATCH):
            for _, _, leaves in _decisions(batch, depth):
                yield pa.record_batch(
                    _weight_levels(leaves, depth - _SHARED_LEVELS + 1)[2]._asdict()
                )

    partials_df = partitioned_df.mapInArrow(
        aggregate_subtrees,
        "keys bigint, zeros double, ones double, log_children double",
    )
    totals = (
        partials_df.groupBy("keys").sum(*_Level._fields[1:]).toArrow().sort_by("keys")
    )
    shared_level = _Level(*(column.to_numpy() for column in totals.columns))
    lookup_table = np.zeros((2, 1 << 8 * _SHARED_LEVELS))
    lookup_table[:, shared_level.keys] = _weight_levels(shared_level, _SHARED_LEVELS)[
        :2
    ]
    broadcast_table = spark.sparkContext.broadcast(lookup_table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtree", _GRAMS_PER_BATCH):
            probability = np.ones(batch.num_rows)
            for bits, leaf_indices, leaves in _decisions(batch, depth):
                shared_prob, remaining_weight = broadcast_table.value[
                    :, leaves.keys >> 8 * (depth - _SHARED_LEVELS + 1)
                ]
                prob_one = (
                    shared_prob
                    + remaining_weight
                    * _weight_levels(leaves, depth - _SHARED_LEVELS + 1)[0]
                )[leaf_indices]
                probability *= np.where(bits, prob_one, 1 - prob_one)
            yield pa.record_batch(
                {
                    "term": batch["term"],
                    "uses": batch["uses"],
                    "score": np.log10(probability),
                }
            )

    return partitioned_df.mapInArrow(predict, "term bigint, uses bigint, score double")


def _decisions(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray, _Level]]:
    """For each of the eight bit positions, yield every n-gram's bit value and leaf index, plus the leaf nodes."""
    ngrams = batch["term"].to_numpy()
    counts = batch["count"].to_numpy()
    prefixed_bytes = ngrams >> 8 * depth | 256
    contexts = ngrams & (1 << 8 * depth) - 1
    for remaining_bits in range(8, 0, -1):
        bits = prefixed_bytes >> remaining_bits - 1 & 1
        keys, leaf_indices = np.unique(
            prefixed_bytes >> remaining_bits << 8 * depth | contexts,
            return_inverse=True,
        )
        zeros = np.bincount(leaf_indices, counts * (1 - bits))
        ones = np.bincount(leaf_indices, counts * bits)
        yield bits, leaf_indices, _Level(keys, zeros, ones, None)


def _weight_levels(
    level: _Level, num_levels: int
) -> tuple[np.ndarray, np.ndarray, _Level]:
    """Apply context-tree weighting to ``num_levels`` levels, from ``level`` towards the root.

    Returns, for each starting node, those levels' contribution to the probability of a 1 bit and the weight
    remaining for deeper nodes, followed by the next level up.
    """
    prob_one = np.zeros(len(level.keys))
    remaining_weight = np.ones(len(level.keys))
    ancestors = np.arange(len(level.keys))
    for _ in range(num_levels):
        keys, zeros, ones, log_children = level
        log_kt = (
            _log_gamma(zeros + 0.5)
            + _log_gamma(ones + 0.5)
            - _log_gamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        log_total = (
            log_kt if log_children is None else np.logaddexp(log_kt, log_children)
        )
        log_weighted = log_kt if log_children is None else log_total - math.log(2)
        stop_prob = np.exp(log_kt - log_total)[ancestors]
        prob_one += stop_prob * (
            ((ones + 0.5) / (zeros + ones + 1))[ancestors] - prob_one
        )
        remaining_weight *= 1 - stop_prob

        starts = run_starts(keys >> 8)
        ancestors = offsets_to_run_ids(np.append(starts, len(keys)))[ancestors]
        level = _Level(
            keys[starts] >> 8,
            *(
                np.add.reduceat(values, starts)
                for values in (zeros, ones, log_weighted)
            ),
        )
    return prob_one, remaining_weight, level


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5, by lookup for small values and Stirling's series otherwise."""
    table_indices = (2 * x).astype(np.int64)
    values = _LOG_GAMMA_TABLE.take(table_indices, mode="clip")
    large_x = x[is_large := table_indices >= len(_LOG_GAMMA_TABLE)]
    correction = 1 / (12 * large_x) - 1 / (360 * large_x**3)
    values[is_large] = (
        (large_x - 0.5) * np.log(large_x)
        - large_x
        + math.log(2 * math.pi) / 2
        + correction
    )
    return values

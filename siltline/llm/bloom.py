"""Exact membership tests against a large key set, shuffling only the rows that pass a blocked Bloom filter.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and Singler, 2007). The
filter is a regular table with one row per block, so a probe costs one broadcast hash lookup and eight bit tests.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import all_of
from siltline.operators.joins import join_skewed
from siltline.sources.workspace import materialize

BITS_PER_KEY = 16
# The filter is broadcast, so its bit array is capped at 64 MiB. More keys only send more false positives to the join.
MAX_BLOCKS = 1 << 20
_WORDS = 8


class BloomKeySet:
    """The distinct non-null values of a DataFrame's ``key`` column, with a Bloom filter over them."""

    def __init__(self, keys: DataFrame, most_blocks: int = MAX_BLOCKS):
        self._keys = materialize(keys.select("key").dropna().distinct())
        self._block_count = min(
            most_blocks,
            max(1, math.ceil(self._keys.count() * BITS_PER_KEY / (64 * _WORDS))),
        )
        word_aggs = (
            F.bit_or(mask).alias(f"word_{index}")
            for index, mask in enumerate(_key_bit_masks())
        )
        self._blocks = materialize(
            self._keys.groupBy(self._block().alias("block")).agg(*word_aggs)
        )

    def possible_hits(self, df: DataFrame) -> DataFrame:
        """Return rows whose ``key`` passes the filter: all true matches, plus false positives at a rate near 0.1%."""
        return self._probe(df, "left_semi")

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``listed``, an exact flag for whether each row's ``key`` is in the set. Skewed keys are salted."""
        joined_df = join_skewed(
            self.possible_hits(df),
            self._keys.withColumn("listed", F.lit(True)),
            ["key"],
            "left",
            "shuffle_hash",
        )
        definite_misses_df = self._probe(df, "left_anti")
        return joined_df.unionByName(
            definite_misses_df, allowMissingColumns=True
        ).fillna(False, ["listed"])

    def _probe(self, df: DataFrame, how: str) -> DataFrame:
        all_bits_set = all_of(
            F.col(f"word_{index}").bitwiseAND(mask) != 0
            for index, mask in enumerate(_key_bit_masks())
        )
        return df.join(
            F.broadcast(self._blocks),
            (self._block() == F.col("block")) & all_bits_set,
            how,
        )

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("key"), self._block_count)


def _key_bit_masks() -> list[Column]:
    """Return the key's bit mask for each word, using six bits per word of a hash independent of the block hash."""
    return [
        F.expr(f"shiftleft(1L, int(shiftright(xxhash64(1, key), {6 * index}) & 63))")
        for index in range(_WORDS)
    ]

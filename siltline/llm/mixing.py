"""Weighted mixing of data sources into shuffled shards of whole documents.

A seeded hash assigns each document a position from 0 to 1 within its source (the ``place`` column). A source reaches
its target size with a number of full epochs plus a partial epoch that ends at an exactly computed cutoff position.
That range is split into the source's quota of blocks. A splitting tree allocates the quotas across shards, each shard
takes a contiguous range of the source's permuted blocks, and rows are shuffled within each shard. Every step but the
last is arithmetic on the row's own hash, so no source has to fit in one partition. Only one row per source is
collected to the driver.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, count, cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.functions.columns import as_column, deterministic_uniform
from siltline.llm.columns import pack_payload, release
from siltline.llm.splitting_tree import assign_draws_to_shards
from siltline.operators.joins import join_skewed
from siltline.sources.records import from_records
from siltline.sources.workspace import materialize

SHARD_SIZE = 1 << 23
BLOCKS_PER_SHARD = 128

# Number of buckets per source, used to narrow the search for the cutoff position to a single bucket.
_SLICES = 4_096
_SOURCE_SCHEMA = "source struct<name: string>"

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def cyclic_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to the sources, sorted by code point with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: Fraction,
    most_passes: float,
) -> dict[Source, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``most_passes`` epochs and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    active_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            total * active_weights[source] / remaining_weight,
            Fraction(most_passes) * sizes[source],
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


class Mixture:
    """A weighted sample of ``docs``, ``share`` times their total ``size``, capped at ``most_passes`` epochs per source.

    Null is treated as a regular source, and sources without a weight are excluded. Null or negative sizes count as 0,
    and a source of size 0 contributes no rows. Documents are never split, so a source can miss its target by up to
    half a document. Rows with the same source and ``identity`` are sampled together. The result depends only on the
    input rows and the seed.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        size: Column | str,
        source: Column | str = "source",
        identity: Column | str = "doc_id",
        share: float = 1.0,
        most_passes: float = 1.0,
        seed: int = 0,
    ):
        self._docs, self._seed = docs, seed
        # Wrap the source in a struct to get a null-safe join key: the struct is non-null even if the name is null.
        self._keys = {
            "source": F.struct(as_column(source).cast("string").alias("name")),
            "place": deterministic_uniform(seed, identity),
        }
        sized_docs = pack_payload(
            docs,
            **self._keys,
            size=F.greatest(as_column(size).cast("bigint"), F.lit(0)),
        )
        self._places = materialize(sized_docs.select("source", "place", "size"))
        totals = self._places.groupBy("source.name").sum("size").collect()
        self.sizes: dict[Source, int] = dict(
            sorted(totals, key=lambda row: (row.name is None, row.name))
        )
        weight_map = weights(list(self.sizes)) if callable(weights) else weights
        self.targets = allocate_capped_targets(
            self.sizes,
            weight_map,
            Fraction(share) * sum(self.sizes.values()),
            most_passes,
        )

    def with_targets(self) -> DataFrame:
        """Return all documents with their source's ``source_size`` and ``target`` added."""
        stats = [
            (self.sizes[source], float(target))
            for source, target in self.targets.items()
        ]
        enriched = self._joined(
            pack_payload(self._docs, **self._keys),
            stats,
            "source_size bigint, target double",
        )
        return release(enriched, "source_size", "target")

    def rows(
        self, shards: int | None = None, labels: Sequence[str] = ("epoch", "shard")
    ) -> DataFrame:
        """Return the mixture in read order, one row per sampled occurrence, with zero-based ``epoch`` and ``shard``.

        Block counts differ by at most one between shards. By default, each shard's size is about ``SHARD_SIZE``.
        ``labels`` selects which of the two columns to add.
        """
        total = sum(self.targets.values())
        shards = shards or max(1, math.ceil(total / SHARD_SIZE))
        quotas = [
            math.ceil(target * shards * BLOCKS_PER_SHARD / (total or 1))
            for target in self.targets.values()
        ]
        sampling_plans = [
            (*cutoff, quota, first_draw, *self._permutation(quota, first_draw))
            for cutoff, quota, first_draw in zip(
                self._reaches(), quotas, accumulate(quotas, initial=0)
            )
        ]
        schema = "passes int, last_place double, quota bigint, first_draw bigint, stride bigint, shift bigint"
        sampled = (
            self._joined(pack_payload(self._docs, **self._keys), sampling_plans, schema)
            .withColumn("times", F.expr("passes + int(place < last_place)"))
            .filter("times > 0")
            .withColumn("epoch", F.expr("explode(sequence(0, times - 1))"))
            .withColumn(
                "block",
                F.expr(
                    "least(floor((epoch + place) / (passes + last_place) * quota), quota - 1)"
                ),
            )
            .withColumn("draw", F.expr("first_draw + (block * stride + shift) % quota"))
        )
        assignments = materialize(
            assign_draws_to_shards(self._docs.sparkSession, quotas, shards, self._seed)
        )
        shuffled = join_skewed(sampled, assignments, ["draw"]).orderBy(
            "shard", F.xxhash64("place", "epoch", "draw")
        )
        return release(shuffled, *labels)

    def _reaches(self) -> list[tuple[int, float]]:
        """Return each source's number of full epochs and the cutoff position of its partial epoch.

        The partial epoch includes every document whose midpoint, by cumulative size, falls before the target.
        """
        splits = [
            divmod(target, self.sizes[source] or 1)
            for source, target in self.targets.items()
        ]

        def with_preceding_size(df: DataFrame, order_col: str) -> DataFrame:
            running_total = F.sum("size").over(
                Window.partitionBy("source").orderBy(order_col)
            )
            return df.withColumn("before", running_total - F.col("size"))

        positions = self._places.withColumn("slice", F.floor(F.col("place") * _SLICES))
        buckets = with_preceding_size(
            positions.groupBy("source", "slice").agg(F.sum("size").alias("size")),
            "slice",
        )
        cutoff_buckets = materialize(
            buckets.join(
                self._by_source(
                    [(float(remainder),) for _, remainder in splits], "rest double"
                ),
                "source",
            )
            .filter("before < rest AND rest <= before + size")
            .selectExpr("source", "slice", "rest - before AS rest")
        )
        candidates = positions.join(cutoff_buckets, ["source", "slice"]).groupBy(
            "source", "slice", "rest", "place"
        )
        first_excluded = F.min(
            F.when(F.col("before") + F.col("size") / 2 > F.col("rest"), F.col("place"))
        )
        cutoffs = dict(
            with_preceding_size(candidates.agg(F.sum("size").alias("size")), "place")
            .groupBy("source.name")
            .agg(F.coalesce(first_excluded, (F.max("slice") + 1) / _SLICES))
            .collect()
        )
        return [
            (full_epochs, cutoffs.get(source, 0.0))
            for source, (full_epochs, _) in zip(self.targets, splits)
        ]

    def _permutation(self, quota: int, first_draw: int) -> tuple[int, int]:
        """Return the stride and shift of a random affine permutation of a source's blocks."""
        rng = random.Random(f"{self._seed}:{first_draw}")
        strides = count(rng.randrange(quota or 1))
        return next(
            stride for stride in strides if math.gcd(stride, quota) == 1
        ), rng.randrange(quota or 1)

    def _by_source(self, source_values: Sequence[tuple], schema: str) -> DataFrame:
        records = [
            ({"name": source}, *values)
            for source, values in zip(self.targets, source_values)
        ]
        return from_records(
            self._docs.sparkSession, records, f"{_SOURCE_SCHEMA}, {schema}"
        )

    def _joined(
        self, df: DataFrame, source_values: Sequence[tuple], schema: str
    ) -> DataFrame:
        return join_skewed(df, self._by_source(source_values, schema), ["source"])

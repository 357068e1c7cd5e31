"""Exact top-k inner-product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Queries and candidates are partitioned into blocks of bounded size. Each tile pairs one query block with one candidate
block and sorts its candidates once per dimension. A query scans all sorted lists in lockstep, descending for positive
components and ascending for negative ones, and scores every candidate it sees. The last values read give an upper
bound on the score of any unseen candidate, and the scan stops when that bound falls below the query's k-th score.
Queries run in groups that share their candidates, so one matrix multiplication scores the whole group. Per-tile
results are merged by a top-k with a map-side limit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from siltline.functions.columns import row_salt
from siltline.llm.batches import flatten_lists, ship_library
from siltline.operators.dedup import top_per_key
from siltline.sources.workspace import materialize

CANDIDATES_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 1_024

_INITIAL_DEPTH = 4
# Limits on the size of the score matrix (queries x candidates) that a task holds in memory.
_QUERIES_PER_GROUP = 128
_ROWS_PER_STEP = 2_048
_NO_ROW = -1
_LONG = np.iinfo(np.int64)
_INTEGER_TYPES = {
    "byte": np.iinfo(np.int8),
    "short": np.iinfo(np.int16),
    "int": np.iinfo(np.int32),
    "long": _LONG,
}
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to ``floor(scale * x)``.

    Returns null if the vector is null, or if any component is null or does not fit in a long.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    in_range = F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < 2.0**63))
    return F.when(in_range, F.transform(scaled, lambda x: F.floor(x)))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    vec_id: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = False,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` candidates per query by descending inner product, as ``query_id, rank, vec_id, score``.

    Both inputs need an integer id and an integer array. Ties are broken by the smaller id. Rows with a null id, vector
    or component are ignored. Shorter vectors are zero-padded. Duplicate candidates are ranked separately, and queries
    with the same id share one ranking. Scores are clipped to the range of a long.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(queries.sparkSession)

    def assign_blocks(
        df: DataFrame, block_col: str, block_size: int
    ) -> tuple[DataFrame, Column]:
        vectors_df = df.select(
            F.col(vec_id).cast("bigint").alias("id"),
            F.col(vector).cast("array<bigint>").alias("v"),
        )
        valid_df, count = _materialize_valid_vectors(vectors_df)
        num_blocks = max(1, math.ceil(count / block_size))
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
        return (
            valid_df.withColumn(
                block_col, F.pmod(row_salt(valid_df), num_blocks).cast("int")
            ),
            block_ids,
        )

    def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        if not query_table.num_rows or not candidate_table.num_rows:
            return _MATCH_SCHEMA.empty_table()
        candidate_table = candidate_table.sort_by("id")
        query_ids = query_table["id"].to_numpy()
        candidate_ids = candidate_table["id"].to_numpy()
        combined = pa.concat_tables(
            [query_table, candidate_table], promote_options="permissive"
        )
        vectors = _to_exact_matrix(combined["v"].combine_chunks())
        index = SortedLists(vectors[len(query_ids) :])
        results = []
        for group in np.array_split(
            np.arange(len(query_ids)), math.ceil(len(query_ids) / index.group_size)
        ):
            rows, scores = index.top_k(
                vectors[group],
                k,
                (candidate_ids == query_ids[group, None]) & skip_own_id,
            )
            valid = np.nonzero(rows != _NO_ROW)
            matches = [
                query_ids[group][valid[0]],
                candidate_ids[rows[valid]],
                scores[valid].astype(np.int64),
            ]
            results.append(pa.table(matches, schema=_MATCH_SCHEMA))
        return pa.concat_tables(results)

    query_df, query_block_ids = assign_blocks(queries, "query_block", queries_per_block)
    candidate_df, candidate_block_ids = assign_blocks(
        candidates, "candidate_block", candidates_per_block
    )
    tile_keys = ("query_block", "candidate_block")
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing them by size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left = query_df.withColumn("candidate_block", candidate_block_ids).repartition(
        num_partitions, *tile_keys
    )
    right = candidate_df.withColumn("query_block", query_block_ids).repartition(
        num_partitions, *tile_keys
    )
    tiles = left.groupBy(*tile_keys).cogroup(right.groupBy(*tile_keys))
    tile_matches = tiles.applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score bigint"
    )
    ranked = top_per_key(
        tile_matches, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """A vector index with one sorted list per dimension, scanned from either end in rounds of doubling depth."""

    def __init__(self, vectors: np.ndarray):
        self._vectors, self.rows_scored = vectors, 0
        self._ascending = np.argsort(vectors.T, axis=1)
        self._descending = self._ascending[:, ::-1]
        # Use smaller query groups for low-dimensional vectors, or the scores would need more memory than the index.
        self.group_size = min(_QUERIES_PER_GROUP, 8 + 2 * vectors.shape[1])

    def top_k(
        self, queries: np.ndarray, k: int, excluded: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k row indices and scores for one query or a matrix of queries, skipping ``excluded`` rows.

        Ties are broken by the lower row index. If too few rows are eligible, the remaining indices are -1.
        """
        shape = queries.shape[:-1]
        queries = np.atleast_2d(queries)
        excluded = np.atleast_2d(excluded)
        buffer = _TopKBuffer(excluded, min(k, len(self._vectors)), self._vectors.dtype)
        active = np.arange(len(queries))
        dimensions = np.arange(queries.shape[1])
        is_seen = np.zeros(len(self._vectors), bool)
        depth = 0
        while len(active) and not is_seen.all():
            active_queries = queries[active]
            end = min(max(_INITIAL_DEPTH, 2 * depth), len(is_seen))
            pending = np.flatnonzero(
                self._rows_read(active_queries, slice(depth, end)) & ~is_seen
            )
            while len(pending):
                # Start with small batches so that most later scores fall below the k-th score and skip ranking.
                rows, pending = np.split(
                    pending, [min(k + np.count_nonzero(is_seen), _ROWS_PER_STEP)]
                )
                buffer.offer(
                    active, rows, _clip_to_int64(active_queries @ self._vectors[rows].T)
                )
                is_seen[rows] = True
                self.rows_scored += len(active) * len(rows)

            highest = self._vectors[self._descending[:, end - 1], dimensions]
            lowest = self._vectors[self._ascending[:, end - 1], dimensions]
            upper_bound = _clip_to_int64(
                (active_queries * np.where(active_queries < 0, lowest, highest)).sum(
                    axis=1
                )
            )
            # Keep scanning when the bound equals the k-th score: an unseen row could tie and have a lower index.
            active = active[upper_bound >= buffer.scores[active, -1]]
            depth = end
        return buffer.rows.reshape(*shape, -1), buffer.scores.reshape(*shape, -1)

    def _rows_read(self, queries: np.ndarray, depths: slice) -> np.ndarray:
        """Return a mask of the rows at ``depths`` in the lists the queries scan. Zero queries scan the first list."""
        positive = (queries > 0).any(axis=0)
        negative = (queries < 0).any(axis=0)
        positive[0] |= (queries == 0).all(axis=1).any()
        is_read = np.zeros(len(self._vectors), bool)
        is_read[self._descending[positive, depths]] = True
        is_read[self._ascending[negative, depths]] = True
        return is_read


class _TopKBuffer:
    """The running top-k non-excluded ``rows`` and their ``scores`` for each query, in descending score order."""

    def __init__(self, excluded: np.ndarray, k: int, score_type: np.dtype):
        self._excluded = excluded
        self.rows = np.full((len(excluded), k), _NO_ROW)
        self.scores = np.full(self.rows.shape, -np.inf, score_type)

    def offer(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Merge new rows into the top-k of the given query indices. ``scores`` is a queries x rows matrix."""
        kth_row = self.rows[queries, -1:]
        kth_score = self.scores[queries, -1:]
        outranks_kth = (scores > kth_score) | ((scores == kth_score) & (rows < kth_row))
        query_idx, row_idx = np.divmod(np.flatnonzero(outranks_kth), len(rows))
        allowed = ~self._excluded[queries[query_idx], rows[row_idx]]
        query_idx = query_idx[allowed]
        row_idx = row_idx[allowed]

        # Append each query's new candidates to its current top-k, then sort per query.
        k = self.rows.shape[1]
        counts = np.bincount(query_idx, minlength=len(queries))
        merged_rows = np.full((len(queries), k + counts.max()), _NO_ROW)
        merged_scores = np.full(merged_rows.shape, -np.inf, scores.dtype)
        merged_rows[:, :k], merged_scores[:, :k] = (
            self.rows[queries],
            self.scores[queries],
        )
        fill_mask = np.arange(counts.max()) < counts[:, None]
        merged_rows[:, k:][fill_mask], merged_scores[:, k:][fill_mask] = (
            rows[row_idx],
            scores[query_idx, row_idx],
        )
        top_indices = np.lexsort((merged_rows, -merged_scores))[:, :k]
        self.rows[queries] = np.take_along_axis(merged_rows, top_indices, axis=1)
        self.scores[queries] = np.take_along_axis(merged_scores, top_indices, axis=1)


def _materialize_valid_vectors(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame of ``id`` and ``v``. Return the rows without nulls and an upper bound on their count.

    Vectors are replicated across many tiles, so they are downcast to the narrowest integer type that holds them.
    """
    observation = Observation()
    is_not_null = F.isnotnull("id") & F.isnotnull("v")
    min_max = F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias(
        "high"
    )
    materialized_df = materialize(
        df.observe(observation, F.count_if(is_not_null).alias("rows"), *min_max)
    )
    valid_df = materialized_df.filter(
        is_not_null & F.expr("size(array_compact(v)) = size(v)")
    )
    count, low, high = (observation.get[name] or 0 for name in ("rows", "low", "high"))
    element_type = next(
        name
        for name, limits in _INTEGER_TYPES.items()
        if limits.min <= low and high <= limits.max
    )
    return valid_df.withColumn("v", F.col("v").cast(f"array<{element_type}>")), count


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a zero-padded matrix, using the narrowest dtype that keeps all inner products exact."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(vectors), max(1, lengths.max())), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    max_squared_norm = np.square(matrix, dtype=float).sum(axis=1).max()
    return matrix.astype(
        np.float32
        if max_squared_norm < 2**23
        else np.float64 if max_squared_norm < 2**52 else object
    )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores

"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison, so any number of exact duplicates costs one row. The 64 bits are split
into radius + 2 blocks: two fingerprints within the Hamming radius match on at least two blocks, so they share the
bucket keyed on that pair. Oversized buckets are split the same way on their remaining bits, which loses no matches.
Comparison within a bucket is bit-sliced, and each task emits a spanning forest instead of every matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import array_literal, evaluate_once
from siltline.llm.batches import (
    flatten_lists,
    offsets_to_run_ids,
    ship_library,
    slice_by_size,
    rebatch_by_key,
)
from siltline.llm.bit_slices import close_pairs
from siltline.llm.columns import (
    WORD,
    pack_payload,
    let,
    lower_ascii,
    release,
    sanitize_text,
)
from siltline.llm.components import find_local_roots, find_component_roots
from siltline.operators.dedup import first_per_key
from siltline.operators.joins import join_skewed
from siltline.sources.workspace import materialize

SHINGLE_WORDS = 3
HAMMING_RADIUS = 2
BUCKET_LIMIT = 8_192

_HASHES_PER_BATCH = 1 << 20
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_fingerprints(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    Text is ASCII-lowercased, and each shingle is ``shingle_words`` words joined by spaces. Shorter texts form a single
    shingle. Texts that are null or contain no words get fingerprint 0.
    """
    ship_library(docs.sparkSession)

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(word: Column, index: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(
                    " ",
                    word,
                    *(F.get(words, index + step) for step in range(1, shingle_words)),
                )
            )

        return F.transform(
            F.slice(
                words, 1, F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
            ),
            hash_shingle,
        )

    texts = docs.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    words = F.regexp_extract_all(lower_ascii("text"), F.lit(WORD), 0)
    # Spark cannot always plan a Python UDF whose argument has nested lambdas, so compute the hashes as a column first.
    hashed = evaluate_once(texts, "hashes", let(words, hash_shingles))
    return hashed.select(
        "doc_id", F.arrow_udf(_majority_bits, "bigint")("hashes").alias("fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts with no words share fingerprint 0.
    All rows are returned, including duplicates. Rows with null ids are grouped like any other, but ``component_id`` is
    null only if every id in the group is null.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, id_col, text_col, shingle_words)), radius
    ).drop("root")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`, with all columns.

    Exactly one row per group is kept, even if ids are null or duplicated. Ties are broken by text, ascending.
    """
    groups = group_fingerprints(
        materialize(compute_fingerprints(docs, id_col, text_col, shingle_words)), radius
    )
    id_flags = groups.groupBy(F.struct("doc_id").alias("id")).agg(
        F.expr("bool_or(doc_id <=> component_id) AS leads"),
        F.expr("count(*) > 1 AS repeats"),
    )
    flagged_ids = materialize(id_flags.filter("repeats OR NOT leads").drop("repeats"))
    packed = pack_payload(
        docs, id=F.struct(F.col(id_col).alias("doc_id")), text=F.col(text_col)
    )
    deduplicated = release(
        join_skewed(packed.drop("text"), flagged_ids, ["id"], "left_anti")
    )
    if flagged_ids.filter("leads").isEmpty():
        return deduplicated

    # Recompute fingerprints to disambiguate rows that share an id.
    ambiguous = join_skewed(
        packed, flagged_ids.filter("leads"), ["id"], "left_semi"
    ).withColumn("row", F.struct("*"))
    fingerprinted = compute_fingerprints(
        ambiguous, "row", "text", shingle_words
    ).select("doc_id.*", "fingerprint")
    canonical = groups.filter("doc_id <=> component_id").select(
        F.struct("doc_id").alias("id"), "fingerprint", "root"
    )
    candidates = join_skewed(
        materialize(fingerprinted), canonical.distinct(), ["id", "fingerprint"]
    )
    return deduplicated.union(release(first_per_key(candidates, ["root"], ["text"])))


def group_fingerprints(
    df: DataFrame, radius: int = HAMMING_RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Add ``component_id`` and ``root`` to the materialized output of :func:`compute_fingerprints`.

    ``root`` is the smallest fingerprint in the group. ``bucket_limit`` does not affect the result.
    """
    if not 0 <= radius <= 62:
        raise ValueError("the radius must be from 0 to 62")
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        _find_edges(_assign_buckets(fingerprints, radius, bucket_limit), radius)
    )
    joined = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_root = materialize(
        joined.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component_ids = with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    with_component = join_skewed(with_root, component_ids, ["root"]).drop("first_id")
    return join_skewed(df, with_component, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id", "root"
    )


def _majority_bits(lists: pa.Array) -> pa.Array:
    hashes, offsets = flatten_lists(lists)
    lengths = np.diff(offsets)
    fingerprint_bytes = np.empty((len(lists), 8), np.uint8)
    for row_slice in slice_by_size(lengths + 256, _HASHES_PER_BATCH):
        bounds = offsets[row_slice.start : row_slice.stop + 1]
        bin_offsets = offsets_to_run_ids(bounds) * 256
        for byte_index, values in enumerate(
            hashes[bounds[0] : bounds[-1]].view(np.uint8).reshape(-1, 8).T
        ):
            histograms = np.bincount(
                bin_offsets + values, minlength=256 * (len(bounds) - 1)
            ).reshape(-1, 256)
            is_set = 2 * (histograms @ _BITS_OF_BYTE) > lengths[row_slice, None]
            fingerprint_bytes[row_slice, byte_index] = np.packbits(
                is_set, bitorder="little"
            )
    return pa.array(fingerprint_bytes.view(np.int64).ravel())


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Replicate fingerprints into buckets so that any two within the Hamming radius share at least one bucket."""
    finalized, masks = [], [0]
    pending = fingerprints.select("fingerprint", F.lit(0).alias("table"))
    while True:
        refined_masks = [_refine_mask(mask, radius) for mask in masks]
        fan_out, masks = len(refined_masks[0]), [
            mask for group in refined_masks for mask in group
        ]
        mask = array_literal(
            np.array(masks, np.uint64).view(np.int64).tolist(), "array<bigint>"
        )[F.col("table")]
        table_ids = F.sequence(
            F.col("table") * fan_out, F.col("table") * fan_out + (fan_out - 1)
        )
        bucketed = pending.select("fingerprint", F.explode(table_ids).alias("table"))
        bucketed = bucketed.withColumn(
            "bucket", F.xxhash64("table", F.col("fingerprint").bitwiseAND(mask))
        )

        n_free_bits = 64 - min(mask.bit_count() for mask in masks)
        if 1 << n_free_bits <= bucket_limit or n_free_bits < radius + 2:
            break
        oversized = materialize(
            bucketed.groupBy("bucket")
            .count()
            .filter(F.col("count") > bucket_limit)
            .select("bucket")
        )
        if oversized.isEmpty():
            break
        finalized.append(join_skewed(bucketed, oversized, ["bucket"], "left_anti"))
        pending = materialize(join_skewed(bucketed, oversized, ["bucket"], "left_semi"))
    return reduce(DataFrame.unionByName, finalized, bucketed)


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the mask's unset bits into radius + 2 blocks and return the mask extended with each pair of blocks."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    blocks = [sum(free_bits[start :: radius + 2]) for start in range(radius + 2)]
    return [mask | block_a | block_b for block_a, block_b in combinations(blocks, 2)]


def _find_edges(bucketed: DataFrame, radius: int) -> DataFrame:
    ship_library(bucketed.sparkSession)

    def build_spanning_forests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket", BUCKET_LIMIT):
            fingerprints = batch["fingerprint"].to_numpy()
            pairs = close_pairs(
                fingerprints.view(np.uint64), batch["bucket"].to_numpy(), radius
            )
            roots = fingerprints[find_local_roots(len(fingerprints), pairs)]
            yield pa.record_batch(
                {
                    "a": fingerprints[roots != fingerprints],
                    "b": roots[roots != fingerprints],
                }
            )

    ordered = bucketed.repartition("bucket").sortWithinPartitions(
        "table", "bucket", "fingerprint"
    )
    return ordered.mapInArrow(build_spanning_forests, "a bigint, b bigint")

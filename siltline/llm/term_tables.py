"""Count terms in a corpus, and sum per-term values for each text from a lookup table of any size.

The most frequent terms, up to a fixed limit, are broadcast and looked up map-side. The remaining terms, a small
fraction of all occurrences, are resolved with a join. Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.llm.batches import (
    LARGE_SLICE_BYTES,
    to_list_array,
    map_texts,
    run_sums,
    ship_library,
    slice_texts_by_bytes,
)
from siltline.llm.columns import pack_payload, release, sanitize_text
from siltline.operators.joins import join_skewed
from siltline.sources.workspace import materialize

MAX_BROADCAST_TERMS = 1_000_000
_MAX_BROADCAST_TERM_LENGTH = 32
# Each task buffers per-slice counts, then aggregates and flushes them once the buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 1_000_000

# Splits non-null texts into terms. Returns a flat array of all terms and each text's offsets into it.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


@dataclass(frozen=True)
class TermTable:
    """A lookup table of per-term values.

    ``rows`` is a materialized DataFrame of each ``term``, its corpus frequency ``uses``, and the double columns named
    in ``values``. ``length`` is the name of the output column that holds each text's term count.
    """

    split: Splitter
    rows: DataFrame
    length: str
    values: tuple[str, ...]

    @property
    def rare(self) -> str:
        return f"rare_{self.length}"

    def partial_fields(self) -> dict[str, str]:
        """Return the names and types of the fields that the broadcast lookup produces for each text."""
        array_type = f"array<{self.rows.schema['term'].dataType.simpleString()}>"
        return {
            self.length: "bigint",
            **dict.fromkeys(self.values, "double"),
            self.rare: array_type,
        }


def count_terms(
    docs: DataFrame,
    text_col: str,
    train_filter: Column,
    splitter: Splitter,
    term_type: str,
) -> DataFrame:
    """Count each ``term`` across all texts (``uses``) and across those where ``train_filter`` is true (``count``)."""
    ship_library(docs.sparkSession)

    def merge_counts(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        by_term = pa.concat_tables(parts).group_by("term", use_threads=False)
        sums = by_term.aggregate([("uses", "sum"), ("count", "sum")])
        return (
            sums.select(["term", "uses_sum", "count_sum"])
            .rename_columns(parts[0].column_names)
            .to_batches(1 << 16)
        )

    def count_partition_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for is_train in (True, False):
                texts = batch["text"].filter(pc.equal(batch["trains"], is_train))
                for row_slice in slice_texts_by_bytes(texts):
                    terms, freqs = pc.value_counts(
                        splitter(texts[row_slice])[0]
                    ).flatten()
                    buffer.append(
                        pa.table(
                            {
                                "term": terms,
                                "uses": freqs,
                                "count": pc.multiply(freqs, int(is_train)),
                            }
                        )
                    )
                    if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                        yield from merge_counts(buffer)
                        buffer = []
        if buffer:
            yield from merge_counts(buffer)

    texts = docs.select(
        sanitize_text(text_col).alias("text"),
        F.coalesce(train_filter, F.lit(False)).alias("trains"),
    )
    partial_counts = texts.mapInArrow(
        count_partition_terms, f"term {term_type}, uses bigint, count bigint"
    )
    return partial_counts.groupBy("term").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def sum_over_terms(
    docs: DataFrame,
    text_col: str,
    tables: Sequence[TermTable],
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Replace ``text_col`` with its term count and summed term values for each table. All rows are preserved."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        [_collect_top_terms(table, broadcast_terms) for table in tables]
    )
    splitters = [table.split for table in tables]
    fields = {
        name: dtype
        for table in tables
        for name, dtype in table.partial_fields().items()
    }

    def look_up_terms(texts: pa.Array) -> pa.Array:
        parts = (
            _sum_broadcast_terms(*split(texts), top_terms)
            for split, top_terms in zip(splitters, broadcast.value)
        )
        return pa.StructArray.from_arrays(
            list(chain.from_iterable(parts)), list(fields)
        )

    fields_ddl = ", ".join(f"{name}: {dtype}" for name, dtype in fields.items())
    lookup_result = map_texts(
        text_col, look_up_terms, f"struct<{fields_ddl}>", LARGE_SLICE_BYTES
    )
    packed = pack_payload(
        docs, [name for name in docs.columns if name != text_col], found=lookup_result
    )
    partial_sums = materialize(
        packed.select(
            "*", "found.*", F.monotonically_increasing_id().alias("row")
        ).drop("found")
    )

    totals = partial_sums
    for table in tables:
        rare_terms = partial_sums.select("row", F.explode(table.rare).alias("term"))
        sum_exprs = (F.sum(name).alias(f"rest_of_{name}") for name in table.values)
        rare_sums = (
            join_skewed(rare_terms, table.rows, ["term"]).groupBy("row").agg(*sum_exprs)
        )
        total_cols = {
            name: F.col(name) + F.zeroifnull(f"rest_of_{name}") for name in table.values
        }
        totals = totals.join(rare_sums, "row", "left").withColumns(total_cols)
    return release(
        totals, *(name for table in tables for name in (table.length, *table.values))
    )


def _collect_top_terms(table: TermTable, max_terms: int) -> pa.Table:
    """Collect up to ``max_terms`` of the most frequent short terms, using a frequency histogram to pick the cutoff."""
    freq_bin = F.floor(16 * F.log2("uses"))
    short_terms = table.rows.filter(
        F.octet_length(F.col("term").cast("string")) <= _MAX_BROADCAST_TERM_LENGTH
    )
    histogram = sorted(short_terms.groupBy(freq_bin).count().collect(), reverse=True)
    cum_counts = accumulate(n_terms for _, n_terms in histogram)
    cutoff_bin = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, cum_counts)
            if total > max_terms
        ),
        -1,
    )
    return (
        short_terms.filter(freq_bin > cutoff_bin)
        .select("term", *table.values)
        .toArrow()
        .combine_chunks()
    )


def _sum_broadcast_terms(
    terms: pa.Array, offsets: np.ndarray, top_terms: pa.Table
) -> list[np.ndarray | pa.Array]:
    """Return each text's term count, the summed values of its terms in ``top_terms``, and its unmatched terms."""
    encoded = terms.dictionary_encode()
    codes = encoded.indices.to_numpy()
    top_term_codes = (
        pc.index_in(top_terms["term"], encoded.dictionary).fill_null(-1).to_numpy()
    )
    matched_indices = np.flatnonzero(top_term_codes >= 0)

    def sum_per_text(column: pa.ChunkedArray) -> np.ndarray:
        values = np.zeros(len(encoded.dictionary))
        values[top_term_codes[matched_indices]] = column.to_numpy()[matched_indices]
        return run_sums(values.take(codes), offsets)

    is_rare = np.ones(len(encoded.dictionary), bool)
    is_rare[top_term_codes[matched_indices]] = False
    rare_indices = np.flatnonzero(is_rare.take(codes))
    rare_terms = to_list_array(
        terms.take(rare_indices), np.searchsorted(rare_indices, offsets)
    )
    return [np.diff(offsets), *map(sum_per_text, top_terms.columns[1:]), rare_terms]

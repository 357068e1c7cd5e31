"""Entropy-coded token files that store a corpus's token ids in document order for training.

A directory contains ordered Parquet files of frames, plus ``_index.json``. Each frame is one row holding a few
megabytes of complete documents: their ids and lengths, and the arrays of :class:`siltline.llm.rans.Frame`. Parquet is
only a container: it works on any storage and uses Spark's commit protocol, so retried tasks leave no partial output.
The index records each file's starting token offset. It is written last, so an incomplete directory cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from siltline.llm import rans
from siltline.llm.batches import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    ship_library,
    slice_texts_by_bytes,
)
from siltline.llm.columns import sanitize_text
from siltline.sources.filesystem import Location
from siltline.sources.records import as_schema

FRAME_SCHEMA = (
    "part int, offset bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
    + ", ".join(f"{name} binary" for name in rans.STORED_TYPES)
)
_FORMAT = "rans-frames-1"
_INDEX_FILE = "_index.json"
# Frames are large and already compressed. Small row groups let several tasks read one file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class Encoder(Protocol):
    def encode(self, texts: pa.Array) -> pa.ListArray: ...


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    doc_id: str = "doc_id",
    text: str = "text",
) -> int:
    """Write each document's token ids, followed by ``end_id``, to a new directory. Return the total token count.

    Documents are sorted by integer ``doc_id`` ascending, nulls first. Rows with a duplicate id are all kept, ordered
    by a hash of their text. Null or empty text produces only ``end_id``; a very long text gets its own frame.
    Texts are shuffled once and tokenized once, without truncation.
    """
    spark = docs.sparkSession
    ship_library(spark)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    schema = to_arrow_schema(as_schema(FRAME_SCHEMA))

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for row_slice in slice_texts_by_bytes(batch["text"]):
                ids, offsets = flatten_lists(
                    broadcast_encoder.value.encode(batch["text"][row_slice])
                )
                frame = rans.encode(np.insert(ids, offsets[1:], end_id))
                row = {
                    name: getattr(frame, name).astype(dtype).tobytes()
                    for name, dtype in rans.STORED_TYPES.items()
                }
                row |= {"part": partition_id, "offset": offset, "n_ids": frame.n_ids}
                row |= {
                    "doc_ids": batch["doc_id"][row_slice].to_pylist(),
                    "lengths": np.diff(offsets) + 1,
                }
                yield pa.RecordBatch.from_pylist([row], schema)
                offset += frame.n_ids

    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"), sanitize_text(text).alias("text")
    )
    sorted_df = texts.withColumn("tie", F.xxhash64("text")).orderBy("doc_id", "tie")
    sorted_df.mapInArrow(encode_frames, FRAME_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)

    part_sizes = dict(_read_frames(spark, path).groupBy("part").sum("n_ids").collect())
    starts = list(
        accumulate(
            (
                part_sizes.get(part, 0)
                for part in range(max(part_sizes, default=-1) + 1)
            ),
            initial=0,
        )
    )
    (Location(spark, path) / _INDEX_FILE).publish_json(
        {"format": _FORMAT, "end_id": end_id, "part_starts": starts}
    )
    return starts[-1]


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Decode token files, without a shuffle, into each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's token offset in the corpus. ``ids`` is an array, or packed little-endian unsigned
    32-bit integers if ``as_bytes`` is set. A checksum mismatch in any block fails the job.
    """
    ship_library(spark)
    index = (Location(spark, path) / _INDEX_FILE).read_json()
    if index["format"] != _FORMAT:
        raise ValueError(
            f"{path} holds token files of the unknown format {index['format']}"
        )
    part_starts = np.array(index["part_starts"])

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            arrays = {
                name: np.frombuffer(row[name].as_py(), dtype)
                for name, dtype in rans.STORED_TYPES.items()
            }
            ids = rans.decode(rans.Frame(row["n_ids"].as_py(), **arrays))
            offsets = lengths_to_offsets(row["lengths"].values.to_numpy())
            if offsets[-1] != len(ids):
                raise rans.CorruptBlockError(
                    "the lengths of a frame's documents do not add up to its ids"
                )
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": part_starts[row["part"].as_py()]
                    + row["offset"].as_py()
                    + offsets[:-1],
                    "n_tokens": row["lengths"].values,
                    "ids": (
                        to_binary_array(ids, 4 * offsets)
                        if as_bytes
                        else to_list_array(ids.astype(np.int32), offsets)
                    ),
                }
            )

    ids_type = "binary" if as_bytes else "array<int>"
    return _read_frames(spark, path).mapInArrow(
        decode_frames, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )


def _read_frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAME_SCHEMA).parquet(path)

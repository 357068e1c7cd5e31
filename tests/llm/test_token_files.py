"""Lossless round-trip tests for the rANS entropy coder and token files. Block corruption is simulated."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from siltline.llm import rans
from siltline.llm.pieces import PieceModel
from siltline.llm.queries import PIECE_MODEL
from siltline.llm.token_files import read_token_files, write_token_files
from siltline.llm.word_cache import read_vocabulary
from siltline.sources.records import from_records
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows

SKEWED_TOKEN_IDS = np.random.default_rng(0).zipf(1.3, 200_000) % 50_000


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [7] * 70_000,
        [2**20 - 1, 0] * 33,
        np.arange(2**20),
        SKEWED_TOKEN_IDS,
        SKEWED_TOKEN_IDS[:32_769],
    ],
    ids=[
        "one id",
        "one symbol",
        "extremes",
        "every symbol",
        "skewed",
        "just over a block",
    ],
)
def test_encode_decode_round_trip(ids):
    assert np.array_equal(rans.decode(rans.encode(np.array(ids))), ids)


def test_encoded_size_is_close_to_entropy():
    frame = rans.encode(SKEWED_TOKEN_IDS)
    counts = np.unique(SKEWED_TOKEN_IDS, return_counts=True)[1]
    assert (
        32 * len(frame.words) + 64 * len(frame.states)
        < 1.02 * -(counts * np.log2(counts / len(SKEWED_TOKEN_IDS))).sum()
    )


def test_corrupt_block_is_detected_and_other_blocks_still_decode():
    frame = rans.encode(SKEWED_TOKEN_IDS[:4096], block_ids=1024)
    words = frame.words.copy()
    words[frame.first_words[1] + 5] ^= 1 << 9
    corrupt_frame = replace(frame, words=words)
    assert np.array_equal(
        rans.decode_blocks(corrupt_frame, [3, 0]),
        [SKEWED_TOKEN_IDS[3072:4096], SKEWED_TOKEN_IDS[:1024]],
    )
    with pytest.raises(rans.CorruptBlockError, match="block 1"):
        rans.decode(corrupt_frame)
    with pytest.raises(rans.CorruptBlockError):
        rans.decode(replace(frame, symbols=frame.symbols + 1))


@pytest.mark.parametrize("stray", [-1, 2**20])
def test_rejects_out_of_range_token_ids(stray):
    with pytest.raises(ValueError, match="ids must be"):
        rans.encode(np.array([1, stray]))


def test_token_files_store_edge_case_and_duplicate_documents_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
        *enumerate(EDGE_CASE_TEXTS),
        (99, prose(0, 1000) * 800),
    ]
    docs_df = from_records(session, rows[::-1], DOCUMENT_SCHEMA)
    model = PieceModel(read_vocabulary(PIECE_MODEL))
    total_tokens = write_token_files(
        with_conflicting_columns(docs_df), f"{tmp_path}/tokens", model, end_id=2
    )

    sequences = [
        [*ids, 2]
        for ids in model.encode(pa.array([text or "" for _, text in rows])).to_pylist()
    ]
    offsets = np.cumsum([0, *map(len, sequences)]).tolist()
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, sequences)
    ]
    assert (
        to_sorted_rows(read_token_files(session, f"{tmp_path}/tokens")) == expected
        and total_tokens == offsets[-1]
    )

    files = sorted(tmp_path.glob("tokens/part-*"))
    stored_doc_ids = [
        doc_id
        for file in files
        for frame in pq.read_table(file)["doc_ids"]
        for doc_id in frame.as_py()
    ]
    assert len(files) == 3 and stored_doc_ids == [doc_id for doc_id, _ in rows]

"""Check each corpus query against a library, SQL or brute-force reference on sample, edge-case and empty data."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from siltline.llm import queries, sql
from siltline.llm.word_cache import read_vocabulary
from tests.llm import brute_force
from tests.llm.corpus import tokenize_lowercase, read_rows, words, write_corpus
from tests.support import (
    assert_same_rows,
    to_sorted_rows,
    require_data_folder,
    records,
    run_sql,
    side_by_side,
)


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return require_data_folder("sf0.01")
    return write_corpus(
        tmp_path_factory.mktemp("corpus"), with_rows=request.param == "odd"
    )


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


@pytest.fixture(scope="module")
def runs(request, spark, data_dir):
    names = {
        item.originalname.removeprefix("test_")
        for item in request.session.items
        if item.module is request.module
    }
    with side_by_side(
        lambda name: getattr(queries, name)(spark, data_dir).toArrow(), sorted(names)
    ) as futures:
        yield futures


@pytest.fixture
def result(request, runs):
    """Return the result of the query that the requesting test is named after."""
    return runs[request.node.originalname.removeprefix("test_")].result()


def test_piece_round_trip(result, texts):
    tokenizer = SentencePieceProcessor(model_proto=read_vocabulary(queries.PIECE_MODEL))

    def build_expected_row(doc_id):
        ids = tokenizer.encode(texts[doc_id] or "")
        hash_inputs = ",".join(map(str, ids)), tokenizer.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert to_sorted_rows(result) == sorted(map(build_expected_row, texts))


def test_token_file_round_trip(result, texts):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(queries.BYTE_LEVEL_TOKENIZER))
    offset = 0
    expected = []
    for doc_id in sorted(texts):
        ids = np.array(
            [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0],
            "<u4",
        )
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert to_sorted_rows(result) == expected


def test_pseudonymized_documents(result, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+\b|\+1 \(\d{3}\) \d{3}-\d{4}"
    )
    assert sorted(result["doc_id"].to_pylist()) == sorted(texts)
    for row in records(result):
        pii_values = pii_pattern.findall(original_text := texts[row["doc_id"]] or "")
        assert row["n_pseudonyms"] == len(pii_values)
        assert not set(pii_values) & set(pii_pattern.findall(row["text"] or ""))
        assert pii_pattern.split(row["text"] or "") == pii_pattern.split(original_text)


def test_simhash_groups(result, texts):
    hashes = {doc_id: brute_force.simhash(text) for doc_id, text in texts.items()}
    groups = brute_force.find_connected_components(hashes, 2)
    assert to_sorted_rows(result) == sorted(
        (doc_id, f"{hashes[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    )


def test_nearest_embeddings(result, data_dir):
    assert_same_rows(result, run_sql(sql.NEAREST_EMBEDDINGS, data_dir, ["embeddings"]))


def test_mixed_word_counts(result, texts, data_dir):
    doc_sources = {
        row["doc_id"]: row["source"] for row in read_rows(data_dir, "documents")
    }
    by_source = defaultdict(list)
    for row in records(result):
        assert row["size"] == len(words(texts[row["doc_id"]])) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        by_source[doc_sources.pop(row["doc_id"])].append(row)
    assert not doc_sources

    groups = [
        by_source[source]
        for source in sorted(by_source, key=lambda source: (source is None, source))
    ]
    sizes = np.array([sum(row["size"] for row in rows) for rows in groups])
    weights = np.resize([5, 2, 1], len(groups))
    targets = np.zeros(len(groups))
    for _ in groups:
        uncapped_weights = weights * (targets < 2 * sizes)
        unallocated = 1.5 * sizes.sum() - targets.sum()
        targets = np.minimum(
            targets + unallocated * uncapped_weights / uncapped_weights.sum(), 2 * sizes
        )
    for rows, size, target in zip(groups, sizes, targets):
        assert all(
            (row["source_size"], row["target"]) == (size, pytest.approx(target))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2
        )


def test_document_quality(result, data_dir):
    expected = run_sql(sql.BASE_QUALITY_COUNTS, data_dir, ["documents"])
    assert_same_rows(result.select(expected.schema.names), expected)
    assert all(
        row["kept"] == (row["quality_probability"] >= 0.5 and not row["base_failed"])
        for row in records(result)
    )


def test_document_shards(result, texts):
    contents = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(content) + 8, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents.items()
    ]
    assert to_sorted_rows(result.drop_columns(["shard", "slot"])) == sorted(expected)
    pdf = result.to_pandas()
    assert set(pdf["shard"]) <= set(range(24))
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
        assert abs(shard["size"].sum() - pdf["size"].sum() / 24) <= pdf["size"].max()


def test_language_model_scores(result, texts):
    tokens = {
        doc_id: [*tokenize_lowercase(text), None] for doc_id, text in texts.items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    assert sorted(result["doc_id"].to_pylist()) == sorted(texts)
    for doc_id, *actual, score, n_bytes, bits_per_byte in to_sorted_rows(result):
        freqs = [counts[token] for token in tokens[doc_id]]
        baseline = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        assert actual == [
            held_out[doc_id],
            len(freqs),
            np.count_nonzero(freqs),
            total,
            pytest.approx(baseline, rel=1e-10),
        ]
        assert score < 0 and bits_per_byte == pytest.approx(
            -score * math.log2(10) / n_bytes
        )
    held_out_bpb = [
        row["bits_per_byte"]
        for row in records(result)
        if row["held_out"] and row["n_tokens"] > 100
    ]
    assert not texts or np.median(held_out_bpb) < 3

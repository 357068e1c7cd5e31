"""Test SentencePiece BPE merging and the word cache against the reference tokenizer libraries."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers import Tokenizer

from siltline.llm import pieces
from siltline.llm.batches import flatten_strings
from siltline.llm.byte_level import LibraryTokenizer
from siltline.llm.pieces import PieceModel, decode_pieces, encode_pieces
from siltline.llm.queries import BYTE_LEVEL_TOKENIZER, PIECE_MODEL
from siltline.llm.word_cache import WordCache, read_vocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import to_sorted_rows

FRAGMENTS = [
    *"  \n\r\t▁aeinst'.,-=*1é日😀\xa0 ",
    "the",
    "ing",
    "'s",
    "'ll",
    "    ",
    "<|endoftext|>",
    "<|",
]


def generate_fuzz_texts(count):
    rng = random.Random(1)
    random_texts = (
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(40))) for _ in range(count)
    )
    latin_text = " ".join(f"a{chr(code_point)}b" for code_point in range(0x300))
    return [
        *EDGE_CASE_TEXTS[1:],
        latin_text,
        *random_texts,
        *(
            fragment * repeats
            for fragment in (" ", "a", "-", "ab")
            for repeats in range(70)
        ),
    ]


@pytest.fixture(scope="module")
def model():
    return PieceModel(read_vocabulary(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(PIECE_MODEL))


@pytest.mark.parametrize("longest_round_word", [0, 10_000], ids=["heap", "rounds"])
def test_bpe_merges_match_sentencepiece(library, monkeypatch, longest_round_word):
    monkeypatch.setattr(pieces, "LONGEST_ROUND_WORD", longest_round_word)
    texts = generate_fuzz_texts(3000)
    assert PieceModel(read_vocabulary(PIECE_MODEL)).encode(
        pa.array(texts)
    ).to_pylist() == library.encode(texts)


def test_very_long_word_encoding_matches_sentencepiece(model, library):
    text = "".join(random.Random(2).choices("aenrst", k=60_000))
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_decode_matches_sentencepiece_and_rejects_out_of_range_ids(model, library):
    rng = random.Random(3)
    edge_case_ids = library.piece_to_id(
        "<unk> <s> </s> ▁ ▁▁ ▁a b <0x20> <0xE2> <0x96> <0x81> <0xFF>".split()
    )
    sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(1500)]
    for batch in (sequences, *([ids] for ids in sequences)):
        assert model.decode(pa.array(batch, pa.list_(pa.int32()))).to_pylist() == [
            library.decode(ids) for ids in batch
        ]
    with pytest.raises(ValueError, match="piece ids"):
        model.decode(pa.array([[32_000]]))


def test_rejects_non_bpe_model():
    unigram_proto = ModelProto.FromString(read_vocabulary(PIECE_MODEL))
    unigram_proto.trainer_spec.model_type = TrainerSpec.UNIGRAM
    with pytest.raises(ValueError, match="other than BPE"):
        PieceModel(unigram_proto.SerializeToString())


def test_column_functions_encode_and_decode_edge_case_and_duplicate_rows(
    make, model, library
):
    rows = [(None, "twice"), (None, "twice"), *enumerate(EDGE_CASE_TEXTS)]
    encoded_df = with_conflicting_columns(make(DOCUMENT_SCHEMA, *rows)).withColumn(
        "ids", encode_pieces("text", model)
    )
    expected = [
        (doc_id, ids := library.encode(text or ""), library.decode(ids))
        for doc_id, text in rows
    ]
    assert (
        to_sorted_rows(encoded_df.select("doc_id", "ids", decode_pieces("ids", model)))
        == expected
    )
    null_ids_df = make("ids array<int>", (None,), ([None, library.piece_to_id("▁a")],))
    assert to_sorted_rows(null_ids_df.select(decode_pieces(F.col("ids"), model))) == [
        ("",),
        ("a",),
    ]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_word_splitting_preserves_token_ids(name):
    texts = generate_fuzz_texts(3000)
    tokenizer = LibraryTokenizer(read_vocabulary(name))
    expected = Tokenizer.from_buffer(read_vocabulary(name)).encode_batch(
        texts, add_special_tokens=False
    )
    for _ in range(2):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            encoding.ids for encoding in expected
        ]


def test_full_cache_evicts_unused_words_and_encodes_correctly():
    cache = WordCache(most_bytes=100)
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    for letter in "bcdefghijklmnopqrstuvwxyzb":
        data, offsets = flatten_strings(pa.array([f"a{letter}", ""]))
        assert cache.encode(
            data, offsets, np.ones(2, bool), encode_words
        ).to_pylist() == [[ord("a"), ord(letter)], []]
    assert (cache_misses.count(b"a"), cache_misses.count(b"b")) == (1, 2)

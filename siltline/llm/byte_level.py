"""Tokenization with the ``tokenizers`` library, caching token IDs per word when that gives identical results."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from siltline.llm.batches import (
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    slice_texts_by_bytes,
)
from siltline.llm.word_cache import WordCache

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))
# The library's encodings take roughly 100 bytes per token, so it is fastest on small batches.
_BYTES_PER_CALL = 16 << 10


class LibraryTokenizer:
    """Tokenizer equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    The byte-level pre-tokenizer always splits at a space that precedes a visible character, and between an ASCII
    letter and a following ASCII non-letter. Texts are split at these boundaries and token IDs are cached per word.
    Other tokenizer types encode whole texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._definition = tokenizer_json.decode()
        definition = json.loads(self._definition)
        self._by_word = _is_plain_byte_level(definition)
        self._cache = WordCache()
        # To keep added tokens intact, never split before a character that follows a letter inside one.
        added_token_bytes = " ".join(
            token["content"] for token in definition["added_tokens"]
        ).encode()
        self._inseparable = set(
            map(ord, re.findall(rb"[A-Za-z]([^A-Za-z ])", added_token_bytes))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token IDs."""
        if not self._by_word:
            id_batches = (
                self._ask(texts[row_slice].to_pylist(), False)
                for row_slice in slice_texts_by_bytes(texts, _BYTES_PER_CALL)
            )
            return pa.array(list(chain.from_iterable(id_batches)), pa.list_(pa.int32()))
        data, offsets = flatten_strings(texts)
        return self._cache.encode(
            data, offsets, self._word_starts(data), self._encode_words
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        # uint8 subtraction wraps around, so a single comparison acts as a range check.
        is_letter = (data | 0x20) - ord("a") < 26
        is_start = ~is_letter & (data < 0x80) & np.roll(is_letter, 1)
        for byte in self._inseparable:
            is_start &= data != byte
        # In UTF-8, all non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
        is_visible = (data > ord(" ")) & (data != 0xC2) & (data - 0xE1 > 2)
        return (
            is_start
            | (data == ord(" ")) & np.append(is_visible[1:], False)[: len(data)]
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. Byte-level tokens are lossless, so their lengths determine where each word's IDs end."""
        is_latin = np.asarray(
            pc.match_substring_regex(
                words.cast(pa.string()), f"^ ?[{_LATIN_LETTERS}]+$"
            )
        )
        latin_words, other_words = (
            words.filter(mask).cast(pa.string()) for mask in (is_latin, ~is_latin)
        )
        other_ids = (
            self._ask([other_words[row_slice].to_pylist()], True)[0]
            for row_slice in slice_texts_by_bytes(other_words, _BYTES_PER_CALL)
        )
        token_ids = np.concatenate(
            [self._ask_model(latin_words.to_pylist()), *other_ids]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]),
            flatten_strings(pa.concat_arrays([latin_words, other_words]))[1],
        )
        original_order = (
            np.where(
                is_latin, is_latin.cumsum(), len(latin_words) + (~is_latin).cumsum()
            )
            - 1
        )
        return to_list_array(token_ids, offsets).take(original_order)

    def _ask_model(self, words: list[str]) -> np.ndarray:
        """Encode letter-only words without the pre-tokenizer, which never splits them and costs 2x the BPE merges."""
        pre_tokens = "\n".join(words).translate(self._byte_level_spelling).splitlines()
        tokens = chain.from_iterable(map(self._tokenizer.model.tokenize, pre_tokens))
        return np.fromiter(map(attrgetter("id"), tokens), np.int32)

    def _ask(self, inputs: list, is_pretokenized: bool) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            inputs, is_pretokenized=is_pretokenized, add_special_tokens=False
        )
        return [np.array(encoding.ids, np.int32) for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _byte_level_spelling(self) -> dict[int, str]:
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        return {ord(char): pre_tokenize(char)[0][0] for char in f" {_LATIN_LETTERS}"}

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(added_token.content.encode())
        return lengths


def _is_plain_byte_level(definition: dict) -> bool:
    """Check whether the tokenizer splits only on the standard byte-level pattern and preserves every input byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"] or token["content"].isalpha()
            for token in added_tokens
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )

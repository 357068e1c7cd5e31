"""A tokenizer cache that encodes each distinct word once. A word is a text span whose boundaries no token crosses."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from siltline.llm.batches import to_binary_array, flatten_lists, to_list_array

CACHE_BYTES = 48 << 20


def read_vocabulary(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file by absolute path or by name within ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class WordCache:
    """An LRU cache of token ids by word, local to one worker process. Caching never affects the output."""

    def __init__(self, most_bytes: int = CACHE_BYTES):
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._idle_calls = np.zeros(0, np.int32)

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        is_word_start: np.ndarray,
        encode_words: Callable[[pa.Array], pa.ListArray],
    ) -> pa.ListArray:
        """Return token ids for the texts delimited by ``offsets``, splitting words where ``is_word_start`` is set."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._look_up(words.dictionary, encode_words).take(words.indices)
        )
        return to_list_array(ids, word_offsets[np.searchsorted(boundaries, offsets)])

    def _look_up(
        self, distinct_words: pa.Array, encode_words: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        self._idle_calls += 1
        self._idle_calls[hits] = 0

        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            new_words = distinct_words.take(misses)
            self._ids = pa.concat_arrays([self._ids, encode_words(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
            self._idle_calls = np.pad(self._idle_calls, (0, len(misses)))
        token_ids = self._ids.take(cache_indices)

        while self._words.nbytes + self._ids.nbytes > self._most_bytes and len(
            self._words
        ):
            most_recent = np.argsort(self._idle_calls, kind="stable")[
                : len(self._words) * 3 // 4
            ]
            self._words, self._ids = self._words.take(most_recent), self._ids.take(
                most_recent
            )
            self._idle_calls = self._idle_calls[most_recent]
        return token_ids

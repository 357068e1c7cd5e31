"""SentencePiece byte-pair encoding and decoding (Kudo and Richardson, 2018), using vectorised merge rounds.

The symbols of many words are stored in one flat array. Each round finds every word's best-ranked pair with a single
segmented minimum, merges its leftmost occurrence in all words at once, and compacts the array. No shuffle is needed.
"""

from __future__ import annotations

import heapq
import re
from array import array
from functools import cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from siltline.functions.columns import as_column
from siltline.llm.batches import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    ship_library,
)
from siltline.llm.word_cache import WordCache

# A word needs up to one round per symbol, so longer words fall back to an equivalent heap-based merge.
LONGEST_ROUND_WORD = 512

# Re-encoding a word is cheap, so a small cache is enough.
_CACHE_BYTES = 12 << 20
_Piece = ModelProto.SentencePiece
_SPACE_MARK = "▁"
_NO_RANK = (1 << 31) - 1
_LOW_32_MASK = (1 << 32) - 1
_MERGED_SENTINEL = -1


def encode_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode text of any length as token ids, without BOS or EOS. Null or empty text yields an empty array."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)
    return map_texts(
        text, lambda texts: broadcast_model.value.encode(texts), "array<int>"
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode token ids to text. Null arrays count as empty, null ids are skipped, and out-of-range ids raise."""
    spark = SparkSession.active()
    ship_library(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> pa.Array:
        return broadcast_model.value.decode(id_lists)

    return F.arrow_udf(decode, "string")(
        F.array_compact(as_column(ids).cast("array<int>"))
    )


def round_trip_pieces(text: Column | str, model: PieceModel) -> Column:
    """Encode and decode text in a single Python UDF, returning a struct of ``ids`` and ``decoded``."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(model)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_model.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_model.value.decode(ids)], ["ids", "decoded"]
        )

    return map_texts(text, round_trip, "struct<ids: array<int>, decoded: string>")


class PieceModel:
    """Lookup tables for a SentencePiece BPE model with byte fallback and no text normalisation.

    A symbol is either a piece id or, for an out-of-vocabulary character, the vocabulary size plus its code point.
    """

    def __init__(self, model_bytes: bytes):
        model = ModelProto.FromString(model_bytes)
        _validate_model(model)
        piece_types = np.array([piece.type for piece in model.pieces])
        texts = [piece.piece.replace(_SPACE_MARK, " ") for piece in model.pieces]
        self._size = len(texts)
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._is_byte = piece_types == _Piece.BYTE
        self._is_control = piece_types == _Piece.CONTROL
        self._byte_ids = {
            int(texts[index][1:-1], 16): index
            for index in np.flatnonzero(self._is_byte).tolist()
        }
        ids = {
            texts[index]: index
            for index in np.flatnonzero(piece_types == _Piece.NORMAL).tolist()
        }
        self._character_ids = {
            ord(text): index for text, index in ids.items() if len(text) == 1
        }
        self._index_merges(ids, np.array([piece.score for piece in model.pieces]))
        self._index_spellings(
            ids, piece_types == _Piece.UNKNOWN, model.trainer_spec.unk_surface
        )
        self._cache = WordCache(_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode non-null texts as lists of token ids."""
        texts = pc.replace_substring(texts.cast(pa.string()), _SPACE_MARK, " ")
        if self._adds_space:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
            )
        data, offsets = flatten_strings(texts)
        byte_pairs = np.roll(data, 1).astype(np.uint16) << 8 | data
        return self._cache.encode(
            data, offsets, self._parts_words[byte_pairs], self._encode_words
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids. Control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        if len(ids) and not 0 <= ids.min() <= ids.max() < self._size:
            raise ValueError(f"piece ids must be from 0 to {self._size - 1}")
        non_control_positions = np.append(
            np.flatnonzero(~self._is_control[ids]), len(ids)
        )
        first_positions = non_control_positions[
            np.searchsorted(non_control_positions, offsets[:-1])
        ]
        lookup_indices = ids.copy()
        lookup_indices[first_positions[first_positions < offsets[1:]]] += self._size
        pieces = self._spellings.take(lookup_indices)

        if not (self._is_control[ids[:-1]] & self._is_byte[ids[1:]]).any():
            data, byte_offsets = flatten_strings(pieces)
            try:
                return to_binary_array(data, byte_offsets[offsets]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        rows = map(slice, offsets[:-1], offsets[1:])
        return pa.array(
            [
                _decode_byte_fallback(pieces[row].to_pylist(), self._is_byte[ids[row]])
                for row in rows
            ],
            pa.string(),
        )

    def _index_merges(self, ids: dict[str, int], scores: np.ndarray) -> None:
        """Index the symbol pairs that merge into a piece, and mark byte pairs no piece spans as word boundaries."""

        def to_symbol(text: str) -> int | None:
            return ids.get(text, self._size + ord(text) if len(text) == 1 else None)

        merges = {
            left << 32 | right: index
            for text, index in ids.items()
            for split in range(1, len(text))
            if (left := to_symbol(text[:split])) is not None
            and (right := to_symbol(text[split:])) is not None
        }
        merged_ids = np.array(list(merges.values()), np.int64)
        self._pairs = pd.Index(list(merges), np.int64)
        # Looking up an unknown pair returns index -1, which selects the sentinels appended here.
        self._ranks = np.append(
            np.unique(-scores, return_inverse=True)[1][merged_ids], _NO_RANK
        )
        self._results = np.append(merged_ids, _MERGED_SENTINEL)

        is_boundary = np.ones((256, 256), bool)
        is_boundary[:, 0x80:0xC0] = False
        for piece_bytes in map(str.encode, ids):
            for pair in zip(piece_bytes, piece_bytes[1:]):
                is_boundary[pair] = False
        self._parts_words = is_boundary.ravel()

    def _index_spellings(
        self, ids: dict[str, int], is_unknown: np.ndarray, unk_surface: str
    ) -> None:
        """Build the id-to-bytes decoding table, followed by the variants used at the start of a text."""
        surfaces = [unk_surface.encode() if flag else b"" for flag in is_unknown]
        for byte, index in self._byte_ids.items():
            surfaces[index] = bytes([byte])
        initial_surfaces = surfaces.copy()
        for text, index in ids.items():
            surfaces[index] = text.encode()
            initial_surfaces[index] = surfaces[index].removeprefix(
                b" " if self._adds_space else b""
            )
        self._spellings = pa.array(surfaces + initial_surfaces, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(words.cast(pa.string())).to_numpy()
        utf32_bytes = flatten_strings(words)[0].tobytes().decode().encode("utf-32-le")
        inverse, code_points = pd.factorize(np.frombuffer(utf32_bytes, "<u4"))
        symbols = np.array(
            [
                self._character_ids.get(cp, self._size + cp)
                for cp in code_points.tolist()
            ]
        )[inverse]

        offsets = lengths_to_offsets(lengths)
        is_short = lengths <= LONGEST_ROUND_WORD
        in_short_word = np.repeat(is_short, lengths)
        symbols[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], lengths[is_short]
        )
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            symbols[start:end] = self._merge_from_heap(symbols[start:end].tolist())

        keep_mask = symbols != _MERGED_SENTINEL
        inverse, unique_symbols = pd.factorize(symbols[keep_mask])
        symbol_ids = pa.array(
            [self._ids_of(symbol) for symbol in unique_symbols.tolist()],
            pa.list_(pa.int32()),
        )
        ids, symbol_offsets = flatten_lists(symbol_ids.take(inverse))
        return to_list_array(
            ids, symbol_offsets[lengths_to_offsets(keep_mask)[offsets]]
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges until none remain. Each final symbol is returned at the position of its first character."""
        result = np.full(len(symbols), _MERGED_SENTINEL)
        positions = np.arange(len(symbols))
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            pair_indices = self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
            pair_indices[offsets[1:] - 1] = -1
            # Pack the position into the low 32 bits so that the minimum breaks rank ties by the leftmost pair.
            best = np.minimum.reduceat(
                self._ranks[pair_indices] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            left = best[has_merge] & _LOW_32_MASK
            symbols[left] = self._results[pair_indices[left]]

            is_active = np.repeat(has_merge, lengths)
            result[positions[~is_active]] = symbols[~is_active]
            is_active[left + 1] = False
            symbols = symbols[is_active]
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1
        return result

    def _merge_from_heap(self, symbols: list[int]) -> list[int]:
        """Merge one very long word in O(n log n), with the same result as :meth:`_merge_in_rounds`."""
        end = len(symbols)
        prev_pos = array("q", range(-1, end))
        next_pos = array("q", range(1, end + 1))
        heap = []

        @cache
        def lookup_merge(key: int) -> tuple[int, int]:
            pair_index = self._pairs.get_loc(key) if key in self._pairs else -1
            return int(self._ranks[pair_index]), int(self._results[pair_index])

        def get_merge_at(left: int) -> tuple[int, int]:
            has_pair = left >= 0 and next_pos[left] < end
            return lookup_merge(
                symbols[left] << 32 | symbols[next_pos[left]] if has_pair else -1
            )

        def push_candidate(left: int) -> None:
            if (rank := get_merge_at(left)[0]) != _NO_RANK:
                heapq.heappush(heap, rank << 32 | left)

        for position in range(end):
            push_candidate(position)
        while heap:
            queued_rank, left = divmod(heapq.heappop(heap), 1 << 32)
            (rank, merged_id), right = get_merge_at(left), next_pos[left]
            if rank == queued_rank:
                symbols[left], symbols[right] = merged_id, _MERGED_SENTINEL
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols

    def _ids_of(self, symbol: int) -> list[int]:
        if symbol < self._size:
            return [symbol]
        return [self._byte_ids[byte] for byte in chr(symbol - self._size).encode()]


def _decode_byte_fallback(surfaces: list[bytes], is_byte: np.ndarray) -> str:
    """Decode each run of byte pieces separately, emitting one replacement character per invalid byte."""
    runs = groupby(zip(surfaces, is_byte.tolist()), key=lambda piece: piece[1])
    text = "".join(
        b"".join(surface for surface, _ in run).decode(errors="surrogateescape")
        for _, run in runs
    )
    return re.sub(r"[\udc80-\udcff]", "�", text)


def _validate_model(model: ModelProto) -> None:
    trainer = model.trainer_spec
    normalizer = model.normalizer_spec
    unsupported = {
        "a model type other than BPE": trainer.model_type != TrainerSpec.BPE,
        "no byte fallback": not trainer.byte_fallback,
        "normalisation rules": normalizer.precompiled_charsmap
        or model.denormalizer_spec.precompiled_charsmap,
        "white space that is trimmed": normalizer.remove_extra_whitespaces,
        "white space that is not a prefix": trainer.treat_whitespace_as_suffix
        or not normalizer.escape_whitespaces,
        "user-defined or unused pieces": {piece.type for piece in model.pieces}
        & {_Piece.USER_DEFINED, _Piece.UNUSED},
    }
    if found := [feature for feature, present in unsupported.items() if present]:
        raise ValueError(f"cannot encode with this model, which has {', '.join(found)}")

"""Static rANS (range asymmetric numeral system) codec (Duda, 2013) with interleaved coders (Giesen, 2014).

Ids are split into equal-length blocks that share a frequency table. Within a block, ``LANES`` interleaved coders share
one stream of 32-bit words. Each block stores a checkpoint (its coder states and the offset of its first word), so it
can be decoded independently. Coding is vectorized with numpy across all lanes of all blocks.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from siltline.llm.batches import lengths_to_offsets

LANES = 32
BLOCK_IDS = 32_768
ID_BITS = 20

# States stay in [2^20, 2^52), where double-precision division is exact and much faster than integer division.
_MIN_STATE = 1 << ID_BITS
_WORD_BITS = 32
# Allocate about 2^5 table slots per distinct id, so the one-slot minimum for rare ids adds little overhead.
_SPARE_BITS = 5

# Storage dtype of each frame array. All are little-endian unsigned integers.
STORED_TYPES = {
    "symbols": "<u4",
    "frequencies": "<u4",
    "states": "<u8",
    "first_words": "<u4",
    "checksums": "<u4",
    "words": "<u4",
}


class CorruptBlockError(ValueError):
    """Raised when a block cannot be decoded to its original ids."""


@dataclass(frozen=True)
class Frame:
    """A frequency table plus the checkpoints, checksums and encoded words of the blocks that share it."""

    n_ids: int
    symbols: np.ndarray
    frequencies: np.ndarray
    states: np.ndarray
    first_words: np.ndarray
    checksums: np.ndarray
    words: np.ndarray


def encode(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> Frame:
    """Encode a non-empty array of ids in [0, 2^20), using a frequency table built from their counts."""
    if ids.min() < 0 or ids.max() >> ID_BITS:
        raise ValueError(f"ids must be from 0 to {(1 << ID_BITS) - 1}")
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    scale_bits = min(ID_BITS, len(symbols).bit_length() + _SPARE_BITS)
    freqs = counts * ((1 << scale_bits) - len(symbols)) // len(ids) + (counts > 0)
    freqs[counts.argmax()] += (1 << scale_bits) - freqs.sum()
    cum_freqs = lengths_to_offsets(freqs)

    n_blocks = -(-len(ids) // block_ids)
    n_steps = _count_steps(len(ids), n_blocks)
    padded_ids = np.full((n_blocks, n_steps, LANES), counts.argmax(), "<u4")
    padded_ids.reshape(-1)[: len(ids)] = ids

    states = np.full((n_blocks, LANES), _MIN_STATE)
    words = np.empty(padded_ids.shape, np.uint32)
    emitted = np.empty(padded_ids.shape, bool)
    for step in reversed(range(n_steps)):
        symbol = padded_ids[:, step].astype(np.intp)
        freq = freqs[symbol]
        needs_renorm = states >= freq << (ID_BITS + _WORD_BITS - scale_bits)
        words[:, step], emitted[:, step] = states, needs_renorm
        states >>= needs_renorm * _WORD_BITS
        states += (states / freq).astype(np.int64) * (
            (1 << scale_bits) - freq
        ) + cum_freqs[symbol]

    word_offsets = lengths_to_offsets(np.count_nonzero(emitted, axis=(1, 2)))[:-1]
    checksums = np.array([zlib.crc32(block) for block in padded_ids])
    return Frame(
        len(ids),
        symbols,
        freqs[symbols],
        states.ravel(),
        word_offsets,
        checksums,
        words[emitted],
    )


def decode(frame: Frame) -> np.ndarray:
    """Decode all ids in a frame."""
    return decode_blocks(frame, range(len(frame.checksums))).ravel()[: frame.n_ids]


def decode_blocks(frame: Frame, block_indices: Sequence[int]) -> np.ndarray:
    """Decode and verify the given blocks, returning one row of ids each. Padding at the end of the frame is kept."""
    block_indices = np.asarray(block_indices)
    freqs = frame.frequencies.astype(np.int64)
    cum_freqs = lengths_to_offsets(freqs)
    n_slots = int(cum_freqs[-1])
    if n_slots.bit_count() != 1 or n_slots > _MIN_STATE:
        raise CorruptBlockError("the frequency table is damaged")
    slot_to_entry = np.repeat(
        np.arange(len(freqs), dtype=np.min_scalar_type(len(freqs))), freqs
    )

    states = frame.states.reshape(-1, LANES)[block_indices].astype(np.int64).ravel()
    read_offsets = frame.first_words[block_indices].astype(np.int64)
    words = np.append(frame.words, np.uint32(0))
    decoded = np.empty(
        (len(block_indices), _count_steps(frame.n_ids, len(frame.checksums)), LANES),
        "<u4",
    )
    for step in range(decoded.shape[1]):
        slot = states & (n_slots - 1)
        entry = slot_to_entry[slot].astype(np.intp)
        decoded[:, step] = frame.symbols[entry].reshape(-1, LANES)
        states = (
            freqs[entry] * (states >> (n_slots.bit_length() - 1))
            + slot
            - cum_freqs[entry]
        )

        renorm_lanes = np.flatnonzero(states < _MIN_STATE)
        read_counts = np.bincount(renorm_lanes // LANES, minlength=len(block_indices))
        read_offsets += read_counts
        word_indices = np.repeat(
            read_offsets - read_counts.cumsum(), read_counts
        ) + np.arange(len(renorm_lanes))
        states[renorm_lanes] = states[renorm_lanes] << _WORD_BITS | words.take(
            word_indices, mode="clip"
        )

    for block, ids, final_states in zip(
        block_indices, decoded, states.reshape(-1, LANES)
    ):
        if (
            zlib.crc32(ids) != frame.checksums[block]
            or (final_states != _MIN_STATE).any()
        ):
            raise CorruptBlockError(f"block {block} fails its checksum")
    return decoded.reshape(len(block_indices), -1)


def _count_steps(n_ids: int, n_blocks: int) -> int:
    return -(-n_ids // (n_blocks * LANES))

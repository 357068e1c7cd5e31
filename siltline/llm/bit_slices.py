"""Bit-sliced Hamming distance search that compares one fingerprint against a block of 64 per machine word.

Fingerprints are transposed into bit planes: plane p holds bit p of every fingerprint, packed 64 per word. A block's
64 distances are accumulated in bit-sliced counters, which a carry-save adder updates two planes at a time. Counters
are initialized to overflow exactly when a distance exceeds the radius, and a block is pruned once all 64 overflow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from siltline.llm.batches import (
    lengths_to_offsets,
    offsets_to_run_ids,
    run_starts,
    slice_by_size,
)

_LANES = 64
_ALL_LANES = np.uint64((1 << _LANES) - 1)
_BLOCKS_PER_BATCH = 1 << 15


def close_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs i < j of unsigned fingerprints within ``radius`` in the same run of ``buckets``."""
    bucket_offsets = np.append(run_starts(buckets), len(fingerprints))
    starts = np.arange(1, len(fingerprints) + 1)
    ends = bucket_offsets[1:][offsets_to_run_ids(bucket_offsets)]
    block_counts = np.where(
        starts < ends, (ends - 1) // _LANES - starts // _LANES + 1, 0
    )

    diff_mask = int(
        np.bitwise_or.reduce(
            (fingerprints[1:] ^ fingerprints[:-1])[buckets[1:] == buckets[:-1]]
        )
    )
    bits = sorted(range(64), key=lambda bit: not diff_mask >> bit & 1)[
        : diff_mask.bit_count() + diff_mask.bit_count() % 2
    ]
    padded = np.pad(fingerprints, (0, -len(fingerprints) % _LANES))
    planes = {
        bit: np.packbits(padded >> bit & 1 == 1, bitorder="little").view("<u8")
        for bit in bits
    }

    for row_slice in slice_by_size(block_counts, _BLOCKS_PER_BATCH):
        offsets = lengths_to_offsets(block_counts[row_slice])
        run_ids = offsets_to_run_ids(offsets)
        probes = row_slice.start + run_ids
        blocks = starts[probes] // _LANES + np.arange(len(run_ids)) - offsets[run_ids]
        skip_low = np.maximum(starts[probes] - blocks * _LANES, 0).astype(np.uint64)
        skip_high = np.maximum((blocks + 1) * _LANES - ends[probes], 0).astype(
            np.uint64
        )
        yield _compare_blocks(
            fingerprints,
            planes,
            probes,
            blocks,
            _ALL_LANES << skip_low & _ALL_LANES >> skip_high,
            radius,
        )


def _compare_blocks(
    fingerprints: np.ndarray,
    planes: dict[int, np.ndarray],
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with the block lanes set in ``lane_masks`` and return the index pairs within ``radius``."""
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counters = np.outer(
        [_ALL_LANES * (bias >> bit & 1) for bit in range(counter_width)],
        np.ones_like(lane_masks),
    )
    bits = list(planes)
    for bit_pair in zip(bits[::2], bits[1::2]):
        probe_fingerprints = fingerprints[probes]
        diff_a, diff_b = (
            planes[bit][blocks] ^ (probe_fingerprints >> bit & 1) * _ALL_LANES
            for bit in bit_pair
        )
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | partial_sum & counters[0]
        counters[0] ^= partial_sum
        for counter_plane in counters[1:]:
            counter_plane[:], carry = counter_plane ^ carry, counter_plane & carry
        lane_masks &= ~carry
        if not lane_masks.all():
            active = np.flatnonzero(lane_masks)
            probes, blocks, lane_masks, counters = (
                probes[active],
                blocks[active],
                lane_masks[active],
                counters[:, active],
            )
    matches, lanes = np.divmod(
        np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
        _LANES,
    )
    return probes[matches], blocks[matches] * _LANES + lanes

"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from operator import mul

import numpy as np
import xxhash

from tests.llm.corpus import tokenize_lowercase


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = tokenize_lowercase(text)
    num_shingles = max(len(words) - shingle_size + 1, 1) if words else 0
    shingles = (
        " ".join(words[start : start + shingle_size]).encode()
        for start in range(num_shingles)
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > num_shingles
    )


def find_connected_components(
    hashes: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its component, linking hashes within the given Hamming distance."""
    components = {}
    for root in sorted(hashes):
        frontier = [root]
        while frontier:
            if (node := frontier.pop()) not in components:
                components[node] = root
                frontier += [
                    other
                    for other in hashes
                    if (hashes[node] ^ hashes[other]).bit_count() <= max_distance
                ]
    return components


def top_k(queries: Iterable[tuple], candidates: Sequence[tuple], k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


class ContextTree:
    """Context-tree weighting (CTW), computed node by node from its recursive definition."""

    def __init__(self, texts: Iterable[str | None], depth: int):
        self._depth = depth
        self._counts = defaultdict(Counter)
        self._children = defaultdict(set)
        for text in texts:
            for prefix, context, bit in self._decisions(text):
                for length in range(depth + 1):
                    self._counts[prefix, context[:length]][bit] += 1
                    self._children[prefix, context[:length]].add(context[: length + 1])
        self._log_weighted = cache(self._log_weighted)

    def log10_probability(self, text: str | None) -> float:
        """Return the log10 probability of a text.

        Each bit's probability is the ratio of the training data's weighted probability with and without that bit.
        """
        bit_log_probs = (
            self._log_weighted(prefix, b"", context, bit)
            - self._log_weighted(prefix, b"")
            for prefix, context, bit in self._decisions(text)
        )
        return math.fsum(bit_log_probs) / math.log(10)

    def _log_weighted(
        self,
        prefix: str,
        node: bytes,
        context: bytes | None = None,
        bit: str | None = None,
    ) -> float:
        zeros, ones = (
            self._counts[prefix, node][value] + (value == bit) for value in "01"
        )
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == self._depth:
            return log_kt
        on_path = {context[: len(node) + 1]} if context else set()
        log_children = sum(
            self._log_weighted(prefix, child)
            for child in self._children[prefix, node] - on_path
        )
        log_children += sum(
            self._log_weighted(prefix, child, context, bit) for child in on_path
        )
        return float(np.logaddexp(log_kt, log_children)) - math.log(2)

    def _decisions(self, text: str | None) -> Iterable[tuple[str, bytes, str]]:
        data = (
            b"\xff" * self._depth
            + " ".join(tokenize_lowercase(text)).encode()
            + b"\xff"
        )
        for offset in range(self._depth, len(data)):
            bits, context = (
                f"{data[offset]:08b}",
                data[offset - self._depth : offset][::-1],
            )
            yield from (
                (bits[:bit_index], context, bits[bit_index]) for bit_index in range(8)
            )

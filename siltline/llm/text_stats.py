"""Word, line and repetition statistics over each full text, used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from siltline.llm.batches import (
    map_texts,
    lengths_to_offsets,
    offsets_to_run_ids,
    run_starts,
    run_sums,
    split_words,
)

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that for it with as was on be by at this from are "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch "
    "de la le et les un une du en que dans pour pas sur est qui par au ce il "
    "el y los las del se por con no una su para es al lo como"
).split()

STAT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_letters",
    "n_capitals",
    "n_plain_words",
    "n_stop_words",
    "top_word_count",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    "n_sentence_lines",
)

_SYMBOL = r"[#*$%&|<>]"
_CLOSER = r"[)\"'”’»]"
_PLAIN_WORD = rf"^[(\"'“‘„«¿¡]?[\pL\pM]+(['’-][\pL\pM]+)*{_CLOSER}?[.,;:!?]?{_CLOSER}?$"
_SENTENCE_ENDS = list('.!?…"”»。！？')
# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_stats(text_col: Column | str) -> Column:
    """Return a struct of the counts in ``STAT_NAMES``. All counts are 0 for null or blank text.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. A plain word consists of
    letters with optional ordinary punctuation. ``n_repeat_words`` counts the words covered by any 5-gram that occurs
    more than once in the text, including its first occurrence. Lines are split on line feeds, and blank lines are
    ignored. ``n_dup_lines`` counts the lines that duplicate an earlier one.
    """
    fields_ddl = ", ".join(f"{name}: bigint" for name in STAT_NAMES)
    return map_texts(text_col, measure, f"struct<{fields_ddl}>")


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute :func:`text_stats` for an Arrow array of non-null texts."""
    stats = _word_stats(texts) | _line_stats(texts)
    return pa.StructArray.from_arrays([stats[name] for name in STAT_NAMES], STAT_NAMES)


def _word_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    vocab = encoded.dictionary
    codes = encoded.indices.to_numpy().astype(np.int64)
    text_ids = offsets_to_run_ids(offsets)
    vocab_stats = {
        "word_chars": pc.utf8_length(vocab),
        "n_plain_words": pc.match_substring_regex(vocab, _PLAIN_WORD),
        "n_stop_words": pc.is_in(
            pc.ascii_lower(pc.ascii_rtrim(vocab, ".,;:")), pa.array(STOP_WORDS)
        ),
        **_character_counts(
            vocab, n_symbols=_SYMBOL, n_letters=r"[\pL\pM]", n_capitals=r"\p{Lu}"
        ),
    }
    stats = {
        name: run_sums(np.asarray(values)[codes], offsets)
        for name, values in vocab_stats.items()
    }

    text_word_keys = np.sort(text_ids << 32 | codes)
    starts = run_starts(text_word_keys)
    top_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_counts, text_ids[starts], np.diff(starts, append=len(codes)))
    repeat_counts = run_sums(_in_repeated_window(codes, text_ids), offsets)
    return stats | {
        "n_words": np.diff(offsets),
        "top_word_count": top_counts,
        "n_repeat_words": repeat_counts,
    }


def _character_counts(words: pa.Array, **patterns: str) -> dict[str, np.ndarray]:
    """Count the characters in each word that match each pattern. Each distinct character is classified only once."""
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words)], words.cast(pa.string())), ""
    )[0].as_py()
    encoded = pa.array(
        np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ).dictionary_encode()
    characters = pa.array(map(chr, encoded.dictionary.to_pylist()), pa.string())
    codes = encoded.indices.to_numpy()
    matches = {
        name: np.asarray(pc.match_substring_regex(characters, pattern))
        for name, pattern in patterns.items()
    }
    return {
        name: run_sums(is_match[codes], offsets) for name, is_match in matches.items()
    }


def _in_repeated_window(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Flag words in an n-gram that repeats within its text. Candidates are found by hash, then compared exactly."""
    is_covered = np.zeros(len(codes), bool)
    starts = np.flatnonzero(
        text_ids[REPEAT_WINDOW - 1 :]
        == text_ids[: max(0, len(codes) - REPEAT_WINDOW + 1)]
    )

    def get_ngram_keys(ngram_starts: np.ndarray) -> list[np.ndarray]:
        return [
            text_ids[ngram_starts],
            *(codes[offset:][ngram_starts] for offset in range(REPEAT_WINDOW)),
        ]

    hashes = np.zeros(len(starts), np.uint64)
    for key in get_ngram_keys(starts):
        hashes = (hashes ^ hashes >> 32 ^ key.view(np.uint64)) * _HASH_MULTIPLIER
    ordered = np.sort(hashes)
    candidates = starts[
        np.asarray(pc.is_in(hashes, pa.array(ordered[1:][ordered[1:] == ordered[:-1]])))
    ]

    candidates = candidates[np.lexsort(get_ngram_keys(candidates))]
    equals_next = np.logical_and.reduce(
        [key[1:] == key[:-1] for key in get_ngram_keys(candidates)]
    )
    for repeat_starts in (candidates[:-1][equals_next], candidates[1:][equals_next]):
        is_covered[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered


def _line_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(lines.values)
    has_word = pc.binary_length(trimmed).to_numpy() > 0
    offsets = lengths_to_offsets(has_word)[lines.offsets.to_numpy()]
    codes = lines.values.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_counts = np.bincount(
        np.unique(offsets_to_run_ids(offsets) << 32 | codes) >> 32, minlength=len(texts)
    )
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(trimmed.filter(has_word), -1), pa.array(_SENTENCE_ENDS)
    )
    return {
        "n_lines": np.diff(offsets),
        "n_dup_lines": np.diff(offsets) - distinct_counts,
        "n_sentence_lines": run_sums(np.asarray(ends_sentence), offsets),
    }

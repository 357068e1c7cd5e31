"""Score texts with two language models trained on the corpus itself: a context tree and a unigram baseline."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.llm.batches import to_list_array, split_words
from siltline.llm.context_tree import DEPTH, DEPTHS, extract_byte_ngrams, score_ngrams
from siltline.llm.term_tables import (
    MAX_BROADCAST_TERMS,
    TermTable,
    count_terms,
    sum_over_terms,
)
from siltline.sources.workspace import materialize


def score_texts(
    docs: DataFrame,
    train_filter: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    depth: int = DEPTH,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Score each full text with two models trained on the rows where ``train_filter`` is true.

    A text is tokenized into ASCII-lowercased words plus an end token. Each row has ``doc_id``, ``held_out``, and:

    - ``n_tokens``, of which ``n_known`` occur among the ``train_tokens``, and ``base_score``: their unigram log10
      probability with add-one smoothing, where all out-of-vocabulary words share a single count;
    - ``score``: the log10 probability of the space-joined words and end token under a context tree of ``depth``
      bytes; ``n_bytes``, which includes the end token; and the code length ``bits_per_byte``.

    Null and empty texts contain only the end token. Rows where ``train_filter`` is null are held out. Duplicate rows
    are each counted and returned. With no training data, every byte costs eight bits. ``broadcast_terms`` does not
    affect the scores.
    """
    if depth not in DEPTHS:
        raise ValueError(f"the depth must be from {DEPTHS[0]} to {DEPTHS[-1]}")
    held_out = ~F.coalesce(train_filter, F.lit(False))
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        held_out.alias("held_out"),
        F.col(text_col).alias("text"),
    )
    ngram_splitter = partial(_extract_ngrams, depth=depth)
    is_train = ~F.col("held_out")
    ngram_counts = materialize(
        count_terms(texts, "text", is_train, ngram_splitter, "bigint")
    )
    ngram_scores = materialize(score_ngrams(ngram_counts, depth))

    token_counts = materialize(
        count_terms(texts, "text", is_train, _extract_tokens, "string")
    )
    total, vocab_size = token_counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    unigram_scores = token_counts.selectExpr(
        "term",
        "uses",
        "double(count > 0) AS n_known",
        f"log10((count + 1) / {total + vocab_size + 1}) AS base_score",
    )
    tables = [
        TermTable(
            _extract_tokens, unigram_scores, "n_tokens", ("n_known", "base_score")
        ),
        TermTable(ngram_splitter, ngram_scores, "n_bytes", ("score",)),
    ]
    return sum_over_terms(texts, "text", tables, broadcast_terms).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "bigint(n_known) AS n_known",
        f"{total}L AS train_tokens",
        "base_score",
        "score",
        "n_bytes",
        "-score * log2(10) / n_bytes AS bits_per_byte",
    )


def _extract_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize each text into words followed by an end token, represented as an empty string."""
    words, offsets = split_words(pc.ascii_lower(texts))
    tokens = pa.concat_arrays([words.cast(pa.string()), pa.array([""])])
    return tokens.take(
        np.insert(np.arange(len(words)), offsets[1:], len(words))
    ), offsets + np.arange(len(offsets))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    words, offsets = split_words(pc.ascii_lower(texts))
    return extract_byte_ngrams(
        pc.binary_join(to_list_array(words.cast(pa.string()), offsets), " "), depth
    )

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siltline.llm.scoring import score_texts
from tests.llm.brute_force import ContextTree
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    tokenize_lowercase,
    prose,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows


@pytest.mark.parametrize(("depth", "broadcast_terms"), [(2, 0), (4, 40)])
def test_scores_match_recursive_reference_regardless_of_broadcast_size(
    make, depth, broadcast_terms
):
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, *(prose(seed, 60) for seed in range(6))]),
    ]
    rows.append(rows[-1])
    training_texts = [
        text for doc_id, text in rows if doc_id is not None and doc_id % 3
    ]
    tree = ContextTree(training_texts, depth)
    vocabulary = {word for text in training_texts for word in tokenize_lowercase(text)}
    docs_df = with_conflicting_columns(make(DOCUMENT_SCHEMA, *rows))
    scored_df = score_texts(
        docs_df, F.col("doc_id") % 3 != 0, depth=depth, broadcast_terms=broadcast_terms
    )
    assert to_sorted_rows(scored_df.select("doc_id", "n_known", "score")) == [
        (
            doc_id,
            1 + sum(word in vocabulary for word in tokenize_lowercase(text)),
            pytest.approx(tree.log10_probability(text)),
        )
        for doc_id, text in rows
    ]


def test_untrained_model_scores_eight_bits_per_byte(make):
    scored_df = score_texts(
        make(DOCUMENT_SCHEMA, (1, " Ab  é "), (2, None)), F.lit(False)
    )
    assert to_sorted_rows(scored_df.drop("score")) == [
        (1, True, 3, 0, 0, 0.0, 6, pytest.approx(8)),
        (2, True, 1, 0, 0, 0.0, 1, pytest.approx(8)),
    ]


def test_rejects_unsupported_depth(make):
    with pytest.raises(ValueError, match="depth"):
        score_texts(make(DOCUMENT_SCHEMA), F.lit(True), depth=7)

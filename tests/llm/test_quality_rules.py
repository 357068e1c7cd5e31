"""The junk texts here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from siltline.llm.label_model import LabelModel
from siltline.llm.quality import assess_quality, filter_by_quality
from siltline.llm.text_stats import STAT_NAMES, measure
from tests.llm.corpus import DOCUMENT_SCHEMA, prose, read_rows, with_conflicting_columns
from tests.support import assert_same_rows, require_data_folder, records


def test_computes_stats_for_short_text():
    text = "The é #1!\n\nThe é #1!\n \na b c d e x a b c d e"
    assert measure(pa.array(["", text, "a b c d e"])).to_pylist()[:2] == [
        dict.fromkeys(STAT_NAMES, 0),
        {
            **{
                "n_words": 17,
                "word_chars": 25,
                "n_symbols": 2,
                "n_letters": 19,
                "n_capitals": 2,
            },
            **{
                "n_plain_words": 15,
                "n_stop_words": 4,
                "top_word_count": 2,
                "n_repeat_words": 10,
            },
            **{"n_lines": 3, "n_dup_lines": 1, "n_sentence_lines": 2},
        },
    ]


def test_label_model_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = np.where(rng.random((100_000, 1)) < 0.8, 1, -1)
    votes = np.where(rng.random((100_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.from_counts(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(
        accuracies, abs=0.01
    ) and model.good_share == pytest.approx(0.8, abs=0.01)


def test_keeps_all_documents_in_clean_corpus(make):
    docs_df = make(
        DOCUMENT_SCHEMA,
        *((doc_id, prose(doc_id, 10 + 10 * doc_id)) for doc_id in range(30)),
    )
    assert all(row["kept"] for row in records(assess_quality(docs_df)))


def test_filter_drops_low_quality_text_but_tolerates_one_failed_rule(make):
    good_texts = [
        *map(prose, range(40)),
        prose(0),
        prose(50).upper(),
        prose(51).replace(".", ""),
    ]
    bad_texts = [
        None,
        "",
        "Too short.",
        "spam " * 200,
        prose(60, 30) * 5,
        " ".join(map(str, range(300))),
    ]
    bad_texts += [
        prose(seed).replace(" ", noise)
        for seed in range(3)
        for noise in ("### ", "$$$ ")
    ]
    rows = [
        (doc_id or None, text) for doc_id, text in enumerate([*good_texts, *bad_texts])
    ]
    filtered_df = filter_by_quality(
        with_conflicting_columns(make(DOCUMENT_SCHEMA, rows[1], *rows))
    )
    assert_same_rows(
        filtered_df,
        with_conflicting_columns(
            make(DOCUMENT_SCHEMA, rows[1], *rows[: len(good_texts)])
        ),
    )


def test_predictions_agree_with_held_out_labels(spark):
    data_dir = require_data_folder("sf0.1")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")}
    assessed_rows = records(
        assess_quality(spark.read.parquet(f"{data_dir}/documents.parquet")).filter(
            "NOT base_failed"
        )
    )
    good_doc_predictions, bad_doc_predictions = (
        [row["kept"] for row in assessed_rows if labels.get(row["doc_id"]) == label]
        for label in (1, 0)
    )
    assert np.mean(good_doc_predictions) > 0.99 and np.mean(bad_doc_predictions) < 0.1

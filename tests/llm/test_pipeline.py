"""The corpus pipeline, stage by stage. The junk and the personal data are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from siltline.llm.queries import PIECE_MODEL
from siltline.llm.word_cache import read_vocabulary
from siltline.sources.records import from_records
from siltline.sources.workspace import materialize
from tests.llm.corpus import prose, with_conflicting_columns, words, write_corpus
from tests.support import records

EMAIL_ADDRESS = "ana.b@mail.example.com"
CLEAN_DOCS = {doc_id: prose(doc_id) for doc_id in range(40)} | {
    40: prose(40, 30_000),
    None: prose(41),
}
PII_DOCS = {
    50: f"{prose(50)} Write to {EMAIL_ADDRESS} today.",
    51: f"{EMAIL_ADDRESS} wrote this. {prose(51)}",
}
DUPLICATE_DOCS = {
    60: CLEAN_DOCS[1],
    61: CLEAN_DOCS[1].replace("\n", "  "),
    62: f"{CLEAN_DOCS[40]} Amen.",
}
LOW_QUALITY_DOCS = {
    70: None,
    71: "",
    72: "buy now " * 80,
    73: prose(73).replace(" ", "$$$ "),
}


@pytest.fixture(scope="module")
def outputs(spark):
    texts = [
        *CLEAN_DOCS.items(),
        *PII_DOCS.items(),
        *DUPLICATE_DOCS.items(),
        *LOW_QUALITY_DOCS.items(),
        (2, CLEAN_DOCS[2]),
    ]
    rows = (
        (
            doc_id,
            text,
            "long" if doc_id in (40, 62) else "web" if (doc_id or 0) % 2 else None,
        )
        for doc_id, text in texts
    )
    docs_df = input_df = with_conflicting_columns(
        from_records(spark, rows, "doc_id bigint, text string, source string")
    )
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, "unused"))
        stage_outputs[name] = records(docs_df)
    return stage_outputs


def ids(rows):
    return Counter(row["doc_id"] for row in rows)


def test_quality_stage_drops_only_low_quality_documents(outputs):
    assert ids(outputs["quality_rules"]) == Counter(
        [*CLEAN_DOCS, *PII_DOCS, *DUPLICATE_DOCS, 2]
    )


def test_dedup_stage_keeps_one_row_per_group(outputs):
    assert ids(outputs["simhash_near_dedup"]) == Counter([*CLEAN_DOCS, *PII_DOCS])


def test_pii_stage_pseudonymizes_email_consistently_and_preserves_other_text(outputs):
    texts = {row["doc_id"]: row["text"] for row in outputs["pii"]}
    pseudonym = words(texts[51])[0]
    assert pseudonym != EMAIL_ADDRESS
    assert texts == CLEAN_DOCS | {
        doc_id: text.replace(EMAIL_ADDRESS, pseudonym)
        for doc_id, text in PII_DOCS.items()
    }


def test_mix_stage_upsamples_small_sources_to_two_epochs(outputs):
    assert ids(outputs["mix_sources"]) == {
        doc_id: 1 if doc_id == 40 else 2 for doc_id in [*CLEAN_DOCS, *PII_DOCS]
    }
    assert all(row in outputs["pii"] for row in outputs["mix_sources"])


def test_sentencepiece_stage_tokenizes_every_mixed_row(outputs):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=read_vocabulary(PIECE_MODEL)
    )
    expected = Counter(
        (row["doc_id"], *reference_tokenizer.encode(row["text"]))
        for row in outputs["mix_sources"]
    )
    assert (
        Counter((row["doc_id"], *row["ids"]) for row in outputs["sentencepiece"])
        == expected
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, with_rows=False))
    assert result_df.isEmpty() and result_df.columns == [
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "ids",
    ]

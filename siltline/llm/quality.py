"""Quality filtering with weak supervision: rules vote or abstain, and a label model fitted on all votes weights them.

No voting rule rejects a document on its own. Text statistics are computed map-side, so the text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import evaluate_once
from siltline.llm.columns import pack_payload, release
from siltline.llm.label_model import LabelModel
from siltline.llm.text_stats import STAT_NAMES, text_stats
from siltline.sources.workspace import materialize


class QualityRule(NamedTuple):
    """A labelling function defined by SQL predicates over :func:`siltline.llm.text_stats.text_stats`.

    The rule abstains if neither ``bad`` nor ``good`` is true.
    """

    name: str
    bad: str
    good: str = "false"


RULES = (
    QualityRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "plain_words",
        "n_plain_words < 0.65 * n_words",
        "n_plain_words > 0.85 * n_words",
    ),
    QualityRule(
        "stop_words",
        "n_words >= 30 AND n_stop_words < 0.04 * n_words",
        "n_stop_words > 0.12 * n_words",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words"),
    QualityRule("capitals", "n_capitals > 0.5 * n_letters"),
    QualityRule(
        "one_word_dominates", "n_words >= 20 AND top_word_count > 0.3 * n_words"
    ),
    QualityRule("word_length", "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words"),
    QualityRule(
        "unfinished_lines", "n_lines >= 5 AND n_sentence_lines < 0.12 * n_lines"
    ),
    QualityRule("repeated_lines", "n_dup_lines > 0.3 * n_lines"),
)
# Texts that are too short or too repetitive are rejected regardless of the votes.
BASE_FAILURE = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


def assess_quality(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    rules: Sequence[QualityRule] = RULES,
    base_failure: str = BASE_FAILURE,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, text statistics, ``votes``, ``base_failed``, ``quality_probability`` and ``kept``.

    A document is kept if it passes the base check and its probability is at least ``threshold``. Null or empty text
    has no words and fails the base check. Duplicate rows each contribute votes and are all returned. The text is
    scanned once.
    """
    stats = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), F.inline(F.array(text_stats(text))))
    )
    return _with_quality_verdict(
        stats, LabelModel.fit(stats, _rule_votes(rules)), rules, base_failure, threshold
    )


def filter_by_quality(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = RULES,
    base_failure: str = BASE_FAILURE,
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`assess_quality` keeps, unchanged. The text is scanned twice to avoid a join on id."""
    stats = evaluate_once(
        pack_payload(docs, text=F.col(text)), "stats", text_stats("text")
    )
    stats = stats.withColumns({name: F.col("stats")[name] for name in STAT_NAMES})
    return release(
        _with_quality_verdict(
            stats,
            LabelModel.fit(stats, _rule_votes(rules)),
            rules,
            base_failure,
            threshold,
        ).filter("kept")
    )


def _rule_votes(rules: Sequence[QualityRule]) -> Column:
    return F.array(
        *(
            F.expr(f"CASE WHEN {rule.bad} THEN -1 WHEN {rule.good} THEN 1 ELSE 0 END")
            for rule in rules
        )
    )


def _with_quality_verdict(
    stats: DataFrame,
    model: LabelModel,
    rules: Sequence[QualityRule],
    base_failure: str,
    threshold: float,
) -> DataFrame:
    return (
        stats.withColumns(
            {"votes": _rule_votes(rules), "base_failed": F.expr(base_failure)}
        )
        .withColumn("quality_probability", model.good_probability("votes"))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_probability") >= threshold)
        )
    )

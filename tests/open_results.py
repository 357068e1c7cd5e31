"""Validators for queries with no exact SQL reference, using brute force, round trips and holdout accuracy.

Each validator is named after its query and takes the query result and the data directory.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from siltline.functions.times import epoch_millis
from siltline.plans.market import sql as market
from siltline.plans.news import sql as news
from siltline.plans.quakes import sql as quakes
from siltline.plans.ticks import sql as ticks
from siltline.plans.tracks import sql as tracks
from tests.support import assert_same_rows, at, records, run_sql


def _assert_deterministic_columns(result: pa.Table, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert_same_rows(result.select(expected.schema.names), expected)


def _validate_and_split_events(
    result: pa.Table, data_dir: str, label_col: str, actual_col: str, is_valid_label
) -> tuple[list, list]:
    """Validate the events, labels and train/test split of a model's result, and return its training and holdout rows."""
    valid_events = {
        event["event_id"]: event
        for event in records(run_sql(quakes.STAGED_EVENTS, data_dir))
        if None not in (event["event_time"], event["magnitude"], event["depth_km"])
        and 0 <= event["magnitude"] <= 10
        and 0 <= event["depth_km"] <= 1000
    }
    assert sorted(result["event_id"].to_pylist()) == sorted(valid_events)
    rows = [valid_events[row["event_id"]] | row for row in records(result)]
    for row in rows:
        assert row[actual_col] == (
            row[label_col]
            if row[label_col] is not None and is_valid_label(row[label_col])
            else None
        )
        assert row["is_training"] == (
            row[actual_col] is not None
            and row["event_time"] < epoch_millis(at("2026-03-01"))
        )
    holdout = [
        row for row in rows if not row["is_training"] and row[actual_col] is not None
    ]
    return [row for row in rows if row["is_training"]], holdout


def quotes_publish(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, ticks.PUBLISHED_QUOTE_VALUES, data_dir)
    for row in records(result.drop_columns("request_id")):
        assert json.loads(row.pop("message")) == row


def ticks_latency_quantiles(result: pa.Table, data_dir: str) -> None:
    delays_by_hour = {
        row["hour_start"]: row["delays"]
        for row in records(run_sql(ticks.SORTED_HOURLY_DELAYS, data_dir))
    }
    assert result.num_rows == len(delays_by_hour)
    for row in records(result):
        delays = delays_by_hour[row["hour_start"]]
        assert (row["tick_count"], row["max_delay_us"]) == (len(delays), delays[-1])
        for name, quantile in {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}.items():
            min_rank = bisect_left(delays, row[name]) + 1
            max_rank = bisect_right(delays, row[name])
            tolerance = 0.005 * len(delays) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def ticks_heavy_symbols(result: pa.Table, data_dir: str) -> None:
    counts = {
        row["symbol"]: row["messages"]
        for row in records(run_sql(ticks.MESSAGES_PER_SYMBOL, data_dir))
    }
    total = sum(counts.values())
    assert {symbol for symbol, count in counts.items() if count >= 0.01 * total} <= set(
        result["symbol"].to_pylist()
    )
    for row in records(result):
        assert row["total_messages"] == total and counts[row["symbol"]] >= 0.005 * total
        assert abs(row["approx_count"] - counts[row["symbol"]]) <= 0.0025 * total


def news_symbol_rank(result: pa.Table, data_dir: str) -> None:
    article_symbols = run_sql(market.SYMBOLS_PER_ARTICLE, data_dir)[
        "symbols"
    ].to_pylist()
    pair_counts = Counter(
        pair for symbols in article_symbols for pair in permutations(symbols, 2)
    )
    symbols = sorted({symbol for symbol, _ in pair_counts})
    ranked = result.sort_by("symbol")
    assert ranked["symbol"].to_pylist() == symbols
    if symbols:
        weights = np.array(
            [[pair_counts[src, dst] for dst in symbols] for src in symbols]
        )
        num_nodes = len(symbols)
        scores = np.linalg.solve(
            np.eye(num_nodes) - 0.85 * weights / weights.sum(axis=0),
            np.full(num_nodes, 0.15 / num_nodes),
        )
        assert (
            ranked["neighbour_count"].to_pylist() == (weights > 0).sum(axis=1).tolist()
        )
        assert ranked["score"].to_pylist() == pytest.approx(scores.tolist(), rel=1e-7)


def news_category_model(result: pa.Table, data_dir: str) -> None:
    articles = run_sql(news.LABELLED_ARTICLES, data_dir)
    assert_same_rows(
        result.drop_columns("predicted_category"), articles.drop_columns("text")
    )
    doc_counts = Counter()
    word_counts = defaultdict(Counter)
    for article in records(articles):
        if article["is_training"]:
            doc_counts[article["actual_category"]] += 1
            word_counts[article["actual_category"]].update(
                article["text"].lower().split()
            )
    vocabulary = set().union(*word_counts.values())

    def score_naive_bayes(category: str, text: str) -> float:
        counts = word_counts[category]
        smoothed_total = word_counts[category].total() + len(vocabulary)
        known_words = (word for word in text.lower().split() if word in vocabulary)
        return math.log(doc_counts[category]) + sum(
            math.log((counts[word] + 1) / smoothed_total) for word in known_words
        )

    predictions = {
        row["article_id"]: row["predicted_category"] for row in records(result)
    }
    for article in records(articles):
        best_score = max(
            score_naive_bayes(category, article["text"]) for category in doc_counts
        )
        assert score_naive_bayes(
            predictions[article["article_id"]], article["text"]
        ) == pytest.approx(best_score, rel=1e-9)


def tracks_sound_clusters(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, tracks.TRACK_AUDIO_FEATURES, data_dir)
    if result.num_rows:
        pdf = result.to_pandas()
        points = pdf.filter(like="_pct").to_numpy(float)
        assigned_centroids = pdf.filter(like="centre_").to_numpy()
        centroids = np.unique(assigned_centroids, axis=0)
        assert (
            set(pdf["cluster_no"]) <= set(range(6))
            and len(centroids) == pdf["cluster_no"].nunique()
        )
        distances = np.linalg.norm(points - assigned_centroids, axis=1)
        assert distances == pytest.approx(
            np.linalg.norm(points[:, None] - centroids, axis=2).min(axis=1)
        )
        assert all(
            np.linalg.norm(
                points[(assigned_centroids == centroid).all(axis=1)].mean(axis=0)
                - centroid
            )
            <= 1
            for centroid in centroids
        )
        assert (distances**2).sum() <= ((points - points.mean(axis=0)) ** 2).sum() / 2


def quakes_risk_score_model(result: pa.Table, data_dir: str) -> None:
    label_col = "aftershock_risk_score"
    training, holdout = _validate_and_split_events(
        result, data_dir, label_col, "actual_score", lambda score: 0 <= score <= 10
    )
    assert all(
        0 <= score <= 10 if training else score is None
        for score in result["predicted_score"].to_pylist()
    )
    if min(len(training), len(holdout)) >= 100:
        x_train, x_holdout = (
            [[1, row["magnitude"], row["depth_km"]] for row in rows]
            for rows in (training, holdout)
        )
        coefficients = np.linalg.lstsq(x_train, [row[label_col] for row in training])[0]
        y_holdout = np.array([row[label_col] for row in holdout])
        error = np.linalg.norm([row["predicted_score"] for row in holdout] - y_holdout)
        assert error <= 1.1 * np.linalg.norm(x_holdout @ coefficients - y_holdout)


def quakes_tsunami_classifier(result: pa.Table, data_dir: str) -> None:
    training, holdout = _validate_and_split_events(
        result, data_dir, "tsunami_flag", "actual_flag", lambda flag: flag in (0, 1)
    )
    assert all(
        0 <= prob <= 1 if training else prob is None
        for prob in result["probability"].to_pylist()
    )

    def compute_roc_auc(column: str) -> float:
        negatives, positives = (
            [row[column] for row in holdout if row["actual_flag"] == flag]
            for flag in (0, 1)
        )
        return (np.sign(np.subtract.outer(positives, negatives)).mean() + 1) / 2

    if all(
        sum(row["actual_flag"] == flag for row in rows) >= 20
        for rows in (training, holdout)
        for flag in (0, 1)
    ):
        assert compute_roc_auc("probability") >= compute_roc_auc("magnitude") - 0.05


def quakes_approx_distinct_events(result: pa.Table, data_dir: str) -> None:
    exact = run_sql(quakes.EXACT_DISTINCT_EVENTS, data_dir).sort_by("load_day")
    assert_same_rows(result.select([0, 1]), exact.select([0, 1]))
    for name in ("events", "events_to_date"):
        estimates = result.sort_by("load_day")[f"approx_{name}"].to_pylist()
        assert estimates == pytest.approx(exact[name].to_pylist(), rel=0.05, abs=2)


def quakes_audit_sample(result: pa.Table, data_dir: str) -> None:
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in records(run_sql("FROM quake_bronze", data_dir)):
        is_valid = (
            row["_rescued_data"] is None and row["unauthorized_sensor_data"] is None
        )
        stratum = row["_ingested_at"].date(), "valid" if is_valid else "violating"
        strata[stratum].add((row["arrival_id"], row["event_id"]))
    for row in records(result.sort_by("pick_no")):
        stratum = row["load_day"], row["stratum"]
        samples[stratum].append((row["arrival_id"], row["event_id"]))
        assert (row["pick_no"], row["stratum_rows"]) == (
            len(samples[stratum]),
            len(strata[stratum]),
        )
    for stratum, members in strata.items():
        assert (
            len(samples[stratum])
            == len(members.intersection(samples[stratum]))
            == min(10, len(members))
        )


def quakes_bulk_revision(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.REVISED_MEASUREMENTS, data_dir)
    scores = sorted(result["aftershock_risk_score"].to_pylist())
    for rank, score in enumerate(scores):
        assert 0 <= score <= 10 and score == round(score, 2)
        assert abs(score / 10 - rank / len(scores)) < 2 / math.sqrt(len(scores))


def quakes_compact_bronze(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.LOAD_CONTENTS, data_dir)
    for row in records(result):
        assert (
            row["files_before"] >= min(8, row["row_count"]) and row["files_after"] == 1
        )


def quakes_bronze_upkeep(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.INGESTED_BATCHES, data_dir)
    for run_no, row in enumerate(records(result.sort_by("batch_no"))):
        assert row["files_before"] >= (2 if run_no else 1) and row["files_after"] == 1


def quakes_workflow_retention(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.WORKFLOW_ROW_COUNTS, data_dir)
    for row in records(result):
        assert (
            (row["expired_files"] > 0)
            == (row["expired_bytes"] > 0)
            <= row["past_retention"]
        )


def quakes_expire_versions(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.VERSION_EXPIRY, data_dir)
    for row in records(result):
        assert (
            (row["expired_files"] > 0) == (row["expired_bytes"] > 0) == row["expired"]
        )


def quakes_table_optimize(result: pa.Table, data_dir: str) -> None:
    _assert_deterministic_columns(result, quakes.CURRENT_EVENTS, data_dir)
    assert set(result["file_no"].to_pylist()) <= {0}


def quakes_layout_report(result: pa.Table, data_dir: str) -> None:
    files = records(result)
    assert (
        sum(file["row_count"] for file in files)
        == run_sql(quakes.CURRENT_EVENTS, data_dir).num_rows
    )
    for name in ("event_id", "event_time"):
        min_col, max_col = f"min_{name}", f"max_{name}"
        files_with_stats = [file for file in files if file[min_col] is not None]
        for file in files:
            other_files = [
                other
                for other in files_with_stats
                if other is not file and file in files_with_stats
            ]
            assert file[f"overlaps_{name}"] == sum(
                other[min_col] <= file[max_col] and file[min_col] <= other[max_col]
                for other in other_files
            )
            assert (file["format"], file["clustering_columns"]) == (
                "parquet",
                "event_id,event_time",
            )

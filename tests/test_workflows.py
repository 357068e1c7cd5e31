"""End-to-end job tests on real landing folders. All test data, including the corrupt values, is synthetic."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from siltline.__main__ import main
from siltline.operators.history import history_table
from siltline.operators.models import LinearModel
from siltline.operators.naive_bayes import NaiveBayesTextModel
from siltline.plans.market.streams import run_bronze_workflow
from siltline.plans.news.medallion import NewsMedallion
from siltline.plans.quakes.checks import estimate_distinct_events, store_event_sketches
from siltline.plans.quakes.events import EVENT_FIELDS, RISK_SCORE
from siltline.plans.quakes.landing import flatten_features, land_snapshot
from siltline.plans.quakes.medallion import Medallion, RunReport
from siltline.plans.quakes.revision import revise_events
from siltline.plans.quakes.silver import create_silver_tables
from siltline.plans.ticks.bronze import TICKS_TABLE
from siltline.plans.tracks.tables import ingest_chart_files, upsert_tracks
from siltline.plans.universities.tables import summarize_by_size
from siltline.sources.batch_table import BatchTable
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import FILE_SCHEMA, load, load_stream
from siltline.sources.filesystem import SUCCESS_MARKER_CONF
from siltline.sources.landing import LandingFolder, overwrite_json_lines
from siltline.sources.snapshot_table import SnapshotTable
from tests.support import at, to_sorted_rows, records, make_input_df


@pytest.fixture
def hundred_quakes(spark):
    features = [
        {
            "id": f"ev{i:03d}",
            "properties": {
                "title": "quake",
                "mag": i / 20,
                "place": "Land",
                "time": i * 1000,
            },
            "geometry": {"coordinates": [i, 10.5, 3.0]},
        }
        for i in range(100)
    ]
    return make_input_df(
        spark,
        "quake_responses",
        {
            "request_id": 1,
            "http_status": 200,
            "body": json.dumps({"features": features}),
        },
    )


@pytest.mark.parametrize("success_markers", ["true", "false"])
def test_medallion_handles_baseline_drifted_and_corrupt_batches(
    spark, hundred_quakes, tmp_path, success_markers
):
    spark = spark.newSession()
    spark.conf.set(SUCCESS_MARKER_CONF, success_markers)
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    medallion = Medallion(spark, f"{tmp_path}/tables")
    baseline_df = land_snapshot(hundred_quakes, f"{landing.path}/batch_1").select(
        EVENT_FIELDS
    )
    assert medallion.run(landing.stream_lines(), at("2026-03-01")) == RunReport(
        100, 0, 100, 100, 0
    )

    drifted_df = (
        revise_events(baseline_df)
        .drop("adjusted")
        .withColumnRenamed(RISK_SCORE, RISK_SCORE.upper())
    )
    corrupt_df = baseline_df.limit(10).withColumns(
        {"magnitude": F.lit("garbled"), "UNAUTHORIZED_SENSOR_DATA": F.lit("x")}
    )
    overwrite_json_lines(drifted_df, f"{landing.path}/batch_2")
    overwrite_json_lines(corrupt_df, f"{landing.path}/batch_3")
    expected = RunReport(
        bronze=210, quarantine=10, current=100, history=200, out_of_range=0
    )
    assert medallion.run(landing.stream_lines(), at("2026-03-02")) == expected
    assert medallion.run(landing.stream_lines(), at("2026-03-03")) == expected
    assert to_sorted_rows(
        medallion.quarantine.read().select("_rescued_data", "broken_rules").distinct()
    ) == [('{"magnitude":"garbled"}', "rescued,unapproved")]
    assert (
        medallion.current.read()
        .filter(F.isnotnull(RISK_SCORE) & (F.col("batch_no") == 2))
        .count()
        == 100
    )


def test_medallion_resumes_after_interruption_at_any_stage(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    root = str(tmp_path / "tables")
    downstream_stages = [
        "quarantine_violations",
        "stage",
        "update_current_state",
        "update_history",
    ]
    for run_no in range(1, len(downstream_stages) + 2):
        (tmp_path / "landing" / f"batch_{run_no}").mkdir(parents=True)
        (tmp_path / "landing" / f"batch_{run_no}" / "a.json").write_text(
            f'{{"event_id": "a", "event_time": {run_no}}}\ncut\n'
        )
        run_time = at(f"2026-03-0{run_no}")
        interrupted = Medallion(spark, root)
        interrupted.ingest(landing.stream_lines())
        for stage in downstream_stages[: run_no - 1]:
            getattr(interrupted, stage)(run_time)
        restarted = Medallion(spark, root)
        assert restarted.run(landing.stream_lines(), run_time) == RunReport(
            2 * run_no, run_no, 1, run_no, 0
        )
        assert to_sorted_rows(restarted.current.read().select("event_time")) == [
            (run_no,)
        ]


def test_expired_files_lists_only_unreferenced_files_past_retention(spark, tmp_path):
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    root = str(tmp_path / "tables")
    for run_no, day in enumerate(["01", "02", "09"]):
        (tmp_path / "landing" / f"batch_{run_no}").mkdir(parents=True)
        (tmp_path / "landing" / f"batch_{run_no}" / "a.json").write_text(
            f'{{"event_id": "a", "event_time": {run_no}}}'
        )
        report = Medallion(spark, root).run(
            landing.stream_lines(), at(f"2026-03-{day}")
        )
    assert to_sorted_rows(
        report.expired_files.select("table_name", "retired_by_batch").distinct()
    ) == [("current", 0)]

    expired_files = records(
        Medallion(spark, root).expired_files(at("2026-03-09T00:01"))
    )
    assert {
        (file["table_name"], file["retired_by_batch"]) for file in expired_files
    } == {("current", 0), ("bronze", 1), ("staged", 1), ("current", 1), ("history", 1)}
    for file in expired_files:
        os.remove(file["file_path"].removeprefix("file:"))
    medallion = Medallion(spark, root)
    assert RunReport(**medallion.row_counts()) == report == RunReport(3, 0, 1, 3, 0)
    assert to_sorted_rows(
        medallion.history.read().select("event_time", "valid_to", "is_current")
    ) == [(0, at("2026-03-02"), False), (1, at("2026-03-09"), False), (2, None, True)]


def test_news_medallion_deduplicates_enforces_quota_and_quarantines_invalid_articles(
    spark, tmp_path
):
    for name, text in {
        "cut": '{"id": 1',
        "bare": "{}",
        "old": '{"id": 1, "headline": "old"}',
    }.items():
        (tmp_path / f"{name}.json").write_text(text)
    medallion = NewsMedallion(
        Namespace.scratch(spark, "news"), LandingFolder(spark, str(tmp_path))
    )
    body = '[{"id": "1", "related": " b, a,b,", "datetime": "60"}, {"id": 2, "datetime": -1}, {"id": 3}]'
    medallion.run(1)
    medallion.run(
        2,
        make_input_df(
            spark,
            "news_responses",
            {"feed": "general", "http_status": 200, "body": body},
        ),
        quota=2,
    )
    version = medallion.silver.layers.version()
    medallion.run(3)
    assert medallion.silver.layers.version() == version
    columns = [
        "article_id",
        "run_no",
        "landings",
        "headline",
        "published_at",
        "symbols",
    ]
    assert to_sorted_rows(medallion.silver.read().select(columns)) == [
        ("1", 2, 2, None, at("1970-01-01T00:01"), "a,b"),
        ("2", 2, 1, None, None, None),
    ]
    assert to_sorted_rows(medallion.quarantine.read().select("_quarantine_reason")) == [
        ("missing_id",),
        ("unreadable",),
    ]


def test_land_snapshot_limits_events_per_document(hundred_quakes, tmp_path):
    assert flatten_features(hundred_quakes).count() == 100
    assert to_sorted_rows(
        land_snapshot(hundred_quakes, f"{tmp_path}/batch", 2).select("event_id")
    ) == [("ev000",), ("ev001",)]


def test_create_silver_tables_does_not_overwrite_existing_tables(
    spark, odd_dir, tmp_path
):
    current = SnapshotTable(spark, f"{tmp_path}/current")
    history = history_table(spark, f"{tmp_path}/history")
    bronze_df = load(spark, odd_dir, "quake_bronze")
    create_silver_tables(bronze_df.limit(0), current, history)
    create_silver_tables(bronze_df, current, history)
    assert current.read().isEmpty() and history.read().isEmpty()
    assert not {"_rescued_data", "unauthorized_sensor_data"} & set(
        current.read().columns
    )
    assert (
        set(EVENT_FIELDS) < set(history.read().columns)
        and "_rescued_data" not in history.read().columns
    )


def test_new_event_sketches_merge_with_stored_sketches(spark, tmp_path):
    sketch_table = SnapshotTable(spark, str(tmp_path))
    for day, event_ids in (("01", ["a", "b"]), ("02", ["x"]), ("02", ["b", "", None])):
        rows = (
            {"event_id": event_id, "_ingested_at": at(f"2026-03-{day}")}
            for event_id in event_ids
        )
        store_event_sketches(make_input_df(spark, "quake_bronze", *rows), sketch_table)
    assert to_sorted_rows(estimate_distinct_events(sketch_table.read())) == [
        (date(2026, 3, 1), 2, 2, 2),
        (date(2026, 3, 2), 3, 2, 3),
    ]


@pytest.mark.parametrize("read", [LandingFolder.stream, LandingFolder.stream_splits])
def test_chart_files_are_ingested_once_regardless_of_header_or_mtime(
    spark, tmp_path, read
):
    namespace = Namespace.scratch(spark, "charts")
    landing = LandingFolder(spark, str(tmp_path))

    def run_ingestion():
        state_paths = namespace.checkpoint_path("charts"), namespace.schema_path(
            "charts"
        )
        return ingest_chart_files(
            read(landing), *state_paths, namespace.batch_table("charts")
        )

    assert run_ingestion() == 0
    (tmp_path / "week 1+2 é%.csv").write_text("Track ID,Tempo (BPM)\na,90\n")
    assert run_ingestion() == 1
    (tmp_path / "week 3.csv").write_text("Live %,Tempo (BPM),Track ID\n5,120,b\n")
    os.utime(tmp_path / "week 3.csv", (86_400, 86_400))
    assert [run_ingestion(), run_ingestion()] == [2, 2]
    bronze_df = namespace.read("charts").filter("ingested_date = date(ingested_at)")
    assert to_sorted_rows(
        bronze_df.select("source_filename", "Track ID", "Tempo (BPM)", "Live %")
    ) == [
        ("week 1+2 é%.csv", "a", "90", None),
        ("week 3.csv", "b", "120", "5"),
    ]


def test_large_chart_file_is_split_across_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    header = "Live %,Track ID\r\n"
    lines = [f'{i % 100},"t,{i}"\r\n' for i in range(1500)]
    (tmp_path / "export.csv").write_bytes(
        f"\ufeff{'\n' * 5000}{header}{''.join(lines)}{header}7,a\rb".encode()
    )
    namespace = Namespace.scratch(session, "charts")
    bronze = namespace.batch_table("charts")
    state_paths = (namespace.checkpoint_path("x"), namespace.schema_path("x"))
    ingest_chart_files(
        LandingFolder(session, str(tmp_path)).stream_splits(), *state_paths, bronze
    )
    expected = [
        *((f"t,{i}", str(i % 100)) for i in range(1500)),
        ("Track ID", "Live %"),
        ("a\rb", "7"),
    ]
    assert (
        to_sorted_rows(bronze.read().select("Track ID", "Live %")) == sorted(expected)
        and len(bronze.read().inputFiles()) >= 4
    )


def test_upsert_tracks_replaces_entire_record_and_is_idempotent(spark, make, tmp_path):
    tracks = SnapshotTable(spark, f"{tmp_path}/tracks")
    quarantine = BatchTable(spark, f"{tmp_path}/quarantine")
    batches = [
        make(
            FILE_SCHEMA,
            (
                "1.csv",
                at("2026-03-01"),
                "Track ID,Streams (total),Live %\na,1,50\nb,2,60\n,withheld,1",
            ),
        ),
        make(
            FILE_SCHEMA,
            (
                "2.csv",
                at("2026-03-02"),
                'Track ID,Streams (total),Label\na,"1,204",Own',
            ),
        ),
    ]
    for run_no in (0, 1, 0, 1):
        upsert_tracks(batches[run_no], run_no, tracks, quarantine)
    assert to_sorted_rows(
        tracks.read().select("track_id", "streams", "live_pct", "Label")
    ) == [("a", 1204, None, "Own"), ("b", 2, 60, None)]
    assert to_sorted_rows(quarantine.read().select("_quarantine_reason")) == [
        ("missing_track_id,bad_streams",)
    ]


def test_stream_failure_fails_job_without_rolling_back_other_stream(spark, odd_dir):
    class FailingFeed:
        def stream(self, max_files):
            raise ConnectionError

    namespace = Namespace.scratch(spark, "market")
    with pytest.raises(ConnectionError):
        run_bronze_workflow(
            FailingFeed(), load_stream(spark, odd_dir, "tick_messages"), namespace
        )
    assert (
        namespace.read(TICKS_TABLE).count()
        == load(spark, odd_dir, "tick_messages").count()
    )


def test_mean_score_rounds_half_up_without_precision_loss(make):
    scores = {
        "up": [1.0, 1.01],
        "down": [-1.0, -1.01],
        "below": [1.004999999],
        "none": [None],
        "vast": [1e40, 0.0],
    }
    scores |= {
        "cancels": [1e9, -999_999_999.99],
        "cancels far": [1e22, 0.015, -1e22],
        "large": [3e22, 1e22],
    }
    rankings_df = make(
        "Institution_Name string, Location string, SIZE string, Academic_Reputation_Score double",
        *(
            ("A", "Land", size, score)
            for size, values in scores.items()
            for score in values
        ),
    )
    directory_df = make(
        "institution_name_api string, country string", *[("A", "Land")] * 3
    )
    summary_df = summarize_by_size(rankings_df, directory_df, "Land")
    assert to_sorted_rows(summary_df) == [
        ("below", 1.0, 3),
        ("cancels", 0.01, 6),
        ("cancels far", 0.01, 9),
        ("down", -1.01, 6),
        ("large", 2e22, 6),
        ("none", None, 3),
        ("up", 1.01, 6),
        ("vast", pytest.approx(5e39), 6),
    ]


def test_saved_models_predict_on_new_rows(spark, make, tmp_path):
    points_df = make("x double, y double", (0.0, 1.0), (1.0, 3.0), (2.0, 5.0))
    LinearModel.fit(points_df, ["x"], "y").save(spark, f"{tmp_path}/line")
    prediction = LinearModel.load(spark, f"{tmp_path}/line").prediction()
    assert make("x double", (10.0,)).select(prediction).first()[0] == pytest.approx(21)

    train_df = make(
        "words array<string>, topic string",
        (["buy", "firm"], "merger"),
        (["profit"], "earnings"),
    )
    NaiveBayesTextModel.fit(train_df, "words", "topic", f"{tmp_path}/words")
    test_df = make(
        "no int, words array<string>", (1, ["profit", "unheard"]), (2, ["buy"])
    )
    assert to_sorted_rows(
        NaiveBayesTextModel.load(spark, f"{tmp_path}/words").predict(
            test_df, "words", "topic"
        )
    ) == [(1, "earnings"), (2, "merger")]


def test_naive_bayes_supports_many_labels_and_can_predict_label_without_training_tokens(
    make, tmp_path
):
    examples = [
        *(([f"word {i}"], f"label {i}") for i in range(1001)),
        *[([], "common")] * 3,
    ]
    model = NaiveBayesTextModel.fit(
        make("words array<string>, topic string", *examples),
        "words",
        "topic",
        f"{tmp_path}/words",
    )
    test_df = make(
        "no int, words array<string>",
        (1, ["word 1000"] * 2),
        (2, ["word 7"]),
        (3, ["unheard"]),
        (4, None),
    )
    assert [
        topic for _, topic in to_sorted_rows(model.predict(test_df, "words", "topic"))
    ] == ["label 1000", *["common"] * 3]


@pytest.mark.parametrize("flag", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(make, flag):
    train_df = make("x double, flag int", (1.0, flag), (2.0, flag))
    assert to_sorted_rows(
        train_df.select(
            LinearModel.fit(train_df, ["x"], "flag", logistic=True).prediction()
        )
    ) == [(flag,), (flag,)]


def test_cli_lists_and_runs_queries(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "quakes_layer_checks: Row counts" in capsys.readouterr().out
    main(["run", "quakes_layer_checks", odd_dir, "--output", f"{tmp_path}/result"])
    assert len(records(spark.read.parquet(f"{tmp_path}/result"))) == 3

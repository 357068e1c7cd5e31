"""Check that corpus queries return the same rows when each input task fails mid-batch and is retried."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from itertools import product
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from siltline.llm import queries
from siltline.session import build_session
from tests.llm.corpus import write_corpus
from tests.support import assert_same_rows, side_by_side

QUERIES = [
    "language_model_scores",
    "simhash_groups",
    "mixed_word_counts",
    "document_shards",
    "token_file_round_trip",
    "nearest_embeddings",
    "pseudonymized_documents",
    "document_quality",
    "piece_round_trip",
]
STEADY, FAILING = "steady", "failing"


def inject_task_failure(df: DataFrame, marker_path: Path) -> DataFrame:
    """Return the same rows, but make each task's first attempt yield half a batch, create a marker file and fail."""

    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if TaskContext.get().attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                marker_path.touch()
                raise OSError("a failure made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_both_ways(folder: Path) -> dict[tuple[str, str], pa.Table]:
    data_dir = write_corpus(folder, with_rows=True)
    spark_conf = {
        "spark.driver.memory": "2g",
        "spark.sql.shuffle.partitions": "2",
        "spark.checkpoint.dir": str(folder / "shared"),
        "spark.sql.warehouse.dir": str(folder / "warehouse"),
    }

    def load_table(spark: SparkSession, case: str, table: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{table}.parquet")
        return inject_task_failure(df, folder / case) if case.endswith(FAILING) else df

    def run_query(case: tuple[str, str]) -> pa.Table:
        return getattr(queries, case[0])(session, ".".join(case)).toArrow()

    with build_session("recovery", "local[*,2]", spark_conf) as session, patch.object(
        queries, "load_table", load_table
    ):
        session.sparkContext.setLogLevel("OFF")
        with side_by_side(run_query, product(QUERIES, (STEADY, FAILING))) as futures:
            return {case: future.result() for case, future in futures.items()}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("recovery")


@pytest.fixture(scope="module")
def results(folder):
    """Run the queries in a separate process, because the shared test SparkSession does not retry tasks."""
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(run_both_ways, folder).result()


@pytest.mark.parametrize("name", QUERIES)
def test_task_retry_does_not_change_results(results, folder, name):
    assert (folder / f"{name}.{FAILING}").exists() and results[name, STEADY].num_rows
    assert_same_rows(results[name, FAILING], results[name, STEADY])

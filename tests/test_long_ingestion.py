"""An ingestion of many micro-batches. All articles, including the corrupt one, are made up for the tests."""

from __future__ import annotations

import pytest
from siltline.sources.batch_table import BatchTable
from tests.support import at, to_sorted_rows


def test_append_if_commits_only_valid_new_batches(spark, make, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    assert not table.append_if(make("a int", (9,)), 0, lambda: False)
    assert table.append_if(make("a int", (0,)), 0, lambda: True)
    assert not table.append_if(make("a int", (9,)), 0, lambda: True)
    table.append(make("a int", (1,)), 2)
    table.merge(table.folders(), 1, at("2026-03-01"))
    assert not table.append_if(make("a int", (9,)), 1, lambda: True)
    assert to_sorted_rows(table.read()) == [(0, 0), (1, 2)]
    assert [to_sorted_rows(table.read_batch(batch_id)) for batch_id in (1, 2)] == [
        [],
        [(1, 2)],
    ]

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from siltline.functions import text, times
from siltline.functions.columns import deterministic_uniform
from siltline.functions.variants import get_text_field, get_typed_field
from siltline.sources.records import from_records
from tests.support import at, to_sorted_rows


def evaluate(spark, input_type, function, inputs):
    df = from_records(spark, [(value,) for value in inputs], f"value {input_type}")
    return dict(to_sorted_rows(df.select("value", function("value"))))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.plain_decimal,
            {
                "-1.50": -1.5,
                "7": 7.0,
                **dict.fromkeys([" 7", "7\n", "1e3", ".5", "5.", "NaN", "", None]),
            },
        ),
        (
            text.percentage,
            {
                "0": 0,
                "100": 100,
                "0007": 7,
                **dict.fromkeys(["101", "-1", "5.0", "٥", ""]),
            },
        ),
        (
            text.first_number,
            {"=17": 17, "601-610": 601, "1401+": 1401, "n/a": None, "1234567890": None},
        ),
        (
            lambda value: text.parse_grouped_integer(value, 4),
            {"1,204": 1204, "12,345": None, ",": None, "-1": None},
        ),
        (
            text.comma_pieces,
            {" a, b ,a,,\tc": ["a", "b", "\tc"], " , ": [], None: None},
        ),
        (text.is_blank, {"": True, " \t\r": True, " x": False}),
    ],
)
def test_text_parsing_is_strict(spark, function, cases):
    assert evaluate(spark, "string", function, cases) == cases


def test_iso_timestamps_default_to_utc(either_spark):
    cases = {
        "2026-03-08T02:30:00": at("2026-03-08T02:30"),
        "2026-03-08T02:30": at("2026-03-08T02:30"),
        "2026-03-08T02:30Z": at("2026-03-08T02:30"),
        "2026-03-08T02:30:00.1234567+01:30": at("2026-03-08T01:00:00.123456"),
        "2026-03-08T02:30:00-0500": at("2026-03-08T07:30"),
        **dict.fromkeys(
            [
                "2026-03-08",
                "2026",
                "2026-02-30T00:00:00Z",
                "2026-03-08T25:00:00",
                "now",
                "",
                None,
            ]
        ),
    }
    assert evaluate(either_spark, "string", times.parse_iso_instant, cases) == cases


def test_time_functions_ignore_session_time_zone(either_spark):
    def build_time_fields(column):
        return F.struct(
            times.utc_day(column),
            times.window_start(column, timedelta(minutes=15)),
            times.format_iso_instant(column),
        )

    actual = evaluate(
        either_spark,
        "timestamp",
        build_time_fields,
        [at("1969-12-31T23:59:59.5"), at("2026-03-08T02:15")],
    )
    assert [tuple(fields.values()) for fields in actual.values()] == [
        (
            date(1969, 12, 31),
            at("1969-12-31T23:45"),
            "1969-12-31T23:59:59.500000+00:00",
        ),
        (date(2026, 3, 8), at("2026-03-08T02:15"), "2026-03-08T02:15:00.000000+00:00"),
    ]


def test_out_of_range_epoch_seconds_return_null(spark):
    assert evaluate(spark, "bigint", times.from_epoch_seconds, [60, 2**62]) == {
        60: at("1970-01-01T00:01"),
        2**62: None,
    }


def test_variant_extraction_respects_json_types(spark):
    def extract_as_each_type(column):
        variant = F.parse_json(column)
        types = ("long", "double", "string", "boolean")
        return F.struct(
            *(get_typed_field(variant, "$", type_name) for type_name in types),
            get_text_field(variant, "$"),
        )

    cases = {
        "7": (7, 7.0, None, None, "7"),
        "7.5": (None, 7.5, None, None, "7.5"),
        '"7"': (None, None, "7", None, "7"),
        "true": (None, None, None, True, "true"),
        "null": (None, None, None, None, None),
        "18446744073709551616": (None, 2.0**64, None, None, "18446744073709551616"),
    }
    assert {
        key: tuple(fields.values())
        for key, fields in evaluate(
            spark, "string", extract_as_each_type, cases
        ).items()
    } == cases


def test_deterministic_uniform_depends_only_on_seed_and_key(spark):
    def generate_values(num_partitions, seed):
        return to_sorted_rows(
            spark.range(0, 200, numPartitions=num_partitions).select(
                "id", deterministic_uniform(seed, "id")
            )
        )

    assert generate_values(1, 5) == generate_values(7, 5) != generate_values(1, 6)

"""Tests for PII pseudonymization. All numbers, dates, addresses and keys are synthetic."""

from __future__ import annotations

import ipaddress
import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from siltline.llm.pseudonyms import FORMATS, detect_pii_kinds, pseudonymize, restore
from siltline.sources.records import from_records
from siltline.sources.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, with_conflicting_columns
from tests.support import to_sorted_rows, get_executed_plan, records

KEY = "a key for the tests"
PII_SAMPLES = {
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "3782 822463 10005",
    ],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82 WEST 1234 5698 7654 32",
    ],
    "phone": [
        "+1 (415) 555-0134",
        "415-555-0134",
        "+14155550134",
        "(415) 555 0134",
        "+49 30 901820",
    ],
    "ssn": ["078-05-1120", "665-01-0001", "667-99-9999", "899-12-3456"],
    "ip": ["192.0.2.17", "10.255.99.100", "0.0.0.0"],
    "date": [
        "1984-02-29",
        "29.02.1984",
        "02/29/1984",
        "1984/02/29",
        "1900-01-01",
        "2099-12-31",
    ],
    "day_first_date": ["29/02/1984", "13/01/1900", "31/12/2099"],
    "email": [
        "ana.b+tag@mail.example.com",
        "ANA.B+TAG@MAIL.EXAMPLE.COM",
        "é.17@x-y.example.org",
        "иван@example.net",
    ],
}
NON_PII_TEXTS = [
    *EDGE_CASE_TEXTS,
    "version 4.0, 3.14159 and 1,204 in 1984",
    "2023-02-29 1899-12-31 13/13/2020 256.1.1.1 01.2.3.4 1.2.3.4.5 666-12-3456 123-00-4567",
    "29/02/2023 31/04/2020 31/12/1899 14/01/2100",
    "1700000000000 x4111111111111111 DE00370400440532013000 a@b @example.com +1 23",
    "9" * 5000 + "@" + "a." * 5000,
]
LOW_OCTET_IPS_TEXT = " ".join(
    f"{a}.{b}.{c}.7" for a in range(10) for b in range(10) for c in range(10)
)
EMBEDDED_PII_TEXT = f"{prose(0, 20_000)} (192.0.2.17), 1984-02-29T10:00 <ana.b+tag@mail.example.com>. 4111111111111111!!"


@pytest.fixture(scope="module")
def rows(spark):
    texts = [
        *sum(PII_SAMPLES.values(), []),
        *NON_PII_TEXTS,
        LOW_OCTET_IPS_TEXT,
        EMBEDDED_PII_TEXT,
        EMBEDDED_PII_TEXT,
    ]
    docs_df = from_records(
        spark,
        ([text] * 3 for text in texts),
        "before string, text string, other string",
    )
    docs_df = materialize(with_conflicting_columns(docs_df).coalesce(1))
    pseudonymized_df = pseudonymize(
        pseudonymize(docs_df, KEY), "another key", text="other"
    )
    assert pseudonymized_df.columns == docs_df.columns and not re.search(
        "Python|Arrow|Exchange", get_executed_plan(pseudonymized_df)
    )
    materialized_df = materialize(
        pseudonymized_df.withColumns(
            {"restored": pseudonymized_df["text"], "kinds": detect_pii_kinds("before")}
        )
    )
    result_rows = records(restore(materialized_df, KEY, text="restored"))
    assert len(result_rows) == len(texts)
    return {row["before"]: row for row in result_rows}


def get_pseudonyms(rows, kind):
    return [rows[value]["text"] for value in PII_SAMPLES[kind]]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def test_pseudonyms_preserve_format_and_depend_on_key(rows):
    def get_char_pattern(text):
        return [
            (char.isdigit(), char.isupper()) if char.isalnum() else char
            for char in text
        ]

    for kind, values in PII_SAMPLES.items():
        for value, row in zip(values, map(rows.get, values)):
            assert row["kinds"] == [kind] and get_char_pattern(
                row["text"]
            ) == get_char_pattern(value)
            assert len({value, row["text"], row["other"]}) == 3


def test_values_failing_validation_are_unchanged(rows):
    assert [(rows[text]["text"], rows[text]["kinds"]) for text in NON_PII_TEXTS] == [
        (text, []) for text in NON_PII_TEXTS
    ]


def test_restore_recovers_original_text(rows):
    assert [row["restored"] for row in rows.values()] == list(rows)


def test_distinct_values_get_distinct_pseudonyms(rows):
    assert len(set(rows[LOW_OCTET_IPS_TEXT]["text"].split())) == 1000


def test_pseudonyms_are_consistent_across_documents_and_formats(rows):
    expected = EMBEDDED_PII_TEXT
    for kind in ("ip", "date", "email", "card"):
        expected = expected.replace(PII_SAMPLES[kind][0], get_pseudonyms(rows, kind)[0])
    assert rows[EMBEDDED_PII_TEXT]["text"] == expected
    for kind, num_equivalent in {"card": 2, "iban": 2, "phone": 4}.items():
        assert (
            len(
                {
                    extract_digits(text)[-10:]
                    for text in get_pseudonyms(rows, kind)[:num_equivalent]
                }
            )
            == 1
        )
    date_formats = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%Y/%m/%d"]
    assert (
        len(set(map(datetime.strptime, get_pseudonyms(rows, "date"), date_formats)))
        == 1
    )
    assert get_pseudonyms(rows, "email")[0].upper() == get_pseudonyms(rows, "email")[1]


def test_pseudonyms_preserve_validity(rows):
    def passes_luhn(card):
        return (
            sum(
                sum(divmod(int(digit) << position % 2, 10))
                for position, digit in enumerate(extract_digits(card)[::-1])
            )
            % 10
            == 0
        )

    assert list(map(passes_luhn, get_pseudonyms(rows, "card"))) == [
        True,
        True,
        False,
        True,
    ]
    for iban in (text.replace(" ", "") for text in get_pseudonyms(rows, "iban")):
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    assert all(map(ipaddress.IPv4Address, get_pseudonyms(rows, "ip")))
    assert all(
        1900 <= date.fromisoformat(text).year <= 2099
        for text in get_pseudonyms(rows, "date")[4:]
    )
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", text)
        for text in get_pseudonyms(rows, "ssn")
    )


def test_day_first_dates_have_unique_ordinals_and_round_trip(spark):
    (date_format,) = (
        pii_format for pii_format in FORMATS if pii_format.kind == "day_first_date"
    )
    days = map(
        date.fromordinal,
        range(date(1900, 1, 1).toordinal(), date(2100, 1, 14).toordinal()),
    )
    texts = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    parsed_df = from_records(spark, zip(texts), "text string").withColumn(
        "places", date_format.read(F.col("text"))
    )
    ordinal_col = F.expr("places[0].value + places[0].radix * places[1].value").alias(
        "number"
    )
    formatted_col = date_format.write(F.col("text"), F.col("places.value")).alias(
        "written"
    )
    assert to_sorted_rows(
        materialize(parsed_df).select(ordinal_col, formatted_col)
    ) == list(enumerate(texts))


def test_rejects_empty_key(make):
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make("text string"), "")

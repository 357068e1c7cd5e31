"""JSON and CSV text to rows. The corrupt and mistyped samples are made up for the tests."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from siltline.operators.formats import CsvFiles, JsonDocuments, JsonLines, parse_batch
from siltline.sources.csv_text import cell, parse_csv_records
from siltline.sources.json_text import elements, with_json_fields
from siltline.sources.records import as_schema
from siltline.sources.responses import explode_response_elements
from tests.support import to_sorted_rows, records


@pytest.fixture
def parse(make):
    def parse(text_format, *texts):
        column = "line_text" if isinstance(text_format, JsonLines) else "file_text"
        return parse_batch(
            make(f"no int, {column} string", *enumerate(texts)), text_format
        )

    return parse


def test_json_parsing_accepts_only_single_well_formed_object(make):
    invalid_texts = [
        '{"a": 1',
        '{"a": 1}}',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
    ]
    invalid_texts += ['{"a": 01}', '[{"a": 1}]', "null", '""', "", None]
    invalid_texts += [
        '{"a": 1}],"next":[1',
        '{"a": 1}],"complete":true}',
        '1],"values":[{"a": 1}',
    ]
    input_df = make(
        "text string", *((text,) for text in [*invalid_texts, ' {"a": 1}\n', "{}"])
    )
    actual = {
        text: rest
        for text, *rest in to_sorted_rows(
            with_json_fields(input_df, "text", "a double")
        )
    }
    assert actual == {
        **dict.fromkeys(invalid_texts, [False, None]),
        ' {"a": 1}\n': [True, 1.0],
        "{}": [True, None],
    }


def test_json_parsing_matches_stdlib_on_fuzzed_documents(make):
    rng = random.Random(1)
    originals = [
        '{"s":"ab","d":1.5,"x":{"k":[1,"z"]}}',
        '{"d":[{"a":2}],"s":{"b":true},"x":-2e3}',
        '[{"a":1},"x",[2]]',
    ]

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(text))
            char = rng.choice([*'{}[]",:\\ 1.-e\t/', ""])
            text = text[:position] + char + text[position + rng.randrange(2) :]
        return text

    def get_expected_row(text):
        try:
            value = json.loads(text)
        except ValueError:
            value = None
        string, number = (
            value.get(name) if isinstance(value, dict) else None for name in "sd"
        )
        fields = string if type(string) is str else None, (
            number if type(number) in (int, float) else None
        )
        return (
            text,
            isinstance(value, dict),
            *fields,
            len(value) if isinstance(value, list) else None,
        )

    texts = sorted({mutate(rng.choice(originals)) for _ in range(20_000)})
    df = with_json_fields(
        make("text string", *zip(texts)), "text", "s string, d double"
    )
    assert to_sorted_rows(df.withColumn("elements", F.size(elements("text")))) == list(
        map(get_expected_row, texts)
    )


def test_strings_resembling_other_json_types_are_parsed_as_strings(make):
    values = [
        "12",
        "true",
        "{x",
        "[1]",
        '"',
        "12 km",
        12,
        True,
        {"x": 1},
        [1],
        -1.5e300,
    ]
    input_df = make(
        "no int, text string", *enumerate(json.dumps({"a": value}) for value in values)
    )
    expected = [
        (i, value if isinstance(value, str) else None) for i, value in enumerate(values)
    ]
    assert (
        to_sorted_rows(with_json_fields(input_df, "text", "a string").select("no", "a"))
        == expected
    )


def test_response_elements_keep_last_duplicate_key_and_preserve_strings(make):
    body = r'[{"a": 1, "a": 2}, 5, {"a": 3}, "{\"a\": 4}", {"b": [{"c": 1, "d": "]:", "\u0063": {"e": [], "e": {}}}]}]'
    responses_df = make(
        "http_status int, body string", (200, body), (500, "[1]"), (200, '{"a": 1}')
    )
    assert to_sorted_rows(
        explode_response_elements(responses_df).select(
            "element_no", F.to_json("element")
        )
    ) == [
        (0, '{"a":2}'),
        (1, "5"),
        (2, '{"a":3}'),
        (3, r'"{\"a\": 4}"'),
        (4, '{"b":[{"c":{"e":{}},"d":"]:"}]}'),
    ]


def test_duplicate_json_keys_resolve_to_last_value(make):
    rng = random.Random(2)

    def generate_json(depth):
        members = (
            [generate_json(depth - 1) for _ in range(rng.randrange(4))] if depth else []
        )
        key_value_pairs = (
            f'"{rng.choice(["a", "b", "", "{"])}" : {member}' for member in members
        )
        scalar = rng.choice(
            ["1", "-2.5", "true", "null", '""', '"["', r'"\\\":"', '"_"']
        )
        return rng.choice(
            [
                scalar,
                f"[{','.join(members)}]",
                *[f"{{{', '.join(key_value_pairs)}}}"] * 2,
            ]
        )

    texts = sorted(
        {f'{{"list": [{generate_json(3)}, {generate_json(3)}]}}' for _ in range(300)}
    )
    actual = to_sorted_rows(
        make("text string", *zip(texts)).select(
            "text", F.to_json(elements("text", within="list"))
        )
    )
    assert [json.loads(elements_json) for _, elements_json in actual] == [
        json.loads(text)["list"] for text in texts
    ]


def test_schema_mismatches_are_rescued_verbatim_and_valid_fields_are_parsed(parse):
    cases = {
        '{"n": 1, "x": 2, "s": "a"}': (1, 2.0, "a", None),
        '{"n": null, "other": null}': (None, None, None, None),
        '{"n": "1", "x": 2.5}': (None, 2.5, None, '{"n":"1"}'),
        '{"n": 1.50, "x": "NaN", "s": 1e3}': (
            None,
            None,
            None,
            '{"n":"1.50","x":"NaN","s":"1e3"}',
        ),
        '{"n": 9223372036854775808}': (None, None, None, '{"n":"9223372036854775808"}'),
        '{"N": 1, "other": [true]}': (None, None, None, '{"N":"1","other":"[true]"}'),
        '{"n": 1, "n": 1}': (
            None,
            None,
            None,
            '{"_corrupt_record":"{\\"n\\": 1, \\"n\\": 1}"}',
        ),
        "[1": (None, None, None, '{"_corrupt_record":"[1"}'),
    }
    fixed_schema_format = JsonLines(
        as_schema("n bigint, x double, s string"), evolve=False
    )
    assert [
        row[1:] for row in to_sorted_rows(parse(fixed_schema_format, *cases, "  "))
    ] == list(cases.values())


def test_schema_inference_uses_majority_type_for_new_fields(parse):
    lines = [
        '{"whole": 1, "part": 1, "flag": true, "tie": 1, "nested": {}, "never": null, "ID": 1}',
        '{"whole": 2, "part": 2.5, "flag": false, "tie": true}',
        '{"whole": "many", "flag": 0}',
    ]
    parsed_df = parse(JsonLines(as_schema("id string")), *lines)
    expected = {
        "id": "string",
        "flag": "boolean",
        "nested": "string",
        "part": "double",
        "tie": "string",
        "whole": "bigint",
    }
    assert parsed_df.drop("no", "_rescued_data").dtypes == list(expected.items())
    assert (
        records(parsed_df.filter("no = 2"))[0]["_rescued_data"]
        == '{"whole":"many","flag":"0"}'
    )
    assert {
        dtype
        for _, dtype in parse(JsonLines(infer_types=False), *lines).drop("no").dtypes
    } == {"string"}


def test_conflicting_and_special_character_field_names_map_to_unique_columns(parse):
    document = '{"a": "1", "A": "2", "no": "3", "": "4", "a.b `c`": "5", "_batch_id": "6", "${env:HOME}": "7"}'
    expected = {
        "no": 0,
        "A": "2",
        "a_2": "1",
        "no_2": "3",
        "_2": "4",
        "a.b `c`": "5",
        "_batch_id_2": "6",
    }
    expected["$_{env:HOME}"] = "7"
    for text_format in (JsonLines(), JsonDocuments()):
        assert records(
            parse(text_format, document).drop("_rescued_data", "_is_corrupt")
        ) == [expected]


def test_json_documents_preserve_numeric_literals_and_keep_last_duplicate_key(parse):
    long_text = 'say "1.50" \\ ' * 5000
    document = f'{{"a": 1.50, "b": -0, "c": 1E3, "d": {json.dumps(long_text)}, "e": [1], "f": 1, "f": 2}}'
    assert to_sorted_rows(parse(JsonDocuments(), document, "{cut", " \n")) == [
        (0, "1.50", "-0", "1E3", long_text, "[1]", "2", None, False),
        (1, *[None] * 6, '{"_corrupt_record":"{cut"}', True),
    ]


def test_each_csv_file_is_parsed_with_its_own_header(make):
    long_cell = 'x,"' * 20_000
    files_df = make(
        "file_text string",
        ('\ufeffa,b\r\n\r\n" 1,""x""",\r\n2\r\n3,4,5',),
        ('"b",a,a\n6,7,8\n"",12" mix\n',),
        ('a\n"' + long_cell.replace('"', '""') + '"',),
        ("a,b\n",),
        ("",),
    )
    expected = [
        (' 1,"x"', None),
        ('12" mix', None),
        ("2", None),
        ("3", "4"),
        ("7", "6"),
        (long_cell, None),
    ]
    assert (
        to_sorted_rows(parse_csv_records(files_df).select(cell("a"), cell("b")))
        == expected
    )


def test_csv_types_are_declared_or_inferred(parse):
    parsed_df = parse(
        CsvFiles({"score": "double"}, infer_types=True),
        "score,year,ratio,rank\nn/a,1364,1.5,=4\n7,-1,2,5",
    )
    assert to_sorted_rows(
        parsed_df.select("score", "year", "ratio", "rank", "_rescued_data")
    ) == [
        (None, 1364, 1.5, "=4", '{"score":"n/a"}'),
        (7.0, -1, 2.0, "5", None),
    ]

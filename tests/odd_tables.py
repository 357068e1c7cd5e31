"""Small input tables of edge-case rows. All content, including the corrupt text, is synthetic test data.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. One hot key accounts for
about a third of each table.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from siltline.functions.times import epoch_millis
from siltline.sources.datasets import SCHEMAS
from siltline.sources.records import as_schema
from tests.support import at

ABSENT = object()
INVALID_JSON_OBJECTS = [
    "",
    "  ",
    "null",
    "7",
    "[]",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": "cut',
    "{'id': 1}",
    '{"id": 1} x',
    "<html>",
]
SYMBOLS = ["HOT", "HOT", "HOT", "AAA", "BBB", "aaa", " AAA", "ÅÄÖ", "77"]
EVENT_IDS = (
    ["hot"] * 12
    + [f"ev{number}" for number in range(20)]
    + ["EV1", " ev1", "", "é", "12"]
)
MAGNITUDES = [None, 0.0, -0.0, 2.5, 2.5, 2.5, 5.0, 7.25, 10.0, 10.1, -0.1]
PLACES = [
    None,
    "",
    "Nowhere",
    "3 km N of A, Land",
    "3 km N of B,  Land ",
    "4 km S of C, land",
    "Sea, ",
]
COORDINATES = [
    (10.0, 20.0),
    (10.1, 20.1),
    (10.3, 20.2),
    (0.0, 179.99),
    (0.0, -179.99),
    (90.0, 0.0),
    (89.95, 120.0),
]
MARCH_START_MILLIS = epoch_millis(at("2026-03-01"))
EVENT_TIMES = [
    None,
    *(
        MARCH_START_MILLIS + offset
        for offset in (-86_400_001, -86_400_000, -1, 0, 60_000, 60_001, 259_200_000)
    ),
]


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every input table to a data directory as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(as_schema(ddl))
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {name: list(getattr(generator, name)()) for name in SCHEMAS}


class _EdgeCaseGenerator(random.Random):
    def tick_messages(self) -> Iterator[tuple]:
        for offset in self.sample(range(900), 400):
            event_time = self.instant("2026-03-03T23:45", "2026-03-04T23:30")
            iso_timestamps = [
                event_time.isoformat(),
                event_time.isoformat()[:-6],
                f"{event_time.isoformat()[:-6]}-05:00",
            ] * 4
            text = self.document(
                symbol=[*SYMBOLS, *SYMBOLS, "", 77, None, ABSENT],
                current_price=[10, 10.0, 10.5, 12, 8, 30.25] * 3
                + [0, -1, "10", None, ABSENT],
                high_price=[11.5, "x", True, [1]],
                previous_close=[9.5, "9.5", ABSENT],
                event_timestamp=[
                    *iso_timestamps,
                    "2026-02-30T00:00:00Z",
                    "2026-03-04",
                    5,
                    None,
                ],
            )
            payload = self.choice([text.encode()] * 20 + [None, b'{"symbol": "\xff"}'])
            enqueued_at = event_time + timedelta(
                minutes=self.choice([-1, 0, 0, 10, 25, 1440])
            )
            yield offset, self.choice(
                [0, 0, 1, 2, 7]
            ), "ticks", None, payload, enqueued_at

    def quote_responses(self) -> Iterator[tuple]:
        prices = [
            1.25,
            0,
            -3,
            1e-7,
            123456789.123,
            "4.50",
            "-2",
            " 4",
            "1e3",
            "NaN",
            True,
            None,
            ABSENT,
        ]
        for request_id in range(60):
            body = self.document(**dict.fromkeys(["c", "h", "l", "o", "pc"], prices))
            yield request_id, self.choice(SYMBOLS), *self.call(body, "2026-03-03T23:45")

    def news_responses(self) -> Iterator[tuple]:
        for request_id in range(30):
            body = self.listed(self.article() for _ in range(self.randrange(8)))
            yield request_id, self.choice(
                ["general", "company", "a"]
            ), None, *self.call(body, "2026-03-03T23:45")

    def news_files(self) -> Iterator[tuple]:
        for file_no in range(90):
            modified_at = self.instant("2026-03-03T12:00", "2026-03-04T23:45")
            evolved_fields = {
                "sentiment": [0.0, -0.25, None],
                "paywalled": [True, ABSENT],
                "Headline": ["other case", ABSENT],
            }
            tags = {
                "_schema_phase": ["one", "two", None],
                "index_tracker": ["IDX", ABSENT],
                "_ingested_at": ["then"],
            }
            yield f"news {file_no}.json", modified_at, self.article(
                **tags, **(evolved_fields if modified_at.day > 4 else {})
            )

    def quake_responses(self) -> Iterator[tuple]:
        def make_feature() -> str:
            properties = self.fields(
                mag=[*MAGNITUDES, 3, "3"],
                place=[*PLACES, 4],
                time=[*EVENT_TIMES, 1.5],
                tsunami=[0, 1, "1", ABSENT],
            )
            coordinates = self.choice([[1, 2.5, 3], [1.5, 2], [1, "2", None], [], None])
            return self.document(
                id=[*EVENT_IDS, None, 12],
                properties=[properties] * 8 + [None],
                geometry=[{"coordinates": coordinates}, None],
            )

        for request_id in range(30):
            body = f'{{"features": {self.listed(make_feature() for _ in range(self.randrange(12)))}}}'
            yield request_id, *self.call(
                body, *(f"2026-02-{day:02d}" for day in (1, 10, 16, 20, 25))
            )

    def quake_lines(self) -> Iterator[tuple]:
        for line_id in self.sample(range(1000), 300):
            batch_no = self.choice([1, 2, 5])
            absent_choices = [ABSENT] * (200 if batch_no == 1 else 20)
            text = self.document(
                event_id=[*EVENT_IDS, None, 12],
                title=["t", "true", '{"a": 1}', ABSENT],
                magnitude=[*MAGNITUDES, *MAGNITUDES, 3, "3.5"],
                place=PLACES,
                event_time=[*EVENT_TIMES, *EVENT_TIMES, *EVENT_TIMES, 1.5, 2.0],
                depth_km=[1.5, 2, None],
                tsunami_flag=[0, 1] * 12 + [True],
                AFTERSHOCK_RISK_SCORE=[ABSENT] if batch_no == 1 else [4.5, None],
                UNAUTHORIZED_SENSOR_DATA=[*absent_choices, "", None],
                Magnitude=[*absent_choices, 1.5, None],
                fit=[*absent_choices, {"gap": [1]}, 3, False],
            )
            text = self.choice([text] * 30 + ['{"event_id": "a", "event_id": "b"}'])
            file_no = self.choice([0] * 9 + [*range(20)])
            yield line_id, batch_no, f"batch_{batch_no}/{file_no}.json", at(
                "2026-03-13"
            ), text
        yield 1000, 2, "batch_2/blank.json", at("2026-03-13"), " "

    def quake_bronze(self) -> Iterator[tuple]:
        rescued_data = [
            {"magnitude": "4.5"},
            {"magnitude": "11"},
            {"depth_km": "-2", "magnitude": "0"},
            {"magnitude": 4},
        ]
        rescued_data += [
            {"magnitude": "4,5"},
            {"depth_km": "3", "title": "4"},
            {},
            ["magnitude"],
        ]
        for arrival_id in self.sample(range(1000), 300):
            row = (
                arrival_id,
                *self.event([*EVENT_IDS, None]),
                self.choice([None, 0.0, 3.5, 9.75, 11.0, math.nan]),
                self.choice([None] * 12 + ["", "leak"]),
                self.choice(
                    [None] * 30 + [json.dumps(value) for value in rescued_data] + [""]
                ),
                self.instant("2026-03-02", "2026-03-06T23:45", "2026-03-08"),
                f"file {self.choice([0] * 30 + [*range(60)])}",
            )
            yield from [row] * self.choice([1, 1, 1, 1, 3])

    def quake_current(self) -> Iterator[tuple]:
        for event_id in ["only current", *self.sample(sorted(set(EVENT_IDS)), 18)]:
            yield *self.event([event_id]), at("2026-02-01"), "old file", self.choice(
                [1, None]
            ), at("2026-02-02")

    def quake_history(self) -> Iterator[tuple]:
        base_times = [
            "2026-01-31",
            "2026-02-09T23:45",
            "2026-02-16T02:45",
            "2026-02-20",
            "2026-02-24T23:45",
        ]
        version_keys = {
            (self.choice([*EVENT_IDS, "only history"]), self.instant(*base_times))
            for _ in range(150)
        }
        for event_id, valid_from in sorted(version_keys):
            values = self.choice(
                [
                    self.event([event_id]),
                    (event_id, "t", 2.5, "", MARCH_START_MILLIS, 1.0, 1.0, 1.5, 0),
                ]
            )
            valid_to = self.choice(
                [None, valid_from, self.instant(*base_times), self.instant(*base_times)]
            )
            is_current = self.choice([valid_to is None] * 5 + [True, False])
            yield *values, valid_from, "old file", valid_from, valid_to, is_current

    def ranking_files(self) -> Iterator[tuple]:
        ranks = [
            "17",
            "=17",
            "3",
            "601-610",
            "1401+",
            "n/a",
            "",
            "1234567890",
            "000000004",
        ]
        column_choices = {
            "RANK_2025": ranks,
            "RANK_2024": ranks,
            "Institution_Name": self.institutions(),
            "Location": ["Poland", "Poland", "Poland", "poland", "Côte d'Ivoire", ""],
            "SIZE": ["S", "XL", ""],
            "Academic_Reputation_Score": [
                "1.005",
                "37.3",
                "100",
                "-0.5",
                "n/a",
                " 4",
                "1e2",
                "",
            ],
            "Founded": ["1364", "-5", ""],
            "size": ["12345678901234567890", "7"],
        }
        return self.csv_files(column_choices, "2026-03-01")

    def directory_responses(self) -> Iterator[tuple]:
        def make_entry() -> str:
            domains = [f"d{self.randrange(90)}.example" for _ in range(2)]
            return self.document(
                name=[*self.institutions(), None, ABSENT],
                domains=[
                    domains,
                    domains[:1],
                    [f" {domains[0].upper()}", "", None, 5],
                    [],
                    None,
                    ABSENT,
                ],
                web_pages=[["https://a.example"], [], ABSENT],
            )

        for request_id in range(16):
            body = self.listed(make_entry() for _ in range(self.randrange(10)))
            yield request_id, self.choice(
                ["Poland", "Poland", "Côte d'Ivoire"]
            ), *self.call(body, "2026-03-01")

    def track_files(self) -> Iterator[tuple]:
        percentages = [*map(str, range(0, 101, 20)), "007", "101", "5.5", ""]
        column_choices = {
            "Track ID": ["hot"] * 8 + [f"t{number}" for number in range(16)] + [""],
            "Track Name": ['12" mix', "a, b", " padded ", "back\\slash", ""],
            "Artist(s)": ["Ann", "ann", "Ann, Bo", " Bo ,Bo,,", "楽団, Ann", ",", ""],
            "Streams (total)": [
                "5",
                "5",
                "1,204",
                "999999999999999",
                "1000000000000000",
                "withheld",
                "-3",
                "",
            ],
            "Energy %": percentages,
            "Dance %": percentages,
            "Acoustic %": percentages,
            "Live %": percentages,
            "Rel. `date`": ["x"],
        }
        return self.csv_files(column_choices, "2026-03-01", "2026-03-07T23:45")

    def instant(self, *base_times: str) -> datetime:
        base_time = at(self.choice(base_times))
        minutes = self.choice([0, 5, 15, 30, 45])
        return base_time + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 1])
        )

    def fields(self, **field_choices: list) -> dict:
        sampled = {name: self.choice(values) for name, values in field_choices.items()}
        return {name: value for name, value in sampled.items() if value is not ABSENT}

    def document(self, **field_choices: list) -> str:
        if self.random() < 0.06:
            return self.choice(INVALID_JSON_OBJECTS)
        return json.dumps(
            self.fields(**field_choices),
            separators=(",", ":"),
            ensure_ascii=self.random() < 0.5,
        )

    def listed(self, items: Iterator[str]) -> str:
        return f"[{', '.join(item if item not in INVALID_JSON_OBJECTS else self.choice(['null', '7', '[]']) for item in items)}]"

    def call(self, body: str, *base_times: str) -> tuple:
        status = self.choice([200] * 14 + [429, 500, None])
        return (
            status,
            self.instant(*base_times),
            self.choice([body] * 14 + [body[:-1], '{"error": "no"}', None]),
        )

    def article(self, **extra_fields: list) -> str:
        article_id = self.choice([7] * 15 + [*range(40)])
        published_at = int(
            self.instant("2026-03-03T23:45", "2026-03-04T23:30").timestamp()
        )
        return self.document(
            id=[article_id] * 6 + [str(article_id), None],
            datetime=[published_at] * 8 + [str(published_at), None],
            category=["merger", "earnings", "", None],
            headline=["Up and UP", "żółć\nnew line", None],
            summary=["", "buy  sell\thold", ABSENT],
            related=[",".join(self.choices([*SYMBOLS, ""], k=self.randrange(5)))] * 8
            + [None],
            **extra_fields,
        )

    def event(self, event_ids: list[str | None]) -> tuple:
        latitude, longitude = self.choice(
            [*COORDINATES, *COORDINATES, (999.0, 0.0), (None, None), (-10.0, math.nan)]
        )
        magnitude = self.choice([*MAGNITUDES, *MAGNITUDES, math.nan, math.inf])
        depth = self.choice([1.5, 1.5, 1.5, 700.0, None, math.nan])
        place = self.choice(PLACES)
        event_time = self.choice(EVENT_TIMES)
        tsunami_flag = self.choice([0, 1, 2, None])
        title = self.choice(["t", None])
        return (
            self.choice(event_ids),
            title,
            magnitude,
            place,
            event_time,
            longitude,
            latitude,
            depth,
            tsunami_flag,
        )

    def institutions(self) -> list[str]:
        town = "".join(self.choices("abł", k=self.randrange(1, 5)))
        return [f"University of {town}"] * 4 + [
            f" UNIVERSITY OF {town.upper()}",
            town,
            "Hot",
            "Hot",
            'The "A", B',
            "",
        ]

    def csv_files(
        self, column_choices: dict[str, list[str]], *base_times: str
    ) -> Iterator[tuple]:
        yield "empty.csv", at("2026-01-01"), "\r\n"
        for file_no in range(14):
            header = self.sample(
                list(column_choices), len(column_choices) - self.choice([0, 0, 1])
            )
            header += self.choice([[], [], [], header[:1]])
            buffer = io.StringIO()
            writer = csv.writer(
                buffer, lineterminator=self.choice(["\n", "\r\n", "\n\n"])
            )
            writer.writerow(header)
            for _ in range(self.choice([0, 12, 25])):
                row_choices = {
                    **column_choices,
                    "Institution_Name": self.institutions(),
                }
                cells = [self.choice(row_choices[name]) for name in header]
                writer.writerow(
                    self.choice([cells] * 8 + [cells[:3], [*cells, "surplus"]])
                )
            yield f"é +{file_no}%.csv", self.instant(*base_times), self.choice(
                ["", "", "\ufeff"]
            ) + buffer.getvalue()

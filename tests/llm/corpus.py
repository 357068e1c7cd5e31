"""Texts and tables for the corpus tests. All content, including the low-quality text and the PII, is synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r",
    "One",
    "  two  Words \n",
    "a\xa0b  c　  d\x85 e\x1c f\x00",
    "ÄÖÜ İstanbul ΣΊΣΥΦΟΣ straße é́ 日本語のテキスト 😀🫠\U0010ffff �",
    "it's <s> </s> <unk> <0x41> x<|endoftext|>y  <|endoftext|> ▁marked▁▁ we'll'd 1234.50;\r\n\r\n  );\r",
    " " * 700 + "x" + "=" * 900 + "ab" * 800,
    "same line\nsame line\n\n \n \nsame line \nsame line",
    "#1 * $2 % & | <b> " * 4,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "carried key at range id row size source_size place stats found words hashes term times draw block slice "
    "fingerprint votes kept n_words word_0 _salt _hot_key _parts _row"
).split()

_FUNCTION_WORDS = "the of and to a in is that for it".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences that mix random pseudo-words with common function words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        pseudo_word = "".join(
            rng.choice("bdklmnprst") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word

    sentences = (
        " ".join(generate_word() for _ in range(10)).capitalize() + "."
        for _ in range(length // 10)
    )
    return "\n".join(sentences)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and edge-case types, which every operator must ignore and preserve."""
    extra_columns = {
        name: F.lit(name)
        for name in [*CONFLICTING_COLUMNS, "a.b `c`"]
        if name not in df.columns
    }
    return df.withColumns({**extra_columns, "tags": F.expr("map('a', 1, 'b', NULL)")})


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus(folder: Path, with_rows: bool) -> str:
    """Write small ``documents`` and ``embeddings`` tables, either with edge-case rows or empty."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        *[prose(1)] * 30,
        prose(99, 30_000),
    ]
    texts += [
        f"{prose(100)} Write to ana.b@mail.example.com or call +1 (415) 555-0134.",
        prose(3, 2000) + " end",
    ]
    texts += [prose(3, 2000), prose(2).upper().replace(" ", "!! ")]
    documents = pa.table(
        {
            "doc_id": [7 * i - 20 for i in range(len(texts))],
            "text": texts,
            "lang": rng.choices(["en", None], k=len(texts)),
            "source": rng.choices(
                ["hot", "hot", "hot", "Web", "é", "", None], k=len(texts)
            ),
            "n_chars": [text and len(text) or None for text in texts],
        }
    )
    vectors = [
        [rng.choice([-0.3, 0.0, 0.01, 0.2]) for _ in range(4)] for _ in range(150)
    ]
    for i, edge_case in {
        3: None,
        20: [None] * 4,
        21: [float("nan")] * 4,
        22: [float("inf")] * 4,
        40: [0.0] * 4,
    }.items():
        vectors[i] = edge_case
    embeddings = pa.table(
        {
            "vec_id": range(-20, 130),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    for name, table in {"documents": documents, "embeddings": embeddings}.items():
        pq.write_table(table if with_rows else table[:0], folder / f"{name}.parquet")
    return str(folder)

"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from importlib.resources import files
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelkeep.sources.tables import create_literal_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "two WORDS",
    "  lead and   trail  \n\n",
    "no break em\u0085next line\x1cfile\x00nul",
    "İSTANBUL Σίσυφος STRAẞE Kelvin é",
    "日本語のテキスト、句読点。한국어 😀👩‍👩‍👧 𝔘𝔫𝔦 �﻿",
    "it's we'll I'M 'tis ''s don't've !'s '",
    "<|endoftext|>a <|endoftext|> b<|endoftext|><s></s><unk><0x41>▁ ▁▁x",
    "a a a a a a",
    "same line\nsame line\n \n \nsame line\r\n",
    " " * 70 + "=" * 70 + "0123456789" * 7,
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size spans fingerprint group words candidates template score strength leaks n_rows digest"
    " payload key start kind stays"
).split()

_SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    }
    | {"n_chars": "int64"},
    "benchmark": {"item_id": "int64", "text": "string"},
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
}


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu vas el or ni the an ing sta ño".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    sentences = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def reference_edit_distance(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the best substring match's edit distance and end offset, using the full DP table."""
    row = [0] * (len(text) + 1)
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    end = row.index(min(row))
    while row[end + 1 : end + 2] == [min(row)]:
        end += 1
    return min(row), end


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with IDs from 0 and extra columns that collide with operator-internal names."""
    return with_conflicting_columns(
        create_literal_df(spark, enumerate(texts), "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def collect_sorted(df: DataFrame) -> list:
    """Collect all rows, sorted by the first column with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def read_document_texts(data_dir: str) -> list[str]:
    """Read the texts from ``documents`` in ID order, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return [text or "" for text in table["text"].to_pylist()]


def write_tables(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the four corpus tables as Parquet. Tables not provided are written empty."""
    for name, columns in _SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def assert_matches_sql(actual_df: DataFrame, sql_name: str, data_dir: str) -> None:
    """Assert that the rows match a packaged SQL query's result on the columns it returns."""
    with duckdb.connect() as conn:
        for table in _SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(
            files("reelkeep.llm").joinpath(f"{sql_name}.sql").read_text()
        )
        assert list(
            map(tuple, collect_sorted(actual_df.select(expected.columns)))
        ) == sorted(expected.fetchall())

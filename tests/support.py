"""Test data builders and order-independent DataFrame assertions."""

import io
import math
import warnings
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from reelkeep.sources.tables import create_literal_df
from reelkeep.storage.snapshots import SnapshotStore

Record = dict[str, Any]

MONDAY = datetime(2025, 10, 6)


def raw_title(show_id: str | None = "s1", **fields: object) -> Record:
    """Build a complete raw title record, overriding defaults with ``fields``."""
    return {
        "show_id": show_id,
        "show_type": "Movie",
        "title": "Low Tide",
        "director": "Ada Brook",
        "cast_list": "Cy Dale, Eve Frost",
        "country": "Norland",
        "date_added": "March 5, 2021",
        "release_year": "2019",
        "rating": "12+",
        "duration": "95 min",
        "listed_in": "Drama",
        "description": "A ferry runs late.",
    } | fields


def published_title(show_id: str = "s1", **fields: object) -> Record:
    """Build a warehouse title record, overriding defaults with ``fields``."""
    row = raw_title(show_id, release_year=2019) | fields
    del row["rating"]
    return row


def change(
    change_id: int,
    show_id: str | None,
    kind: str,
    hour: float,
    delay: float = 0,
    **fields: object,
) -> Record:
    """Build a change event that occurs ``hour`` hours after `MONDAY` and arrives ``delay`` hours later."""
    record = dict.fromkeys(raw_title()) if kind == "delete" else raw_title(**fields)
    changed_at = MONDAY + timedelta(hours=hour)
    return record | {
        "change_id": change_id,
        "show_id": show_id,
        "change_kind": kind,
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }


def make_zip(
    *members: tuple[str, str] | tuple[str, str, int], compressed: bool = True
) -> bytes:
    """Build a ZIP from (name, text) or (name, text, modification day in January 2025) tuples."""
    buffer = io.BytesIO()
    compression = zipfile.ZIP_DEFLATED if compressed else zipfile.ZIP_STORED
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w"
    ) as archive:
        for name, text, *day in members:
            modified_at = (2025, 1, day[0] if day else 1, 0, 0, 0)
            archive.writestr(zipfile.ZipInfo(name, modified_at), text, compression)
    return buffer.getvalue()


def make_inbox_file(source: str, name: str, content: bytes, day: int = 0) -> Record:
    """Build an inbox record for a file modified ``day`` days after `MONDAY`."""
    return {
        "source_name": source,
        "file_name": name,
        "modified_at": MONDAY + timedelta(days=day),
        "file_bytes": content,
    }


def make_dataframe(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType
) -> DataFrame:
    return create_literal_df(
        spark, ([row[name] for name in schema.names] for row in records), schema
    )


def read_table_records(data_dir: str, name: str) -> list[Record]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def list_data_files(store: SnapshotStore) -> list[Path]:
    """List all Parquet files on disk in a store, including those no version references."""
    return sorted(to_local_path(store.path).rglob("*.parquet"))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return sorted(map(tuple, df.select(*(columns or "*")).collect()), key=_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a tolerance."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), (row, expected_row)
    assert len(actual_rows) == len(expected_rows), (
        len(actual_rows),
        len(expected_rows),
    )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        expected = connection.sql(sql).to_arrow_table()
    schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    assert df.dtypes == expected_dtypes, (df.dtypes, expected_dtypes)
    assert_rows_equal(df, (row.values() for row in expected.to_pylist()))


def _sort_key(row: tuple) -> tuple[str, str]:
    return repr([value for value in row if not isinstance(value, float)]), repr(row)


def _values_match(value: object, wanted: object) -> bool:
    if isinstance(value, float) and isinstance(wanted, float):
        both_nan = math.isnan(value) and math.isnan(wanted)
        return both_nan or math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted

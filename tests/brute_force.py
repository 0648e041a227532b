"""Brute-force Python reference implementations of rules that are hard to express in SQL."""

import csv
import hashlib
import io
import re
import zipfile
from collections import defaultdict
from collections.abc import Iterable

from reelkeep.schemas import WAREHOUSE_COLUMNS
from tests.support import Record


def to_year(text: str | None) -> int | None:
    match = re.fullmatch(r"\s*([+-]?\d+)(\.\d*)?\s*", text or "", re.ASCII)
    return int(match[1]) if match and -(2**31) <= int(match[1]) < 2**31 else None


def split_entries(text: str | None) -> list[str]:
    stripped = (entry.strip(" ") for entry in (text or "").split(","))
    return list(dict.fromkeys(filter(None, stripped)))


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            substitution_cost = prev_costs[j] + (left_char != right_char)
            costs.append(min(substitution_cost, prev_costs[j + 1] + 1, costs[-1] + 1))
    return costs[-1]


def digest(content: bytes) -> tuple[int, str]:
    return len(content), hashlib.sha256(content).hexdigest()


def group_files_by_source(inbox: Iterable[Record]) -> dict[str, list[Record]]:
    """Group files by source, oldest first."""
    files_by_source = defaultdict(list)
    for file in sorted(
        inbox, key=lambda file: (file["modified_at"], file["file_name"])
    ):
        files_by_source[file["source_name"]].append(file)
    return files_by_source


def filter_archives(files: Iterable[Record]) -> list[Record]:
    return [file for file in files if re.fullmatch(r"[^/]*\.zip", file["file_name"])]


def unzip(file: Record) -> tuple[str, list[tuple[zipfile.ZipInfo, bytes]]]:
    """Return an archive's status (damaged, unsafe or extracted) and any extracted files."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"]))
        members = [(member, archive.read(member)) for member in archive.infolist()]
    except zipfile.BadZipFile:
        return "damaged", []
    if any(re.search(r"^/|(^|/)\.\.(/|$)", name) for name in archive.namelist()):
        return "unsafe", []
    return "extracted", [
        (member, content) for member, content in members if not member.is_dir()
    ]


def extract_csv(file: Record) -> tuple[str, bytes] | None:
    """Return the name and content of an archive's latest top-level CSV, or None if unusable."""
    candidates = [
        (member.date_time, member.filename, content)
        for member, content in unzip(file)[1]
        if re.fullmatch(r"[^/]*\.csv", member.filename)
    ]
    return max(candidates)[1:] if candidates else None


def numbered_lines(text: str) -> list[tuple[int, str]]:
    lines = re.split(r"\r?\n", text.removeprefix("\ufeff"))
    return [
        (number, line) for number, line in enumerate(lines, start=1) if line.strip()
    ]


def parse_fields(line: str) -> list[str]:
    return next(csv.reader([line]))


def parse_csv(
    text: str, multiline: bool = False
) -> tuple[list[str], list[list[str | None]]]:
    """Parse CSV text into a header and records, truncated or padded to the header's width."""
    if multiline:
        rows = list(
            filter(
                None, csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
            )
        )
    else:
        rows = [parse_fields(line) for _, line in numbered_lines(text)]
    header, *records = rows or [[]]
    padding = [""] * len(header)
    return header, [
        [value or None for value in (row + padding)[: len(header)]] for row in records
    ]


def align_by_name(
    header: list[str], record: list[str | None], columns: Iterable[str]
) -> Record:
    return {
        name: record[header.index(name)] if name in header else None for name in columns
    }


def choose_dedup_key(header: list[str]) -> str | None:
    if "title" not in header or "release_year" not in header:
        return None
    return (
        "show_id"
        if "show_id" in header
        else "natural" if "show_type" in header else None
    )


def curate_text(text: str) -> tuple[list[tuple], tuple[int, int | None, int | None]]:
    """Return a file's curated rows and its row counts after parsing, cleaning and deduplication."""
    header, records = parse_csv(text)
    if choose_dedup_key(header) is None:
        return [], (len(records), None, None)
    complete_records = [record for record in records if None not in record]
    rows_by_key = defaultdict(list)
    for record in complete_records:
        row = align_by_name(header, record, WAREHOUSE_COLUMNS)
        row |= {
            "title": row["title"].strip(" "),
            "release_year": to_year(row["release_year"]),
        }
        key = row["show_id"] or (
            row["title"].lower(),
            row["release_year"],
            row["show_type"],
        )
        rows_by_key[key].append(tuple(row.values()))
    deduplicated = [
        min(rows, key=lambda row: [(v is None, v) for v in row])
        for rows in rows_by_key.values()
    ]
    return deduplicated, (len(records), len(complete_records), len(deduplicated))

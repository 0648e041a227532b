"""Small test tables of edge-case values. All data, including the corruption, is synthetic.

Values are sampled from short lists with a fixed seed to produce many ties, duplicates and collisions.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from reelkeep import schemas
from tests.support import MONDAY, Record, make_inbox_file, make_zip

HEADER = ",".join(schemas.RAW_COLUMNS)
VALID_LINE = 's1,Movie, Low Tide ,Ada,"Cy, Eve",Norland,"March 5, 2021",2019.0,12+,95 min,Drama,Late'

_NAMES = [
    "Ada",
    "ada",
    "Bo",
    "Cy",
    "Dé",
    "Ed",
    "\tFay",
    "Gus",
    "\U0001d4d7al",
    "\uff3aed",
    "",
    " ",
]
_TEXTS = {
    "show_type": ["Movie", "Movie", "Movie", "TV Show", "movie", "Movie ", ""],
    "title": [
        "Low Tide",
        " low tide ",
        "LOW TIDES",
        "Low Tide\t",
        "Slow Ride",
        "\u00a0Été",
        "E\u0301te\u0301",
        "A",
        "ab",
        "\U0001f3ac City",
        'The "Heist" \\',
        "# 1",
        "",
        "  ",
    ],
    "date_added": [
        "March 5, 2021",
        " MARCH 05, 2021 ",
        "2019-12-31",
        "2020-02-29",
        "2021-02-29",
        "February 30, 2020",
        "Mar 5, 2021",
        "2021-3-5",
        "july 1, 2022\n",
        "soon",
    ],
    "release_year": [
        "2019",
        "2019",
        "2020",
        " 2019 ",
        "2018.9",
        "+02021",
        "-3.9",
        ".5",
        "1e3",
        "2147483647",
        "2147483648",
        "-2147483648",
        "\uff12\uff10\uff11\uff19",
        "2019\n",
        "",
    ],
    "rating": ["12+", "ALL", "74 min", "2 Seasons", "74 min\n"],
    "duration": [
        "95 min",
        "120 min",
        " 7 min",
        "0 min",
        "1000000 min",
        "1 Season",
        "3 Seasons",
        "1h",
    ],
    "description": [
        "A heist, a detective; a CITY city.",
        "The haunted winter-house of 1999",
        "lost\r\ncolony signal",
        'Say "when"',
        "",
        "word " * 5_000,
    ],
}
_LISTS = {
    "director": _NAMES,
    "cast_list": _NAMES,
    "country": ["Norland", " Sudmark", "norland", "(none)", ""],
    "listed_in": ["Drama", "Comedy ", "drama", "Crime", "Été", ""],
}
_IDS = ["s1"] * 20 + ["S1", " s1", "", *(f"s{i}" for i in range(2, 60))]


def write(folder: Path, empty: bool = False) -> str:
    """Write all tables as Parquet (schema only if ``empty``) and return the directory path."""
    for name, table in _generate_tables(random.Random(7)).items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    raw = [
        {"show_id": rng.choice([*_IDS, None])} | _fields(rng, 0.04) for _ in range(250)
    ]
    published = [_random_published_title(rng, f"s{i}") for i in range(40)]
    published += [
        _random_published_title(rng, "island")
        | {"director": "Ivy", "cast_list": "Jo, Ivy"},
        _random_published_title(rng, "nobody") | {"director": " ", "cast_list": ","},
    ]
    listings = [
        {"listing_id": i - 3, "partner": rng.choice(["north", "South", "é", ""])}
        | _fields(rng, 0.05)
        for i in range(200)
    ]
    listings.append(
        listings[0] | {"listing_id": 999, "partner": "alone", "title": "Only Here"}
    )
    reviews = [
        {
            "review_id": i,
            "listing_id": rng.randrange(-5, 40),
            "show_id": f"s{rng.randrange(45)}",
            "is_match": rng.choice([True, False, None]),
        }
        for i in range(80)
    ]
    tables_with_schemas = {
        "titles_raw": (raw + raw[:30], schemas.RAW_SCHEMA),
        "titles_published": (published, schemas.WAREHOUSE_SCHEMA),
        "title_changes": (_random_changes(rng), schemas.CHANGE_SCHEMA),
        "inbox_files": (_edge_case_inbox_files(), schemas.INBOX_SCHEMA),
        "raw_csv_files": (_edge_case_csv_files(), schemas.CSV_TEXT_SCHEMA),
    }
    return {
        name: pa.Table.from_pylist(rows, to_arrow_schema(schema))
        for name, (rows, schema) in tables_with_schemas.items()
    } | {
        "partner_titles": pa.Table.from_pylist(listings),
        "match_reviews": pa.Table.from_pylist(reviews),
        "title_snapshots": _random_snapshots(rng, published[:10]),
        "events": _random_events(rng),
        "lineitem": _random_order_lines(rng),
    }


def _fields(rng: random.Random, null_rate: float) -> Record:
    def sample_value(name: str) -> str | None:
        if rng.random() < null_rate:
            return None
        if name in _LISTS:
            return ",".join(rng.choices(_LISTS[name], k=rng.randint(1, 4)))
        return rng.choice(_TEXTS[name])

    return {name: sample_value(name) for name in schemas.RAW_FIELDS}


def _random_published_title(rng: random.Random, show_id: str) -> Record:
    year = rng.choice([2019, 2019, 2020, 2018, -3, None, 2**31 - 1, -(2**31)])
    return {"show_id": show_id} | _fields(rng, 0) | {"release_year": year}


def _random_snapshots(rng: random.Random, titles: list[Record]) -> pa.Table:
    row_counts_by_day = {1: 10, 2: 9, 3: 8, 4: 8, 9: 10, 10: 3, 11: 9, 30: 10}
    years = [None, None, 2019]
    rows = [
        title | {"snapshot_date": date(2025, 9, day), "release_year": rng.choice(years)}
        for day, row_count in row_counts_by_day.items()
        for title in rng.sample(titles, row_count)
    ]
    arrow_schema = to_arrow_schema(schemas.WAREHOUSE_SCHEMA)
    return pa.Table.from_pylist(
        rows, arrow_schema.insert(0, pa.field("snapshot_date", pa.date32()))
    )


def _random_changes(rng: random.Random) -> list[Record]:
    # Noon in Warsaw on both sides of a DST transition, and the ambiguous DST hour in Los Angeles.
    base_times = [
        datetime(2025, 10, 19, 11),
        datetime(2025, 10, 25, 10),
        datetime(2025, 10, 26, 11),
    ]
    base_times += [datetime(2025, 10, 27), datetime(2025, 11, 2, 1)]
    offsets = [0, 0, 1e-6, -1e-6, 1800, 1800.000001, 3600, 5400]
    delays = [0, 0, -30, 0.25, 3600, 3600.000001, 86_400 * 9]
    changes = []
    for change_id in rng.sample(range(-20, 300), 220):
        changed_at = rng.choice(base_times) + timedelta(seconds=rng.choice(offsets))
        changes.append(
            _fields(rng, 0.02)
            | {
                "change_id": change_id,
                "show_id": rng.choice([*_IDS[:32], "s50", "s51", None]),
                "change_kind": rng.choice(["upsert"] * 6 + ["delete"] * 3 + ["UPSERT"]),
                "changed_at": changed_at,
                "received_at": changed_at + timedelta(seconds=rng.choice(delays)),
            }
        )
    return changes + rng.choices(changes, k=40)


def _edge_case_csv_texts() -> dict[str, str]:
    typed = [
        "title,release_year,small,big,real,flag,day,moment,mixed,nothing,bad_day,padded",
        "A,1,+7,2147483648,7.,TRUE,2024-02-29,2024-01-01 23:59:59,1,,2023-02-29, 7",
        'B,2,-0,1,9223372036854775808,false,2024-03-01,2024-01-02,true,"",2024-01-01,1e3',
    ]
    ragged = [
        HEADER,
        VALID_LINE,
        VALID_LINE,
        HEADER,
        VALID_LINE.replace("s1", "s2") + ",surplus",
        "s3,Movie,short",
        VALID_LINE.replace("s1", "s4").replace("Late", '"two\n\nlines, ""quoted"""'),
        VALID_LINE.replace("s1", "#5").replace("Late", 'a "b" c\\'),
        VALID_LINE.replace("s1", "s6").replace("12+", '""'),
        VALID_LINE.replace("s1", "s7").replace("Late", '"' + 'x""' * 20_000 + '"'),
        "," * 11,
    ]
    missing_key = [
        "show_type,title,release_year",
        "Movie, A,x",
        "Movie,a,y",
        "Movie,A,1",
        "Show,A,1",
    ]
    duplicate_columns = [
        '"title",show_id,title,release_year,note,note',
        "A,s1,B,2000,x,y",
        "A,s2,,2000,x,y",
    ]
    malformed = [
        "show_id,release_year,title",
        's1,1,"A" b""',
        's2,1,"A" ',
        's3,1, "A,b"',
        "\0,1,A",
    ]
    malformed += ["s4,1,A" + "," * 30_000, 's5,1,""""', 's6,1,"']
    many_rows = [
        "show_id,title,release_year",
        *(f"s{n % 900},T{n},{n}" for n in range(2_500)),
    ]
    return {
        "ragged": "\n".join(ragged),
        "windows": "\ufeff\r\n" + "\r\n".join(ragged) + "\r\n\r\n",
        "../up and é*": "\n".join(missing_key) + "\n",
        "_twice": "\n".join(duplicate_columns),
        "typed": "\n".join(typed),
        "no year": "show_id,title,released\ns1,A,2000\n",
        "": "\n".join(many_rows),
        "stray quotes": "\n".join(malformed),
        "not csv": '{"a": 1},' * 30_000 + "\n" + "x," * 30_000,
        "header only": HEADER,
        "blank": "\n\n",
        "void": "",
    }


def _edge_case_csv_files() -> list[Record]:
    return [
        {
            "source_name": name,
            "landed_at": MONDAY + timedelta(hours=8 * i),
            "csv_text": text,
        }
        for i, (name, text) in enumerate(_edge_case_csv_texts().items())
    ]


def _edge_case_inbox_files() -> list[Record]:
    valid_csv = f"{HEADER}\n{VALID_LINE}\n"
    other_csv = f"{HEADER}\n{VALID_LINE.replace('s1', 's9')}\n"
    valid_zip = make_zip(("titles.csv", valid_csv))
    uncompressed_zip = make_zip(
        ("titles.csv", valid_csv), ("notes.txt", "intact"), compressed=False
    )
    multi_member_zip = make_zip(
        ("z.csv", other_csv, 1),
        ("a.csv", other_csv, 2),
        ("b.csv", valid_csv, 2),
        ("LATE.CSV", other_csv, 3),
        ("extras/", ""),
        ("extras/c.csv", other_csv, 3),
        ("résumé.txt", ""),
    )
    conflicting_paths_zip = make_zip(
        ("a", "1"),
        ("a", "2"),
        ("b", "3"),
        ("b/c", "4"),
        ("x" * 300 + ".csv", valid_csv),
    )
    zips_by_source = {
        source: make_zip(("t.csv", text))
        for source, text in _edge_case_csv_texts().items()
    }
    return [
        *(
            make_inbox_file(source, "t.zip", content)
            for source, content in zips_by_source.items()
        ),
        make_inbox_file("tied", "a.zip", make_zip(("titles.csv", other_csv)), day=2),
        make_inbox_file("tied", "b.zip", multi_member_zip, day=2),
        make_inbox_file("tied", "c.zip", valid_zip, day=1),
        make_inbox_file("resent", "1.zip", valid_zip, day=1),
        make_inbox_file("resent", "2.zip", valid_zip[:-30], day=2),
        make_inbox_file(
            "resent",
            "3.zip",
            make_zip(("x.csv", valid_csv, 9), compressed=False),
            day=3,
        ),
        make_inbox_file("checksum", "old.zip", valid_zip),
        make_inbox_file(
            "checksum", "new.zip", uncompressed_zip.replace(b"intact", b"broken"), day=4
        ),
        make_inbox_file(
            "escape", "up.zip", make_zip(("titles.csv", valid_csv), ("a/../../x", ""))
        ),
        make_inbox_file(
            "escape", "root.zip", make_zip(("titles.csv", valid_csv), ("/x", "")), day=5
        ),
        make_inbox_file("hollow", "none.zip", make_zip(), day=5),
        make_inbox_file("hollow", "zero.zip", b""),
        make_inbox_file("nested", "t.zip", make_zip(("export/titles.csv", valid_csv))),
        make_inbox_file("clashing", "t.zip", conflicting_paths_zip, day=6),
        make_inbox_file("loose", "TITLES.ZIP", valid_zip),
        make_inbox_file("loose", "old/titles.zip", valid_zip),
        make_inbox_file("loose", "export.csv", b""),
        make_inbox_file("loose", "titles.csv", valid_csv.encode(), day=1),
        make_inbox_file("tied", "titles.csv", b"\xef\xbb\xbfa\r\n\xff"),
    ]


def _random_events(rng: random.Random) -> pa.Table:
    # 02:30 on this day does not exist in Los Angeles (DST gap).
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 3, 15),
        datetime(1960, 1, 1),
        None,
    ]
    columns = {
        "event_id": [1, 2, 3],
        "ts": timestamps,
        "user_id": [1, 2, 3, 4, 5, 6, None],
        "event_type": ["view", " View ", "VIEW", "view\t", "", None],
        "value": [1.5, -2.0, float("inf"), float("nan"), None],
        "props": ["{}", "{}", "", None],
    }
    return pa.table(
        {name: rng.choices(values, k=400) for name, values in columns.items()}
    )


def _random_order_lines(rng: random.Random) -> pa.Table:
    quantities = [1.0, 2.0, float("nan"), float("inf"), None]
    columns = {
        "l_orderkey": list(range(20)),
        "l_partkey": [1, None],
        "l_linenumber": [1, 2, None],
        "l_quantity": quantities,
        "l_returnflag": ["a", "Z", "\U0001f3ac", "\uff3a", None],
        "l_shipdate": [datetime(1999, 1, 1), datetime(2001, 1, 1), None],
    }
    return pa.table(
        {name: rng.choices(values, k=300) for name, values in columns.items()}
    )

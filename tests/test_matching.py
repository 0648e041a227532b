"""Test keyword search, and check the similarity joins against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

import pytest
from pyspark.sql.functions import spark_partition_id

from reelkeep.operators.edit_distance import edit_distance_join
from reelkeep.operators.set_similarity import find_similar_pairs
from reelkeep.plans.insights.search import search
from reelkeep.plans.partners.fuzzy import fuzzy_match_listings
from reelkeep.schemas import WAREHOUSE_SCHEMA
from reelkeep.session import temporary_settings
from reelkeep.sources.tables import create_literal_df
from tests.brute_force import edit_distance, to_year
from tests.support import (
    assert_rows_equal,
    make_dataframe,
    published_title,
    collect_sorted_rows,
    read_table_records,
)

LETTERS = "ab é\U0001f3ac"


def add_typos(rng, text):
    for _ in range(rng.randint(0, 3)):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *LETTERS])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowd", [1, 3, 200])
def test_edit_distance_join_finds_all_pairs_within_two_edits(spark, crowd):
    rng = random.Random(crowd)
    index = sorted(
        {"".join(rng.choices(LETTERS, k=length % 24)) for length in range(72)}
    )
    probes = sorted({add_typos(rng, text) for text in index * 6})
    expected = [
        (probe, text, distance)
        for probe, text in product(probes, index)
        if abs(len(probe) - len(text)) <= 2
        and (distance := edit_distance(probe, text)) <= 2
    ]
    result = edit_distance_join(
        create_literal_df(spark, zip(probes), "probe string"),
        create_literal_df(spark, zip(index), "text string"),
        "probe",
        "text",
        crowd=crowd,
    )
    assert_rows_equal(result.distinct(), expected)


def test_edit_distance_join_distinguishes_strings_with_long_common_prefix(spark):
    rng = random.Random(5)
    suffixes = sorted({"".join(rng.choices("abcdefgh", k=6)) for _ in range(300)})
    prefix = "the long and winding story of "
    expected = [
        (prefix + left, prefix + right, distance)
        for left, right in product(suffixes, repeat=2)
        if (distance := edit_distance(left, right)) <= 2
    ]
    df = create_literal_df(
        spark, [(prefix + suffix,) for suffix in suffixes], "text string"
    )
    assert_rows_equal(
        edit_distance_join(df.toDF("probe"), df, "probe", "text").distinct(), expected
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_edit_distance_join_avoids_partition_skew_on_short_strings(spark):
    probes = list(map("".join, product("abcdefghijklmnopqrst", repeat=2)))
    index = list(map("".join, product("xyz", repeat=2)))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "48"}):
        result = edit_distance_join(
            create_literal_df(spark, product([1], probes), "year int, probe string"),
            create_literal_df(
                spark, product([1, 2, None], index), "year int, text string"
            ),
            "probe",
            "text",
            on=["year"],
        )
        pairs = result.select("year", "probe", "text", spark_partition_id()).collect()
    assert {pair[:3] for pair in pairs} == set(product([1], probes, index))
    assert max(Counter(pair[3] for pair in pairs).values()) < len(pairs) / 2


def test_fuzzy_match_returns_closest_title_per_listing(spark, data_dir):
    def get_match_fields(row):
        year = to_year(
            None if row["release_year"] is None else str(row["release_year"])
        )
        return (row["title"] or "").strip(" ").lower(), year, row["show_type"]

    titles = [
        (*get_match_fields(row), row["show_id"])
        for row in read_table_records(data_dir, "titles_published")
    ]
    expected = []
    for listing in read_table_records(data_dir, "partner_titles"):
        name, year, show_type = get_match_fields(listing)
        candidates = [
            (distance, abs(year - title_year), show_id)
            for title_name, title_year, title_type, show_id in titles
            if name
            and title_name
            and show_type == title_type
            and None not in (year, title_year)
            if abs(year - title_year) <= 1 and abs(len(name) - len(title_name)) <= 2
            if (distance := edit_distance(name, title_name)) <= 2
        ]
        edits, year_gap, show_id = min(candidates, default=(None, None, None))
        expected.append((listing["listing_id"], show_id, edits, year_gap))
    assert_rows_equal(fuzzy_match_listings(spark, data_dir), expected)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("threshold", [Fraction(1, 5), Fraction(2, 5), Fraction(1)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(3)
    sets = [
        {int(rng.paretovariate(0.5)) for _ in range(rng.randint(0, 12))}
        for _ in range(150)
    ]
    sets += [{1, 2, 3}] * 60
    expected = [
        (key_a, key_b, len(a & b), len(a & b) / len(a | b))
        for (key_a, a), (key_b, b) in combinations(enumerate(sets), 2)
        if a and Fraction(len(a & b), len(a | b)) >= threshold
    ]
    df = create_literal_df(
        spark, enumerate(map(list, sets)), "id int, items array<bigint>"
    )
    assert_rows_equal(find_similar_pairs(df, "id", "items", threshold), expected)


def test_search_ignores_case_and_duplicate_terms_and_omits_unmatched_queries(spark):
    titles_df = make_dataframe(
        spark, [published_title(), published_title("s2", title="Ebb")], WAREHOUSE_SCHEMA
    )
    result = search(titles_df, ["tide", "TIDE, tide!", "volcano"])
    assert collect_sorted_rows(result, "search_text", "show_id") == [
        ("TIDE, tide!", "s1"),
        ("tide", "s1"),
    ]
    assert len(set(collect_sorted_rows(result, "score"))) == 1
    assert search(titles_df, ["?"]).isEmpty()

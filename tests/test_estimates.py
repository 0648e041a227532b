"""Test that the sketch-based jobs stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import expr

from reelkeep.plans.history.feed_stats import (
    approx_delay_quantiles,
    approx_rolling_changed_titles,
)
from reelkeep.plans.quality.profile import (
    SKEW_PRONE_COLUMNS,
    approx_column_cardinality,
    approx_frequent_values,
    estimate_cardinality,
    estimate_frequent_values,
)
from reelkeep.schemas import RAW_COLUMNS
from tests.support import collect_sorted_rows, read_table_records


def about(n_distinct):
    return pytest.approx(n_distinct, rel=0.03)


def test_estimates_cardinality_for_every_column(spark, data_dir):
    raw_rows = read_table_records(data_dir, "titles_raw")
    values = {
        name: [row[name] for row in raw_rows if row[name] is not None]
        for name in RAW_COLUMNS
    }
    expected = [
        (name, len(values[name]), about(len(set(values[name]))))
        for name in sorted(values)
    ]
    assert collect_sorted_rows(approx_column_cardinality(spark, data_dir)) == expected


def test_finds_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    raw_rows = read_table_records(data_dir, "titles_raw")
    cells = ((name, row[name]) for row in raw_rows for name in SKEW_PRONE_COLUMNS)
    counts = Counter(cell for cell in cells if cell[1] is not None)
    estimates = {
        row[:2]: row.approx_rows
        for row in approx_frequent_values(spark, data_dir).collect()
    }
    assert {cell for cell, n in counts.items() if n >= len(raw_rows) / 100} <= set(
        estimates
    )
    for cell, estimate in estimates.items():
        assert counts[cell] >= len(raw_rows) / 200 >= abs(estimate - counts[cell])


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    value = expr("if(id % 100 = 0, '', if(id % 250 = 1, 'rare', string(id)))")
    df = spark.range(500_000).select(value.alias("text"))
    assert collect_sorted_rows(estimate_cardinality(df)) == [
        ("text", 500_000, about(493_002))
    ]
    frequent_df = estimate_frequent_values(df, ["text"], share=0.01)
    assert collect_sorted_rows(frequent_df) == [
        ("text", "", pytest.approx(5_000, abs=500))
    ]


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_day = defaultdict(list, {None: []})
    for row in read_table_records(data_dir, "title_changes"):
        for day in (row["changed_at"].date(), None):
            delays_by_day[day].append(
                (row["received_at"] - row["changed_at"]).total_seconds()
            )
    result = approx_delay_quantiles(spark, data_dir).collect()
    assert Counter(row.changed_on for row in result) == Counter(list(delays_by_day))
    for row in result:
        delays = sorted(delays_by_day[row.changed_on])
        assert (row.n_rows, row.max_delay) == (len(delays), max(delays, default=None))
        if not delays:
            continue
        tolerance = 0.005 * len(delays) + 1
        for quantile, delay in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(delays, delay) + 1
            max_rank = bisect_right(delays, delay)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(delays)
                <= max_rank + tolerance
            )


def test_rolling_counts_deduplicate_titles_and_handle_date_gaps(spark, data_dir):
    changes = read_table_records(data_dir, "title_changes")
    daily_titles = {
        (c["changed_at"].date(), c["show_id"])
        for c in changes
        if c["show_id"] is not None
    }

    def approx_count(start, end):
        return about(
            len({show_id for day, show_id in daily_titles if start <= day <= end})
        )

    expected = [
        (
            day,
            approx_count(day, day),
            approx_count(day - timedelta(days=6), day),
            approx_count(date.min, day),
        )
        for day in sorted({day for day, _ in daily_titles})
    ]
    assert (
        sorted(collect_sorted_rows(approx_rolling_changed_titles(spark, data_dir)))
        == expected
    )

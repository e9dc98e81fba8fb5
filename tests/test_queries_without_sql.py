"""Property checks for named queries that have no SQL equivalent."""

import json
import math
from collections import Counter

import pytest
from holdshort.ml import features
from holdshort.quality import queries as quality
from holdshort.schema import SOURCE_KEY
from holdshort.sources.tables import read_table
from tests.comparing import connect_duckdb, collect_rows


def test_flight_sample_is_ten_percent_of_source_rows_per_month(spark, medium_dir):
    sample_df = quality.flight_sample(spark, medium_dir)
    sampled_rows = collect_rows(sample_df)
    flights = collect_rows(
        read_table(spark, medium_dir, "flights").select(sample_df.columns)
    )
    assert Counter(sampled_rows) <= Counter(flights)
    sampled_by_month = Counter(month for _, month, *_ in sampled_rows)
    for month, row_count in Counter(month for _, month, *_ in flights).items():
        assert abs(sampled_by_month[month] - row_count / 10) < 1.5 * math.sqrt(
            row_count
        )


def test_distinct_estimates_are_close_to_exact_counts(spark, medium_dir):
    exact = connect_duckdb(medium_dir).execute(
        f"""SELECT coalesce(month::VARCHAR, 'all'), count(*), count(DISTINCT tail_number),
                   count(DISTINCT (origin_airport, destination_airport)),
                   count(DISTINCT ({", ".join(SOURCE_KEY)}))
            FROM flights GROUP BY ROLLUP (month)"""
    )
    estimates = sorted(
        collect_rows(quality.monthly_distinct_estimates(spark, medium_dir))
    )
    for estimated_row, exact_row in zip(
        estimates, sorted(exact.fetchall()), strict=True
    ):
        assert estimated_row[:2] == exact_row[:2]
        assert estimated_row[2:] == pytest.approx(exact_row[2:], rel=0.03)

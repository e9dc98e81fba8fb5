"""Test analytics reports with non-default parameters."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from holdshort.analytics import airlines, views
from holdshort.analytics.selection import FlightFilter
from holdshort.curation.columns import standardise
from tests.building import table
from tests.comparing import assert_rows_equal


def test_date_filter_spans_year_boundary(spark):
    dates = [(2014, 12, 30), (2014, 12, 31), (2015, 1, 2), (2015, 1, 3), (2015, 1, 0)]
    overrides = [
        {"year": y, "month": m, "day": d, "arrival_delay": d} for y, m, d in dates
    ]
    flight_filter = FlightFilter(dates=(date(2014, 12, 31), date(2015, 1, 2)))
    kpis_df = airlines.filtered_kpis(
        standardise(table(spark, "flights", overrides)), flight_filter, 31
    )
    assert_rows_equal(kpis_df, [("AA", 2, 16.5, 50, 0)])


def test_validated_sql_raises_on_dataframe_mismatch(spark):
    views_df = views.register_views(spark, {"numbers": spark.range(3)})
    assert_rows_equal(views_df, [("numbers", 1, "id", "bigint")])
    for mismatched_df in (spark.range(2), spark.range(4)):
        with pytest.raises(PySparkException, match="disagree"):
            views.run_validated_sql(
                spark, "SELECT * FROM numbers", mismatched_df
            ).count()

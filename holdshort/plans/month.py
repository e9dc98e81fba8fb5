"""Incrementally load or correct one month of a store without re-curating the other months."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdshort.curation.airport_codes import RECODED_MONTH
from holdshort.curation.flights import Curation
from holdshort.curation.ledger import RowLedger
from holdshort.errors import require
from holdshort.plans.curate import write_curated
from holdshort.plans.marts import build_dashboard_marts, reconcile
from holdshort.schema import PERIOD_COLUMNS
from holdshort.session import run_in_parallel
from holdshort.sources import files
from holdshort.sources.marts import MartStore
from holdshort.sources.tables import (
    preserve_empty_table_schema,
    read_back,
    read_table,
    read_tables,
    table_path,
    write_new_table,
)

_PERIOD_PARTITIONED_TABLES = (
    ("raw", "flights"),
    ("curated", "flights"),
    ("curated", "quarantine"),
)


def load_month(
    spark: SparkSession,
    delivery_dir: str,
    year: int,
    month: int,
    store_dir: str,
    force: bool = False,
) -> RowLedger:
    """Overwrite one month's partitions with `flights` from `delivery_dir` and rebuild the marts.

    `store_dir` must have been written by `refresh`. All output is staged and validated first, so a
    failed load leaves the store unchanged. `force` accepts airport codes that fail validation.
    """
    raw_dir, curated_dir = (
        files.child(store_dir, layer) for layer in ("raw", "curated")
    )
    existing, *lookups = read_tables(spark, raw_dir, "flights", "airlines", "airports")
    incoming = read_table(spark, delivery_dir, "flights").to(existing.schema)
    outside_period = f"NOT (year <=> {int(year)} AND month <=> {int(month)})"
    require(
        incoming.filter(outside_period).isEmpty(),
        f"the delivery has rows outside {year}-{month}",
    )

    iata_flights = (
        existing.filter(f"month != {RECODED_MONTH}") if month == RECODED_MONTH else None
    )
    curation = Curation(incoming, *lookups, other_months=iata_flights)
    require(
        force or curation.recovery.is_accepted(),
        "the recovered codes failed their validation",
    )
    flights = curation.flights
    unchanged_flights = read_table(spark, curated_dir, "flights").filter(outside_period)

    with files.staging_folder(spark, store_dir) as staging_dir:
        staging_path = partial(files.child, staging_dir)
        write_tasks = [
            partial(write_curated, curation, staging_path("curated")),
            partial(
                write_new_table,
                incoming,
                staging_path("raw"),
                "flights",
                PERIOD_COLUMNS,
            ),
        ]
        ledger, _ = run_in_parallel(spark, write_tasks)
        ledger_path = f"curated/ledger-{year}-{month:02d}.json"
        files.write_json(spark, staging_path(ledger_path), ledger.counts)

        updated_flights = read_back(
            flights, staging_path("curated"), "flights"
        ).unionByName(unchanged_flights)
        marts = build_dashboard_marts(updated_flights, *lookups)
        MartStore(spark, staging_path("marts")).replace(
            marts, check=partial(reconcile, updated_flights)
        )

        tables = {
            (layer, name): read_table(spark, staging_path(layer), name)
            for layer, name in _PERIOD_PARTITIONED_TABLES
        }
        changed_paths = [
            f"{table_path(*table)}/month={month}/year={year}" for table in tables
        ]
        changed_paths += [ledger_path, *(table_path("marts", name) for name in marts)]
        files.promote_staged_paths(spark, staging_dir, store_dir, changed_paths)
        for (layer, name), table in tables.items():
            preserve_empty_table_schema(table, files.child(store_dir, layer), name)
    return ledger


def summarize_stored_months(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return each stored month's row counts by layer, route count and published delay rate."""
    raw, curated, quarantine, trends, kpis = (
        read_table(spark, files.child(store_dir, layer), name)
        for layer, name in (
            *_PERIOD_PARTITIONED_TABLES,
            ("marts", "time_trends"),
            ("marts", "overall_kpis"),
        )
    )
    period_keys = ["year", "month"]
    curated_counts = curated.groupBy(period_keys).agg(
        expr("count(*) AS curated_rows"),
        expr("count(DISTINCT origin, destination) AS routes"),
    )
    quarantine_counts = quarantine.groupBy(period_keys).agg(
        expr("count(*) AS quarantined_rows")
    )
    count_columns = ["raw_rows", "curated_rows", "quarantined_rows", "routes"]
    return (
        raw.groupBy(period_keys)
        .agg(
            expr("count(*) AS raw_rows"),
            expr("printf('%d-%02d', year, month) AS period"),
        )
        .join(curated_counts, period_keys, "left")
        .join(quarantine_counts, period_keys, "left")
        .join(trends.filter("dimension = 'monthly'"), "period", "left")
        .fillna(0, count_columns)
        .select(*period_keys, *count_columns, "delay_rate")
        .withColumn("network_delay_rate", kpis.select("delay_rate").scalar())
    )

"""End-to-end batch pipeline, from source files to published documents."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from holdshort.plans.curate import curate
from holdshort.plans.enrich import enrich, map_stations
from holdshort.plans.ingest import ingest
from holdshort.plans.marts import build_marts
from holdshort.plans.publish import publish
from holdshort.session import run_in_parallel
from holdshort.sources import files
from holdshort.sources.tables import read_table

log = logging.getLogger(__name__)

LAYERS = (
    "raw",
    "quarantine",
    "curated",
    "station_map",
    "enriched",
    "marts",
    "documents",
)


class RefreshResult(NamedTuple):
    """Row counts written to each layer, and whether the run published beyond the raw layer."""

    rows: dict[str, int]
    published: bool


def refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    weather_dir: str | None = None,
) -> RefreshResult:
    """Run all batch stages in order, each reading the persisted output of upstream stages.

    Weather tables are read from `weather_dir`, which defaults to `source_dir`. The run stops at
    the first validation failure. Every stage fully overwrites its output, so an interrupted run
    is safe to restart.
    """
    weather_dir = weather_dir or source_dir
    raw_dir, curated_dir, enriched_dir, mart_dir, store_dir = (
        files.child(output_dir, name)
        for name in ("raw", "curated", "enriched", "marts", "documents")
    )
    row_counts = dict.fromkeys(LAYERS, 0)

    row_counts["raw"] = ingest(spark, source_dir, raw_dir)["flights"].count()
    curated = curate(spark, raw_dir, curated_dir)
    if not curated.published:
        return RefreshResult(row_counts, published=False)
    row_counts["curated"] = curated.flights.count()
    row_counts["quarantine"] = read_table(spark, curated_dir, "quarantine").count()

    row_counts["station_map"] = map_stations(
        spark, raw_dir, weather_dir, enriched_dir
    ).count()
    row_counts["enriched"] = enrich(
        spark, curated_dir, weather_dir, enriched_dir
    ).count()

    marts = build_marts(spark, curated_dir, mart_dir)
    row_counts["marts"] = sum(
        run_in_parallel(spark, [mart.count for mart in marts.values()])
    )
    row_counts["documents"] = sum(
        publish(spark, mart_dir, store_dir, only=marts).values()
    )
    log.info("rows stored: %s", row_counts)
    return RefreshResult(row_counts, published=True)

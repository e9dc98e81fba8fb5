"""Command-line interface. Each command's arguments are derived from its job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from holdshort.catalog import named_queries
from holdshort.errors import ValidationError
from holdshort.plans import (
    curate,
    enrich,
    export,
    ingest,
    live,
    marts,
    modelling,
    month,
    predictions,
    profiles,
    publish,
    refresh,
)
from holdshort.session import build_session
from holdshort.sources.tables import write_table

log = logging.getLogger(__name__)


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    show: int = 20,
) -> None:
    """Run a named query on a folder of source tables, and show or write its result."""
    result = named_queries()[name](spark, data_dir)
    if output_dir:
        write_table(result, output_dir, name)
    else:
        result.show(show, truncate=False)


COMMANDS = {
    "refresh": refresh.refresh,
    "ingest": ingest.ingest,
    "curate": curate.curate,
    "load-month": month.load_month,
    "map-stations": enrich.map_stations,
    "enrich": enrich.enrich,
    "marts": marts.build_marts,
    "lookups": marts.build_lookups,
    "publish": publish.publish,
    "train": modelling.train_delay_model,
    "study": modelling.run_study,
    "day-of": modelling.compare_day_of,
    "score": modelling.score_requests,
    "explain": modelling.explain_requests,
    "export": export.export_model,
    "predict": predictions.refresh_predictions,
    "cluster": profiles.cluster_airports,
    "cluster-search": profiles.search_cluster_count,
    "replay": live.replay_feed,
    "monitor": live.monitor_feed,
    "query": run_query,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if data validation failed."""
    arguments = vars(_build_parser().parse_args(argv))
    command = arguments.pop("command")
    master = arguments.pop("master")
    if command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("holdshort").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master)
    try:
        result = COMMANDS[command](spark, **arguments)
    except ValidationError as error:
        log.error("%s", error)
        return 1
    publish_blocked = (
        isinstance(result, curate.Curated | refresh.RefreshResult)
        and not result.published
    )
    return int(publish_blocked)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "holdshort", description="Flight punctuality analytics."
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit has settled that"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_summary(job), description=inspect.getdoc(job)
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    if parameter.name == "name":
        parser.add_argument("name", metavar="name", choices=named_queries())
    elif default is parameter.empty:
        parser.add_argument(parameter.name, type=parameter.annotation)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, default=default
        )
    elif isinstance(default, tuple):
        parser.add_argument(option, nargs="+", default=default)
    else:
        arg_type = str if default is None else type(default)
        parser.add_argument(option, type=arg_type, default=default)


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]

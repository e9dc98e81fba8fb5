"""Run a corpus query on a folder of tables and write its result."""

import argparse
import inspect

from holdshort.llm import queries
from holdshort.session import build_session
from holdshort.sources.tables import write_table


def main() -> None:
    """Parse the arguments, run the query and write `<output_dir>/<name>.parquet`."""
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    parser = argparse.ArgumentParser("holdshort.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args()
    write_table(
        queries_by_name[args.name](build_session(), args.data_dir),
        args.output_dir,
        args.name,
    )


if __name__ == "__main__":
    main()

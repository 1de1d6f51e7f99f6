"""Run one of the training-data queries on a data folder and store its result as Parquet."""

import argparse
import inspect

from tillroll.llm import queries
from tillroll.session import build_session


def main() -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser(
        prog="tillroll.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n  {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a new folder")
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit's, or local"
    )
    args = parser.parse_args()
    with build_session(args.master) as spark:
        queries_by_name[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

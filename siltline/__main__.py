"""Command-line interface: ``python -m siltline list`` and ``python -m siltline run QUERY DATA_DIR``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Mapping, Sequence

from siltline.plans import Query, get_all_queries
from siltline.session import build_session


def main(
    argv: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    queries = queries or get_all_queries()
    parser = argparse.ArgumentParser(prog="siltline")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every query")
    run_parser = subparsers.add_parser(
        "run", help="run one query over a folder of tables"
    )
    run_parser.add_argument("query", choices=queries, metavar="QUERY")
    run_parser.add_argument("data_dir", metavar="DATA_DIR")
    run_parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    run_parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, query in queries.items():
            print(f"{name}: {query.__doc__}")
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("siltline").setLevel(logging.INFO)
    result_df = queries[args.query](
        build_session(args.query, settings=dict(args.conf)), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


if __name__ == "__main__":
    main()

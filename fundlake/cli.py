"""Clean, load and query investment-fund feeds on Spark."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fundlake.catalog import discover_queries
from fundlake.cleaning.transactions import TRANSACTION_TYPES
from fundlake.operators.constraints import ConstraintError, raise_on_violations
from fundlake.plans.appends import append_delivery
from fundlake.plans.clean import read_clean_feeds, read_raw_feeds, write_clean_feeds
from fundlake.plans.export import export_tables
from fundlake.plans.load import check_stored_tables, get_fact_sources, load_star_schema
from fundlake.plans.refresh import refresh
from fundlake.plans.release import release_quarantines
from fundlake.plans.report import write_reports
from fundlake.scratch import materialize
from fundlake.session import build_session
from fundlake.sources.feeds import (
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    FeedError,
    read_feed,
)
from fundlake.sources.store import MissingTableError, Store
from fundlake.warehouse.schema import FACTS
from fundlake.warehouse.slices import read_slice
from fundlake.warehouse.views import StoredWarehouse


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean, load and report in one run."""
    return refresh(spark, args.raw_dir, args.output_dir, args.strict)


def _clean(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the three clean feeds and the audit log."""
    return write_clean_feeds(
        Store(spark, args.clean_dir), read_raw_feeds(spark, args.raw_dir)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the warehouse from the fund master and the clean feeds."""
    fund_master = read_feed(spark, args.raw_dir, FUND_MASTER)
    clean_feeds = read_clean_feeds(Store(spark, args.clean_dir))
    return load_star_schema(
        Store(spark, args.warehouse_dir),
        fund_master,
        get_fact_sources(clean_feeds),
        args.strict,
    )


def _append(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Add the new transactions of a numbered delivery to the warehouse."""
    raw = read_feed(spark, args.raw_dir, INVESTOR_TRANSACTIONS)
    stored = append_delivery(Store(spark, args.warehouse_dir), raw, args.delivery)
    return stored.filter(stored["delivery"] == args.delivery)


def _release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the quarantined rows that no longer break a constraint."""
    return (
        release_quarantines(Store(spark, args.warehouse_dir))
        .groupBy("table_name", "released")
        .count()
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy published tables to a new folder as plain CSV."""
    export_tables(spark, args.output_dir, args.tables, args.target_dir)


def _slice(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Fetch the rows of one fund, period or transaction type from a stored fact."""
    (fact,) = [fact for fact in FACTS if fact.name == args.fact]
    return read_slice(
        Store(spark, args.warehouse_dir),
        fact,
        args.fund,
        args.first_day,
        args.last_day,
        args.type,
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Check every constraint of a stored warehouse, for instance after appends and merges."""
    report = materialize(check_stored_tables(Store(spark, args.warehouse_dir)))
    raise_on_violations(report)
    return report


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Save the ten standard reports."""
    return write_reports(
        Store(spark, args.warehouse_dir), Store(spark, args.output_dir), args.format
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL query against the six warehouse tables."""
    StoredWarehouse(Store(spark, args.warehouse_dir)).register_views()
    return spark.sql(args.statement)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    query = discover_queries()[args.query]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.data_dir, output_dir=args.output_dir)
    if args.output_dir is None:
        return query(spark, args.data_dir)
    store = Store(spark, args.output_dir)
    saved = store.replace(args.query, query(spark, args.data_dir))
    store.publish()
    return saved


def _print_table_paths(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print where the current files of each table in an output folder are."""
    for table, paths in Store(spark, args.output_dir).folders().items():
        print(table, *paths, sep="\t")


def _list_queries() -> None:
    for name, query in discover_queries().items():
        print(f"{name:32} {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fundlake", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    strict_kwargs = {
        "action": "store_true",
        "help": "fail at any bad row instead of quarantining it",
    }
    add_command("refresh", _refresh, "raw_dir", "output_dir").add_argument(
        "--strict", **strict_kwargs
    )
    add_command("clean", _clean, "raw_dir", "clean_dir")
    add_command("load", _load, "raw_dir", "clean_dir", "warehouse_dir").add_argument(
        "--strict", **strict_kwargs
    )
    add_command("append", _append, "raw_dir", "warehouse_dir").add_argument(
        "delivery", type=int
    )
    add_command("release", _release, "warehouse_dir")
    add_command("export", _export, "output_dir", "target_dir").add_argument(
        "tables", nargs="+"
    )
    slice_parser = add_command("slice", _slice, "warehouse_dir")
    slice_parser.add_argument("fact", choices=[fact.name for fact in FACTS])
    slice_parser.add_argument("--fund", type=int, help="the fund's code")
    slice_parser.add_argument("--first-day", type=date.fromisoformat)
    slice_parser.add_argument("--last-day", type=date.fromisoformat)
    slice_parser.add_argument(
        "--type", choices=TRANSACTION_TYPES, help="for transactions only"
    )
    add_command("check", _check, "warehouse_dir")
    report_parser = add_command("report", _report, "warehouse_dir", "output_dir")
    report_parser.add_argument(
        "--format", choices=["parquet", "csv"], default="parquet"
    )
    add_command("sql", _sql, "warehouse_dir", "statement")
    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "query",
        choices=list(discover_queries()),
        metavar="query",
        help="a name that `list` shows",
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument("--output-dir", help="where to keep the result")
    add_command("folders", _print_table_paths, "output_dir")
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, or 1 if the input was rejected."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _list_queries()
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("fundlake").setLevel(logging.INFO)
    try:
        result = args.handler(SparkSession.getActiveSession() or build_session(), args)
    except (ConstraintError, FeedError, FileExistsError, MissingTableError) as error:
        print(f"fundlake: {error}", file=sys.stderr)
        return 1
    if result is not None:
        result.show(args.rows, truncate=60)
    return 0

"""Audit a web shop's billing with Spark."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date
from itertools import groupby

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from tillwatch.plans.audit import CHECK_RESULTS, run_audit
from tillwatch.plans.publishing import Database
from tillwatch.policy import DEFAULT_POLICY, AuditPolicy
from tillwatch.queries.registry import QUERIES
from tillwatch.session import build_session
from tillwatch.sources.store import MissingTableError, Store


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input, print an error message and exit with status 1."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except AnalysisException as error:
        raise SystemExit(f"tillwatch: {str(error).splitlines()[0]}") from error
    except (FileNotFoundError, MissingTableError, ValueError) as error:
        raise SystemExit(f"tillwatch: {error}") from error


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for topic, queries in groupby(QUERIES.items(), key=lambda item: item[1].topic):
        print(topic)
        for name, query in queries:
            print(f"  {name}: {query.purpose}")


def _run(options: argparse.Namespace) -> None:
    """Run a built-in query."""
    if options.query not in QUERIES:
        raise SystemExit(
            f"tillwatch: no query {options.query}; 'tillwatch list' names them"
        )
    query_fn = QUERIES[options.query].run
    query_params = inspect.signature(query_fn).parameters
    kwargs = {}
    for flag, value, param_names in (
        ("--store", options.store_dir, {"store_dir", "model_dir"}),
        ("--date", options.date, {"analysis_date", "cutoff"}),
        ("--strict", options.strict, {"strict"}),
    ):
        if value and param_names.isdisjoint(query_params):
            raise SystemExit(f"tillwatch: {options.query} takes no {flag}")
        if value:
            kwargs.update(dict.fromkeys(param_names.intersection(query_params), value))
    _write_or_show(query_fn(build_session(), options.data, **kwargs), options)


def _audit(options: argparse.Namespace) -> None:
    """Load, validate and report on a CSV delivery."""
    store = Store(build_session(), options.store_dir)
    summary_df = run_audit(
        store, options.input, options.database, options.date, options.policy
    )
    store.read(CHECK_RESULTS).orderBy("check_name").show(truncate=False)
    summary_df.show(truncate=False, vertical=True)


def _sql(options: argparse.Namespace) -> None:
    """Query a store's bronze, silver and gold layers with Spark SQL."""
    store = Store(build_session(), options.store_dir)
    Database(store, options.database, options.policy, options.date).attach()
    store.spark.catalog.setCurrentDatabase(options.database)
    _write_or_show(store.spark.sql(options.statement), options)


def _show(options: argparse.Namespace) -> None:
    """Show a stored table, or list the tables in a store."""
    store = Store(build_session(), options.store_dir)
    if options.table:
        _write_or_show(store.read(options.table), options)
    elif store.names():
        print(*store.names(), sep="\n")
    else:
        raise MissingTableError(f"no tables in {store.path}")


def _compact(options: argparse.Namespace) -> None:
    """Compact a stored table into a single Parquet directory and print its path."""
    store = Store(build_session(), options.store_dir)
    store.compact(options.table)
    print(store.location(options.table))


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _policy(path: str) -> AuditPolicy:
    try:
        return AuditPolicy.from_file(path)
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(error) from error


def _build_parser() -> argparse.ArgumentParser:
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    store_args = argparse.ArgumentParser(add_help=False)
    store_args.add_argument(
        "--store", dest="store_dir", required=True, help="folder of stored tables"
    )

    publish_args = argparse.ArgumentParser(add_help=False)
    publish_args.add_argument(
        "--database", default="tillwatch", help="catalog database to use"
    )
    publish_args.add_argument(
        "--date", type=date.fromisoformat, help="analysis date; default today"
    )
    publish_args.add_argument(
        "--policy", type=_policy, default=DEFAULT_POLICY, help="TOML of thresholds"
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument("query")
    run_parser.add_argument(
        "--data", required=True, help="folder of input tables or CSV files"
    )
    run_parser.add_argument(
        "--store", dest="store_dir", help="folder in which the query stores tables"
    )
    run_parser.add_argument(
        "--date", type=date.fromisoformat, help="analysis date, or a model's cutoff"
    )
    run_parser.add_argument(
        "--strict", action="store_true", help="fail on any schema violation"
    )
    audit_parser = add_command("audit", _audit, store_args, publish_args)
    audit_parser.add_argument("--input", required=True, help="folder of CSV files")
    add_command("sql", _sql, store_args, publish_args, output_args).add_argument(
        "statement"
    )
    add_command("show", _show, store_args, output_args).add_argument("table", nargs="?")
    add_command("compact", _compact, store_args).add_argument("table")
    return parser

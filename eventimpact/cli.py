"""The command line: loads, named queries, ad hoc SQL and the dashboard's tables."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventimpact.catalog import QUERY_AREAS, get_named_queries, get_area_queries
from eventimpact.dataset import Dataset
from eventimpact.errors import InvalidArgumentError, EventImpactError
from eventimpact.plans.loads import LOAD_MODES, run_load
from eventimpact.plans.transform import transform
from eventimpact.reports.adhoc import run_sql
from eventimpact.reports.dashboard import build_race_page
from eventimpact.scratch import temporary_scratch
from eventimpact.settings import build_session
from eventimpact.sources.payloads import filter_payloads
from eventimpact.store import Store
from eventimpact.streaming.stored import list_readable_tables

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

# Query-specific parameters, mapped to the functions that parse their values.
QUERY_PARAMETERS = {
    "season": int,
    "race_name": str,
    "constructor": str,
    "tickers": lambda text: text.split(","),
    "start": date.fromisoformat,
    "end": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventimpact").setLevel(logging.INFO)
    try:
        with temporary_scratch():
            args.handler(args)
    except EventImpactError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _cmd_list(args: Arguments) -> None:
    """List the named queries."""
    for area in QUERY_AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:<32}{inspect.getdoc(query).splitlines()[0]}")


def _load(args: Arguments) -> None:
    """Load the feeds into a store, and update its staging tables and mart."""
    dataset = _build_dataset(args)
    run_load(dataset, args.mode)
    _print_tables(dataset.store)


def _cmd_transform(args: Arguments) -> None:
    """Rebuild the staging tables and the mart from raw tables."""
    dataset = _build_dataset(args)
    transform(dataset.store, dataset.raw_results, dataset.raw_prices, dataset.strict)
    _print_tables(dataset.store)


def _cmd_run(args: Arguments) -> None:
    """Run a named query or job."""
    query = get_named_queries().get(args.name)
    if query is None:
        raise InvalidArgumentError(
            f"there is no query {args.name!r}; 'list' shows the names"
        )
    options = _build_options(args)
    for name, text in args.set:
        if (
            name not in QUERY_PARAMETERS
            or name not in inspect.signature(query).parameters
        ):
            raise InvalidArgumentError(f"{args.name} has no parameter {name!r}")
        try:
            options[name] = QUERY_PARAMETERS[name](text)
        except ValueError as error:
            raise InvalidArgumentError(f"{name} cannot be {text!r}") from error
    if args.every:
        if args.name not in get_area_queries("streaming"):
            raise InvalidArgumentError("--every only applies to streaming jobs")
        options["every"] = args.every
    df = query(build_session(), args.data, **options)
    for column, value in args.where:
        df = df.filter(col(column) == value)
    _write_or_show(df.orderBy(*args.order_by) if args.order_by else df, args)


def _cmd_sql(args: Arguments) -> None:
    """Run SQL over the raw, staging and mart tables and the store's reports."""
    _write_or_show(
        run_sql(_build_dataset(args), args.statement, dict(args.value)), args
    )


def _cmd_page(args: Arguments) -> None:
    """Show the dashboard's tables for one team and race."""
    dataset = _build_dataset(args)
    selection = args.series, args.season, args.team, args.race, args.ticker
    page = build_race_page(
        dataset.saved_mart, dataset.prices, dataset.teams, *selection
    )
    for title, df in page._asdict().items():
        print(title)
        df.show(args.show, truncate=False)


def _cmd_answers(args: Arguments) -> None:
    """Show the current API responses for one endpoint, season and round."""
    dataset = _build_dataset(args)
    payloads = filter_payloads(
        dataset.current_payloads, args.season, args.endpoint, dataset.as_of, args.round
    )
    _write_or_show(payloads.drop("entries"), args)


def _cmd_status(args: Arguments) -> None:
    """Show a store's tables, or the directories referenced only by earlier versions."""
    store = Store(build_session(), args.store)
    if args.unused:
        print(*store.snapshot().unused_folders(), sep="\n")
    else:
        _print_tables(store)


def _build_options(args: Arguments) -> dict[str, object]:
    flags = {"strict": args.strict, "edited_sponsors": args.edited_sponsors}
    return {"store_dir": args.store, "as_of": args.as_of, **flags}


def _build_dataset(args: Arguments) -> Dataset:
    return Dataset(build_session(), args.data, **_build_options(args))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=60)


def _print_tables(store: Store) -> None:
    snapshot = store.snapshot()
    print(f"version {snapshot.version}")
    for table in sorted(list_readable_tables(snapshot), key=lambda table: table.name):
        print(f"  {table.name:<28}{snapshot.read(table).count():>16,} rows")


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _build_parser() -> Parser:
    parser = Parser(prog="eventimpact", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    def add_command(name: str, handler: Callable[[Arguments], None]) -> Parser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    add_command("list", _cmd_list)

    load_parser = _add_input_arguments(add_command("load", _load), needs_store=True)
    load_parser.add_argument("--mode", choices=list(LOAD_MODES), default="incremental")

    _add_input_arguments(add_command("transform", _cmd_transform), needs_store=True)

    run_parser = _add_output_arguments(
        _add_input_arguments(add_command("run", _cmd_run))
    )
    run_parser.add_argument("name")
    run_parser.add_argument(
        "--set", help="give a parameter that this query has", **key_value_kwargs
    )
    run_parser.add_argument(
        "--where", help="keep the rows with this value", **key_value_kwargs
    )
    run_parser.add_argument("--order-by", nargs="+", metavar="COLUMN")
    run_parser.add_argument(
        "--every", help="keep a streaming job running, such as '5 minutes'"
    )

    sql_parser = _add_output_arguments(
        _add_input_arguments(add_command("sql", _cmd_sql))
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--value", help="bind a :NAME marker", **key_value_kwargs)

    page_parser = _add_input_arguments(add_command("page", _cmd_page))
    page_parser.add_argument("--series", required=True)
    page_parser.add_argument("--season", required=True, type=int)
    page_parser.add_argument("--team", required=True, help="the team's id")
    page_parser.add_argument("--race", required=True, help="the race's name")
    page_parser.add_argument("--ticker")
    page_parser.add_argument(
        "--show", type=int, default=30, help="rows to print per table"
    )

    answers_parser = _add_output_arguments(
        _add_input_arguments(add_command("answers", _cmd_answers))
    )
    answers_parser.add_argument("endpoint")
    answers_parser.add_argument("season", type=int)
    answers_parser.add_argument("round", type=int, nargs="?")

    status_parser = add_command("status", _cmd_status)
    status_parser.add_argument("--store", required=True)
    status_parser.add_argument("--unused", action="store_true")
    return parser


def _add_input_arguments(parser: Parser, needs_store: bool = False) -> Parser:
    parser.add_argument("--data", required=True, help="folder of input tables")
    parser.add_argument("--store", required=needs_store, help="folder of the store")
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="yyyy-mm-dd; by default, today"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on bad rows and unknown teams"
    )
    parser.add_argument(
        "--edited-sponsors", action="store_true", help="use the store's merged list"
    )
    return parser


def _add_output_arguments(parser: Parser) -> Parser:
    parser.add_argument("--output", help="write all rows to this new Parquet folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print otherwise")
    return parser

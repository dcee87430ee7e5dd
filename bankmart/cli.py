"""Load, check and query a retail-banking warehouse."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from bankmart import schemas
from bankmart.catalog import get_named_queries, get_query_options
from bankmart.clock import Clock
from bankmart.functions.spellings import SLASH_DATE_FORMATS, DateFormat, respell_dates
from bankmart.models import churn, fraud
from bankmart.operators.integrity import IntegrityError
from bankmart.plans import feed, history, staging
from bankmart.plans.erasure import Erasure
from bankmart.plans.export import FeedExport
from bankmart.plans.gate import strict_load
from bankmart.plans.increments import merge_facts
from bankmart.plans.loads import run_load
from bankmart.plans.normalizing import normalize_dates
from bankmart.plans.refresh import Refresh
from bankmart.plans.replay import QuarantineReplay
from bankmart.plans.subtotals import DailySubtotals
from bankmart.plans.targets import TARGETS
from bankmart.reports.pack import REPORTS, publish_reports
from bankmart.session import build_session
from bankmart.sources.csv import MISSING_TOKENS, CsvFormat, HeaderError
from bankmart.sources.database import Database, MissingSettingsError, embedded_database
from bankmart.sources.tables import Table
from bankmart.streaming.alerts import FraudAlertMatches
from bankmart.streaming.feed import FeedSessions, FeedUpsert, LoginBursts
from bankmart.streaming.inbox import stream_inbox
from bankmart.streaming.transactions import (
    ChannelHourlyTotals,
    FactIngest,
    LatestBalances,
)
from bankmart.warehouse import Warehouse

EXTRACTS = {target.extract.name: target.extract for target in TARGETS.values()}
STREAMS = {
    job.name: job
    for job in (
        FactIngest,
        ChannelHourlyTotals,
        LatestBalances,
        FraudAlertMatches,
        FeedUpsert,
        FeedSessions,
        LoginBursts,
    )
}

_PATTERNS = {"nargs": "+", "default": [], "metavar": "PATTERN"}
_ARGUMENTS = {
    "source": {"help": "a folder of extracts, or one .csv or .parquet extract"},
    "warehouse": {"help": "the folder that holds the stored tables"},
    "folder": {"help": "a warehouse or a folder of extracts"},
    "files": {"help": "a CSV file or a folder of them"},
    "inbox": {"help": "a folder with a subfolder of arriving files per extract"},
    "destination": {"help": "the folder to write to"},
    "erasure_list": {
        "help": "a Parquet table with the customer_id of those to be erased"
    },
    "statement": {"help": "a Spark SQL statement"},
    "table": {"choices": TARGETS},
    "extract": {"choices": EXTRACTS},
    "model": {"choices": ("churn", "fraud")},
    "model_dir": {"help": "the folder of the saved model"},
    "job": {"choices": STREAMS},
    "name": {
        "choices": get_named_queries(),
        "metavar": "name",
        "help": "see the list command",
    },
    "--loaded-at": {
        "type": datetime.fromisoformat,
        "help": "the load time (default: now)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day of ages (default: the load day)",
    },
    "--missing-tokens": {
        "nargs": "*",
        "metavar": "TEXT",
        "help": "CSV text that means null",
    },
    "--no-line-breaks": {
        "action": "store_true",
        "help": "no CSV field has one, so split files",
    },
    "--date-pattern": {
        **_PATTERNS,
        "help": "other forms of dates, in order, such as dd/MM/yyyy",
    },
    "--time-pattern": {
        **_PATTERNS,
        "help": "other forms of times, such as 'M/d/yyyy H:mm'",
    },
    "--merchant-totals": {
        "action": "store_true",
        "help": "also update the merchant totals",
    },
    "--embedded": {
        "action": "store_true",
        "help": "rehearse on an in-process database",
    },
    "--only": {
        "nargs": "+",
        "choices": REPORTS,
        "metavar": "REPORT",
        "help": "default: all",
    },
    "--set": {
        "nargs": "+",
        "default": [],
        "metavar": "OPTION=VALUE",
        "help": "a query's options",
    },
    "--output": {
        "metavar": "FOLDER",
        "help": "store the result as a table instead of showing it",
    },
    "--by-month": {
        "metavar": "COLUMN",
        "help": "store the output by this column's month",
    },
    "--rows": {"type": int, "default": 40, "help": "how many rows to show"},
    "--csv": {
        "action": "store_true",
        "help": "the inbox receives CSV files, not Parquet",
    },
    "--interval": {
        "help": "keep running, as in '1 minute' (default: stop once caught up)"
    },
}
_CSV_OPTIONS = (
    "--missing-tokens",
    "--no-line-breaks",
    "--date-pattern",
    "--time-pattern",
)
_LOAD_ARGUMENTS = ("source", "warehouse", "--loaded-at", "--as-of", *_CSV_OPTIONS)
_RESULT_OPTIONS = ("--output", "--by-month", "--rows")


def _build_csv_format(args: Namespace, default_tokens: Sequence[str] = ()) -> CsvFormat:
    tokens = default_tokens if args.missing_tokens is None else args.missing_tokens
    return CsvFormat(tuple(tokens), line_breaks=not args.no_line_breaks)


def _build_date_formats(args: Namespace) -> list[DateFormat]:
    date_formats = [
        DateFormat(pattern, date_pattern=pattern) for pattern in args.date_pattern
    ]
    return date_formats + [
        DateFormat(pattern, time_pattern=pattern) for pattern in args.time_pattern
    ]


def _get_load_time(args: Namespace) -> datetime:
    return args.loaded_at or Clock.now().loaded_at


def _open_source_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    loaded_at = _get_load_time(args)
    clock = Clock(args.as_of or loaded_at.date(), loaded_at)
    return Warehouse(
        spark, args.source, clock, _build_csv_format(args), _build_date_formats(args)
    )


def _show(df: DataFrame, num_rows: int = 1_000) -> None:
    df.show(num_rows, truncate=False)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        Table(result.sparkSession, args.output, args.by_month).replace(result)
    else:
        _show(result, args.rows)


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Replace a staging table from CSV files."""
    extract = EXTRACTS[args.extract]
    csv_format = _build_csv_format(args, MISSING_TOKENS)
    date_formats = _build_date_formats(args)
    if extract == schemas.FEED:
        _show(
            staging.stage_feed(
                spark, args.files, args.destination, csv_format, date_formats
            )
        )
    else:
        staged = staging.stage_csv(
            spark, args.files, extract, args.destination, csv_format, date_formats
        )
        print(
            json.dumps({"staging_table": extract.name, "rows_staged": staged.count()})
        )


def _normalize_dates(spark: SparkSession, args: Namespace) -> None:
    """Stage a folder's extracts with normalized dates (default input: slash dates, month first)."""
    date_formats = _build_date_formats(args) or SLASH_DATE_FORMATS
    source = Warehouse(
        spark, args.folder, csv_format=_build_csv_format(args), date_forms=date_formats
    )
    _show(normalize_dates(source, args.destination))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace one table from its extract."""
    print(
        json.dumps(
            asdict(
                run_load(
                    TARGETS[args.table],
                    _open_source_warehouse(spark, args),
                    args.warehouse,
                )
            )
        )
    )


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the star schema, enforcing its keys. Repeat --loaded-at to resume a stopped run."""
    refresh = Refresh(_open_source_warehouse(spark, args), args.warehouse)
    refresh.run()
    _show(refresh.summary())


def _validate_and_load(spark: SparkSession, args: Namespace) -> int:
    """Load only the extracts that pass validation. The exit status is 1 if any fail."""
    validation_results = strict_load(
        _open_source_warehouse(spark, args), args.warehouse
    )
    _show(validation_results)
    return 0 if validation_results.filter("NOT passed").isEmpty() else 1


def _merge_facts(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental batch of transactions into the fact table."""
    source = _open_source_warehouse(spark, args)
    _show(
        merge_facts(source.staged(schemas.TRANSACTIONS), args.warehouse, source.clock)
    )


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Repair and load quarantined transactions with slash dates or decimal commas."""
    warehouse = Warehouse(spark, args.warehouse, Clock.at(_get_load_time(args)))
    replay = QuarantineReplay(
        warehouse, _build_date_formats(args) or SLASH_DATE_FORMATS
    )
    replay.run()
    _show(replay.summary().groupBy("outcome").count())


def _erase(spark: SparkSession, args: Namespace) -> int:
    """Erase listed customers. The exit status is 1 while superseded folders await deletion."""
    erasure = Erasure(
        Warehouse(spark, args.warehouse), spark.read.parquet(args.erasure_list)
    )
    _show(erasure.run())
    folders_to_delete = erasure.superseded_copies()
    print(json.dumps({"folders_to_delete": folders_to_delete}))
    return int(bool(folders_to_delete))


def _upsert_feed(spark: SparkSession, args: Namespace) -> None:
    """Merge new payment feed files into the feed table."""
    source = _open_source_warehouse(spark, args)
    upsert = feed.upsert_feed_with_totals if args.merchant_totals else feed.upsert_feed
    upsert(source.staged(schemas.FEED), args.warehouse, source.clock)


def _track_customers(spark: SparkSession, args: Namespace) -> None:
    """Replace the customer dimension, log what changed and extend the customer history."""
    source = _open_source_warehouse(spark, args)
    staged = source.staged(schemas.CUSTOMERS)
    changes = history.reload_customers(staged, args.warehouse, source.clock)
    customers = Warehouse(spark, args.warehouse).customers
    history.merge_history(customers, args.warehouse, source.clock.as_of)
    _show(changes.groupBy("change_type").count())


def _export_feed(spark: SparkSession, args: Namespace) -> None:
    """Export the payment feed to the database configured by the BANKMART_DB_ variables."""
    db_context = (
        embedded_database(spark)
        if args.embedded
        else nullcontext(Database.from_environment())
    )
    with db_context as database:
        source = _open_source_warehouse(spark, args)
        export = FeedExport(source.staged(schemas.FEED), args.warehouse, source.clock)
        export.deliver(database)
        _show(export.summary(database))


def _subtotals(spark: SparkSession, args: Namespace) -> None:
    """Update the stored subtotals used by the daily, branch and channel reports."""
    months = DailySubtotals(Warehouse(spark, args.warehouse)).update()
    print(json.dumps({"months_summed": sorted(months)}))


def _reports(spark: SparkSession, args: Namespace) -> None:
    """Write the standard reports and reconcile them with the fact table."""
    _show(
        publish_reports(Warehouse(spark, args.warehouse), args.destination, args.only)
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query."""
    query = get_named_queries()[args.name]
    parsers = {int: int, str: str, date: date.fromisoformat}
    defaults, options = get_query_options(query), {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        if name not in defaults:
            raise SystemExit(f"{args.name} has no option named {name}")
        options[name] = parsers[type(defaults[name])](raw_value)
    _write_or_show(query(spark, args.folder, **options), args)


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on all labelled rows and save it in a new folder."""
    warehouse = Warehouse(spark, args.folder)
    if args.model == "churn":
        churn.train_and_score(warehouse.churn, args.model_dir)
    else:
        fraud.train(
            fraud.extract_features(warehouse.movements, warehouse.alerts),
            args.model_dir,
        )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score all customers or transactions with a saved model."""
    warehouse = Warehouse(spark, args.folder)
    if args.model == "churn":
        scores = churn.score(warehouse.churn, args.model_dir)
    else:
        scores = fraud.score(
            fraud.extract_features(warehouse.movements, warehouse.alerts),
            args.model_dir,
        )
    _write_or_show(scores, args)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement with the warehouse tables registered as views."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run or resume a streaming job over the files that arrive in an inbox."""
    job = STREAMS[args.job](spark, args.warehouse)
    if args.csv and isinstance(job, FeedUpsert):
        raise SystemExit(
            f"{job.name} needs numbered lines; load CSV files with upsert-feed"
        )
    csv_format = _build_csv_format(args) if args.csv else None

    def read_source_stream(extract: schemas.Extract) -> DataFrame:
        raw_stream = stream_inbox(
            spark, f"{args.inbox}/{extract.name}", extract, csv_format=csv_format
        )
        return respell_dates(raw_stream, extract, _build_date_formats(args))

    job.start(
        *map(read_source_stream, job.sources), interval=args.interval
    ).awaitTermination()


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "stage": (_stage, ("extract", "files", "destination", *_CSV_OPTIONS)),
    "normalize-dates": (_normalize_dates, ("folder", "destination", *_CSV_OPTIONS)),
    "load": (_load, ("table", *_LOAD_ARGUMENTS)),
    "refresh": (_refresh, _LOAD_ARGUMENTS),
    "gate": (_validate_and_load, _LOAD_ARGUMENTS),
    "merge-facts": (_merge_facts, _LOAD_ARGUMENTS),
    "replay": (
        _replay,
        ("warehouse", "--loaded-at", "--date-pattern", "--time-pattern"),
    ),
    "erase": (_erase, ("warehouse", "erasure_list")),
    "upsert-feed": (_upsert_feed, (*_LOAD_ARGUMENTS, "--merchant-totals")),
    "track-customers": (_track_customers, _LOAD_ARGUMENTS),
    "export-feed": (_export_feed, (*_LOAD_ARGUMENTS, "--embedded")),
    "subtotals": (_subtotals, ("warehouse",)),
    "reports": (_reports, ("warehouse", "destination", "--only")),
    "query": (_query, ("name", "folder", "--set", *_RESULT_OPTIONS)),
    "train": (_train, ("model", "folder", "model_dir")),
    "score": (_score, ("model", "folder", "model_dir", *_RESULT_OPTIONS)),
    "sql": (_sql, ("warehouse", "statement", *_RESULT_OPTIONS)),
    "stream": (
        _stream,
        ("job", "inbox", "warehouse", "--interval", "--csv", *_CSV_OPTIONS),
    ),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="bankmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            options = (
                f"[{option}={default}]"
                for option, default in get_query_options(query).items()
            )
            print(f"{name:<31}{query.__doc__}", *options)
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bankmart").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    try:
        return handler(spark or build_session(), args) or 0
    except (
        FileNotFoundError,
        HeaderError,
        IntegrityError,
        MissingSettingsError,
    ) as exc:
        raise SystemExit(f"bankmart {args.command}: {exc}") from exc

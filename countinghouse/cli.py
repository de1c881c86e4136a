"""Load, check and query a retail bank's data warehouse."""

import logging
import sys
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from countinghouse.catalog import MAINTAINED_TABLES, REPORTS
from countinghouse.incremental import accounts, history, orphans, star, transactions
from countinghouse.incremental.changes import store_changes
from countinghouse.marts.views import publish_tables, publish_to_catalog, publish_views
from countinghouse.plans import loads
from countinghouse.plans.refresh import refresh as refresh_warehouse
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality import gate as gates
from countinghouse.quality.feeds import ingest_valid_files
from countinghouse.quality.reconciliation import reconcile_transactions
from countinghouse.schema import ENTITIES
from countinghouse.session import session_builder
from countinghouse.sources.landed import read_landed, stream_landed
from countinghouse.sources.store import NotLoaded, TableStore
from countinghouse.streaming import (
    branch_totals,
    customer_activity,
    feed_landing,
    quality_monitor,
)

TRANSACTION_STREAMS = {
    "branch-totals": branch_totals.start_branch_totals,
    "customer-activity": customer_activity.start_customer_activity,
    "quality-monitor": quality_monitor.start_quality_monitor,
}
UPSERT_TABLES = (
    transactions.CLEAN_TRANSACTIONS,
    accounts.CURRENT_ACCOUNTS,
    branch_totals.LEDGER,
    customer_activity.LEDGER,
)
MAX_DISPLAY_ROWS = 100


def _open(spark: SparkSession, store: str | None, landed: str | None) -> Warehouse:
    """Open a warehouse from `store` or `landed`. If both are given, `landed` supplies the bronze layer."""
    if store is None and landed is None:
        raise SystemExit("error: name a --store, a --landed folder or both")
    if store is None:
        return Warehouse.over_landed(
            spark, landed, date.today(), numbered=["CustomerKey", "BranchKey"]
        )
    wh = Warehouse.open(TableStore(spark, store))
    return (
        Warehouse.over_landed(spark, landed, wh.as_of).reading(wh.stored)
        if landed
        else wh
    )


def _write_or_show(df: DataFrame, output: str | None = None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _print_summary(result: gates.Verdict) -> None:
    result.raise_if_failed()
    print(result.summary)


def refresh(
    spark: SparkSession,
    store: str,
    extracts: str,
    as_of: date,
    multiline: list[str],
    date_formats: list[str],
) -> None:
    """Rebuild all three layers from the CSV extracts, then apply the quality gate."""
    _print_summary(
        refresh_warehouse(
            TableStore(spark, store), extracts, as_of, multiline, date_formats
        )
    )


def load_bronze(
    spark: SparkSession, store: str, extracts: str, multiline: list[str]
) -> None:
    """Ingest the six CSV extracts into the bronze layer."""
    loads.load_bronze(TableStore(spark, store), extracts, multiline)


def load_silver(
    spark: SparkSession, store: str, landed: str | None, date_formats: list[str]
) -> None:
    """Clean the stored bronze layer, or landed raw tables, into the silver layer."""
    table_store = TableStore(spark, store)
    source = (
        Warehouse.over_landed(spark, landed)
        if landed
        else loads.open_stored_layer(table_store, "bronze")
    )
    loads.load_silver(table_store, source, date_formats=date_formats)


def load_gold(spark: SparkSession, store: str, as_of: date) -> None:
    """Build the star schema from the stored silver layer."""
    table_store = TableStore(spark, store)
    loads.load_gold(table_store, loads.open_stored_layer(table_store, "silver", as_of))


def update_gold(spark: SparkSession, store: str, as_of: date) -> None:
    """Update the star schema from the stored silver layer, preserving existing surrogate keys."""
    table_store = TableStore(spark, store)
    star.update_gold(table_store, loads.open_stored_layer(table_store, "silver", as_of))


def changes(spark: SparkSession, store: str, output: str | None) -> None:
    """List the rows inserted, updated and deleted by the last gold load."""
    table_store = TableStore(spark, store)
    current = Warehouse.open(table_store)
    _write_or_show(
        store_changes(
            table_store,
            Warehouse.open(table_store, current.stored.version - 1),
            current,
        ),
        output,
    )


def publish(spark: SparkSession, store: str, prefix: str | None) -> None:
    """Republish the loaded warehouse to the Spark catalog. A new prefix also applies to future loads."""
    publish_to_catalog(TableStore(spark, store), prefix)


def gate(spark: SparkSession, store: str, landed: str | None) -> None:
    """Run the ten data quality checks on the loaded warehouse."""
    _print_summary(gates.run_warehouse_gate(_open(spark, store, landed)))


def source_gate(spark: SparkSession, landed: str) -> None:
    """Run key, referential integrity and range checks on landed raw tables."""
    _print_summary(gates.source_gate(Warehouse.over_landed(spark, landed)))


def report(
    spark: SparkSession,
    name: str,
    store: str | None,
    landed: str | None,
    output: str | None,
) -> None:
    """Run a view, business question, quality report or model."""
    _write_or_show(REPORTS[name](_open(spark, store, landed)), output)


def sql(
    spark: SparkSession,
    statement: str,
    store: str,
    landed: str | None,
    output: str | None,
) -> None:
    """Run a Spark SQL query on the loaded warehouse's tables and views."""
    wh = _open(spark, store, landed)
    publish_tables(wh)
    publish_views(wh)
    _write_or_show(spark.sql(statement), output)


def reconcile(spark: SparkSession, store: str, landed: str, output: str | None) -> None:
    """Reconcile raw transactions against the fact table and store the rejected rows."""
    _write_or_show(
        reconcile_transactions(
            Warehouse.over_landed(spark, landed), TableStore(spark, store)
        ),
        output,
    )


def land_feeds(
    spark: SparkSession, store: str, landed: str, output: str | None
) -> None:
    """Ingest the transaction files that contain no invalid lines."""
    _write_or_show(
        ingest_valid_files(
            read_landed(spark, landed, "feed_lines"), TableStore(spark, store)
        ),
        output,
    )


def merge_transactions(spark: SparkSession, store: str, landed: str) -> None:
    """Merge new transaction batches into the clean transaction table."""
    wh = Warehouse.over_landed(spark, landed)
    transactions.load_new_transactions(
        TableStore(spark, store), wh.bronze("transactions"), wh.ids("accounts")
    )


def update_accounts(spark: SparkSession, store: str, landed: str) -> None:
    """Apply new account updates to the current accounts and to their history."""
    initial_accounts = Warehouse.over_landed(spark, landed).silver("accounts")
    updates = read_landed(spark, landed, "raw_account_updates")
    accounts.upsert_accounts(TableStore(spark, store), initial_accounts, updates)
    history.update_history(TableStore(spark, store), initial_accounts, updates)


def recover_orphans(
    spark: SparkSession, store: str, landed: str, output: str | None
) -> None:
    """Add late-arriving accounts and their orphaned transactions to the loaded warehouse."""
    updates = read_landed(spark, landed, "raw_account_updates")
    _write_or_show(
        orphans.recover_orphan_transactions(TableStore(spark, store), updates), output
    )


def stream_feeds(
    spark: SparkSession, store: str, inbox: str, every: str | None
) -> None:
    """Ingest transaction file lines as they arrive in the inbox."""
    lines = stream_landed(spark, inbox, "feed_lines")
    feed_landing.start_feed_landing(
        lines, TableStore(spark, store), every
    ).awaitTermination()


def stream(
    spark: SparkSession,
    job: str,
    store: str,
    inbox: str,
    landed: str,
    every: str | None,
) -> None:
    """Run a streaming job that updates a table from raw transactions arriving in the inbox."""
    stream_df = stream_landed(spark, inbox, "raw_transactions")
    wh = Warehouse.over_landed(spark, landed)
    TRANSACTION_STREAMS[job](
        stream_df, wh, TableStore(spark, store), every
    ).awaitTermination()


def show(spark: SparkSession, table: str, store: str, output: str | None) -> None:
    """Read a table maintained by an incremental or streaming job."""
    _write_or_show(MAINTAINED_TABLES[table](TableStore(spark, store)), output)


def compact(spark: SparkSession, store: str) -> None:
    """Compact the upsert tables and list the folders that the latest load no longer references."""
    table_store = TableStore(spark, store)
    with table_store.load() as load:
        for table in UPSERT_TABLES:
            if table.name in load:
                table.compact(load)
    print(*table_store.superseded_folders(keep_from=load.version), sep="\n")


ARGUMENTS = {
    "name": {"choices": REPORTS, "metavar": "NAME", "help": "one of: %(choices)s"},
    "statement": {
        "help": "a SELECT over bronze_<entity>, silver_<entity>, the gold tables and the views"
    },
    "table": {
        "choices": MAINTAINED_TABLES,
        "metavar": "TABLE",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": TRANSACTION_STREAMS},
    "--store": {"help": "folder of the stored tables"},
    "--extracts": {"help": "folder of the <entity>.csv extracts"},
    "--landed": {"help": "folder of landed raw_<entity>.parquet tables"},
    "--inbox": {"help": "folder in which Parquet files arrive"},
    "--as-of": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "day for ages and tenure (today)",
    },
    "--multiline": {
        "nargs": "+",
        "choices": ENTITIES,
        "default": [],
        "help": "extracts with quoted line breaks",
    },
    "--date-formats": {
        "nargs": "+",
        "default": [],
        "help": "further date formats, such as d/M/yy",
    },
    "--prefix": {"help": "text to put before each schema's name"},
    "--every": {
        "help": "keep running at this interval, such as '1 minute', instead of stopping when caught up"
    },
    "--output": {
        "help": f"new folder for the whole result as Parquet, instead of printing {MAX_DISPLAY_ROWS} rows"
    },
}
# Maps each command to its (required, optional) arguments.
COMMANDS: dict[Callable[..., None], tuple[str, str]] = {
    refresh: ("--store --extracts", "--as-of --multiline --date-formats"),
    load_bronze: ("--store --extracts", "--multiline"),
    load_silver: ("--store", "--landed --date-formats"),
    load_gold: ("--store", "--as-of"),
    update_gold: ("--store", "--as-of"),
    changes: ("--store", "--output"),
    publish: ("--store", "--prefix"),
    gate: ("--store", "--landed"),
    source_gate: ("--landed", ""),
    report: ("name", "--store --landed --output"),
    sql: ("statement --store", "--landed --output"),
    reconcile: ("--store --landed", "--output"),
    land_feeds: ("--store --landed", "--output"),
    merge_transactions: ("--store --landed", ""),
    update_accounts: ("--store --landed", ""),
    recover_orphans: ("--store --landed", "--output"),
    stream_feeds: ("--store --inbox", "--every"),
    stream: ("job --store --inbox --landed", "--every"),
    show: ("table --store", "--output"),
    compact: ("--store", ""),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="countinghouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for func, (required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            func.__name__.replace("_", "-"), help=func.__doc__, description=func.__doc__
        )
        subparser.set_defaults(run=func)
        for argument in (*required.split(), *optional.split()):
            subparser.add_argument(argument, **ARGUMENTS[argument]).required = (
                argument in required.split()
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Print a single error message and return exit code 1 if a load or quality gate fails."""
    args = vars(_build_parser().parse_args(argv))
    func = args.pop("run")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("countinghouse").setLevel(logging.INFO)
    try:
        func(session_builder(f"countinghouse {func.__name__}").getOrCreate(), **args)
    except (loads.LoadError, gates.GateFailure, NotLoaded) as error:
        print(f"error: {error.args[0]}", file=sys.stderr)
        return 1
    return 0

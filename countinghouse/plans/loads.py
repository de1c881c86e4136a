"""Load the bronze, silver and gold layers. Each load replaces its tables atomically, so it is safe to rerun."""

import logging
import time
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.marts.views import publish_to_catalog, materialize_views
from countinghouse.operators.constraints import conform_to_schema, require_primary_key
from countinghouse.plans.gold import KEY_DEPENDENCIES, RECORD_ID
from countinghouse.plans.late_accounts import post_late_accounts
from countinghouse.plans.silver import get_rejected_rows
from countinghouse.plans.warehouse import (
    DEFAULT_AS_OF,
    GOLD_LOAD,
    LATE_ACCOUNTS,
    Warehouse,
)
from countinghouse.schema import ENTITIES, GOLD_SCHEMAS, GOLD_SOURCES, SILVER_SCHEMAS
from countinghouse.session import run_in_parallel
from countinghouse.sources.extracts import read_extract
from countinghouse.sources.store import Load, NotLoaded, TableStore

log = logging.getLogger(__name__)

LOAD_TIME = "dwh_create_date"


class LoadError(RuntimeError):
    """Raised when a table fails to load. No table in its layer is published."""


@contextmanager
def _track_table_load(table: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        error_summary = "\n".join(
            line for line in str(error).splitlines() if not line.startswith("\t")
        )
        raise LoadError(f"could not load {table}: {error_summary}") from error
    log.info("wrote %s in %.1f s", table, time.monotonic() - start_time)


def open_stored_layer(
    store: TableStore, layer: str, as_of: date = DEFAULT_AS_OF
) -> Warehouse:
    """Open a warehouse over only the stored "bronze" or "silver" layer, as the source for the next layer."""
    snapshot = store.snapshot()
    table_names = [f"{layer}.{entity}" for entity in ENTITIES]
    missing = [name for name in table_names if name not in snapshot]
    if missing:
        raise NotLoaded(
            f"load the {layer} layer first: {store.location} lacks {', '.join(missing)}"
        )
    return Warehouse(store.spark, {name: snapshot[name] for name in table_names}, as_of)


def with_load_time(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Add the wall-clock load timestamp, which defaults to the current UTC time."""
    timestamp = (loaded_at or datetime.now(UTC)).replace(tzinfo=None)
    return df.withColumn(LOAD_TIME, F.lit(timestamp.isoformat()).cast("timestamp_ntz"))


def load_bronze(
    store: TableStore, extracts: str, multiline: Collection[str] = ()
) -> None:
    """Ingest the six CSV extracts in the `extracts` directory into `bronze.<entity>`, unchanged.

    `multiline` lists the entities whose quoted values contain line breaks.
    """

    def ingest_extract(entity: str) -> None:
        with _track_table_load(f"bronze.{entity}"):
            raw_df = read_extract(
                store.spark, extracts, ENTITIES[entity], entity in multiline
            )
            load.replace(f"bronze.{entity}", raw_df)

    with store.load() as load:
        run_in_parallel(store.spark, ingest_extract, ENTITIES)


def load_silver(
    store: TableStore,
    source: Warehouse,
    entities: Collection[str] = ENTITIES,
    loaded_at: datetime | None = None,
    date_formats: Sequence[str] = (),
) -> None:
    """Clean the bronze tables of `source` into `silver.<entity>`; rows without an id go to `rejected.<entity>`.

    All rows share one load timestamp. Primary keys are validated on the written data before anything is published.
    Dates that match no standard format fall back to `date_formats`; see `functions.dates.parse_format`.
    """
    source = Warehouse(
        source.spark, source.stored, date_formats=date_formats or source.date_formats
    )
    loaded_at = loaded_at or datetime.now(UTC)

    def write_table(table: str) -> None:
        layer, entity = table.split(".")
        with _track_table_load(table):
            if layer == "rejected":
                rejected_df = get_rejected_rows(source.bronze(entity), ENTITIES[entity])
                load.replace(table, with_load_time(rejected_df, loaded_at))
            else:
                clean_df = with_load_time(
                    conform_to_schema(
                        source.whole_silver(entity), SILVER_SCHEMAS[entity]
                    ),
                    loaded_at,
                )
                require_primary_key(
                    load.replace(table, clean_df), ENTITIES[entity].id_column
                )

    with store.load() as load:
        run_in_parallel(
            store.spark,
            write_table,
            [
                f"{layer}.{name}"
                for layer in ("silver", "rejected")
                for name in entities
            ],
        )


def load_gold(
    store: TableStore, source: Warehouse, tables: Collection[str] = GOLD_SCHEMAS
) -> None:
    """Build each `gold.<table>` and the dimensions it references from the silver tables of `source`.

    Each table looks up its keys in the dimensions written before it. The date dimension is only populated if missing
    or empty. If the load covers the full star schema, `Warehouse.open` and the catalog views switch to the new version.
    """
    build_gold(
        store,
        source,
        tables,
        lambda load, wh, table: write_gold_table(load, table, wh.identified(table)),
    )


def build_gold(
    store: TableStore,
    source: Warehouse,
    tables: Collection[str],
    build_table: Callable[[Load, Warehouse, str], None],
) -> None:
    """Orchestrate a gold load. `build_table` writes one table, given a warehouse with the dimensions written so far."""

    def write_table(wh: Warehouse, table: str) -> None:
        with _track_table_load(f"gold.{table}"):
            if table == "dim_date":
                load.fill_if_empty(
                    "gold.dim_date",
                    conform_to_schema(wh.gold(table), GOLD_SCHEMAS[table]),
                )
            else:
                build_table(load, wh, table)

    written: dict[str, DataFrame] = {}
    with store.load() as load:
        for level_tables in _group_by_dependency_level(tables):
            run_in_parallel(
                store.spark, partial(write_table, source.reading(written)), level_tables
            )
            written = written | {
                f"gold.{table}": load[f"gold.{table}"] for table in level_tables
            }
        if LATE_ACCOUNTS in load and "gold.fact_transactions" in written:
            post_late_accounts(load, source)
        if has_all_tables := len(written) == len(GOLD_SCHEMAS):
            publish_gold(load, source)
    if has_all_tables:
        publish_to_catalog(store)


def write_gold_table(load: Load, table: str, df: DataFrame) -> None:
    """Write a gold table. If its schema omits the source id, expose `record_id` only in `identified.<table>`."""
    if GOLD_SOURCES[table].id_column in GOLD_SCHEMAS[table]:
        load.replace(f"gold.{table}", conform_to_schema(df, GOLD_SCHEMAS[table]))
    else:
        load.replace(
            f"gold.{table}",
            conform_to_schema(df, {**GOLD_SCHEMAS[table], RECORD_ID: "string"}),
        )
        load.narrow(f"gold.{table}", GOLD_SCHEMAS[table], whole=f"identified.{table}")


def publish_gold(load: Load, source: Warehouse) -> None:
    """Materialize the reporting views for a load with the full star schema, and mark it as current for readers."""
    with _track_table_load("the reporting views"):
        materialize_views(
            load,
            source.reading(
                {
                    name: load[name]
                    for name in load
                    if name.startswith(("gold.", "late."))
                }
            ),
        )
    load.progress[GOLD_LOAD] = {
        "version": load.version,
        "as_of": source.as_of.isoformat(),
    }


def _group_by_dependency_level(tables: Collection[str]) -> list[set[str]]:
    """Group the tables and their transitive key dependencies into levels that depend only on earlier levels."""
    dependencies = {
        dimension for table in tables for dimension in KEY_DEPENDENCIES.get(table, ())
    }
    upstream_levels = _group_by_dependency_level(dependencies) if dependencies else []
    return [*upstream_levels, set(tables).difference(*upstream_levels)]

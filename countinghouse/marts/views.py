"""Publish warehouse tables and reports as views for `spark.sql`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from countinghouse.marts.complaints import complaint_analysis
from countinghouse.marts.customers import customer_summary
from countinghouse.marts.loans import loan_performance
from countinghouse.marts.transactions import branch_performance
from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES, GOLD_SCHEMAS
from countinghouse.session import run_in_parallel
from countinghouse.sources.store import Load, TableStore

# Key in the store's progress metadata that records the catalog prefix it was published under.
CATALOG_PREFIX = "catalog_prefix"
LAYERS = ("bronze", "silver", "gold")
VIEWS = {
    "customer_summary": customer_summary,
    "branch_performance": branch_performance,
    "loan_performance": loan_performance,
    "complaint_analysis": complaint_analysis,
}


def publish_view(wh: Warehouse, name: str) -> DataFrame:
    """Register the named report over this warehouse as a temp view and return it. No data is materialized."""
    view = VIEWS[name](wh)
    view.createOrReplaceTempView(name)
    return view


def publish_views(wh: Warehouse) -> None:
    """Publish all four reporting views over the same load."""
    for name in VIEWS:
        publish_view(wh, name)


def publish_tables(wh: Warehouse) -> None:
    """Register every table as a temp view: `bronze_<entity>`, `silver_<entity>` and unprefixed gold tables."""
    for entity in ENTITIES:
        wh.bronze(entity).createOrReplaceTempView(f"bronze_{entity}")
        wh.silver(entity).createOrReplaceTempView(f"silver_{entity}")
    for table in GOLD_SCHEMAS:
        wh.gold(table).createOrReplaceTempView(table)


def materialize_views(load: Load, wh: Warehouse) -> None:
    """Materialize the four reporting views in the same load as their source data."""
    run_in_parallel(
        load.spark, lambda name: load.replace(f"report.{name}", VIEWS[name](wh)), VIEWS
    )


def publish_to_catalog(store: TableStore, prefix: str | None = None) -> None:
    """Publish the last complete load to all sessions that share the catalog, such as BI tool sessions.

    The schemas `<prefix>bronze`, `<prefix>silver` and `<prefix>gold` get one view per stored table. The four reporting
    views are in gold, and in the default schema as `<prefix><name>`. An explicit `prefix` is saved for later loads.

    All views select from `<prefix>gold.current_load` instead of storage paths. Replacing that view switches them
    atomically, so an interrupted publish never mixes loads. Catalyst prunes it to the requested table.
    """
    if prefix is not None:
        with store.load() as load:
            load.progress[CATALOG_PREFIX] = prefix
    prefix = store.snapshot().progress.get(CATALOG_PREFIX, store.catalog_prefix)
    if prefix is None:
        return
    spark = store.spark
    stored = Warehouse.open(store).stored
    view_to_table = {
        f"{prefix}{name}": name for name in stored if name.split(".")[0] in LAYERS
    }
    for name in VIEWS:
        view_to_table[f"{prefix}gold.{name}"] = view_to_table[
            f"default.{prefix}{name}"
        ] = f"report.{name}"

    for layer in LAYERS:
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION '{store.location}/schemas/{layer}'"
        )
    base_view = f"{prefix}gold.current_load"
    table_paths = {name: stored.folders(name) for name in view_to_table.values()}
    schemas = {name: stored[name].schema for name in table_paths}
    row_types = {name: f"STRUCT<{schemas[name].toDDL()}>" for name in table_paths}
    select_lists = {
        name: _build_select_list(name, row_types, schemas[name].names)
        for name in table_paths
    }
    queries = [
        f"{select_lists[name]} FROM parquet.`{path}`"
        for name in table_paths
        for path in table_paths[name]
    ]
    alter_ddl = f"ALTER VIEW {base_view} AS {' UNION ALL '.join(queries)}"
    create_ddls = [
        f"CREATE VIEW {view} AS SELECT {_table_to_column_name(name)}.* FROM {base_view} WHERE table_name = '{name}'"
        for view, name in view_to_table.items()
        if not spark.catalog.tableExists(view)
    ]
    # On first publish, define the views over a stub so Spark does not list every folder for each view.
    stub_ddl = f"CREATE VIEW {base_view} AS {_build_select_list(None, row_types)}"
    for ddl in (
        [alter_ddl, *create_ddls]
        if spark.catalog.tableExists(base_view)
        else [stub_ddl, *create_ddls, alter_ddl]
    ):
        spark.sql(ddl)
    for name in VIEWS:
        # A temp view with the same name would shadow the catalog view and keep serving an older load.
        spark.catalog.dropTempView(f"{prefix}{name}")


def _table_to_column_name(table: str) -> str:
    return table.replace(".", "_")


def _build_select_list(
    table: str | None, row_types: dict[str, str], columns: Sequence[str] = ()
) -> str:
    """Build a SELECT clause with the table name, its row as a struct, and a null struct for every other table."""
    values = dict.fromkeys(row_types, "NULL") | {table: f"struct({', '.join(columns)})"}
    struct_exprs = [
        f"CAST({values[name]} AS {row_types[name]}) AS {_table_to_column_name(name)}"
        for name in row_types
    ]
    name = (
        f"'{table}'"
        if table
        else "string(raise_error('the warehouse has not been published yet'))"
    )
    return f"SELECT {name} AS table_name, {', '.join(struct_exprs)}"

"""Nightly refresh: load CSV extracts into bronze, silver, gold and the reporting views, then run the quality gate."""

from collections.abc import Collection, Sequence
from datetime import date

from countinghouse.plans.loads import (
    load_bronze,
    load_gold,
    load_silver,
    open_stored_layer,
)
from countinghouse.plans.warehouse import Warehouse
from countinghouse.quality.gate import Verdict, run_warehouse_gate
from countinghouse.sources.store import TableStore


def refresh(
    store: TableStore,
    extracts: str,
    as_of: date,
    multiline: Collection[str] = (),
    date_formats: Sequence[str] = (),
) -> Verdict:
    """Rebuild each layer from its stored upstream layer and return the quality gate result.

    A failed load raises `LoadError`. `Warehouse.open` and the catalog views continue to serve the previous
    refresh until the new gold layer is complete.
    """
    load_bronze(store, extracts, multiline)
    load_silver(store, open_stored_layer(store, "bronze"), date_formats=date_formats)
    load_gold(store, open_stored_layer(store, "silver", as_of))
    return run_warehouse_gate(Warehouse.open(store))

"""A retail bank's data warehouse on PySpark: from messy extracts to a tested star schema and its reports."""

from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.store import TableStore

__all__ = ["TableStore", "Warehouse"]

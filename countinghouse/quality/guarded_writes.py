"""All-or-nothing table writes that enforce primary key and column width constraints."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from countinghouse.operators.aggregate import prepend_literal_columns, union_by_name
from countinghouse.operators.constraints import check_constraints
from countinghouse.schema import Entity
from countinghouse.session import run_in_parallel
from countinghouse.sources.scratch import create_local_dataframe
from countinghouse.sources.store import TableStore


@dataclass(frozen=True)
class WriteCandidate:
    """Rows to validate before they overwrite the table `<layer>.<entity>`."""

    layer: str
    entity: Entity
    rows: DataFrame

    def check(self) -> DataFrame:
        """Validate the primary key and string column widths, returning a single result row."""
        string_columns = {
            name for name, spark_type in self.rows.dtypes if spark_type == "string"
        }
        widths = {
            name: width
            for name, width in self.entity.widths.items()
            if name in string_columns
        }
        result_df = check_constraints(self.rows, self.entity.id_column, widths)
        return prepend_literal_columns(
            result_df, layer=self.layer, entity=self.entity.name
        )


def replace_if_valid(
    store: TableStore, candidates: Sequence[WriteCandidate]
) -> DataFrame:
    """Validate all candidates, write those that pass, and return one result row per candidate."""
    checks_df = union_by_name(candidate.check() for candidate in candidates)
    results = checks_df.collect()
    accepted_tables = {(row.layer, row.entity) for row in results if row.accepted}
    with store.load() as load:
        run_in_parallel(
            store.spark,
            lambda candidate: load.replace(
                f"{candidate.layer}.{candidate.entity.name}", candidate.rows
            ),
            [
                candidate
                for candidate in candidates
                if (candidate.layer, candidate.entity.name) in accepted_tables
            ],
        )
    return create_local_dataframe(store.spark, results, checks_df.schema)

"""Incremental processing of a landed table's daily deliveries, checkpointed per job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import union_by_name, sum_measures, aggregate_by
from countinghouse.operators.joins import bloom_prefilter
from countinghouse.sources.files import file_versions
from countinghouse.sources.scratch import materialize, create_scratch_folder
from countinghouse.sources.store import Load, TableStore

DEFAULT_LOADS = 3


def process_new_deliveries(
    store: TableStore,
    job_name: str,
    raw: DataFrame,
    process_batch: Callable[[Load, DataFrame], None],
    loads: int = DEFAULT_LOADS,
) -> None:
    """Pass new deliveries of `raw` to `process_batch`, oldest first, split evenly into at most `loads` batches.

    A delivery is the rows of one `extract_date` in files that no completed run has read. Each load is committed
    with the checksums of its deliveries, so an interrupted job resumes after its last load, and out-of-order or
    modified deliveries are detected. A job's first run performs one load even if the input is empty, to create
    its tables.
    """
    progress = store.snapshot().progress
    files_key = f"{job_name} files"
    files = file_versions(raw)
    processed_files = set(progress.get(files_key, []))
    if processed_files & files.keys():
        raw = raw.filter(
            F.col("_metadata.file_name").isin(
                [files[version] for version in files.keys() - processed_files]
            )
        )

    stored_checksums = progress.get(job_name)
    checksums = _compute_delivery_checksums(raw)
    pending_dates = sorted(
        day
        for day, checksum in checksums.items()
        if (stored_checksums or {}).get(day) != checksum
    )
    loads = max(min(loads, len(pending_dates)), 1 if stored_checksums is None else 0)
    date_groups = [
        pending_dates[
            i * len(pending_dates) // loads : (i + 1) * len(pending_dates) // loads
        ]
        for i in range(loads)
    ]
    for days, batch in zip(
        date_groups, _split_by_date_group(raw, date_groups), strict=True
    ):
        with store.load() as load:
            process_batch(load, batch)
            load.progress.setdefault(job_name, {}).update(
                {day: checksums[day] for day in days}
            )
    if files:
        with store.load() as load:
            load.progress[files_key] = sorted(files)


def _compute_delivery_checksums(raw: DataFrame) -> dict[str, str]:
    """Compute an order-independent checksum per extract date from the row count and the sum of row hashes."""
    row_hash = F.xxhash64(*raw.columns, *map(F.isnull, raw.columns)).cast("decimal(28)")
    checksum = F.concat_ws(" ", F.count("*"), F.sum(row_hash))
    return dict(
        raw.groupBy(F.col("extract_date").cast("string")).agg(checksum).collect()
    )


def _split_by_date_group(
    raw: DataFrame, date_groups: list[list[str]]
) -> list[DataFrame]:
    """Return one DataFrame per date group. Multiple groups are partitioned to disk in one pass to avoid rescans."""

    def build_date_filter(days: list[str]) -> str:
        return f"""extract_date IN ({", ".join(f"DATE'{day}'" for day in days) or "NULL"})"""

    if len(date_groups) < 2:
        return [raw.filter(build_date_filter(days)) for days in date_groups]
    folder = f"{create_scratch_folder(raw.sparkSession)}/deliveries"
    group_index = F.coalesce(
        *(
            F.when(F.expr(build_date_filter(days)), group_index)
            for group_index, days in enumerate(date_groups)
        )
    )
    raw.withColumn("load", group_index).dropna(subset="load").write.partitionBy(
        "load"
    ).parquet(folder)
    reader = raw.sparkSession.read.schema(raw.schema)
    return [
        reader.parquet(f"{folder}/load={group_index}")
        for group_index in range(len(date_groups))
    ]


def quarantine_rows(load: Load, table: str, rejected: DataFrame) -> None:
    """Append rejected raw rows to a quarantine table, skipping those written by an earlier load of the same delivery.

    Identical rows are stored once, with their count in `copies`.
    """
    deltas = [rejected.withColumn("copies", F.lit(1))]
    if table in load:
        deltas = [materialize(deltas[0])]
        deltas.append(
            bloom_prefilter(load[table], "row_no", deltas[0]).withColumn(
                "copies", -F.col("copies")
            )
        )
    load.append(
        table,
        aggregate_by(
            union_by_name(deltas), *rejected.columns, **sum_measures("copies")
        ).filter("copies > 0"),
    )

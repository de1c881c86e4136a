"""Tests for loading layers from CSV extracts, including failure handling. All extracts are synthetic."""

from collections import Counter
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pytest

from countinghouse.marts.views import VIEWS
from countinghouse.plans import loads
from countinghouse.plans.gold import calendar
from countinghouse.plans.load_reports import bronze_report, build_refresh_report
from countinghouse.plans.queries import load_extra_date_formats
from countinghouse.plans.refresh import refresh
from countinghouse.plans.warehouse import DEFAULT_AS_OF, Warehouse
from countinghouse.quality.reconciliation import mart_consistency, published_view_totals
from countinghouse.schema import BRANCHES, ENTITIES, GOLD_SCHEMAS, SILVER_SCHEMAS
from countinghouse.sources.extracts import MalformedExtractError, read_extract
from countinghouse.sources.store import NotLoaded, TableStore
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_dirty_bank_data,
    make_warehouse,
    make_clean_bank_data,
    write_extracts,
    write_landed,
)


def with_empty_as_null(tables):
    return {
        table: [
            {name: None if value == "" else value for name, value in row.items()}
            for row in rows
        ]
        for table, rows in tables.items()
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> TableStore:
    base_dir = tmp_path_factory.mktemp("refreshed")
    store = TableStore(spark, base_dir / "store", catalog_prefix="messy_")
    assert refresh(
        store,
        write_extracts(base_dir, make_dirty_bank_data()),
        DEFAULT_AS_OF,
        multiline=ENTITIES,
    ).passed
    return store


@pytest.mark.parametrize("entity", ENTITIES)
def test_bronze_preserves_raw_values(refreshed, entity):
    columns = ENTITIES[entity].columns
    expected = Counter(
        tuple(row[name] or None for name in columns)
        for row in make_dirty_bank_data()[f"raw_{entity}"]
    )
    assert (
        Counter(collect_sorted_rows(refreshed.snapshot()[f"bronze.{entity}"], *columns))
        == expected
    )


@pytest.mark.parametrize("entity", ENTITIES)
def test_silver_deduplication_keeps_first_row_in_file(refreshed, tmp_path, entity):
    landing_dir = write_landed(tmp_path, with_empty_as_null(make_dirty_bank_data()))
    assert_matches_sql(
        Warehouse.open(refreshed).silver(entity), landing_dir, f"silver_{entity}"
    )


def test_stored_tables_match_declared_schemas(refreshed):
    tables = refreshed.snapshot()
    for entity, columns in SILVER_SCHEMAS.items():
        assert tables[f"silver.{entity}"].dtypes == [
            *columns.items(),
            ("dwh_create_date", "timestamp_ntz"),
        ]
    for table, columns in GOLD_SCHEMAS.items():
        assert tables[f"gold.{table}"].dtypes == list(columns.items())


def test_bronze_report_matches_source_control_totals(refreshed):
    expected = []
    for name, entity in ENTITIES.items():
        for column in entity.columns:
            values = [row[column] for row in make_dirty_bank_data()[f"raw_{name}"]]
            non_empty = list(filter(None, values))
            expected.append(
                (
                    name,
                    column,
                    len(values),
                    len(values) - len(non_empty),
                    len(set(non_empty)),
                    sum(map(len, non_empty)),
                )
            )
    assert collect_sorted_rows(bronze_report(Warehouse.open(refreshed))) == sorted(
        expected, key=repr
    )


def test_refresh_report_has_row_counts_for_all_tables_and_views(refreshed):
    snapshot = refreshed.snapshot()
    objects_by_layer = {
        "bronze": ENTITIES,
        "silver": ENTITIES,
        "gold": GOLD_SCHEMAS,
        "view": VIEWS,
    }
    assert collect_sorted_rows(
        build_refresh_report(Warehouse.open(refreshed), True)
    ) == sorted(
        (
            layer,
            name,
            snapshot[f"{layer.replace('view', 'report')}.{name}"].count(),
            True,
        )
        for layer, names in objects_by_layer.items()
        for name in names
    )


def test_refresh_publishes_all_views_to_new_sessions(spark, refreshed):
    published_df = published_view_totals(spark.newSession(), "messy_").filter(
        "measure <> 'total_balance'"
    )
    columns = ("view_name", "measure", "view_total")
    assert collect_sorted_rows(published_df, *columns) == collect_sorted_rows(
        mart_consistency(Warehouse.open(refreshed)), *columns
    )


@pytest.mark.parametrize("broken_value", ["", "line\r\n" * 400])
def test_read_extract_preserves_row_order_across_files_and_splits(
    spark, tmp_path, broken_value
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    (tmp_path / "branches.csv").mkdir()
    for file_index, branch_ids in enumerate(
        [range(10), range(10, 400), range(400, 430)]
    ):
        lines = [
            "header,is,not,read,here",
            *[f'{branch_id}," a,""b"" ",,,' for branch_id in branch_ids],
        ]
        lines[5] += f'"{broken_value}"'
        (tmp_path / "branches.csv" / f"part-{file_index}.csv").write_text(
            "\r\n".join(lines)
        )

    df = read_extract(session, str(tmp_path), BRANCHES, multiline=bool(broken_value))

    assert df.rdd.getNumPartitions() > 5
    assert collect_sorted_rows(df.dropna(subset="opening_date"), "opening_date") == [
        (broken_value,)
    ] * 3 * bool(broken_value)
    rows = df.orderBy("row_no").select("branch_id", "branch_name").collect()
    assert rows == [(str(branch_id), ' a,"b" ') for branch_id in range(430)]


@pytest.mark.parametrize(
    ("characters", "multiline"),
    [('", \\a\t#\0\ufeff\uffff\u2028', False), ('", \\\uffff\r\n', True)],
)
def test_special_characters_round_trip_through_extract(
    spark, tmp_path, characters, multiline
):
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(characters, repeat=length)
    ]
    extracts_dir = write_extracts(
        tmp_path,
        {"raw_branches": [dict.fromkeys(BRANCHES.columns, value) for value in values]},
    )
    rows = (
        read_extract(spark, extracts_dir, BRANCHES, multiline)
        .orderBy("row_no")
        .drop("row_no")
        .collect()
    )
    assert rows == [(value,) * len(BRANCHES.columns) for value in values]


@pytest.mark.parametrize(
    "bad_line",
    ["L2,C1", "L2,C1,,,,,,,one too many", "\n", "  ", 'L2,,,,,,,"cut', 'L2,,,,,,,a"b'],
)
def test_malformed_line_aborts_bronze_load(store, tmp_path, bad_line):
    extracts_dir = write_extracts(tmp_path, make_clean_bank_data())
    with open(Path(extracts_dir) / "loans.csv", "a") as file:
        file.write(bad_line)
    with pytest.raises(loads.LoadError, match=f"(?s)bronze.loans.*{bad_line.strip()}"):
        loads.load_bronze(store, extracts_dir)
    assert not store.snapshot()


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "content",
    [b"", b"\na,b,c,d,e\n", b'a,b,c,d,e\nB1,,,,"cut\noff', b"a,b,c,d,e\nB1,\xff,,,"],
)
def test_extract_with_one_malformed_file_is_rejected(
    spark, tmp_path, content, multiline
):
    (tmp_path / "branches.csv").mkdir()
    (tmp_path / "branches.csv" / "good.csv").write_text("a,b,c,d,e\n")
    (tmp_path / "branches.csv" / "other.csv").write_bytes(content)
    with pytest.raises(MalformedExtractError):
        read_extract(spark, str(tmp_path), BRANCHES, multiline)


def test_extra_date_formats_recover_dates_and_fact_rows(spark, tmp_path):
    bank_data = make_clean_bank_data()
    bank_data["raw_customers"][0] |= {
        "date_of_birth": "15/6/50",
        "customer_since": "2020-1-1 24:00",
    }
    bank_data["raw_transactions"][0]["transaction_date"] = " 09/03/49"
    bank_data["raw_transactions"][1] |= {
        "transaction_date": "2025-2-1 23:59",
        "account_id": "unknown",
    }
    bank_data["raw_loans"][0] |= {"loan_start_date": "30/02/24", "loan_end_date": " "}
    assert collect_sorted_rows(
        load_extra_date_formats(spark, write_landed(tmp_path, bank_data))
    ) == [
        ("customers", "C1", "customer_since", "2020-1-1 24:00", None, None, False),
        (
            "customers",
            "C1",
            "date_of_birth",
            "15/6/50",
            date(1950, 6, 15),
            "d/M/yy",
            False,
        ),
        ("loans", "L1", "loan_start_date", "30/02/24", None, None, False),
        (
            "transactions",
            "T1",
            "transaction_date",
            " 09/03/49",
            date(2049, 3, 9),
            "d/M/yy",
            True,
        ),
        (
            "transactions",
            "T2",
            "transaction_date",
            "2025-2-1 23:59",
            date(2025, 2, 1),
            "yyyy-M-d HH:mm",
            False,
        ),
    ]


def test_layers_must_be_loaded_in_order(store, tmp_path):
    with pytest.raises(loads.LoadError, match="branches.csv is missing"):
        loads.load_bronze(store, str(tmp_path))
    with pytest.raises(NotLoaded, match="load the bronze layer first"):
        loads.open_stored_layer(store, "bronze")
    with pytest.raises(NotLoaded):
        Warehouse.open(store)


def test_readers_see_last_complete_refresh_until_rerun_succeeds(
    spark, store, tmp_path, monkeypatch
):
    bank_data = make_clean_bank_data()
    refresh(store, write_extracts(tmp_path / "monday", bank_data), date(2026, 6, 14))
    dim_date_dirs = store.snapshot().folders("gold.dim_date")
    bank_data["raw_accounts"][0]["current_balance"] = "95"
    updated_extracts_dir = write_extracts(tmp_path / "tuesday", bank_data)

    loads.load_bronze(store, updated_extracts_dir)
    loads.load_silver(store, loads.open_stored_layer(store, "bronze"))
    assert collect_sorted_rows(
        Warehouse.open(store).silver("accounts"), "current_balance"
    ) == [(5,), (5,)]

    reader_session = spark.newSession()
    original_sql = spark.sql
    join_query = "SELECT total_balance, c.age FROM gold.customer_summary JOIN gold.dim_customer c USING (CustomerKey)"

    def fail_on_alter(statement: str):
        if statement.startswith("ALTER"):
            raise InterruptedError
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(spark, "sql", fail_on_alter)
        loads.load_gold(
            store, loads.open_stored_layer(store, "silver", date(2026, 6, 15))
        )
    assert collect_sorted_rows(reader_session.sql(join_query)) == [(10, 35)]

    assert refresh(store, updated_extracts_dir, date(2026, 6, 15)).passed
    assert collect_sorted_rows(reader_session.sql(join_query)) == [(100, 36)]
    assert collect_sorted_rows(
        spark.sql("SELECT age, total_balance, total_transactions FROM customer_summary")
    ) == [(36, 100, 3)]
    assert store.snapshot().folders("gold.dim_date") == dim_date_dirs


def test_silver_adds_load_timestamp_and_quarantines_rows_without_id(spark, store):
    source = make_warehouse(
        spark,
        branches=[{"branch_id": "B1"}, {"branch_id": " ", "city": " as sent "}, {}],
    )
    loaded_at = datetime(2026, 1, 1, 12)
    loads.load_silver(store, source, ["branches"], loaded_at=loaded_at)
    assert collect_sorted_rows(
        store.snapshot()["silver.branches"], "branch_id", "dwh_create_date"
    ) == [("B1", loaded_at)]
    assert collect_sorted_rows(
        store.snapshot()["rejected.branches"], "row_no", "city"
    ) == [(2, " as sent "), (3, None)]


def test_silver_load_fails_on_duplicate_ids(spark, store):
    source = make_warehouse(spark, branches=[{"branch_id": "B1"}])
    duplicated_df = source.silver("branches").union(source.silver("branches"))
    with pytest.raises(loads.LoadError, match="repeated in 1"):
        loads.load_silver(
            store, source.reading({"silver.branches": duplicated_df}), ["branches"]
        )
    assert not store.snapshot()


def test_calendar(spark):
    days = sorted(collect_sorted_rows(calendar(spark)))
    assert len(days) == 13_150
    assert days[0] == (20000101, date(2000, 1, 1), 1, 1, "January", 1, 2000, "Saturday")
    assert days[-2] == (
        20351231,
        date(2035, 12, 31),
        31,
        12,
        "December",
        4,
        2035,
        "Monday",
    )

"""Small banking datasets for tests. All people, contact details and corrupted values are synthetic."""

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from countinghouse.plans.warehouse import Warehouse
from countinghouse.schema import ENTITIES
from countinghouse.sources.landed import LANDED_SCHEMAS

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "date": pa.date32()}
Rows = Sequence[Mapping]


def make_arrow_table(table_name: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with a landed schema. Omitted columns are null, except `row_no` and `extract_date`."""
    fields = [column.split() for column in LANDED_SCHEMAS[table_name].split(", ")]
    records = [
        {"row_no": row_no, "extract_date": date(2026, 1, 2), **row}
        for row_no, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema([(name, ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def make_raw_df(spark: SparkSession, table_name: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def make_warehouse(spark: SparkSession, **entities: Rows) -> Warehouse:
    """Build a warehouse whose bronze tables hold the given raw rows for each entity."""
    bronze = {
        f"bronze.{name}": make_raw_df(spark, f"raw_{name}", entities.get(name, []))
        for name in ENTITIES
    }
    return Warehouse(spark, bronze, numbered=())


def write_landed(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write every landed table as Parquet. Tables missing from `tables` are written empty."""
    for table_name in LANDED_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "Straße",
    "STRASSE",
    'a,"b"',
    "x ",
    "😀" * 20,
    "é" * 51,
    "a\nb",
    "c\r",
    "\\",
]
EDGE_CASE_DATES = [
    None,
    "",
    "n/a",
    "31/02/2024",
    "09/03/24",
    "1999-12-31",
    "2036-01-02",
    "0001-01-01",
    "31.12.9999",
]
EDGE_CASE_NUMBERS = [
    None,
    " ",
    "1e3",
    "£5",
    "1,000",
    ".5",
    "5.",
    "+7.005",
    "-0.004",
    "9" * 16 + ".99",
    "9" * 16 + ".995",
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%d/%m/%Y",
    " %d.%m.%Y",
    "%d-%m-%Y",
    "%m-%d-%Y",
    "%d-%b-%Y",
    "%d %B %Y",
]


class _DirtyDataGenerator(random.Random):
    def spelled(self, text: str) -> str:
        return self.choice([text, text, text.lower(), text.upper(), f" {text}  "])

    def label(self, *values: str) -> str | None:
        return (
            self.choice(EDGE_CASE_TEXTS)
            if self.random() < 0.15
            else self.spelled(self.choice(values))
        )

    def id(self, prefix: str, num_ids: int, busy_share: float = 1 / 3) -> str | None:
        if self.random() < 0.05:
            return self.choice(
                [None, "", "  ", f"{prefix}ß", f"{prefix}SS", f"{prefix}1\t"]
            )
        return self.spelled(
            f"{prefix}{1 if self.random() < busy_share else self.randint(1, num_ids)}"
        )

    def day(
        self, start_date: date = date(2023, 1, 1), num_days: int = 1096
    ) -> str | None:
        if self.random() < 0.1:
            return self.choice(EDGE_CASE_DATES)
        return (start_date + timedelta(self.randrange(num_days))).strftime(
            self.choice(DATE_FORMATS)
        )

    def number(self, low: float, high: float) -> str | None:
        return (
            self.choice(EDGE_CASE_NUMBERS)
            if self.random() < 0.15
            else f"{self.uniform(low, high):.3f}"
        )

    def landed(self, rows: list[dict], delivery_days: int = 0) -> list[dict]:
        """Assign non-contiguous row numbers, duplicate some rows, and return them in random order."""
        for row, row_no in zip(
            rows, self.sample(range(-5, 3 * len(rows)), len(rows)), strict=True
        ):
            row["row_no"] = row_no
            if delivery_days:
                row["extract_date"] = date(2025, 12, 25) + timedelta(
                    self.randrange(delivery_days)
                )
        rows = rows + self.choices(rows, k=len(rows) // 10)
        self.shuffle(rows)
        return rows


def make_dirty_bank_data(seed: int = 0) -> dict[str, Rows]:
    """Generate all landed tables, far dirtier than real extracts. A third of each child table shares one hot key."""
    gen = _DirtyDataGenerator(seed)

    def make_branch() -> dict:
        return {
            "branch_id": gen.id("Br", 12, busy_share=0),
            "branch_name": gen.label("High Street", "Quay"),
            "city": gen.label("Élford", "Marsh"),
            "region": gen.choice(
                [
                    None,
                    "",
                    gen.label("North", "south"),
                    gen.label("North", "Zed", "Éast"),
                ]
            ),
            "opening_date": gen.day(),
        }

    def make_customer() -> dict:
        return {
            "customer_id": gen.id("Cu", 150, busy_share=0.1),
            "first_name": gen.label("Ann", "Anna", "Änn", "Bo Jo"),
            "last_name": gen.label(
                "Lee", "Le", "Leigh", "Long" * 20, "Long" * 20 + "er"
            ),
            "gender": gen.label("F", "M"),
            "date_of_birth": gen.day(
                gen.choice([date(1960, 12, 31), date(2001, 1, 1), date(2030, 1, 1)]), 3
            ),
            "email": gen.label(
                "none@example.test", "@bad", *[f"p{gen.randrange(80)}@example.test"] * 2
            ),
            "phone_number": gen.label(
                "000 0000", "12", f"0100-{gen.randrange(60):03d}"
            ),
            "address": gen.label("1 Made-Up Row", "Long " * 60),
            "city": gen.label(*["Élford"] * 30, "Elford", "Élfor", "Élfords", "Marsh"),
            "postcode": gen.label("zz1 1aa", "ZZ11AA", "zz2 2bb"),
            "customer_since": gen.day(date(2024, 12, 25), 14),
            "employment_status": gen.label("Employed", "Retired"),
            "annual_income": gen.number(-100, 90_000),
        }

    def make_account(num_ids: int) -> dict:
        return {
            "account_id": gen.id("Ac", num_ids, busy_share=0.1),
            "customer_id": gen.id("Cu", 160),
            "account_type": gen.label("Current", "Savings"),
            "branch_id": gen.id("Br", 13),
            "open_date": gen.day(),
            "account_status": gen.label("Active", "Active", "Closed"),
            "current_balance": gen.number(-500, 9000),
        }

    def make_transaction() -> dict:
        return {
            "transaction_id": gen.id("Tx", 1500),
            "account_id": gen.id("Ac", 220),
            "transaction_date": gen.day(),
            "transaction_type": gen.label(
                "Wdrl", "Dep", "Dbt", "Cr", "Trf", "Debit", "Standing Order"
            ),
            "amount": gen.number(-50, 900),
            "merchant_name": gen.label(f"Shop {gen.randrange(30)}"),
            "transaction_channel": gen.label("Online", "ATM"),
        }

    def make_loan() -> dict:
        return {
            "loan_id": gen.id("Ln", 150, busy_share=0.1),
            "customer_id": gen.id("Cu", 160),
            "loan_type": gen.label("Car Loan", "Mortgage"),
            "loan_amount": gen.number(0, 200_000),
            "interest_rate": gen.choice(
                [gen.number(-5, 110), "100.004", "100.005", "999.995", "0"]
            ),
            "loan_start_date": gen.day(),
            "loan_end_date": gen.day(),
            "loan_status": gen.label("Active", "Paid Off", "Defaulted"),
        }

    def make_complaint() -> dict:
        return {
            "complaint_id": gen.id("Cp", 200, busy_share=0.1),
            "customer_id": gen.id("Cu", 160),
            "complaint_date": gen.day(),
            "complaint_category": gen.label("Fees", "uncategorized"),
            "complaint_status": gen.label(
                "Open", "Escalated", "Resolved", "Resolved", "Withdrawn"
            ),
            "resolution_days": gen.label(
                "0",
                "-3",
                "+31",
                "5.0",
                "2147483647",
                "2147483648",
                str(gen.randrange(99)),
            ),
            "branch_id": gen.id("Br", 13),
        }

    def make_feed_line() -> str:
        fields = [
            "",
            " a ",
            '""',
            '"a,b"',
            '"say ""hi"""',
            "é" * 20,
            '"' + "😀" * 20 + '"',
        ]
        if gen.random() < 0.2:
            fields += ['a"b', '"a"b', '"open', "x" * 21, '"' + 'y""' * 3000 + '"', "\r"]
        num_fields = gen.choice([7] * 20 + [0, 6, 8])
        return ",".join(gen.choices(fields, k=num_fields)) + gen.choice(["", "", "\r"])

    return {
        "raw_branches": gen.landed([make_branch() for _ in range(30)]),
        "raw_customers": gen.landed([make_customer() for _ in range(400)]),
        "raw_accounts": gen.landed([make_account(200) for _ in range(400)]),
        "raw_account_updates": gen.landed(
            [make_account(220) for _ in range(300)], delivery_days=5
        ),
        "raw_transactions": gen.landed(
            [make_transaction() for _ in range(3000)], delivery_days=12
        ),
        "raw_loans": gen.landed([make_loan() for _ in range(250)]),
        "raw_complaints": gen.landed([make_complaint() for _ in range(300)]),
        "feed_lines": [
            {
                "file_name": f"feed {file_no}.csv",
                "line_no": line_no,
                "line_text": make_feed_line(),
            }
            for file_no in range(40)
            for line_no in range(1, file_no % 8 + 2)
        ],
    }


def write_extracts(output_dir: Path, tables: Mapping[str, Rows]) -> str:
    """Write one CSV file for each of the six entities, sorted by `row_no` where present."""
    output_dir.mkdir(exist_ok=True)
    for name, entity in ENTITIES.items():
        with open(
            output_dir / f"{name}.csv", "w", encoding="utf-8", newline=""
        ) as file:
            writer = csv.DictWriter(
                file, entity.columns, extrasaction="ignore", lineterminator="\n"
            )
            writer.writeheader()
            writer.writerows(
                sorted(
                    tables.get(f"raw_{name}", []), key=lambda row: row.get("row_no", 0)
                )
            )
    return str(output_dir)


def make_clean_bank_data() -> dict[str, list[dict]]:
    """Return rows for one customer with two accounts at one branch, three transactions, one loan and two complaints."""
    foreign_keys = {"customer_id": "C1", "branch_id": "B1"}
    return {
        "raw_branches": [{"branch_id": "B1", "branch_name": "Quay", "region": "North"}],
        "raw_customers": [
            {
                "customer_id": "C1",
                "date_of_birth": "1990-06-15",
                "customer_since": "2020-01-01",
            }
        ],
        "raw_accounts": [
            {
                "account_id": account_id,
                **foreign_keys,
                "account_status": "Active",
                "current_balance": "5",
            }
            for account_id in ("A1", "A2")
        ],
        "raw_transactions": [
            {
                "transaction_id": f"T{n}",
                "account_id": "A1",
                "transaction_date": f"2025-0{n}-01",
                "amount": f"{n}0",
            }
            for n in (1, 2, 3)
        ],
        "raw_loans": [
            {
                "loan_id": "L1",
                **foreign_keys,
                "loan_amount": "100",
                "loan_start_date": "2024-01-01",
            }
        ],
        "raw_complaints": [
            {"complaint_id": f"P{n}", **foreign_keys, "complaint_date": "2025-02-01"}
            for n in (1, 2)
        ],
    }

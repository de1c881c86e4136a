"""Explicit schemas for every extract and warehouse table. Schemas are never inferred from data."""

from collections.abc import Mapping
from dataclasses import dataclass

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
RATE = "decimal(5,2)"
TOTAL = "decimal(38,2)"


def to_ddl(columns: Columns) -> str:
    """Convert a mapping of column names to Spark types into a DDL schema string."""
    return ", ".join(f"{name} {spark_type}" for name, spark_type in columns.items())


@dataclass(frozen=True)
class Entity:
    """A source extract definition: its string columns in file order, their widths, and its parent entities.

    The first column is the primary key. A child references a parent through a foreign key with the same name as
    the parent's ID column.
    """

    name: str
    widths: Mapping[str, int]
    parents: tuple["Entity", ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.widths)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def text_columns(self) -> dict[str, str]:
        return dict.fromkeys(self.widths, "string")


BRANCHES = Entity(
    "branches",
    {"branch_id": 20, "branch_name": 100, "city": 50, "region": 50, "opening_date": 20},
)
CUSTOMERS = Entity(
    "customers",
    {
        "customer_id": 20,
        "first_name": 50,
        "last_name": 50,
        "gender": 20,
        "date_of_birth": 20,
        "email": 100,
        "phone_number": 20,
        "address": 200,
        "city": 50,
        "postcode": 20,
        "customer_since": 20,
        "employment_status": 50,
        "annual_income": 20,
    },
)
ACCOUNTS = Entity(
    "accounts",
    {
        "account_id": 20,
        "customer_id": 20,
        "account_type": 50,
        "branch_id": 20,
        "open_date": 20,
        "account_status": 20,
        "current_balance": 20,
    },
    parents=(CUSTOMERS, BRANCHES),
)
TRANSACTIONS = Entity(
    "transactions",
    {
        "transaction_id": 20,
        "account_id": 20,
        "transaction_date": 20,
        "transaction_type": 20,
        "amount": 20,
        "merchant_name": 100,
        "transaction_channel": 30,
    },
    parents=(ACCOUNTS,),
)
LOANS = Entity(
    "loans",
    {
        "loan_id": 20,
        "customer_id": 20,
        "loan_type": 50,
        "loan_amount": 20,
        "interest_rate": 20,
        "loan_start_date": 20,
        "loan_end_date": 20,
        "loan_status": 20,
    },
    parents=(CUSTOMERS,),
)
COMPLAINTS = Entity(
    "complaints",
    {
        "complaint_id": 20,
        "customer_id": 20,
        "complaint_date": 20,
        "complaint_category": 50,
        "complaint_status": 20,
        "resolution_days": 10,
        "branch_id": 20,
    },
    parents=(CUSTOMERS, BRANCHES),
)

ENTITIES = {
    entity.name: entity
    for entity in (BRANCHES, CUSTOMERS, ACCOUNTS, TRANSACTIONS, LOANS, COMPLAINTS)
}

SILVER_SCHEMAS: Mapping[str, Columns] = {
    "branches": {
        "branch_id": "string",
        "branch_name": "string",
        "city": "string",
        "region": "string",
        "opening_date": "date",
    },
    "customers": {
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "date_of_birth": "date",
        "email": "string",
        "is_email_valid": "boolean",
        "phone_number": "string",
        "address": "string",
        "city": "string",
        "postcode": "string",
        "customer_since": "date",
        "employment_status": "string",
        "annual_income": MONEY,
    },
    "accounts": {
        "account_id": "string",
        "customer_id": "string",
        "account_type": "string",
        "branch_id": "string",
        "open_date": "date",
        "account_status": "string",
        "current_balance": MONEY,
    },
    "transactions": {
        "transaction_id": "string",
        "account_id": "string",
        "transaction_date": "date",
        "transaction_type": "string",
        "amount": MONEY,
        "merchant_name": "string",
        "transaction_channel": "string",
        "is_valid_account": "boolean",
    },
    "loans": {
        "loan_id": "string",
        "customer_id": "string",
        "loan_type": "string",
        "loan_amount": MONEY,
        "interest_rate": RATE,
        "is_interest_rate_valid": "boolean",
        "loan_start_date": "date",
        "loan_end_date": "date",
        "loan_status": "string",
    },
    "complaints": {
        "complaint_id": "string",
        "customer_id": "string",
        "complaint_date": "date",
        "complaint_category": "string",
        "complaint_status": "string",
        "resolution_days": "int",
        "is_resolution_days_valid": "boolean",
        "branch_id": "string",
    },
}

# The first column of each gold table is its primary key.
GOLD_SCHEMAS: Mapping[str, Columns] = {
    "dim_date": {
        "DateKey": "int",
        "FullDate": "date",
        "Day": "int",
        "Month": "int",
        "MonthName": "string",
        "Quarter": "int",
        "Year": "int",
        "WeekdayName": "string",
    },
    "dim_customer": {
        "CustomerKey": "bigint",
        "customer_id": "string",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "date_of_birth": "date",
        "age": "int",
        "email": "string",
        "employment_status": "string",
        "annual_income": MONEY,
        "city": "string",
        "postcode": "string",
        "customer_since": "date",
    },
    "dim_branch": {
        "BranchKey": "bigint",
        "branch_id": "string",
        "branch_name": "string",
        "city": "string",
        "region": "string",
        "opening_date": "date",
    },
    "dim_account": {
        "AccountKey": "bigint",
        "account_id": "string",
        "CustomerKey": "bigint",
        "account_type": "string",
        "BranchKey": "bigint",
        "account_status": "string",
        "open_date": "date",
    },
    "dim_loan": {
        "LoanKey": "bigint",
        "loan_id": "string",
        "loan_type": "string",
        "loan_status": "string",
        "interest_rate": RATE,
        "loan_start_date": "date",
        "loan_end_date": "date",
    },
    "fact_transactions": {
        "TransactionKey": "bigint",
        "transaction_id": "string",
        "CustomerKey": "bigint",
        "AccountKey": "bigint",
        "DateKey": "int",
        "Amount": MONEY,
        "TransactionType": "string",
        "MerchantName": "string",
        "TransactionChannel": "string",
    },
    "fact_loans": {
        "FactLoanKey": "bigint",
        "LoanKey": "bigint",
        "CustomerKey": "bigint",
        "DateKey": "int",
        "LoanAmount": MONEY,
    },
    "fact_complaints": {
        "ComplaintKey": "bigint",
        "CustomerKey": "bigint",
        "BranchKey": "bigint",
        "DateKey": "int",
        "ComplaintCategory": "string",
        "ComplaintStatus": "string",
        "ResolutionDays": "int",
    },
}

# The source entity for each gold table. The date dimension has none.
GOLD_SOURCES = {
    "dim_customer": CUSTOMERS,
    "dim_branch": BRANCHES,
    "dim_account": ACCOUNTS,
    "dim_loan": LOANS,
    "fact_transactions": TRANSACTIONS,
    "fact_loans": LOANS,
    "fact_complaints": COMPLAINTS,
}

# The dimension table and surrogate key for each entity.
DIMENSIONS = {
    "customers": ("dim_customer", "CustomerKey"),
    "branches": ("dim_branch", "BranchKey"),
    "accounts": ("dim_account", "AccountKey"),
    "loans": ("dim_loan", "LoanKey"),
}


def silver_columns_of_type(entity: str, spark_type: str) -> list[str]:
    """Return a silver table's columns of the given type, such as its dates or validity flags."""
    return [
        name
        for name, column_type in SILVER_SCHEMAS[entity].items()
        if column_type == spark_type
    ]

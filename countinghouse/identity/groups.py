"""Identity resolution: group customer ids that belong to the same person using shared contact details."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.marts.customers import customer_summary
from countinghouse.operators.aggregate import sum_measures, aggregate_by
from countinghouse.operators.components import connected_components
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import lookup_join
from countinghouse.plans.warehouse import Warehouse

# Values shared by more customers than this are treated as placeholders, such as a branch's own phone number.
MAX_CUSTOMERS_PER_VALUE = 20
MIN_PHONE_DIGITS = 7
CUSTOMER_METRICS = (
    "total_accounts",
    "total_balance",
    "total_transactions",
    "corrected_transaction_amount",
    "total_loans",
    "total_complaints",
)


def normalized_email() -> Column:
    """Return a silver customer's upper-cased email, or null if it is invalid."""
    return F.when(F.col("is_email_valid"), upper("email"))


def normalized_phone() -> Column:
    """Return the digits of a silver customer's phone number, or null if there are fewer than `MIN_PHONE_DIGITS`."""
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)


def _name_dob_postcode_key() -> Column:
    parts = [
        upper("first_name"),
        upper("last_name"),
        F.col("date_of_birth").cast("string"),
        F.col("postcode"),
    ]
    return F.when(
        F.forall(F.array(*parts), lambda part: part != ""), F.to_json(F.array(*parts))
    )


def build_shared_value_edges(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Build edges (`a`, `b`) from each customer to the smallest id sharing its email, phone or name/DOB/postcode key.

    Rows are capped at `max_customers` + 1 per value, which limits the shuffle and is enough to detect placeholders.
    """
    match_keys = F.array(
        normalized_email(), normalized_phone(), _name_dob_postcode_key()
    )
    customer_keys = customers.select(
        "customer_id", F.posexplode(match_keys).alias("kind", "value")
    ).dropna()
    capped = keep_first(
        customer_keys, ["kind", "value"], "customer_id", rows=max_customers + 1
    )
    groups = aggregate_by(
        capped, "kind", "value", holders=F.collect_list("customer_id")
    )
    valid_groups = groups.filter(F.size("holders").between(2, max_customers))
    return valid_groups.select(
        F.explode("holders").alias("a"), F.array_min("holders").alias("b")
    ).filter("a <> b")


def resolve_identities(
    customers: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Return each silver customer with the `master_id` (smallest id) and size of its connected component."""
    components = connected_components(
        build_shared_value_edges(customers, max_customers)
    )
    groups = aggregate_by(
        components,
        "leader",
        master_id=F.min_by("node", upper("node")),
        group_size=F.count("*"),
    )
    members = lookup_join(
        components, groups, ["leader"], spread_by="node"
    ).withColumnRenamed("node", "customer_id")
    return customers.join(members, "customer_id", "left").select(
        "customer_id",
        F.coalesce("master_id", "customer_id").alias("master_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def merged_customer_view(wh: Warehouse) -> DataFrame:
    """Return one record per person, with metrics summed across all their customer ids.

    Each name and email field comes from the alphabetically first id that has a valid value.
    """

    def first_valid(col_name: str, is_valid: Column) -> Column:
        return F.min_by(col_name, F.when(is_valid, upper("customer_id")))

    customers = wh.silver("customers")
    customer_metrics = customer_summary(wh).select("customer_id", *CUSTOMER_METRICS)
    return aggregate_by(
        resolve_identities(customers)
        .join(customers, "customer_id")
        .join(customer_metrics, "customer_id"),
        "master_id",
        record_count=F.count("*"),
        first_name=first_valid("first_name", F.isnotnull("first_name")),
        last_name=first_valid("last_name", F.isnotnull("last_name")),
        email=first_valid("email", F.col("is_email_valid")),
        customer_since=F.min("customer_since"),
        **sum_measures(*CUSTOMER_METRICS),
    )

"""Data quality checks that detect issues that would distort the order reports."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat_ws, explode, lit, when

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.labels import label_values
from ledgermark.functions.money import CENT, MONEY_TYPE
from ledgermark.operators.keys import find_key_violations, get_latest_per_key
from ledgermark.operators.profile import profile_columns, find_spelling_variants
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.schemas import ORDER_COLUMNS, ORDER_FIELDS
from ledgermark.sources.records import extract_first_field, parse_text_records

# Expected ledger values: the inclusive date range, the valid client types and the fee rate per payment method.
REPORTING_PERIOD = (date(2021, 6, 1), date(2021, 8, 31))
CLIENT_TYPES = ("Retail", "Wholesale")
FEE_RATES = {
    "Credit card": Decimal("0.03"),
    "Transfer": Decimal("0.01"),
    "Cash": Decimal("0.00"),
}


def order_rule_audit(
    orders: DataFrame,
    period: tuple[date, date] = REPORTING_PERIOD,
    client_types: Sequence[str] = CLIENT_TYPES,
    fee_rates: Mapping[str, Decimal] = FEE_RATES,
) -> DataFrame:
    """Return one row per order and violated business rule. Null values do not count as violations.

    Totals have a tolerance of one cent per unit, since the stored unit price is rounded.
    """
    quantity = col("quantity").cast("decimal(10,0)")
    rules = {
        "date_outside_period": ~col("order_date").between(*period),
        "unknown_client_type": ~col("client_type").isin(*client_types),
        "unknown_payment": ~col("payment").isin(*fee_rates),
        "wrong_fee": col("payment_fee") != label_values("payment", fee_rates),
        "wrong_total": F.abs(col("total") - quantity * col("unit_price"))
        > F.abs(quantity) * lit(CENT),
    }
    violated_rules = array(
        *[when(condition, rule) for rule, condition in rules.items()]
    )
    violations_df = orders.select(
        "order_number", explode(violated_rules).alias("rule"), "warehouse"
    )
    return violations_df.filter(col("rule").isNotNull())


def order_column_profile(orders: DataFrame) -> DataFrame:
    """Profile each column of a keyed order table: null count, distinct count, range and most frequent value."""
    return profile_columns(orders.select(*ORDER_COLUMNS), primary_key="order_number")


def order_key_violations(lines: DataFrame) -> DataFrame:
    """Find missing and duplicate order numbers in raw input lines, and report whether the duplicates conflict.

    Every well-formed line is included, even if its values cannot be cast to their types. A first pass over
    just the order numbers avoids parsing and shuffling most lines.
    """
    keyed_df = lines.withColumn("number", extract_first_field())
    key_counts_df = keyed_df.groupBy("number").count()
    flagged_keys = checkpoint_and_measure(
        key_counts_df.filter((col("count") > 1) | (col("number") == "")).select(
            "number"
        )
    )
    records_df = parse_text_records(
        keyed_df.join(flagged_keys.join_side, "number", "left_semi"), ORDER_FIELDS
    )
    violations_df = find_key_violations(
        records_df.select("line_id", *ORDER_COLUMNS), "order_number", "line_id"
    )
    return violations_df.withColumnRenamed("first_position", "first_line_id")


def feed_ledger_differences(ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each order in both tables with its latest message, returning the changed columns and change in total."""
    latest_df = get_latest_per_key(
        feed.select("message_id", *ORDER_COLUMNS), "order_number", "message_id"
    )
    joined_df = latest_df.alias("new").join(ledger.alias("old"), "order_number")
    changed_cols = [
        when(~col(f"new.{name}").eqNullSafe(col(f"old.{name}")), name)
        for name in ORDER_COLUMNS
        if name != "order_number"
    ]
    total_change = (col("new.total") - col("old.total")).cast(MONEY_TYPE)
    return joined_df.select(
        "order_number",
        "message_id",
        *alias_columns(
            changed_columns=concat_ws(",", *changed_cols), total_change=total_change
        ),
    )


def order_label_variants(orders: DataFrame) -> DataFrame:
    """Find spelling variants of more common labels, which the reports would treat as separate groups."""
    variants_df = find_spelling_variants(
        orders, ["warehouse", "client_type", "product_line", "payment"]
    )
    return variants_df.withColumnsRenamed(
        {"frequency": "order_count", "usual_frequency": "usual_order_count"}
    )

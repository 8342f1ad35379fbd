"""Insights that an analyst would otherwise derive manually from the standard reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, grouping, inline, lit, struct, when

from ledgermark.functions.columns import ascending, descending, alias_columns
from ledgermark.functions.labels import case_when
from ledgermark.functions.money import MONEY_TYPE, sum_fees, money_sum, net_revenue
from ledgermark.functions.numbers import safe_divide
from ledgermark.operators import summaries, trends
from ledgermark.operators.cumulative import add_exclusive_prefix_sums
from ledgermark.operators.joins import with_group_totals
from ledgermark.operators.ranking import (
    get_extreme_rows,
    get_max_rows,
    with_global_rank,
    with_summary_ranks,
)
from ledgermark.operators.sizing import checkpoint_and_measure
from ledgermark.orders.revenue import (
    SERIES_KEYS,
    client_orders,
    aggregate_monthly_revenue,
    aggregate_revenue,
    with_month_start,
)
from ledgermark.sources.scratch import checkpoint


def peak_wholesale_cell(orders: DataFrame) -> DataFrame:
    """Return the product line, month and warehouse with the highest wholesale net revenue, including ties."""
    return get_max_rows(
        aggregate_revenue(client_orders(orders), "product_line", "month", "warehouse"),
        "net_revenue",
    )


def best_worst_ratio(orders: DataFrame) -> DataFrame:
    """Return the best and worst product line by revenue and by units, and warehouse by revenue, with their ratios."""
    totals_df = orders.groupingSets(
        [["product_line"], ["warehouse"]], *SERIES_KEYS
    ).agg(
        *alias_columns(
            is_line=grouping("warehouse") == 1,
            revenue=net_revenue(),
            units=F.sum("quantity").cast(MONEY_TYPE),
        )
    )
    is_line = col("is_line")
    unpivoted_df = totals_df.select(
        *alias_columns(
            item=when(is_line, col("product_line")).otherwise(col("warehouse")),
            line_revenue=when(is_line, col("revenue")),
            line_quantity=when(is_line, col("units")),
            warehouse_revenue=when(~is_line, col("revenue")),
        )
    ).unpivot("item", None, "comparison", "value")
    return summaries.get_best_and_worst(unpivoted_df, ["comparison"], "item", "value")


def category_share(orders: DataFrame) -> DataFrame:
    """Compute order shares by client type within each warehouse and by payment method within each client type."""
    breakdowns = [
        struct(
            *alias_columns(
                breakdown=lit(f"{category}_by_{group}"),
                group_value=col(group),
                category=col(category),
            )
        )
        for group, category in (
            ("warehouse", "client_type"),
            ("client_type", "payment"),
        )
    ]
    stacked_df = orders.select(inline(array(*breakdowns)))
    shares_df = summaries.category_share(
        stacked_df, ["group_value"], "category", scope=["breakdown"]
    )
    return shares_df.withColumnRenamed("row_count", "order_count")


def fees_by_payment(orders: DataFrame) -> DataFrame:
    """Compute each payment method's fees and share of all fees, both as stored and as a rate applied to the total."""
    # Pre-aggregate by rate so there is one decimal multiplication per rate instead of one per order.
    rate_totals_df = orders.groupBy("payment", "payment_fee").agg(
        *alias_columns(
            orders=count("*"), total=money_sum("total"), fees=money_sum("payment_fee")
        )
    )
    method_fees_df = rate_totals_df.groupBy("payment").agg(
        *alias_columns(
            order_count=F.sum("orders"),
            stored_fees=F.sum("fees").cast(MONEY_TYPE),
            charged_fees=sum_fees().cast(MONEY_TYPE),
        )
    )
    with_totals_df = with_group_totals(
        checkpoint(method_fees_df),
        [],
        all_stored=F.sum("stored_fees"),
        all_charged=F.sum("charged_fees"),
    )
    return with_totals_df.select(
        "payment",
        "order_count",
        "stored_fees",
        safe_divide("stored_fees", "all_stored").alias("stored_share"),
        "charged_fees",
        safe_divide("charged_fees", "all_charged").alias("charged_share"),
    )


def revenue_after_fee_rates(orders: DataFrame) -> DataFrame:
    """Compute net revenue with the fee applied as a rate, and how much the standard reports overstate it."""
    grouped = with_month_start(orders).groupBy(
        *SERIES_KEYS, "client_type", "month_start"
    )
    revenue_df = grouped.agg(
        *alias_columns(
            gross_revenue=money_sum("total").cast(MONEY_TYPE),
            net_revenue=net_revenue(),
            net_revenue_at_rate=net_revenue(fee_mode="rate"),
        )
    )
    return revenue_df.withColumn(
        "overstatement",
        (col("net_revenue") - col("net_revenue_at_rate")).cast(MONEY_TYPE),
    )


def volume_vs_revenue(orders: DataFrame, item: str = "product_line") -> DataFrame:
    """Rank each item by units and by net revenue, and compute its revenue per unit."""
    totals_df = orders.groupBy(item).agg(
        *alias_columns(total_quantity=F.sum("quantity"), net_revenue=net_revenue())
    )
    ranked_df = with_summary_ranks(
        totals_df, quantity_rank="total_quantity", revenue_rank="net_revenue"
    )
    return ranked_df.withColumn(
        "revenue_per_unit", safe_divide("net_revenue", "total_quantity")
    )


def rank_consistency(orders: DataFrame) -> DataFrame:
    """Compute each product line's best, worst and mean monthly rank by wholesale net revenue within its warehouse."""
    revenue_df = aggregate_revenue(client_orders(orders), *SERIES_KEYS, "month")
    ranks_df = trends.rank_consistency(
        revenue_df, ["warehouse"], "product_line", "month", "net_revenue"
    )
    return ranks_df.withColumnRenamed("periods", "months_ranked")


def classify_trend(orders: DataFrame) -> DataFrame:
    """Classify the trend of each series' monthly net revenue and measure its stability."""
    patterns_df = trends.classify_trend(
        aggregate_monthly_revenue(orders), SERIES_KEYS, "month_start", "net_revenue"
    )
    return patterns_df.withColumnRenamed("periods", "months")


def largest_mover(orders: DataFrame) -> DataFrame:
    """Return the product lines with the largest gain over their previous month with orders, per warehouse and month."""
    movers_df = trends.largest_mover(
        aggregate_monthly_revenue(orders),
        ["warehouse"],
        "product_line",
        "month_start",
        "net_revenue",
    )
    change_cols = alias_columns(
        prev_month_start=col("previous_period"), change_trend=col("change")
    )
    return movers_df.select("warehouse", "month_start", "product_line", *change_cols)


def line_demand_index(orders: DataFrame) -> DataFrame:
    """Divide a product line's share of a warehouse's units by its overall share; above 1 means strong local demand."""
    units_df = (
        orders.filter(col("quantity") > 0)
        .groupBy(*SERIES_KEYS)
        .agg(F.sum("quantity").alias("units"))
    )
    units_df = checkpoint(units_df)
    shares_df = with_group_totals(
        units_df, ["product_line"], line_units=F.sum("units")
    ).withColumn(
        "share_of_warehouse",
        safe_divide("units", F.sum("units").over(Window.partitionBy("warehouse"))),
    )
    line_share = safe_divide("line_units", units_df.agg(F.sum("units")).scalar())
    return shares_df.select(
        *SERIES_KEYS,
        "units",
        "share_of_warehouse",
        *alias_columns(
            share_of_line=safe_divide("units", "line_units"),
            demand_index=safe_divide("share_of_warehouse", line_share),
        ),
    )


def extreme_orders_by_warehouse(orders: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` largest and ``n`` smallest orders per warehouse, including ties."""
    return get_extreme_rows(
        orders.select("order_number", *SERIES_KEYS, "total"), ["warehouse"], "total", n
    )


def order_value_rank(orders: DataFrame) -> DataFrame:
    """Compute each order's global dense rank by total. Orders with a null total get a null rank."""
    return with_global_rank(
        orders.select("order_number", "total"),
        "total",
        "value_rank",
        dense=True,
        rank_nulls=False,
    )


def warehouse_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Compute each warehouse's position, cumulative share and ABC class by descending net revenue.

    Class A covers the first 80% of net revenue, B the next 15%, and C the rest. Only warehouses with
    positive revenue are included.
    """
    revenue = col("net_revenue")
    warehouse_revenue = checkpoint_and_measure(
        aggregate_revenue(orders, "warehouse").filter(revenue > 0)
    )
    order_by = descending("net_revenue") + ascending("warehouse")
    ranked_df = add_exclusive_prefix_sums(
        warehouse_revenue, [], order_by, better=lit(1), earned_before=revenue
    ).rows
    preceding_revenue = col("earned_before")
    total_revenue = warehouse_revenue.rows.agg(F.sum(revenue)).scalar()
    class_rules = [
        (preceding_revenue * 100 < total_revenue * percent, label)
        for percent, label in ((80, "A"), (95, "B"))
    ]
    return ranked_df.select(
        "warehouse",
        "net_revenue",
        *alias_columns(
            position=col("better") + 1,
            cumulative_share=safe_divide(preceding_revenue + revenue, total_revenue),
            revenue_class=case_when(class_rules, "C"),
        ),
    )


def revenue_cube(orders: DataFrame) -> DataFrame:
    """Aggregate orders, units and net revenue by every combination of warehouse, line, client type and month."""
    subtotals_df = summaries.cube(
        with_month_start(orders),
        [*SERIES_KEYS, "client_type", "month_start"],
        order_count=count("*"),
        total_quantity=F.sum("quantity"),
        gross=money_sum("total"),
        fees=money_sum("payment_fee"),
    )
    return subtotals_df.withColumn(
        "net_revenue", (col("gross") - col("fees")).cast(MONEY_TYPE)
    ).drop("gross", "fees")

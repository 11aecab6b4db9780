"""Dashboard reports built from the sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import MONEY_TYPE, average_amount, total
from starloom.functions.text import or_default
from starloom.functions.vocabulary import UNKNOWN, label, month_label
from starloom.operators.joins import lookup
from starloom.operators.ranking import top_n_rows
from starloom.targets.planning import (
    BASE_YEAR,
    NEXT_YEAR_FACTOR,
    filter_by_years,
    scale_amount,
)

# 2^14 registers give a standard error of 0.8 percent in 8 KB per sketch.
HLL_PRECISION_BITS = 14

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def get_top_customers(
    targets: DataFrame, customers: DataFrame, year: int, limit: int = 5
) -> DataFrame:
    """Return the top customer names by a year's total target, summing accounts sharing a name."""
    account_totals = (
        targets.filter(F.col("target_year") == year)
        .groupBy("customer_id")
        .agg(F.sum("target_usd").alias("target_usd"))
    )
    names = customers.filter("name IS NOT NULL").selectExpr(
        "customer_id", "lower(trim(name)) AS name_key"
    )
    name_totals = (
        account_totals.join(names, "customer_id")
        .groupBy("name_key")
        .agg(total("target_usd").alias("total_usd"))
    )
    top_customers = top_n_rows(name_totals, [F.desc("total_usd"), "name_key"], limit)
    return top_customers.select("rank_no", "name_key", "total_usd")


def attainment(sales: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compare sales in the year after `base_year` with the fixed targets, per customer and month.

    Both years are aggregated in one pass, which avoids joining targets to actual sales.
    """
    is_base_year = F.year("sale_date") == base_year
    product_totals = (
        filter_by_years(sales, base_year, base_year + 1)
        .groupBy(
            "customer_id", F.month("sale_date").alias("target_month"), "product_id"
        )
        .agg(
            F.sum(F.when(is_base_year, F.col("line_total_usd"))).alias("sold_usd"),
            F.sum(F.when(~is_base_year, F.col("line_total_usd"))).alias("actual"),
        )
        .withColumn(
            "target", F.when(F.col("sold_usd") > 0, scale_amount(NEXT_YEAR_FACTOR))
        )
        .filter("target IS NOT NULL OR actual IS NOT NULL")
    )
    monthly_totals = product_totals.groupBy("customer_id", "target_month").agg(
        total("target").alias("target_usd"),
        total("actual").alias("actual_usd"),
        F.count("target").alias("targeted_products"),
        F.expr("count_if(actual >= target) AS products_met"),
    )
    attainment_ratio = F.expr("try_divide(double(actual_usd), double(target_usd))")
    return monthly_totals.withColumn("attainment", attainment_ratio)


def compute_customer_statistics(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's order count, spend and average order value, defaulting to 0."""
    customer_totals = sales.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("line_total_usd").alias("spent"),
    )
    return customers.join(customer_totals, "customer_id", "left").select(
        "customer_id",
        "name",
        or_default("total_orders", 0).alias("total_orders"),
        or_default("spent", 0).cast(MONEY_TYPE).alias("total_spent"),
        or_default(average_amount("spent", "total_orders"), 0)
        .cast(MONEY_TYPE)
        .alias("avg_order_value"),
    )


def aggregate_monthly_sales(
    sales: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Aggregate lines, orders, customers, units and USD by month, category, country and channel."""
    categories = products.select("product_id", label("category").alias("category"))
    countries = customers.select("customer_id", label("country").alias("country"))
    enriched = lookup(lookup(sales, categories, "product_id"), countries, "customer_id")
    # Pre-aggregate lines to order level, since two distinct counts expand each row into three.
    order_totals = enriched.groupBy(
        or_default(month_label("sale_date"), UNKNOWN).alias("sale_month"),
        or_default("category", UNKNOWN).alias("category"),
        or_default("country", UNKNOWN).alias("country"),
        label("channel").alias("channel"),
        "order_id",
        "customer_id",
    ).agg(
        F.count("*").alias("lines"),
        *(F.sum(name).alias(name) for name in ("quantity", "line_total_usd")),
    )
    return order_totals.groupBy("sale_month", "category", "country", "channel").agg(
        F.sum("lines").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
        F.sum("quantity").alias("units"),
        total("line_total_usd").alias("total_usd"),
    )


def estimate_distinct_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and products per month, per year and for 'all'.

    One pass builds a HyperLogLog sketch per month. Longer periods merge the sketches, so only
    sketches are shuffled, never IDs.
    """
    id_columns = {
        f"approx_{entity}s": f"{entity}_id"
        for entity in ("order", "customer", "product")
    }
    monthly_sketches = sales.groupBy(F.trunc("sale_date", "month").alias("month")).agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(id_col, HLL_PRECISION_BITS).alias(name)
            for name, id_col in id_columns.items()
        ),
    )
    month = month_label("month")
    periods = F.array(
        or_default(month, "unknown"), F.substring(month, 1, 4), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(F.array_compact(periods)))
        .groupBy("period")
        .agg(
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Compute the order count, maximum order value and approximate quantiles per channel."""
    order_values = sales.groupBy(label("channel").alias("channel"), "order_id").agg(
        total("line_total_usd").alias("value")
    )
    channel_stats = order_values.groupBy("channel").agg(
        F.count("*").alias("order_count"),
        F.max("value").alias("max_usd"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    return channel_stats.selectExpr(
        "channel",
        "order_count",
        "max_usd",
        "quantiles[0] AS p50_usd",
        "quantiles[1] AS p90_usd",
        "quantiles[2] AS p99_usd",
    )

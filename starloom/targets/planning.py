"""Monthly sales targets per customer and product, derived from historical sales.

`sales` has the columns `customer_id`, `product_id`, `order_id`, `sale_date` and `line_total_usd`.
"""

import logging
from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.errors import DataError
from starloom.functions.money import MONEY_TYPE, average_amount, total
from starloom.operators.joins import semi_join
from starloom.star.calendar import CALENDAR_START
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_KEY = ("customer_id", "product_id", "target_year", "target_month")


@dataclass(frozen=True)
class Scenario:
    """The multiplier applied to historical sales and the maximum relative variation of targets."""

    multiplier: Decimal
    variation: Decimal


# Planning parameters.
SCENARIOS = {
    "CONSERVADOR": Scenario(Decimal("1.00"), Decimal("0.05")),
    "BALANCEADO": Scenario(Decimal("1.05"), Decimal("0.10")),
    "AGRESIVO": Scenario(Decimal("1.15"), Decimal("0.15")),
}
DEFAULT_SCENARIO = "BALANCEADO"
DEFAULT_GROWTH = Decimal("5.00")
MIN_TARGET_RATIO = Decimal("0.80")
STRETCH_TARGET_RATIO = Decimal("1.20")
NEXT_YEAR_FACTOR = Decimal("1.15")
SAME_YEAR_FACTOR = Decimal("0.90")
BASE_YEAR = CALENDAR_START.year


def read_warehouse_sales(warehouse: Warehouse) -> DataFrame:
    """Read `fact_sales` as `sales`, deriving the date from the month so date filters skip files."""
    return warehouse.read("fact_sales").selectExpr(
        "customer_key AS customer_id",
        "product_number AS product_id",
        "order_id",
        "date(concat(sale_month, '-01')) AS sale_date",
        "quantity",
        "line_total_usd",
    )


def filter_by_years(sales: DataFrame, start_year: int, end_year: int) -> DataFrame:
    """Filter sales to an inclusive year range, using a predicate that can be pushed down."""
    return sales.filter(
        F.col("sale_date").between(date(start_year, 1, 1), date(end_year, 12, 31))
    )


def fixed_targets(sales: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute next-year and retrospective targets for each positive base-year monthly total."""
    monthly_sales = (
        _group_by_month(filter_by_years(sales, base_year, base_year))
        .agg(_sum_sales_usd())
        .filter("sold_usd > 0")
    )
    target_structs = F.array(
        *(
            F.struct(
                F.lit(year).alias("target_year"),
                scale_amount(factor).alias("target_usd"),
            )
            for year, factor in (
                (base_year + 1, NEXT_YEAR_FACTOR),
                (base_year, SAME_YEAR_FACTOR),
            )
        )
    )
    return monthly_sales.drop("target_year").select("*", F.inline(target_structs))


def scenario_targets(
    sales: DataFrame,
    scenario: str = DEFAULT_SCENARIO,
    growth: Decimal | float = DEFAULT_GROWTH,
    seed: int = 0,
) -> DataFrame:
    """Compute targets that grow by `growth` percent a month, with minimum and stretch goals.

    Each target is varied by `noise`, from -100 to 99 percent of the scenario's variation. The noise
    is a hash of the seed and target key, so it is deterministic across reruns and task retries.
    """
    if scenario not in SCENARIOS:
        raise ValueError(
            f"unknown scenario {scenario!r}; choose from {', '.join(SCENARIOS)}"
        )
    config = SCENARIOS[scenario]
    percent = Decimal("0.01")
    monthly_growth = Decimal(str(growth)).quantize(percent) * percent
    month, noise = (
        F.col(name).cast("decimal(3,0)") for name in ("target_month", "noise")
    )
    base_factor = config.multiplier * (1 + monthly_growth * month)
    monthly_sales = _group_by_month(sales.filter("sale_date IS NOT NULL")).agg(
        _sum_sales_usd(), F.count_distinct("order_id").alias("order_count")
    )
    hash_noise = F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), *TARGET_KEY), 200) - 100
    return monthly_sales.withColumn("noise", hash_noise.cast("int")).withColumns(
        {
            "min_usd": scale_amount(base_factor * MIN_TARGET_RATIO),
            "stretch_usd": scale_amount(base_factor * STRETCH_TARGET_RATIO),
            "target_usd": scale_amount(
                base_factor * (1 + config.variation * percent * noise)
            ),
        }
    )


def scale_amount(factor: Column | Decimal, amount_col: str = "sold_usd") -> Column:
    """Multiply an amount by a factor with up to ten decimal places, rounding once to cents."""
    unrounded = F.col(amount_col).cast("decimal(22,2)") * F.lit(factor).cast(
        "decimal(15,10)"
    )
    return unrounded.cast(MONEY_TYPE)


def set_fixed_targets(
    warehouse: Warehouse, sales: DataFrame, base_year: int = BASE_YEAR
) -> dict[int, dict]:
    """Overwrite the targets table with `fixed_targets` and return the count and total per year."""
    with warehouse.transaction() as tx:
        tx.replace(sales_targets=fixed_targets(sales, base_year))
        yearly_totals = (
            tx.read("sales_targets")
            .groupBy("target_year")
            .agg(*_build_target_aggregates()[:2])
            .collect()
        )
    report = {
        year: {"target_count": count, "total_usd": usd}
        for year, count, usd in sorted(yearly_totals)
    }
    log.info("fixed targets: %s", report)
    return report


def write_scenario_targets(
    warehouse: Warehouse,
    sales: DataFrame,
    scenario: str = DEFAULT_SCENARIO,
    growth: Decimal | float = DEFAULT_GROWTH,
    seed: int = 0,
    clear_first: bool = False,
) -> dict[str, object]:
    """Write `scenario_targets` and return the table's count, total, min, max and mean.

    Unless `clear_first` is set, the targets are appended and an existing key raises `DataError`.
    """
    targets = scenario_targets(sales, scenario, growth, seed)
    with warehouse.transaction() as tx:
        if clear_first:
            tx.truncate("sales_targets")
        elif tx.writes("sales_targets"):
            conflict = semi_join(tx.read("sales_targets"), targets, TARGET_KEY).first()
            if conflict:
                key = {name: conflict[name] for name in TARGET_KEY}
                raise DataError(f"{key} already has a target; clear the targets first")
        tx.append(sales_targets=targets)
        report = (
            _with_average_target(
                tx.read("sales_targets").agg(*_build_target_aggregates())
            )
            .first()
            .asDict()
        )
    log.info("%s targets: %s", scenario, report)
    return report


def summarise_targets(targets: DataFrame) -> DataFrame:
    """Compute the target count, total, min, max and mean per month, per year and for 'all'."""
    monthly_stats = targets.groupBy("target_year", "target_month").agg(
        *_build_target_aggregates()
    )
    periods = F.array(
        F.format_string("%04d-%02d", "target_year", "target_month"),
        F.col("target_year").cast("string"),
        F.lit("all"),
    )
    return _with_average_target(
        monthly_stats.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("target_count").alias("target_count"),
            total("total_usd").alias("total_usd"),
            F.min("min_usd").alias("min_usd"),
            F.max("max_usd").alias("max_usd"),
        )
    )


def _group_by_month(sales: DataFrame):
    return sales.groupBy(
        "customer_id",
        "product_id",
        F.year("sale_date").alias("target_year"),
        F.month("sale_date").alias("target_month"),
    )


def _sum_sales_usd() -> Column:
    return total("line_total_usd").alias("sold_usd")


def _build_target_aggregates() -> list[Column]:
    return [
        F.count("*").alias("target_count"),
        total("target_usd").alias("total_usd"),
        F.min("target_usd").alias("min_usd"),
        F.max("target_usd").alias("max_usd"),
    ]


def _with_average_target(stats: DataFrame) -> DataFrame:
    return stats.withColumn("avg_usd", average_amount("total_usd", "target_count"))

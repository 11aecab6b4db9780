"""Read-only checks of a star schema's rates, totals and loads, regardless of which job built it."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.currency.conversion import with_crc_amounts
from starloom.functions.money import (
    CRC,
    MONEY_TYPE,
    convert_to_cents_at_rate,
    from_cents,
    total,
)
from starloom.functions.text import or_default
from starloom.operators.frames import literal_frame, union_all
from starloom.operators.ranking import top_n_per_key
from starloom.session import materialize
from starloom.star.facts import described_facts
from starloom.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

WHOLE_STAR = "all"
EXAMPLES = 10


def load_report(warehouse: Warehouse) -> DataFrame:
    """Report exchange rate coverage, USD and CRC totals and load lag per day and overall ('all').

    Only days with facts are included. Facts are pre-aggregated by their foreign keys, so the
    dimension joins process only a few rows per day.
    """
    fact_totals = (
        warehouse.read("fact_sales")
        .groupBy("time_id", "rate_id", "loaded_at", "fx_missing")
        .agg(F.count("*").alias("facts"), total("line_total_usd").alias("usd"))
        .join(warehouse.read("dim_time"), "time_id", "left")
        .join(warehouse.read("dim_exchange_rate"), "rate_id", "left")
        .selectExpr(
            "*", f"explode(array(string(calendar_date), '{WHOLE_STAR}')) AS period"
        )
    )
    has_rate = F.col("rate").isNotNull()
    lag_days = F.datediff("loaded_at", "calendar_date")
    conditions = {
        "fact_count": F.lit(True),
        "with_rate": has_rate,
        "without_rate": ~has_rate,
        "unconverted_count": F.col("fx_missing"),
    }
    counts = {
        name: or_default(F.sum(F.when(cond, F.col("facts"))), 0)
        for name, cond in conditions.items()
    }
    measures = counts | {
        "with_rate_pct": F.try_divide(100 * counts["with_rate"], counts["fact_count"]),
        "total_usd": total("usd"),
        "rated_usd": F.sum(F.when(has_rate, F.col("usd"))).cast(MONEY_TYPE),
        "avg_rate": F.try_divide(
            F.expr("double(sum(rate * facts))"), counts["with_rate"]
        ),
        "total_crc": from_cents(F.sum(convert_to_cents_at_rate("usd", "rate"))),
        "min_lag_days": F.min(lag_days),
        "max_lag_days": F.max(lag_days),
        "load_stamps": F.count_distinct("loaded_at"),
    }
    by_period = union_all(
        [fact_totals, literal_frame(warehouse.spark, "period", [WHOLE_STAR])]
    ).groupBy("period")
    return by_period.agg(*(measure.alias(name) for name, measure in measures.items()))


def count_facts_per_load(warehouse: Warehouse) -> DataFrame:
    """Count facts per load timestamp. Warn if there is only one, as lag is then uninformative."""
    facts = warehouse.read("fact_sales")
    loads = materialize(
        facts.groupBy("loaded_at").agg(F.count("*").alias("fact_count"))
    )
    if len(head := loads.take(2)) == 1:
        log.warning(
            "all %d facts have the load stamp %s", head[0].fact_count, head[0].loaded_at
        )
    return loads


def top_conversions_by_price(warehouse: Warehouse, limit: int = EXAMPLES) -> DataFrame:
    """Return each store's top converted CRC sales by unit price, with USD and CRC amounts.

    CRC amounts are converted back from rounded USD, so they may differ from what was paid.
    Only facts at or above their store's top-N cutoff are joined to the large dimensions.
    """
    sort_cols = "unit_price_usd", "line_total_usd", "quantity"
    rates = warehouse.read("dim_exchange_rate").dropna(subset="rate")
    crc_facts = warehouse.read("fact_sales").filter(F.col("currency") == CRC)
    facts_with_rate = crc_facts.join(rates, "rate_id", "left_semi")
    cutoffs = (
        top_n_per_key(
            facts_with_rate, "source_system", [*map(F.desc, sort_cols)], limit
        )
        .groupBy(F.col("source_system").alias("store"))
        .agg(F.min(F.struct(*sort_cols)).alias("least"))
    )
    meets_cutoff = F.expr("source_system <=> store") & (
        F.struct(*sort_cols) >= F.col("least")
    )
    candidates = materialize(
        facts_with_rate.join(F.broadcast(cutoffs), meets_cutoff, "left_semi")
    )
    enriched = described_facts(warehouse, candidates)
    order_by = [*map(F.desc, sort_cols), "order_key", "sku"]
    return with_crc_amounts(
        top_n_per_key(enriched, "source_system", order_by, limit)
    ).select(
        *(
            "source_system",
            "rank_no",
            "order_key",
            "sku",
            "product_name",
            "order_date",
            "quantity",
        ),
        *(
            "unit_price_usd",
            "line_total_usd",
            "rate",
            "unit_price_crc",
            "line_total_crc",
        ),
    )

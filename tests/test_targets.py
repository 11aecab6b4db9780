"""Test scenario targets and approximate aggregations against plain Python results."""

import random
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from starloom import Landing
from starloom.errors import DataError
from starloom.targets import planning, queries
from starloom.targets.sql import SCENARIO_TARGET_BOUNDS
from tests.support import assert_same_rows, write_landing_file, run_sql, collect_tuples


@pytest.fixture(scope="module")
def sales() -> list[dict]:
    """Generate enough sales to make the sketches approximate, including refunds and null dates."""
    rng = random.Random(11)
    sale_dates = (date(2024, 1, 31), date(2024, 12, 1), date(2025, 1, 1), None)
    return [
        {
            "sale_id": sale_id,
            "order_id": rng.randrange(40_000),
            "customer_id": rng.choice((1, rng.randrange(60))),
            "product_id": rng.randrange(40),
            "sale_date": rng.choice(sale_dates),
            "channel": (
                "fax" if sale_id == 0 else rng.choice(("WEB", " web", "web", " ", None))
            ),
            "line_total_usd": Decimal(rng.randint(-500, 9000)).scaleb(-2),
        }
        for sale_id in range(60_000)
    ]


@pytest.fixture(scope="module")
def folder(sales, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("sales")
    write_landing_file(path, "fact_history", sales)
    return str(path)


def round_to_cents(amount: Decimal) -> Decimal:
    return amount.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_scenario_targets_match_formula(spark, sales, folder):
    sales_by_key = defaultdict(list)
    for sale in sales:
        if day := sale["sale_date"]:
            sales_by_key[
                sale["customer_id"], sale["product_id"], day.year, day.month
            ].append(sale)
    targets = queries.scenario_targets(spark, folder).collect()
    assert Counter(row[:4] for row in targets) == Counter(sales_by_key.keys())
    for row in targets:
        sold_usd = sum(sale["line_total_usd"] for sale in sales_by_key[row[:4]])
        base_usd = sold_usd * Decimal("1.05") * (1 + Decimal("0.05") * row.target_month)
        assert row.sold_usd == sold_usd
        assert row.order_count == len(
            {sale["order_id"] for sale in sales_by_key[row[:4]]}
        )
        assert row.min_usd == round_to_cents(base_usd * Decimal("0.8"))
        assert row.stretch_usd == round_to_cents(base_usd * Decimal("1.2"))
        assert row.target_usd == round_to_cents(
            base_usd * (1 + Decimal("0.001") * row.noise)
        )
    assert {row.noise for row in targets} == set(range(-100, 100))
    noise_histogram = Counter((row.noise + 100) // 50 for row in targets)
    assert all(
        count == pytest.approx(len(targets) / 4, rel=0.1)
        for count in noise_histogram.values()
    )


def test_scenario_bounds_match_reference_sql(spark, odd_folder):
    bounds_df = queries.scenario_targets(spark, odd_folder).drop("noise", "target_usd")
    assert_same_rows(bounds_df, run_sql(odd_folder, SCENARIO_TARGET_BOUNDS))


def test_noise_depends_only_on_seed_and_key(landing):
    history_df = landing.table("fact_history")
    doubled_df = history_df.withColumn(
        "line_total_usd", F.col("line_total_usd") * 2
    ).repartition(3)

    def collect_noise(df, seed):
        return collect_tuples(
            planning.scenario_targets(df, seed=seed), *planning.TARGET_KEY, "noise"
        )

    assert (
        collect_noise(history_df, 1)
        == collect_noise(doubled_df, 1)
        != collect_noise(history_df, 2)
    )


def test_overwriting_scenario_targets_requires_clear_first(landing, warehouse):
    history_df = landing.table("fact_history")
    conservative = planning.write_scenario_targets(warehouse, history_df, "CONSERVADOR")
    with pytest.raises(DataError, match="already has a target"):
        planning.write_scenario_targets(warehouse, history_df)
    with pytest.raises(ValueError, match="unknown scenario"):
        planning.write_scenario_targets(
            warehouse, history_df, "OPTIMISTA", clear_first=True
        )
    aggressive = planning.write_scenario_targets(
        warehouse, history_df, "AGRESIVO", clear_first=True
    )
    assert aggressive["target_count"] == conservative["target_count"]
    assert aggressive["total_usd"] > conservative["total_usd"]


def test_set_fixed_targets_overwrites_table(spark, folder, warehouse):
    history_df = Landing(spark, folder).table("fact_history")
    first_result = planning.set_fixed_targets(warehouse, history_df)
    assert list(first_result) == [2024, 2025]
    assert planning.set_fixed_targets(warehouse, history_df) == first_result


def test_approx_distinct_counts_are_within_five_percent(spark, sales, folder):
    sales_by_period = defaultdict(list)
    for sale in sales:
        day = sale["sale_date"]
        for period in (
            "all",
            *((f"{day:%Y-%m}", f"{day:%Y}") if day else ("unknown",)),
        ):
            sales_by_period[period].append(sale)
    estimates = queries.approx_distinct_counts(spark, folder).collect()
    assert sorted(row.period for row in estimates) == sorted(sales_by_period)
    for row in estimates:
        assert row.line_count == len(sales_by_period[row.period])
        for entity in ("order", "customer", "product"):
            exact_count = len(
                {sale[f"{entity}_id"] for sale in sales_by_period[row.period]}
            )
            assert row[f"approx_{entity}s"] == pytest.approx(
                exact_count, rel=0.05, abs=2
            )


def test_approx_quantiles_are_actual_order_values_within_rank_tolerance(
    spark, sales, folder
):
    order_totals_by_channel = defaultdict(Counter)
    for sale in sales:
        channel = (sale["channel"] or "").strip().upper() or "UNKNOWN"
        order_totals_by_channel[channel][sale["order_id"]] += sale["line_total_usd"]
    estimates = queries.approx_order_value_quantiles(spark, folder).collect()
    assert sorted(row.channel for row in estimates) == sorted(order_totals_by_channel)
    for row in estimates:
        values = sorted(order_totals_by_channel[row.channel].values())
        assert (row.order_count, row.max_usd) == (len(values), values[-1])
        for quantile, estimate in (
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ):
            ranks = (rank for rank, value in enumerate(values, 1) if value == estimate)
            rank_error = min(abs(rank - quantile * len(values)) for rank in ranks)
            assert rank_error <= 0.005 * len(values) + 1

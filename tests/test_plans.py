"""Test that rejected, partially failed and resumed load plans leave the warehouse consistent."""

from datetime import date

import pytest

from starloom.currency.rates import promote_rates, upsert_manual_rates
from starloom.errors import DataError, NotReadyError
from starloom.plans import ledger, refresh
from starloom.plans.promotion import promote
from starloom.plans.rebuild import rebuild_star
from starloom.sources.staging import LandedStaging
from starloom.star import facts
from starloom.star.calendar import REPORTING_PERIOD
from tests.support import assert_same_rows, get_expected_rows, collect_tuples

YEAR_RANGE = date(2024, 1, 1), date(2024, 12, 31)


def killed(*args, **kwargs):
    raise OSError("the job is killed")


def test_rebuild_rejects_empty_staging(warehouse):
    with pytest.raises(NotReadyError):
        rebuild_star(warehouse)
    assert not warehouse.folders("dim_time")


def test_failed_refresh_resumes_without_rerunning_completed_stages(
    landing, odd_folder, warehouse, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(refresh, "set_fixed_targets", killed)
        refresh.refresh(warehouse, landing, "monday", period=REPORTING_PERIOD)
    assert warehouse.mark("refresh/targets")["outcome"] == refresh.FAILED

    for completed_step in ("extract_stores", "rebuild_star", "refresh_rules"):
        monkeypatch.setattr(refresh, completed_step, killed)
    outcomes = refresh.refresh(warehouse, landing, period=REPORTING_PERIOD)
    assert {stage["outcome"] for stage in outcomes.values()} == {refresh.DONE}
    summary_df = refresh.refresh_summary(warehouse)
    assert_same_rows(summary_df, get_expected_rows(odd_folder, "end_to_end_refresh"))
    with pytest.raises(OSError):
        refresh.refresh(warehouse, landing, "tuesday", ["star"])


@pytest.mark.parametrize(
    "start, end", [YEAR_RANGE[::-1], YEAR_RANGE], ids=["backwards", "not over yet"]
)
def test_load_date_range_rejects_invalid_range(landing, warehouse, start, end):
    with pytest.raises(ValueError):
        ledger.load_date_range(warehouse, landing, start, end, today=YEAR_RANGE[1])


def test_get_pending_days_skips_malformed_ledger_file_lines(tmp_path, warehouse):
    ledger_file = tmp_path / "done.txt"
    ledger_file.write_text("2024-01-01\n\nayer\n2024-13-01\n 2024-01-03 \n")
    pending_df = ledger.get_pending_days(
        warehouse, YEAR_RANGE[0], date(2024, 1, 4), str(ledger_file)
    )
    assert collect_tuples(pending_df) == [(date(2024, 1, 2),), (date(2024, 1, 4),)]


def test_range_load_promotion_and_rebuild_keep_star_schema_consistent(
    landing, odd_folder, warehouse, monkeypatch
):
    def collect_facts() -> list[tuple]:
        key_columns = "order_id", "customer_key", "product_number", "time_id"
        return collect_tuples(
            warehouse.read("fact_sales"), "source_system", "line_key", *key_columns
        )

    upsert_manual_rates(warehouse, landing.table("exchange_rates"))
    promote_rates(warehouse)
    with pytest.raises(DataError, match="cannot be loaded"):
        ledger.load_date_range(warehouse, landing, *YEAR_RANGE, strict=True)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(facts, "fact_rows", killed)
        ledger.load_date_range(warehouse, landing, *YEAR_RANGE)
    assert not any(
        map(warehouse.folders, ("load_ledger", "dim_customer", "fact_sales"))
    )

    assert [
        ledger.load_date_range(warehouse, landing, *YEAR_RANGE) for _ in range(2)
    ] == [366, 0]
    range_load_facts = collect_facts()
    run_numbers = get_expected_rows(odd_folder, "incremental_ledger_load")[
        "run_no"
    ].to_pylist()
    assert len(range_load_facts) == run_numbers.count(1)

    staging = LandedStaging(landing).with_sales_materialized()
    promote(warehouse, staging)
    facts.validate_star_schema(warehouse)
    assert set(range_load_facts) < set(collect_facts())
    assert len({fact[:2] for fact in collect_facts()}) == len(collect_facts())
    by_order = facts.described_facts(warehouse).groupBy("order_id", "order_total_usd")
    assert all(
        total == line_sum
        for _, total, line_sum in collect_tuples(by_order.sum("line_total_usd"))
    )

    rebuild_star(warehouse, staging)
    assert ledger.get_pending_days(warehouse, *YEAR_RANGE).count() == 366

"""Physical plans of built-in jobs: filters and column pruning reach the
scan, no Python evaluation, and per-key scans never window all rows of a key
in one unpartitioned or key-only window."""

from __future__ import annotations

import pytest

from flowframe.plans import activity, ledger, purchases, ticks
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_columns_reach_the_scan(spark):
    plan = plan_of(activity.activity_by_hour(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    assert "ReadSchema: struct<ts:bigint,page:string>" in plan
    plan = plan_of(ledger.large_transactions(spark, data_dir()))
    assert "GreaterThanOrEqual(amount,5000)" in plan


@pytest.mark.parametrize("job", [activity.user_phases, ledger.card_time_gaps, purchases.purchase_running_total,
                                 ticks.tick_session_count, ticks.tick_count_window])
def test_ordered_jobs_stay_in_the_jvm_and_segmented(spark, job):
    plan = plan_of(job(spark, data_dir()))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    row_windows = [line for line in plan.split("\n") if line.strip().startswith(("Window [", "+- Window [", ":- Window ["))]
    for line in row_windows:
        partition_spec = line.rsplit("], [", 2)[-2] if "], [" in line else ""
        assert partition_spec.strip() != "", line[:200]


def test_top_n_is_limited_before_the_shuffle(spark):
    from flowframe.plans import contacts
    plan = plan_of(contacts.contact_top2_tel(spark, data_dir()))
    assert "WindowGroupLimit" in plan and "Partial" in plan

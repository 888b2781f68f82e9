"""Physical plans of the per-transfer jobs: lookups only, no pairing joins,
no Python in the hot path, and the period filter reaches the scan."""

import contextlib
import io

import pytest

from stablewatch.plans import features as FT
from stablewatch.plans import reports as R
from stablewatch.plans import swaps as SW
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "build",
    [
        lambda inp: FT.features_chain(inp),
        lambda inp: SW.swaps_usd(SW.decoded_chain(inp), SW.whitelist_chain(inp), inp.tokens, SW.O.prices_chain(inp)),
        lambda inp: TR.daily_flows(TR.classified_chain(inp)),
        lambda inp: R.top_counterparties(TR.classified_chain(inp)),
    ],
)
def test_no_pairing_joins_or_python(spark, sf0001, build):
    plan = plan_text(build(Inputs(spark, sf0001)))
    for name in FORBIDDEN:
        assert name not in plan, name


def test_features_push_the_period_into_the_transfer_scan(spark, sf0001):
    plan = plan_text(FT.features_chain(Inputs(spark, sf0001)))
    assert "LessThan(block_timestamp,2026-01-01 00:00:00.0)" in plan
    assert "GreaterThanOrEqual(block_timestamp,2023-01-01 00:00:00.0)" in plan


def test_transfer_chain_joins_lookups_by_broadcast(spark, sf0001):
    plan = plan_text(TR.classified_chain(Inputs(spark, sf0001)))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan


def test_top_k_limits_groups_before_the_shuffle(spark, sf0001):
    plan = plan_text(R.top_counterparties(TR.classified_chain(Inputs(spark, sf0001))))
    assert plan.count("WindowGroupLimit") >= 2

"""Plan checks: no Python evaluation or Cartesian products anywhere, and the
map-side ticket layers need no shuffle when they read from files."""

import pytest

from fareflow.plans import catalog, gold


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NAMES = [
    "silver_offers", "direct_tickets", "one_stop_tickets", "request_resolve", "offer_search_join",
    "search_request_tickets", "route_fare_summary", "offer_price_outliers", "offer_validation",
    "connection_reachability", "cheapest_ticket_per_request", "unknown_token_report", "request_status",
    "search_responses", "fare_watch_history", "segment_fare_flatten", "airline_offer_share",
]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_or_cartesian(spark, small, name):
    plan = _plan(catalog.job(name)(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


@pytest.mark.parametrize("job", [gold.silver_offers, gold.direct_tickets])
def test_map_side_layers_do_not_shuffle_offers(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    # Only broadcasts of the small dimensions may exchange data.
    assert "Exchange hashpartitioning" not in plan.replace("BroadcastExchange", "")


def test_ticket_scan_reads_only_needed_leaves(spark, small):
    plan = gold.one_stop_tickets(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "fareBasis" not in plan and "carrierCode" not in plan and "aircraft" not in plan

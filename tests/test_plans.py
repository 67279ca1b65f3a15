"""Plan shape: filters and column pruning reach the Parquet scan, no Python UDFs, no cartesian products."""

from tallyhouse.plans import commission, costs, issuer, marts, network, processor
from tallyhouse.plans.context import Sources


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    plan = _plan(marts.transfer_fx_daily(Sources(spark, sf001)))
    assert "PushedFilters: [IsNull(delete_time)]" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "raw_data" not in read_schema and "business_code" not in read_schema


def test_marts_rank_versions_on_used_columns_and_write_nothing(spark, sf001):
    src = Sources(spark, sf001)
    plan = _plan(marts.card_daily(src))
    scans = [part.split("\n")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert all(unused not in scan for scan in scans for unused in ("remarks", "special_source_data", "merchant_name", "raw_data"))
    assert src._workspace is None
    network.network_txn_detail(src)
    assert src._workspace is not None


def test_no_python_udf_or_cartesian_product(spark, sf001):
    for build in (issuer.issuer_cost_daily, network.network_daily, marts.owner_card_daily, costs.total_cost_daily, commission.commission_estimate):
        plan = _plan(build(Sources(spark, sf001)))
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (build.__name__, bad)


def test_channel_costs_price_daily_facts_without_moving_them(spark, sf001):
    src = Sources(spark, sf001)
    for build in (issuer.issuer_cost_daily, network.network_cost_daily, processor.processor_cost_daily):
        moved = [line for line in _plan(build(src)).splitlines() if "Exchange hashpartitioning" in line and "account_id" in line]
        assert not moved, (build.__name__, moved)


def test_revenue_and_cost_meet_in_one_shuffle(spark):
    revenue = spark.createDataFrame([], "stat_date date, account_id long, category string, effective_revenue double")
    amounts = ", ".join(f"{line.lower()}_cost decimal(38,4)" for line in costs.PRODUCT_LINES)
    cost = spark.createDataFrame([], f"report_date date, account_id long, {amounts}")
    assert _plan(costs.gross_profit_from(revenue, cost)).count("Exchange hashpartitioning") == 1

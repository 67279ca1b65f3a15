"""Backfill writers: every layer is written, and a rerun gives identical tables."""

import os
import tempfile

from tallyhouse.plans import backfill, costs, issuer
from tallyhouse.plans.context import Sources
from helpers import spark_rows


def test_backfill_writes_every_layer_and_reruns_identically(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = spark_rows(backfill.write_card_channel_layers(Sources(spark, folder), out))
    layers = sorted(os.listdir(out))
    assert {"issuer_daily", "network_daily", "processor_daily", "rebate_daily", "channel_cost_daily", "quarantine_unknown_card", "network_txn_detail"} <= set(layers)
    assert any(d.startswith("month=") for d in os.listdir(os.path.join(out, "network_daily")))
    kinds = {r[0] for r in spark.read.parquet(os.path.join(out, "issuer_daily")).select("row_kind").distinct().collect()}
    assert kinds == {"daily", "fixed_fee"}
    second = spark_rows(backfill.write_card_channel_layers(Sources(spark, folder), out))
    assert first == second
    assert first == spark_rows(costs.card_channel_cost_backfill(Sources(spark, folder)))


def test_issuer_profit_layers_match_the_query(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    written = backfill.write_issuer_profit_layers(Sources(spark, folder), out)
    expected = issuer.issuer_gross_profit_daily(Sources(spark, folder)).select(*written.columns)
    assert spark_rows(written) == spark_rows(expected)

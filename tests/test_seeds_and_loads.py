"""Loading monthly files and seeding the ledger: whole results, and reruns that change nothing."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.plans import issuer as I
from tallyhouse.plans import refresh as R
from tallyhouse.sources import ledger as L
from tallyhouse.sources.extracts import load_extracts, read_extract_files
from tallyhouse.sources.stored import MonthTable
from helpers import spark_rows
from tables import money, mutable, ts, write_tables


def test_files_with_different_columns_load_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good, bad = "03/05/2026 01:02:03 PM", "2026-03-05"

    def deliver(month, rows, columns="auth_txn_guid string, trans_date_time string"):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(f"{folder}/files/auth-{month}.parquet")

    deliver("2026-04", [(good, "a", "x"), (good, "b", "y"), (bad, "c", None), (good, "b", "y")], "trans_date_time string, auth_txn_guid string, merchant_country string")
    deliver("2026-05", [("b", good), ("c", good), ("d", good)])
    tables = [MonthTable(spark, f"{folder}/{name}", "month") for name in ("loaded", "unusable")]
    load = lambda: spark_rows(load_extracts(spark, f"{folder}/files", *tables))
    stored = lambda: spark_rows(tables[0].read().select("auth_txn_guid", "extract_month", "merchant_country"))
    for _ in range(2):
        assert load() == [("2026-04", 4, 1, 1, 2), ("2026-05", 3, 0, 1, 2)]
        assert stored() == [("a", "2026-04", "x"), ("b", "2026-04", "y"), ("c", "2026-05", None), ("d", "2026-05", None)]
    assert [r.reason for r in tables[1].read().collect()] == ["bad_time"]
    # A late file of an earlier month, in a folder of its own, takes its row from the later month.
    spark.createDataFrame([("d", good)], "auth_txn_guid string, trans_date_time string").write.parquet(f"{folder}/late/auth-2026-03.parquet")
    assert spark_rows(load_extracts(spark, f"{folder}/late", *tables)) == [("2026-03", 1, 0, 0, 1)]
    assert [r for r in stored() if r[0] in "cd"] == [("c", "2026-05", None), ("d", "2026-03", None)]


def test_seeded_rates_leave_all_rates_as_they_were(spark):
    row = lambda i, month, amount, tag="ISSUER_SERVICE_RATE", **kw: mutable(**{"id": i, "product_line": "CARD", "provider": "ISSUER", "tag": tag, "statistics_time": ts(month), "amount": money(amount), "detail": "x", **kw})
    rows = [row(5, "2099-01-01 00:00:00", "1.5"), row(6, "2025-12-31 16:00:00", "2"), row(9, "2026-01-31 16:00:00", "3", delete_time=ts("2026-03-01 00:00:00"))]
    path = os.path.join(write_tables(spark, {"monthly_ledger": rows}), "monthly_ledger.parquet")
    months, tags = L.month_range(spark, *R.REPORT_MONTHS), [I.rate_tag(f) for f in I.ALL_FEES]
    rates = lambda: spark_rows(L.monthly_rates(spark.read.parquet(path), months, tags).select("month", "tag", "rate"))
    before = rates()
    added = {(str(r.month), r.tag): r for r in R.seed_rates(spark, path).collect()}
    assert len(added) == 12 * len(tags) - 1 and ("2026-01-01", "ISSUER_SERVICE_RATE") not in added
    february = added["2026-02-01", "ISSUER_SERVICE_RATE"]
    assert (float(february.amount), february.detail, february.statistics_time) == (1.5, "2026-02", ts("2026-01-31 16:00:00"))
    assert rates() == before and R.seed_rates(spark, path).count() == 0
    stored = spark.read.parquet(path)
    assert stored.count() == stored.select("id").distinct().count() == len(rows) + len(added)


def test_random_ids_in_file_names_are_no_months(spark, tmp_path):
    for name in ("part-00000-01ab2cd3-0000-4000-8000-000000000000.parquet", "part-00001-abcd1234-05ab-4000-8123-09ab00000000.parquet"):
        file = tmp_path / "auth-2026-03.parquet" / name
        file.parent.mkdir(exist_ok=True)
        pq.write_table(pa.table({"auth_txn_guid": ["a"]}), file)
    assert [r["extract_month"] for r in read_extract_files(spark, str(tmp_path)).collect()] == ["2026-03"] * 2

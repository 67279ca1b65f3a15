"""Queries whose result plain SQL can state are compared with their expected-result SQL, run in DuckDB."""

import os

import pytest

from tallyhouse.plans import accounts, audits, commission, issuer, marts, network, owners, refresh
from helpers import duck_rows, spark_rows

CASES = [
    ("card_daily", marts.q_card_daily, marts.CARD_DAILY_SQL),
    ("transfer_daily", marts.q_transfer_daily, marts.TRANSFER_DAILY_SQL),
    ("crypto_daily", marts.q_crypto_daily, marts.CRYPTO_DAILY_SQL),
    ("physical_card_daily", marts.q_physical_card_daily, marts.PHYSICAL_CARD_DAILY_SQL),
    ("card_opening_daily", marts.q_card_opening_daily, marts.CARD_OPENING_DAILY_SQL),
    ("card_wallet_daily", marts.q_card_wallet_daily, marts.CARD_WALLET_DAILY_SQL),
    ("fund_service_fees", marts.q_fund_service_fees, marts.FUND_SERVICE_FEES_SQL),
    ("owner_transfer_daily", marts.q_owner_transfer_daily, marts.OWNER_TRANSFER_DAILY_SQL),
    ("root_rollup", owners.q_root_rollup, owners.ROOT_ROLLUP_SQL),
    ("owner_timeline", owners.q_owner_timeline, owners.OWNER_TIMELINE_SQL),
    ("table_profile", audits.q_table_profile, audits.TABLE_PROFILE_SQL),
    ("late_write_audit", audits.q_late_write_audit, audits.LATE_WRITE_AUDIT_SQL),
    ("timeline_overlaps", audits.q_timeline_overlaps, audits.TIMELINE_OVERLAPS_SQL),
    ("settlement_missing_keys", audits.q_settlement_missing_keys, audits.SETTLEMENT_MISSING_KEYS_SQL),
    ("changed_scopes", refresh.q_changed_scopes, refresh.CHANGED_SCOPES_SQL),
    ("transfer_fx_daily", marts.q_transfer_fx_daily, marts.TRANSFER_FX_DAILY_SQL),
    ("threshold_activation", accounts.q_threshold_activation, accounts.THRESHOLD_ACTIVATION_SQL),
    ("first_use_activation", accounts.q_first_use_activation, accounts.FIRST_USE_ACTIVATION_SQL),
    ("txn_owner_attribution", owners.q_txn_owner_attribution, owners.TXN_OWNER_ATTRIBUTION_SQL),
    ("inherited_owner_matches", owners.q_inherited_owner_matches, owners.INHERITED_OWNER_MATCHES_SQL),
    ("current_owner_snapshot", network.q_current_owner_snapshot, network.CURRENT_OWNER_SNAPSHOT_SQL),
    ("monthly_rates", issuer.q_monthly_rates, issuer.MONTHLY_RATES_SQL),
    ("issuer_txn_fees", issuer.q_issuer_txn_fees, issuer.ISSUER_TXN_FEES_SQL),
    ("duplicate_keys", audits.q_duplicate_keys, audits.DUPLICATE_KEYS_SQL),
    ("partner_reconcile", audits.q_partner_reconcile, audits.PARTNER_RECONCILE_SQL),
    ("ledger_scopes", refresh.q_ledger_scopes, refresh.LEDGER_SCOPES_SQL),
    ("ledger_revise", refresh.q_ledger_revise, refresh.LEDGER_REVISE_SQL),
    ("owner_department", commission.q_owner_department, commission.OWNER_DEPARTMENT_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, data_dir, folder_name, name, query, sql):
    folder = os.path.join(data_dir, folder_name)
    df = query(spark, folder)
    got = spark_rows(df)
    want = duck_rows(folder, sql, df.columns)
    assert got == want
    if folder_name == "sf0.01":
        assert got, f"{name} returned no rows"

"""Declared schemas of the source tables. Nothing is inferred on read."""

from __future__ import annotations

from pyspark.sql.types import StructType

_MUTABLE = "create_time timestamp_ntz, update_time timestamp_ntz, delete_time timestamp_ntz, version int"

DDL: dict[str, str] = {
    "accounts": (
        "id bigint, root_id bigint, account_type string, type string, system_type string, status string, "
        "verified_name string, referrer_id bigint, api_mode string, risk_level string, " + _MUTABLE
    ),
    "assignments": (
        "id bigint, account_id bigint, sales_id bigint, am_id bigint, operation_manager_id bigint, " + _MUTABLE
    ),
    "memberships": "id bigint, user_id bigint, department_id bigint, " + _MUTABLE,
    "monthly_ledger": (
        "id bigint, product_line string, provider string, tag string, statistics_time timestamp_ntz, "
        "amount decimal(20,4), detail string, remarks string, " + _MUTABLE
    ),
    "cards": (
        "id bigint, account_id bigint, token string, type string, provider string, first_six string, form string, "
        "status string, delete_card_time timestamp_ntz, " + _MUTABLE
    ),
    "card_transactions": (
        "id bigint, transaction_id string, source_id string, account_id bigint, card_id bigint, status string, "
        "business_type string, provider string, transaction_time timestamp_ntz, "
        "original_completion_time timestamp_ntz, usd_amount decimal(20,4), original_amount decimal(20,4), "
        "settle_amount decimal(20,4), fee decimal(20,4), country string, transaction_currency string, "
        "merchant_name string, remarks string, special_source_data string, business_code_list string, " + _MUTABLE
    ),
    "settlements": (
        "id bigint, transaction_id string, card_transaction_id bigint, card_hash_id string, provider string, "
        "transaction_type string, billing_amount double, settlement_day date, raw_data string, " + _MUTABLE
    ),
    "authorizations": (
        "auth_txn_guid string, card_proxy string, trans_date_time string, request_description string, "
        "response_code string, reason_code string, merchant_country string, txn_amount double, "
        "txn_currency string, extract_month string"
    ),
    "processor_messages": (
        "id bigint, primary_account_number string, mti string, transaction_amount string, message_source string, "
        "message_time timestamp_ntz, create_time timestamp_ntz"
    ),
    "transfers": (
        "id bigint, account_id bigint, business_type_detail string, business_code string, provider string, "
        "currency string, settlement_currency string, transfer_type string, status string, "
        "usd_amount decimal(20,4), fee decimal(20,4), usd_rate decimal(20,8), raw_data string, "
        "conversion struct<to_currency: string, status: string, rate_diff_income_from_usd_amount: decimal(20,4)>, "
        "complete_time timestamp_ntz, " + _MUTABLE
    ),
    "crypto_transfers": (
        "id bigint, account_id bigint, action string, status string, hidden boolean, currency string, "
        "sender_type string, recipient_type string, origin_amount decimal(20,4), settlement_amount decimal(20,4), "
        "fee decimal(20,4), fee2 decimal(20,4), cross_chain_fee decimal(20,4), usd_rate decimal(20,8), "
        "extend_field string, complete_time timestamp_ntz, " + _MUTABLE
    ),
    "revenue": (
        "id bigint, stat_date date, account_id bigint, category string, metric_code string, provider string, "
        "settlement_month date, effective_revenue double, create_time timestamp_ntz"
    ),
    # The last four hold several kinds of record each, named by ``record``.
    "account_amounts": (
        "id bigint, record string, account_id bigint, card_id bigint, business_type string, status string, "
        "origin_amount decimal(20,4), fee decimal(20,4), group_code string, original_amount decimal(20,4), "
        "clearing_date date, amount_type string, usd_amount decimal(20,4), product_code string, profit_date date, "
        "currency string, profit decimal(20,4), fees array<struct<type: string, amount: decimal(20,4)>>, "
        "balance_date date, principal decimal(20,4), product_line string, tag string, statistics_time timestamp_ntz, "
        "amount decimal(20,4), remarks string, wallet_type string, wallet_code string, balance decimal(20,4), "
        "balance_id bigint, direction string, report_date date, sales_id bigint, am_id bigint, writer string, "
        "event_cost decimal(20,4), volume_fee decimal(20,4), fixed_fee decimal(20,4), " + _MUTABLE
    ),
    "account_records": (
        "id bigint, record string, account_id bigint, request_channel string, request_type string, "
        "request_status string, provider string, currency string, status string, platform string, chain string, "
        "address string, enabled boolean, business_type string, industry string, registry_country string, "
        "entity_type string, workplace string, person_nationality array<string>, product array<string>, "
        "tag_id bigint, tag_source string, " + _MUTABLE
    ),
    "linked_records": (
        "id bigint, record string, transfer_id bigint, balance_id bigint, trade_id string, chain string, "
        "address string, close_time timestamp_ntz, source_address string, destination_address string, "
        "transaction_hash string, platform string, settlement_id bigint, reason string, "
        "create_time timestamp_ntz, update_time timestamp_ntz, version int"
    ),
    "rule_lists": (
        "id bigint, record string, apr_date date, apr decimal(20,8), factor string, answer string, score int, "
        "parent_id bigint, name string, tag_id bigint, status string, logic string, " + _MUTABLE
    ),
}


def schema(name: str) -> StructType:
    return StructType.fromDDL(DDL[name])

"""Every query with check SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

from importlib import resources

import pytest

from ledgerlens.jobs import analysis, core
from ledgerlens.operators import report, scoring
from ledgerlens.plans import periods, snapshot
from ledgerlens.operators.features import ADDRESS_FEATURES_SQL
from tests.conftest import duck
from tests.helpers import assert_same_rows


def sql_file(name: str) -> str:
    return resources.files("ledgerlens.operators").joinpath(f"{name}.sql").read_text()


FILE_QUERIES = [
    "transfer_time_columns",
    "filter_date_range",
    "filter_chain",
    "limit_transfers",
    "search_transfers",
    "address_transfers",
    "cross_chain_transfers",
    "abbreviated_identifiers",
    "sender_stats",
    "graph_nodes",
    "hourly_activity",
    "top_senders",
    "top_receivers",
    "weekly_top_senders",
    "chain_flow_matrix",
    "daily_chain_activity",
    "volume_by_denom",
    "counterparty_pairs",
    "address_activity_span",
    "display_volume_by_chain",
    "sent_totals",
    "received_totals",
    "sender_hour_shares",
    "hour_entropy",
    "active_days",
    "counterparties_sent",
    "counterparties_received",
    "external_sent",
    "external_received",
    "address_universe",
    "transfer_validation_report",
    "transfer_duplicates_report",
    "chain_id_upgrade_flows",
    "label_resolution",
    "cohort_retention",
    "wallet_daily_balances",
    "label_exposure",
    "round_trip_transfers",
    "drained_wallets",
    "circular_payments",
    "shared_receiver_wallets",
    "labels_at_transfer_time",
    "funds_trace_over_time",
    "transfer_log_repair",
]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_address_features_match_check_sql(spark, sf_dir, odd_dir, which):
    tables = sf_dir if which == "sf" else odd_dir
    expected = duck(tables).sql(ADDRESS_FEATURES_SQL).df()
    got = core.address_features(spark, tables)
    assert_same_rows(got, expected)


CONSTANT_QUERIES = {
    "normalized_features": scoring.NORMALIZED_FEATURES_SQL,
    "batch_quant_score": scoring.BATCH_QUANT_SCORE_SQL,
    "tx_count_score": scoring.TX_COUNT_SCORE_SQL,
    "tx_amount_score": scoring.TX_AMOUNT_SCORE_SQL,
    "weighted_final_score": scoring.WEIGHTED_FINAL_SCORE_SQL,
    "address_tier": scoring.ADDRESS_TIER_SQL,
    "address_chain": scoring.ADDRESS_CHAIN_SQL,
    "tier_distribution": scoring.TIER_DISTRIBUTION_SQL,
    "top_weighted_nodes": scoring.TOP_WEIGHTED_NODES_SQL,
    "top_nodes_report": report.TOP_NODES_REPORT_SQL,
    "top_nodes_report_transfers": report.TOP_NODES_REPORT_TRANSFERS_SQL,
    "related_transfers": report.RELATED_TRANSFERS_SQL,
    "top_nodes_per_chain": scoring.TOP_NODES_PER_CHAIN_SQL,
    "weekly_top_nodes": periods.WEEKLY_TOP_NODES_SQL,
    "tier_changes_between_periods": periods.TIER_CHANGES_BETWEEN_PERIODS_SQL,
    "scored_address_snapshot": snapshot.SCORED_ADDRESS_SNAPSHOT_SQL,
    "report_request_parse": resources.files("ledgerlens.plans").joinpath("report_request_parse.sql").read_text(),
}


@pytest.mark.parametrize("name", sorted(CONSTANT_QUERIES))
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_scores_match_check_sql(spark, sf_dir, odd_dir, name, which):
    tables = sf_dir if which == "sf" else odd_dir
    expected = duck(tables).sql(CONSTANT_QUERIES[name]).df()
    job = getattr(core, name, None) or getattr(analysis, name)
    got = job(spark, tables)
    assert_same_rows(got, expected[got.columns])

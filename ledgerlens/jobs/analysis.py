"""Jobs beyond the report routes: graph, sketches, quality, labels, learning,
periods, batched request answering, CSV ingest, merge and snapshots."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions.time import day_start_ms, to_date
from ledgerlens.operators import features as feat
from ledgerlens.operators import breaks, circles, communities, drains, forecast, graph, labels, learning, quality, report, similarity, sketches, wallets
from ledgerlens.operators import scoring as sc
from ledgerlens.plans import batch_requests as br
from ledgerlens.plans import ingest, merge, periods, repair, requests
from ledgerlens.plans.snapshot import write_scored_snapshot
from ledgerlens.sources import csv_export, csv_lines
from ledgerlens.sources.tables import read_table, read_transfers
from ledgerlens.storage import source_key, work_dir

log = logging.getLogger(__name__)

BUSIEST_WALLET = "kestrel.fpbwaiudwqenf"


def _t(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transfers(spark, tables_dir)


# Graph ----------------------------------------------------------------------

def address_pagerank(spark, tables_dir):
    return graph.address_pagerank(_t(spark, tables_dir))


def address_components(spark, tables_dir):
    return graph.address_components(_t(spark, tables_dir))


def network_core(spark, tables_dir):
    return graph.network_core(_t(spark, tables_dir))


def wallet_communities(spark, tables_dir):
    return communities.wallet_communities(_t(spark, tables_dir))


def two_hop_neighbourhood(spark, tables_dir, source=BUSIEST_WALLET):
    return graph.two_hop_neighbourhood(_t(spark, tables_dir), source)


# Sketches -------------------------------------------------------------------

def approx_counterparties(spark, tables_dir):
    return sketches.approx_counterparties(_t(spark, tables_dir))


def approx_top_senders(spark, tables_dir):
    return sketches.approx_top_senders(_t(spark, tables_dir))


def approx_amount_quantiles(spark, tables_dir):
    return sketches.approx_amount_quantiles(_t(spark, tables_dir))


def approx_daily_active_addresses(spark, tables_dir):
    return sketches.approx_daily_active_addresses(_t(spark, tables_dir))


# Quality and labels ---------------------------------------------------------

def transfer_validation_report(spark, tables_dir):
    return quality.transfer_validation_report(
        _t(spark, tables_dir), read_table(spark, tables_dir, "chains"), read_table(spark, tables_dir, "denoms")
    )


def chain_id_upgrade_flows(spark, tables_dir):
    return quality.chain_id_upgrade_flows(_t(spark, tables_dir), read_table(spark, tables_dir, "chains"))


def transfer_duplicates_report(spark, tables_dir):
    return quality.transfer_duplicates_report(_t(spark, tables_dir))


def label_resolution(spark, tables_dir):
    return labels.label_resolution(read_table(spark, tables_dir, "address_labels"))


def _resolved(spark, tables_dir):
    return labels.label_resolution(read_table(spark, tables_dir, "address_labels"))


def labels_at_transfer_time(spark, tables_dir):
    return labels.labels_at_transfer_time(_t(spark, tables_dir), read_table(spark, tables_dir, "address_labels"))


def transfer_log_repair(spark, tables_dir):
    """Writes the repaired and the quarantined rows and returns the repaired ones."""
    chains, denoms = read_table(spark, tables_dir, "chains"), read_table(spark, tables_dir, "denoms")
    return repair.repair_transfer_log(_t(spark, tables_dir), chains, denoms).transfers


# Wallets --------------------------------------------------------------------

def cohort_retention(spark, tables_dir):
    return wallets.cohort_retention(_t(spark, tables_dir))


def wallet_daily_balances(spark, tables_dir):
    return wallets.wallet_daily_balances(_t(spark, tables_dir))


def label_exposure(spark, tables_dir):
    return wallets.label_exposure(_t(spark, tables_dir), _resolved(spark, tables_dir))


def shared_receiver_wallets(spark, tables_dir):
    return similarity.shared_receiver_wallets(_t(spark, tables_dir))


def circular_payments(spark, tables_dir):
    return circles.circular_payments(_t(spark, tables_dir))


def drained_wallets(spark, tables_dir):
    return drains.drained_wallets(_t(spark, tables_dir))


def chain_volume_breaks(spark, tables_dir):
    return breaks.chain_volume_breaks(read_table(spark, tables_dir, "transfer_arrivals"))


def round_trip_transfers(spark, tables_dir):
    return wallets.round_trip_transfers(_t(spark, tables_dir))


def funds_trace_over_time(spark, tables_dir, wallet="kestrel.kefwc54syruxn", start_date="2025-04-14"):
    return wallets.funds_trace_over_time(_t(spark, tables_dir), wallet, day_start_ms(to_date(start_date)))


def score_bot_separation(spark, tables_dir):
    scored = sc.scored_addresses(feat.address_features(_t(spark, tables_dir)))
    return wallets.score_bot_separation(scored, _resolved(spark, tables_dir))


def ranking_weight_sensitivity(spark, tables_dir):
    return sc.ranking_weight_sensitivity(sc.scored_addresses(feat.address_features(_t(spark, tables_dir))))


def localized_ranking_report(spark, tables_dir, start_date="2025-03-24", end_date="2025-04-06", zone="Europe/Berlin"):
    """The report for German readers: local dates and hours, German tier names.

    Writes the nodes and the transfer list side by side, logs where, and returns the nodes.
    """
    tiers = [(0.75, "Diamant"), (0.5, "Gold"), (0.25, "Silber")]
    ranking = report.top_nodes_report(
        _t(spark, tables_dir), start_date, end_date, time_zone=zone, tier_bounds=tiers, lowest_tier="Bronze"
    )
    out = work_dir(spark, "localized_ranking_report", fresh=True)
    ranking.nodes.write.parquet(f"{out}/nodes")
    ranking.transfers.write.parquet(f"{out}/transfers")
    log.info("wrote nodes and transfers below %s", out)
    return spark.read.parquet(f"{out}/nodes")


# Learning and forecasting ---------------------------------------------------

def bot_address_classifier(spark, tables_dir):
    feats = feat.address_features(_t(spark, tables_dir))
    resolved = labels.label_resolution(read_table(spark, tables_dir, "address_labels"))
    return learning.bot_address_classifier(feats, resolved)


def address_label_agreement(spark, tables_dir):
    feats = feat.address_features(_t(spark, tables_dir))
    resolved = labels.label_resolution(read_table(spark, tables_dir, "address_labels"))
    return learning.address_label_agreement(learning.bot_address_classifier(feats, resolved), resolved)


def address_behaviour_clusters(spark, tables_dir):
    return learning.address_behaviour_clusters(sc.scored_addresses(feat.address_features(_t(spark, tables_dir))))


def daily_volume_forecast(spark, tables_dir):
    return forecast.daily_volume_forecast(_t(spark, tables_dir))


# Periods --------------------------------------------------------------------

def weekly_top_nodes(spark, tables_dir):
    return periods.weekly_top_nodes(_t(spark, tables_dir))


def top_nodes_per_chain(spark, tables_dir):
    return periods.top_nodes_per_chain(sc.scored_addresses(feat.address_features(_t(spark, tables_dir))))


def tier_changes_between_periods(
    spark, tables_dir, before=("2025-03-03", "2025-03-30"), after=("2025-03-31", "2025-04-27")
):
    return periods.tier_changes_between_periods(_t(spark, tables_dir), before, after)


def scored_address_snapshot(spark, tables_dir, start_date="2025-03-03", end_date="2025-05-04"):
    root = work_dir(spark, "snapshots", source_key(tables_dir))
    return write_scored_snapshot(spark, _t(spark, tables_dir), root, start_date, end_date)


# Request log ----------------------------------------------------------------

def _requests(spark, tables_dir):
    return read_table(spark, tables_dir, "report_requests")


def report_request_parse(spark, tables_dir):
    return requests.parse_requests(_requests(spark, tables_dir))


def ranking_reports_per_request(spark, tables_dir):
    return br.ranking_reports_per_request(spark, _t(spark, tables_dir), _requests(spark, tables_dir))


def search_per_request(spark, tables_dir):
    return br.search_per_request(spark, _t(spark, tables_dir), _requests(spark, tables_dir))


def graph_nodes_per_request(spark, tables_dir):
    return br.graph_nodes_per_request(spark, _t(spark, tables_dir), _requests(spark, tables_dir))


def node_lookup_per_request(spark, tables_dir):
    return br.node_lookup_per_request(spark, _t(spark, tables_dir), _requests(spark, tables_dir))


def report_request_replay(spark, tables_dir):
    return br.report_request_replay(spark, _t(spark, tables_dir), _requests(spark, tables_dir))


# CSV drops ------------------------------------------------------------------

def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "transfer_csv_lines")


def csv_transfer_scan(spark, tables_dir):
    return csv_lines.csv_transfer_scan(_lines(spark, tables_dir))


def drop_reconciliation(spark, tables_dir):
    return repair.drop_reconciliation(_lines(spark, tables_dir), _t(spark, tables_dir))


def transfer_csv_ingest(spark, tables_dir):
    """Writes the curated and quarantine tables of this run and returns the curated rows."""
    out = work_dir(spark, "ingest", fresh=True)
    result = ingest.ingest_csv_drops(spark, _lines(spark, tables_dir), out)
    log.info("ingested drops: %s", result)
    return ingest.read_curated(spark, result)


def large_csv_load(spark, tables_dir):
    """Exports the transfer log as one CSV file and loads it again."""
    path = f"{work_dir(spark, 'csv-export', fresh=True)}.csv"
    csv_export.export_single_csv(_t(spark, tables_dir), path)
    return csv_export.read_single_csv(spark, path)


def transfer_incremental_merge(spark, tables_dir):
    """Merges the parsed drops into the append-only table of this source and returns its rows.

    The table stays in the shared work folder, so a second call adds only
    what is new; the number of rows added is logged.
    """
    root = work_dir(spark, "merged_transfers", source_key(tables_dir))
    incoming = csv_lines.transfer_csv_rows(_lines(spark, tables_dir))
    result = merge.merge_into(spark, root, _t(spark, tables_dir), incoming)
    log.info("merged drops into %s: %d rows added", root, result.rows_added)
    return merge.read_merged(spark, root)

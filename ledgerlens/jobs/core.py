"""Jobs over the transfer log: slices, summaries, features, scores and the report.

Parameters a report caller passes (dates, chain, address, caps) are keyword
arguments with the report's defaults or a representative value; every job reads the whole transfer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import features as feat
from ledgerlens.operators import filters as flt
from ledgerlens.operators import report as rep
from ledgerlens.operators import scoring as sc
from ledgerlens.operators import summaries as summ
from ledgerlens.schema import TRANSFER_COLUMNS
from ledgerlens.sources.tables import read_table, read_transfers

BUSIEST_WALLET = "kestrel.fpbwaiudwqenf"


def _t(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_transfers(spark, tables_dir)


# Slices ---------------------------------------------------------------------

def transfer_time_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flt.transfer_time_columns(_t(spark, tables_dir))


def filter_date_range(spark, tables_dir, start_date="2025-03-10", end_date="2025-03-16"):
    return flt.with_date(flt.filter_date_range(_t(spark, tables_dir), start_date, end_date))


def filter_chain(spark, tables_dir, chain="orvane"):
    return flt.with_date(flt.filter_chain(_t(spark, tables_dir), chain))


def limit_transfers(spark, tables_dir, n=1000):
    return flt.with_date(flt.limit_transfers(_t(spark, tables_dir), n))


def search_transfers(spark, tables_dir, start_date="2025-04-01", end_date="2025-04-07", chain="kestrel"):
    return flt.with_date(flt.search_transfers(_t(spark, tables_dir), start_date, end_date, chain))


def address_transfers(spark, tables_dir, address=BUSIEST_WALLET, limit=100):
    return flt.with_date(flt.address_transfers(_t(spark, tables_dir), address, limit))


def cross_chain_transfers(spark, tables_dir):
    return flt.with_date(flt.cross_chain_transfers(_t(spark, tables_dir)))


def abbreviated_identifiers(spark, tables_dir):
    return rep.abbreviated_identifiers(_t(spark, tables_dir))


# Summaries ------------------------------------------------------------------

def sender_stats(spark, tables_dir):
    return summ.sender_stats(_t(spark, tables_dir))


def graph_nodes(spark, tables_dir, limit=100):
    return summ.graph_nodes(_t(spark, tables_dir), limit)


def local_activity_calendar(spark, tables_dir, start_date="2025-03-10", end_date="2025-05-04", zone="Europe/Berlin"):
    return summ.local_activity_calendar(_t(spark, tables_dir), start_date, end_date, zone)


def hourly_activity(spark, tables_dir):
    return summ.hourly_activity(_t(spark, tables_dir))


def top_senders(spark, tables_dir, n=10):
    return summ.top_senders(_t(spark, tables_dir), n)


def top_receivers(spark, tables_dir, n=10):
    return summ.top_receivers(_t(spark, tables_dir), n)


def weekly_top_senders(spark, tables_dir, n=10):
    return summ.weekly_top_senders(_t(spark, tables_dir), n)


def chain_flow_matrix(spark, tables_dir):
    return summ.chain_flow_matrix(_t(spark, tables_dir))


def daily_chain_activity(spark, tables_dir):
    return summ.daily_chain_activity(_t(spark, tables_dir))


def volume_by_denom(spark, tables_dir):
    return summ.volume_by_denom(_t(spark, tables_dir), read_table(spark, tables_dir, "denoms"))


def address_activity_span(spark, tables_dir):
    return summ.address_activity_span(_t(spark, tables_dir))


def display_volume_by_chain(spark, tables_dir):
    return summ.display_volume_by_chain(_t(spark, tables_dir), read_table(spark, tables_dir, "denoms"))


def counterparty_pairs(spark, tables_dir):
    return summ.counterparty_pairs(_t(spark, tables_dir))


# Features -------------------------------------------------------------------

def sent_totals(spark, tables_dir):
    return feat.sent_totals(_t(spark, tables_dir))


def received_totals(spark, tables_dir):
    return feat.received_totals(_t(spark, tables_dir))


def sender_hour_shares(spark, tables_dir):
    return feat.sender_hour_shares(_t(spark, tables_dir))


def hour_entropy(spark, tables_dir):
    return feat.hour_entropy(_t(spark, tables_dir))


def active_days(spark, tables_dir):
    return feat.active_days(_t(spark, tables_dir))


def counterparties_sent(spark, tables_dir):
    return feat.counterparties_sent(_t(spark, tables_dir))


def counterparties_received(spark, tables_dir):
    return feat.counterparties_received(_t(spark, tables_dir))


def external_sent(spark, tables_dir):
    return feat.external_sent(_t(spark, tables_dir))


def external_received(spark, tables_dir):
    return feat.external_received(_t(spark, tables_dir))


def address_universe(spark, tables_dir):
    return feat.address_universe(_t(spark, tables_dir))


def address_features(spark, tables_dir):
    return feat.address_features(_t(spark, tables_dir))


# Scores ---------------------------------------------------------------------

def _scored(spark, tables_dir, **weights) -> DataFrame:
    return sc.scored_addresses(feat.address_features(_t(spark, tables_dir)), **weights)


def normalized_features(spark, tables_dir):
    return sc.normalized_features(feat.address_features(_t(spark, tables_dir)))


def batch_quant_score(spark, tables_dir):
    return _scored(spark, tables_dir).select("address", "batch_quant_score")


def tx_count_score(spark, tables_dir):
    return _scored(spark, tables_dir).select("address", "tx_count_score")


def tx_amount_score(spark, tables_dir):
    return _scored(spark, tables_dir).select("address", "tx_amount_score")


def weighted_final_score(spark, tables_dir, batch_quant_weight=50.0, tx_count_weight=50.0, tx_amount_weight=50.0):
    scored = _scored(
        spark,
        tables_dir,
        batch_quant_weight=batch_quant_weight,
        tx_count_weight=tx_count_weight,
        tx_amount_weight=tx_amount_weight,
    )
    return sc.weighted_scores(scored)


def address_tier(spark, tables_dir):
    return _scored(spark, tables_dir).select("address", "final_score", "tier")


def address_chain(spark, tables_dir):
    return sc.address_chain(feat.address_universe(_t(spark, tables_dir)))


def top_weighted_nodes(spark, tables_dir, top_n=10):
    return sc.top_weighted_nodes(_scored(spark, tables_dir), top_n)


def tier_distribution(spark, tables_dir):
    return sc.tier_distribution(_scored(spark, tables_dir))


# Ranking report -------------------------------------------------------------

def ranking_report(spark, tables_dir, **params) -> rep.RankingReport:
    """Both halves of the ranking report, built from one plan of the slice."""
    return rep.top_nodes_report(_t(spark, tables_dir), **params)


def top_nodes_report(spark, tables_dir, **params):
    return ranking_report(spark, tables_dir, **params).nodes


def top_nodes_report_transfers(spark, tables_dir, **params):
    return ranking_report(spark, tables_dir, **params).transfers


def related_transfers(spark, tables_dir, top_n=10, limit=100):
    transfers = _t(spark, tables_dir).select(*TRANSFER_COLUMNS)
    top = sc.top_weighted_nodes(sc.scored_addresses(feat.address_features(transfers)), top_n)
    return rep.related_transfers(transfers, top, top_n, limit)

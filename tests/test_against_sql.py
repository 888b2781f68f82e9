"""Each job against its reference SQL over the sf0.01 tables."""

import pytest

from helpers import assert_same_rows, duck_for, rows_of_duck, rows_of_spark
from stablewatch.plans import (
    allowances,
    blocks,
    features,
    freeze,
    ledger,
    liquidity,
    logs,
    network,
    oracle,
    panels,
    publish,
    quality,
    reports,
    sanctions,
    swaps,
    transfers,
)
from stablewatch.streaming import jobs as streams
from stablewatch.plans import oracle_sql as sql

CASES = {
    "batch_daily_flows": (transfers.batch_daily_flows_job, sql.DAILY_FLOWS),
    "classify_transfers": (transfers.classify_transfers_job, sql.CLASSIFY_TRANSFERS),
    "label_transfers": (transfers.label_transfers_job, sql.LABEL_TRANSFERS),
    "standardize_transfers": (transfers.standardize_transfers_job, sql.STANDARDIZE_TRANSFERS),
    "transfer_rejects": (transfers.transfer_rejects_job, sql.TRANSFER_REJECTS),
    "stable_transfer_extract": (transfers.stable_transfer_extract_job, sql.STABLE_TRANSFER_EXTRACT),
    "address_label_dimension": (transfers.address_label_dimension_job, sql.ADDRESS_LABEL_DIMENSION),
    "token_dimension": (transfers.token_dimension_job, sql.TOKEN_DIMENSION),
    "hourly_flows": (reports.hourly_flows_job, sql.HOURLY_FLOWS),
    "mint_burn_counts": (reports.mint_burn_counts_job, sql.MINT_BURN_COUNTS),
    "top_values": (reports.top_values_job, sql.TOP_VALUES),
    "top_counterparties": (reports.top_counterparties_job, sql.TOP_COUNTERPARTIES),
    "address_outflow_velocity": (reports.address_outflow_velocity_job, sql.ADDRESS_OUTFLOW_VELOCITY),
    "amount_outlier_tags": (reports.amount_outlier_tags_job, sql.AMOUNT_OUTLIER_TAGS),
    "zero_filled_flow_grid": (reports.zero_filled_flow_grid_job, sql.ZERO_FILLED_FLOW_GRID),
    "flow_day_counts": (reports.flow_day_counts_job, sql.FLOW_DAY_COUNTS),
    "event_replay": (reports.event_replay_job, sql.EVENT_REPLAY),
    "retag_mint_burn": (reports.retag_mint_burn_job, sql.RETAG_MINT_BURN),
    "label_coverage": (quality.label_coverage_job, sql.LABEL_COVERAGE),
    "validity_checks": (quality.validity_checks_job, sql.VALIDITY_CHECKS),
    "time_coverage": (quality.time_coverage_job, sql.TIME_COVERAGE),
    "duplicate_events": (quality.duplicate_events_job, sql.DUPLICATE_EVENTS),
    "stage_counts": (quality.stage_counts_job, sql.STAGE_COUNTS),
    "missing_flow_combinations": (quality.missing_flow_combinations_job, sql.MISSING_FLOW_COMBINATIONS),
    "reconcile_flows": (quality.reconcile_flows_job, sql.RECONCILE_FLOWS),
    "daily_flows_of_files": (transfers.daily_flows_of_files_job, sql.DAILY_FLOWS),
    "dim_blocks": (blocks.dim_blocks_job, sql.DIM_BLOCKS),
    "oracle_log_extract": (logs.oracle_log_extract_job, sql.ORACLE_LOG_EXTRACT),
    "oracle_answer_logs": (logs.oracle_answer_logs_job, sql.ORACLE_ANSWER_LOGS),
    "swap_log_extract": (logs.swap_log_extract_job, sql.SWAP_LOG_EXTRACT),
    "freeze_event_extract": (logs.freeze_event_extract_job, sql.FREEZE_EVENT_EXTRACT),
    "freeze_events_enriched": (freeze.freeze_events_enriched_job, sql.FREEZE_EVENTS_ENRICHED),
    "freeze_policy_events": (freeze.freeze_policy_events_job, sql.FREEZE_POLICY_EVENTS),
    "freeze_counts": (freeze.freeze_counts_job, sql.FREEZE_COUNTS),
    "freeze_timeline": (freeze.freeze_timeline_job, sql.FREEZE_TIMELINE),
    "freeze_policy_timeline": (freeze.freeze_policy_timeline_job, sql.FREEZE_POLICY_TIMELINE),
    "freeze_snapshot": (freeze.freeze_snapshot_job, sql.FREEZE_SNAPSHOT),
    "freeze_policy_snapshot": (freeze.freeze_policy_snapshot_job, sql.FREEZE_POLICY_SNAPSHOT),
    "oracle_prices": (oracle.oracle_prices_job, sql.ORACLE_PRICES),
    "latest_prices": (oracle.latest_prices_job, sql.LATEST_PRICES),
    "peg_deviation_daily": (oracle.peg_deviation_daily_job, sql.PEG_DEVIATION_DAILY),
    "oracle_symbol_coverage": (oracle.oracle_symbol_coverage_job, sql.ORACLE_SYMBOL_COVERAGE),
    "oracle_topic_distribution": (oracle.oracle_topic_distribution_job, sql.ORACLE_TOPIC_DISTRIBUTION),
    "oracle_answers_legacy": (oracle.oracle_answers_legacy_job, sql.ORACLE_ANSWERS_LEGACY),
    "proxy_aggregator_timeline": (oracle.proxy_aggregator_timeline_job, sql.PROXY_AGGREGATOR_TIMELINE),
    "pool_whitelist": (swaps.pool_whitelist_job, sql.POOL_WHITELIST),
    "decode_swaps": (swaps.decode_swaps_job, sql.DECODE_SWAPS),
    "stable_pool_swaps": (swaps.stable_pool_swaps_job, sql.STABLE_POOL_SWAPS),
    "swap_prices_adjusted": (swaps.swap_prices_adjusted_job, sql.SWAP_PRICES_ADJUSTED),
    "pool_state_daily": (swaps.pool_state_daily_job, sql.POOL_STATE_DAILY),
    "pool_liquidity_percentile": (swaps.pool_liquidity_percentile_job, sql.POOL_LIQUIDITY_PERCENTILE),
    "top_pools": (swaps.top_pools_job, sql.TOP_POOLS),
    "latest_swaps": (swaps.latest_swaps_job, sql.LATEST_SWAPS),
    "swaps_usd": (swaps.swaps_usd_job, sql.SWAPS_USD),
    "sanction_flags": (sanctions.sanction_flags_job, sql.SANCTION_FLAGS),
    "freeze_event_flags": (features.freeze_event_flags_job, sql.FREEZE_EVENT_FLAGS),
    "transfer_peg_deviation": (features.transfer_peg_deviation_job, sql.TRANSFER_PEG_DEVIATION),
    "risk_features": (features.risk_features_job, sql.RISK_FEATURES),
    "daily_price_match_rate": (features.daily_price_match_rate_job, sql.DAILY_PRICE_MATCH_RATE),
    "training_slice": (features.training_slice_job, sql.TRAINING_SLICE),
    "publish_classified_transfers": (publish.publish_classified_transfers_job, sql.PUBLISH_CLASSIFIED_TRANSFERS),
    "publish_daily_flows": (publish.publish_daily_flows_job, sql.DAILY_FLOWS),
    "freeze_event_activity": (freeze.freeze_event_activity_job, sql.FREEZE_EVENT_ACTIVITY),
    "transfer_frozen_state": (freeze.transfer_frozen_state_job, sql.TRANSFER_FROZEN_STATE),
    "feed_prices_by_proxy": (oracle.feed_prices_by_proxy_job, sql.FEED_PRICES_BY_PROXY),
    "freeze_state_stream": (streams.freeze_state_stream_job, sql.FREEZE_STATE_STREAM),
    "oracle_latest_price_stream": (streams.oracle_latest_price_stream_job, sql.ORACLE_LATEST_PRICE_STREAM),
    "hourly_swap_activity_stream": (streams.hourly_swap_activity_stream_job, sql.HOURLY_SWAP_ACTIVITY_STREAM),
    "sanctioned_transfer_alerts_stream": (streams.sanctioned_transfer_alerts_stream_job, sql.SANCTIONED_TRANSFER_ALERTS_STREAM),
    "incremental_daily_flows": (streams.incremental_daily_flows_job, sql.DAILY_FLOWS),
    "sanction_hop_distance": (network.sanction_hop_distance_job, sql.SANCTION_HOP_DISTANCE),
    "address_risk_status": (features.address_risk_status_job, sql.ADDRESS_RISK_STATUS),
    "period_summary": (quality.period_summary_job, sql.PERIOD_SUMMARY),
    "column_profile": (quality.column_profile_job, sql.COLUMN_PROFILE),
    "oracle_round_prices": (oracle.oracle_round_prices_job, sql.ORACLE_ROUND_PRICES),
    "transfer_context_as_of": (transfers.transfer_context_as_of_job, sql.TRANSFER_CONTEXT_AS_OF),
    "peg_stress_hourly": (panels.peg_stress_hourly_job, sql.PEG_STRESS_HOURLY),
    "source_coverage_daily": (panels.source_coverage_daily_job, sql.SOURCE_COVERAGE_DAILY),
    "spender_allowances_daily": (allowances.spender_allowances_daily_job, sql.SPENDER_ALLOWANCES_DAILY),
    "pool_reserves_daily": (liquidity.pool_reserves_daily_job, sql.POOL_RESERVES_DAILY),
    "address_exposure_daily": (features.address_exposure_daily_job, sql.ADDRESS_EXPOSURE_DAILY),
    "label_conflicts": (transfers.label_conflicts_job, sql.LABEL_CONFLICTS),
    "dex_oracle_spread": (swaps.dex_oracle_spread_job, sql.DEX_ORACLE_SPREAD),
    "transfer_freeze_exposure_window": (freeze.transfer_freeze_exposure_window_job, sql.TRANSFER_FREEZE_EXPOSURE_WINDOW),
    "watched_address_ledger": (ledger.watched_address_ledger_job, sql.WATCHED_ADDRESS_LEDGER),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(name, spark, duck, sf001):
    job, statement = CASES[name]
    got = job(spark, sf001)
    cols = got.columns
    expected = rows_of_duck(duck, statement, cols)
    assert_same_rows(rows_of_spark(got, cols), expected)


# Jobs re-run over the small copy of the tables with NULLs, repeated rows and
# repeated keys.
ODD = sorted(n for n in CASES if not n.endswith("_stream") and n != "incremental_daily_flows")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_for(odd_dir)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(name, spark, odd_duck, odd_dir):
    job, statement = CASES[name]
    got = job(spark, odd_dir)
    cols = got.columns
    expected = rows_of_duck(odd_duck, statement, cols)
    assert_same_rows(rows_of_spark(got, cols), expected)

"""Each job against its reference SQL, run by DuckDB over the same Parquet tables."""

import os

import pytest

from haulmark.plans import (
    broker,
    credit,
    dispatch,
    golden_sql,
    governance,
    landing,
    risk_model,
    routes,
    sandbox,
    semantic,
    weather,
)
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = {
    "payment_metrics": (broker.payment_metrics, golden_sql.PAYMENT_METRICS_SQL),
    "lane_analysis": (broker.lane_analysis, golden_sql.LANE_ANALYSIS_SQL),
    "broker_payment_trend": (broker.broker_payment_trend, broker.BROKER_PAYMENT_TREND_SQL),
    "geo_lane_density": (broker.geo_lane_density, golden_sql.GEO_LANE_DENSITY_SQL),
    "latest_weather": (broker.latest_weather, golden_sql.LATEST_WEATHER_SQL),
    "golden_record": (broker.golden, golden_sql.GOLDEN_RECORD_SQL),
    "broker_golden_record": (broker.broker_golden_record, golden_sql.GOLDEN_RECORD_SQL),
    "golden_record_refresh": (landing.golden_record_refresh, landing.GOLDEN_RECORD_REFRESH_SQL),
    "riskiest_brokers": (broker.riskiest_brokers, broker.RISKIEST_BROKERS_SQL),
    "top_risk_exposure": (broker.top_risk_exposure, broker.TOP_RISK_EXPOSURE_SQL),
    "risk_distribution": (broker.risk_distribution, broker.RISK_DISTRIBUTION_SQL),
    "texas_high_risk": (broker.texas_high_risk, broker.TEXAS_HIGH_RISK_SQL),
    "texas_severe_weather": (broker.texas_severe_weather, broker.TEXAS_SEVERE_WEATHER_SQL),
    "double_broker_exposure": (broker.double_broker_exposure, broker.DOUBLE_BROKER_EXPOSURE_SQL),
    "critical_brokers": (broker.critical_brokers, broker.CRITICAL_BROKERS_SQL),
    "top_factored_brokers": (broker.top_factored_brokers, broker.TOP_FACTORED_BROKERS_SQL),
    "slow_payers": (broker.slow_payers, broker.SLOW_PAYERS_SQL),
    "portfolio_kpis": (broker.portfolio_kpis, broker.PORTFOLIO_KPIS_SQL),
    "sandbox_aggregation": (sandbox.sandbox_aggregation, sandbox.SANDBOX_AGGREGATION_SQL),
    "sandbox_snapshot": (sandbox.sandbox_snapshot, sandbox.SANDBOX_SNAPSHOT_SQL),
    "table_counts": (broker.table_counts, broker.TABLE_COUNTS_SQL),
    "risk_bands": (broker.risk_bands, broker.RISK_BANDS_SQL),
    "risk_brief": (broker.risk_brief, broker.RISK_BRIEF_SQL),
    "semantic_by_state": (semantic.semantic_by_state, semantic.SEMANTIC_BY_STATE_SQL),
    "semantic_by_factoring_type": (
        semantic.semantic_by_factoring_type, semantic.SEMANTIC_BY_FACTORING_TYPE_SQL),
    "semantic_by_fraud_level": (semantic.semantic_by_fraud_level, semantic.SEMANTIC_BY_FRAUD_LEVEL_SQL),
    "semantic_totals": (semantic.semantic_totals, semantic.SEMANTIC_TOTALS_SQL),
    "avg_days_by_factoring_type": (
        broker.avg_days_by_factoring_type, broker.AVG_DAYS_BY_FACTORING_TYPE_SQL),
    "broker_search": (broker.broker_search, broker.BROKER_SEARCH_SQL),
    "broker_lookup": (broker.broker_lookup, broker.BROKER_LOOKUP_SQL),
    "load_scores": (dispatch.load_scores, dispatch.LOAD_SCORES_SQL),
    "recommendations": (dispatch.recommendations, dispatch.RECOMMENDATIONS_SQL),
    "tier_summary": (dispatch.tier_summary, dispatch.TIER_SUMMARY_SQL),
    "single_pair_score": (dispatch.single_pair_score, dispatch.SINGLE_PAIR_SCORE_SQL),
    "match_feed": (dispatch.match_feed, dispatch.MATCH_FEED_SQL),
    "driver_top_loads": (dispatch.driver_top_loads, dispatch.DRIVER_TOP_LOADS_SQL),
    "recommendation_view": (dispatch.recommendation_view, dispatch.RECOMMENDATION_VIEW_SQL),
    "load_display": (dispatch.load_display, dispatch.LOAD_DISPLAY_SQL),
    "lane_rate_benchmark": (dispatch.lane_rate_benchmark, dispatch.LANE_RATE_BENCHMARK_SQL),
    "command_map": (dispatch.command_map, dispatch.COMMAND_MAP_SQL),
    "map_kpis": (dispatch.map_kpis, dispatch.MAP_KPIS_SQL),
    "driver_options": (dispatch.driver_options, dispatch.DRIVER_OPTIONS_SQL),
    "equipment_options": (dispatch.equipment_options, dispatch.EQUIPMENT_OPTIONS_SQL),
    "route_paths": (routes.route_paths, routes.ROUTE_PATHS_SQL),
    "weather_by_city_risk": (weather.weather_by_city_risk, weather.WEATHER_BY_CITY_RISK_SQL),
    "weather_alerts": (weather.weather_alerts, weather.WEATHER_ALERTS_SQL),
    "invoice_json_flatten": (landing.invoice_json_flatten, landing.INVOICE_JSON_FLATTEN_SQL),
    "invoice_json_rejects": (landing.invoice_json_rejects, landing.INVOICE_JSON_REJECTS_SQL),
    "invoice_stream_ingest": (landing.invoice_stream_ingest, landing.INVOICE_STREAM_INGEST_SQL),
    "invoice_upsert": (landing.invoice_upsert, landing.INVOICE_UPSERT_SQL),
    "live_golden_record": (landing.live_golden_record, landing.LIVE_GOLDEN_RECORD_SQL),
    "ingest_monitor": (landing.ingest_monitor, landing.INGEST_MONITOR_SQL),
    "landing_growth": (landing.landing_growth, landing.LANDING_GROWTH_SQL),
    "daily_credit_reports": (credit.daily_credit_reports, credit.DAILY_CREDIT_REPORTS_SQL),
    "broker_risk_changes": (credit.broker_risk_changes, credit.BROKER_RISK_CHANGES_SQL),
    "payment_record_at_funding": (credit.payment_record_at_funding, credit.PAYMENT_RECORD_AT_FUNDING_SQL),
    "double_billed_hauls": (credit.double_billed_hauls, credit.DOUBLE_BILLED_HAULS_SQL),
    "route_weather_risk": (routes.route_weather_risk, routes.ROUTE_WEATHER_RISK_SQL),
    "carrier_load_matches": (dispatch.carrier_load_matches, dispatch.CARRIER_LOAD_MATCHES_SQL),
    "latest_ingested": (landing.latest_ingested, landing.LATEST_INGESTED_SQL),
    "carriers_masked": (governance.carriers_masked, governance.CARRIERS_MASKED_SQL),
    "carriers_privileged": (governance.carriers_privileged, governance.CARRIERS_PRIVILEGED_SQL),
    "masked_peek": (governance.masked_peek, governance.MASKED_PEEK_SQL),
    "risk_label": (risk_model.risk_label, risk_model.RISK_LABEL_SQL),
    "risk_features": (risk_model.risk_features, risk_model.RISK_FEATURES_SQL),
    "feature_stats": (risk_model.feature_stats, risk_model.FEATURE_STATS_SQL),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    root = os.path.join(data_dir(), request.param)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, folder, name):
    root, con = folder
    job, sql = CASES[name]
    assert_same(job(spark, root), con, sql)

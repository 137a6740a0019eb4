"""The broker golden record: one row per broker with risk signals.

Plan shape: invoices are aggregated once per broker (payment and lane metrics
in one pass), loads once per broker (hexagon spread), weather once per city
(latest observation). The profile table is left-joined to the three
aggregates on ``broker_id`` and to the latest weather on the broker's primary
origin city. Aggregates are one row per key, so no join fans out; AQE picks
broadcast or sort-merge per side by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.config import DEFAULT, RiskRules
from haulmark.functions.numeric import ratio_half_away
from haulmark.operators.geo import geo_lane_density
from haulmark.operators.invoices import invoice_profile
from haulmark.operators.weather import latest_weather

GOLDEN_COLUMNS = (
    "broker_id",
    "broker_name",
    "mc_number",
    "hq_state",
    "credit_score",
    "factoring_type",
    "factoring_rate_pct",
    "relationship_start",
    "broker_status",
    "total_invoices",
    "total_factored_amount",
    "avg_invoice_amount",
    "avg_days_to_pay",
    "late_payment_count",
    "disputed_invoices",
    "outstanding_amount",
    "unique_lanes",
    "primary_origin",
    "primary_destination",
    "avg_haul_miles",
    "lane_density",
    "origin_cells",
    "double_broker_flag",
    "dispute_count",
    "fraud_risk_level",
    "current_weather_risk",
    "origin_temp_f",
    "origin_wind_mph",
    "composite_risk_score",
    "last_refreshed",
)


def _days_above(limit: int) -> Column:
    """Unrounded mean payment lag > limit, compared exactly on integer sums."""
    return (F.col("_paid_count") > 0) & (
        F.col("_lag_sum") > F.col("_paid_count") * F.lit(limit)
    )


def fraud_risk_level(rules: RiskRules = DEFAULT.risk) -> Column:
    """CRITICAL / HIGH / MEDIUM / LOW, first match wins; NULL never matches."""
    return (
        F.when(F.col("double_broker_flag") == F.lit(True), F.lit("CRITICAL"))
        .when(
            (F.col("dispute_count") >= rules.high_dispute_count)
            | (F.col("disputed_invoices") >= rules.high_disputed_invoices),
            F.lit("HIGH"),
        )
        .when(
            (F.col("credit_score") < rules.medium_credit_below)
            | _days_above(rules.medium_days_above),
            F.lit("MEDIUM"),
        )
        .otherwise(F.lit("LOW"))
    )


def composite_risk_score(rules: RiskRules = DEFAULT.risk) -> Column:
    """Credit + payment + double-brokering + weather points (NULL adds 0)."""
    credit = None
    for upper, points in rules.credit_bands:
        cond = F.col("credit_score") < upper
        credit = F.when(cond, F.lit(points)) if credit is None else credit.when(cond, F.lit(points))
    credit = credit.otherwise(F.lit(0))
    days = None
    for lower, points in rules.days_bands:
        cond = _days_above(lower)
        days = F.when(cond, F.lit(points)) if days is None else days.when(cond, F.lit(points))
    days = days.otherwise(F.lit(0))
    flag = F.when(F.col("double_broker_flag") == F.lit(True), F.lit(rules.double_broker_points)).otherwise(
        F.lit(0)
    )
    weather = None
    for level, points in rules.weather_points:
        cond = F.col("current_weather_risk") == F.lit(level)
        weather = F.when(cond, F.lit(points)) if weather is None else weather.when(cond, F.lit(points))
    weather = weather.otherwise(F.lit(0))
    return (credit + days + flag + weather).cast("int")


def golden_record(
    brokers: DataFrame,
    invoices: DataFrame,
    loads: DataFrame,
    weather: DataFrame,
    rules: RiskRules = DEFAULT.risk,
    refreshed_at: Column | None = None,
) -> DataFrame:
    """Build the 30-column golden record, one row per ``brokers`` row."""
    return assemble_golden(
        brokers,
        invoice_profile(invoices, rules),
        geo_lane_density(loads),
        latest_weather(weather),
        rules,
        refreshed_at,
    )


def assemble_golden(
    brokers: DataFrame,
    profile: DataFrame,
    geo: DataFrame,
    latest: DataFrame,
    rules: RiskRules = DEFAULT.risk,
    refreshed_at: Column | None = None,
) -> DataFrame:
    """Golden record from its parts, each one row per key.

    ``profile`` has the columns of :func:`invoice_profile` (per broker), ``geo``
    those of :func:`geo_lane_density` (per broker) and ``latest`` those of
    :func:`latest_weather` (per city).
    """
    weather_side = latest.select(
        F.col("city_name").alias("_origin_city"),
        F.col("weather_risk_level").alias("current_weather_risk"),
        F.col("avg_temp_f").alias("origin_temp_f"),
        F.col("max_wind_mph").alias("origin_wind_mph"),
    )
    g = (
        brokers.join(profile, "broker_id", "left")
        .join(geo.select("broker_id", "origin_cells", "lane_density"), "broker_id", "left")
        .withColumn("_origin_city", F.split_part(F.col("primary_origin"), F.lit(","), F.lit(1)))
        .join(weather_side, "_origin_city", "left")
    )
    zero_dec = F.lit(0).cast("decimal(28,2)")
    g = g.select(
        "broker_id",
        "broker_name",
        "mc_number",
        "hq_state",
        "credit_score",
        "factoring_type",
        "factoring_rate_pct",
        "relationship_start",
        F.col("status").alias("broker_status"),
        F.coalesce("total_invoices", F.lit(0).cast("long")).alias("total_invoices"),
        F.coalesce("total_factored_amount", zero_dec).alias("total_factored_amount"),
        F.coalesce("avg_invoice_amount", F.lit(0.0)).alias("avg_invoice_amount"),
        F.coalesce(
            ratio_half_away(F.col("_lag_sum"), F.col("_paid_count"), decimals=1), F.lit(0.0)
        ).alias("avg_days_to_pay"),
        F.coalesce("late_payment_count", F.lit(0).cast("long")).alias("late_payment_count"),
        F.coalesce("disputed_invoices", F.lit(0).cast("long")).alias("disputed_invoices"),
        F.coalesce("outstanding_amount", zero_dec).alias("outstanding_amount"),
        F.coalesce("unique_lanes", F.lit(0).cast("long")).alias("unique_lanes"),
        "primary_origin",
        "primary_destination",
        F.coalesce("avg_haul_miles", F.lit(0.0)).alias("avg_haul_miles"),
        F.coalesce("lane_density", F.lit(0).cast("long")).alias("lane_density"),
        F.coalesce("origin_cells", F.lit(0).cast("long")).alias("origin_cells"),
        "double_broker_flag",
        "dispute_count",
        "current_weather_risk",
        "origin_temp_f",
        "origin_wind_mph",
        F.coalesce("_lag_sum", F.lit(0).cast("long")).alias("_lag_sum"),
        F.coalesce("_paid_count", F.lit(0).cast("long")).alias("_paid_count"),
    )
    g = g.withColumn("fraud_risk_level", fraud_risk_level(rules)).withColumn(
        "composite_risk_score", composite_risk_score(rules)
    )
    g = g.withColumn(
        "last_refreshed", refreshed_at if refreshed_at is not None else F.current_timestamp()
    )
    return g.select(*GOLDEN_COLUMNS)

"""A metric model over the golden record and its query compiler.

The model names facts, dimensions, metrics, synonyms and named filters; a
request (metrics, dimensions, filters, possibly by synonym) compiles to one
``filter -> groupBy -> agg`` plan with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric golden-record fields the model exposes.
FACTS = (
    "credit_score", "total_factored_amount", "avg_days_to_pay", "total_invoices",
    "outstanding_amount", "composite_risk_score", "late_payment_count", "disputed_invoices",
    "dispute_count", "unique_lanes", "lane_density", "origin_cells", "avg_haul_miles",
    "avg_invoice_amount", "factoring_rate_pct",
)

# Grouping columns the model exposes.
DIMENSIONS = (
    "broker_name", "mc_number", "hq_state", "factoring_type", "broker_status",
    "fraud_risk_level", "current_weather_risk", "primary_origin", "primary_destination",
    "double_broker_flag", "relationship_start",
)

# Alternative names for dimensions.
SYNONYMS = {
    "broker": "broker_name",
    "company": "broker_name",
    "mc": "mc_number",
    "motor carrier": "mc_number",
    "state": "hq_state",
    "location": "hq_state",
    "risk level": "fraud_risk_level",
    "fraud risk": "fraud_risk_level",
    "fraud flag": "double_broker_flag",
    "double brokering": "double_broker_flag",
}


def _metrics() -> dict[str, Callable[[], Column]]:
    return {
        "total_exposure": lambda: F.sum("total_factored_amount").cast("decimal(38,2)"),
        "avg_credit": lambda: F.avg("credit_score"),
        "outstanding_total": lambda: F.sum("outstanding_amount").cast("decimal(38,2)"),
        "avg_days": lambda: F.avg("avg_days_to_pay"),
        # counts brokers with a credit score, not rows
        "broker_count": lambda: F.count("credit_score"),
        "avg_lane_density": lambda: F.avg("lane_density"),
    }


def _named_filters() -> dict[str, Callable[[], Column]]:
    return {
        "high risk tx": lambda: (F.col("hq_state") == "TX")
        & F.col("fraud_risk_level").isin("HIGH", "CRITICAL"),
        "slow payers": lambda: F.col("avg_days_to_pay") > 45,
    }


METRIC_NAMES = tuple(_metrics())


@dataclass(frozen=True)
class MetricRequest:
    metrics: Sequence[str] | None = None
    dimensions: Sequence[str] = ()
    filters: Sequence[str] = ()
    facts: Sequence[str] = field(default_factory=tuple)


def resolve(name: str) -> str:
    """Canonical dimension/fact/metric name for ``name`` or one of its synonyms."""
    key = name.strip().lower()
    key = SYNONYMS.get(key, key)
    if key in DIMENSIONS or key in FACTS or key in METRIC_NAMES:
        return key
    raise KeyError(f"unknown name in metric model: {name!r}")


def semantic_query(golden: DataFrame, request: MetricRequest) -> DataFrame:
    """Answer ``request`` over the golden record: one row per dimension combination.

    Facts are returned per broker, next to its dimensions, and so exclude
    metrics; a request for neither gets all metrics.
    """
    if request.facts and request.metrics:
        raise ValueError("facts are per broker and metrics per group: request one of them")
    metrics = _metrics()
    filters = _named_filters()
    df = golden
    for name in request.filters:
        df = df.filter(filters[name.strip().lower()]())
    dims = [resolve(d) for d in request.dimensions]
    for d in dims:
        if d not in DIMENSIONS:
            raise KeyError(f"{d!r} is not a dimension")
    if request.facts:
        unknown = [f for f in request.facts if resolve(f) not in FACTS]
        if unknown:
            raise KeyError(f"not facts: {unknown}")
        return df.select(*dims, *[resolve(f) for f in request.facts])
    aggs = []
    for m in request.metrics or METRIC_NAMES:
        name = resolve(m)
        if name not in metrics:
            raise KeyError(f"{m!r} is not a metric")
        aggs.append(metrics[name]().alias(name))
    if dims:
        return df.groupBy(*dims).agg(*aggs)
    return df.agg(*aggs)

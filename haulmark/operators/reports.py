"""Consumer reports over the golden record: risk lists, roll-ups, KPIs, bands.

Group totals attached to every row (exposure of a filtered group) are scalar
subqueries: computed once as a global aggregate and inlined, never a cross
join and never a window over a single partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.functions.numeric import ratio_half_away
from haulmark.operators.ranking import top_k

HIGH_FRAUD = ("HIGH", "CRITICAL")
FRAUD_CLASS_ORDER = (("CRITICAL", 1), ("HIGH", 2), ("MEDIUM", 3), ("LOW", 4))


def _risk_order() -> list[Column]:
    return [F.col("composite_risk_score").desc(), F.col("broker_id").asc()]


def riskiest(golden: DataFrame, k: int) -> DataFrame:
    """The ``k`` brokers with the highest composite risk (ties: smaller id)."""
    return top_k(golden, _risk_order(), k)


def riskiest_brokers(golden: DataFrame, k: int = 10) -> DataFrame:
    return riskiest(golden, k).select(
        "rank", "broker_id", "broker_name", "mc_number", "credit_score", "avg_days_to_pay",
        "fraud_risk_level", "composite_risk_score", "current_weather_risk", "total_factored_amount",
    )


def top_risk_exposure(golden: DataFrame, k: int = 15) -> DataFrame:
    return riskiest(golden, k).select(
        "rank", "broker_id", "broker_name", "composite_risk_score", "credit_score",
        "fraud_risk_level", "total_factored_amount", "avg_days_to_pay",
    )


def _days_tenths() -> Column:
    """The 1-decimal payment days as an exact integer number of tenths."""
    return F.round(F.col("avg_days_to_pay") * F.lit(10)).cast("long")


def risk_distribution(golden: DataFrame) -> DataFrame:
    """Counts, mean credit, mean payment days and exposure per fraud class."""
    order = None
    for level, pos in FRAUD_CLASS_ORDER:
        cond = F.col("fraud_risk_level") == F.lit(level)
        order = F.when(cond, F.lit(pos)) if order is None else order.when(cond, F.lit(pos))
    agg = golden.groupBy("fraud_risk_level").agg(
        F.count(F.lit(1)).alias("broker_count"),
        F.sum(F.col("credit_score").cast("long")).alias("_credit_sum"),
        F.count("credit_score").alias("_credit_n"),
        F.sum(_days_tenths()).alias("_days_sum"),
        F.count("avg_days_to_pay").alias("_days_n"),
        F.sum("total_factored_amount").alias("total_exposure"),
    )
    return agg.select(
        "fraud_risk_level",
        order.cast("int").alias("class_order"),
        "broker_count",
        ratio_half_away(F.col("_credit_sum"), F.col("_credit_n"), 0).alias("avg_credit_score"),
        ratio_half_away(F.col("_days_sum"), F.col("_days_n"), 1, num_unit_exp=1).alias(
            "avg_payment_days"
        ),
        F.col("total_exposure").cast("decimal(38,2)").alias("total_exposure"),
    )


def texas_high_risk(golden: DataFrame, state: str = "TX") -> DataFrame:
    """HQ in ``state`` and high fraud class or HIGH weather at the main origin."""
    rows = golden.filter(
        (F.col("hq_state") == F.lit(state))
        & (F.col("fraud_risk_level").isin(*HIGH_FRAUD) | (F.col("current_weather_risk") == "HIGH"))
    )
    return rows.select(
        "broker_id", "broker_name", "hq_state", "credit_score", "fraud_risk_level",
        "current_weather_risk", "composite_risk_score",
        F.col("double_broker_flag").alias("potential_fraud"),
    )


def texas_severe_weather(
    golden: DataFrame, state: str = "TX", levels: tuple[str, ...] = ("HIGH", "SEVERE")
) -> DataFrame:
    """HQ in ``state`` with high or severe current weather, plus the group's exposure."""
    rows = golden.filter(
        (F.col("hq_state") == F.lit(state)) & F.col("current_weather_risk").isin(*levels)
    )
    total = rows.agg(F.sum("total_factored_amount").cast("decimal(38,2)")).scalar()
    return rows.select(
        "broker_id", "broker_name", "hq_state", "current_weather_risk", "total_factored_amount",
        total.alias("group_exposure"),
    )


def double_broker_exposure(golden: DataFrame) -> DataFrame:
    """Brokers flagged for double brokering, with per-broker and total exposure."""
    rows = golden.filter(F.col("double_broker_flag") == F.lit(True))
    # summed per class first: with the same columns, rows and total share one pass over the invoices
    by_class = rows.groupBy("fraud_risk_level").agg(F.sum("total_factored_amount").alias("exposure"))
    total = by_class.agg(F.sum("exposure").cast("decimal(38,2)")).scalar()
    return rows.select(
        "broker_id", "broker_name", "double_broker_flag", "total_factored_amount",
        "fraud_risk_level", total.alias("flagged_exposure"),
    )


def critical_brokers(golden: DataFrame) -> DataFrame:
    return golden.filter(F.col("fraud_risk_level") == "CRITICAL").select(
        "broker_id", "broker_name", "credit_score", "composite_risk_score", "total_factored_amount"
    )


def top_factored_brokers(golden: DataFrame, k: int = 5) -> DataFrame:
    return top_k(
        golden, [F.col("total_factored_amount").desc(), F.col("broker_id").asc()], k
    ).select("rank", "broker_id", "broker_name", "total_factored_amount")


def slow_payers(golden: DataFrame, limit: float = 45.0) -> DataFrame:
    """Brokers whose (1-decimal) average days to pay exceed ``limit``."""
    return golden.filter(F.col("avg_days_to_pay") > F.lit(limit)).select(
        "broker_id", "broker_name", "avg_days_to_pay", "late_payment_count", "total_factored_amount"
    )


def portfolio_kpis(golden: DataFrame, k: int = 15, high_above: int = 70) -> DataFrame:
    """Mean risk, count above ``high_above``, mean days, exposure of the k riskiest."""
    head = riskiest(golden, k)
    return head.agg(
        F.avg("composite_risk_score").alias("portfolio_avg_risk"),
        F.count_if(F.col("composite_risk_score") > high_above).alias("high_risk_count"),
        F.avg("avg_days_to_pay").alias("avg_days_to_pay"),
        F.sum("total_factored_amount").cast("decimal(38,2)").alias("total_exposure"),
    )


def risk_bands(golden: DataFrame) -> DataFrame:
    """Gauge colour and row indicator of each broker's composite risk."""
    score = F.col("composite_risk_score")
    gauge = (
        F.when(score < 30, F.lit("#1db588")).when(score < 60, F.lit("#e8a317")).otherwise(F.lit("#ef405e"))
    )
    indicator = F.when(score > 70, F.lit("!!")).when(score > 40, F.lit("--")).otherwise(F.lit("  "))
    return golden.select("broker_id", "composite_risk_score", gauge.alias("gauge_color"),
                         indicator.alias("row_indicator"))


# Opening line of the risk-assessment prompt assembled for each critical broker.
RISK_BRIEF_PROMPT = (
    "Based on this broker profile, provide a 3-sentence risk assessment for the credit team:"
)


def risk_brief(golden: DataFrame) -> DataFrame:
    """Prompt text per CRITICAL broker; NULL when any inserted value is NULL."""
    nl = F.lit("\n")
    brief = F.concat(
        F.lit(RISK_BRIEF_PROMPT),
        nl, F.lit("Broker: "), F.col("broker_name"),
        nl, F.lit("Credit Score: "), F.col("credit_score").cast("string"),
        nl, F.lit("Avg Days to Pay: "), F.format_string("%.1f", F.col("avg_days_to_pay")),
        nl, F.lit("Double Brokering Flag: "), F.col("double_broker_flag").cast("string"),
        nl, F.lit("Disputed Invoices: "), F.col("disputed_invoices").cast("string"),
        nl, F.lit("Total Exposure: $"),
        F.col("total_factored_amount").cast("decimal(38,2)").cast("string"),
    )
    # format_string renders NULL as the text "null": keep the NULL instead
    brief = F.when(F.col("avg_days_to_pay").isNotNull(), brief)
    return golden.filter(F.col("fraud_risk_level") == "CRITICAL").select(
        "broker_id", "broker_name", "composite_risk_score", brief.alias("brief")
    )


def avg_days_by_factoring_type(golden: DataFrame) -> DataFrame:
    return golden.groupBy("factoring_type").agg(
        F.avg("avg_days_to_pay").alias("avg_days"),
        F.count(F.lit(1)).alias("broker_rows"),
    )


def broker_search(golden: DataFrame, term: str) -> DataFrame:
    """Brokers whose name contains ``term``, case-insensitively (Unicode lower case)."""
    if not term:
        raise ValueError("search term must be non-empty")
    hit = F.contains(F.lower(F.col("broker_name")), F.lower(F.lit(term)))
    return golden.filter(hit).select(
        "broker_id", "broker_name", "hq_state", "fraud_risk_level", "composite_risk_score"
    )


LOOKUP_COLUMNS = (
    "broker_id", "broker_name", "credit_score", "avg_days_to_pay", "fraud_risk_level",
    "composite_risk_score", "total_factored_amount", "current_weather_risk",
)


def broker_lookup(golden: DataFrame, name: str | Column | None = None) -> DataFrame:
    """Profile rows of brokers named exactly ``name``.

    Without a name, the first name in sort order is used (the default choice
    of a name picker), resolved by a scalar subquery.
    """
    if name is None:
        name = golden.agg(F.min("broker_name")).scalar()
    elif isinstance(name, str):
        name = F.lit(name)
    return golden.filter(F.col("broker_name") == name).select(*LOOKUP_COLUMNS)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (Parquet counts use footers)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

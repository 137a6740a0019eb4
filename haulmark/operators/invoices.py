"""Per-broker invoice aggregates: payment behaviour and lanes.

All metrics are partial aggregates (map-side combined before the shuffle on
``broker_id``), so a broker holding a large share of invoices only costs one
bounded aggregation buffer per task, never a hot task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.config import DEFAULT, RiskRules
from haulmark.functions.numeric import ratio_half_away


def payment_lag(inv_date: str = "invoice_date", paid_date: str = "payment_received_date") -> Column:
    """Calendar days from invoice to payment (negative kept, NULL when unpaid)."""
    return F.datediff(F.col(paid_date), F.col(inv_date))


def lane_text() -> Column:
    """``origin-destination`` lane text; NULL when either side is NULL."""
    return F.concat(F.col("origin_city"), F.lit("-"), F.col("destination_city"))


def _payment_aggs(rules: RiskRules) -> list[Column]:
    lag = payment_lag()
    amount = F.col("invoice_amount")
    return [
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(amount).alias("total_factored_amount"),
        F.count(amount).alias("_amount_count"),
        F.sum(lag.cast("long")).alias("_lag_sum"),
        F.count(lag).alias("_paid_count"),
        F.count_if(lag > F.lit(rules.late_after_days)).alias("late_payment_count"),
        F.count_if(F.col("status") == F.lit("DISPUTED")).alias("disputed_invoices"),
        F.sum(
            F.when(F.col("payment_received_date").isNull(), amount).otherwise(F.lit(0))
        ).cast("decimal(28,2)").alias("outstanding_amount"),
    ]


def _lane_aggs() -> list[Column]:
    return [
        F.count_distinct(lane_text()).alias("unique_lanes"),
        F.mode(F.col("origin_city"), deterministic=True).alias("primary_origin"),
        F.mode(F.col("destination_city"), deterministic=True).alias("primary_destination"),
        F.sum(F.col("miles").cast("long")).alias("_miles_sum"),
        F.count(F.col("miles")).alias("_miles_count"),
    ]


def _payment_columns() -> list[Column]:
    return [
        F.col("total_invoices"),
        F.col("total_factored_amount").cast("decimal(28,2)").alias("total_factored_amount"),
        ratio_half_away(
            F.col("total_factored_amount"), F.col("_amount_count"), decimals=2
        ).alias("avg_invoice_amount"),
        (F.col("_lag_sum") / F.col("_paid_count")).alias("avg_days_to_pay"),
        F.col("late_payment_count"),
        F.col("disputed_invoices"),
        F.col("outstanding_amount"),
    ]


def _lane_columns() -> list[Column]:
    return [
        F.col("unique_lanes"),
        F.col("primary_origin"),
        F.col("primary_destination"),
        ratio_half_away(F.col("_miles_sum"), F.col("_miles_count"), decimals=0).alias(
            "avg_haul_miles"
        ),
    ]


def _with_broker(invoices: DataFrame) -> DataFrame:
    return invoices.filter(F.col("broker_id").isNotNull())


def payment_metrics(invoices: DataFrame, rules: RiskRules = DEFAULT.risk) -> DataFrame:
    """Counts, amounts, payment lag, late, disputed and outstanding per broker."""
    agg = _with_broker(invoices).groupBy("broker_id").agg(*_payment_aggs(rules))
    return agg.select("broker_id", *_payment_columns())


def lane_analysis(invoices: DataFrame) -> DataFrame:
    """Distinct lanes, most frequent origin/destination and mean haul per broker."""
    agg = _with_broker(invoices).groupBy("broker_id").agg(*_lane_aggs())
    return agg.select("broker_id", *_lane_columns())


def invoice_profile(invoices: DataFrame, rules: RiskRules = DEFAULT.risk) -> DataFrame:
    """Payment and lane metrics in one scan and one shuffle of the invoices.

    Keeps the exact lag sum and paid count (``_lag_sum``, ``_paid_count``) so
    risk rules compare the unrounded mean exactly.
    """
    agg = _with_broker(invoices).groupBy("broker_id").agg(
        *_payment_aggs(rules), *_lane_aggs()
    )
    return agg.select(
        "broker_id",
        *_payment_columns(),
        *_lane_columns(),
        "_lag_sum",
        "_paid_count",
    )


def approx_unique_lanes(invoices: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct lanes per broker (fixed-size sketch per group).

    A broker's different lanes meet in one task first, so each broker has one
    sketch, not one in every task that reads invoices.
    """
    lanes = _with_broker(invoices).select("broker_id", lane_text().alias("lane")).distinct().repartition("broker_id")
    return lanes.groupBy("broker_id").agg(F.approx_count_distinct("lane", rsd).alias("est_unique_lanes"))


def sandbox_aggregation(invoices: DataFrame, top: int = 10) -> DataFrame:
    """Heavy per-broker aggregation (NULL broker is its own group); top groups by total."""
    from haulmark.operators.ranking import top_k

    lag = payment_lag()
    agg = invoices.groupBy("broker_id").agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").cast("decimal(28,2)").alias("total_factored"),
        F.avg(lag).alias("avg_payment_days"),
        F.stddev_samp(F.col("invoice_amount").cast("double")).alias("amount_stddev"),
    )
    return top_k(
        agg,
        [F.col("total_factored").desc_nulls_last(), F.col("broker_id").asc_nulls_last()],
        top,
    ).select(
        "rank", "broker_id", "invoice_count", "total_factored", "avg_payment_days", "amount_stddev"
    )


# --- mergeable per-broker state ------------------------------------------
#
# The invoice profile can be kept as state that merges by addition: one row
# per (broker, origin city, destination city) with invoice counts and the
# payment sums of those invoices. Payment metrics add up per broker; the most
# frequent origin/destination and the distinct lanes are read from the cells
# of a broker. Adding a batch of invoices touches only the cells of the
# brokers it names, so a refresh never rereads history.

_MEASURES = (
    "total_invoices", "_amount_sum", "_amount_count", "_lag_sum", "_paid_count",
    "late_payment_count", "disputed_invoices", "_outstanding", "_miles_sum", "_miles_count",
)
_DECIMAL_MEASURES = ("_amount_sum", "_outstanding")
CELL_KEYS = ("broker_id", "origin_city", "destination_city")


@dataclass(frozen=True)
class InvoiceState:
    """Mergeable invoice state: one row per (broker, origin, destination) cell."""

    cells: DataFrame

    def restrict(self, keys: DataFrame) -> InvoiceState:
        """State of the brokers in ``keys`` (a frame with ``broker_id``)."""
        return InvoiceState(self.cells.join(keys, "broker_id", "left_semi"))


def _typed_measures() -> list[Column]:
    return [
        F.col(c).cast("decimal(38,2)").alias(c) if c in _DECIMAL_MEASURES else F.col(c)
        for c in _MEASURES
    ]


def invoice_state(invoices: DataFrame, rules: RiskRules = DEFAULT.risk) -> InvoiceState:
    """Cells of ``invoices``: one partial aggregate per (broker, origin, destination)."""
    lag = payment_lag()
    amount = F.col("invoice_amount")
    cells = _with_broker(invoices).groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("total_invoices"),
        F.sum(amount).alias("_amount_sum"),
        F.count(amount).alias("_amount_count"),
        F.sum(lag.cast("long")).alias("_lag_sum"),
        F.count(lag).alias("_paid_count"),
        F.count_if(lag > F.lit(rules.late_after_days)).alias("late_payment_count"),
        F.count_if(F.col("status") == F.lit("DISPUTED")).alias("disputed_invoices"),
        F.sum(F.when(F.col("payment_received_date").isNull(), amount).otherwise(F.lit(0)))
        .alias("_outstanding"),
        F.sum(F.col("miles").cast("long")).alias("_miles_sum"),
        F.count("miles").alias("_miles_count"),
    )
    return InvoiceState(cells.select(*CELL_KEYS, *_typed_measures()))


def merge_state(a: InvoiceState, b: InvoiceState) -> InvoiceState:
    """State of the union of two invoice sets: cell measures add up."""
    both = a.cells.unionByName(b.cells)
    merged = both.groupBy(*CELL_KEYS).agg(*[F.sum(c).alias(c) for c in _MEASURES])
    return InvoiceState(merged.select(*CELL_KEYS, *_typed_measures()))


def without(a: InvoiceState, b: InvoiceState) -> InvoiceState:
    """State of the invoices of ``a`` that are not in ``b``, a part of them: cell measures subtract.

    Cells without an invoice go, and sums of nothing are null again.
    """
    less = b.cells.select(*CELL_KEYS, *((-F.col(c)).alias(c) for c in _MEASURES))
    left = merge_state(a, InvoiceState(less)).cells.where("total_invoices <> 0")
    for total, count in (("_amount_sum", "_amount_count"), ("_lag_sum", "_paid_count"), ("_miles_sum", "_miles_count")):
        left = left.withColumn(total, F.when(F.col(count) != 0, F.col(total)))
    return InvoiceState(left)


def _most_frequent(cells: DataFrame, col: str, out: str) -> DataFrame:
    """Per broker, the non-NULL value with the most invoices (ties: smallest value)."""
    counts = cells.filter(F.col(col).isNotNull()).groupBy("broker_id", col).agg(
        F.sum("total_invoices").alias("n")
    )
    return counts.groupBy("broker_id").agg(
        F.min_by(F.col(col), F.struct((-F.col("n")).alias("neg_n"), F.col(col).alias("v"))).alias(out)
    )


def profile_from_state(state: InvoiceState) -> DataFrame:
    """The columns of :func:`invoice_profile`, computed from the cells."""
    cells = state.cells
    pay = cells.groupBy("broker_id").agg(
        *[F.sum(c).alias(c) for c in _MEASURES],
        F.count_distinct(lane_text()).alias("unique_lanes"),
    )
    p = (
        pay.join(_most_frequent(cells, "origin_city", "primary_origin"), "broker_id", "left")
        .join(_most_frequent(cells, "destination_city", "primary_destination"), "broker_id", "left")
    )
    return p.select(
        "broker_id",
        "total_invoices",
        F.col("_amount_sum").cast("decimal(28,2)").alias("total_factored_amount"),
        ratio_half_away(F.col("_amount_sum"), F.col("_amount_count"), decimals=2).alias(
            "avg_invoice_amount"
        ),
        (F.col("_lag_sum") / F.col("_paid_count")).alias("avg_days_to_pay"),
        "late_payment_count",
        "disputed_invoices",
        F.col("_outstanding").cast("decimal(28,2)").alias("outstanding_amount"),
        "unique_lanes",
        "primary_origin",
        "primary_destination",
        ratio_half_away(F.col("_miles_sum"), F.col("_miles_count"), decimals=0).alias("avg_haul_miles"),
        "_lag_sum",
        "_paid_count",
    )


def payment_trend(invoices: DataFrame) -> DataFrame:
    """Per broker and invoice month: invoices, factored amount, mean payment days.

    One partial aggregate keyed by (broker, month); a broker's months are a
    bounded number of groups however many invoices it has.
    """
    lag = payment_lag()
    month = F.trunc(F.col("invoice_date"), "month").alias("invoice_month")
    agg = _with_broker(invoices).groupBy("broker_id", month).agg(
        F.count(F.lit(1)).alias("invoice_count"),
        F.sum("invoice_amount").cast("decimal(28,2)").alias("factored_amount"),
        F.sum(lag.cast("long")).alias("_lag_sum"),
        F.count(lag).alias("paid_count"),
    )
    return agg.select(
        "broker_id",
        "invoice_month",
        "invoice_count",
        "factored_amount",
        "paid_count",
        ratio_half_away(F.col("_lag_sum"), F.col("paid_count"), decimals=1).alias("avg_days_to_pay"),
    )

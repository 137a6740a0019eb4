"""Driver/load match scoring and the dispatch views built on it.

The match score depends only on the load and its broker's golden-record row,
never on the driver, so it is computed once per load (a join of loads with
the golden record on ``broker_id``) and then attached to driver/load pairs.
Everything is Column arithmetic inside generated code; there is no Python UDF.
"""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmark.config import DEFAULT, ScoreRules
from haulmark.functions.numeric import ratio_half_away, strict_greatest, strict_least
from haulmark.operators.ranking import top_k, top_k_per_group, with_positions

SCORE_INPUTS = ("broker_id", "fraud_risk_level", "credit_score", "composite_risk_score",
                "avg_days_to_pay")


def load_key(number: Column) -> Column:
    """``LOAD-`` + load number, zero-padded to at least 7 digits."""
    return F.format_string("LOAD-%07d", number.cast("long"))


def match_score(rules: ScoreRules = DEFAULT.score) -> Column:
    """Score from the broker's golden row (``_has_broker`` marks a joined row).

    NULL without a broker row; 0 for blocked fraud classes; otherwise the
    weighted sum capped at 1 and rounded to 4 places. Any NULL input gives
    NULL (``least``/``greatest`` are NULL-strict here).
    """
    one = F.lit(1.0)
    zero = F.lit(0.0)
    credit = strict_least(F.col("credit_score"), F.lit(int(rules.credit_cap))) / F.lit(rules.credit_cap)
    risk = strict_greatest(one - F.col("composite_risk_score") / F.lit(100.0), zero)
    rate = strict_least(F.col("rate_per_mile") / F.lit(rules.rate_cap_per_mile), one)
    days = strict_greatest(one - F.col("avg_days_to_pay") / F.lit(rules.days_horizon), zero)
    total = (
        credit * F.lit(rules.credit_weight)
        + risk * F.lit(rules.risk_weight)
        + rate * F.lit(rules.rate_weight)
        + days * F.lit(rules.days_weight)
    )
    return (
        F.when(F.col("_has_broker").isNull(), F.lit(None).cast("double"))
        .when(F.col("fraud_risk_level").isin(*rules.blocked_fraud_levels), zero)
        .otherwise(F.round(strict_least(total, one), 4))
    )


def match_tier(score: Column, rules: ScoreRules = DEFAULT.score) -> Column:
    """Tier of a score (NULL taken as 0)."""
    s = F.coalesce(score, F.lit(0.0))
    tier = None
    for lower, name in rules.tiers:
        tier = F.when(s >= lower, F.lit(name)) if tier is None else tier.when(s >= lower, F.lit(name))
    return tier.when(s > 0, F.lit("WEAK_MATCH")).otherwise(F.lit("NO_MATCH"))


def _broker_side(golden: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    return golden.select(*SCORE_INPUTS, *extra).withColumn("_has_broker", F.lit(True))


def scored_loads(loads: DataFrame, golden: DataFrame, rules: ScoreRules = DEFAULT.score,
                 how: str = "left", extra: Sequence[str] = ()) -> DataFrame:
    """Every load with its broker's score inputs, ``score`` and ``risk_level``.

    The golden record is one row per broker, so the join never fans out; a
    broker with many loads is a skewed key on the load side only, which AQE
    splits.
    """
    joined = loads.join(_broker_side(golden, extra), "broker_id", how)
    score = match_score(rules)
    return joined.withColumn("score", score).withColumn("risk_level", match_tier(F.col("score"), rules))


def load_scores(loads: DataFrame, golden: DataFrame, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    return scored_loads(loads, golden, rules).select(
        "load_id", "broker_id", "rate_per_mile", "fraud_risk_level", "score", "risk_level"
    )


def _load_list(numbers: Sequence[int]) -> Column:
    """Array of (load_number, load_key) structs for the fixed load list (each number once)."""
    return F.array(*[
        F.struct(F.lit(n).cast("long").alias("load_number"),
                 load_key(F.lit(n)).alias("load_key"))
        for n in dict.fromkeys(int(x) for x in numbers)
    ])


def listed_loads(
    golden: DataFrame,
    loads: DataFrame,
    numbers: Sequence[int] = DEFAULT.load_numbers,
    rules: ScoreRules = DEFAULT.score,
    extra: Sequence[str] = (),
) -> DataFrame:
    """The loads of the fixed list, scored, keyed by load number (``load_number``).

    Load ids are unique, so this holds at most ``len(numbers)`` rows: the
    filter is pushed into the load scan and the golden record is joined once.
    """
    keys = F.explode(_load_list(numbers)).alias("_l")
    wanted = loads.sparkSession.range(1).select(keys).select(
        F.col("_l.load_number").alias("load_number"), F.col("_l.load_key").alias("load_id")
    )
    picked = loads.filter(F.col("load_id").isin([_key_text(n) for n in numbers]))
    picked = picked.join(F.broadcast(wanted), "load_id", "inner")
    return scored_loads(picked, golden, rules, extra=extra)


def pairs_with(drivers: DataFrame, listed: DataFrame, numbers: Sequence[int],
               how: str = "left") -> DataFrame:
    """Driver x listed-load pairs: the literal load list is exploded on each driver row.

    ``listed`` holds at most ``len(numbers)`` rows, so broadcasting it is bounded
    by the list, not by the data; there is no cartesian operator.
    """
    pairs = drivers.select(F.col("broker_id").alias("driver_id")).select(
        "driver_id", F.explode(_load_list(numbers)).alias("_l")
    ).select("driver_id", F.col("_l.load_number").alias("load_number"))
    return pairs.join(F.broadcast(listed), "load_number", how)


def recommendations(
    golden: DataFrame,
    loads: DataFrame,
    numbers: Sequence[int] = DEFAULT.load_numbers,
    rules: ScoreRules = DEFAULT.score,
    drivers: DataFrame | None = None,
) -> DataFrame:
    """Score every driver against the fixed load list.

    Drivers are the golden record's broker ids; pass ``drivers`` (a frame with
    ``broker_id``, one row per golden-record row, e.g. the profile table) to
    avoid building the golden record a second time just for its keys.
    """
    listed = listed_loads(golden, loads, numbers, rules).select("load_number", "broker_id", "score")
    ids = drivers if drivers is not None else golden.select("broker_id")
    out = pairs_with(ids, listed, numbers)
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return out.select(
        "driver_id",
        F.col("load_number").alias("load_id"),
        "broker_id",
        score.alias("recommendation_score"),
        match_tier(score, rules).alias("risk_level"),
        F.current_timestamp().alias("computed_at"),
    )


def recommendation_view_for_list(
    golden: DataFrame,
    loads: DataFrame,
    drivers: DataFrame,
    numbers: Sequence[int] = DEFAULT.load_numbers,
    rules: ScoreRules = DEFAULT.score,
) -> DataFrame:
    """:func:`recommendation_view` of :func:`recommendations`, with one golden join.

    Pairs whose load is unknown or whose load broker has no golden row are
    dropped, as in the general view.
    """
    extra = ("broker_name", "composite_risk_score")
    listed = listed_loads(golden, loads, numbers, rules, extra=extra).filter(
        F.col("_has_broker").isNotNull()
    )
    out = pairs_with(drivers, listed, numbers, how="inner")
    score = F.coalesce(F.col("score"), F.lit(0.0))
    return out.withColumn("recommendation_score", score).withColumn(
        "risk_level", match_tier(score, rules)
    ).withColumn("load_id", F.col("load_number")).select(*VIEW_COLUMNS)


def load_number_of(load: int | str) -> int:
    """The number that the digits of a load id form, such as ``LOAD-0000123`` or ``123``; 0 without any."""
    return int(re.sub(r"[^0-9]", "", str(load)) or 0)


def _key_text(load: int | str) -> str:
    """Load id of a load number or id text."""
    return f"LOAD-{load_number_of(load):07d}"


def tier_summary(recs: DataFrame) -> DataFrame:
    """Pairs, mean/min/max score per tier; ``order_no`` by mean score descending."""
    agg = recs.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("pair_count"),
        F.sum(F.col("recommendation_score").cast("decimal(20,4)")).alias("_score_sum"),
        F.count("recommendation_score").alias("_score_n"),
        F.min("recommendation_score").alias("min_score"),
        F.max("recommendation_score").alias("max_score"),
    )
    agg = agg.withColumn("avg_score", ratio_half_away(F.col("_score_sum"), F.col("_score_n"), 4))
    # one row per tier: at most a handful of rows reach the numbering
    ranked = with_positions(agg, [F.col("avg_score").desc(), F.col("risk_level").asc()], "order_no")
    return ranked.select("risk_level", "order_no", "pair_count", "avg_score", "min_score", "max_score")


def single_pair_score(loads: DataFrame, golden: DataFrame, driver_id: int, load_number: int | str,
                      rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """Score of one (driver, load number) pair; NULL when the load is unknown.

    ``load_number`` may be a number or a load id text. The load filter is
    pushed into the Parquet scan; the driver id does not change the score.
    """
    key = _key_text(load_number)
    one = loads.filter(F.col("load_id") == key)
    scored = scored_loads(one, golden, rules).agg(F.max("score").alias("score"))
    return scored.select(
        F.lit(int(driver_id)).cast("long").alias("driver_id"),
        F.lit(int(key.removeprefix("LOAD-"))).cast("long").alias("load_number"),
        "score",
    )


def match_feed(
    loads: DataFrame,
    golden: DataFrame,
    open_status: str = "OPEN",
    threshold: float = 0.5,
    k: int = 15,
    rules: ScoreRules = DEFAULT.score,
) -> DataFrame:
    """Best ``k`` open loads scoring above ``threshold`` (ties: load_id)."""
    open_loads = loads.filter(F.col("status") == F.lit(open_status))
    scored = scored_loads(open_loads, golden, rules, how="inner", extra=("broker_name",))
    cand = scored.filter(F.col("score") > F.lit(threshold))
    head = top_k(cand, [F.col("score").desc(), F.col("load_id").asc()], k)
    return head.select(
        "rank",
        "load_id",
        F.concat(F.col("origin_city"), F.lit(", "), F.col("origin_state")).alias("origin"),
        F.concat(F.col("destination_city"), F.lit(", "), F.col("destination_state")).alias("destination"),
        "total_rate",
        "equipment_required",
        "broker_name",
        "fraud_risk_level",
        F.col("score").alias("match_score"),
    )


def driver_top_loads(recs: DataFrame, min_score: float = 0.5, k: int = 8) -> DataFrame:
    """Up to ``k`` best loads per driver at or above ``min_score``."""
    kept = recs.filter(F.col("recommendation_score") >= F.lit(min_score))
    ranked = top_k_per_group(
        kept, ["driver_id"], [F.col("recommendation_score").desc(), F.col("load_id").asc()], k
    )
    return ranked.select("driver_id", "rank", "load_id", "recommendation_score", "risk_level")


VIEW_COLUMNS = (
    "driver_id", "load_id", "recommendation_score", "risk_level", "origin_city", "origin_state",
    "destination_city", "destination_state", "total_rate", "equipment_required", "miles",
    "origin_latitude", "origin_longitude", "broker_name", "credit_score", "fraud_risk_level",
    "composite_risk_score",
)


def recommendation_view(recs: DataFrame, loads: DataFrame, golden: DataFrame) -> DataFrame:
    """Recommendations with load details and the load broker's risk fields.

    The distinct recommended load numbers (a short list) select the loads
    first, so the wide pair table only ever joins a small enriched load table.
    """
    wanted = recs.select("load_id").distinct().select(
        F.col("load_id").alias("load_number"), load_key(F.col("load_id")).alias("load_id")
    )
    picked = loads.join(wanted, "load_id", "inner")
    enriched = picked.join(
        golden.select("broker_id", "broker_name", "credit_score", "fraud_risk_level",
                      "composite_risk_score"),
        "broker_id",
        "inner",
    ).select(
        F.col("load_number").alias("load_id"), "origin_city", "origin_state", "destination_city",
        "destination_state", "total_rate", "equipment_required", "miles", "origin_latitude",
        "origin_longitude", "broker_name", "credit_score", "fraud_risk_level", "composite_risk_score",
    )
    return recs.join(enriched, "load_id", "inner").select(*VIEW_COLUMNS)


def load_display(loads: DataFrame, golden: DataFrame, rules: ScoreRules = DEFAULT.score) -> DataFrame:
    """Labels, rate per mile, score percent and colour band per load."""
    s = scored_loads(loads, golden, rules)
    score = F.col("score")
    color = (
        F.when(score >= 0.8, F.lit("#1db588"))
        .when(score >= 0.6, F.lit("#5999f8"))
        .when(score >= 0.4, F.lit("#e8a317"))
        .otherwise(F.lit("#ef405e"))
    )
    rpm = F.when(
        F.col("total_rate").isNotNull() & F.col("miles").isNotNull(),
        F.col("total_rate") / F.greatest(F.col("miles"), F.lit(1)).cast("double"),
    )
    return s.select(
        "load_id",
        F.concat(F.col("origin_city"), F.lit(", "), F.col("origin_state_code")).alias("origin_label"),
        F.concat(F.col("destination_city"), F.lit(", "), F.col("destination_state")).alias("dest_label"),
        rpm.alias("calc_rate_per_mile"),
        "score",
        F.round(score.cast("decimal(20,4)") * F.lit(100)).cast("int").alias("score_pct"),
        color.alias("score_color"),
    )


MAP_COLUMNS = (
    "driver_id", "load_id", "recommendation_score", "risk_level", "origin_city", "destination_city",
    "total_rate", "equipment_required", "origin_latitude", "origin_longitude", "broker_name",
    "fraud_risk_level", "carrier_name", "home_latitude", "home_longitude", "dest_lat", "dest_lon",
)

DEFAULT_MAP_TIERS = ("STRONG_MATCH", "GOOD_MATCH")


def city_points(geocodes: DataFrame) -> DataFrame:
    """One point per city name: copies collapse; several states keep the smallest code."""
    return geocodes.groupBy("city_name").agg(
        F.min_by(F.struct("latitude", "longitude"), F.col("state_code")).alias("_p")
    ).select("city_name", F.col("_p.latitude").alias("dest_lat"), F.col("_p.longitude").alias("dest_lon"))


def command_map(
    view: DataFrame,
    carriers: DataFrame,
    geocodes: DataFrame,
    driver_id: int | Column | None = None,
    equipment: Sequence[str] | None = None,
    tiers: Sequence[str] = DEFAULT_MAP_TIERS,
    min_rate: float = 0.0,
) -> DataFrame:
    """Map rows for one driver with carrier home and destination point.

    Defaults follow a map's initial state: the first driver in id order, all
    equipment types present, strong and good matches, no minimum rate.
    """
    rows = view.join(
        carriers.select(F.col("carrier_id").alias("driver_id"), "carrier_name", "home_latitude",
                        "home_longitude"),
        "driver_id",
        "inner",
    )
    # the geocode table has a fixed size (one point per city, independent of
    # load volume) while a few destination cities carry most map rows: broadcast it
    points = city_points(geocodes).withColumnRenamed("city_name", "destination_city")
    rows = rows.join(F.broadcast(points), "destination_city", "left")
    if driver_id is None:
        driver = rows.agg(F.min("driver_id")).scalar()
    elif isinstance(driver_id, Column):
        driver = driver_id
    else:
        driver = F.lit(int(driver_id))
    cond = (F.col("driver_id") == driver) & F.col("risk_level").isin(*tiers)
    cond = cond & (F.col("total_rate") >= F.lit(float(min_rate)))
    if equipment is None:
        cond = cond & F.col("equipment_required").isNotNull()
    else:
        cond = cond & F.col("equipment_required").isin(*equipment)
    return rows.filter(cond).select(*MAP_COLUMNS)


def map_kpis(map_rows: DataFrame) -> DataFrame:
    return map_rows.agg(
        F.count(F.lit(1)).alias("matched_loads"),
        F.avg("total_rate").alias("avg_rate"),
        F.count_if(F.col("risk_level") == "STRONG_MATCH").alias("strong_matches"),
        F.count_if(F.col("fraud_risk_level") == "LOW").alias("low_fraud"),
        F.min("total_rate").alias("min_rate"),
        F.max("total_rate").alias("max_rate"),
    )


def driver_options(recs: DataFrame) -> DataFrame:
    ids = recs.select("driver_id").distinct()
    return with_positions(ids, [F.col("driver_id").asc()]).select("position", "driver_id")


def equipment_options(view: DataFrame) -> DataFrame:
    kinds = view.select("equipment_required").filter(F.col("equipment_required").isNotNull()).distinct()
    return with_positions(kinds, [F.col("equipment_required").asc()]).select(
        "position", "equipment_required"
    )

"""Dispatch jobs: load scores, recommendations and the views drivers see."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmark.operators import scoring
from haulmark.operators.carrier_matches import carrier_load_matches as matches_near_home
from haulmark.operators.dispatch_plan import dispatch_plan as one_load_per_carrier
from haulmark.plans.broker import golden
from haulmark.plans.golden_sql import GOLDEN_RECORD_SQL
from haulmark.session import table_folder
from haulmark.sources.snapshot import current_table, has_table, replace_table
from haulmark.sources.tables import Tables

# Default live-lookup pair: the first driver and the first load.
DEFAULT_PAIR = (1, 1)


def load_scores(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Match score and tier per load."""
    return scoring.load_scores(Tables(spark, root).loads, golden(spark, root, stored))


def recommendation_rows(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Recommendation pairs as a lazy plan (no write).

    Drivers are the golden record's broker ids, i.e. the profile table's ids
    (one golden row per profile row), read directly from the profile table.
    """
    t = Tables(spark, root)
    return scoring.recommendations(golden(spark, root, stored), t.loads, drivers=t.brokers.select("broker_id"))


def recommendations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replace the recommendations table in one write, clustered by (driver_id, load_id)."""
    path = out or table_folder(spark, root, "recommendations")
    return replace_table(recommendation_rows(spark, root), path, cluster_by=("driver_id", "load_id"))


def lookup_recommendation(spark: SparkSession, table: str, driver_id: int,
                          load_number: int) -> DataFrame:
    """Serve one pair from a written recommendations table.

    The table is range-clustered and sorted on (driver_id, load_id), so the
    equality filters are pushed into the Parquet scan and skip every row
    group whose min/max excludes the pair.
    """
    from pyspark.sql import functions as F

    recs = current_table(spark, table)
    return recs.filter(
        (F.col("driver_id") == F.lit(int(driver_id))) & (F.col("load_id") == F.lit(int(load_number)))
    ).select("driver_id", "load_id", "broker_id", "recommendation_score", "risk_level", "computed_at")


def recommendation_lookup(spark: SparkSession, root: str, driver_id: int | None = 1,
                          load: int | str | None = 1, table: str | None = None) -> DataFrame:
    """The stored recommendation of one driver and load, without scoring again.

    ``load`` is a load number or a load id text, whose digits form the number.
    Fills the recommendations table first if it was never written.
    """
    folder = table or table_folder(spark, root, "recommendations")
    if not has_table(spark, folder):
        recommendations(spark, root, folder)
    if driver_id is None or load is None:
        return current_table(spark, folder).limit(0)
    return lookup_recommendation(spark, folder, driver_id, scoring.load_number_of(load))


def tier_summary(spark: SparkSession, root: str) -> DataFrame:
    """Pairs and score statistics per tier."""
    return scoring.tier_summary(recommendation_rows(spark, root))


def single_pair_score(spark: SparkSession, root: str, driver_id: int = DEFAULT_PAIR[0],
                      load_number: int | str = DEFAULT_PAIR[1], stored: str | None = None) -> DataFrame:
    """Score of one pair."""
    return scoring.single_pair_score(Tables(spark, root).loads, golden(spark, root, stored), driver_id,
                                     load_number)


def match_feed(spark: SparkSession, root: str, open_status: str = "OPEN",
               threshold: float = 0.5, driver_id: int = DEFAULT_PAIR[0], stored: str | None = None) -> DataFrame:
    """Best 15 open loads above a threshold for one driver; scores do not depend on the driver."""
    return scoring.match_feed(Tables(spark, root).loads, golden(spark, root, stored), open_status, threshold)


def carrier_load_matches(spark: SparkSession, root: str, min_score: float = 0.5, radius_km: float = 80.0,
                         stored: str | None = None) -> DataFrame:
    """Up to 8 best open loads near every active carrier's home that fit its equipment."""
    t = Tables(spark, root)
    scored = scoring.scored_loads(t.loads, golden(spark, root, stored))
    return matches_near_home(t.carriers, scored, min_score, radius_km)


def dispatch_plan(spark: SparkSession, root: str, min_score: float = 0.5, radius_km: float = 80.0,
                  stored: str | None = None) -> DataFrame:
    """The dispatcher's plan: open loads handed out to the active carriers near them, one each."""
    t = Tables(spark, root)
    scored = scoring.scored_loads(t.loads, golden(spark, root, stored))
    return one_load_per_carrier(t.carriers, scored, min_score, radius_km)


def driver_top_loads(spark: SparkSession, root: str, min_score: float = 0.5) -> DataFrame:
    """Up to 8 best recommended loads per driver at or above a minimum score."""
    return scoring.driver_top_loads(recommendation_rows(spark, root), min_score)


def recommendation_view(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Recommendations with load and broker risk fields."""
    t = Tables(spark, root)
    return scoring.recommendation_view_for_list(
        golden(spark, root, stored), t.loads, t.brokers.select("broker_id")
    )


def lane_rate_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Per lane: count, mean, spread and range of rate per mile."""
    from haulmark.operators.lanes import lane_rate_benchmark as benchmark

    return benchmark(Tables(spark, root).loads)


def load_display(spark: SparkSession, root: str, stored: str | None = None) -> DataFrame:
    """Its display labels, rate per mile, percent and colour."""
    return scoring.load_display(Tables(spark, root).loads, golden(spark, root, stored))


def command_map(spark: SparkSession, root: str, driver_id: int | None = None, stored: str | None = None,
                **filters) -> DataFrame:
    """Map rows of one driver with carrier home and destination point.

    By default that of the first driver with a carrier. Every driver has the
    same listed loads, so the two profile tables are enough to find that driver.
    """
    t = Tables(spark, root)
    if driver_id is None:
        drivers = t.brokers.select("broker_id").join(t.carriers.select("carrier_id"), F.expr("broker_id = carrier_id"))
        driver_id = drivers.agg(F.min("broker_id")).scalar()
    return scoring.command_map(recommendation_view(spark, root, stored), t.carriers, t.geocodes, driver_id, **filters)


def map_kpis(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Their headline numbers."""
    return scoring.map_kpis(command_map(spark, root, **filters))


def driver_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct drivers with positions."""
    return scoring.driver_options(recommendation_rows(spark, root))


def equipment_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct equipment types."""
    return scoring.equipment_options(recommendation_view(spark, root))


# --- reference SQL (DuckDB) ------------------------------------------------

_SCORED = f"""WITH golden AS ({GOLDEN_RECORD_SQL}),
scored AS (
  SELECT l.*, g.broker_id AS g_broker, g.broker_name, g.fraud_risk_level, g.credit_score,
         g.composite_risk_score, g.avg_days_to_pay,
         CASE WHEN g.broker_id IS NULL THEN NULL
              WHEN g.fraud_risk_level IN ('HIGH', 'CRITICAL') THEN 0.0
              WHEN g.credit_score IS NULL OR l.rate_per_mile IS NULL THEN NULL
              ELSE round(least(
                     least(g.credit_score, 850)::DOUBLE / 850.0 * 0.30
                     + greatest(1.0 - g.composite_risk_score::DOUBLE / 100.0, 0.0) * 0.30
                     + least(l.rate_per_mile / 4.0, 1.0) * 0.20
                     + greatest(1.0 - g.avg_days_to_pay / 90.0, 0.0) * 0.20, 1.0), 4)
         END::DOUBLE AS score
  FROM load_postings l LEFT JOIN golden g ON g.broker_id = l.broker_id)"""


def _tier(col: str) -> str:
    return (f"CASE WHEN coalesce({col}, 0) >= 0.8 THEN 'STRONG_MATCH' "
            f"WHEN coalesce({col}, 0) >= 0.6 THEN 'GOOD_MATCH' "
            f"WHEN coalesce({col}, 0) >= 0.4 THEN 'MEDIUM_MATCH' "
            f"WHEN coalesce({col}, 0) > 0 THEN 'WEAK_MATCH' ELSE 'NO_MATCH' END")


LOAD_SCORES_SQL = f"""{_SCORED}
SELECT load_id, broker_id, rate_per_mile, fraud_risk_level, score, {_tier('score')} AS risk_level
FROM scored
"""

_RECS = f"""{_SCORED},
nums AS (SELECT unnest([4531, 279, 3021, 98, 51, 73, 4560, 4712, 1, 500])::BIGINT AS n),
recs AS (
  SELECT g.broker_id AS driver_id, nums.n AS load_id, s.broker_id,
         coalesce(s.score, 0.0)::DOUBLE AS recommendation_score,
         {_tier('s.score')} AS risk_level, current_timestamp AS computed_at
  FROM golden g CROSS JOIN nums
  LEFT JOIN scored s ON s.load_id = 'LOAD-' || lpad(nums.n::VARCHAR, greatest(7, length(nums.n::VARCHAR))::INTEGER, '0'))"""

RECOMMENDATIONS_SQL = f"""{_RECS}
SELECT * FROM recs
"""

TIER_SUMMARY_SQL = f"""{_RECS},
agg AS (
  SELECT risk_level, count(*) AS pair_count,
         sum(recommendation_score::DECIMAL(20,4)) AS s, count(recommendation_score) AS n,
         min(recommendation_score) AS min_score, max(recommendation_score) AS max_score
  FROM recs GROUP BY risk_level)
SELECT risk_level,
       row_number() OVER (ORDER BY round(s / n, 4) DESC, risk_level)::INTEGER AS order_no,
       pair_count,
       (sign(s) * ((2 * abs(s * 10000)::HUGEINT + n) // (2 * n)) / 10000.0)::DOUBLE AS avg_score,
       min_score, max_score
FROM agg
"""

SINGLE_PAIR_SCORE_SQL = f"""{_SCORED}
SELECT 1::BIGINT AS driver_id, 1::BIGINT AS load_number,
       (SELECT max(score) FROM scored WHERE load_id = 'LOAD-0000001') AS score
"""

MATCH_FEED_SQL = f"""{_SCORED}
SELECT row_number() OVER (ORDER BY score DESC, load_id)::INTEGER AS rank, load_id,
       origin_city || ', ' || origin_state AS origin,
       destination_city || ', ' || destination_state AS destination,
       total_rate, equipment_required, broker_name, fraud_risk_level, score AS match_score
FROM scored
WHERE status = 'OPEN' AND g_broker IS NOT NULL AND score > 0.5
ORDER BY score DESC, load_id LIMIT 15
"""

DRIVER_TOP_LOADS_SQL = f"""{_RECS}
SELECT driver_id, rank, load_id, recommendation_score, risk_level FROM (
  SELECT *, row_number() OVER (PARTITION BY driver_id
                               ORDER BY recommendation_score DESC, load_id)::INTEGER AS rank
  FROM recs WHERE recommendation_score >= 0.5)
WHERE rank <= 8
"""

_VIEW = f"""{_RECS},
view AS (
  SELECT r.driver_id, r.load_id, r.recommendation_score, r.risk_level, l.origin_city,
         l.origin_state, l.destination_city, l.destination_state, l.total_rate,
         l.equipment_required, l.miles, l.origin_latitude, l.origin_longitude, g.broker_name,
         g.credit_score, g.fraud_risk_level, g.composite_risk_score
  FROM recs r
  JOIN load_postings l ON l.load_id = 'LOAD-' || lpad(r.load_id::VARCHAR, greatest(7, length(r.load_id::VARCHAR))::INTEGER, '0')
  JOIN golden g ON g.broker_id = l.broker_id)"""

RECOMMENDATION_VIEW_SQL = f"""{_VIEW}
SELECT * FROM view
"""

LOAD_DISPLAY_SQL = f"""{_SCORED}
SELECT load_id, origin_city || ', ' || origin_state_code AS origin_label,
       destination_city || ', ' || destination_state AS dest_label,
       CASE WHEN total_rate IS NOT NULL AND miles IS NOT NULL
            THEN total_rate / greatest(miles, 1)::DOUBLE END AS calc_rate_per_mile,
       score,
       round(score::DECIMAL(20,4) * 100)::INTEGER AS score_pct,
       CASE WHEN score >= 0.8 THEN '#1db588' WHEN score >= 0.6 THEN '#5999f8'
            WHEN score >= 0.4 THEN '#e8a317' ELSE '#ef405e' END AS score_color
FROM scored
"""

_MAP = f"""{_VIEW},
pts AS (SELECT city_name, arg_min(latitude, state_code) AS dest_lat,
               arg_min(longitude, state_code) AS dest_lon
        FROM city_geocodes GROUP BY city_name),
rows AS (
  SELECT v.driver_id, v.load_id, v.recommendation_score, v.risk_level, v.origin_city,
         v.destination_city, v.total_rate, v.equipment_required, v.origin_latitude,
         v.origin_longitude, v.broker_name, v.fraud_risk_level, c.carrier_name,
         c.home_latitude, c.home_longitude, p.dest_lat, p.dest_lon
  FROM view v JOIN carrier_profiles c ON c.carrier_id = v.driver_id
  LEFT JOIN pts p ON p.city_name = v.destination_city),
map AS (
  SELECT * FROM rows
  WHERE driver_id = (SELECT min(driver_id) FROM rows)
    AND risk_level IN ('STRONG_MATCH', 'GOOD_MATCH')
    AND total_rate >= 0.0 AND equipment_required IS NOT NULL)"""

COMMAND_MAP_SQL = f"""{_MAP}
SELECT * FROM map
"""

MAP_KPIS_SQL = f"""{_MAP}
SELECT count(*) AS matched_loads, avg(total_rate)::DOUBLE AS avg_rate,
       count(*) FILTER (WHERE risk_level = 'STRONG_MATCH') AS strong_matches,
       count(*) FILTER (WHERE fraud_risk_level = 'LOW') AS low_fraud,
       min(total_rate) AS min_rate, max(total_rate) AS max_rate
FROM map
"""

DRIVER_OPTIONS_SQL = f"""{_RECS}
SELECT row_number() OVER (ORDER BY driver_id)::INTEGER AS position, driver_id
FROM (SELECT DISTINCT driver_id FROM recs)
"""

EQUIPMENT_OPTIONS_SQL = f"""{_VIEW}
SELECT row_number() OVER (ORDER BY equipment_required)::INTEGER AS position, equipment_required
FROM (SELECT DISTINCT equipment_required FROM view WHERE equipment_required IS NOT NULL)
"""

_NEAR = f"""{_SCORED},
near AS (
  SELECT c.carrier_id, s.load_id, s.broker_id, s.score AS match_score, s.total_rate,
         2 * 6371.0088 * asin(sqrt(least(1.0, pow(sin(radians(s.origin_latitude - c.home_latitude) / 2), 2)
           + cos(radians(s.origin_latitude)) * cos(radians(c.home_latitude))
             * pow(sin(radians(s.origin_longitude - c.home_longitude) / 2), 2)))) AS distance_km
  FROM carrier_profiles c JOIN scored s ON s.equipment_required = c.equipment_type
  WHERE c.status = 'ACTIVE' AND s.status = 'OPEN' AND s.score >= 0.5)"""

CARRIER_LOAD_MATCHES_SQL = f"""{_NEAR}
SELECT carrier_id, rank, load_id, broker_id, match_score, distance_km, total_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier_id ORDER BY match_score DESC, load_id)::INTEGER AS rank
  FROM near WHERE distance_km <= 80)
WHERE rank <= 8
"""

# All pairs that a dispatch plan may choose from, best first.
SUITABLE_PAIRS_SQL = f"""{_NEAR}
SELECT carrier_id, load_id FROM near WHERE distance_km <= 80
ORDER BY match_score DESC, floor(distance_km * 1000 + 0.5), carrier_id, load_id
"""

LANE_RATE_BENCHMARK_SQL = """
SELECT origin_city, destination_state, count(*) AS load_count,
       avg(rate_per_mile) AS avg_rate_per_mile,
       stddev_samp(rate_per_mile) AS stddev_rate_per_mile,
       min(rate_per_mile) AS min_rate_per_mile, max(rate_per_mile) AS max_rate_per_mile
FROM load_postings WHERE rate_per_mile IS NOT NULL
GROUP BY origin_city, destination_state
"""

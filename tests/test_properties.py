"""Properties: exact rounding, partition invariance, score range, masking law."""

import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from haulmark.functions.numeric import ratio_half_away
from haulmark.operators.golden import golden_record
from haulmark.operators.governance import mask_bank_account, mask_ssn
from haulmark.plans import broker, dispatch
from haulmark.sources.tables import Tables
from tests.conftest import data_dir


def _half_away(num: int, den: int, places: int) -> float:
    q = (Decimal(abs(num)) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return float(q if num >= 0 else -q)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_ratio_rounding_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(ratio_half_away(F.col("n"), F.col("d"), places)).collect()]
    assert got == [_half_away(n, d, places) for n, d in pairs]


@settings(max_examples=15, deadline=None)
@given(st.text(min_size=0, max_size=20))
def test_masks_reveal_at_most_four_characters(spark, value):
    row = spark.createDataFrame([(value,)], "v string").select(
        mask_ssn(F.col("v")).alias("s"), mask_bank_account(F.col("v")).alias("b")
    ).first()
    assert row.s == "***-**-" + value[-4:] if value else row.s == "***-**-"
    assert row.b.startswith("******") and len(row.b) - 6 <= 4


def test_golden_record_is_partition_invariant(spark):
    root = os.path.join(data_dir(), "odd")
    t = Tables(spark, root)
    base = broker.golden(spark, root).drop("last_refreshed")
    shuffled = golden_record(
        t.brokers.repartition(5), t.invoices.repartition(13, "invoice_id"), t.loads.repartition(3),
        t.weather.repartition(7),
    ).drop("last_refreshed")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, shuffled.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert a == sorted(map(tuple, base.collect()))


def test_scores_in_unit_range_and_one_row_per_load(spark):
    root = os.path.join(data_dir(), "odd")
    scores = dispatch.load_scores(spark, root)
    stats = scores.agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("load_id").alias("ids"),
        F.min("score").alias("lo"), F.max("score").alias("hi"),
    ).first()
    loads = Tables(spark, root).loads.count()
    assert stats.n == stats.ids == loads
    assert 0.0 <= stats.lo <= stats.hi <= 1.0


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(25.0, 49.0), st.floats(-125.0, -66.0)), min_size=1, max_size=200))
def test_points_fall_in_the_nearest_hexagon(spark, points):
    import math

    from haulmark.functions.hexgrid import EARTH_RADIUS_KM, HEX_EDGE_KM, hex_cell

    df = spark.createDataFrame(points, "lat double, lon double")
    q, r = hex_cell(F.col("lat"), F.col("lon"))
    cells = df.select("lat", "lon", q.alias("q"), r.alias("r")).collect()

    def center(cq, cr):
        return (HEX_EDGE_KM * (math.sqrt(3) * cq + math.sqrt(3) / 2 * cr), HEX_EDGE_KM * 1.5 * cr)

    for row in cells:
        x = EARTH_RADIUS_KM * math.radians(row.lon)
        y = EARTH_RADIUS_KM * math.sin(math.radians(row.lat))
        own = math.dist((x, y), center(row.q, row.r))
        for dq, dr in ((1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)):
            assert own <= math.dist((x, y), center(row.q + dq, row.r + dr)) + 1e-6


def test_golden_from_state_cells_equals_batch_golden(spark):
    from haulmark.operators.geo import geo_lane_density
    from haulmark.operators.golden import assemble_golden
    from haulmark.operators.invoices import invoice_state, profile_from_state
    from haulmark.operators.weather import latest_weather

    t = Tables(spark, os.path.join(data_dir(), "odd"))
    via_state = assemble_golden(
        t.brokers, profile_from_state(invoice_state(t.invoices)), geo_lane_density(t.loads),
        latest_weather(t.weather),
    ).drop("last_refreshed")
    batch = golden_record(t.brokers, t.invoices, t.loads, t.weather).drop("last_refreshed")
    assert sorted(map(tuple, via_state.collect())) == sorted(map(tuple, batch.collect()))

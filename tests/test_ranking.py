"""Global positions and top-k without a single-task window."""

from pyspark.sql import functions as F

from haulmark.operators.ranking import top_k, with_positions


def test_positions_are_dense_across_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("v")).repartition(11)
    got = with_positions(df, [F.col("v").asc()]).collect()
    assert sorted((r.position, r.v) for r in got) == [(i + 1, i) for i in range(5000)]


def test_top_k_ranks_in_order(spark):
    df = spark.createDataFrame([(i % 4, i) for i in range(20)], "g int, k int")
    got = top_k(df, [F.col("g").desc(), F.col("k").asc()], 5).orderBy("rank").collect()
    assert [(r.rank, r.g, r.k) for r in got] == [(1, 3, 3), (2, 3, 7), (3, 3, 11), (4, 3, 15), (5, 3, 19)]


def test_positions_match_sorted_rank_for_any_partitioning(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.sets(st.integers(-10**9, 10**9), min_size=1, max_size=300), st.integers(1, 9))
    def check(values, parts):
        df = spark.createDataFrame([(v,) for v in values], "v long").repartition(parts)
        got = sorted((r.position, r.v) for r in with_positions(df, [F.col("v").asc()]).collect())
        assert got == list(enumerate(sorted(values), start=1))

    check()

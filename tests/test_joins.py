import contextlib
import io

from epipanel.operators.joins import join_small


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_small_side_is_broadcast_and_both_ways_agree(spark):
    big = spark.range(10_000).withColumnRenamed("id", "k")
    small = spark.range(0, 10_000, 100).withColumnRenamed("id", "k")
    broadcast = join_small(big, small, "k", "left_semi", max_rows=1_000)
    shuffled = join_small(big, small, "k", "left_semi", max_rows=10)
    assert "BroadcastHashJoin" in _plan(broadcast)
    assert sorted(r["k"] for r in broadcast.collect()) == sorted(r["k"] for r in shuffled.collect())
    assert broadcast.count() == 100


def test_left_join_keeps_unmatched_rows(spark):
    big = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    small = spark.createDataFrame([(1, 10.0)], "k int, w double")
    for bound in (0, 5):
        got = sorted((r["v"], r["w"]) for r in join_small(big, small, "k", "left", max_rows=bound).collect())
        assert got == [("a", 10.0), ("b", None), ("c", None)]

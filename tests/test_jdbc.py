"""Key ranges for reading a database table in parallel, tried on DataFrames."""

from pyspark.sql import functions as F

from retailpulse.sources.jdbc import key_ranges


def _rows_per_range(keys, ranges):
    counts = keys.agg(*[F.count_if(F.expr(r)).alias(str(k)) for k, r in enumerate(ranges)]).first()
    return list(counts)


def test_clustered_keys_give_even_ranges(spark):
    # Nearly all ids are recent, as after a migration that renumbered a few old ones.
    keys = spark.range(9_000_000_000, 9_000_100_000).union(spark.range(0, 1000)).withColumnRenamed("id", "sale_id")
    ranges = key_ranges(keys, "sale_id", 16)
    counts = _rows_per_range(keys, ranges)
    assert len(ranges) == 16 and sum(counts) == 101_000
    assert max(counts) < 1.2 * 101_000 / 16


def test_every_row_meets_one_condition(spark):
    keys = spark.createDataFrame([(k,) for k in [None, None, -5, 3, 3, 3, 3, 3, 3, 3, 8, 9]], "sale_id long")
    ranges = key_ranges(keys, "sale_id", 4)
    later = keys.union(spark.createDataFrame([(-100,), (5,), (10**12,)], "sale_id long"))
    met = [F.coalesce(F.expr(f"({r})").cast("int"), F.lit(0)) for r in ranges]
    assert {r[0] for r in later.select(sum(met, F.lit(0))).collect()} == {1}


def test_tables_without_keys_are_read_whole(spark):
    empty = spark.createDataFrame([], "sale_id long")
    assert key_ranges(empty, "sale_id", 8) == key_ranges(empty, "sale_id", 1) == ["1 = 1"]

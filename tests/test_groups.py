"""Group values joined back to rows."""

from pyspark.sql import functions as F

from keelson.operators.groups import attach_group_size


def test_rows_without_a_key_are_not_gathered_in_one_task(spark):
    rows = spark.range(0, 4000, 1, 4).withColumn("cabin", F.when(F.col("id") % 4 == 0, F.col("id") % 2000))
    sized = attach_group_size(rows, ["cabin"], heavy_share=0.5)
    assert {tuple(r) for r in sized.select(F.col("cabin").isNull(), "n").distinct().collect()} == {(True, None), (False, 2)}
    assert sized.where("cabin IS NULL").select(F.spark_partition_id()).distinct().count() == 4

from pyspark.sql import Window
from pyspark.sql import functions as F

from keelson.operators.folds import stratified_fold


def test_folds_are_ranges_of_ids_and_rows_stay_where_they_are(spark):
    rows = spark.range(0, 1003, 1, 7).select((F.col("id") * 7919 % 1009).alias("PassengerId"),
                                             (F.col("id") % 3 == 0).cast("int").alias("Survived"))
    folded = stratified_fold(rows, "Survived", "PassengerId", 10)
    assert "Exchange" not in folded._jdf.queryExecution().executedPlan().toString()
    assert folded.rdd.getNumPartitions() == 7
    tiles = folded.withColumn("tile", F.ntile(10).over(Window.partitionBy("Survived").orderBy("PassengerId")) - 1)
    assert folded.count() == 1003 and tiles.where("tile <> fold").isEmpty()


def test_fewer_rows_than_folds_and_missing_labels(spark):
    rows = spark.createDataFrame([(5, 1), (3, 1), (4, 0), (9, None)], "PassengerId long, Survived int")
    got = {tuple(r) for r in stratified_fold(rows, "Survived", "PassengerId", 3).collect()}
    assert got == {(3, 1, 0), (5, 1, 1), (4, 0, 0)}

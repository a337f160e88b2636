"""Batch and streaming ingestion of the feeds."""

import pytest

import tempfile

from pyspark.sql import functions as F

from keelson.plans import manifest_jobs
from keelson.plans.manifest_jobs import load_manifests
from tests.oracle import assert_same

LOAD_SQL = """
WITH t AS (SELECT DISTINCT PassengerId, 'train' AS split, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket,
                  Fare, Cabin, Embarked, recorded_at FROM passenger_train),
     s AS (SELECT DISTINCT PassengerId, 'test' AS split, CAST(NULL AS INT) AS Survived, Pclass, Name, Sex, Age, SibSp,
                  Parch, Ticket, Fare, Cabin, Embarked, recorded_at FROM passenger_test)
SELECT PassengerId, split, Survived, Pclass, Name, Sex, Age, SibSp, Parch, Ticket, Fare, Cabin, Embarked,
       epoch_us(recorded_at) AS recorded_at
FROM (SELECT * FROM t UNION ALL SELECT * FROM s)
"""


def _micros(df):
    return df.withColumn("recorded_at", F.unix_micros("recorded_at"))


def test_load_manifests(spark, data_dir, con):
    out = tempfile.mkdtemp(prefix="manifests-", dir="/tmp")
    assert_same(_micros(load_manifests(spark, data_dir, out)), con, LOAD_SQL)
    assert spark.read.parquet(f"{out}/quarantine").count() == 0


def _write_slices(src, dst, parts, first, last):
    """Copies slices ``first..last-1`` of each feed, cut into ``parts`` runs of
    consecutive rows, as files whose modification times follow the row order,
    so the stream sees the feed in its arrival order over several batches."""
    import os

    import pyarrow.parquet as pq

    for name in ["passenger_train", "passenger_test"]:
        table = pq.read_table(f"{src}/{name}.parquet")
        os.makedirs(f"{dst}/{name}.parquet", exist_ok=True)
        step = -(-table.num_rows // parts)
        for i in range(first, last):
            path = f"{dst}/{name}.parquet/part-{i:03d}.parquet"
            pq.write_table(table.slice(i * step, step), path)
            os.utime(path, (1_000_000 + i, 1_000_000 + i))


def test_drop_named_columns(spark, data_dir, con):
    got = manifest_jobs.drop_named_columns(spark, data_dir).withColumn("recorded_at", F.unix_micros("recorded_at"))
    assert_same(got, con, "SELECT * REPLACE (epoch_us(recorded_at) AS recorded_at) "
                          f"FROM ({manifest_jobs.DROP_NAMED_COLUMNS_SQL})")
    for wrong in (("ticket",), ("Survived",), ("Fare", "Fare")):
        with pytest.raises(ValueError, match=wrong[0]):
            manifest_jobs.drop_named_columns(spark, data_dir, wrong)

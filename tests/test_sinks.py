"""Table sinks never delete: a replaced table is moved aside; 'ignore' leaves
a complete table alone; a replayed batch adds nothing."""

from __future__ import annotations

import os
import tempfile

from roadrisk.sources.sinks import read_batches, save_table, write_batch_once


def test_replace_and_ignore(spark):
    folder = tempfile.mkdtemp(prefix="sinks-")
    one = spark.createDataFrame([(1,)], "a int")
    two = spark.createDataFrame([(2,), (3,)], "a int")
    save_table(one, f"{folder}/t")
    save_table(two, f"{folder}/t")
    assert sorted(r.a for r in spark.read.parquet(f"{folder}/t").collect()) == [2, 3]
    (aside,) = [n for n in os.listdir(folder) if n.startswith(".t-before-")]
    assert [r.a for r in spark.read.parquet(f"{folder}/{aside}").collect()] == [1]
    save_table(one, f"{folder}/kept", "ignore")
    save_table(two, f"{folder}/kept", "ignore")
    assert [r.a for r in spark.read.parquet(f"{folder}/kept").collect()] == [1]


def test_batch_written_once(spark):
    folder = tempfile.mkdtemp(prefix="batch-")
    df = spark.createDataFrame([(1,), (2,)], "a int")
    # An attempt that failed before its commit left files behind.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{folder}/batch_id=0/attempt=0")
    write_batch_once(df, f"{folder}/batch_id=0")
    write_batch_once(df, f"{folder}/batch_id=0")
    write_batch_once(df, f"{folder}/batch_id=1")
    assert read_batches(spark, folder, "a int").count() == 4

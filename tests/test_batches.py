"""Tables that grow by batches: rows, folders and what a reader sees, also after a stop."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerlens.streaming import batches

ROWS = StructType([StructField("id", LongType()), StructField("day", IntegerType())])


@pytest.fixture()
def merged_by_two(monkeypatch):
    monkeypatch.setattr(batches, "SIZES", (1, 2, 4))


def _append(spark, table, number, **options):
    batches.append(spark.createDataFrame([(number, number % 2), (100 + number, None)], ROWS), table, ROWS, **options)


def test_folders_stay_few_and_hold_every_row_once(spark, scratch_dir, merged_by_two):
    table = f"{scratch_dir}/table"
    assert batches.folders(spark, table) == [] and batches.read(spark, table, ROWS).count() == 0
    for number in range(8):
        _append(spark, table, number, partition_by=["day"])
    # The last four are merged by the next call.
    assert batches.folders(spark, table) == [(4, 0), (2, 4), (1, 6), (1, 7)]
    _append(spark, table, 8, partition_by=["day"])
    assert batches.folders(spark, table) == [(4, 0), (4, 4), (1, 8)]
    got = sorted((r.id, r.day) for r in batches.read(spark, table, ROWS).collect())
    assert got == [(n, n % 2) for n in range(9)] + [(100 + n, None) for n in range(9)]
    merged = batches.read(spark, table, ROWS, [(4, 0)])
    assert merged.select(F.input_file_name()).distinct().count() == 3  # one file for each day


def test_a_reader_keeps_its_batches_while_more_arrive(spark, scratch_dir, merged_by_two):
    table = f"{scratch_dir}/table"
    _append(spark, table, 0)
    before = batches.read(spark, table, ROWS)
    for number in range(1, 6):
        _append(spark, table, number)
        assert before.count() == 2
    assert batches.read(spark, table, ROWS).count() == 12


def test_a_stop_while_writing_leaves_whole_batches(spark, scratch_dir, merged_by_two):
    table = f"{scratch_dir}/table"
    _append(spark, table, 0)
    _append(spark, table, 1)

    def stopped(rows):
        return rows.withColumn("id", F.raise_error(F.lit("stopped for the test")).cast("long"))

    with pytest.raises(Exception, match="stopped for the test"):
        _append(spark, table, 2, merge=stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        batches.append(stopped(spark.createDataFrame([(9, 9)], ROWS)), table, ROWS)
    assert batches.read(spark, table, ROWS).count() == 4
    _append(spark, table, 2)
    assert batches.folders(spark, table) == [(2, 0), (1, 2)]
    assert batches.read(spark, table, ROWS).count() == 6


def test_empty_batches_count(spark, scratch_dir, merged_by_two):
    table = f"{scratch_dir}/table"
    for _ in range(3):
        batches.append(spark.createDataFrame([], ROWS), table, ROWS, partition_by=["day"])
    assert batches.batch_count(spark, table) == 3 and batches.read(spark, table, ROWS).count() == 0
    _append(spark, table, 3, partition_by=["day"])
    assert batches.read(spark, table, ROWS).count() == 2

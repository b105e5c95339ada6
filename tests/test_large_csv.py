"""Large CSV files read by many tasks equal the one-task reader."""

import random

import pytest
from pyspark.sql.types import StructType

from ledgerlens.sources.files import read_csv, write_table
from ledgerlens.sources.large_csv import read_large_csv

SCHEMA = "id long, note string, amount decimal(18,2), mark string"


@pytest.fixture()
def small_blocks(spark):
    names = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_quoted_line_breaks_across_blocks(spark, scratch_dir, small_blocks):
    # Made-up cells with line breaks, quotes and commas, some longer than several blocks.
    rng = random.Random(6)
    parts = ["a", "\n", '"', ",", " ", "é", "\n\n", '""', "x,y"]
    rows = [(i, rng.choice([None, "", "plain", "".join(rng.choices(parts, k=rng.choice([3, 12, 2500])))]), None, "m")
            for i in range(300)]
    table = spark.createDataFrame(rows, SCHEMA)
    write_table(table.coalesce(2), scratch_dir + "/t", "csv", measure=False)
    read = read_large_csv(spark, scratch_dir + "/t", table.schema)
    want = read_csv(spark, scratch_dir + "/t", table.schema)
    assert spark.read.text(scratch_dir + "/t").rdd.getNumPartitions() > 20
    assert sorted(map(tuple, read.collect()), key=lambda r: r[0]) == sorted(map(tuple, want.collect()), key=lambda r: r[0])
    assert read.count() == 300


def test_empty_files(spark, scratch_dir):
    table = spark.createDataFrame([], SCHEMA)
    write_table(table, scratch_dir + "/t", "csv", measure=False)
    assert read_large_csv(spark, scratch_dir + "/t", table.schema).count() == 0


def _text_scans(df):
    return sum(line.endswith(" text") for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines())


def test_files_are_read_again_only_for_records_that_cross_blocks(spark, scratch_dir, small_blocks):
    cells = {"plain": ["a", "b, c", 'd "e"', None], "crossing": ["a", "long\n" * 600, None]}
    scans = {}
    for name, notes in cells.items():
        table = spark.createDataFrame([(i, notes[i % len(notes)], None, "m") for i in range(200)], SCHEMA)
        write_table(table.coalesce(1), f"{scratch_dir}/{name}", "csv", measure=False)
        read = read_large_csv(spark, f"{scratch_dir}/{name}", table.schema)
        assert sorted(read.collect(), key=lambda r: r.id) == table.collect()
        scans[name] = _text_scans(read)
    assert scans == {"plain": 1, "crossing": 2}


def test_unfinished_quoted_cell_at_the_end_of_a_file_is_not_dropped(spark, scratch_dir):
    # A deliberately broken last line, made up for this test.
    spark.createDataFrame([('id,note\n1,a\n2,"b\nc',)], "text string").coalesce(1).write.text(scratch_dir + "/t")
    read = read_large_csv(spark, scratch_dir + "/t", StructType.fromDDL("id long, note string"))
    assert {r.id for r in read.collect()} == {1, 2}

"""People per group of several groupings."""

from ledgerlens.operators.distinct_people import count_people


def test_people_are_counted_once_per_group_and_not_copied_before_the_shuffle(spark):
    rows = [("a", 1, 10), ("a", 1, 10), ("a", 1, 20), ("b", 1, 20), ("b", None, 20), (None, 3, 10)]
    df = spark.createDataFrame(rows, "person string, month int, tax int")
    counts = count_people(df, "person", ["month", "tax"], {"cell": ["month", "tax"], "month": ["month"], "all": []})
    assert {tuple(r) for r in counts.collect()} == {
        ("cell", 1, 10, 1), ("cell", 1, 20, 2), ("cell", None, 20, 1),
        ("month", 1, None, 2), ("month", None, None, 1), ("all", None, None, 2)}
    assert "Expand" not in counts._jdf.queryExecution().toString()

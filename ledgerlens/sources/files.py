"""Writing published tables and reading delimited text back.

CSV follows spreadsheet conventions: a header line, quotes doubled inside
quoted fields, no trimming of cell spaces, empty cells for nulls, and
decimals in plain notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def written_bytes(spark: SparkSession, path: str) -> DataFrame:
    """One row: the total size of the data files under ``path`` (file metadata only)."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return (files.where(~F.regexp_extract("path", r"([^/]*)$", 1).rlike(r"^[._]"))
            .agg(F.coalesce(F.sum("length"), F.lit(0)).cast("long").alias("bytes")))


def write_table(df: DataFrame, path: str, fmt="parquet", partition_by=None, measure=True):
    """Write ``df`` to ``path`` replacing earlier output; one row of (rows, bytes) written.

    The row count is observed while writing, so the data is not scanned
    twice.  With ``measure=False`` nothing is returned and the file sizes
    are not listed.
    """
    spark = df.sparkSession
    seen = Observation("written")
    writer = (df.observe(seen, F.count(F.lit(1)).alias("rows")) if measure else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    elif fmt == "json":
        writer.json(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    if not measure:
        return None
    rows = int(seen.get.get("rows", 0))
    return written_bytes(spark, path).select(F.lit(rows).cast("long").alias("rows"), "bytes")


def read_table(spark: SparkSession, path: str, fmt="parquet", schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`write_table` (CSV needs its ``schema``).

    Partition folders (``name=value``) come back as columns after the data columns.
    """
    if fmt == "csv":
        if schema is None:
            raise ValueError("reading CSV needs the table's schema")
        return read_csv(spark, path, schema)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.format(fmt).load(path)


# Marks a quoted empty cell while parsing, so that it reads back as "" rather than null.
EMPTY_MARK = "\u0000"


def unmark_empty(schema: StructType) -> list:
    """The columns of ``schema`` with marked cells as empty strings."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return cols


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line=True) -> DataFrame:
    """Read headed CSV with a declared schema.

    Blank lines are skipped, an empty cell is null, a quoted empty cell is
    an empty string, spaces inside cells are kept.  ``multi_line`` allows
    quoted line breaks; it reads each file in one task, so parallelism
    comes from the number of files.
    """
    raw = (spark.read.schema(schema).options(**CSV_READ_OPTIONS).option("emptyValue", EMPTY_MARK)
           .option("multiLine", "true" if multi_line else "false").csv(path))
    partitions = [F.col(f"`{c}`") for c in raw.columns if c not in schema.fieldNames()]
    return raw.select(*unmark_empty(schema), *partitions)


def quoted_csv_line(*cols) -> F.Column:
    """Every field trimmed, inner quotes doubled, wrapped in quotes, joined by commas."""
    def trimmed(c):
        return F.regexp_replace(F.coalesce(c.cast("string"), F.lit("")), r"^\s+|\s+$", "")

    fields = [F.concat(F.lit('"'), F.replace(trimmed(c), F.lit('"'), F.lit('""')), F.lit('"')) for c in cols]
    return F.concat_ws(",", *fields)


def write_text_file(lines: DataFrame, path: str, order_cols, text_col="text") -> None:
    """Write ordered text lines as a single UTF-8 file in folder ``path``.

    Meant for reports (a few hundred lines): the lines are brought into one
    task and sorted there, so the file keeps their order.
    """
    (lines.repartition(1).sortWithinPartitions(*order_cols).select(text_col)
     .write.mode("overwrite").option("lineSep", "\n").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text file(s) under ``path`` with their 1-based position in each file."""
    whole = spark.read.text(path, wholetext=True)
    return whole.select(F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("pos", "text")) \
        .select((F.col("pos") + 1).cast("int").alias("line_no"), "text")

"""Headed CSV files with quoted line breaks, each read by many tasks.

A task that starts in the middle of a file can't tell by itself whether it is
inside a quoted cell.  A first pass counts the quotes of each block of a file,
which settles that for every block.  The second joins lines to records inside
each block; a record that crosses blocks is put together from its parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.session import checkpoint
from ledgerlens.sources.files import CSV_READ_OPTIONS, EMPTY_MARK, unmark_empty

_RECORDS = "file string, block long, place string, text string"


def _lines(spark, path):
    """Lines with their file and the offset where their block of it starts, in file order within a block."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"))


def _quoted_ends(lines):
    """file, block, and whether the block starts (inside) and ends (unfinished) inside a quoted cell."""
    quotes = lines.groupBy("file", "block").agg(
        F.sum(F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))).alias("quotes"))
    so_far = F.sum("quotes").over(Window.partitionBy("file").orderBy("block"))
    return quotes.select("file", "block", ((so_far - F.col("quotes")) % 2 == 1).alias("inside"),
                         (so_far % 2 == 1).alias("unfinished"))


def _records(lines, blocks):
    """Records of the given blocks and parts of records (see :func:`_join_lines`)."""
    # One row for each block, so about a millionth of the input; a shuffled join would lose the order of lines.
    return lines.join(F.broadcast(blocks), ["file", "block"]).select(
        "file", "block", "line", "inside").mapInArrow(_join_lines, _RECORDS)


def _join_lines(batches):
    """Records of each block: whole ones, and the parts that continue from or into another block."""
    current, inside, kept, place = None, False, [], "whole"
    for batch in batches:
        files, blocks, starts = (batch.column(k).to_pylist() for k in (0, 1, 3))
        lines = batch.column(2).to_pylist()
        odd = np.asarray(pc.count_substring(batch.column(2), '"')) % 2
        out = []
        for file, block, start, line, turns in zip(files, blocks, starts, lines, odd.tolist()):
            if (file, block) != current:
                if kept:
                    out.append((*current, "middle" if place == "end" else "start", "\n".join(kept)))
                current, inside, kept = (file, block), start, []
                place = "end" if start else "whole"
            kept.append(line)
            inside ^= bool(turns)
            if not inside:
                out.append((file, block, place, "\n".join(kept)))
                kept, place = [], "whole"
        yield _record_batch(out)
    if kept:
        yield _record_batch([(*current, "middle" if place == "end" else "start", "\n".join(kept))])


def _record_batch(rows):
    columns = list(zip(*rows)) or [()] * 4
    types = (pa.string(), pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "block", "place", "text"])


def _crossing(parts):
    """Records that cross blocks: each start with the parts up to the next end."""
    order = Window.partitionBy("file").orderBy("block", F.col("place") == "start")
    numbered = parts.withColumn("record", F.sum((F.col("place") == "start").cast("int")).over(order))
    pieces = F.array_sort(F.collect_list(F.struct("block", "text")))
    return numbered.groupBy("file", "record").agg(F.array_join(F.transform(pieces, lambda p: p["text"]), "\n").alias("text"))


def read_large_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema, as ``read_csv`` does, with many tasks for each large file.

    Every quote must belong to a quoted cell, as in files that ``write_table`` and spreadsheets write.  All
    files have the same header; records equal to it are left out.  Lines end in a line feed.
    """
    lines = _lines(spark, path)
    header = lines.where((F.col("block") == 0) & (F.trim("line") != "")).select("line").first()
    if header is None:
        return spark.createDataFrame([], schema)
    blocks = checkpoint(_quoted_ends(lines), "csv-blocks")
    texts = _records(lines, blocks).where("place = 'whole'").select("text")
    # Most files have no record that crosses blocks; then nothing is read for them.
    if not blocks.where("unfinished").isEmpty():
        parts = _records(lines, blocks.where("inside OR unfinished")).where("place != 'whole'")
        texts = texts.unionByName(_crossing(parts).select("text"))
    options = {**CSV_READ_OPTIONS, "emptyValue": EMPTY_MARK}
    parsed = texts.where((F.trim("text") != "") & (F.col("text") != header.line)).select(
        F.from_csv("text", schema.simpleString(), options).alias("row")).select("row.*")
    return parsed.select(*unmark_empty(schema))

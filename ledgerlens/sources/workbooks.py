"""Reading folders of .xlsx workbooks in parallel across files.

There is no spreadsheet source in Spark, so each workbook is read as one
binary file and parsed on an executor with the standard library (a
workbook is a zip of XML parts).  Each task streams the first sheet's rows
and emits Arrow batches of cell text; Spark then casts the text to the
declared types, so numbers stay exact (a 14-digit id stored as a number
comes back as the same double, amounts as exact decimals).

A workbook cannot be split, so parallelism comes from the number of files.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
import xml.etree.ElementTree as ET

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType, IntegerType, LongType, ShortType, StringType, StructField, StructType,
)

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"^([A-Z]+)(\d*)$")
_BATCH_ROWS = 8192

# The parser runs in Python workers; shipping this module's code with the task
# means executors need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(elem) -> str:
    return "".join(t.text or "" for t in elem.iter(f"{_MAIN}t"))


def _first_sheet_path(z: zipfile.ZipFile) -> str:
    book = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
    if sheet is None:
        raise ValueError("workbook has no sheet")
    rid = sheet.get(f"{_REL}id")
    rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.iter(f"{_PKG_REL}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
            return target.lstrip("/") if target.startswith("/") else "xl/" + target
    raise ValueError("first sheet target not found")


def _shared_strings(z: zipfile.ZipFile):
    if "xl/sharedStrings.xml" not in z.namelist():
        return []
    root = ET.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def iter_sheet_rows(data: bytes):
    """Yield ``(sheet_row, {column_index: text})`` for the non-empty rows of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        shared = _shared_strings(z)
        with z.open(_first_sheet_path(z)) as sheet:
            last_row = 0
            for _, elem in ET.iterparse(sheet, events=("end",)):
                if elem.tag != f"{_MAIN}row":
                    continue
                row_no = int(elem.get("r") or last_row + 1)
                last_row = row_no
                cells = {}
                next_col = 0
                for c in elem.iter(f"{_MAIN}c"):
                    ref = c.get("r")
                    col = _column_index(_CELL_REF.match(ref).group(1)) if ref else next_col
                    next_col = col + 1
                    kind = c.get("t", "n")
                    if kind == "inlineStr":
                        is_elem = c.find(f"{_MAIN}is")
                        value = _text_of(is_elem) if is_elem is not None else None
                    else:
                        v = c.find(f"{_MAIN}v")
                        value = v.text if v is not None else None
                        if value is not None and kind == "s":
                            value = shared[int(value)]
                    if value is not None:
                        cells[col] = value
                elem.clear()
                if cells:
                    yield row_no, cells


def _parser(columns):
    names = list(columns)

    def parse(batches):
        out_schema = pa.schema([("source_file", pa.string()), ("source_row", pa.int64())]
                               + [(n, pa.string()) for n in names])
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                file_name = path.rstrip("/").rsplit("/", 1)[-1]
                buffers = {n: [] for n in ["source_file", "source_row"] + names}
                header = None
                for row_no, cells in iter_sheet_rows(content):
                    if header is None:
                        header = {cells[i]: i for i in cells}
                        positions = [header.get(n) for n in names]
                        continue
                    buffers["source_file"].append(file_name)
                    buffers["source_row"].append(row_no)
                    for n, pos in zip(names, positions):
                        buffers[n].append(cells.get(pos) if pos is not None else None)
                    if len(buffers["source_row"]) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict(buffers, schema=out_schema)
                        buffers = {n: [] for n in buffers}
                if buffers["source_row"]:
                    yield pa.RecordBatch.from_pydict(buffers, schema=out_schema)

    return parse


def _typed(col: str, dtype):
    text = F.col(f"`{col}`")
    if isinstance(dtype, StringType):
        return text.alias(col)
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        # Integral cells may be stored as "26" or "26.0".
        return text.cast("decimal(38,10)").cast(dtype).alias(col)
    return text.cast(dtype).alias(col)


def _literal(name: str) -> str:
    """A file name with the characters escaped that file systems read as a pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


def read_workbooks(spark: SparkSession, folder: str, schema: StructType, pattern="*.xlsx",
                   required_files=(), files=None) -> DataFrame:
    """One row per data row of the first sheet of every workbook in ``folder``, or only of the named ``files``.

    ``schema`` lists ``source_file``, ``source_row`` and the header columns
    with their types; header columns missing from a workbook read as null.
    Raises ``FileNotFoundError`` for a missing folder or a missing entry of
    ``required_files`` or ``files``; an unreadable workbook fails the job.
    """
    required_files = (*required_files, *(files or ()))
    try:
        found = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    except AnalysisException as err:
        raise FileNotFoundError(f"workbook folder not found: {folder}") from err
    if required_files:
        # Only the missing names come back, so the check is bounded by the list.
        wanted = spark.createDataFrame([(n,) for n in required_files], "name string")
        present = found.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("name"))
        missing = sorted(r.name for r in wanted.join(present, "name", "left_anti").collect())
        if missing:
            raise FileNotFoundError(f"missing workbooks: {', '.join(missing)}")
    if files is not None:
        if not files:
            raise ValueError("no workbook is named")
        found = spark.read.format("binaryFile").load([f"{folder.rstrip('/')}/{_literal(name)}" for name in dict.fromkeys(files)])
    header_cols = [f.name for f in schema.fields if f.name not in ("source_file", "source_row")]
    text_schema = StructType([StructField("source_file", StringType()), StructField("source_row", LongType())]
                             + [StructField(c, StringType()) for c in header_cols])
    parsed = found.select("path", "content").mapInArrow(_parser(header_cols), text_schema)
    return parsed.select("source_file", "source_row",
                         *[_typed(f.name, f.dataType) for f in schema.fields
                           if f.name not in ("source_file", "source_row")])

"""The dimension document: districts, sectors, tax codes and regimes in one JSON file.

The document is read with a declared schema, so column types never depend on
what it happens to hold: an empty array is an empty table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ledgerlens import schemas

# Each array of the document: its table's schema and the field that identifies its elements.
DIMENSIONS = {
    "districts": (schemas.DISTRICTS, "code"),
    "sectors": (schemas.SECTORS, "id"),
    "tax_codes": (schemas.TAX_CODES, "code"),
    "regimes": (schemas.REGIMES, "id"),
}
_DOCUMENT = StructType([StructField(name, ArrayType(schema)) for name, (schema, _) in DIMENSIONS.items()])


def read_dimension_tables(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """The four tables of the document at ``path``, by name, each with all its attributes.

    A missing document, array or field gives empty tables and null columns.  Fields and top-level values that
    are not declared are ignored; text where a number belongs, or text that is no JSON, fails the read.
    """
    try:
        document = spark.read.schema(_DOCUMENT).option("multiLine", "true").option("mode", "FAILFAST").json(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        document = spark.createDataFrame([], _DOCUMENT)
    return {name: document.select(F.inline(F.filter(name, lambda element: element.isNotNull()))) for name in DIMENSIONS}


def stack_dimensions(tables: dict[str, DataFrame]) -> DataFrame:
    """All dimensions in one table: ``dimension``, ``id``, ``name`` and every other attribute, null where one has none."""
    parts = [tables[name].withColumnRenamed(key, "id").select(F.lit(name).alias("dimension"), "*")
             for name, (_, key) in DIMENSIONS.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_dimensions(spark: SparkSession, path: str) -> DataFrame:
    """``(dimension, id, name)`` per array element; a missing document gives no rows."""
    return stack_dimensions(read_dimension_tables(spark, path)).select("dimension", "id", "name")

"""Publishing several tables at once: readers see all of them or none."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path as it takes it."""
    context = spark.sparkContext
    target = context._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(context._jsc.hadoopConfiguration()), target


def is_published(spark: SparkSession, folder: str) -> bool:
    files, target = _file_system(spark, folder)
    return files.exists(target)


def require_unpublished(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` exists: published tables are never changed."""
    if is_published(spark, folder):
        raise FileExistsError(f"already published: {folder}")


@contextmanager
def published_together(spark: SparkSession, folder: str):
    """Give the body a folder to write tables into; it becomes ``folder`` in one step once the body is done.

    If the body fails, ``folder`` does not appear and what was written stays beside it, under a name that ends
    in ``.unpublished-`` and a number.  The step is one rename, which is atomic on HDFS and on
    local disks; object stores without renames copy the files one by one.
    """
    require_unpublished(spark, folder)
    aside = f"{folder.rstrip('/')}.unpublished-{uuid.uuid4().hex[:12]}"
    yield aside
    files, target = _file_system(spark, folder)
    _, written = _file_system(spark, aside)
    require_unpublished(spark, folder)
    if not files.rename(written, target):
        raise OSError(f"could not publish {aside} as {folder}")

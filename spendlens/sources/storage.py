"""Versioned Parquet folders on any Hadoop-compatible file system.

A table is a root folder holding one sub-folder per version
(``v000001-<token>``, ``v000002-<token>``, ...). A writer always writes a new
folder and Spark's committer marks it complete with ``_SUCCESS``; readers
take the newest complete version. Replacing a table is therefore atomic for readers (they see the old
or the new rows, never a mix) and an interrupted write leaves the previous
version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files below ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _parse_version(name: str) -> int | None:
    """``v000012`` or ``v000012-<token>`` -> 12; anything else -> None."""
    head = name.split("-", 1)[0]
    return int(head[1:]) if head.startswith("v") and head[1:].isdigit() else None


def complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> folder name of its complete copy (the first by name when a version was retried)."""
    out: dict[int, str] = {}
    for name in list_children(spark, root):
        n = _parse_version(name)
        if n is not None and n not in out and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out[n] = name
    return out


def latest_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete version, or None when the table has none."""
    versions = complete_versions(spark, root)
    return f"{root}/{versions[max(versions)]}" if versions else None


def write_version(df: DataFrame, root: str, partition_by: Sequence[str] = (), number: int | None = None,
                  sort_by: Sequence[str] = ()) -> str:
    """Write ``df`` as a new folder of the table at ``root`` (the next version, or ``number``); returns it.

    Every write goes to a folder of its own (version number plus a unique
    token), so nothing is ever overwritten or deleted; a retried write of the
    same version simply leaves a second complete copy. With ``sort_by``, rows
    lie in that order across the files of a partition.
    """
    spark = df.sparkSession
    if number is None:
        existing = [v for v in (_parse_version(n) for n in list_children(spark, root)) if v is not None]
        number = max(existing) + 1 if existing else 1
    target = f"{root}/v{number:06d}-{uuid.uuid4().hex[:12]}"
    if sort_by:
        df = df.repartitionByRange(*partition_by, *sort_by).sortWithinPartitions(*partition_by, *sort_by)
    elif partition_by:  # few files per folder, however many tasks hold rows for it
        df = df.hint("rebalance", *map(F.col, partition_by))
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """Rows of the newest complete version; raises FileNotFoundError when there is none."""
    path = latest_version_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete version under {root}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)

"""Files and intermediate tables shared by all executors."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from spendlens.session import new_workspace


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint folder and read it back.

    This cuts the lineage, so a lost executor never repeats the work, and lets
    adaptive execution see the true size of the result.
    """
    path = f"{new_workspace(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_location(uri: str):
    """(file system, path in it) of a folder or file named by a URI or a plain path."""
    from pyarrow import fs

    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", uri):
        return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))
    return fs.LocalFileSystem(), uri

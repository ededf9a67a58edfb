"""Several tables that readers see change together.

Tables are written to new folders first; one manifest then names the folders
that belong together. Readers take the newest manifest, so they see all tables
from before a release or all from after it. Earlier releases stay readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlens.sources.storage import latest_version_path, read_latest, write_version


class Release:
    """Collects the new tables of one release below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.folders = spark, root, {}

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of this release and return it as stored; readers do not see it yet."""
        path = write_version(df, f"{self.root}/{name}")
        self.folders[name] = path.rsplit("/", 1)[-1]
        return self.spark.read.schema(df.schema).parquet(path)

    def publish(self) -> None:
        """Make the written tables current, all at once; tables not written again stay as they are."""
        named = manifest(self.spark, self.root) | self.folders
        write_version(self.spark.createDataFrame(list(named.items()), "name string, folder string").coalesce(1), f"{self.root}/manifest")


def manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """Table name -> folder of the newest release; empty before the first."""
    if latest_version_path(spark, f"{root}/manifest") is None:
        return {}
    return {r.name: r.folder for r in read_latest(spark, f"{root}/manifest").collect()}


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All tables of the newest release."""
    return {name: spark.read.parquet(f"{root}/{name}/{folder}") for name, folder in manifest(spark, root).items()}

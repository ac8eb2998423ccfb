"""A table with one row per key that a stream keeps up to date."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_DDL = "bucket int, folder string, batch bigint"
BUCKETS = 128


def read_or_empty(spark: SparkSession, path: str, ddl: str, root: str | None = None) -> DataFrame:
    """The Parquet table in a folder; no rows if nothing was written there yet.

    ``root`` is the folder of the whole table if ``path`` names some of its partitions.
    """
    try:
        return spark.read.schema(ddl).option("basePath", root or path).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ddl)


class KeyedTable:
    """Rows lie in buckets by a hash of their key, and each version lists the folder of every bucket.

    A batch writes the buckets that its keys fall into to a new folder and then
    a new version, which names the earlier folders for all other buckets.
    Written files are never changed, so whoever reads an older version finishes
    undisturbed.  A batch that runs again after a crash starts from the version
    before it, so nothing is applied twice.

    ``buckets`` must stay as it was at the first batch.  The more there are,
    the fewer rows a small batch rewrites; a good size is some 100 MB each.
    """

    def __init__(self, path: str, ddl: str, key: str, buckets: int = BUCKETS):
        self.path, self.ddl, self.key, self.buckets = path.rstrip("/"), ddl, key, buckets

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def folders(self, spark: SparkSession, before: int | None = None) -> dict[int, str]:
        """The folder of each bucket in the newest version, or in the newest one of an earlier batch than ``before``."""
        versions = read_or_empty(spark, f"{self.path}/versions", VERSION_DDL)
        if before is not None:
            versions = versions.where(F.col("batch") < before)
        newest = versions.agg(F.max("batch")).first()[0]
        return {r.bucket: r.folder for r in versions.where(F.col("batch") == newest).collect()} if newest is not None else {}

    def _read(self, spark: SparkSession, folders: dict[int, str]) -> DataFrame:
        paths = [f"{self.path}/data/{folder}/bucket={bucket}" for bucket, folder in sorted(folders.items())]
        return spark.read.schema(self.ddl).parquet(*paths) if paths else spark.createDataFrame([], self.ddl)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.folders(spark))

    def merge(self, rows: DataFrame, batch: int, one_per_key: Callable[[DataFrame], DataFrame]) -> None:
        """Take in the rows of a batch; ``one_per_key`` chooses between the old and new rows of a key, and keeps one."""
        spark = rows.sparkSession
        rows = rows.persist()
        try:
            touched = {r[0] for r in rows.select(self._bucket()).distinct().collect()}
            version = self.folders(spark, before=batch)
            stored = {bucket: version[bucket] for bucket in touched & version.keys()}
            folder = f"{batch}-{uuid.uuid4().hex[:12]}"
            merged = one_per_key(rows.unionByName(self._read(spark, stored))).withColumn("bucket", self._bucket())
            merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.path}/data/{folder}")
        finally:
            rows.unpersist()
        files = spark.read.schema(self.ddl).parquet(f"{self.path}/data/{folder}").inputFiles()
        version |= {int(re.search(r"/bucket=(\d+)/[^/]*$", f)[1]): folder for f in files}
        listed = spark.createDataFrame(sorted(version.items()), "bucket int, folder string")
        listed.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/versions/batch={batch}")

    def unused(self, spark: SparkSession, keep: int) -> list[str]:
        """Bucket folders that only versions before the last ``keep`` ones name, for whoever clears up."""
        versions = read_or_empty(spark, f"{self.path}/versions", VERSION_DDL)
        last = versions.select("batch").distinct().orderBy(F.desc("batch")).limit(keep)
        old = versions.select("bucket", "folder").subtract(versions.join(last, "batch").select("bucket", "folder"))
        return sorted(f"{self.path}/data/{r.folder}/bucket={r.bucket}" for r in old.collect())

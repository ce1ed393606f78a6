"""Stored daily totals that late files amend, with a ledger of the files that count.

A folder of totals holds one subfolder for each run.  A run writes whole days: it
adds its files' rows to the totals of the days they fall on and leaves all other
days alone.  The newest run that wrote a day holds its totals.  The same write
lists the files that the run has applied.  Spark marks a write as complete at its
end, and runs without that mark are ignored, so a run that dies leaves neither
totals nor files behind, and its files are taken when they are offered again.

Runs on one folder must follow one another; of two at once, one may fail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rivulet.session import job_folder

FILE_KEY = ("dir", "file_name")
TOTALS, FILES = "totals", "files"


class AmendedTotals:
    """Totals per ``keys`` and day in ``folder``.

    ``sums`` names each total and the column expression that it adds up over
    a file's rows; a total without values is null.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, str], sums: dict[str, Column]) -> None:
        self.spark, self.folder, self.keys, self.sums = spark, folder.rstrip("/"), list(keys), sums
        fields = {**dict.fromkeys(FILE_KEY, "string"), **keys, **dict.fromkeys(sums, "bigint"), "run": "bigint", "kind": "string", "day": "date"}
        self.schema = StructType.fromDDL(", ".join(f"`{name}` {kind}" for name, kind in fields.items()))

    def _runs(self, complete: bool) -> Sequence[tuple[int, str]]:
        """Number and path of each run; there is one for each time that files came in."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/run=*{'/_SUCCESS' if complete else ''}")
        found = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        paths = [str(status.getPath().getParent() if complete else status.getPath()) for status in found]
        return sorted((int(path.rsplit("=", 1)[1]), path) for path in paths)

    def _stored(self, kind: str) -> DataFrame:
        runs = self._runs(complete=True)
        if not runs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.folder).parquet(*[path for _, path in runs]).where(F.col("kind") == kind)

    def applied_files(self) -> DataFrame:
        """``dir, file_name`` of every file that counts in the totals."""
        return self._stored(FILES).select(*FILE_KEY)

    def report(self) -> DataFrame:
        """The totals: ``keys``, ``day`` and the sums."""
        totals = self._stored(TOTALS)
        newest = totals.groupBy("day").agg(F.max("run").alias("run"))
        # one row for each day; it also prunes the scan to the folders that hold the days' newest totals
        return totals.join(F.broadcast(newest), ["day", "run"]).select(*self.keys, "day", *self.sums)

    def amend(self, rows: DataFrame, files: DataFrame) -> None:
        """Add the ``rows`` (dir, file_name, day, ...) of those ``files`` (dir, file_name) that don't count yet."""
        applied, pending = self.applied_files(), job_folder(self.spark, "pending-totals")
        added = [F.sum(value).cast("bigint").alias(name) for name, value in self.sums.items()]
        rows.join(applied, list(FILE_KEY), "left_anti").groupBy(*self.keys, "day").agg(*added).write.parquet(pending)
        fresh = self.spark.read.parquet(pending)
        days = F.broadcast(fresh.select("day").distinct())
        changed = self.report().join(days, "day", "left_semi").unionByName(fresh)
        totals = changed.groupBy(*self.keys, "day").agg(*[F.sum(name).alias(name) for name in self.sums]).withColumn("kind", F.lit(TOTALS))
        taken = files.select(*FILE_KEY).distinct().join(applied, list(FILE_KEY), "left_anti").withColumn("kind", F.lit(FILES))
        runs = self._runs(complete=False)
        number = runs[-1][0] + 1 if runs else 1
        written = totals.unionByName(taken, allowMissingColumns=True).hint("rebalance", "kind", "day")  # few files a day, however large it is
        written.write.partitionBy("kind", "day").parquet(f"{self.folder}/run={number}")

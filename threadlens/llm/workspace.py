"""Tables that an operator writes between its steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from threadlens.session import work_dir

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A new folder on shared storage for the steps of one run of an operator.

    A stored step is never computed again, whatever executors are lost later. So the shuffle files
    that led to it are of no more use, and Spark is told to remove them once the step is written;
    otherwise they would stay on the executors' disks until the operator ends.
    """

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._root = spark, work_dir(spark, name)

    def store(self, rows: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Write ``rows`` under a name not used before, and return them as read back."""
        before = self._spark.conf.get(_RELEASE_SHUFFLES, None)
        self._spark.conf.set(_RELEASE_SHUFFLES, "true")
        try:
            rows.write.partitionBy(*partition_by).parquet(f"{self._root}/{name}")
        finally:
            if before is None:
                self._spark.conf.unset(_RELEASE_SHUFFLES)
            else:
                self._spark.conf.set(_RELEASE_SHUFFLES, before)
        return self._spark.read.schema(rows.schema).parquet(f"{self._root}/{name}")

    def discard(self, *names: str) -> None:
        """Remove tables that ``store`` wrote and that no later step reads."""
        hadoop = self._spark._jsparkSession.sessionState().newHadoopConf()
        for name in names:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._root}/{name}")
            folder.getFileSystem(hadoop).delete(folder, True)

"""Publishing results: hour-partitioned Parquet, a catalog table, and SQL over it."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from threadlens.session import work_dir


def read_back(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a folder a job wrote, with its declared schema.

    With the schema given, a folder whose write produced no rows reads as an
    empty table instead of failing schema inference, and partition values
    keep their declared types.
    """
    return spark.read.schema(ddl).parquet(path)


def read_if_written(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """A table that a job writes, or None before its first write."""
    try:
        df = spark.read.schema(ddl).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the folder with the rows as Parquet."""
    df.write.mode("overwrite").parquet(path)


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ("run_hour",)) -> None:
    """Write rows into a partitioned folder, replacing only the partitions present in ``df``.

    Dynamic partition overwrite makes a rerun of an hour replace that hour and
    leave all other hours alone. Published results are top-k lists, so each
    partition is small: the rows are first gathered by partition value so
    that each partition folder gets one file rather than one per task. The
    number of writing tasks is fixed to the shuffle partitions, because the
    cost here is the number of folders, not bytes: left to coalesce by size,
    a small result would be written by one task, one folder after another.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(tasks, *partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def publish_run(df: DataFrame, path: str, run_hour: str) -> None:
    """Replace the partition of one run hour, also when the run has no rows.

    Dynamic overwrite leaves a partition alone that gets no rows, so a rerun whose comments are
    all gone would keep the old result. Writing to the partition's own folder replaces it.
    """
    df.coalesce(1).write.mode("overwrite").parquet(f"{path}/run_hour={run_hour}")


def _folder(path: str, partition: dict[str, str]) -> str:
    """The folder of a partition; Spark writes the characters below as % and their number."""
    escaped = lambda value: re.sub(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value)
    return "/".join([path, *(f"{name}={escaped(value)}" for name, value in partition.items())])


def replace_runs(df: DataFrame, runs: DataFrame, path: str, partition_by: Sequence[str] = ("run_hour",),
                 run_cols: Sequence[str] = ()) -> DataFrame:
    """Publish the results ``df`` of ``runs``, replacing what those runs published before.

    ``runs`` holds the partition columns (text) and ``run_cols``, which tell apart runs that share a
    partition: results of other runs in it stay. A run without rows in ``df`` leaves none behind.
    The rows are gathered in a work folder first, since partitions are read that are then replaced.
    Returns the rows of ``df`` as stored there.
    """
    spark, parts, keys = df.sparkSession, list(partition_by), [*partition_by, *run_cols]
    root = work_dir(spark, "publish")
    df.write.parquet(f"{root}/results")
    results = rows = spark.read.schema(df.schema).parquet(f"{root}/results")
    before = read_if_written(spark, path, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema))
    emptied = []
    if before is not None:
        shared = before.join(runs.select(*parts).distinct(), parts, "left_semi")
        if run_cols:
            others = shared.join(runs.select(*keys).distinct(), keys, "left_anti").select(*df.columns)
            others.write.parquet(f"{root}/others")
            rows = results.unionByName(spark.read.schema(df.schema).parquet(f"{root}/others"))
        # Few: partitions that had rows and have none now.
        emptied = shared.select(*parts).distinct().join(rows.select(*parts), parts, "left_anti").collect()
    publish(rows, path, parts)
    for partition in emptied:
        rows.drop(*parts).limit(0).write.mode("overwrite").parquet(_folder(path, partition.asDict()))
    return results


def register(spark: SparkSession, table: str, path: str, columns_ddl: str,
             partition_by: Sequence[str] = ("run_hour",)) -> None:
    """Create (if missing) a catalog table over a published folder and recover its partitions.

    The schema is declared, so partition values such as '2024-03-20T12' stay
    strings instead of being inferred as timestamps.
    """
    parts = ", ".join(partition_by)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet "
              f"PARTITIONED BY ({parts}) LOCATION '{location}'")
    repair(spark, table)


def repair(spark: SparkSession, table: str) -> None:
    """Make partition folders written since the last call visible to SQL."""
    spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def query(spark: SparkSession, sql: str, **args) -> DataFrame:
    """Run a parameterized SQL query (named ``:markers``) against the catalog."""
    return spark.sql(sql, args=args or None)

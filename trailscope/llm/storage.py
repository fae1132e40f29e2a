"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailscope.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    This cuts the lineage: whatever reads the result survives the loss of any
    executor without computing ``df`` again.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A new folder for tables that only the steps of one operation read; ``remove`` deletes it once their outcome is stored."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._path, self._tables = spark, run_dir(spark, name), 0

    def stored(self, df: DataFrame, name: str) -> DataFrame:
        """As the function ``stored``, in this folder."""
        self._tables += 1
        path = f"{self._path}/{self._tables}-{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._path)
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the first of ``_name``, ``__name``, ... that no column of ``df`` has."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

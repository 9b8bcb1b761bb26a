"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellgrid.session import saved, scratch_path


class Scratch:
    """Intermediate tables of one job in a folder of its own, which is removed at the end of the ``with`` block."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.tables = spark, scratch_path(spark, name), 0

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error: object) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def save(self, df: DataFrame) -> DataFrame:
        """As :func:`saved`, for as long as the block lasts."""
        self.tables += 1
        path = f"{self.folder}/{self.tables}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")

"""Written tables that cut lineage: kept in the shared work folder, dropped when done with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodflow.session import fresh_path


class Tables:
    """Tables that one job writes for itself, so that a lost executor costs no earlier step."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = fresh_path(spark, job)
        self.count = 0

    def write(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it as read back."""
        self.count += 1
        path = f"{self.root}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, df: DataFrame) -> None:
        """Remove a table that :meth:`write` returned and that nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        for name in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
            path = jvm.org.apache.hadoop.fs.Path(name)
            if self.root.split(":", 1)[-1] in name:
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

"""Small state tables that streaming jobs overwrite on each batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugeflow.folders import Folder
from gaugeflow.schemas import column_names
from gaugeflow.sources.batch_log import empty_dataframe
from gaugeflow.sources.partitions import partition_overwrite_writer


@dataclass(frozen=True)
class BatchState:
    """A state table, versioned by batch, with roughly as many rows as there are sensors.

    Versions alternate between two partitions. A batch never overwrites the version it reads, so
    it can be replayed. Once the table has rows, it never becomes empty again.
    """

    path: str
    schema: str

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the state after batch ``batch_id``."""
        version_cols = {
            "version": lit(batch_id).cast("bigint"),
            "side": lit(batch_id % 2),
        }
        output_df = df.select(*column_names(self.schema)).withColumns(version_cols)
        partition_overwrite_writer(output_df, "side").parquet(self.path)

    def is_empty(self, spark: SparkSession) -> bool:
        return not Folder(spark, self.path).matching("side=*")

    def after(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Read the state written by the current or previous batch; empty before the first batch."""
        is_batch_version = (col("side") == batch_id % 2) & (col("version") == batch_id)
        return (
            self._versions(spark)
            .filter(is_batch_version)
            .select(*column_names(self.schema))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the latest version."""
        return self.after(
            spark, self._versions(spark).agg(F.max("version")).first()[0] or 0
        )

    def _versions(self, spark: SparkSession) -> DataFrame:
        stored_schema = f"{self.schema}, version BIGINT, side INT"
        if self.is_empty(spark):
            return empty_dataframe(spark, stored_schema)
        return spark.read.schema(stored_schema).parquet(self.path)

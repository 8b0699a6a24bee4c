"""Read and write threshold rules."""

from pyspark.sql import DataFrame, SparkSession

from gaugeflow import schemas

# Default normal ranges as (sensor type, minimum, maximum).
DEFAULT_RULES = (
    ("temperature", 20.0, 30.0),
    ("humidity", 40.0, 70.0),
    ("pressure", 1000.0, 1020.0),
)


def read_rules(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read the current rules from the Parquet table at ``path``, or the defaults if omitted."""
    if path is None:
        return spark.createDataFrame(DEFAULT_RULES, schemas.RULE_SCHEMA)
    return spark.read.schema(schemas.RULE_SCHEMA).parquet(path)


def add_rules(rules: DataFrame, path: str) -> None:
    """Append rules for new sensor types. Running jobs pick them up in their next batch."""
    rules.select(*schemas.column_names(schemas.RULE_SCHEMA)).write.mode(
        "append"
    ).parquet(path)

"""Working tables that cut a job into restartable parts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spamlane.session import new_run_dir


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written once to the cluster's shared folder and read back.

    Later steps then read files that outlive any executor, and their joins start from fresh
    exchanges, which adaptive execution can split when one key is hot.
    """
    spark = table.sparkSession
    path = f"{new_run_dir(spark, name)}/{name}"
    schema = table.schema
    table.write.parquet(path)
    return spark.read.schema(schema).parquet(path)

"""Reading input tables and storing intermediate ones on the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.session import job_folder, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written once to the shared folder and read back.

    Later steps then read finished files: nothing is computed twice, and the
    loss of an executor never reaches back beyond this point.
    """
    spark = frame.sparkSession
    path = job_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def packed(documents: DataFrame, *columns: str) -> DataFrame:
    """Each row whole in ``_document`` beside copies of the ``columns`` a step needs.

    A step can then add columns of its own, whatever names the table has.
    """
    return documents.select(F.struct("*").alias("_document"), *columns)


def unpacked(rows: DataFrame) -> DataFrame:
    """The whole rows that :func:`packed` put away."""
    return rows.select("_document.*")

"""Reading Parquet tables as batch or streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Batch read of a Parquet table; selecting ``columns`` keeps the scan narrow."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def stream_table(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a Parquet table through the file source.

    ``path`` may be a folder of part files, each picked up once, or a single
    Parquet file, which is streamed from its folder with a name filter.  The
    schema is taken from the table, so the stream needs no inference.
    """
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    single = len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])
    if single:
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)

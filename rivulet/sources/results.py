"""Result folders of JSON-lines file sinks, read through their commit logs.

A file sink writes data files into its folder and records each committed
file in ``_spark_metadata/N`` (every tenth entry compacted into
``N.compact``): a ``v1`` line, then one JSON line per file with ``path``,
``size`` and ``action``.  Files written by failed attempts are never
logged, so a reader that honours the log sees each committed row once.

The functions take a table of lines ``sink, file, line_no, line`` (``file``
relative to the sink folder), which :func:`folder_lines` builds from real
folders, so the same code audits live folders and captured ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.json_codec import JSON_WRITE_OPTIONS, typed_field, with_parsed_object
from rivulet.session import path_exists

COMMIT_LOG = "_spark_metadata"

# Fields of a result row and how each is read from its JSON object.
RESULT_FIELDS = (
    ("column_1", "string"),
    ("column_2", "int"),
    ("event_time", "timestamp"),
    ("partition", "int"),
    ("offset", "long"),
    ("joined_value", "string"),
)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder``, recursively, as ``sink, file, line_no, line``.

    Data files are read whether or not the commit log lists them.  The log is
    included; DataFrame readers skip its folder wherever it is named, so its
    small files are read by Hadoop's text input.  Blank lines are kept.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .format("text")
        .load(f"{root}/*")
        .select(F.col("_metadata.file_path").alias("_path"), "value")
    )
    if path_exists(spark, f"{root}/{COMMIT_LOG}"):
        log = spark.sparkContext.wholeTextFiles(f"{root}/{COMMIT_LOG}/*")
        files = files.union(spark.createDataFrame(log, "_path STRING, value STRING"))
    rel = F.regexp_extract("_path", r"^.*?" + _escape(root.split("://")[-1].lstrip("/")) + r"/(.*)$", 1)
    text = F.regexp_replace("value", "\\n\\z", "")
    return files.select(
        F.lit(root).alias("sink"), rel.alias("file"), F.posexplode(F.split(text, "\n", -1)).alias("pos", "line")
    ).select("sink", "file", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def is_log_file(file: Column) -> Column:
    return file.startswith(COMMIT_LOG + "/")


def logged_files(lines: DataFrame) -> DataFrame:
    """Files a sink's commit log adds: ``sink, name, path, size`` (name is the path's last segment)."""
    log_lines = lines.where(is_log_file(F.col("file"))).select("sink", "line")
    log = with_parsed_object(log_lines, F.col("line"), "_o")
    entries = log.select(
        "sink",
        typed_field(F.col("_o"), "path", "string").alias("path"),
        typed_field(F.col("_o"), "size", "long").alias("size"),
        typed_field(F.col("_o"), "action", "string").alias("action"),
    ).where((F.col("action") == "add") & F.col("path").isNotNull())
    return entries.select("sink", F.element_at(F.split("path", "/"), -1).alias("name"), "path", "size")


def committed_lines(lines: DataFrame) -> DataFrame:
    """Lines of data files that the sink's commit log lists (path ending in '/' plus the file)."""
    data = lines.where(~is_log_file(F.col("file"))).withColumn(
        "name", F.element_at(F.split("file", "/"), -1)
    )
    logged = logged_files(lines).select("sink", "name", "path").distinct()
    matched = data.join(logged, ["sink", "name"]).where(
        F.col("path").endswith(F.concat(F.lit("/"), F.col("file")))
    )
    return matched.dropDuplicates(["sink", "file", "line_no"]).drop("name", "path")


def result_rows(lines: DataFrame, fields=RESULT_FIELDS) -> DataFrame:
    """Rows of committed data lines that are exactly one JSON object, fields read by type."""
    parsed = with_parsed_object(committed_lines(lines).select("sink", "line"), F.col("line"), "_o")
    return parsed.where(F.col("_o").isNotNull()).select(
        "sink", *[typed_field(F.col("_o"), n, k).alias(n) for n, k in fields]
    )


def commit_audit(lines: DataFrame) -> DataFrame:
    """Each sink's logged and present data files side by side, with line counts and sizes."""
    logged = (
        logged_files(lines)
        .groupBy("sink", F.col("name").alias("file"))
        .agg(F.max("size").alias("logged_size"))
        .withColumn("logged", F.lit(True))
    )
    present = (
        lines.where(~is_log_file(F.col("file")))
        .groupBy("sink", "file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.octet_length("line") + 1).cast("bigint").alias("bytes"),
        )
        .withColumn("present", F.lit(True))
    )
    both = present.join(logged, ["sink", "file"], "full")
    return both.select(
        "sink",
        "file",
        F.coalesce("logged", F.lit(False)).alias("logged"),
        F.coalesce("present", F.lit(False)).alias("present"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        "logged_size",
    )


# Declared schema of archived rows that carry a nested ``attrs`` object.
NESTED_SCHEMA = (
    "column_1 STRING, column_2 INT, offset BIGINT, partition INT, event_time TIMESTAMP, "
    "attrs STRUCT<tags: ARRAY<STRING>, score: DECIMAL(10,2), dims: MAP<STRING, INT>>"
)


def _comparable(row: Column) -> Column:
    """The decoded row with its map as an ordered array of entries, so rows can be compared."""
    attrs = row["attrs"]
    return F.struct(
        row["column_1"].alias("column_1"),
        row["column_2"].alias("column_2"),
        row["offset"].alias("offset"),
        row["partition"].alias("partition"),
        row["event_time"].alias("event_time"),
        F.when(
            attrs.isNotNull(),
            F.struct(
                attrs["tags"].alias("tags"),
                attrs["score"].alias("score"),
                F.map_entries(attrs["dims"]).alias("dims"),
            ),
        ).alias("attrs"),
    )


def nested_round_trip(lines: DataFrame, sink_prefix: str = "archive") -> DataFrame:
    """Decode data lines under :data:`NESTED_SCHEMA`, encode and decode again, and compare."""
    last_segment = F.element_at(F.split(F.regexp_replace("sink", "/+$", ""), "/"), -1)
    candidates = lines.where(~is_log_file(F.col("file")) & last_segment.startswith(sink_prefix))
    data = with_parsed_object(candidates, F.col("line"), "_o").where(F.col("_o").isNotNull()).drop("_o")
    decoded = data.withColumn("_d", F.from_json("line", NESTED_SCHEMA, JSON_WRITE_OPTIONS))
    again = decoded.withColumn(
        "_e", F.from_json(F.to_json("_d", JSON_WRITE_OPTIONS), NESTED_SCHEMA, JSON_WRITE_OPTIONS)
    )
    return again.select(
        "sink", "file", "line_no", _comparable(F.col("_d")).eqNullSafe(_comparable(F.col("_e"))).alias("same")
    )

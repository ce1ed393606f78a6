"""Batch reports over storage listings and result-folder lines.

Listings record checkpoint and output folders over time; result lines are
the text of JSON-lines sink folders with their commit logs.  The jobs
explain how state and outputs grow, spot small files and skewed state
partitions, and read sink output the way the sink committed it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet.operators import storage
from rivulet.plans import common
from rivulet.sources import results
from rivulet.sources.csv_files import bad_csv_lines
from rivulet.sources.files import file_metadata


def checkpoint_growth_report(spark: SparkSession, tables: str) -> DataFrame:
    return storage.growth_by_area(common.listing(spark, tables))


def checkpoint_growth_forecast(spark: SparkSession, tables: str) -> DataFrame:
    return storage.growth_forecast(common.listing(spark, tables))


def checkpoint_retention_report(spark: SparkSession, tables: str) -> DataFrame:
    return storage.retention(common.listing(spark, tables))


def storage_churn(spark: SparkSession, tables: str) -> DataFrame:
    return storage.churn(common.listing(spark, tables))


def small_files_report(spark: SparkSession, tables: str) -> DataFrame:
    return storage.small_files(common.listing(spark, tables))


def state_partition_skew(spark: SparkSession, tables: str) -> DataFrame:
    return storage.state_spread(common.listing(spark, tables))


def file_metadata_scan(spark: SparkSession, tables: str) -> DataFrame:
    return storage.children(common.listing(spark, tables))


def storage_usage_rollup(spark: SparkSession, tables: str) -> DataFrame:
    return storage.usage_rollup(common.listing(spark, tables))


def size_label(spark: SparkSession, tables: str) -> DataFrame:
    return storage.length_labels(common.listing(spark, tables))


def text_line_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every result file, commit logs included, blank lines kept."""
    return common.sink_lines(spark, tables).select("sink", "file", "line")


def json_result_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Committed, parsable result rows of every sink folder."""
    return results.result_rows(common.sink_lines(spark, tables))


def sink_commit_audit(spark: SparkSession, tables: str) -> DataFrame:
    return results.commit_audit(common.sink_lines(spark, tables))


def nested_payload_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    return results.nested_round_trip(common.sink_lines(spark, tables))


COMPACTED_SCHEMA = (
    "column_1 STRING, column_2 INT, event_time TIMESTAMP, partition INT, offset BIGINT, "
    "joined_value STRING, sink STRING"
)


def sink_output_compaction(spark: SparkSession, tables: str) -> DataFrame:
    """Committed result rows, each distinct row once, written as one Parquet table partitioned by sink.

    ``distinct`` shuffles on a hash of the whole row, so exact repeats meet
    in one task; the source folders are only read.
    """
    rows = results.result_rows(common.sink_lines(spark, tables)).distinct()
    out, _ = common.work(spark, "sink_output_compaction")
    rows.write.mode("errorifexists").partitionBy("sink").parquet(out)
    back = spark.read.schema(COMPACTED_SCHEMA).parquet(out)
    return back.select("sink", *[c for c in back.columns if c != "sink"])


def csv_bad_line_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Data lines that do not fit the three-field schema, written to a quarantine table and read back."""
    bad = bad_csv_lines(common.csv_lines(spark, tables))
    out, _ = common.work(spark, "csv_bad_line_quarantine")
    bad.write.mode("errorifexists").parquet(out)
    return spark.read.schema("dir STRING, file_name STRING, line_no INT, reason STRING").parquet(out)


# Reference SQL (DuckDB) for the listing and result-line reports, over views
# named after the tables.  LISTING_SQL keeps one row per (snapshot, path) and
# finds each path's checkpoint or output root and its path below the root.
LISTING_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (snapshot_time, path) snapshot_time AT TIME ZONE 'UTC' AS snapshot_time, path, kind,
         length, replication
  FROM fs_listing
), rooted AS (
  SELECT *, regexp_extract(path, '^(.*/user/etl/(chk|out)/[^/]+)(/.*)?$', 1) AS root,
         regexp_extract(path, '^(.*/user/etl/(chk|out)/[^/]+)(/.*)?$', 2) AS root_kind
  FROM l
), r AS (
  SELECT *, CASE WHEN length(path) > length(root) THEN substr(path, length(root) + 2) ELSE '' END AS rel
  FROM rooted WHERE root <> ''
)
"""

CHECKPOINT_GROWTH_REPORT_SQL = LISTING_SQL + """
, areas AS (
  SELECT snapshot_time, root AS checkpoint, split_part(rel, '/', 1) AS area, count(*) AS files,
         sum(coalesce(length, 0))::BIGINT AS bytes
  FROM r WHERE root_kind = 'chk' AND kind = 'file' AND rel <> '' GROUP BY ALL
), snaps AS (
  SELECT checkpoint, snapshot_time, lag(snapshot_time) OVER (PARTITION BY checkpoint ORDER BY snapshot_time) AS prev
  FROM (SELECT DISTINCT root AS checkpoint, snapshot_time FROM r WHERE root_kind = 'chk')
)
SELECT a.snapshot_time, a.checkpoint, a.area, a.files, a.bytes, a.bytes - p.bytes AS growth
FROM areas a JOIN snaps s USING (checkpoint, snapshot_time)
LEFT JOIN areas p ON p.checkpoint = a.checkpoint AND p.area = a.area AND p.snapshot_time = s.prev
"""

CHECKPOINT_GROWTH_FORECAST_SQL = LISTING_SQL + """
, sizes AS (
  SELECT root AS checkpoint, snapshot_time,
         coalesce(sum(CASE WHEN kind = 'file' AND rel <> '' THEN length END), 0)::DOUBLE AS y
  FROM r WHERE root_kind = 'chk' GROUP BY ALL
), pts AS (
  SELECT checkpoint, (epoch_us(snapshot_time) - epoch_us(min(snapshot_time) OVER (PARTITION BY checkpoint)))
                     / 3600000000.0 AS x, y FROM sizes
)
SELECT checkpoint, count(*) AS snapshots, regr_slope(y, x) AS slope_bytes_per_hour,
       regr_intercept(y, x) + regr_slope(y, x) * (max(x) + 24) AS forecast_bytes
FROM pts GROUP BY checkpoint HAVING count(DISTINCT x) >= 2
"""

CHECKPOINT_RETENTION_REPORT_SQL = LISTING_SQL + """
SELECT snapshot_time, root AS checkpoint,
       count(*) FILTER (WHERE kind = 'file' AND regexp_matches(rel, '^offsets/[0-9]+$')) AS offsets_files,
       count(*) FILTER (WHERE kind = 'file' AND regexp_matches(rel, '^commits/[0-9]+$')) AS commits_files,
       min(try_cast(split_part(rel, '/', 2) AS BIGINT)) FILTER (WHERE kind = 'file' AND regexp_matches(rel, '^offsets/[0-9]+$')) AS min_batch,
       max(try_cast(split_part(rel, '/', 2) AS BIGINT)) FILTER (WHERE kind = 'file' AND regexp_matches(rel, '^offsets/[0-9]+$')) AS max_batch,
       max(try_cast(split_part(rel, '/', 2) AS BIGINT)) FILTER (WHERE kind = 'file' AND regexp_matches(rel, '^commits/[0-9]+$')) AS last_commit,
       max_batch - last_commit AS pending
FROM r WHERE root_kind = 'chk' GROUP BY ALL
"""

STORAGE_CHURN_SQL = LISTING_SQL + """
, f AS (SELECT root, snapshot_time, path, coalesce(length, 0) AS length FROM r WHERE kind = 'file' AND rel <> '')
, s AS (
  SELECT root, snapshot_time, lag(snapshot_time) OVER (PARTITION BY root ORDER BY snapshot_time) AS prev
  FROM (SELECT DISTINCT root, snapshot_time FROM r)
)
SELECT s.root, s.snapshot_time, s.prev AS prev_snapshot_time,
       (SELECT count(*) FROM f WHERE f.root = s.root AND f.snapshot_time = s.snapshot_time
          AND f.path NOT IN (SELECT path FROM f g WHERE g.root = s.root AND g.snapshot_time = s.prev)) AS added,
       (SELECT count(*) FROM f WHERE f.root = s.root AND f.snapshot_time = s.prev
          AND f.path NOT IN (SELECT path FROM f g WHERE g.root = s.root AND g.snapshot_time = s.snapshot_time)) AS removed,
       (SELECT coalesce(sum(length), 0) FROM f WHERE f.root = s.root AND f.snapshot_time = s.snapshot_time
          AND f.path NOT IN (SELECT path FROM f g WHERE g.root = s.root AND g.snapshot_time = s.prev))::BIGINT AS bytes_added,
       (SELECT coalesce(sum(length), 0) FROM f WHERE f.root = s.root AND f.snapshot_time = s.prev
          AND f.path NOT IN (SELECT path FROM f g WHERE g.root = s.root AND g.snapshot_time = s.snapshot_time))::BIGINT AS bytes_removed
FROM s WHERE s.prev IS NOT NULL
"""

SMALL_FILES_REPORT_SQL = LISTING_SQL + """
, latest AS (SELECT root, max(snapshot_time) AS snapshot_time FROM r WHERE root_kind = 'out' GROUP BY root)
SELECT l.root AS folder, l.snapshot_time,
       count(d.path) AS files, count(*) FILTER (WHERE d.length = 0) AS zero_files,
       count(*) FILTER (WHERE d.length < 1048576) AS small_files,
       coalesce(sum(d.length), 0)::BIGINT AS bytes,
       CASE WHEN count(d.path) > 0 THEN coalesce(sum(d.length), 0) / count(d.path) END AS mean_bytes
FROM latest l LEFT JOIN (
  SELECT root, snapshot_time, path, coalesce(length, 0) AS length FROM r
  WHERE kind = 'file' AND rel <> '' AND rel NOT LIKE '%/%' AND NOT starts_with(rel, '_') AND NOT starts_with(rel, '.')
) d ON d.root = l.root AND d.snapshot_time = l.snapshot_time
GROUP BY l.root, l.snapshot_time
"""

STATE_PARTITION_SKEW_SQL = LISTING_SQL + """
SELECT snapshot_time, checkpoint, operator, state_partition, files, bytes,
       CASE WHEN sum(bytes) OVER (PARTITION BY snapshot_time, checkpoint) > 0
            THEN bytes / sum(bytes) OVER (PARTITION BY snapshot_time, checkpoint) END AS share
FROM (
  SELECT snapshot_time, root AS checkpoint,
         CAST(regexp_extract(rel, '^state/([0-9]+)/([0-9]+)/', 1) AS INTEGER) AS operator,
         CAST(regexp_extract(rel, '^state/([0-9]+)/([0-9]+)/', 2) AS INTEGER) AS state_partition,
         count(*) AS files, sum(coalesce(length, 0))::BIGINT AS bytes
  FROM r WHERE root_kind = 'chk' AND kind = 'file' AND regexp_matches(rel, '^state/[0-9]+/[0-9]+/')
  GROUP BY ALL
)
"""

FILE_METADATA_SCAN_SQL = LISTING_SQL + """
SELECT snapshot_time, root, false AS recursive, path, kind, length FROM r WHERE rel <> '' AND rel NOT LIKE '%/%'
UNION ALL
SELECT snapshot_time, root, true AS recursive, path, kind, length FROM r WHERE rel <> '' AND kind = 'file'
"""



def size_label_sql(x: str) -> str:
    """DuckDB expression labelling byte count ``x`` in base 1024 with one decimal, B to YiB."""
    units = ["B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB", "ZiB", "YiB"]
    k = "CASE " + " ".join(
        f"WHEN {x} >= {1024 ** i} THEN {i}" for i in range(len(units) - 1, 0, -1)
    ) + " ELSE 0 END"
    names = ", ".join(f"'{u}'" for u in units)
    return f"format('{{:.1f}} {{}}', {x} / pow(1024.0, {k}), list_extract([{names}], {k} + 1))"


STORAGE_USAGE_ROLLUP_SQL = LISTING_SQL + """
, kids AS (SELECT snapshot_time, root, path AS child, kind FROM r WHERE rel <> '' AND rel NOT LIKE '%/%')
, sums AS (
  SELECT snapshot_time, root || '/' || split_part(rel, '/', 1) AS child,
         sum(coalesce(length, 0))::BIGINT AS b, sum(coalesce(length, 0) * replication)::BIGINT AS sp
  FROM r WHERE rel <> '' AND kind = 'file' GROUP BY ALL
)
SELECT k.snapshot_time, k.root, k.child, k.kind, coalesce(s.b, 0) AS bytes, coalesce(s.sp, 0) AS space,
       """ + size_label_sql("coalesce(s.b, 0)") + """ AS label
FROM kids k LEFT JOIN sums s USING (snapshot_time, child)
"""

SIZE_LABEL_SQL = (
    "SELECT length, " + size_label_sql("length") + " AS label "
    "FROM (SELECT DISTINCT length FROM fs_listing WHERE length IS NOT NULL)"
)

TEXT_LINE_SCAN_SQL = "SELECT sink, file, line FROM sink_lines"

SINK_COMMIT_AUDIT_SQL = r"""
WITH logged AS (
  SELECT sink, split_part(line ->> '$.path', '/', -1) AS file, max(CAST(line ->> '$.size' AS BIGINT)) AS logged_size
  FROM sink_lines
  WHERE starts_with(file, '_spark_metadata/') AND json_valid(line) AND starts_with(ltrim(line), '{')
    AND line ->> '$.action' = 'add' AND json_type(line, '$.path') = 'VARCHAR'
  GROUP BY ALL
), present AS (
  SELECT sink, file, count(*) AS lines, sum(octet_length(encode(line)) + 1)::BIGINT AS bytes
  FROM sink_lines WHERE NOT starts_with(file, '_spark_metadata/') GROUP BY ALL
)
SELECT coalesce(p.sink, l.sink) AS sink, coalesce(p.file, l.file) AS file, l.file IS NOT NULL AS logged,
       p.file IS NOT NULL AS present, coalesce(p.lines, 0) AS lines, coalesce(p.bytes, 0) AS bytes, l.logged_size
FROM present p FULL JOIN logged l ON p.sink = l.sink AND p.file = l.file
"""


def folder_tree_usage(spark: SparkSession, root: str) -> DataFrame:
    """Size and number of files at every path below a real folder, as it lies in storage now."""
    return storage.tree_usage(file_metadata(spark, root))

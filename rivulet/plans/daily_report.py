"""A daily report per key over both CSV feeds, right however late a file arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.functions.times import utc_date
from rivulet.operators.amended_totals import AmendedTotals
from rivulet.plans import common
from rivulet.sources.csv_files import parse_csv_lines

FEEDS = {"readings": common.READINGS_DIR, "matches": common.MATCHES_DIR}

#: the report over all files at once
DAILY_FEED_REPORT_SQL = r"""
WITH fields AS (
  SELECT dir, regexp_extract(rtrim(line, chr(13)), '^("(?:[^"]|"")*"|[^,]*)(?:,([^,]*))?(?:,([^,]*))?', ['f1', 'f2', 'f3']) AS f
  FROM csv_drops WHERE line_no > 1 AND dir IN ('landing/readings', 'landing/matches')
), rows AS (
  SELECT dir, nullif(CASE WHEN f.f1 LIKE '"%' THEN replace(f.f1[2:-2], '""', '"') ELSE f.f1 END, '') AS column_1,
    CASE WHEN regexp_full_match(f.f2, '[+-]?[0-9]+') THEN TRY_CAST(f.f2 AS INTEGER) END AS n,
    CASE WHEN regexp_full_match(f.f3, '\d{4}-\d\d-\d\d.*') THEN CAST(TRY_CAST(f.f3 AS TIMESTAMP) AS DATE) END AS day
  FROM fields
)
SELECT column_1, day, count(*) FILTER (dir = 'landing/readings') AS readings, sum(n) FILTER (dir = 'landing/readings')::BIGINT AS readings_total,
  count(*) FILTER (dir = 'landing/matches') AS matches, sum(n) FILTER (dir = 'landing/matches')::BIGINT AS matches_total
FROM rows WHERE day IS NOT NULL GROUP BY column_1, day
"""


def daily_totals(spark: SparkSession, folder: str) -> AmendedTotals:
    """The stored report in ``folder``: rows and summed values of either feed per key and UTC day."""
    sums = {}
    for feed, label in FEEDS.items():
        sums[feed] = (F.col("dir") == label).cast("int")
        sums[f"{feed}_total"] = F.when(F.col("dir") == label, F.col("n"))
    return AmendedTotals(spark, folder, {"column_1": "string"}, sums)


def amend_with_files(report: AmendedTotals, lines: DataFrame) -> None:
    """Add the files whose numbered ``lines`` are given; those that the report has already are left out."""
    lines = lines.where(F.col("dir").isin(*FEEDS.values()))
    rows = parse_csv_lines(lines, "n").where(F.col("event_time").isNotNull()).withColumn("day", utc_date("event_time"))
    report.amend(rows, lines.select("dir", "file_name"))


def daily_feed_report(spark: SparkSession, tables: str, runs: int = 4) -> DataFrame:
    """Rows and totals of both feeds per key and day, from files that arrive over several ``runs``.

    Each run takes the files of an equal span of arrival time.  Rows of a late
    file amend the days that earlier runs have written.
    """
    lines = common.csv_lines(spark, tables)
    report = daily_totals(spark, common.job_base(spark, "daily-feed-report"))
    first, last = lines.agg(F.min(F.unix_micros("file_mtime")), F.max(F.unix_micros("file_mtime"))).first()
    if first is not None:
        edges = [first + (last + 1 - first) * i // runs for i in range(runs + 1)]
        for start, end in zip(edges, edges[1:], strict=False):
            arrived = F.timestamp_micros(F.lit(start)) <= F.col("file_mtime"), F.col("file_mtime") < F.timestamp_micros(F.lit(end))
            amend_with_files(report, lines.where(arrived[0] & arrived[1]))
    return report.report()

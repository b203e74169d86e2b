"""Structured Streaming versions of the collection jobs.

Pages, log lines and stored rows arrive as files; each job reads them as a
file stream, keeps its state in Spark's checkpointed state store, and writes
its result table so that a restart after a stop neither loses nor repeats
input. The batch functions return the finished table after running the
stream to the end of the available input (`availableNow`), which is also how
a scheduled job would drain a backlog.

Every micro-batch appends only the rows that it changes, stamped with the
batch number; a deletion is a changed row too. Readers take the newest row of
each key, so a replayed batch, which appends the same rows again, alters
nothing. The per-key choice itself ("newest fetch wins", "best row wins") is
an order-independent `max`, so arrival order never changes the outcome.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from pitchlake.functions.core import count_non_null_sql, outcome, quoted, trimmed
from pitchlake.operators import extract, scrape
from pitchlake.session import checkpoint_dir
from pitchlake.sources import tables


def stream_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stream's checkpoint and output."""
    return os.path.join(checkpoint_dir(spark), "streams", f"{name}-{uuid.uuid4().hex[:12]}")


def read_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A file stream over the files of table `name` in `tables_dir`
    (`<name>.parquet`, or files inside a `<name>.parquet` folder)."""
    # A file stream takes a folder or a pattern; this pattern matches the table's path alone, be it a file or a folder.
    path = tables.table_path(tables_dir, name)
    return spark.readStream.schema(tables.SCHEMAS[name]).parquet(f"{path[:-1]}[{path[-1]}]")


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows appended to `path`; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_changes(changed: DataFrame, batch_id: int, path: str) -> None:
    """Append a batch's changed rows, stamped with the batch number."""
    changed.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)


def current_rows(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """The newest row of every key among the changes appended to `path`."""
    changes = stored_rows(spark, path, StructType(list(schema.fields)).add("_batch", LongType()))
    values = [c for c in schema.names if c not in keys]
    return changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_newest")).select(
        *keys, "_newest.*")


def run_to_end(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


# ------------------------------------------------------------- latest pages


def stream_latest_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Current fetch per (match_id, tab): largest fetched_at, then fetch_id."""
    current = pages.groupBy("match_id", "tab").agg(
        F.max(F.struct("fetched_at", "fetch_id", "url")).alias("c")).select(
        "match_id", "tab", "c.fetch_id", "c.fetched_at", "c.url")
    out = os.path.join(folder, "current_pages")
    run_to_end(current.writeStream.outputMode("update")
               .option("checkpointLocation", os.path.join(folder, "checkpoint"))
               .foreachBatch(lambda df, batch: append_changes(df, batch, out)))
    return current_rows(spark, out, current.schema, ["match_id", "tab"])


def stream_latest_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_stream(spark, tables_dir, "match_pages").select("match_id", "tab", "fetch_id", "fetched_at", "url")
    return stream_latest_pages(spark, pages, stream_folder(spark, "latest_pages")).select(
        "match_id", "tab", "fetch_id", "fetched_at", "url")


# ------------------------------------------------------------- error entries


# A failure header (`entry`) and whether the line after it starts a traceback; one of the two may yet be missing.
ENTRY = StructType().add("logged_at", "timestamp_ntz").add("stage", "integer").add(
    "match_id", "string").add("url", "string")
LINE_KEY = StructType().add("log_file", "string").add("line_no", "long")
HALF_ENTRY = StructType(LINE_KEY.fields + [StructField("entry", ENTRY), StructField("opened", BooleanType())])


def half_entries(lines: DataFrame) -> DataFrame:
    """Failure headers and, under the number of the line before them, the starts of tracebacks."""
    line = F.col("line")
    header, number = scrape.is_failure_header(line), F.col("line_no")
    return lines.filter(header | scrape.starts_traceback(line)).select(
        "log_file", F.when(header, number).otherwise(number - 1).alias("line_no"),
        F.when(header, F.struct(*scrape.failure_fields(line))).alias("entry"), (~header).alias("opened"))


def stream_error_entries(spark: SparkSession, lines: DataFrame, folder: str) -> DataFrame:
    """Failure counts per log file and stage as log lines arrive.

    An entry is a header whose next line starts a traceback. Each micro-batch
    appends the entries that it completes to an errors table and hands on to
    the next one only halves whose other line has not arrived. Entries are
    told apart by file and line number, so repeated lines count once.
    """
    halves, errors = os.path.join(folder, "halves"), os.path.join(folder, "errors")
    key = LINE_KEY.names

    def batch(df: DataFrame, batch_id: int) -> None:
        waiting = stored_rows(spark, os.path.join(halves, str(batch_id - 1)), HALF_ENTRY)
        joined = waiting.unionByName(half_entries(df)).groupBy(*key).agg(
            F.max("entry").alias("entry"), F.max("opened").alias("opened")).persist()
        whole = F.col("entry").isNotNull() & F.col("opened")
        joined.filter(whole).select(*key, "entry.*").write.mode("append").parquet(errors)
        # A half is settled once the line that it waits for is there, whatever that says.
        awaited = F.when(F.col("entry").isNull(), F.col("line_no")).otherwise(F.col("line_no") + 1)
        arrived = df.select("log_file", F.col("line_no").alias("_awaited"))
        joined.filter(~whole).withColumn("_awaited", awaited).join(
            arrived, ["log_file", "_awaited"], "left_anti").select(*HALF_ENTRY.names).write.mode("append").parquet(
            os.path.join(halves, str(batch_id)))
        joined.unpersist()

    run_to_end(lines.writeStream.option("checkpointLocation", os.path.join(folder, "checkpoint"))
               .foreachBatch(batch))
    entries = stored_rows(spark, errors, StructType(LINE_KEY.fields + ENTRY.fields))
    return entries.dropDuplicates(key).groupBy("log_file", "stage").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct(trimmed("match_id")).alias("matches"))


def stream_error_entries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_error_entries(spark, read_stream(spark, tables_dir, "scrape_log"),
                                stream_folder(spark, "error_entries"))


def _error_counts_sql() -> str:
    return (f"SELECT log_file, stage, CAST(count(*) AS BIGINT) AS entries, "
            f"CAST(count(DISTINCT trim(match_id)) AS BIGINT) AS matches FROM ({scrape.PARSE_ERROR_LOG_SQL}) e "
            f"GROUP BY log_file, stage")


# Reference SQL (DuckDB)
STREAM_ERROR_ENTRIES_SQL = _error_counts_sql()


# ---------------------------------------------------------- pending matches


def stream_pending_matches(spark: SparkSession, listings: DataFrame, match_rows: DataFrame,
                           folder: str) -> DataFrame:
    """Listed ids not stored yet, each emitted once, appended per season."""
    new_ids = scrape.listed_ids(listings).join(
        scrape.stored_ids(match_rows), "match_id", "left_anti").dropDuplicates(["season", "match_id"])
    out = os.path.join(folder, "pending")
    run_to_end(new_ids.select("season", "match_id").writeStream.format("parquet")
               .option("checkpointLocation", os.path.join(folder, "checkpoint"))
               .option("path", out).partitionBy("season").outputMode("append"))
    return spark.read.parquet(out).select("season", "match_id")


def stream_pending_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_stream(spark, tables_dir, "listing_pages")
    return stream_pending_matches(spark, listings, tables.match_rows(spark, tables_dir),
                                  stream_folder(spark, "pending_matches"))


# Reference SQL (DuckDB)
STREAM_PENDING_MATCHES_SQL = scrape.PENDING_MATCHES_SQL


# ----------------------------------------------------------------- 1x2 upsert


def stream_1x2_upsert(spark: SparkSession, pages: DataFrame, folder: str,
                      bookmaker: str = extract.BOOKMAKER) -> DataFrame:
    """Held 1X2 prices per match, replaced by every newer 1X2 fetch; a newer
    fetch without a qualifying row removes the match's prices."""
    cells = extract.one_x_two_cells(F.col("html"), bookmaker)
    fetched = pages.filter(F.col("tab") == "1x2").select(
        "match_id", "fetched_at", "fetch_id", cells.alias("c"))
    newest = fetched.groupBy("match_id").agg(F.max(F.struct("fetched_at", "fetch_id", "c")).alias("n"))
    prices = newest.select(
        "match_id",
        *[F.trim(F.get(F.col("n.c"), i)).try_cast("double").alias(name)
          for i, name in enumerate(["bet_1", "bet_x", "bet_2"])],
        F.col("n.c").isNull().alias("_removed"))
    out = os.path.join(folder, "prices")
    run_to_end(prices.writeStream.outputMode("update")
               .option("checkpointLocation", os.path.join(folder, "checkpoint"))
               .foreachBatch(lambda df, batch: append_changes(df, batch, out)))
    held = current_rows(spark, out, prices.schema, ["match_id"])
    return held.filter(~F.col("_removed")).select("match_id", "bet_1", "bet_x", "bet_2")


def stream_1x2_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    pages = read_stream(spark, tables_dir, "match_pages")
    return stream_1x2_upsert(spark, pages, stream_folder(spark, "upsert_1x2"))


# ----------------------------------------------------------- outcome counts


def stream_outcome_counts(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    """Per (season, league): matches and results over the kept row of every
    trimmed id; the state store keeps the best row per id, so a re-scrape
    replaces an earlier row whatever the arrival order."""
    columns = rows.columns
    keyed = rows.withColumn("match_id", trimmed("match_id"))
    fields = ", ".join(quoted(c) for c in columns)
    best = keyed.groupBy("match_id").agg(
        F.expr(f"max(struct({count_non_null_sql(columns)} AS _filled, {fields}))").alias("b")).select(
        F.col("b.match_id").alias("match_id"), F.col("b.season").alias("season"),
        F.col("b.league").alias("league"), F.col("b.goals_1").alias("goals_1"), F.col("b.goals_2").alias("goals_2"))
    out = os.path.join(folder, "kept")
    run_to_end(best.writeStream.outputMode("update")
               .option("checkpointLocation", os.path.join(folder, "checkpoint"))
               .foreachBatch(lambda df, batch: append_changes(df, batch, out)))
    kept = current_rows(spark, out, best.schema, ["match_id"])
    w = outcome("goals_1", "goals_2")
    return kept.groupBy("season", "league").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(w == 1).alias("home_wins"),
        F.count_if(w == 0).alias("draws"), F.count_if(w == 2).alias("away_wins"))


def _outcome_counts_sql() -> str:
    from pitchlake.operators.matches import MATCHES_SQL
    return f"""
WITH m AS ({MATCHES_SQL})
SELECT season, league, CAST(count(*) AS BIGINT) AS matches,
       CAST(count(*) FILTER (WHERE goals_1 > goals_2) AS BIGINT) AS home_wins,
       CAST(count(*) FILTER (WHERE goals_1 = goals_2) AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE goals_1 < goals_2) AS BIGINT) AS away_wins
FROM m GROUP BY season, league
"""


# Reference SQL (DuckDB)
STREAM_OUTCOME_COUNTS_SQL = _outcome_counts_sql()

# Reference SQL (DuckDB)
STREAM_LATEST_PAGES_SQL = """
SELECT match_id, tab, fetch_id, fetched_at, url FROM (
  SELECT *, row_number() OVER (PARTITION BY match_id, tab ORDER BY fetched_at DESC, fetch_id DESC) AS rk
  FROM match_pages) WHERE rk = 1
"""


def stream_outcome_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_outcome_counts(spark, read_stream(spark, tables_dir, "match_rows"),
                                 stream_folder(spark, "outcome_counts"))

"""Streams restarted from their checkpoint after more input arrived end with
exactly the batch result: nothing lost, nothing counted twice."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitchlake.operators import extract
from pitchlake.sources import tables
from pitchlake.streaming import jobs as streams
from tests.conftest import data_dir


def _split_source(df, folder, key):
    """Write `df` as two batches of files; return (first, second) folders."""
    first, second = f"{folder}/first", f"{folder}/second"
    df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == 0).coalesce(2).write.parquet(first)
    df.filter(F.pmod(F.xxhash64(key), F.lit(2)) == 1).coalesce(2).write.parquet(second)
    return first, second


def _stream_from(spark, name, folder):
    return spark.readStream.schema(tables.SCHEMAS[name]).option("recursiveFileLookup", True).parquet(folder)


def test_only_a_missing_folder_reads_as_no_rows(spark, tmp_path):
    one, path = StructType([StructField("id", LongType())]), str(tmp_path / "changes")
    assert streams.stored_rows(spark, path, one).count() == 0
    spark.range(2).write.parquet(path)
    assert streams.stored_rows(spark, path, one).count() == 2
    with pytest.raises(AnalysisException):  # a column twice
        streams.stored_rows(spark, path, StructType(one.fields * 2))


def test_latest_pages_survive_a_restart(spark, tmp_path):
    pages = tables.match_pages(spark, data_dir("sf0.01")).select(
        "fetch_id", "match_id", "tab", "url", "fetched_at", F.lit("").alias("html"))
    first, second = _split_source(pages, str(tmp_path / "src"), "fetch_id")
    source = str(tmp_path / "in")
    state = str(tmp_path / "state")
    spark.read.parquet(first).write.parquet(f"{source}/a")
    cols = ["match_id", "tab", "fetch_id", "fetched_at", "url"]
    streams.stream_latest_pages(spark, _stream_from(spark, "match_pages", source).select(*cols), state)
    spark.read.parquet(second).write.parquet(f"{source}/b")
    got = streams.stream_latest_pages(spark, _stream_from(spark, "match_pages", source).select(*cols), state)
    latest = extract.latest_fetches(tables.match_pages(spark, data_dir("sf0.01")))
    want = latest.join(pages.select("fetch_id", "fetched_at", "url"), "fetch_id").select(*cols)
    assert sorted(map(tuple, got.select(*cols).collect())) == sorted(map(tuple, want.collect()))


def _prices(df):
    return sorted(map(tuple, df.select("match_id", "bet_1", "bet_x", "bet_2").collect()))


def test_prices_survive_a_restart_and_a_deletion_of_all(spark, tmp_path):
    pages = tables.match_pages(spark, data_dir("sf0.01")).filter(F.col("tab") == "1x2")
    first, second = _split_source(pages, str(tmp_path / "src"), "fetch_id")
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.read.parquet(first).write.parquet(f"{source}/a")
    streams.stream_1x2_upsert(spark, _stream_from(spark, "match_pages", source), state)
    spark.read.parquet(second).write.parquet(f"{source}/b")
    got = streams.stream_1x2_upsert(spark, _stream_from(spark, "match_pages", source), state)
    assert _prices(got) == _prices(extract.extract_1x2_odds(pages))
    # A later page without prices, made up for the test, for every match.
    emptied = pages.withColumns({"html": F.lit("<html></html>"), "fetch_id": F.col("fetch_id") + 10**9,
                                 "fetched_at": F.col("fetched_at") + F.expr("interval 900 days")})
    emptied.write.parquet(f"{source}/c")
    assert streams.stream_1x2_upsert(spark, _stream_from(spark, "match_pages", source), state).count() == 0


def test_a_table_stored_as_a_folder_behind_a_url_is_read(spark, tmp_path):
    tables.scrape_log(spark, data_dir("sf0.01")).repartition(3).write.parquet(str(tmp_path / "scrape_log.parquet"))
    lines = streams.read_stream(spark, f"file://{tmp_path}", "scrape_log")
    assert streams.stream_error_entries(spark, lines, str(tmp_path / "state")).count() > 0


def test_outcome_counts_survive_a_restart(spark, tmp_path):
    from pitchlake.operators.matches import matches

    rows = tables.match_rows(spark, data_dir("odd"))
    first, second = _split_source(rows, str(tmp_path / "src"), "date")
    source, state = str(tmp_path / "in"), str(tmp_path / "state")
    spark.read.parquet(first).write.parquet(f"{source}/a")
    streams.stream_outcome_counts(spark, _stream_from(spark, "match_rows", source), state)
    spark.read.parquet(second).write.parquet(f"{source}/b")
    got = streams.stream_outcome_counts(spark, _stream_from(spark, "match_rows", source), state)
    kept = matches(spark, data_dir("odd"))
    want = kept.groupBy("season", "league").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("goals_1") > F.col("goals_2")).alias("home_wins"),
        F.count_if(F.col("goals_1") == F.col("goals_2")).alias("draws"),
        F.count_if(F.col("goals_1") < F.col("goals_2")).alias("away_wins"))
    def key(r):
        return tuple((v is None, v) for v in r)

    assert sorted(map(tuple, got.collect()), key=key) == sorted(map(tuple, want.collect()), key=key)

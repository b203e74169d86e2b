"""Readers and writers: round trips through files, and re-runs that replace
rather than append."""

import json
import os

from pyspark.sql import functions as F

from pitchlake.operators import matches, quality
from pitchlake.sources import files, tables
from tests.conftest import data_dir


def test_id_list_files(spark, tmp_path):
    # Made-up id files named as the scraper names them.
    (tmp_path / "football_2020_2021_ids.csv").write_text(" ab1\ncd2 \n\n")
    (tmp_path / "football_2021_2022_ids.csv").write_text("ef3\n")
    got = sorted(tuple(r) for r in files.read_id_lists(spark, str(tmp_path)).collect())
    assert got == [("football", "2020_2021", "ab1"), ("football", "2020_2021", "cd2"),
                   ("football", "2021_2022", "ef3")]


def test_loaded_matches_and_quarantine(spark, tmp_path):
    rows = tables.match_rows(spark, data_dir("odd"))
    out = str(tmp_path / "loaded")
    matches.write_loaded_matches(rows, out)
    matches.write_loaded_matches(rows.filter(F.col("season") == "2020_2021"), out)
    kept = spark.read.parquet(f"{out}/matches")
    assert kept.count() == matches.load_matches(rows).count()
    rejected = spark.read.parquet(f"{out}/rejected")
    assert rejected.filter(F.col("reject_reason").isNull()).count() == 0
    assert rejected.count() == matches.rejected_rows(rows).count()


def test_refetch_lists(spark, tmp_path):
    failures = quality.completeness_checks(tables.match_rows(spark, data_dir("odd")))
    out = str(tmp_path / "refetch")
    quality.write_refetch_lists(failures, out)
    quality.write_refetch_lists(failures, out)
    assert spark.read.text(out).count() == failures.count()
    assert os.path.isdir(os.path.join(out, "check=goals"))

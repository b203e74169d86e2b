"""Exchange formats: season CSV files and headerless id lists.

Season CSV files written over time differ in their column sets and order, and
a multi-file CSV read aligns columns by position. Each file (or each group of
files sharing one header) is therefore read on its own and the pieces are
combined by column name; columns a season lacks become null.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.sources.tables import MATCH_ROWS_SCHEMA

# Row counters that pandas writes next to the data; never data themselves.
_COUNTER = re.compile(r"^(id|Unnamed: .*|_c0)$")


def read_season_csv(spark: SparkSession, path: str, season: str | None = None) -> DataFrame:
    """One season CSV (header row) typed to the stored schema.

    Text is cast with `try_cast`, so a malformed cell becomes null instead of
    failing the job; unknown columns are kept as text, row counters dropped.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    known = {f.name: f.dataType for f in MATCH_ROWS_SCHEMA.fields}
    cols = []
    for c in raw.columns:
        if _COUNTER.match(c):
            continue
        dtype = known.get(c, T.StringType())
        cols.append(F.col(f"`{c}`").try_cast(dtype).alias(c) if dtype != T.StringType() else F.col(f"`{c}`"))
    df = raw.select(*cols)
    if season is not None and "season" not in df.columns:
        df = df.withColumn("season", F.lit(season))
    return df


def union_seasons(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a frame becomes null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless id files named `<discipline>_<YYYY>_<YYYY>_...`: trimmed ids
    with the discipline and season taken from the file name."""
    raw = spark.read.text(folder).select(F.trim("value").alias("match_id"),
                                         F.col("_metadata.file_name").alias("file_name"))
    parts = F.split(F.col("file_name"), "_")
    return raw.filter(F.col("match_id") != "").select(
        F.get(parts, 0).alias("discipline"),
        F.concat_ws("_", F.get(parts, 1), F.get(parts, 2)).alias("season"),
        "match_id",
    )


def write_season_csv(df: DataFrame, out_dir: str) -> None:
    """CSV with a header, one folder per season, for exchange with other tools."""
    df.write.mode("overwrite").option("header", True).partitionBy("season").csv(out_dir)

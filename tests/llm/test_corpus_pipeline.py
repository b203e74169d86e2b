from pyspark.sql import functions as F

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_on_odd_rows_and_on_none(spark, tmp_path):
    """Every stage keeps the columns of documents but for the last, on rows with nulls and repeats and on no rows."""
    tables = data_dir("odd")
    whole = spark.read.parquet(f"{tables}/documents.parquet").limit(300)
    repeated = whole.unionByName(whole.limit(20))
    for name, docs in (("odd", repeated), ("none", whole.limit(0))):
        counts = [docs.count()]
        for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
            out = stage(spark, docs, tables)
            assert out.columns == docs.columns or i == len(corpus_pipeline.STAGES) - 1
            out.write.parquet(f"{tmp_path}/{name}{i}")
            docs = spark.read.parquet(f"{tmp_path}/{name}{i}")
            counts.append(docs.count())
            if i == 1:
                assert docs.distinct().count() == docs.count()
        assert (counts[-1] > 0) == (name == "odd") and counts[2] == counts[3] and counts[4] == counts[5]


def test_contents_of_the_middle_stages(spark):
    """One of two copies goes, secrets are replaced, and other columns stay. The password is made up for the test."""
    copied = " ".join(f"word{i}" for i in range(60))
    rows = [(1, copied, "a", "x"), (2, copied, "a", "y"), (3, "my password = abcdefghijklmnop here", "b", "z"), (4, None, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row string").withColumn("_secrets", F.lit(1))
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect())
    assert ids in ([1, 3, 4], [2, 3, 4])
    clean = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs.withColumn("n_chars", F.lit(0)), "").collect()}
    assert clean[3].text == "my [secret] here" and clean[3].n_chars == 16 and clean[3]["_row"] == "z"
    assert clean[1].text == copied and clean[4].text is None and clean[2]["_secrets"] == 1

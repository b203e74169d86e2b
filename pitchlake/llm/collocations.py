"""Collocations: short phrases whose words occur together more often than their parts suggest.

The corpus is read as a weighted graph. Nodes are pairs of neighbouring words, and an edge between two
overlapping nodes is a run of three words, weighted by how often it occurs. Only these longest runs are counted
from the texts. A pair occurs as often as its outgoing edges, plus the pieces of text that end with it; the same
flow gives the counts of single words and of all words. Frequent edges that follow each other without a branch
are compacted into paths, which hold long repeated passages as one row each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchlake.session import checkpointed

LONGEST = 3
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# Ends of pieces become line ends, tabs become spaces.
MARKS = bytes.maketrans(PIECE_ENDS + b"\t", b"\n" * len(PIECE_ENDS) + b" ")
EMPTY, END = 0, 1
WORDS_AT_ONCE = 2_000_000
RUNS_AT_ONCE = 3_000_000
# Nodes are dealt to at least so many buckets, and to one more for each so many texts.
BUCKETS, TEXTS_PER_BUCKET = 1024, 2000
RUNS = pa.schema({"node": pa.string(), "next": pa.string(), "n": pa.int64()})
PATH_EDGES = 1000


class WordNumbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def summed(runs: pa.Table) -> pa.Table:
    return runs.group_by(["node", "next"]).aggregate([("n", "sum")]).rename_columns(["node", "next", "n"])


def counted_runs(lang: str, numbers: np.ndarray, words: pa.Array, hashes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Counts of the runs of `LONGEST` words from every word on, as a node and the word after it, packed by a hash of
    the node. Runs that meet the end of a piece are shorter."""
    numbers = np.concatenate([numbers[numbers != EMPTY], np.full(LONGEST, END)])
    run, inside = {}, np.ones(len(numbers) - LONGEST, bool)
    for i in range(LONGEST):
        at = numbers[i:i - LONGEST]
        inside = inside & (at != END)
        run[f"w{i}"] = np.where(inside, at, END)
    table = pa.table(run).filter(pa.array(run["w0"] != END)).group_by(list(run)).aggregate([([], "count_all")])
    first, second, third = (table[w].to_numpy() for w in run)
    bucket = (hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second] >> np.uint64(20)) % np.uint64(buckets)
    order = np.lexsort((second, first, bucket))
    first, second, third = (words.take(pa.array(w[order])) for w in (first, second, third))
    nodes = pc.binary_join_element_wise(first, second, pa.scalar(b" "), null_handling="skip").cast(pa.string())
    runs = pa.record_batch([nodes, third.cast(pa.string()), table["count_all"].combine_chunks().take(pa.array(order))],
                           schema=RUNS)
    found, starts = np.unique(bucket[order], return_index=True)
    packed = [runs.slice(a, b - a).serialize() for a, b in zip(starts, np.append(starts, len(order))[1:], strict=True)]
    return pa.record_batch({
        "lang": pa.repeat(lang, len(found)), "bucket": pa.array(found.astype(np.int32)),
        "size": pa.array([p.size for p in packed], pa.int32()),
        "runs": pa.array([pa.compress(p, "zstd", asbytes=True) for p in packed], pa.binary())})


def longest_runs(buckets: int):
    """(lang, text) to packed runs, counted over some millions of words at a time."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting, known = {}, 0, WordNumbers({b"": EMPTY, b"\n": END})

        def counted() -> Iterator[pa.RecordBatch]:
            hashes = np.fromiter(map(zlib.crc32, known), np.uint64, len(known))
            words = pa.array([None if w == b"\n" else w for w in known], pa.binary())
            for lang, numbers in held.items():
                yield counted_runs(lang, np.concatenate(numbers), words, hashes, buckets)

        for batch in batches:
            for lang, text in zip(batch[0].to_pylist(), batch[1].cast(pa.binary()).to_pylist(), strict=True):
                split = (text.lower().translate(MARKS) + b"\n").replace(b"\n", b" \n ").split(b" ")
                held.setdefault(lang, []).append(np.fromiter(map(known.__getitem__, split), np.int32, len(split)))
                waiting += len(split)
                if waiting > WORDS_AT_ONCE:
                    yield from counted()
                    held, waiting, known = {}, 0, WordNumbers({b"": EMPTY, b"\n": END})
        yield from counted()

    return runs


def node_flow(least: int, most: int):
    """Packed runs, sorted by language and bucket, to (lang, phrase, words, n, open).

    Phrases of two words and more come with their whole counts, if these reach `least`; single words with the part of
    their count that the bucket knows. The runs of a bucket with over `most` different ones are passed on as they are,
    marked open."""

    def phrases(lang: str, found: list[tuple[pa.Array, pa.Array, int]], is_open: bool) -> pa.RecordBatch:
        return pa.record_batch({
            "lang": pa.repeat(lang, sum(len(n) for _, n, _ in found)),
            "phrase": pa.concat_arrays([p for p, _, _ in found]),
            "words": pa.array(np.repeat([w for _, _, w in found], [len(n) for _, n, _ in found]), pa.int32()),
            "n": pa.concat_arrays([n for _, n, _ in found]),
            "open": pa.repeat(is_open, sum(len(n) for _, n, _ in found))})

    def whole_runs(runs: pa.Table) -> tuple[pa.Array, pa.Array]:
        text = pc.binary_join_element_wise(runs["node"], runs["next"], " ").combine_chunks()
        return text, runs["n"].combine_chunks()

    def open_runs(lang: str, runs: pa.Table) -> pa.RecordBatch:
        ended, pair = pc.is_null(runs["next"]), pc.match_substring(runs["node"], " ")
        short = [(part["node"].combine_chunks(), part["n"].combine_chunks(), words) for part, words in (
            (runs.filter(pc.and_(ended, pc.invert(pair))), 1), (runs.filter(pc.and_(ended, pair)), 2))]
        return phrases(lang, [*short, (*whole_runs(runs.filter(pc.invert(ended))), LONGEST)], True)

    def counted(lang: str, runs: pa.Table) -> pa.RecordBatch:
        longest = runs.filter(pc.and_(pc.is_valid(runs["next"]), pc.greater_equal(runs["n"], least)))
        nodes = runs.group_by("node").aggregate([("n", "sum")])
        pairs = nodes.filter(pc.and_(pc.match_substring(nodes["node"], " "), pc.greater_equal(nodes["n_sum"], least)))
        word = pc.list_element(pc.split_pattern(nodes["node"], " ", max_splits=1), 0)
        single = pa.table({"word": word, "n": nodes["n_sum"]}).group_by("word").aggregate([("n", "sum")])
        return phrases(lang, [(single["word"].combine_chunks(), single["n_sum"].combine_chunks(), 1),
                              (pairs["node"].combine_chunks(), pairs["n_sum"].combine_chunks(), 2),
                              (*whole_runs(longest), LONGEST)], False)

    def flow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, waiting, is_open = None, [], 0, False
        for batch in batches:
            for i, now in enumerate(zip(batch["lang"].to_pylist(), batch["bucket"].to_pylist(), strict=True)):
                if now != key:
                    if held:
                        runs = summed(pa.concat_tables(held))
                        yield open_runs(key[0], runs) if is_open else counted(key[0], runs)
                    key, held, waiting, is_open = now, [], 0, False
                runs = pa.decompress(batch["runs"][i].as_buffer(), batch["size"][i].as_py(), "zstd")
                held.append(pa.Table.from_batches([pa.ipc.read_record_batch(runs, RUNS)]))
                waiting += len(held[-1])
                if waiting > most:
                    held = [summed(pa.concat_tables(held))]
                    waiting = len(held[0])
                    if is_open or waiting > most // 2:
                        yield open_runs(key[0], held[0])
                        held, waiting, is_open = [], 0, True
        if held:
            runs = summed(pa.concat_tables(held))
            yield open_runs(key[0], runs) if is_open else counted(key[0], runs)

    return flow


def shortened(runs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, n) of runs (lang, phrase, words, n) and their beginnings, from the longest on. Phrases of
    over one word come with their whole counts, if these reach `least`."""
    counts = runs.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    for words in range(LONGEST, 1, -1):
        shorter = F.struct(F.substring_index("phrase", " ", words - 1).alias("phrase"), F.lit(words - 1).alias("words"))
        same = F.struct("phrase", "words")
        flow = F.when(F.col("words") != words, F.array(same)).when(
            F.col("n") >= least, F.array(same, shorter)).otherwise(F.array(shorter))
        counts = counts.select("lang", "n", F.inline(flow)).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counts


def phrase_counts(docs: DataFrame, least: int, most: int = RUNS_AT_ONCE) -> DataFrame:
    """(lang, phrase, words, n) of all single words and of all phrases of up to `LONGEST` words that occur at least
    `least` times within pieces of `docs` (lang, text).

    Runs are dealt by their node, so one exchange serves all lengths. A bucket of nodes is counted in memory; one with
    over `most` different runs is counted by Spark's aggregation instead."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = max(BUCKETS, docs.count() // TEXTS_PER_BUCKET)
    runs = texts.mapInArrow(longest_runs(buckets), "lang string, bucket int, size int, runs binary")
    found = checkpointed(runs.repartition("lang", "bucket").sortWithinPartitions("lang", "bucket").mapInArrow(
        node_flow(least, most), "lang string, phrase string, words int, n long, open boolean"))
    return found.where("not open").drop("open").unionByName(
        shortened(found.where("open").drop("open"), least)).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))


def node(phrase: str, first: bool) -> F.Column:
    return F.substring_index(phrase, " ", LONGEST - 1 if first else 1 - LONGEST)


def unary_paths(edges: DataFrame) -> DataFrame:
    """(lang, words, counts): the graph's edges (lang, phrase, n) joined where one leads on to just one other.

    counts[i] is the weight of the edge that begins with words[i]. Each edge finds the head of its path by pointer
    doubling. Paths come in rows of up to `PATH_EDGES` edges; edges on a ring without a branch stay single."""
    edges = checkpointed(edges.select("lang", "phrase", "n", node("phrase", True).alias("begin"),
                                      node("phrase", False).alias("end")))
    inner = edges.select("lang", F.col("begin").alias("node"), F.lit(1).alias("out")).unionByName(
        edges.select("lang", F.col("end").alias("node"), F.lit(0).alias("out"))).groupBy("lang", "node").agg(
        F.sum("out").alias("out"), F.count(F.lit(1)).alias("all")).where("out = 1 and all = 2").select("lang", "node")
    before = edges.select("lang", F.col("end").alias("node"), F.col("phrase").alias("back")).join(inner, ["lang", "node"])
    links = checkpointed(edges.join(before.withColumnRenamed("node", "begin"), ["lang", "begin"]).select(
        "lang", "phrase", "back", F.lit(1).cast("long").alias("hops"), F.lit(True).alias("open")))
    left, still = None, links.count()
    while still and still != left:
        left = still
        ahead = links.select("lang", F.col("phrase").alias("back"), F.col("back").alias("further"), F.col("hops").alias("more"))
        links = checkpointed(links.join(ahead, ["lang", "back"], "left").select(
            "lang", "phrase", F.coalesce("further", "back").alias("back"),
            (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), F.col("further").isNotNull().alias("open")))
        still = links.where("open").count()
    placed = edges.join(links.where("not open").drop("open"), ["lang", "phrase"], "left").select(
        "lang", F.coalesce("back", "phrase").alias("head"), F.coalesce("hops", F.lit(0)).alias("hops"), "phrase", "n")
    rows = placed.groupBy("lang", "head", F.floor(F.col("hops") / PATH_EDGES)).agg(
        F.sort_array(F.collect_list(F.struct("hops", "phrase", "n"))).alias("edges"))
    first = F.slice(F.split(F.col("edges")[0]["phrase"], " "), 1, LONGEST - 1)
    return rows.select("lang", F.concat(first, F.transform("edges", lambda e: F.substring_index(
        e["phrase"], " ", -1))).alias("words"), F.col("edges.n").alias("counts"))


def collocations(docs: DataFrame, least: int = 10, most_within: int = 50, best: int = 2000) -> DataFrame:
    """The `best` phrases of each language of `docs` (lang, text): (lang, rank, phrase, a, l, r, n, score).

    Phrases of 2 to `LONGEST` words that occur a >= `least` times are cut in two where the score
    floor(1000000 a a / (l r)) is lowest; l and r count the two parts, n all words. A phrase is left out when some
    longer one around it has `most_within` percent of its occurrences or more. Null languages count as `und`, null
    and empty texts hold no words, repeated rows count each time, and no rows give none."""
    counts = checkpointed(phrase_counts(docs, least))
    frequent = counts.where(F.col("n") >= least)
    paths = unary_paths(frequent.where(F.col("words") == LONGEST))
    heaviest = F.expr("transform(sequence(0, size(words) - 2), i -> struct(concat(words[i], ' ', words[i + 1]) as phrase, "
                      "greatest(get(counts, i - 1), get(counts, i)) as around))")
    around = paths.select("lang", F.inline(heaviest)).groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = frequent.where("words > 1").join(around, ["lang", "phrase"], "left").where(
        (F.col("words") == LONGEST) | F.col("around").isNull() | (100 * F.col("around") < most_within * F.col("n")))
    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(
        F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).withColumns({
            "left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - words)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    exact = "cast({} as decimal(38, 0))".format
    score = F.expr(f"({exact(1000000)} * {exact('a')} * {exact('a')}) div ({exact('l')} * {exact('r')})")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    total = counts.where("words = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of all documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet").select("lang", "text"))

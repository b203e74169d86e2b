"""Near-duplicate documents by SimHash fingerprints and covering hashing.

A fingerprint has 64 bits; bit i is set when over half the text's word shingles
have it set in their hash. Two texts are linked when their fingerprints differ in
at most `RADIUS` bits. Bit i belongs to one of 15 classes (the non-zero vectors v
of 4 bits), and table t keeps the bits whose class has odd overlap with t. Any
three classes are orthogonal to some t, so every pair within the radius agrees on
all bits that some table keeps: no link is missed.

Each table's buckets hold distinct fingerprints, so exact copies cost nothing. A
bucket is searched from its smallest fingerprint outwards and yields one link per
fingerprint, not one per pair. Buckets over `most` fingerprints are not held in a
task: their members are linked by an equi-join on the values around them instead
(two fingerprints within three bits share a value one bit from one and two bits
from the other).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.components import components
from pitchlake.session import checkpointed

BITS, RADIUS, SEED = 64, 3, 42
WORDS_AT_ONCE = 1_000_000


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased words' shingles, as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    count = max(1, len(words) - shingle + 1) if words else 0
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, WORDS_AT_ONCE):
        some = words[start:start + WORDS_AT_ONCE + shingle - 1]
        runs = zip(*(some[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(">i8")[0])


def fingerprint(shingle: int = 3):
    """Column function: the fingerprint (long) of a whole text. Null and empty texts have fingerprint 0."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t or b"", shingle) for t in texts.cast(pa.binary()).to_pylist()], pa.int64())

    return of


def covering_masks() -> list[int]:
    """Signed 64-bit masks of the tables; any `RADIUS` bits are all left out of at least one."""
    tables = 2 ** (RADIUS + 1) - 1
    masks = [sum(1 << i for i in range(BITS) if ((1 + i % tables) & t).bit_count() % 2) for t in range(1, tables + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Where signed fingerprints differ in at most `RADIUS` bits."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= RADIUS


def bucket_links(prints: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """(members, smallest) of each group of a bucket's distinct sorted fingerprints that are linked directly or
    through others of the bucket."""
    while len(prints) > 1:
        seeds, rest, found = [prints[0]], prints[1:], []
        while seeds and len(rest):
            linked = near(rest, seeds.pop())
            if linked.any():
                found.append(rest[linked])
                seeds += list(found[-1])
                rest = rest[~linked]
        if found:
            yield np.concatenate(found), prints[0]
        prints = rest


def search_buckets(most: int):
    """Batches of (bucket, hidden, fp) sorted by these to links (a, b), where b is null for the members of buckets
    over `most` fingerprints."""

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        starts, ends = np.concatenate([[0], edges]), np.concatenate([edges, [len(prints)]])
        pairs = starts[ends - starts == 2]
        pairs = pairs[near(prints[pairs], prints[pairs + 1])]
        a, b = [prints[pairs + 1]], [prints[pairs]]
        for i in np.flatnonzero(ends - starts > 2):
            for members, least in bucket_links(prints[starts[i]:ends[i]]):
                a.append(members)
                b.append(np.full(len(members), least))
        return pa.record_batch({"a": np.concatenate(a), "b": np.concatenate(b)})

    def marks(prints: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"a": prints, "b": pa.nulls(len(prints), pa.int64())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints, large = np.zeros((0, 2), np.int64), np.zeros(0, np.int64), None
        for batch in batches:
            new_keys, new = np.stack([batch[0].to_numpy(), batch[1].to_numpy()], 1), batch[2].to_numpy()
            if large is not None:
                same = np.all(new_keys == large, axis=1)
                yield marks(new[same])
                new_keys, new = new_keys[~same], new[~same]
            keys, prints = np.concatenate([keys, new_keys]), np.concatenate([prints, new])
            if not len(prints):
                continue
            earlier = np.flatnonzero(np.any(keys != keys[-1], axis=1))
            if len(earlier):
                cut = earlier[-1] + 1
                yield links(keys[:cut], prints[:cut])
                keys, prints = keys[cut:], prints[cut:]
            if len(prints) > most:
                large = keys[0]
                yield marks(prints)
                keys, prints = keys[:0], prints[:0]
        if len(prints):
            yield links(keys, prints)

    return search


FLIPS = f"concat(array(0L), transform(sequence(0, {BITS - 1}), i -> shiftleft(1L, i)))"


def links_by_neighbours(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect fingerprints `a` within the radius, by way of the values between them."""
    once = prints.selectExpr("a", f"posexplode({FLIPS}) as (i, flip)").selectExpr("a", "i", "a ^ flip as value")
    twice = once.selectExpr("a", "i", "value", f"posexplode({FLIPS}) as (j, flip)").where(
        "j > i or i + j = 0").selectExpr("a", "value ^ flip as value")
    centre = once.groupBy("value").agg(F.min("a").alias("b"))
    return twice.join(centre, "value").where("a <> b").select("a", "b").distinct()


def fingerprint_components(prints: DataFrame, most: int = 100_000) -> DataFrame:
    """(node, component) for the distinct fingerprints `fp` that have another within the radius."""
    tables = ", ".join(f"struct({t}L as table, fp & {m}L as bucket)" for t, m in enumerate(covering_masks()))
    dealt = prints.selectExpr("fp", f"inline(array({tables}))").select("table", "bucket", "fp")
    found = checkpointed(dealt.repartition("table", "bucket").sortWithinPartitions("table", "bucket").mapInArrow(
        search_buckets(most), "a long, b long"))
    large = found.where("b is null").select("a").distinct()
    return components(found.where("b is not null").unionByName(links_by_neighbours(large)))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    most: int = 100_000) -> DataFrame:
    """(id, fingerprint, component_id) for each row of `docs`.

    fingerprint is 16 hex digits; component_id is the smallest id among all rows reachable over links, and the row's
    own id where there is no other. Repeated rows and rows without words are linked like any other. A null id stays
    null and takes part; component_id is null only where every id of the group is."""
    prints = checkpointed(docs.select(F.col(id_col), fingerprint(shingle)(F.col(text_col)).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min(id_col).alias("least"))
    groups = fingerprint_components(prints.select("fp").distinct(), most)
    members = checkpointed(distinct.join(groups, F.col("fp") == F.col("node"), "left").select(
        "fp", "least", F.coalesce("component", "fp").alias("component")))
    smallest = checkpointed(members.groupBy("component").agg(F.min("least").alias("component_id")))
    labels = checkpointed(members.join(smallest, "component").select("fp", "component_id"))
    return prints.join(labels, "fp").select(
        id_col, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents over three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

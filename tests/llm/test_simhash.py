import random
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from pitchlake.llm import simhash


def groups_of(pairs, nodes):
    """The smallest member reachable from each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(label[a], label[b])
            changed |= label[a] != least or label[b] != least
            label[a] = label[b] = least
    return label


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace(
        "\n", " ").split(" ") if w]
    runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), seed=42) for r in runs]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def rows():
    """Texts made up for the test: a base text with growing edits, copies, short, empty and null texts."""
    rng = random.Random(5)
    base = [f"w{rng.randrange(400)}" for _ in range(700)]
    texts = ["", None, " \n", "One", "one", "one Two", "Ünter ÄB c d", " ".join(base), " ".join(base)]
    for i in range(60):
        changed = list(base)
        for _ in range(i % 6):
            changed[rng.randrange(700)] = f"x{i}"
        texts.append("\t".join(changed))
    texts += [" ".join(f"v{rng.randrange(999)}" for _ in range(50)) for _ in range(40)]
    return [(i, t, "own") for i, t in enumerate(texts)] + [(3, "One", "own")]


@pytest.mark.parametrize("most", [100_000, 2])
def test_components_equal_brute_force(spark, rows, most):
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups_of(near, prints)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = simhash.near_duplicates(docs, most=most).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == expected


def test_masks_cover_every_three_bits():
    masks = [m % 2**64 for m in simhash.covering_masks()]
    for bits in combinations(range(64), 3):
        assert any(all(not m >> b & 1 for b in bits) for m in masks)


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    assert simhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    found = simhash.near_duplicates(spark.createDataFrame([(None, "a b c"), (7, "a b c"), (None, "z")], schema))
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found.collect()) == [(0, 0), (0, 7), (7, 7)]


def test_chain_of_links_is_one_component(spark):
    from pitchlake.functions.components import components
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in components(links).collect()} == {(i, 0) for i in range(41)}

"""Collocations against a plain count of every phrase, on texts made up for the tests."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from pitchlake.llm.collocations import collocations, phrase_counts, unary_paths


def plain_collocations(docs, least, best):
    """Every phrase counted one by one."""
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts.update((lang, *words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for (lang, *words), a in counts.items():
        around = [n for (other, *w), n in counts.items() if other == lang and len(w) == 3 and n >= least
                  and words in (w[:2], w[1:])]
        if len(words) == 1 or a < least or any(100 * n >= 50 * a for n in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rows = []
    for lang in totals:
        for rank, (_, score, a, phrase, left, right) in enumerate(sorted(r for r in out if r[0] == lang)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


def test_collocations_equal_a_plain_count(spark):
    rng = random.Random(4)
    words = ["a", "b", "C", "c", "été", "É", "d\x1ce", "|", "new", "york", "\U0001f600"]
    docs = [(rng.choice(["en", "de", None]), "".join(w + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r"])
                                                     for w in rng.choices(words, range(1, 12), k=rng.randint(0, 60))))
            for _ in range(150)]
    docs += [("en", "one long line that many texts hold without a change")] * 12 + [("en", None), ("fr", ""), ("und", "a b")]
    rows = spark.createDataFrame([(*d, "own") for d in docs], "lang string, text string, phrase string")
    got = sorted(map(tuple, collocations(rows, best=40).collect()))
    assert got == plain_collocations(docs, 10, 40)
    assert {r[0] for r in got} == {"en", "de", "und"}
    assert collocations(rows.limit(0)).count() == 0


def test_paths_join_edges_without_a_branch(spark):
    """A chain, a branch and a ring."""
    line = [f"w{i}" for i in range(40)]
    edges = [(" ".join(line[i:i + 3]), 10 + i) for i in range(38)] + [("w38 w39 x", 5), ("w38 w39 y", 6)]
    edges += [("a b a", 7), ("b a b", 8)]
    rows = spark.createDataFrame([("en", *e) for e in edges], "lang string, phrase string, n long")
    got = {(" ".join(r.words), tuple(r.counts)) for r in unary_paths(rows).collect()}
    assert got == {(" ".join(line), tuple(range(10, 48))), ("w38 w39 x", (5,)), ("w38 w39 y", (6,)),
                   ("a b a", (7,)), ("b a b", (8,))}
    assert unary_paths(rows.where(F.lit(False))).count() == 0


def test_large_buckets_are_counted_alike(spark):
    """Buckets that hold more runs than a task may keep give the same counts."""
    rng = random.Random(6)
    rows = spark.createDataFrame([("en", " ".join(rng.choices("abcdefgh", k=60)) + ".") for _ in range(60)],
                                 "lang string, text string")
    small, large = (sorted(map(tuple, phrase_counts(rows, 10, most).collect())) for most in (4, 1000))
    assert small == large and {r[2] for r in small} == {1, 2, 3}

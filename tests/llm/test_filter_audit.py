"""Filter interactions against filters applied one after the other, on texts made up for the tests."""

import random
import re
from itertools import permutations

from pitchlake.llm.filter_audit import failed_filters, filter_interactions

FILTERS = {
    "A": lambda words, text: len(words) < 50,
    "B": lambda words, text: 100 * len(set(words)) < 65 * len(words),
    "C": lambda words, text: 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
    "D": lambda words, text: bool(re.search(r"[#$%&*|]", text)),
}


def plain_audit(docs, labels):
    """Runs every order of the filters over all documents."""
    fails = []
    for doc_id, source, text in docs:
        text = text or ""
        words = re.findall("[^ \t-\r]+", text)
        failed = {f for f, test in FILTERS.items() if test(words, text)}
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, _, t in docs):
            failed.add("E")
        marks = [] if doc_id is None else [label for i, *label in labels if i == doc_id]
        good, toxic = (any(label[k] == 1 for label in marks) for k in (0, 1))
        fails.append((source or "", failed, good, toxic))
    rows, shapley = {}, {}
    for part in {p for p, *_ in fails}:
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, name in enumerate(order, 1):
                gone = [f for f in left if name in f[1]]
                left = [f for f in left if name not in f[1]]
                failing = [f[1] for f in fails if f[0] == part and name in f[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                rows[part, "".join(order), step] = (len(left), len(gone), len(failing) - len(gone), failing.count({name}),
                                                    sum(f[2] for f in gone), sum(f[3] for f in gone))
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_every_order_equals_filters_applied_in_turn(spark):
    rng = random.Random(5)
    words = ["word", "Other", "SHOUT", "#", "é", "\U0001f600", "a|b", *(f"w{i}" for i in range(60))]
    docs = [(i, rng.choice(["x", "y", None, ""]), rng.choice([" ", "\n", " \t"]).join(
        rng.choices(words[rng.randint(0, 7):], k=rng.choice([5, 49, 50, 90, 300])))) for i in range(120)]
    docs += [(200 + i, rng.choice("xy"), rng.choice(docs)[2]) for i in range(60)]
    docs += [(5, "x", docs[5][2]), (None, "x", docs[6][2]), (300, "y", None), (301, "y", ""), (302, "z", " ")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 250, 2)] + [(4, 1, 0), (None, 1, 1)]
    rows = spark.createDataFrame(docs, "doc_id long, source string, text string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_interactions(failed_filters(rows, marks), "ABCDE").collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == plain_audit(docs, labels)
    assert len(got) == 3 * 600 + 600
    assert filter_interactions(failed_filters(rows.limit(0), marks), "ABCDE").count() == 0

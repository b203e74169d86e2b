import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm import bpe, token_counts

# Texts made up for the test: special tokens, white space of all kinds, marks, rare numbers, long and short words.
TEXTS = ["", None, " ", "  a  b\n\n c", "\x1c\x1d a\x1c b", "\x85 \xa0x", "<|endoftext|> hi<|endoftext|><|endoftext|>",
         "<|endoftext", "a" * 5000, "ab" * 300 + " " + "é" * 400, "\t\t\n   " * 50 + "x", "日本語テキスト 🙂🙂👩‍👩‍👧 it's we'LL 'S",
         "x²½ ⅷ ١٢٣", " " * 3000, "=-" * 500, "it''s_a_b", "same", "same"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_and_texts_equal_the_library(spark, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, decoded string")
    rows = bpe.decode(bpe.encode(docs)).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")


def test_random_words_equal_the_library(library):
    rng = np.random.default_rng(3)
    letters = list("ab c's\n\té²1 ٣<|>_.\x1f　🙂THEing")
    texts = ["".join(rng.choice(letters, rng.integers(1, 90))) for _ in range(2000)]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        ids, ends = bpe.Codec(file.read()).encode(texts)
    found = np.split(ids, ends[:-1])
    assert [f.tolist() for f in found] == [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_counts_at_every_limit(spark, library):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    lengths = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    rows = token_counts.context_limits(token_counts.length_histogram(docs)).collect()
    assert sorted(r.context_limit for r in rows) == sorted(set(lengths))
    for r in rows:
        limit = r.context_limit
        assert r.documents == lengths.count(limit)
        assert r.documents_over == sum(n > limit for n in lengths)
        assert r.tokens_over == sum(n for n in lengths if n > limit)
        assert r.tokens_kept == sum(min(n, limit) for n in lengths)
        assert r.share_within == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))
    assert token_counts.context_limits(token_counts.length_histogram(docs.where(F.lit(False)))).count() == 0

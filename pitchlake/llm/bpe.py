"""Byte-level BPE: whole texts to token ids and back, exactly as the vocabulary
file's own library does.

A text is cut at its special tokens, then into words by the vocabulary's split
pattern; each distinct word is encoded once per batch and remembered. A short
word is a row of a contiguous array that holds its parts and, beside them, the
merge rank of each adjacent pair. All short words advance together: every step
finds each row's lowest rank, joins that pair, deletes the boundary and looks up
the ranks of the two new neighbours. Words beyond `SHORT` bytes would make
that scan quadratic, so they keep their pair ranks in a heap instead; the merges
are the same.

Null and empty texts have no tokens and decode to the empty text. Repeated rows
are encoded like any other; extra columns are kept.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies, with letters, numbers and white space as Unicode defines them.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# The same pattern in the classes of the faster standard module; it differs only on the characters in `UNUSUAL`.
FAST_SPLIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
UNUSUAL = frozenset(c for c in map(chr, range(sys.maxunicode + 1))
                    if unicodedata.category(c) in ("No", "Nl") or "\x1c" <= c <= "\x1f")
SHORT = 64
WIDTHS = (8, 16, 32, SHORT)
REMEMBERED = 150_000
NO_RANK = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class Numbers(dict):
    """Numbers words in the order of their first lookup."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Ragged:
    """Runs of values of different lengths in one array, picked by run number."""

    def __init__(self, runs: list, dtype: type):
        self.flat, self.sizes = np.zeros(0, dtype), np.zeros(0, np.int64)
        self.add(runs)

    def add(self, runs: list) -> None:
        self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, runs), np.int64, len(runs))])
        self.flat = np.concatenate([self.flat, np.fromiter(chain.from_iterable(runs), self.flat.dtype)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def pick(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The runs of `numbers` end to end, and where each ends."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(sizes.sum())
        return self.flat[at], ends


class Codec:
    """Encoder and decoder of one vocabulary file's contents."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        spelled = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            spelled[i] = bytes(letters[c] for c in token if c in letters)
        for token, i in self.special.items():
            spelled[i] = token.encode()
        self.spelled = Ragged(spelled, np.uint8)
        self.first = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.first[b] = vocab[letter]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.words = regex.compile(SPLIT)
        self.specials = regex.compile("(" + "|".join(
            regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.numbers, self.ids = Numbers(), Ragged([], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge ranks of adjacent parts; `NO_RANK` where a side is missing (-1) or no merge exists."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], NO_RANK)

    def encode_short(self, words: list[bytes], width: int) -> list[tuple[int, ...]]:
        """Token ids of words of at most `width` bytes, all merged side by side."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        parts = np.full((len(words), width + 1), -1, np.int64)
        parts[np.arange(width + 1) < sizes[:, None]] = self.first[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self.rank(parts[:, :-1], parts[:, 1:])
        rows, out = np.arange(len(words)), [()] * len(words)
        while len(rows):
            at = ranks.argmin(1)
            best = ranks[np.arange(len(rows)), at]
            done = best == NO_RANK
            for i, ids in zip(rows[done].tolist(), parts[done].tolist(), strict=True):
                out[i] = tuple(ids[:ids.index(-1)])
            rows, parts, ranks, at, best = rows[~done], parts[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                break
            line = np.arange(len(rows))
            parts[line, at] = self.merged[best]
            keep = np.arange(ranks.shape[1])
            parts = np.take_along_axis(parts, np.concatenate(
                [keep + (keep > at[:, None]), np.full((len(rows), 1), parts.shape[1] - 1)], 1), 1)
            parts[:, -1] = -1
            ranks = np.take_along_axis(ranks, np.minimum(keep + (keep >= at[:, None]), len(keep) - 1), 1)
            ranks[:, -1] = NO_RANK
            ranks[line, at] = self.rank(parts[line, at], parts[line, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[line, before] = self.rank(parts[line, before], parts[line, before + 1])
        return out

    def encode_long(self, word: bytes) -> tuple[int, ...]:
        """Token ids of one long word: pair ranks in a heap, parts in a linked list."""
        parts = self.first[np.frombuffer(word, np.uint8)]
        ranks = self.rank(parts[:-1], parts[1:]).tolist()
        parts, n = parts.tolist(), len(word)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i) for i, r in enumerate(ranks) if r != NO_RANK]
        ranks.append(NO_RANK)
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if ranks[i] != r:
                continue
            gone = after[i]
            parts[i], parts[gone], ranks[gone] = int(self.merged[r]), -1, NO_RANK
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0:
                    ranks[j] = NO_RANK
                    if after[j] < n:
                        ranks[j] = self.pair_rank(parts[j], parts[after[j]])
                    if ranks[j] != NO_RANK:
                        heapq.heappush(heap, (ranks[j], j))
        return tuple(p for p in parts if p >= 0)

    @functools.cached_property
    def pair_ranks(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))

    def pair_rank(self, left: int, right: int) -> int:
        return self.pair_ranks.get(left << 32 | right, NO_RANK)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Token ids of each word; a special token is a word of its own."""
        out: list[tuple[int, ...]] = [()] * len(words)
        by_width: dict[int, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.special:
                out[i] = (self.special[word],)
            elif (size := len(word.encode())) > SHORT:
                out[i] = self.encode_long(word.encode())
            else:
                by_width.setdefault(next(w for w in WIDTHS if size <= w), []).append(i)
        for width, places in by_width.items():
            for start in range(0, len(places), 20_000):
                some = places[start:start + 20_000]
                for i, ids in zip(some, self.encode_short([words[i].encode() for i in some], width), strict=True):
                    out[i] = ids
        return out

    def split(self, text: str) -> list[str]:
        """The words of a text; joined, they give the text."""
        find = FAST_SPLIT.findall if UNUSUAL.isdisjoint(text) else self.words.findall
        if not self.specials:
            return find(text)
        return [w for piece in self.specials.split(text) for w in ([piece] if piece in self.special else find(piece))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts end to end, and where each text's ids end."""
        if len(self.numbers) > REMEMBERED:
            self.numbers, self.ids = Numbers(), Ragged([], np.int32)
        known = len(self.numbers)
        words = [np.fromiter(map(self.numbers.__getitem__, self.split(text)), np.int64) for text in texts]
        self.ids.add(self.encode_words(list(islice(self.numbers, known, None))))
        ids, ends = self.ids.pick(np.concatenate([np.zeros(0, np.int64), *words]))
        return ids, np.concatenate([[0], ends])[np.cumsum(list(map(len, words)), dtype=np.int64)]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """The texts of token ids laid end to end; bytes that are not UTF-8 become replacement characters."""
        found, to = self.spelled.pick(ids)
        cuts = np.concatenate([[0], to])[np.concatenate([[0], ends])].tolist()
        whole = found.tobytes()
        return [whole[a:b].decode("utf-8", "replace") for a, b in pairwise(cuts)]


@functools.lru_cache(maxsize=4)
def codec(content: bytes) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(content)


def blocks(sizes: np.ndarray, most: int = 700_000) -> Iterator[slice]:
    """Slices of consecutive items of about `most` in all, so memory follows the block, not the batch."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // most, prepend=0)) + 1
    yield from (slice(a, b) for a, b in pairwise(np.unique([0, *cuts, len(sizes)]).tolist()))


def vocabulary(spark: SparkSession, path: str | None = None):
    """The vocabulary file's contents, sent once to every executor. `path` may name the file or its folder;
    without it the folder is taken from TOKENIZER_DIR."""
    path = path or os.environ["TOKENIZER_DIR"]
    if os.path.isdir(path):
        path = os.path.join(path, "byte_bpe_50k.json")
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_batch(codec: Codec, texts: pa.Array) -> pa.ListArray:
    """Token ids of each text; none for null and empty texts."""
    texts = texts.fill_null("")
    found, ends = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for some in blocks(pc.binary_length(texts).to_numpy()):
        block, to = codec.encode(texts[some].to_pylist())
        found.append(block)
        ends.append(to + ends[-1][-1])
    return pa.ListArray.from_arrays(np.concatenate(ends).astype(np.int32), np.concatenate(found))


def decode_batch(codec: Codec, ids: pa.ListArray) -> pa.Array:
    """The text that each list of token ids stands for; empty for null and empty lists."""
    flat = ids.flatten().to_numpy()
    sizes = ids.value_lengths().fill_null(0).to_numpy()
    ends, texts = np.concatenate([[0], np.cumsum(sizes)]), [pa.array([], pa.string())]
    for some in blocks(sizes):
        first, last = ends[some.start], ends[some.stop]
        back = codec.decode(flat[first:last], ends[some.start + 1:some.stop + 1] - first)
        texts.append(pa.array(back, pa.string()))
    return pa.concat_arrays(texts)


def encode(df: DataFrame, text: str = "text", into: str = "token_ids", path: str | None = None) -> DataFrame:
    """Add `into`, the token ids (array of int) of the whole text; empty for null and empty texts."""
    content = vocabulary(df.sparkSession, path)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield encode_batch(codec(content.value), batch)

    return df.withColumn(into, ids(text))


def decode(df: DataFrame, ids: str = "token_ids", into: str = "decoded", path: str | None = None) -> DataFrame:
    """Add `into`, the text that token ids stand for; empty for null and empty arrays."""
    content = vocabulary(df.sparkSession, path)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield decode_batch(codec(content.value), batch)

    return df.withColumn(into, text(ids))


def round_trip(df: DataFrame, text: str = "text", into: str = "coded", path: str | None = None) -> DataFrame:
    """Add `into`, a struct of token_ids and the text they decode to (`decoded`).

    The same as `encode` and then `decode`, but one Python process a task does both and the ids cross to it once."""
    content = vocabulary(df.sparkSession, path)

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            ids = encode_batch(codec(content.value), batch)
            yield pa.StructArray.from_arrays([ids, decode_batch(codec(content.value), ids)], ["token_ids", "decoded"])

    return df.withColumn(into, both(text))


def bpe_round_trip_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, and digests of its ids and of the text they decode to."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return round_trip(docs).select("doc_id", "coded.*").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))

"""Find secrets in whole texts by rules, with a trigram index in front of them.

For each rule's regular expression the trigrams that every match must hold are
derived, as alternatives of sets ("all of these, or all of those"). An inverted
index lists, for each needed trigram, the rows whose lower-cased text has it.
Intersecting those lists gives a rule's candidates, and only these are searched with
the expression itself. A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.session import checkpointed

MOST_SPELLINGS = 64
# Up to this many candidates (about 100 bytes each) are sent to every task, so that texts stay where they are.
FEW_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of `pattern` whose `group` has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# Forms of secrets: assigned passwords and keys, cloud access keys, long hexadecimal strings, private key headers,
# and access tokens of a code host and of a chat service.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def spellings(item: tuple) -> set[str] | None:
    """All lower-case strings that one element of a parsed expression matches, or None if there are too many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return joined(value[-1])
    if kind is op.BRANCH:
        found = [joined(branch) for branch in value[1]]
        return None if None in found else set().union(*found)
    if kind is op.MAX_REPEAT and value[:2] == (0, 1):
        found = joined(value[2])
        return None if found is None else found | {""}
    return None


def joined(items) -> set[str] | None:
    """All strings that a sequence of elements matches, or None if there are too many."""
    out = {""}
    for item in items:
        found = spellings(item)
        if found is None or len(out) * len(found) > MOST_SPELLINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternative sets of trigrams, one of which every match's lower-cased text holds; empty if none is mandatory.

    They come from the stretch of the expression whose spellings are all known and whose shortest one is longest."""
    runs: list[set[str]] = [{""}]
    for item in regex_parser.parse(pattern):
        found = spellings(item)
        if found is None:
            runs.append({""})
        elif len(runs[-1]) * len(found) > MOST_SPELLINGS:
            runs.append(found)
        else:
            runs[-1] = {a + b for a in runs[-1] for b in found}
    best = max(runs, key=lambda run: min(map(len, run)))
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in best}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def postings(rows: DataFrame, trigrams: list[str], key: str, text: str = "text") -> DataFrame:
    """The inverted index: (trigram, key) for each of `trigrams` that a row's lower-cased text holds."""
    lowered = rows.select(key, F.lower(text).alias("lowered"))
    held = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select(F.explode(held).alias("trigram"), key)


def candidates(index: DataFrame, rules: tuple[Rule, ...], key: str) -> DataFrame:
    """(key, kinds): rows whose trigrams satisfy the query of at least one rule, with those rules' kinds."""
    terms = [F.struct(F.lit(t).alias("trigram"), F.lit(f"{rule.kind} {i}").alias("choice"),
                      F.lit(rule.kind).alias("kind"), F.lit(len(every)).alias("needed"))
             for rule in rules for i, every in enumerate(trigram_query(rule.pattern)) for t in sorted(every)]
    wanted = index.sparkSession.range(1).select(F.inline(F.array(*terms)))
    met = index.join(F.broadcast(wanted), "trigram").groupBy(key, "choice", "kind", "needed").agg(
        F.size(F.collect_set("trigram")).alias("found")).where("found = needed")
    return met.groupBy(key).agg(F.collect_set("kind").alias("kinds"))


def spans(rule: Rule, number: int, text: str = "text") -> Column:
    """The rule's matches in a text, in order: structs of start, number of the rule, kind and end, in code points."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    none = F.array().cast("array<struct<start:int,number:int,kind:string,end:int>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("number"), F.lit(rule.kind).alias("kind"),
                        end.alias("end"))
        keep = F.coalesce(F.length(part["value"]) >= max(1, rule.least), F.lit(False))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(
            done["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, step, lambda done: done["spans"])).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add `into`: all spans of secrets in the whole text, by start and then in the order of `rules`.

    Null and empty texts have none. Repeated rows are searched like any other; other columns are kept,
    whatever their names, except that `into` is replaced."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for every in query for t in every})
    keyed = docs.select(F.struct("*").alias("row")).withColumn("key", F.xxhash64("row"))
    found = checkpointed(candidates(postings(keyed, trigrams, "key", "row.text"), rules, "key"))
    if found.count() <= FEW_CANDIDATES:
        found = F.broadcast(found)
    none = F.array().cast("array<struct<start:int,number:int,kind:string,end:int>>")
    each = [F.when(F.array_contains("kinds", rule.kind), spans(rule, i, "row.text")).otherwise(none)
            if queries[rule.kind] else spans(rule, i, "row.text") for i, rule in enumerate(rules)]
    return keyed.join(found, "key", "left").select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c != into],
        F.array_sort(reduce(lambda a, b: F.concat(a, b), each)).alias(into))


def redacted(text: str, secrets: str = "secrets", mark: str = "[secret]") -> Column:
    """The text with every span of secrets, overlaps taken together, replaced by `mark`."""

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        fresh = (span["start"] >= done["at"]) | (done["at"] == 0)
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), F.when(
            fresh, F.concat(done["parts"], F.array(gap, F.lit(mark)))).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    done = F.aggregate(secrets, start, step)
    return F.when(F.size(secrets) == 0, F.col(text)).otherwise(F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text))))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the three basic kinds, and all spans."""
    docs = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))

    def listed(found: Column) -> Column:
        return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = ("assign", "access", "hex")
    return docs.select("doc_id", *map(count, basic),
                       F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*basic))), 256).alias("base_sha256"),
                       listed(F.col("secrets")).alias("spans"))

"""Lineup strings to rating slots, as Spark higher-order functions.

A side's lineup is stored as a formation ('4-4-2' or '4 - 4 - 2') and up to
six hyphen-joined rating strings, one per pitch line, line 0 being the
goalkeeper. The expressions below turn them into eleven rating slots without
leaving the JVM:

* both formations must parse as integers, else both sides get no ratings;
* a missing goalkeeper line gives no ratings, an unparsable one 0.0;
* a missing (or empty) outfield line gives as many zeros as the formation
  expects, otherwise its parsable values; a short line gets exactly one 0.0
  at position len // 2; a long line is kept whole;
* the concatenation is cut or zero-padded to eleven slots.

The expressions are SQL text, so a whole side is one expression for Spark to
parse rather than hundreds of client calls. Spark works out an expression anew
wherever a CASE or a lambda names it, so each parsed list is bound to a name by
`transform(array(list), name -> ...)[0]` and parsed once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOTS = 11
OUTFIELD_LINES = 5


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


def formation_sql(column: str) -> str:
    """'4 - 4 - 2' -> [4, 4, 2]; null if missing or any part is not an integer."""
    parts = f"transform(split({column}, '-'), x -> try_cast(trim(x) AS INT))"
    return f"transform(array({parts}), p -> CASE WHEN NOT exists(p, x -> x IS NULL) THEN p END)[0]"


def _both_ok_sql() -> str:
    return f"({formation_sql('team_1_formation')}) IS NOT NULL AND ({formation_sql('team_2_formation')}) IS NOT NULL"


def raw_ratings_sql(prefix: str) -> str:
    """SQL for one side's concatenated ratings before cutting or padding."""
    keeper = f"{prefix}_line_0"
    lines = ", ".join(f"{prefix}_line_{k}" for k in range(1, OUTFIELD_LINES + 1))
    parsed = "filter(transform(split(raw, '-'), p -> try_cast(trim(p) AS DOUBLE)), v -> v IS NOT NULL)"
    line_values = (
        f"CASE WHEN raw IS NULL OR trim(raw) = '' THEN array_repeat(CAST(0.0 AS DOUBLE), n) "
        f"ELSE transform(array({parsed}), found -> CASE WHEN size(found) < n THEN array_insert(found, "
        f"CAST(floor(size(found) / 2) AS INT) + 1, CAST(0.0 AS DOUBLE)) ELSE found END)[0] END"
    )
    outfield = (f"flatten(transform({formation_sql(f'{prefix}_formation')}, "
                f"(n, i) -> transform(array(get(array({lines}), i)), raw -> {line_values})[0]))")
    keeper_value = f"coalesce(try_cast(trim({keeper}) AS DOUBLE), CAST(0.0 AS DOUBLE))"
    return (f"CASE WHEN {_both_ok_sql()} AND NOT {_missing_sql(keeper)} "
            f"THEN concat(array({keeper_value}), {outfield}) END")


def eleven_slots_sql(raw: str) -> str:
    return f"slice(concat({raw}, array_repeat(CAST(0.0 AS DOUBLE), {SLOTS})), 1, {SLOTS})"


def raw_ratings(prefix: str) -> Column:
    return F.expr(raw_ratings_sql(prefix))


def side_slots(prefix: str) -> Column:
    """Eleven rating slots of one side ('team_1' or 'team_2'), or null."""
    return F.expr(eleven_slots_sql(raw_ratings_sql(prefix)))

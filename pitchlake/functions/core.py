"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result codes: 1 home win, 0 draw, 2 away win.
HOME, DRAW, AWAY = 1, 0, 2

# Result labels used by the evaluation reports.
LABELS = ["team_0", "team_1", "team_2"]


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Leading and trailing spaces removed (ids are sometimes padded)."""
    return F.trim(col(c))


def blank_to_null(c: Column | str) -> Column:
    """Empty or blank strings become null."""
    c = col(c)
    return F.when(F.trim(c) != "", c)


def outcome(goals_1: Column | str, goals_2: Column | str) -> Column:
    """1 home win, 0 draw, 2 away win; null when a goal count is missing."""
    g1, g2 = col(goals_1), col(goals_2)
    return (
        F.when(g1 > g2, F.lit(HOME))
        .when(g1 == g2, F.lit(DRAW))
        .when(g1 < g2, F.lit(AWAY))
        .cast("int")
    )


def outcome_label(code: Column | str) -> Column:
    """'team_1', 'team_0', 'team_2' for result codes 1, 0, 2."""
    c = col(code)
    return F.when(c.isNotNull(), F.concat(F.lit("team_"), c.cast("string")))


def margin_label(a: Column | str, b: Column | str, margin: Column | float) -> Column:
    """Home if a exceeds b by more than the margin, away if b exceeds a, else draw."""
    a, b = col(a), col(b)
    m = margin if isinstance(margin, Column) else F.lit(float(margin))
    return (
        F.when(a > b + m, F.lit("team_1"))
        .when(a + m < b, F.lit("team_2"))
        .when(a.isNotNull() & b.isNotNull(), F.lit("team_0"))
    )


def positive_or_null(c: Column | str) -> Column:
    """Prices that are not greater than 0 (sentinels 0 and -1) become null."""
    c = col(c)
    return F.when(c > 0, c)






def parse_percent(c: Column | str) -> Column:
    """'55%' -> 55.0; spaces and the percent sign removed, unparsable text null."""
    cleaned = F.regexp_replace(col(c), r"[%\s]", "")
    return F.when(cleaned != "", cleaned).try_cast("double")


_DMY = r"^(\d{2})\.(\d{2})\.(\d{4}) (\d{2}):(\d{2})$"
_ISO = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})$"


def _make_ntz(y, mo, d, h, mi, s) -> Column:
    return F.try_make_timestamp_ntz(
        y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
        h.try_cast("int"), mi.try_cast("int"), s.try_cast("decimal(8,6)"),
    )


def parse_kickoff(c: Column | str) -> Column:
    """Kick-off text to timestamp_ntz.

    Day-first `dd.MM.yyyy HH:mm` as scraped, else ISO `yyyy-MM-dd HH:mm:ss` as
    re-read files write it, else null. Built from the parsed fields so that it
    never depends on the session time zone.
    """
    c = col(c)

    def g(pattern: str, i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    dmy = F.when(
        c.rlike(_DMY),
        _make_ntz(g(_DMY, 3), g(_DMY, 2), g(_DMY, 1), g(_DMY, 4), g(_DMY, 5), F.lit("0")),
    )
    iso = F.when(
        c.rlike(_ISO),
        _make_ntz(g(_ISO, 1), g(_ISO, 2), g(_ISO, 3), g(_ISO, 4), g(_ISO, 5), g(_ISO, 6)),
    )
    return F.coalesce(dmy, iso)




def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def count_non_null_sql(columns: list[str]) -> str:
    """SQL text counting the non-null columns of a row.

    Wide expressions are passed to Spark as one SQL string: building them
    call by call from Python costs a round trip per node.
    """
    terms = [f"CAST({quoted(c)} IS NOT NULL AS INT)" for c in columns]
    return " + ".join(terms) if terms else "0"


"""Regular expressions for the fetched match and listing pages.

The pages are machine-generated markup, so elements are found by their tag
and class tokens with Java regular expressions evaluated inside Spark; no
page is parsed in Python. Class tests match whole class tokens, since some
class names are prefixes of others (`lf__formation` and `lf__formationAway`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` worked out once per row however often `use` names it.

    Spark repeats an expression wherever it is named inside a lambda or a branch; a page would be searched again for
    each of its elements."""
    return F.transform(F.array(value), use)[0]


def has_class(name: str) -> str:
    """Lookahead: the tag being matched has class token `name`."""
    return f'(?=[^>]*\\bclass="(?:[^"]*\\s)?{name}(?:\\s[^"]*)?")'


def open_tag(tag: str, cls: str) -> str:
    """An opening `tag` whose class list holds `cls`."""
    return f"<{tag}{has_class(cls)}[^>]*>"


def strip_tags(c: Column) -> Column:
    """Text content: tags removed, common entities decoded, trimmed."""
    text = F.regexp_replace(c, "<[^>]*>", "")
    for entity, char in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"),
                         ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.trim(text)


def split_after(c: Column, opening: str) -> Column:
    """Fragments following each match of `opening` (text before the first is dropped)."""
    return once(F.split(c, opening), lambda parts: F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))))


def first_text(c: Column, pattern: str) -> Column:
    """Group 1 of the first match, or null when there is none. `pattern` never matches an empty text, nor does it look
    beyond its match, so `c` is searched once and the group is read from the match alone."""
    return once(F.regexp_extract(c, pattern, 0), lambda found: F.when(found != "", F.regexp_extract(found, pattern, 1)))


# Kick-off text: the class-less div inside div.duelParticipant__startTime.
KICKOFF = open_tag("div", "duelParticipant__startTime") + r'\s*<div(?:\s+class="\s*")?\s*>([^<]*)</div>'
# Competition: span.tournamentHeader__country (inner markup removed later).
COMPETITION = open_tag("span", "tournamentHeader__country") + r"(.*?)</span>"
HOME_NAME = (open_tag("div", "duelParticipant__home") + r"\s*" + open_tag("a", "participant__participantName")
             + r"([^<]*)</a>")
AWAY_NAME = (open_tag("div", "duelParticipant__away") + r"\s*" + open_tag("a", "participant__participantName")
             + r"([^<]*)</a>")
# Score: first and third span of div.detailScore__wrapper.
SCORE = (open_tag("div", "detailScore__wrapper") + r"\s*<span[^>]*>([^<]*)</span>\s*<span[^>]*>[^<]*</span>"
         r"\s*<span[^>]*>([^<]*)</span>")

STAT_ROW = open_tag("div", "wcl-row_OFViZ")
STAT_VALUE = r'<strong(?=[^>]*data-testid="(?:wcl-scores-simpleText1|wcl-scores-simpleText-01)")[^>]*>([^<]*)</strong>'
STAT_LABEL = r'<(\w+)(?=[^>]*data-testid="wcl-statistics-category")[^>]*>(.*?)</\1>'

FORMATION_SPAN = ("<span" + has_class("wcl-overline_rOFfd") + has_class("wcl-scores-overline-02_n9EXm")
                  + has_class("wcl-cell_LDXJM") + r"[^>]*>([^<]*)</span>")

SECTION_START = r'(?=<div[^>]*\bclass="(?:[^"]*\s)?lf__formation(?:\s[^"]*)?")'
AWAY_SECTION = r'^<div[^>]*\bclass="(?:[^"]*\s)?lf__formationAway(?:\s[^"]*)?"'
LINE = open_tag("div", "lf__line")
RATING = r'<span(?=[^>]*data-testid="(?:wcl-scores-caption-03|wcl-scores-caption1)")[^>]*>([^<]*)</span>'

ODDS_ROW = open_tag("div", "ui-table__row")
BOOKMAKER = "<a" + has_class("prematchLink") + r'[^>]*\btitle="([^"]*)"'
ODD_LINK = "<a" + has_class("oddsCell__odd") + r"[^>]*>([^<]*)</a>"
ANY_ODD_LINK = "<a" + r'(?=[^>]*\bclass="(?:[^"]*\s)?oddsCell__(?:odd|noOddsCell)(?:\s[^"]*)?")' + r"[^>]*>([^<]*)</a>"
ODD_CELL = (r'<(a|span)(?=[^>]*\bclass="(?:[^"]*\s)?oddsCell__(?:odd|noOddsCell)(?:\s[^"]*)?")[^>]*>'
            r"[^<]*</(?:a|span)>")
LINE_VALUE_NEW = "<span" + has_class("wcl-oddsValue_Fc9sZ") + r"[^>]*>([^<]*)</span>"
LINE_VALUE_OLD = "<span" + has_class("oddsCell__noOddsCell") + r"[^>]*>([^<]*)</span>"

LISTED_ID = r'<div id="g_1_([^"]*)"'

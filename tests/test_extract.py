"""The regex extractors agree with an independent DOM walk (the standard
library's html.parser) over every fetched page of a test scale."""

from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from pitchlake.operators import extract
from pitchlake.sources import tables
from pitchlake.streaming import jobs as streams
from tests.conftest import data_dir

VOID = {"img", "meta", "br", "input", "link", "hr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def text(self):
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()


class Tree(HTMLParser):
    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.root = Node("root", [], None)
        self.cur = self.root
        self.feed(html or "")

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def find(node, tag=None, cls=None, testid=None):
    return [n for n in node.walk() if (tag is None or n.tag == tag) and (cls is None or cls in n.classes())
            and (testid is None or n.attrs.get("data-testid") in testid)]


def latest(pages, tab):
    best = {}
    for p in pages:
        if p["tab"] == tab:
            key = (p["fetched_at"], p["fetch_id"])
            if p["match_id"] not in best or key > best[p["match_id"]][0]:
                best[p["match_id"]] = (key, p)
    return {m: v[1] for m, v in best.items()}


def num(text):
    try:
        return float(text.strip())
    except ValueError:
        return None


def one_x_two(html):
    rows = []
    for row in find(Tree(html).root, "div", "ui-table__row"):
        links = [a for a in find(row, "a", "prematchLink")]
        cells = [a for a in find(row, "a") if {"oddsCell__odd", "oddsCell__noOddsCell"} & set(a.classes())]
        if links and "Typerix" in links[0].attrs.get("title", "") and len(cells) >= 3:
            rows.append(tuple(num(c.text()) for c in cells[:3]))
    return rows[-1] if rows else None


def double_chance(html):
    rows = []
    for row in find(Tree(html).root, "div", "ui-table__row"):
        links = find(row, "a", "prematchLink")
        if links and "Typerix" in links[0].attrs.get("title", ""):
            cells = [n for n in row.walk() if n.tag in ("a", "span")
                     and {"oddsCell__odd", "oddsCell__noOddsCell"} & set(n.classes())]
            vals = []
            for i in range(3):
                if i < len(cells) and cells[i].tag == "a":
                    vals.append(num(cells[i].text()))
                else:
                    vals.append(0.0)
            rows.append(tuple(vals))
    return rows[-1] if rows else None


def line_ratings(html):
    root = Tree(html).root
    out = {}
    sections = find(root, "div", "lf__formation")
    home = [s for s in sections if "lf__formationAway" not in s.classes()]
    away = find(root, "div", "lf__formationAway")
    for side, secs in ((1, home), (2, away)):
        if not secs:
            continue
        for i, line in enumerate(find(secs[0], "div", "lf__line")):
            vals = []
            for player in find(line, "div", "lf__player"):
                spans = find(player, "span", testid={"wcl-scores-caption-03", "wcl-scores-caption1"})
                if spans:
                    vals.append(spans[0].text().strip())
            out[(side, i)] = "-".join(vals)
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def pages(spark, request):
    df = tables.match_pages(spark, data_dir(request.param))
    return df, [r.asDict() for r in df.collect()], request.param


def test_1x2(spark, pages):
    df, rows, scale = pages
    want = {m: one_x_two(p["html"]) for m, p in latest(rows, "1x2").items()}
    want = {m: v for m, v in want.items() if v is not None}
    got = {r.match_id: (r.bet_1, r.bet_x, r.bet_2) for r in extract.extract_1x2_odds(df).collect()}
    assert got == want
    streamed = {r.match_id: (r.bet_1, r.bet_x, r.bet_2)
                for r in streams.stream_1x2_upsert_job(spark, data_dir(scale)).collect()}
    assert streamed == want


def test_double_chance(pages):
    df, rows, scale = pages
    want = {m: double_chance(p["html"]) for m, p in latest(rows, "double_chance").items()}
    want = {m: v for m, v in want.items() if v is not None}
    got = {r.match_id: (r.bet_1x, r.bet_12, r.bet_x2) for r in extract.extract_double_chance_odds(df).collect()}
    assert got == want


def test_line_ratings(pages):
    df, rows, scale = pages
    want = {}
    for m, p in latest(rows, "lineups").items():
        for (side, line), text in line_ratings(p["html"]).items():
            want[(m, side, line)] = text
    got = {(r.match_id, r.side, r.line): r.ratings for r in extract.extract_line_ratings(df).collect()}
    assert got == want


def test_header(pages):
    df, rows, scale = pages
    got = {r.fetch_id: r for r in extract.extract_header(df).collect()}
    for p in rows:
        root = Tree(p["html"]).root
        comp = find(root, "span", "tournamentHeader__country")
        if p["fetch_id"] in got:
            r = got[p["fetch_id"]]
            text = comp[0].text().strip()
            assert r.country == text.split(":")[0].strip()
            assert r.league == text.split(":")[-1].split("-")[0].strip()
            home = find(find(root, "div", "duelParticipant__home")[0], "a", "participant__participantName")
            assert r.team_1 == home[0].text().strip()
        else:
            tokens = comp[0].text().split(":")[-1].split("-")[-1].split() if comp else []
            complete = bool(comp) and any(t.isdigit() for t in tokens) and find(root, "div", "detailScore__wrapper")
            assert not complete or not find(root, "div", "duelParticipant__startTime")


LABELS = extract.STAT_LABELS


def stats(html):
    out = {}
    for row in find(Tree(html).root, "div", "wcl-row_OFViZ"):
        values = [s.text().strip() for s in find(row, "strong",
                                                testid={"wcl-scores-simpleText1", "wcl-scores-simpleText-01"})]
        labels = [n for n in row.walk() if n.attrs.get("data-testid") == "wcl-statistics-category"]
        label = labels[0].text().strip() if labels else ""
        if label in LABELS and len(values) in (2, 3):
            out[LABELS[label]] = (values[0], values[1] if len(values) == 2 else values[2])
    return out


def formations(html):
    spans = [s.text().strip() for s in find(Tree(html).root, "span")
             if {"wcl-overline_rOFfd", "wcl-scores-overline-02_n9EXm", "wcl-cell_LDXJM"} <= set(s.classes())]
    if len(spans) < 2:
        return None
    import re
    if re.fullmatch(r"\d+(\s*-\s*\d+)+", spans[1]):
        return spans[0], spans[1]
    return (spans[0], spans[2]) if len(spans) >= 3 else None


def line_prices(html):
    out = {}
    for row in find(Tree(html).root, "div", "ui-table__row"):
        links = find(row, "a", "prematchLink")
        if not links or "Typerix" not in links[0].attrs.get("title", ""):
            continue
        new = find(row, "span", "wcl-oddsValue_Fc9sZ")
        old = find(row, "span", "oddsCell__noOddsCell")
        span = new[0] if new else (old[0] if old else None)
        if span is None:
            continue
        prices = [num(a.text()) for a in find(row, "a", "oddsCell__odd")]
        p1 = prices[0] if len(prices) > 0 and prices[0] is not None else -1.0
        p2 = prices[1] if len(prices) > 1 and prices[1] is not None else -1.0
        out[span.text().strip()] = (p1, p2)
    return out


def test_stats(pages):
    df, rows, scale = pages
    want = {(m, k): v for m, p in latest(rows, "stats").items() for k, v in stats(p["html"]).items()}
    got = {(r.match_id, r.stat): (r.home, r.away) for r in extract.extract_stats(df).collect()}
    assert got == want


def test_formations(pages):
    df, rows, scale = pages
    want = {m: formations(p["html"]) for m, p in latest(rows, "lineups").items()}
    want = {m: v for m, v in want.items() if v is not None}
    got = {r.match_id: (r.formation_1, r.formation_2) for r in extract.extract_formations(df).collect()}
    assert got == want


def test_totals_and_handicap(pages):
    df, rows, scale = pages
    for tab, job, cols in (("totals", extract.extract_total_odds, ("over", "under")),
                           ("handicap", extract.extract_handicap_odds, ("odds_1", "odds_2"))):
        want = {(m, line): v for m, p in latest(rows, tab).items() for line, v in line_prices(p["html"]).items()}
        got = {(r.match_id, r.line): (r[cols[0]], r[cols[1]]) for r in job(df).collect()}
        assert got == want, tab


def test_each_page_is_searched_once_per_element(spark):
    """Naming a page's rows inside a lambda would search the page again for each of them."""
    page = F.col("html")
    for found, element in ((extract.line_odds(page), "ui-table__row"), (extract.stat_values(page), "wcl-row_OFViZ"),
                           (extract.formation_pair(page), "wcl-overline_rOFfd"), (extract.line_ratings(page), "lf__formation("),
                           (extract.double_chance_prices(page), "ui-table__row"), (extract.one_x_two_cells(page), "ui-table__row")):
        assert str(found).count(element) == 1


def test_header_search_reads_the_page_once_per_part(spark):
    """Five parts: kick-off, competition, both teams and the score. What derives from a part reads that part alone."""
    assert str(extract.header_fields(F.col("whole_page"))).count("whole_page") == 5

"""Page jobs on small pages built by the tests (all names are made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fletch.operators import brackets as br
from fletch.operators import games as gm
from fletch.operators import page_structure as ps
from fletch.sources.html import parse_page, parsed_pages

T0 = dt.datetime(2024, 1, 1)


def pages_df(spark, rows):
    data = [(pid, url, site, T0 + dt.timedelta(minutes=pid), html) for pid, url, site, html in rows]
    return spark.createDataFrame(data, "page_id bigint, url string, site string, fetched_at timestamp, html string")


def parsed(spark, rows):
    return ps.with_title(parsed_pages(pages_df(spark, rows)))


def test_parser_closes_open_paragraphs_and_skips_script_markup():
    page = parse_page("<p>one<p>two<b>x<table><tr><td>1</table><script>var s='<a href=x>';</script>")
    nodes = [n for n in page["nodes"] if n["tag"] != "#text"]
    assert [n["tag"] for n in nodes] == ["p", "p", "b", "table", "tr", "td", "script"]
    assert nodes[3]["parent_ord"] == 0  # the table is not inside the open paragraph
    assert page["links"] == [] and page["runs"] == ["one", "two", "x", "1"]


def test_text_is_stored_once_and_elements_hold_intervals():
    page = parse_page("<div>a<p>b <i>c</i></p><br>d</div>e")
    assert page["runs"] == ["a", "b ", "c", "\x1e", "d", "e"]
    spans = {n["tag"]: (n["node_ord"], n["last_node"], n["text_from"], n["text_to"])
             for n in page["nodes"] if n["tag"] != "#text"}
    assert spans == {"div": (1, 8, 0, 5), "p": (3, 6, 1, 3), "i": (5, 6, 2, 3), "br": (7, 7, 3, 3)}


def test_absurd_spans_stay_small():
    page = parse_page("<table><tr><td colspan=1000000000 rowspan=99999999999>a</td><td>b</td></tr></table>")
    assert [(c["col"], len(c["cols"]), c["last_row"]) for c in page["cells"]] == [(1, 1000, 1), (1001, 1, 1)]


def test_page_metadata_title_rules(spark):
    pages = parsed(spark, [
        (1, "https://w.example/a", "wiki", "<h1 id='firstHeading'> A&amp;B </h1><title>T</title>"),
        (2, "https://w.example/b", "wiki", "<h1 id='firstHeading'></h1><h1>Second</h1>"),
        (3, "https://w.example/c", "wiki", "<title>Only title</title>"),
        (4, "https://w.example/d", "wiki", "<p>nothing</p>"),
    ])
    got = {r.page_id: (r.title, r.base_url) for r in ps.page_metadata(pages).collect()}
    assert got == {1: ("A&B", "https://w.example/a"), 2: ("", "https://w.example/b"),
                   3: ("Only title", "https://w.example/c"), 4: ("Unknown title", "https://w.example/d")}


def test_page_links_resolve_against_page_url(spark):
    pages = parsed(spark, [(1, "https://w.example/wiki/Page", "wiki",
                              "<a href='/wiki/X' title='X'>x</a><a href='#top'>t</a><a>none</a>"
                              "<!-- <a href='/c'>c</a> -->")])
    got = [(r.link_ord, r.href, r.abs_url) for r in
           ps.page_links(pages).orderBy("link_ord").collect()]
    assert got == [(1, "/wiki/X", "https://w.example/wiki/X"), (2, "#top", "https://w.example/wiki/Page#top"),
                   (3, None, None)]


SPANNED = """<table>
<tr><th colspan="2">Head</th><th>C</th></tr>
<tr><td rowspan="2">a</td><td>b</td><td rowspan="5">c</td></tr>
<tr><td colspan="x">d</td><td>e</td></tr>
</table>"""


def test_table_cells_expand_spans(spark):
    pages = parsed(spark, [(1, "u", "wiki", SPANNED)])
    cells = ps.table_cells(pages)
    grid = {(r.row, r.col): (r.text, r.is_origin) for r in cells.collect()}
    assert grid == {
        (1, 1): ("Head", True), (1, 2): ("Head", False), (1, 3): ("C", True),
        (2, 1): ("a", True), (2, 2): ("b", True), (2, 3): ("c", True),
        (3, 1): ("a", False), (3, 2): ("d", True), (3, 3): ("c", False), (3, 4): ("e", True)}


def test_table_records_unique_headers_and_padding(spark):
    html = ("<table><tr><th>Name</th><th>Name</th><th></th></tr>"
            "<tr><td>x</td><td>y</td><td>z</td><td>w</td></tr><tr><td>p</td></tr></table>")
    pages = parsed(spark, [(1, "u", "wiki", html)])
    recs = ps.table_records(ps.table_cells(pages))
    got = sorted((r.data_row, r.col, r.header, r.value) for r in recs.collect())
    assert got == [(1, 1, "Name", "x"), (1, 2, "Name_2", "y"), (1, 3, "column_3", "z"), (1, 4, "column_4", "w"),
                   (2, 1, "Name", "p"), (2, 2, "Name_2", None), (2, 3, "column_3", None),
                   (2, 4, "column_4", None)]


ARTICLE = """<div class="mw-parser-output"><p>Lead text</p>
<div class="mw-heading mw-heading2"><h2 id="A">Alpha</h2><span>[edit]</span></div><p>a1</p>
<h3><span class="mw-headline" id="B">Beta</span>[edit]</h3><p>b1<br>b2</p>
<h2 id="C">Gamma</h2><ul><li>x</li><li>y</li></ul></div>"""


def test_outline_and_section_text(spark):
    pages = parsed(spark, [(1, "u", "wiki", ARTICLE)])
    blocks = ps.page_blocks(pages)
    outline = {r.block_ord: (r.is_heading, r.level, r.title, r.section_ord)
               for r in ps.page_outline(blocks).collect()}
    assert outline == {0: (False, 1, "Lead", None), 1: (False, None, None, 0), 2: (True, 2, "Alpha", 0),
                       3: (False, None, None, 2), 4: (True, 3, "Beta", 2), 5: (False, None, None, 4),
                       6: (True, 2, "Gamma", 0), 7: (False, None, None, 6)}
    wanted = spark.createDataFrame([("Alpha",), ("Beta",), ("Missing",)], "heading string")
    text = {r.heading: (r.block_count, r.text)
            for r in ps.section_text(blocks, ps.section_bounds(blocks, wanted)).collect()}
    assert text == {"Alpha": (3, "a1\nBeta[edit]\nb1\nb2"), "Beta": (1, "b1\nb2")}


TILE_PAGE = """<div class="card active"><p class="label">Recurve Men Individual</p><button>View Fixtures</button></div>
<div class="card"><p></p><h3>Mixed</h3><button>Details</button></div>
<div class="flex gap-4 m-4 w-100"><div><div>Quarter Final</div></div><div><div>Final</div></div></div>
<div class="m-4 flex gap-4"><div>
 <div class="event-tile"><div class="line-clamp-2">Ana Rey (North)</div><div class="score">6</div>
   <div class="team"><p>South</p></div><span class="elimination-span-fixed-height">Bo Li</span><div class="score">4(19)</div></div>
 <div class="event-tile"><div class="team"><p>East</p></div><div class="score">5</div>
   <div class="team"><p>West</p></div><div class="score"></div></div>
</div><div><div class="event-tile"><div class="line-clamp-2">Ana Rey (North)</div><div class="score">7</div></div></div></div>
<div class="m-4 flex gap-4"><div><div class="event-tile"><div class="team"><p>South</p></div><div class="score">6</div>
<div class="team"><p>East</p></div><div class="score">2</div></div></div></div>"""


def test_cards_tiles_and_round_labels(spark):
    pages = parsed(spark, [(1, "https://g.example/events/1/elimination", "games", TILE_PAGE)])
    cards = [(r.card_index, r.label, r.active) for r in gm.event_cards(pages).collect()]
    assert cards == [(0, "Recurve Men Individual", True)]
    tiles = gm.match_tiles(pages)
    got = {(r.bracket_ord, r.col_ord, r.tile_ord): (r.name_a, r.state_a, r.score_a, r.name_b, r.state_b, r.score_b)
           for r in tiles.collect()}
    assert got == {(1, 1, 1): ("Ana Rey", "North", "6", "Bo Li", "South", "4(19)"),
                   (1, 1, 2): (None, "East", "5", None, "West", ""),
                   (1, 2, 1): ("Ana Rey", "North", "7", None, None, None),
                   (2, 1, 1): (None, "South", "6", None, "East", "2")}
    rounds = {(r.bracket_ord, r.col_ord): r.round_name
              for r in gm.label_tile_rounds(tiles, gm.round_labels(pages)).collect()}
    assert rounds == {(1, 1): "Quarter Final", (1, 2): "Final", (2, 1): "Bronze"}


def test_athlete_name_reasons(spark):
    rows = [("Eastland", c) for c in ["BYE", "12 (3)", "Eastland Team", "Al", "Ana Rey", "", "eastland", "N/A"]]
    df = spark.createDataFrame(rows, "state string, candidate string")
    got = {r.candidate: r.reason for r in gm.filter_athlete_names(df).collect()}
    assert got == {"BYE": "placeholder", "12 (3)": "numeric", "Eastland Team": "team_label", "Al": "short",
                   "Ana Rey": None, "": "empty", "eastland": "state", "N/A": "placeholder"}


def test_column_roles_from_headers(spark):
    headers = spark.createDataFrame([(1, 1, i + 1, h) for i, h in enumerate(["Rank", "Team Name", "State", "Points",
                                                                            "Total"])],
                                    "page_id bigint, table_ord int, col int, header string")
    got = [r.role for r in gm.column_roles(headers).orderBy("col").collect()]
    assert got == ["other", "athlete", "state", "other", "score"]


BRACKET = """<h1 id="firstHeading">Cup – Men's individual</h1><div class="mw-parser-output">
<h2 id="Competition_bracket">Competition bracket</h2>
<table><tr><th colspan="3">Round 1</th><th colspan="3">Final</th></tr>
<tr><td>1</td><td><b>Ana</b></td><td>6</td><td rowspan="2">1</td><td rowspan="2">Ana</td><td rowspan="2">5 9</td></tr>
<tr><td>2</td><td>Bo</td><td>4</td></tr>
<tr><td>3</td><td>Cy</td><td>5</td><td rowspan="2">4</td><td rowspan="2">Di</td><td rowspan="2">5 X</td></tr>
<tr><td>4</td><td>Di</td><td>6</td></tr></table>
<h2 id="Other">Other</h2><table><tr><td>1</td><td>x</td><td>1</td></tr></table></div>"""


def test_seeded_bracket_pairs_rounds_and_rejects_odd_rounds(spark):
    odd = BRACKET.replace("<tr><td>4</td><td>Di</td><td>6</td></tr>", "")
    pages = parsed(spark, [(1, "u1", "wiki", BRACKET), (2, "u2", "wiki", odd)])
    titles = ps.page_metadata(pages).select("page_id", F.col("title").alias("event_title"))
    matches, rejects = br.seeded_matches(ps.table_cells(pages), ps.page_blocks(pages), titles)
    got = sorted((r.page_id, r.round, r.match_ord, r.player_a, r.player_b, r.winner) for r in matches.collect())
    assert got == [(1, "Final", 1, "Ana", "Di", "Di"), (1, "Round 1", 1, "Ana", "Bo", "Ana"),
                   (1, "Round 1", 2, "Cy", "Di", "Di")]
    assert [r.page_id for r in rejects.collect()] == [2]


def test_text_bracket_fills_plan_and_rejects_short_sections(spark):
    lines = ["Round of 16"] + [f"{i} Team{chr(64 + i)} {6 if i % 2 else 2} 5{'+' if i == 3 else ''}"
                              for i in range(1, 25)] + ["The figure in italics is the seed."]
    body = "<br>".join(lines)
    html = (f"<h1 id='firstHeading'>Cup – Men's team</h1><div class='mw-parser-output'>"
            f"<h2 id='Competition_bracket'>Competition bracket</h2><div class='bracket-text'>{body}</div></div>")
    short = html.replace("Cup – Men's team", "Cup – Women's team").replace("<br>".join(lines[13:25]), "")
    pages = parsed(spark, [(1, "u1", "wiki", html), (2, "u2", "wiki", short)])
    blocks = ps.page_blocks(pages)
    meta = ps.page_metadata(pages)
    kinds = meta.select("page_id", br.page_kind(F.col("title")).alias("kind"))
    entries = br.text_entries(br.text_lines(blocks, br.bracket_texts(pages)), kinds)
    matches, rejects = br.text_matches(entries, br.plan_table(spark),
                                       meta.select("page_id", F.col("title").alias("event_title")))
    got = sorted((r.match_ord, r.round_name, r.player_a, r.player_b, r.winner)
                 for r in matches.where("page_id = 1").collect())
    assert len(got) == 12
    assert got[0] == (1, "Round of 16", "TeamA", "TeamB", "TeamA")
    assert got[-1] == (12, "Gold medal match", "TeamW", "TeamX", "TeamW")
    assert [r.page_id for r in rejects.collect()] == [2]
    assert matches.where("page_id = 2").count() == 0


FINALS = """<h1 id="firstHeading">Cup – Women's individual</h1><div class="mw-parser-output">
<h2 id="Competition_bracket">Competition bracket</h2>
<table><tr><th colspan="3">Semifinals</th><th colspan="3">Gold medal match</th></tr>
<tr><td>1</td><td>Ana</td><td>6</td><td rowspan="2">1</td><td rowspan="2">Ana</td><td rowspan="2">7</td></tr>
<tr><td>4</td><td>Di</td><td>2</td></tr>
<tr><td>2</td><td>Bo</td><td>6</td><td rowspan="2">2</td><td rowspan="2">Bo</td><td rowspan="2">3</td></tr>
<tr><td>3</td><td>Cy</td><td>4</td></tr>
<tr><td></td><td></td><td></td><td colspan="3">Bronze medal match</td></tr>
<tr><td></td><td></td><td></td><td>4</td><td>Di</td><td>6</td></tr>
<tr><td></td><td></td><td></td><td>3</td><td>Cy</td><td>5</td></tr></table></div>"""


def test_finals_table_tells_bronze_from_gold(spark):
    pages = parsed(spark, [(1, "u1", "wiki", FINALS)])
    pairs, rejects = br.entry_pairs(br.seeded_entries(ps.table_cells(pages), br.bracket_tables(ps.page_blocks(pages))))
    got = sorted((r.round, r.player_a, r.player_b) for r in pairs.collect())
    assert got == [("Bronze medal match", "Di", "Cy"), ("Gold medal match", "Ana", "Bo"),
                   ("Semifinals", "Ana", "Di"), ("Semifinals", "Bo", "Cy")]
    assert rejects.count() == 0


def test_cells_hold_marks_and_links_of_tables_inside_them(spark):
    pages = parsed(spark, [(1, "u", "wiki", "<table><tr><td>a<table><tr><td><b>in</b> <a href='/x'>ner</a></td></tr></table></td>"
                                            "<td>b</td></tr></table>")])
    got = sorted((r.table_ord, r.col, r.text, r.bold, r.links) for r in ps.table_cells(pages).collect())
    assert got == [(1, 1, "ain ner", True, ["/x"]), (1, 2, "b", False, []), (2, 1, "in ner", True, ["/x"])]


def test_stacked_header_rows_are_joined_on_request(spark):
    html = ("<table><tr><th rowspan='2'>Name</th><th colspan='2'>Score</th></tr><tr><th>First</th><th>Second</th></tr>"
            "<tr><td>Ana</td><td>1</td><td>2</td></tr><tr><th>Total</th><td>3</td><td>4</td></tr></table>")
    cells = ps.table_cells(parsed(spark, [(1, "u", "wiki", html)]))
    headers = lambda **how: [r.header for r in ps.table_headers(cells, **how).orderBy("col").collect()]
    assert headers() == ["Name", "Score", "Score_2"]
    assert headers(stacked=True) == ["Name", "Score First", "Score Second"]
    assert {r.value for r in ps.table_records(cells, stacked=True).where("header = 'Score First'").collect()} == {"1", "3"}


def test_block_profile(spark):
    html = ("<div class='mw-parser-output'><p class='a b c d'>" + "word " * 30 + "</p><ul><li>x</li><li>y</li><b>z</b></ul>"
            "<table><caption> The  cap </caption><tr><td>1</td></tr></table><style>x</style><div>" + "<i></i>" * 8 + "</div></div>")
    got = [tuple(r)[1:] for r in ps.block_profile(parsed(spark, [(1, "u", "wiki", html)])).orderBy("block_ord").collect()]
    assert got == [(1, "p", None, ["a", "b", "c"], ("word " * 30)[:87].rstrip() + "...", None, None, None),
                   (2, "ul", None, [], None, 2, None, "li, li, b"), (3, "table", None, [], None, None, "The cap", "caption, tr"),
                   (5, "div", None, [], None, None, None, "i, i, i, i, i, i, +2 more")]


def test_pages_of_one_task_are_parsed_by_many(spark):
    from pyspark.sql import functions as F

    from fletch.sources.html import parsed_pages

    # a wide scan whose pages all lie in one part
    pages = spark.range(200).select(F.col("id").alias("page_id"), F.lit("<p>a</p>").alias("html")).repartition(20, F.lit(1))
    parsed = parsed_pages(pages).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in parsed.groupBy("task").count().collect()]
    assert sum(sizes) == 200 and len(sizes) > 8 and max(sizes) < 50


@pytest.mark.parametrize("html", [
    "<!DOCTYPE html><!-- a - b --><div class='x y' id=\"i\">a &amp; b<br/><a href=/p?q&amp;r title>t</a></div>",
    "<TABLE><tr><td colspan=2 rowspan='2'>1<td><b>2</b><tr><th>3</TABLE><style a>p { }</style>end",
    "<ul><li>one<li>two</ul><p>1 < 2 <!-- a -- b --> <i x = 'y'>z</i></p></ p>",
    "<div><script>'<p>' </ script><p>in</p></script>out</div><a href=x/>link<a b='c'd>&lt",
    "<p>cut <b title='off",
])
def test_plain_markup_is_read_as_the_standard_parser_reads_it(html):
    from fletch.sources.html import _Collector

    standard = _Collector()
    standard.feed(html)
    standard.close()
    quick = _Collector()
    quick.read(html)
    assert quick.parts() == standard.parts()


def test_plain_pages_do_without_the_standard_parser(monkeypatch):
    from html.parser import HTMLParser

    monkeypatch.delattr(HTMLParser, "goahead")
    page = parse_page("<!-- c --><title>T</title><script>if (a < b) {}</script><table><tr><td id=x>1</td></tr></table>")
    assert page["runs"] == ["T", "1"] and [c["col"] for c in page["cells"]] == [1]


def test_plain_pages_are_read_many_at_once(spark):
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    from fletch.sources.html import PARSED
    from fletch.sources.plain_html import plain_parts

    plain = ["<!DOCTYPE html><!-- a - b --><title>T &amp; U</title><script>var x = '<div>';</script><div class='x y' id=i> a<br/>b</div>",
             "", "<table><tr><th rowspan=2>1</th><td colspan=2><a href='/p' title=t><b>2</b></a></td></tr><tr><td> <table><tr><td>3"
             "</td></tr></table></td></tr></table><td>4</td><TABLE><TR><TD>5</td></tr></table>end",
             "<ul><li><p>a</p><ul><li>b</li></ul></li><li>c</li></ul><hr><style></style>"]
    odd = ["<p>a<p>b", "<p><div>a</div></p>", "a < b", "<i><b>a</i></b>", "<script>'</ script>", "<div/>", "<li><b><li>a</li></b></li>",
           "</p>", "<p><hr></p>", "<!-- a > b -->c", "<a title='>'>b</a>", "<script>a</style></script>"]
    pages = [page for pair in zip(odd, plain) for page in pair] + odd[len(plain):]
    found, parts = plain_parts(pages, [f.type for f in to_arrow_schema(StructType.fromDDL(PARSED))])
    assert [pages[i] for i in found] == plain
    names = ("runs", "nodes", "links", "cells")
    assert [dict(zip(names, row)) for row in zip(*[p.to_pylist() for p in parts])] == [parse_page(html) for html in plain]
    # the others are read one by one
    rows = parsed(spark, [(i, "u", "wiki", html) for i, html in enumerate(pages)]).collect()
    assert {r.page_id: (r.runs, [n.last_node for n in r.nodes]) for r in rows} == {
        i: (page["runs"], [n["last_node"] for n in page["nodes"]]) for i, page in enumerate(map(parse_page, pages))}


def stored(spark, folder, rows):
    pages_df(spark, rows).write.parquet(f"{folder}/stored_pages.parquet")
    return str(folder)


def test_a_job_parses_the_pages_of_its_own_site(spark, tmp_path, monkeypatch):
    from fletch import session
    from fletch.plans.page_jobs import site_pages

    monkeypatch.setattr(session, "_SHARED", {})
    folder = stored(spark, tmp_path, [(1, "https://w.example/a", "wiki", "<p>a"), (2, "https://g.example/b", "games", "<p>b"),
                                      (3, "https://o.example/c", "else", "<p>c"), (4, "https://o.example/d", None, "<p>d")])
    assert [r.page_id for r in site_pages(spark, folder, "games").collect()] == [2]
    assert [spark.read.parquet(path).count() for path in session._SHARED.values()] == [1]
    assert sorted(r.page_id for r in site_pages(spark, folder).collect()) == [1, 2, 3, 4]


def test_event_pages_are_paired_without_reading_their_markup(spark, tmp_path):
    from fletch.plans.games_jobs import pair_event_pages

    event = "https://g.example/sports/archery/1/events/1/"
    pairs = pair_event_pages(spark, stored(spark, tmp_path, [
        (1, event + "leaderboard", "games", "<p>old"), (2, event + "leaderboard", "games", "<p>new"),
        (3, event + "elimination", "games", "<p>b"), (4, "https://w.example/leaderboard", "wiki", "<p>c")]))
    assert [(r.leaderboard_page_id, r.bracket_page_id) for r in pairs.collect()] == [(2, 3)]
    assert "html" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_a_task_parses_few_pages_of_a_large_table(spark):
    from pyspark.sql import functions as F

    from fletch.sources.html import TASK_PAGES, parsed_pages

    pages = spark.range(30_000).select(F.col("id").alias("page_id"), F.lit("<p>a</p>").alias("html")).repartition(16)
    parsed = parsed_pages(pages).withColumn("task", F.spark_partition_id())
    sizes = [r["count"] for r in parsed.groupBy("task").count().collect()]
    assert sum(sizes) == 30_000 and max(sizes) < 1.3 * TASK_PAGES

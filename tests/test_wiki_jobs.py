"""Wiki jobs on a small championship (all names are made up)."""

import datetime as dt

import pytest

from fletch.operators import brackets as br
from fletch.plans import page_jobs, wiki_jobs

SITE = "https://w.example/wiki/"


def page(title, body):
    return f"<h1 id='firstHeading'>{title}</h1><div class='mw-parser-output'>{body}</div>"


def table(*rows):
    return "<table>" + "".join("<tr>" + "".join(r) + "</tr>" for r in rows) + "</table>"


def td(*texts):
    return [f"<td>{t}</td>" for t in texts]


def th(*texts):
    return [f"<th>{t}</th>" for t in texts]


def link(event, text=None):
    return f'<a href="/wiki/Cup_–_{event.replace(" ", "_")}" title="Cup – {event}">{text or event}</a>'


OVERVIEW = page("Cup", "<p>" + link("Mixed team") + "</p><h2 id='Competition_schedule'>Schedule</h2>" + table(
    th("Date", "Event"), td("1 May", link("Women's team")), td("2 May", link("Men's individual")),
    td("3 May", link("Men's individual", "again")), td("4 May", link("Men's individual qualification")))
    + "<h2>Notes</h2>" + link("Women's individual"))
INDIVIDUAL = page("Cup – Men's individual", "<h2 id='Ranking_round'>Ranking round</h2>" + table(th("Archer", "Nation"), td("Ana", "North"))
                  + "<h2 id='Competition_bracket'>Bracket</h2><h3>Section 1</h3><table></table><h4>Finals</h4><table></table>"
                  + "<h2>See also</h2><table></table>")
STACKED = page("Cup – Women's team", "<h2 id='Qualification_round'>Qualification</h2>" + table(
    th("Rank", "Team", "Score"), td("1", "North (NOR)", "2000"), td("", "Ana", "670"), td("M", "Bo", "660"), td("Cy", "650"),
    td("2", "South", "1900"), td("W", "Di", "640")))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("wiki")
    made = [("Cup", OVERVIEW), ("Cup_–_Men's_individual", INDIVIDUAL), ("Cup_–_Women's_team", STACKED),
            ("Cup_–_Juniors", page("2022 Asian Games – Juniors", "<h2 id='Knockout_round'>Knockout</h2>"))]
    rows = [(i, SITE + url, "wiki", dt.datetime(2025, 5, 1), html) for i, (url, html) in enumerate(made, 1)]
    spark.createDataFrame(rows, "page_id long, url string, site string, fetched_at timestamp, html string") \
        .write.parquet(str(folder / "stored_pages.parquet"))
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_pages_are_routed_by_title(spark, base):
    assert rows(page_jobs.route_pages(spark, base), "page_id", "route", "reason", "last_score_cell") == [
        (1, "overview", None, False), (2, "individual", None, False), (3, "team", None, False),
        (4, "reject", "unknown event type", True)]


def test_section_tables_and_missing_sections(spark, base):
    assert rows(wiki_jobs.locate_section_tables(spark, base), "page_id", "table_ord", "role", "heading_id", "section") == [
        (2, 1, "ranking", "Ranking_round", None), (2, 2, "bracket", "Competition_bracket", "Section 1"),
        (2, 3, "bracket", "Competition_bracket", "Finals"), (3, 1, "ranking", "Qualification_round", None)]
    assert rows(wiki_jobs.missing_sections(spark, base), "page_id", "reason") == [
        (3, "no bracket section"), (4, "no ranking section")]


def test_events_are_visited_by_priority(spark, base):
    assert [tuple(r) for r in wiki_jobs.order_events(spark, base).orderBy("visit_ord")
            .select("event_title", "priority").collect()] == [
        ("Cup – Men's individual", 1), ("Cup – Men's individual qualification", 1), ("Cup – Women's team", 4)]


def test_event_links_of_the_schedule_win(spark, base):
    assert rows(wiki_jobs.filter_event_links(spark, base), "link_ord", "event_title", "in_schedule") == [
        (1, "Cup – Women's team", True), (2, "Cup – Men's individual", True)]


def test_stacked_team_rosters(spark, base):
    assert rows(wiki_jobs.team_rosters(spark, base), "page_id", "layout", "team", "members") == [
        (3, "stacked", "North", ["Ana", "Bo", "Cy"]), (3, "stacked", "South", ["Di"])]


def test_wide_gaps_split_bracket_lines(spark):
    blocks = spark.createDataFrame([(1, 1, 1, 1, None, None)], "page_id long, block_ord int, node_ord int, last_node int, "
                                   "heading_level int, heading_text string")
    texts = spark.createDataFrame([(1, 1, "1 Ana (NOR) 6   2 Bo (SOU) 4\x1e3 Cy  (EAS) 1")], "page_id long, node_ord int, text string")
    assert [r.line for r in br.text_lines(blocks, texts).collect()] == ["1 Ana (NOR) 6", "2 Bo (SOU) 4", "3 Cy (EAS) 1"]

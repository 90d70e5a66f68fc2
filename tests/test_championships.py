"""Championship matches and checks over all sources, on small made-up pages and
rows."""

import datetime as dt
import itertools

from fletch.operators import brackets as br
from fletch.operators import registry as reg
from fletch.plans import wiki_jobs
from fletch.plans.combined_jobs import MATCH_COLUMNS, combine_matches

SITE = "https://w.example/wiki/"


def page(title, body):
    return f"<h1 id='firstHeading'>{title}</h1><div class='mw-parser-output'>{body}</div>"


def table(*rows):
    return "<table>" + "".join(f"<tr>{r}</tr>" for r in rows) + "</table>"


def cells(*texts, tag="td", more=""):
    return "".join(f"<{tag}{more}>{t}</{tag}>" for t in texts)


SCHEDULE = "<h2 id='Competition_schedule'>Schedule</h2>" + table(
    cells("Date", "Event", tag="th"),
    *[cells("1 May", f'<a href="/wiki/Cup_–_{e}" title="Cup – {e}">{e}</a>')
      for e in ("Men's_individual", "Women's_team", "Mixed_team")])
# no seeds, labels that stand again, totals before the ends, a country in parentheses
INDIVIDUAL = "<h2 id='Ranking_round'>Ranking round</h2>" + table(
    cells("Rank", "Archer", "Nation", tag="th"), cells("1", "Ana", "North"), cells("2", "Bo", "South"), cells("3", "Cy", "East")) \
    + "<h2 id='Competition_bracket'>Bracket</h2>" + table(
    cells("Semi-finals", "Gold medal match", tag="th", more=" colspan=4"),
    cells("", "<b>Ana</b>", "6", "28") + cells("", "Ana", "5 9", "27", more=" rowspan=2"), cells("", "Bo", "4", "29"),
    cells("Semi-finals", tag="th", more=" colspan=4"),
    cells("", "Cy", "1", "28") + cells("", "<b>Di (WES)</b>", "5 10", "30", more=" rowspan=2"), cells("", "Di (WES)", "7", "29"),
    cells("", more=" colspan=5") + cells("Bronze medal match", more=" colspan=4"),
    cells("", more=" colspan=5") + cells("3", "Cy", "6", "20"), cells("", more=" colspan=5") + cells("2", "", "0", "20"))
TEAM = "<h2 id='Ranking_round'>Ranking round</h2>" + table(
    cells("Rank", "Team", "Archers", "Score", tag="th"), cells("1", "North (NOR)", "Ana<br>Eve<br>Flo", "2000"),
    cells("2", "South", "Bo<br>Gus<br>Hal", "1990")) + "<h2 id='Competition_bracket'>Bracket</h2>" + table(
    cells("Final", tag="th", more=" colspan=3"), cells("1", "North (NOR)", "3"), cells("2", "South", "5"))


def test_championship_matches_of_all_kinds(spark, tmp_path):
    now = dt.datetime(2025, 5, 1)
    odd = "<h2 id='Competition_bracket'>Bracket</h2>" + table(cells("Final", tag="th", more=" colspan=3"), cells("1", "Lone", "3"))
    spark.createDataFrame([(1, SITE + "Cup", "wiki", now, page("Cup", SCHEDULE)),
                           (2, SITE + "Cup_–_Men's_individual", "wiki", now, page("Cup – Men's individual", INDIVIDUAL))],
                          "page_id long, url string, site string, fetched_at timestamp, html string") \
        .write.parquet(str(tmp_path / "stored_pages.parquet"))
    spark.createDataFrame([(3, SITE + "Cup_–_Women's_team", now, page("Cup – Women's team", TEAM)),
                           (4, SITE + "Cup_–_Mixed_team", now, page("Cup – Mixed team", odd))],
                          "page_id long, url string, fetched_at timestamp, html string") \
        .write.parquet(str(tmp_path / "event_pages.parquet"))
    got = {(r.page_id, r["round"], r.match_ord): r for r in wiki_jobs.championship_matches(spark, str(tmp_path)).collect()}
    assert {k: (r.player_a, r.country_a, r.score_a, r.player_b, r.country_b, r.score_b, r.winner) for k, r in got.items()} == {
        (2, "Semi-finals", 1): ("Ana", "North", "6", "Bo", "South", "4", "Ana"),
        (2, "Semi-finals", 2): ("Cy", "East", "1", "Di (WES)", "WES", "7", "Di (WES)"),
        (2, "Gold medal match", 1): ("Ana", "North", "5 9", "Di (WES)", "WES", "5 10", "Di (WES)"),
        (2, "Bronze medal match", 1): ("Cy", "East", "6", None, None, "0", "Cy"),
        (3, "Final", 1): ("North (NOR)", "North", "3", "South", "South", "5", "South")}
    final = got[3, "Final", 1]
    assert (final.roster_a, final.roster_b) == ("Ana / Eve / Flo", "Bo / Gus / Hal")
    assert {r.championship_url for r in got.values()} == {SITE + "Cup"}
    assert [r.page_id for r in wiki_jobs.championship_rejects(spark, str(tmp_path)).collect()] == [4]


def test_bracket_breaks(spark):
    rows = [("1/4 eliminations", "A", "B", "a"), ("Quarterfinals", "C", "D", "b"), ("Semi-finals", "A", "C", "a"),
            ("Semi-finals", "E", None, None), ("Final", "A", "E", "a"), ("Bronze medal match", "C", "X", "a"),
            ("First round", "Q", "R", "a")]
    matches = spark.createDataFrame([("u", "e", *r) for r in rows], "championship_url string, event_title string, "
                                    "round string, player_a string, player_b string, winner_side string")
    got = sorted((r.problem, r.stage, r.player) for r in br.bracket_breaks(matches).collect())
    assert got == [("bronze", 3, "X"), ("missing", 8, "D"), ("not_won", 4, "C"), ("not_won", 4, "E")]


def test_bracket_breaks_send_no_table_of_players_to_every_task(spark, tmp_path, capsys):
    # repeated names make a small file of many players
    spark.range(20_000).selectExpr("'u' || id % 500 championship_url", "'e' event_title", "'Final' round", "'A' || id player_a",
                                   "'B' player_b", "'a' winner_side").write.parquet(str(tmp_path / "matches"))
    br.bracket_breaks(spark.read.parquet(str(tmp_path / "matches"))).explain()
    assert "Broadcast" not in capsys.readouterr().out


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_equal_a_full_comparison(spark):
    listed = ["".join(p) for n in range(1, 5) for p in itertools.product("AÉ", repeat=n)] + ["ANNA LINDGREN", "ANNE LINDGREN", "BO"]
    names = ["ANA LINDGRN", "XANNA LINDGREN", "NNA LINDGRENS", "AB", "Z", "QQQQQ", "ÉAXÉAA", "A" * 5000]
    found = {tuple(r) for r in reg.close_names(spark.createDataFrame([(n,) for n in names], "name string"),
                                              spark.createDataFrame([(n,) for n in listed], "name string")).collect()}
    expected = set()
    for name in names:
        near = {x: edits(name, x) for x in listed if abs(len(x) - len(name)) < 3}
        least = min(near.values(), default=9)
        expected |= {(name, x, d) for x, d in near.items() if d == least <= 2}
    assert found == expected


def test_combined_matches_have_standard_labels(spark):
    aliases = spark.createDataFrame([("event", "RM", "Recurve Men"), ("round", "R1", "One"), ("round", "R1", "Two")],
                                    "kind string, raw string, canonical string")
    row = lambda *v: spark.createDataFrame([v], ", ".join(f"{c} string" for c in MATCH_COLUMNS))
    got = combine_matches({"api": row("Cup", " RM ", "R1", "A", "5", " ", "", "A"), "export": row("Cup", "RM", " Final", "A", "5", "B", "6", None)},
                          aliases).orderBy("source").collect()
    assert [tuple(r) for r in got] == [("api", "Cup", "Recurve Men", "R1", "A", "5", None, None, "A"),
                                       ("export", "Cup", "Recurve Men", "Final", "A", "5", "B", "6", None)]

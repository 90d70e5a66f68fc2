"""Games-site jobs on a small championship. Its states, athletes and scores are
made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fletch.operators import games as gm
from fletch.plans import games_jobs as gj

SITE = "https://g.example/sports/archery/cup/events/"


def card(label):
    return f'<h2>Cup</h2><div class="card active"><p>{label}</p><button>View Fixtures</button></div>'


def board(*rows, head="<th>Rank</th><th>Name</th><th>State</th><th>Total</th>"):
    return f"<table><tr>{head}</tr>" + "".join(
        "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>" for row in rows) + "</table>"


def tile(*sides):
    return '<div class="event-tile">' + "".join(
        f'<div class="team"><p>{state}</p></div><div class="score">{score}</div>' for state, score in sides) + "</div>"


def bracket(*tiles):
    return ('<div class="flex gap-4 m-4 w-100"><div>Final</div></div><div class="m-4 flex gap-4"><div>'
            + "".join(tiles) + "</div></div>")


NO_STATES = "<table><tr><th>Rank</th><th>Remarks</th></tr><tr><td>1</td><td>x</td></tr></table>"
ONLY_HEADERS = "<table><tr><th>Team Name</th><th>Points</th></tr></table>"
GRID = '<div class="row">' + "".join(f'<div class="col-sm-2">{c}</div>' for c in ("1", "7", "Gil Hart", "West", "99")) + "</div>"
PAGES = [
    ("1/leaderboard", 0, card("Recurve Men Individual") + board((1, "Old Row", "East", 1))),
    ("1/leaderboard", 5, card("Recurve Men Individual") + board(
        (1, "Ana Rey", "East", 670), (2, "Bo Lind / BYE", "East", 660), (3, "Cy Ode", "West", 650), (4, "East Team", "East", 1),
        (5, "", "North", 640))),
    ("2/leaderboard", 0, card("Recurve Men Individual II") + board((1, "Cy Ode", "West", 9), (2, "Di Pell", "West", 8)) + ONLY_HEADERS),
    ("3/leaderboard", 0, card("Recurve Men Team") + board((1, "Eve Orr", "West", 1900), (2, "-", "South", 1800))),
    ("3/elimination", 0, card("Recurve Men Team") + bracket(tile(("East", "6"), ("West", "2")), tile(("South", "5"), ("South", "")))),
    ("4/leaderboard", 0, card("Compound Women Team") + NO_STATES + GRID),
]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("games")
    rows = [(i, SITE + url, "games", dt.datetime(2025, 5, 1 + day), html) for i, (url, day, html) in enumerate(PAGES, 1)]
    spark.createDataFrame(rows, "page_id long, url string, site string, fetched_at timestamp, html string") \
        .write.parquet(str(folder / "stored_pages.parquet"))
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_leaderboards_keep_valid_names_of_current_pages(spark, base):
    found = rows(gj.leaderboards(spark, base).where("page_id = 2"), "row_ord", "name_ord", "event_name", "state_name",
                 "player_name", "score")
    event = "Recurve Men Individual"
    assert found == [(1, 1, event, "East", "Ana Rey", "670"), (2, 1, event, "East", "Bo Lind", "660"),
                     (3, 1, event, "West", "Cy Ode", "650"), (4, 1, event, "East", "", "1"), (5, 1, event, "North", "", "640")]
    assert {r.page_id for r in gj.leaderboards(spark, base).collect()} == {2, 3, 4}


def test_column_roles_cover_tables_without_rows_or_states(spark, base):
    roles = rows(gj.infer_column_roles(spark, base).where("page_id in (3, 6)"), "page_id", "table_ord", "header", "role")
    assert roles == [(3, 1, "Name", "athlete"), (3, 1, "Rank", "other"), (3, 1, "State", "state"), (3, 1, "Total", "score"),
                     (3, 2, "Points", "score"), (3, 2, "Team Name", "state"), (6, 1, "Rank", "skip"), (6, 1, "Remarks", "skip")]


def test_rosters(spark, base):
    assert rows(gj.collect_rosters(spark, base), "page_id", "state_key", "members") == [
        (2, "east", ["Ana Rey", "Bo Lind"]), (2, "west", ["Cy Ode"]), (3, "west", ["Cy Ode", "Di Pell"]), (4, "west", ["Eve Orr"])]
    assert rows(gj.merge_rosters(spark, base), "championship", "category", "state_key", "event_no", "members") == [
        ("cup", "recurve men", "east", 1, ["Ana Rey", "Bo Lind"]), ("cup", "recurve men", "west", 1, ["Cy Ode"]),
        ("cup", "recurve men", "west", 2, ["Cy Ode", "Di Pell"]), ("cup", "recurve men", "west", 3, ["Cy Ode", "Di Pell", "Eve Orr"])]
    assert rows(gj.derive_rosters(spark, base), "page_id", "state_key", "members") == [
        (4, "east", ["Ana Rey", "Bo Lind"]), (4, "west", ["Cy Ode"])]
    assert rows(gj.resolve_rosters(spark, base), "page_id", "state_key", "roster_source", "display") == [
        (4, "east", "derived", "Ana Rey / Bo Lind"), (4, "west", "own", "Eve Orr")]


def test_known_rosters_stand_in_for_categories_without_data(spark, base):
    known = spark.createDataFrame([("Women Team", "North", ["Nobody"]), ("compound women TEAM", "North & Co", ["Ida", "Joy"]),
                                   ("recurve men team", "East", ["Not used"])], "event string, state string, members array<string>")
    found = rows(gj.resolve_rosters(spark, base, known).where("page_id != 4"), "page_id", "state_key", "roster_source", "display")
    assert found == [(6, "north co", "known", "Ida / Joy")]
    assert gj.resolve_rosters(spark, base, known).where("page_id = 4").count() == 2


def test_merged_rosters_follow_event_numbers(spark):
    made = spark.createDataFrame([("c", "k", "s", 5, 1, ["B", "C"]), ("c", "k", "s", 2, 9, ["A", "B"]), ("c", "k", "s", 5, 0, ["D"]),
                                  ("c", "k", "t", 5, 0, ["A"])],
                                 "championship string, category string, state_key string, event_no int, page_id long, members array<string>")
    assert rows(gm.merge_rosters(made), "state_key", "event_no", "members") == [
        ("s", 2, ["A", "B"]), ("s", 5, ["A", "B", "D", "C"]), ("t", 5, ["A"])]


def test_tile_matches_take_rosters_and_need_both_scores(spark, base):
    found = rows(gj.tile_matches(spark, base), "championship_name", "event", "round", "player_a", "state_a", "player_b", "winner")
    assert found == [("Cup", "Recurve Men Team", "Final", "Ana Rey / Bo Lind", "East", "Eve Orr", "Ana Rey / Bo Lind"),
                     ("Cup", "Recurve Men Team", "Final", "South", "South", "South", None)]
    assert gj.attach_rosters(spark, base).count() == 2


def test_pages_of_an_event_are_paired(spark, base):
    assert rows(gj.pair_event_pages(spark, base), "leaderboard_page_id", "bracket_page_id") == [(2, None), (3, None), (4, 5), (6, None)]
    assert rows(gj.div_grid_rows(spark, base), "page_id", "row_ord", "player_name", "state_name", "score") == [
        (6, 1, "Gil Hart", "West", "99")]


def test_event_classes(spark, base):
    assert set(rows(gj.classify_events(spark, base), "label", "is_team", "discipline", "gender")) == {
        ("Compound Women Team", True, "compound", "women"), ("Recurve Men Individual", False, "recurve", "men"),
        ("Recurve Men Individual II", False, "recurve", "men"), ("Recurve Men Team", True, "recurve", "men")}


def test_exported_tables_count_those_without_rows(spark, base):
    tables = gj.export_event_tables(spark, base)
    assert {r.table_name for r in tables.collect()} == {
        "01-recurve-men-individual", "02-recurve-men-individual-ii-table-1", "03-recurve-men-team", "04-compound-women-team"}
    assert tables.where("page_id = 3").count() == 8 and tables.where(F.input_file_name().contains("table_name=03-")).count() == 8

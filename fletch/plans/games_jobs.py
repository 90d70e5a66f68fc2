"""Jobs over games-site pages: event cards, leaderboards, rosters and
bracket tiles, from stored leaderboard and bracket pages."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fletch.functions.text import lookup_key
from fletch.operators import games as gm
from fletch.operators import page_structure as ps
from fletch.plans.page_jobs import latest_addresses, site_pages
from fletch.session import checkpoint_dir, materialize, path_status, table_path
from fletch.sources.html import first_of, parsed_pages, shown_text
from fletch.sources.sinks import write_parquet


def event_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event cards that open fixtures, with index, label and active flag."""
    return gm.event_cards(site_pages(spark, base_dir, "games")).drop("node_ord")


def classify_events(spark: SparkSession, base_dir: str) -> DataFrame:
    cards = gm.event_cards(site_pages(spark, base_dir, "games"))
    return gm.event_classes(cards)


def pair_event_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each leaderboard page with the bracket page of the same event. Their
    addresses tell, so no page is parsed."""
    return gm.pair_event_pages(latest_addresses(spark, base_dir, "games"))


def match_tiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bracket tiles with the name, state and score of both sides."""
    return gm.match_tiles(site_pages(spark, base_dir, "games"))


def label_tile_rounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The round that each bracket tile belongs to."""
    pages = site_pages(spark, base_dir, "games")
    return gm.label_tile_rounds(gm.match_tiles(pages), gm.round_labels(pages))


def leaderboard_pages(pages: DataFrame) -> DataFrame:
    """Games-site leaderboard pages (path ending /leaderboard, no stage)."""
    pages = gm.with_url_fields(pages.where(F.col("site") == "games"))
    return pages.where(F.col("path").endswith("/leaderboard") & F.col("stage").isNull())


_BOARDS: dict = {}


def _boards(spark, base_dir) -> "Boards":
    """The leaderboard pages' shared tables, built once per data folder and
    application (they are written tables, so later jobs only read them)."""
    key = (spark.sparkContext.applicationId, base_dir,
           path_status(spark, table_path(base_dir, "stored_pages")).get("modified"))
    if key not in _BOARDS:
        _BOARDS[key] = Boards(leaderboard_pages(site_pages(spark, base_dir, "games", True)))
    return _BOARDS[key]


def div_grid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athletes of leaderboards that are laid out without a table."""
    pages = gm.with_url_fields(site_pages(spark, base_dir, "games", True)).where(F.col("path").endswith("/leaderboard"))
    return gm.div_grid_rows(pages, gm.active_labels(gm.event_cards(pages)))


class Boards:
    """Parsed leaderboard pages with their events, column headers and checked
    athlete-name candidates. The candidates feed the leaderboard, roster and tile
    jobs and are written once."""

    def __init__(self, pages: DataFrame):
        events = gm.active_labels(gm.event_cards(pages))
        classes = gm.classify_events(F.col("event_name"))
        self.info = materialize(pages.select("page_id", "championship", "event_no").join(events, "page_id", "left")
                                .select("*", *[v.alias(k) for k, v in classes.items()]), "page-info")
        self.events = self.info.where(F.col("event_name").isNotNull()).select("page_id", "event_name")
        cells = materialize(ps.table_cells(pages), "board-cells")
        self.headers = materialize(ps.table_headers(cells), "board-headers")
        roles = gm.column_roles(self.headers, fallback_athletes=False, exclude_metric=False)
        self.checked = materialize(gm.filter_athlete_names(gm.athlete_candidates(ps.table_records(cells), roles)),
                                   "name-candidates")


def infer_column_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every column of every leaderboard table holds, from its header."""
    return gm.column_roles(_boards(spark, base_dir).headers)


def filter_athlete_names(spark: SparkSession, base_dir: str) -> DataFrame:
    b = _boards(spark, base_dir)
    rows = b.checked.select("page_id", "table_ord", "data_row").distinct().withColumn(
        "row_ord", F.row_number().over(Window.partitionBy("page_id").orderBy("table_ord", "data_row")).cast("int"))
    out = b.checked.join(rows, ["page_id", "table_ord", "data_row"])
    return out.select("page_id", "row_ord", "cand_ord", "candidate", "state", "valid", "reason")


def leaderboards(spark: SparkSession, base_dir: str) -> DataFrame:
    """One leaderboard table for all events: event, state, athlete, score. The
    table is written and then read back."""
    b = _boards(spark, base_dir)
    return materialize(gm.leaderboard_rows(b.checked, b.events), "leaderboards")


def leaderboard_table(pages: DataFrame) -> DataFrame:
    """Leaderboard rows of the given stored leaderboard pages."""
    parsed = materialize(parsed_pages(pages), "parsed-pages")
    b = Boards(parsed)
    return gm.leaderboard_rows(b.checked, b.events)


def collect_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The athletes that each leaderboard page lists for each state."""
    return gm.collect_rosters(_boards(spark, base_dir).checked)


def _rosters_with_info(b: Boards) -> DataFrame:
    return gm.collect_rosters(b.checked).join(b.info, "page_id")


def merge_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rosters accumulated per championship, category and state over the
    events up to each event number, distinct by exact name."""
    return gm.merge_rosters(_rosters_with_info(_boards(spark, base_dir)))


def _derived(b: Boards) -> DataFrame:
    r = _rosters_with_info(b)
    sources = r.where(F.lower(F.col("event_name")).contains("individual") & F.col("discipline").isNotNull())
    teams = b.info.where(F.col("is_team") & F.col("discipline").isNotNull())
    s = sources.select("championship", "discipline", F.col("gender").alias("s_gender"),
                       F.col("event_no").alias("s_no"), "state_key", "state_name", "members")
    t = teams.select(F.col("page_id").alias("t_page"), "championship", "discipline",
                     F.col("gender").alias("t_gender"), F.col("event_no").alias("t_no"))
    j = t.join(s, ["championship", "discipline"]).where(F.col("s_no") <= F.col("t_no"))
    plain = j.where((F.col("t_gender") != "mixed") & (F.col("s_gender") == F.col("t_gender")))
    plain = plain.groupBy("t_page", "state_key").agg(
        F.min(F.struct("s_no", "members", "state_name")).alias("b")).select(
        "t_page", "state_key", F.slice("b.members", 1, 3).alias("members"), F.col("b.state_name").alias("state_name"))
    mixed = j.where((F.col("t_gender") == "mixed") & F.col("s_gender").isin("men", "women"))
    mixed = mixed.groupBy("t_page", "state_key").agg(
        F.min(F.when(F.col("s_gender") == "men", F.struct("s_no", "members", "state_name"))).alias("m"),
        F.min(F.when(F.col("s_gender") == "women", F.struct("s_no", "members", "state_name"))).alias("w"))
    mixed = mixed.select("t_page", "state_key",
                         F.filter(F.array(F.get("m.members", 0), F.get("w.members", 0)),
                                  lambda x: x.isNotNull()).alias("members"),
                         F.coalesce("m.state_name", "w.state_name").alias("state_name"))
    out = plain.unionByName(mixed).where(F.size("members") > 0)
    return out.withColumnRenamed("t_page", "page_id")


def derive_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    return _derived(_boards(spark, base_dir)).select("page_id", "state_key", "members")


def _resolved(b: Boards, known: DataFrame | None = None) -> DataFrame:
    teams = b.info.where("is_team").select("page_id")
    own = gm.collect_rosters(b.checked).join(teams, "page_id", "left_semi").select(
        "page_id", "state_key", F.col("state_name").alias("own_state"), F.col("members").alias("own"))
    derived = _derived(b).join(teams, "page_id", "left_semi").select(
        "page_id", "state_key", F.col("state_name").alias("d_state"), F.col("members").alias("derived"))
    j = own.join(derived, ["page_id", "state_key"], "full_outer")
    source = (F.when(F.size(F.coalesce("own", F.array())) > 0, F.lit("own"))
               .when(F.size(F.coalesce("derived", F.array())) > 0, F.lit("derived")).otherwise(F.lit("state")))
    display = (F.when(source == "own", F.array_join("own", " / "))
                .when(source == "derived", F.array_join("derived", " / "))
                .otherwise(F.coalesce("own_state", "d_state")))
    out = j.select("page_id", "state_key", source.alias("roster_source"), display.alias("display"))
    if known is None:
        return out
    # known rosters stand in only where no event of the whole category has data
    filled = _rosters_with_info(b).select("championship", "category").union(
        out.where("roster_source != 'state'").join(b.info, "page_id").select("championship", "category")).distinct()
    bare = b.info.where("is_team").join(filled, ["championship", "category"], "left_anti")
    return out.join(bare, "page_id", "left_anti").unionByName(
        gm.known_rosters(bare.select("page_id", "event_name"), known).select(
            "page_id", "state_key", F.lit("known").alias("roster_source"), F.array_join("members", " / ").alias("display")))


def resolve_rosters(spark: SparkSession, base_dir: str, known: DataFrame | None = None) -> DataFrame:
    """The athletes to show for each team of a team event: its own roster, else
    one derived from individual events, else its state. `known` may hold rosters
    (event, state, members) for categories without any data."""
    return _resolved(_boards(spark, base_dir), known)


def event_tables(pages: DataFrame) -> DataFrame:
    """Cells of the data rows of every table of parsed leaderboard pages, with a
    name for each table."""
    pages = pages.where((F.col("query") == "") & F.col("path").rlike("/events/[0-9]+/leaderboard$"))
    events = gm.active_labels(gm.event_cards(pages))
    tables = F.size(F.filter("nodes", lambda n: n["tag"] == "table")).alias("n_tables")
    out = ps.table_records(ps.table_cells(pages)).join(pages.select("page_id", "event_no", tables), "page_id") \
        .join(events, "page_id", "left")
    name = gm.table_slug(F.col("event_no"), F.col("event_name"), F.col("table_ord"), F.col("n_tables"))
    return out.select(name.alias("table_name"), "page_id", F.col("data_row").alias("row_ord"),
                      F.col("col").alias("col_ord"), "header", "value")


def export_event_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every games leaderboard table as a dataset of its own (a folder each,
    below the checkpoint folder); returns the cells written."""
    tables = event_tables(leaderboard_pages(site_pages(spark, base_dir, "games", True)))
    folder = f"{checkpoint_dir(spark)}/event-tables-{uuid.uuid4().hex[:12]}"
    write_parquet(tables, folder, ["table_name"])
    return spark.read.schema(tables.schema).parquet(folder).select(tables.columns)


def tile_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bracket tiles as matches with round names, states, team rosters and
    winners (digit-run rule; both scores must be present)."""
    games = site_pages(spark, base_dir, "games", True)
    pairs = pair_event_pages(spark, base_dir).select(F.col("bracket_page_id").alias("page_id"), "leaderboard_page_id")
    return bracket_matches(games, pairs, _resolved(_boards(spark, base_dir)))


def bracket_matches(pages: DataFrame, pairs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Matches of parsed bracket pages. pairs: page_id and the leaderboard page of
    the same event; rosters: page_id (of the leaderboard), state_key, display."""
    pages = gm.with_url_fields(pages)
    pages = pages.where(F.col("path").endswith("/elimination") | (F.col("stage") == "elimination"))
    tiles = gm.with_round_names(gm.match_tiles(pages), gm.round_labels(pages))
    keys = ["page_id", "bracket_ord", "col_ord", "tile_ord"]
    heading = first_of(F.col("nodes"), lambda n: n["tag"] == "h2")
    names = pages.select("page_id", F.when(heading.isNotNull(), shown_text(heading)).alias("championship_name"))
    t = tiles.join(names, "page_id").join(gm.active_labels(gm.event_cards(pages)), "page_id", "left")
    t = t.where(F.coalesce(F.col("name_a"), F.col("state_a")).isNotNull()
                | F.coalesce(F.col("name_b"), F.col("state_b")).isNotNull()).join(pairs, "page_id", "left")
    for s in ("a", "b"):
        r = rosters.select(F.col("page_id").alias("leaderboard_page_id"),
                           F.col("state_key").alias(f"_k_{s}"), F.col("display").alias(f"_roster_{s}"))
        t = t.withColumn(f"_k_{s}", lookup_key(F.col(f"state_{s}"))).join(r, ["leaderboard_page_id", f"_k_{s}"], "left") \
            .withColumn(f"name_{s}", F.coalesce(f"name_{s}", f"_roster_{s}", f"state_{s}"))
    side = gm.tile_winner(F.col("score_a"), F.col("score_b"))
    return t.select(
        *keys, "championship_name", F.col("event_name").alias("event"), F.col("round_name").alias("round"),
        F.col("name_a").alias("player_a"), "state_a", "score_a", F.col("name_b").alias("player_b"), "state_b",
        "score_b", F.when(side == "a", F.col("name_a")).when(side == "b", F.col("name_b")).alias("winner"),
        F.when(side == "a", F.col("state_a")).when(side == "b", F.col("state_b")).alias("winner_state"))


def attach_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tiles of team events with state labels replaced by resolved rosters; a
    state without one keeps its label."""
    return tile_matches(spark, base_dir).where(gm.classify_events(F.col("event"))["is_team"])

"""Jobs over wiki championship and event pages: located tables, schedules,
event links, ranking countries and bracket matches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.operators import brackets as br
from fletch.operators import page_structure as ps
from fletch.operators import wiki
from fletch.operators.joins import bounded_broadcast
from fletch.operators.matches import marked_winner_side
from fletch.plans.page_jobs import site_pages
from fletch.session import materialize, shared_table, table_path


ALL_PAGES = ("stored_pages", "event_pages")
# Editions whose brackets give the total after the scores of the ends.
TOTAL_LAST_EDITIONS = ("2022 Asian Games", "2022 Meridian Games")


class _Wiki:
    """Parsed wiki pages with their titles, article blocks and table cells; blocks
    and cells are written once and shared by the steps of a job.

    overview chooses overview pages (title without ' – ') or event pages, urls the
    pages with those addresses (event_url)."""

    def __init__(self, spark, base_dir, latest=False, overview=None, tables=("stored_pages",), urls=None):
        # no url is in two tables, so the latest fetch is chosen in each
        pages = reduce(DataFrame.unionByName, [site_pages(spark, base_dir, "wiki", latest, t) for t in tables])
        if overview is not None:
            is_over = ~F.col("title").contains(" – ")
            pages = pages.where(is_over if overview else ~is_over)
        if urls is not None:
            pages = pages.join(bounded_broadcast(urls.select(F.col("event_url").alias("url")).distinct()), "url", "left_semi")
        self.pages = pages
        self.meta = ps.page_metadata(pages)
        self.blocks = materialize(ps.page_blocks(pages), "blocks")
        self._cells = None

    def cells(self):
        if self._cells is None:
            self._cells = materialize(ps.table_cells(self.pages), "table-cells")
        return self._cells


def locate_section_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranking and bracket tables of every wiki page, found by heading ids."""
    w = _Wiki(spark, base_dir)
    return wiki.locate_section_tables(w.blocks, w.pages)[0]


def missing_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejects: event pages without a ranking or a bracket section."""
    w = _Wiki(spark, base_dir, overview=False)
    return wiki.locate_section_tables(w.blocks, w.pages)[1]


def schedule_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each championship's events from the schedule table of its overview."""
    w = _Wiki(spark, base_dir, latest=True, overview=True)
    cells = w.cells()
    return wiki.schedule_events(cells, ps.table_records(cells), w.blocks, w.pages, w.meta)


def order_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return wiki.order_events(schedule_events(spark, base_dir))


def filter_event_links(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _Wiki(spark, base_dir, latest=True, overview=True)
    return wiki.filter_event_links(ps.page_links(w.pages), w.blocks, w.meta)


def athlete_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    w = _Wiki(spark, base_dir, overview=False)
    cells = w.cells()
    located = wiki.locate_section_tables(w.blocks, w.pages)[0]
    ranking = located.where(F.col("role") == "ranking")
    return wiki.athlete_countries(cells, ps.table_records(cells), ranking)


def team_rosters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rosters of the teams of wiki team events, from their ranking tables."""
    w = _Wiki(spark, base_dir, overview=False)
    teams = w.meta.where(F.lower(F.col("title")).contains("team")).select("page_id")
    located = wiki.locate_section_tables(w.blocks, w.pages)[0]
    ranking = located.where(F.col("role") == "ranking").join(teams, "page_id", "left_semi")
    return wiki.team_rosters(ps.table_origin_cells(w.pages), ranking)


def _titles(w: _Wiki) -> DataFrame:
    return w.meta.select("page_id", F.col("title").alias("event_title"))


def seeded_bracket_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches of seeded bracket tables, winners by the shoot-off rule."""
    return _seeded(spark, base_dir)[0]


def seeded_bracket_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _seeded(spark, base_dir)[1]


def _seeded(spark, base_dir):
    w = _Wiki(spark, base_dir, latest=True, overview=False, tables=ALL_PAGES)
    return br.seeded_matches(w.cells(), w.blocks, _titles(w))


def _bracket_text(spark, base_dir):
    w = _Wiki(spark, base_dir, latest=True)
    lines = br.text_lines(w.blocks, br.bracket_texts(w.pages))
    kinds = w.meta.select("page_id", br.page_kind(F.col("title")).alias("kind"))
    entries = br.text_entries(lines, kinds)
    return br.text_matches(entries, br.plan_table(spark), _titles(w))


def text_bracket_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text-form brackets parsed into matches named by the fixed round plans."""
    return _bracket_text(spark, base_dir)[0]


def text_bracket_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    return _bracket_text(spark, base_dir)[1]


NO_PAGE = " (page does not exist)"


def _entry_keys(links, name):
    """Lookup keys of a bracket entry in priority order: its link's href,
    title and text, then the cell text; each as written, then without
    ' (page does not exist)'."""
    link = F.get(links, 0)
    raw = F.array(link["href"], link["title"], link["text"], name)
    return F.filter(F.flatten(F.transform(raw, lambda k: F.array(k, F.replace(k, F.lit(NO_PAGE), F.lit(""))))),
                    lambda k: k.isNotNull() & (k != ""))


def championship_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bracket match of the events scheduled on each championship
    overview. Athletes have the country of the event's ranking table (the first
    lookup key of an entry found there wins) or the one in parentheses after
    their name, teams their roster from that table. A bold side wins, else digit
    runs decide."""
    return _shared(spark, base_dir, "championship-matches", lambda: _championship(spark, base_dir))


def championship_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scheduled event pages left out of championship_matches, with the reason."""
    return br.entry_pairs(_shared(spark, base_dir, "bracket-entries", lambda: _entries(_scheduled(spark, base_dir)[1])))[1]


def _shared(spark, base_dir, label, build):
    return shared_table(spark, label, [table_path(base_dir, t) for t in ALL_PAGES], build)


def _scheduled(spark, base_dir):
    """The events of all championship schedules, and the pages of those events."""
    over = _Wiki(spark, base_dir, latest=True, overview=True, tables=ALL_PAGES)
    records = materialize(ps.table_records(over.cells()), "overview-records")
    events = wiki.schedule_events(over.cells(), records, over.blocks, over.pages, over.meta)
    events = materialize(events.join(over.pages.select("page_id", F.col("url").alias("championship_url")), "page_id"),
                         "scheduled-events")
    return events, _Wiki(spark, base_dir, latest=True, overview=False, tables=ALL_PAGES, urls=events)


def _entries(w: _Wiki) -> DataFrame:
    total_last = w.meta.where(F.col("title").rlike("|".join(TOTAL_LAST_EDITIONS)))
    return br.labelled_entries(w.cells(), br.bracket_tables(w.blocks), total_last)


def _ranking_origin_cells(pages: DataFrame, ranking: DataFrame) -> DataFrame:
    """Source cells of the pages' ranking tables only: the text and links of other
    cells are not put together."""
    chosen = ranking.groupBy("page_id").agg(F.collect_set("table_ord").alias("_tables"))
    cells = F.filter("cells", lambda c: F.array_contains("_tables", c["table_ord"]))
    return ps.table_origin_cells(pages.select("page_id", "runs", "links", "cells").join(chosen, "page_id").withColumn("cells", cells))


def _championship(spark, base_dir):
    events, w = _scheduled(spark, base_dir)
    entries = _shared(spark, base_dir, "bracket-entries", lambda: _entries(w))
    ranking = materialize(wiki.locate_section_tables(w.blocks, w.pages)[0].where(F.col("role") == "ranking"), "ranking-tables")
    # ranking tables are a small part of all tables, and their steps read them often
    ranked = materialize(w.cells().join(ranking.select("page_id", "table_ord"), ["page_id", "table_ord"], "left_semi"),
                         "ranking-cells")
    countries = wiki.athlete_countries(ranked, materialize(ps.table_records(ranked), "ranking-records"), ranking)
    is_team = F.lower(F.col("title")).contains("team")
    rosters = wiki.team_rosters(_ranking_origin_cells(w.pages.where(is_team), ranking), ranking).groupBy("page_id", "team").agg(
        F.array_join(F.min_by("members", "table_ord"), " / ").alias("roster"))
    # what the ranking tables of a page know, as one map for all of its matches
    lookup = lambda rows, key, value: rows.groupBy("page_id").agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias(value))
    matches = br.entry_pairs(entries)[0].join(w.meta.select("page_id", "base_url", is_team.alias("is_team")), "page_id") \
        .join(lookup(countries, "lookup_key", "country"), "page_id", "left").join(lookup(rosters, "team", "roster"), "page_id", "left")
    for side in ("a", "b"):
        player = F.col(f"player_{side}")
        team = F.when(F.col("is_team"), F.regexp_replace(player, r"\s*\([^)]*\)$", ""))
        found = F.filter(F.transform(_entry_keys(F.col(f"links_{side}"), player), lambda k: F.try_element_at("country", k)),
                         lambda c: c.isNotNull())
        code = F.regexp_extract(player, r"\(([^)]*)\)$", 1)
        matches = matches.withColumn(f"roster_{side}", F.try_element_at("roster", team)) \
            .withColumn(f"country_{side}", F.coalesce(team, F.get(found, 0), F.when(code != "", code)))
    matches = matches.withColumn("winner_side", marked_winner_side(
        F.col("bold_a"), F.col("bold_b"), F.col("score_a"), F.col("score_b")))
    of_winner = lambda c: F.when(F.col("winner_side") == "a", F.col(f"{c}_a")).when(F.col("winner_side") == "b", F.col(f"{c}_b"))
    linked = matches.withColumnRenamed("base_url", "event_url").join(
        events.select("championship_url", "championship_name", "event_title", "event_url"), "event_url")
    return linked.select(
        "championship_url", "championship_name", "event_title", "page_id", "table_ord", "round", "match_ord",
        "player_a", "country_a", "roster_a", "score_a", "player_b", "country_b", "roster_b", "score_b", "winner_side",
        of_winner("player").alias("winner"), of_winner("country").alias("winner_country"))


def bracket_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Players of championship brackets who could not have reached their round."""
    return br.bracket_breaks(championship_matches(spark, base_dir))

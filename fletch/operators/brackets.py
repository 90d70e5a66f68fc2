"""Wiki brackets: seeded bracket tables and text-form brackets to matches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletch.functions.scores import shootoff_pair, starred_key
from fletch.functions.text import collapse_ws, strip_ws
from fletch.sources.html import BR, has_class, joined_text

BRACKET_SECTION_IDS = ("Competition_bracket", "Knockout_round", "Elimination_rounds")

# Round plans of text brackets: (section, round, matches) in bracket order.
INDIVIDUAL_PLAN = [(f"Section {k}", r, n) for k in range(1, 5)
                   for r, n in (("Round of 64", 8), ("Round of 32", 4), ("Round of 16", 2), ("Quarter-finals", 1))] + [
    ("Finals", "Semi-finals", 2), ("Finals", "Bronze medal match", 1), ("Finals", "Gold medal match", 1)]
TEAM_PLAN = [("Competition bracket", r, n) for r, n in (
    ("Round of 16", 4), ("Quarter-finals", 4), ("Semi-finals", 2), ("Bronze medal match", 1), ("Gold medal match", 1))]
MIXED_PLAN = [("Competition bracket", "Round of 16", 8)] + TEAM_PLAN[1:]
ROUND_LABELS = sorted({r for _, r, _ in INDIVIDUAL_PLAN + TEAM_PLAN} | {"Quarterfinals", "Semifinals"})
LEGEND_PREFIX = "The figure in italics"


def bracket_tables(blocks: DataFrame) -> DataFrame:
    """Tables after the first bracket heading of each page, up to the next h2;
    table_ord counts them from 1."""
    is_h = F.col("heading_level").isNotNull()
    w_page = Window.partitionBy("page_id")
    b = blocks.withColumn("_start", F.min(F.when(F.col("heading_id").isin(*BRACKET_SECTION_IDS),
                                                  F.col("block_ord"))).over(w_page))
    b = b.withColumn("_end", F.min(F.when(is_h & (F.col("heading_level") <= 2) & (F.col("block_ord") > F.col("_start")),
                                          F.col("block_ord"))).over(w_page))
    t = b.where((F.col("tag") == "table") & (F.col("block_ord") > F.col("_start"))
                & (F.col("_end").isNull() | (F.col("block_ord") < F.col("_end"))))
    t = t.withColumn("table_ord", F.row_number().over(Window.partitionBy("page_id").orderBy("block_ord")).cast("int"))
    return t.select("page_id", F.col("node_ord").alias("table_node"), "table_ord")


BRONZE_LABEL = "Bronze medal match"


def seeded_entries(cells: DataFrame, tables: DataFrame) -> DataFrame:
    """(seed, name, score) entries at each round's start column, with
    repeats of the previous entry (row spans) dropped.

    A 'Bronze medal match' cell below the first row ends the last round; the
    entries below it that start in its first column are the bronze round.
    """
    g = cells.drop("table_ord").join(tables, ["page_id", "table_node"])
    tkeys = ["page_id", "table_ord"]
    w_row = Window.partitionBy(*tkeys, "row").orderBy("col")
    g = (g.withColumn("_n1", F.lead("text", 1).over(w_row)).withColumn("_n2", F.lead("text", 2).over(w_row))
          .withColumn("_left", F.lag("text", 1).over(w_row)))
    first_row = g.where(F.col("row") == 1)
    starts = first_row.where((F.col("text") != "") & (F.col("_left").isNull() | (F.col("text") != F.col("_left"))))
    starts = starts.select(*tkeys, "col", F.col("text").alias("round"),
                           (F.col("col") == F.max("col").over(Window.partitionBy(*tkeys))).alias("_last"))
    label = (g.where((F.col("text") == BRONZE_LABEL) & (F.col("row") > 1)).groupBy(*tkeys)
             .agg(F.min(F.struct("row", "col")).alias("_b")))
    e = g.where(F.col("text").rlike("^[0-9]+$") & (F.col("_n1") != "") & F.col("_n2").rlike("^[0-9]"))
    e = e.join(starts, tkeys + ["col"], "left").join(label, tkeys, "left")
    below = F.coalesce(F.col("row") > F.col("_b.row"), F.lit(False))
    bronze = below & (F.col("col") == F.col("_b.col"))
    e = e.select(*tkeys, F.when(bronze, F.lit(BRONZE_LABEL)).when(~(below & F.col("_last")), F.col("round")).alias("round"),
                 F.when(bronze, -F.col("col")).otherwise(F.col("col")).alias("col"), "row",
                 F.col("text").alias("seed"), F.col("_n1").alias("name"), F.col("_n2").alias("score"))
    e = e.where(F.col("round").isNotNull())
    w_round = Window.partitionBy(*tkeys, "col").orderBy("row")
    prev = F.lag(F.struct("name", "score")).over(w_round)
    e = e.withColumn("_prev", prev).where(~F.struct("name", "score").eqNullSafe(F.col("_prev"))).drop("_prev")
    return e.withColumn("entry_no", F.row_number().over(w_round))


# Texts that name a round wherever they stand in a bracket table.
ROUND_LABEL = (r"(?i)^(round of [0-9]+|1/[0-9]+ eliminations?|quarter-?finals?|semi-?finals?|finals?"
               r"|(gold|bronze) medal match|(first|second|third|preliminary) round)$")


def labelled_entries(cells: DataFrame, tables: DataFrame, total_last: DataFrame) -> DataFrame:
    """Entries of brackets whose round labels span their columns.

    A column belongs to the closest label above, so labels may stand again
    further down and the bronze match may have one of its own. Under a label an
    entry is a seed, which may be missing, a name and one or more scores: the
    total comes first, on the pages in `total_last` last. An entry without a
    name keeps its place with a null name."""
    tkeys = ["page_id", "table_ord"]
    # the windows and groups below all lie within a page, so its cells are brought together once
    g = cells.drop("table_ord").join(tables, ["page_id", "table_node"]).repartition("page_id")
    label = (F.col("text") != "") & ((F.col("row") == 1) | F.col("text").rlike(ROUND_LABEL))
    g = g.withColumn("_first", F.min("col").over(Window.partitionBy(*tkeys, "row", "cell_ord")))
    g = g.withColumn("_label", label).withColumn("_own", F.last(
        F.when(F.col("_label"), F.struct(F.col("row").alias("at"), F.col("_first").alias("col"),
                                         F.col("text").alias("round"))), ignorenulls=True)
        .over(Window.partitionBy(*tkeys, "col").orderBy("row")))
    g = g.where(~F.col("_label") & F.col("_own").isNotNull() & F.col("is_origin"))
    place = F.col("col") - F.col("_own.col")
    scores = F.array_sort(F.collect_list(F.when((place > 1) & (F.col("text") != ""), F.struct("col", "text"))))
    e = g.groupBy(*tkeys, "row", F.col("_own.col").alias("col"), F.col("_own.round").alias("round")).agg(
        F.max(F.when(place == 1, F.col("text"))).alias("name"), scores.alias("_scores"),
        F.max(F.when(place > 0, F.col("bold"))).alias("bold"),
        F.max_by("link_info", F.when(place == 1, F.lit(1))).alias("links"))
    # without a name cell of its own the row only continues or pads other cells
    e = e.where(F.col("name").isNotNull() & ((F.col("name") != "") | (F.size("_scores") > 0)))
    e = e.join(total_last.select("page_id", F.lit(True).alias("_total_last")), "page_id", "left")
    score = F.when(F.col("_total_last"), F.try_element_at("_scores", F.lit(-1))["text"]) \
        .otherwise(F.get("_scores", F.lit(0))["text"])
    return e.select(*tkeys, "round", "col", "row", F.when(F.col("name") != "", F.col("name")).alias("name"),
                    score.alias("score"), F.coalesce("bold", F.lit(False)).alias("bold"), "links",
                    F.row_number().over(Window.partitionBy(*tkeys, "round", "col").orderBy("row")).alias("entry_no"))


def pair_entries(entries: DataFrame, keys: list[str], order: str = "entry_no") -> DataFrame:
    """Entries 1 and 2, 3 and 4, ... of each group become matches."""
    e = entries.withColumn("match_ord", ((F.col(order) + 1) / 2).cast("int"))
    e = e.withColumn("side", F.when(F.col(order) % 2 == 1, F.lit("a")).otherwise(F.lit("b")))
    return e


def entry_pairs(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Paired entries (every column that names a side's name, score, bold mark
    or links, for both sides) and the pages rejected for an odd entry count in
    some round."""
    counts = entries.groupBy("page_id", "table_ord", "col", "round").agg(F.count(F.lit(1)).alias("n"))
    rejects = (counts.where(F.col("n") % 2 == 1).groupBy("page_id")
               .agg(F.min(F.struct("table_ord", "round", "n")).alias("r"))
               .select("page_id", F.lit("seeded_brackets").alias("stage"),
                       F.concat(F.lit("odd entry count in round '"), F.col("r.round"), F.lit("' of table "),
                                F.col("r.table_ord").cast("string")).alias("reason")))
    e = pair_entries(entries.join(rejects.select("page_id"), "page_id", "left_anti"), [])
    keys = ["page_id", "table_ord", "round", "col", "match_ord"]
    sides = {c: out for c, out in (("name", "player"), ("score", "score"), ("bold", "bold"), ("links", "links"))
             if c in entries.columns}
    m = e.groupBy(*keys).agg(*[F.max_by(c, F.when(F.col("side") == s, F.lit(1))).alias(f"{out}_{s}")
                               for s in ("a", "b") for c, out in sides.items()])
    return m, rejects


def seeded_matches(cells: DataFrame, blocks: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Matches of seeded bracket tables, winners by the shoot-off rule, and
    the pages rejected for an odd entry count in some round."""
    m, rejects = entry_pairs(seeded_entries(cells, bracket_tables(blocks)))
    pa, pb = shootoff_pair(F.col("score_a")), shootoff_pair(F.col("score_b"))
    m = m.withColumn("winner", F.when(pb > pa, F.col("player_b")).otherwise(F.col("player_a")))
    m = m.join(titles, "page_id")
    return (m.select("page_id", "table_ord", "round", "match_ord", "event_title", "player_a", "score_a",
                     "player_b", "score_b", "winner"), rejects)


def bracket_texts(pages: DataFrame) -> DataFrame:
    """The text of every div.bracket-text."""
    divs = F.filter("nodes", lambda n: (n["tag"] == "div") & has_class(n, "bracket-text"))
    texts = F.transform(divs, lambda n: F.struct(n["node_ord"], joined_text(n).alias("text")))
    return pages.select("page_id", F.inline(texts))


def text_lines(blocks: DataFrame, bracket_divs: DataFrame) -> DataFrame:
    """Lines of each div.bracket-text with the section heading it sits under. A
    wide gap before a number also ends a line: two entries may stand side by side."""
    w = Window.partitionBy("page_id").orderBy("block_ord").rowsBetween(Window.unboundedPreceding, 0)
    b = blocks.withColumn("section", F.last(F.when(F.col("heading_level").isNotNull(), F.col("heading_text")),
                                            ignorenulls=True).over(w))
    b = b.select(F.col("page_id").alias("_page"), F.col("node_ord").alias("_from"), F.col("last_node").alias("_to"),
                 "section", "block_ord")
    divs = bracket_divs.join(b, (F.col("page_id") == F.col("_page")) & F.col("node_ord").between(F.col("_from"), F.col("_to")))
    lines = F.split(F.regexp_replace(F.col("text"), BR, "\n"), r"\n|(?U)\s{2,}(?=[0-9]+\s)")
    out = divs.select("page_id", "section", "block_ord", "node_ord", F.posexplode(lines).alias("line_no", "line"))
    out = out.withColumn("line", strip_ws(collapse_ws(F.col("line"))))
    drop = ((F.col("line") == "") | F.col("line").isin(*ROUND_LABELS) | F.col("line").rlike("^Section [0-9]+$")
            | (F.col("line") == "Finals") | F.col("line").startswith(LEGEND_PREFIX))
    return out.where(~drop)


IND_RE = r"^([0-9]+)\s+(.+?)\s+\(([A-Z]{3})\)\s+(.+)$"
TEAM_RE = r"^([0-9]+)\s+(.+?)\s+([0-9]+[+*]?)\s+(.+)$"


def text_entries(lines: DataFrame, kinds: DataFrame) -> DataFrame:
    l = lines.join(kinds, "page_id")
    team = F.col("kind") != "individual"
    ok = F.when(team, F.col("line").rlike(TEAM_RE)).otherwise(F.col("line").rlike(IND_RE))
    l = l.where(ok)
    ind_rest = F.regexp_extract("line", IND_RE, 4)
    name = F.when(team, F.regexp_extract("line", TEAM_RE, 2)).otherwise(F.regexp_extract("line", IND_RE, 2))
    country = F.when(team, name).otherwise(F.regexp_extract("line", IND_RE, 3))
    score = F.when(team, F.regexp_extract("line", TEAM_RE, 3)).otherwise(F.split(ind_rest, " ").getItem(0))
    tail = F.when(team, F.regexp_extract("line", TEAM_RE, 4)).otherwise(
        F.regexp_replace(ind_rest, r"^\S+\s*", ""))
    return l.select("page_id", "section", "kind", "block_ord", "node_ord", "line_no",
                    strip_ws(name).alias("name"), country.alias("country"), score.alias("score"),
                    tail.alias("tail"))


def plan_table(spark) -> DataFrame:
    """(kind, section, round_name, first_match, last_match) ranges of the plans."""
    rows = []
    for kind, plan in (("individual", INDIVIDUAL_PLAN), ("team", TEAM_PLAN), ("mixed_team", MIXED_PLAN)):
        counters: dict[str, int] = {}
        for section, rnd, n in plan:
            start = counters.get(section, 0) + 1
            counters[section] = start + n - 1
            rows.append((kind, section, rnd, start, start + n - 1))
    return spark.createDataFrame(rows, "kind string, section string, round_name string, first_match int, "
                                       "last_match int")


def text_matches(entries: DataFrame, plans: DataFrame, titles: DataFrame) -> tuple[DataFrame, DataFrame]:
    w = Window.partitionBy("page_id", "section").orderBy("block_ord", "node_ord", "line_no")
    e = pair_entries(entries.withColumn("entry_no", F.row_number().over(w)), [])
    keys = ["page_id", "section", "kind", "match_ord"]
    m = e.groupBy(*keys).agg(*[F.max(F.when(F.col("side") == s, F.col(c))).alias(f"{c}_{s}")
                               for s in ("a", "b") for c in ("name", "country", "score", "tail")])
    m = m.where(F.col("name_b").isNotNull())
    planned = m.join(F.broadcast(plans), ["kind", "section"])
    planned = planned.where((F.col("match_ord") >= F.col("first_match")) & (F.col("match_ord") <= F.col("last_match")))
    needed = plans.groupBy("kind", "section").agg(F.max("last_match").alias("needed"))
    have = m.groupBy("page_id", "kind", "section").agg(F.max("match_ord").alias("have"))
    # every section of the plan counts, also one without a single entry
    expected = entries.select("page_id", "kind").distinct().join(F.broadcast(needed), "kind")
    have = expected.join(have, ["page_id", "kind", "section"], "left").withColumn("have", F.coalesce("have", F.lit(0)))
    short = (have.where(F.col("have") < F.col("needed"))
             .groupBy("page_id").agg(F.min(F.struct("section", "have", "needed")).alias("s"))
             .select("page_id", F.lit("text_brackets").alias("stage"),
                     F.concat(F.lit("section '"), F.col("s.section"), F.lit("' has "),
                              (F.col("s.have") * 2).cast("string"), F.lit(" entries, its plan needs "),
                              (F.col("s.needed") * 2).cast("string")).alias("reason")))
    planned = planned.join(short.select("page_id"), "page_id", "left_anti")
    ka = starred_key(F.concat_ws(" ", F.col("score_a"), F.col("tail_a")))
    kb = starred_key(F.concat_ws(" ", F.col("score_b"), F.col("tail_b")))
    b_wins = kb > ka
    out = planned.join(titles, "page_id").select(
        "page_id", "section", "round_name", "match_ord", F.col("event_title").alias("championship"),
        F.when(b_wins, F.col("country_b")).otherwise(F.col("country_a")).alias("country"),
        F.col("name_a").alias("player_a"), F.col("name_b").alias("player_b"),
        F.when(b_wins, F.col("name_b")).otherwise(F.col("name_a")).alias("winner"),
        F.col("score_a"), F.col("score_b"))
    return out, short


def page_kind(title: Column) -> Column:
    t = F.lower(title)
    return (F.when(t.contains("mixed team"), F.lit("mixed_team")).when(t.contains("team"), F.lit("team"))
             .otherwise(F.lit("individual")))


def round_stage(label: Column) -> Column:
    """Players of a round: 8 for quarter-finals, 2 for the final; 3 stands for
    the bronze medal match, null for preliminary and unknown rounds."""
    t = F.replace(F.lower(label), F.lit("-"), F.lit(""))
    return (F.when(t.rlike("^round of [0-9]+$"), F.regexp_extract(t, "([0-9]+)$", 1).try_cast("int"))
             .when(t.rlike("^1/[0-9]+ eliminations?$"), F.regexp_extract(t, "^1/([0-9]+)", 1).try_cast("int") * 2)
             .when(t.rlike("^quarterfinals?$"), 8).when(t.rlike("^semifinals?$"), 4)
             .when(t.isin("final", "gold medal match"), 2).when(t == "bronze medal match", 3))


def bracket_breaks(matches: DataFrame) -> DataFrame:
    """Players who could not have reached their round, or vanish after a win.

    Problems by event (championship_url, event_title): 'not_won' plays in a
    stage without a win in the next larger one, 'missing' won a match but does
    not play in the next smaller stage, 'bronze' plays for bronze without a lost
    semi-final. Undecided matches never make a problem."""
    event = ["championship_url", "event_title"]
    side = F.explode(F.array(*[F.struct(F.col(f"player_{s}").alias("player"), F.lit(s).alias("side")) for s in ("a", "b")]))
    rows = matches.select(*event, round_stage(F.col("round")).alias("stage"), "winner_side", side.alias("s")) \
        .where(F.col("stage").isNotNull())
    # all stages of the event, also those that only unnamed players are in
    rows = rows.dropna(subset=event).withColumn("stages", F.collect_set("stage").over(Window.partitionBy(*event)))
    won = F.col("winner_side") == F.col("s.side")
    players = rows.where(F.col("s.player").isNotNull()).groupBy(*event, F.col("s.player").alias("player"), "stage").agg(
        F.first("stages").alias("stages"), F.max(F.coalesce(won, F.lit(False))).alias("won"),
        F.max(F.coalesce(won, F.lit(True))).alias("may_have_won"), F.max(F.coalesce(~won, F.lit(True))).alias("may_have_lost"))
    # a player's stages side by side: tables of players are too large to be joined to each other
    flags = F.struct("won", "may_have_won", "may_have_lost")
    played = players.groupBy(*event, "player").agg(
        F.first("stages").alias("stages"), F.map_from_entries(F.collect_list(F.struct("stage", flags))).alias("played"))
    each = played.select("*", F.explode("played").alias("stage", "here"))
    stage, bronze = F.col("stage"), F.col("stage") == 3
    larger = F.when(bronze, F.when(F.array_contains("stages", 4), F.lit(4))) \
        .otherwise(F.array_min(F.filter("stages", lambda s: (s > stage) & (s != 3))))
    smaller = F.when(~bronze, F.array_max(F.filter("stages", lambda s: (s < stage) & (s != 3))))
    each = each.withColumn("larger", larger).withColumn("smaller", smaller)
    before = F.try_element_at("played", F.col("larger"))
    earned = F.coalesce(F.when(bronze, before["may_have_lost"]).otherwise(before["may_have_won"]), F.lit(False))
    unearned = F.when(F.col("larger").isNotNull() & ~earned, F.when(bronze, F.lit("bronze")).otherwise(F.lit("not_won")))
    gone = F.col("here.won") & F.col("smaller").isNotNull() & F.try_element_at("played", F.col("smaller")).isNull()
    problems = F.array_compact(F.array(unearned, F.when(gone, F.lit("missing"))))
    return each.select(*event, F.explode(problems).alias("problem"), "stage", "player")

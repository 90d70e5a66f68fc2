"""Games-site pages: event cards, leaderboards, rosters and bracket tiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletch.functions.scores import digit_key
from fletch.functions.text import collapse_ws, lookup_key, slugify, strip_ws
from fletch.operators.joins import bounded_broadcast
from fletch.sources.html import below, children, first_of, has_class, joined_text, shown_text

UI_WORDS = ("view", "fixtures", "details", "results")
ATHLETE_TERMS = ("name", "player", "athlete", "archer", "participant", "member")
METRIC_TERMS = ("rank", "score", "total", "points", "position", "seed", "result", "qualification",
                "qualified", "status", "round", "event", "medal", "remarks")
PLACEHOLDER_NAMES = ("bye", "na", "n a", "dns", "dnf", "qualified")


# --- urls ------------------------------------------------------------------------

def url_parts(url: Column) -> dict[str, Column]:
    return {
        "scheme": F.lower(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*):", 1)),
        "host": F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)),
        "path": F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1),
        "query": F.regexp_extract(url, r"\?([^#]*)", 1),
    }


def query_params(query: Column) -> Column:
    return F.filter(F.split(query, "&"), lambda p: p != "")


def stage_of(query: Column) -> Column:
    return F.get(F.transform(F.filter(query_params(query), lambda p: p.startswith("stage=")),
                             lambda p: F.substring_index(p, "=", -1)), 0)


def with_url_fields(pages: DataFrame) -> DataFrame:
    u = url_parts(F.col("url"))
    path = u["path"]
    return pages.select(
        "*", u["scheme"].alias("scheme"), u["host"].alias("host"), path.alias("path"),
        u["query"].alias("query"), stage_of(u["query"]).alias("stage"),
        F.regexp_extract(path, "/sports/archery/([^/]+)", 1).alias("championship"),
        F.regexp_extract(path, "/events/([0-9]+)(/|$)", 1).try_cast("int").alias("event_no"))


def event_key(scheme: Column, host: Column, path: Column, query: Column) -> Column:
    """Scheme, host, path with a final '/elimination' read as '/leaderboard',
    and the sorted query parameters other than stage."""
    p = F.regexp_replace(path, "/elimination$", "/leaderboard")
    params = F.array_join(F.array_sort(F.filter(query_params(query), lambda x: ~x.startswith("stage="))), "&")
    return F.concat_ws("|", scheme, host, p, params)


def pair_event_pages(pages: DataFrame) -> DataFrame:
    """Each leaderboard page with the stored bracket page of the same event."""
    p = with_url_fields(pages)
    key = event_key(F.col("scheme"), F.col("host"), F.col("path"), F.col("query"))
    boards = p.where(F.col("path").endswith("/leaderboard") & F.col("stage").isNull()).select(
        F.col("page_id").alias("leaderboard_page_id"), F.col("url").alias("leaderboard_url"), key.alias("k"))
    brackets = p.where(F.col("path").endswith("/elimination") | (F.col("stage") == "elimination")).select(
        key.alias("k"), "fetched_at", "page_id", "url")
    best = brackets.groupBy("k").agg(F.max(F.struct("fetched_at", "page_id", "url")).alias("b"))
    out = boards.join(best, "k", "left")
    return out.select("leaderboard_page_id", "leaderboard_url", F.col("b.page_id").alias("bracket_page_id"),
                      F.col("b.url").alias("bracket_url"))


# --- event cards -------------------------------------------------------------------

def event_cards(pages: DataFrame) -> DataFrame:
    """Cards that open fixtures, with index, label and active flag."""
    is_button = lambda n: n["tag"] == "button"

    def card(c: Column) -> Column:
        inside = below(c)
        buttons = F.filter(inside, is_button)
        named = first_of(inside, lambda n: (n["tag"] == "p") & (shown_text(n) != ""))
        heading = first_of(inside, lambda n: n["tag"].isin("h1", "h2", "h3", "h4", "h5", "h6"))
        in_button = lambda n: F.exists(buttons, lambda b: (b["node_ord"] < n["node_ord"]) & (n["node_ord"] <= b["last_node"]))
        loose = first_of(inside, lambda n: (n["tag"] == "#text") & ~F.lower(shown_text(n)).isin("", *UI_WORDS) & ~in_button(n))
        return F.struct(F.coalesce(named, heading, loose).alias("label"), has_class(c, "active").alias("active"),
                        F.exists(buttons, lambda b: F.lower(joined_text(b)).contains("fixture")).alias("opens"))

    cards = F.transform(F.filter("nodes", lambda n: (n["tag"] == "div") & has_class(n, "card")), card)
    shown = F.transform(F.filter(cards, lambda c: c["opens"]), lambda c: F.struct(
        F.when(c["label"].isNotNull(), shown_text(c["label"])).alias("label"), c["active"]))
    return pages.select("page_id", F.posexplode(shown).alias("card_index", "c")) \
        .select("page_id", "card_index", "c.label", "c.active")


def active_labels(cards: DataFrame) -> DataFrame:
    """Label of the first active card of each page (the event it shows)."""
    return (cards.where("active").groupBy("page_id")
            .agg(F.min(F.struct("card_index", "label"))["label"].alias("event_name")))


def classify_events(labels: Column) -> dict[str, Column]:
    t = F.lower(labels)
    discipline = (F.when(t.contains("indian round") | t.contains("inidan round"), F.lit("indian round"))
                   .when(t.contains("compound"), F.lit("compound"))
                   .when(t.contains("recurve") | t.contains("recureve"), F.lit("recurve")))
    gender = (F.when(t.rlike(r"\bmixed\b"), F.lit("mixed"))
               .when(t.rlike(r"\b(women|female)\b"), F.lit("women"))
               .when(t.rlike(r"\b(men|male)\b"), F.lit("men")))
    category = F.when(discipline.isNotNull() | gender.isNotNull(), F.concat_ws(" ", discipline, gender))
    return {"is_team": t.contains("team") | t.contains("mixed"), "discipline": discipline,
            "gender": gender, "category": category}


def event_classes(cards: DataFrame) -> DataFrame:
    labels = cards.where(F.col("label").isNotNull()).select("label").distinct()
    c = classify_events(F.col("label"))
    return labels.select("label", *[v.alias(k) for k, v in c.items()])


# --- leaderboards ----------------------------------------------------------------------

def header_key(c: Column) -> Column:
    return lookup_key(c)


def _has_any(key: Column, terms) -> Column:
    out = F.lit(False)
    for t in terms:
        out = out | key.contains(t)
    return out


def _metric(key: Column) -> Column:
    return _has_any(key, METRIC_TERMS) | key.rlike(r"(^| )(10|x)( |$)")


def state_rank(key: Column, team_rank_with_athlete: int = 3) -> Column:
    athlete = _has_any(key, ATHLETE_TERMS)
    return (F.when(key.contains("state"), 0)
             .when(key.contains("unit") | key.contains("association"), 1)
             .when(key.contains("team") & ~athlete, 2)
             .when(key.contains("team"), team_rank_with_athlete))


def column_roles(headers: DataFrame, fallback_athletes: bool = True, exclude_metric: bool = True) -> DataFrame:
    """Role of every column of every table (state, athlete, score, other, skip)
    from (page_id, table_ord, col, header); table-level choices are window
    aggregates over the table's headers."""
    wt = Window.partitionBy("page_id", "table_ord")
    h = headers.withColumn("key", header_key(F.col("header")))
    h = h.withColumn("srank", state_rank(F.col("key")))
    h = h.withColumn("state_col", F.min(F.when(F.col("srank").isNotNull(), F.struct("srank", "col"))).over(wt)["col"])
    other = F.col("col") != F.col("state_col")
    athlete = _has_any(F.col("key"), ATHLETE_TERMS)
    if exclude_metric:
        athlete = athlete & ~_metric(F.col("key"))
    h = h.withColumn("_ath", other & athlete).withColumn("_nometric", other & ~_metric(F.col("key")))
    h = h.withColumn("_any_ath", F.max(F.col("_ath").cast("int")).over(wt))
    is_athlete = F.col("_ath") if not fallback_athletes else F.when(F.col("_any_ath") == 1, F.col("_ath")).otherwise(
        F.col("_nometric"))
    score_rank = (F.when(F.col("key").contains("score") | F.col("key").contains("total"), 0)
                   .when(F.col("key").contains("points") | F.col("key").contains("result"), 1))
    h = h.withColumn("_srank", F.when(other, score_rank))
    h = h.withColumn("score_col", F.min(F.when(F.col("_srank").isNotNull(), F.struct("_srank", "col")))
                     .over(wt)["col"])
    role = (F.when(F.col("state_col").isNull(), F.lit("skip"))
             .when(F.col("col") == F.col("state_col"), F.lit("state"))
             .when(F.col("col") == F.col("score_col"), F.lit("score"))
             .when(is_athlete, F.lit("athlete")).otherwise(F.lit("other")))
    return h.select("page_id", "table_ord", "col", "header", role.alias("role"))


NUMERIC_NAME = r"^[0-9\s.()+\-]+$"


def name_reason(candidate: Column, state_key: Column) -> Column:
    key = lookup_key(candidate)
    letters = F.length(F.regexp_replace(candidate, "[^A-Za-z]", ""))
    return (F.when(candidate == "", F.lit("empty"))
             .when(key == state_key, F.lit("state"))
             .when((state_key != "") & key.contains(state_key) & key.contains("team"), F.lit("team_label"))
             .when(candidate.rlike(NUMERIC_NAME), F.lit("numeric"))
             .when(key.isin(*PLACEHOLDER_NAMES), F.lit("placeholder"))
             .when(letters < 3, F.lit("short")))


def athlete_candidates(records: DataFrame, roles: DataFrame) -> DataFrame:
    """Candidate names of the athlete cells of each leaderboard data row,
    with the row's state and score, numbered across the row."""
    with_state = roles.where("role = 'state'").select("page_id", "table_ord").distinct()
    r = records.join(roles.select("page_id", "table_ord", "col", "role"), ["page_id", "table_ord", "col"]) \
        .join(with_state, ["page_id", "table_ord"], "left_semi")
    per_row = r.groupBy("page_id", "table_ord", "data_row").agg(
        F.max(F.when(F.col("role") == "state", F.col("value"))).alias("state"),
        F.max(F.when(F.col("role") == "score", F.col("value"))).alias("score"),
        F.array_sort(F.collect_list(F.when(F.col("role") == "athlete", F.struct("col", "value")))).alias("cells"))
    parts = F.flatten(F.transform("cells", lambda c: F.split(F.coalesce(c["value"], F.lit("")), "[/|;]")))
    per_row = per_row.withColumn("parts", parts)
    out = per_row.select("page_id", "table_ord", "data_row", "state", "score",
                         F.posexplode_outer("parts").alias("pos", "raw"))
    return out.select("page_id", "table_ord", "data_row", (F.col("pos") + 1).cast("int").alias("cand_ord"),
                      collapse_ws(F.col("raw")).alias("candidate"), "state", "score")


def filter_athlete_names(cands: DataFrame) -> DataFrame:
    reason = name_reason(F.coalesce(F.col("candidate"), F.lit("")), lookup_key(F.coalesce(F.col("state"), F.lit(""))))
    return cands.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def leaderboard_rows(checked: DataFrame, events: DataFrame) -> DataFrame:
    """One row per kept name, or one row with an empty name when a row with a
    state keeps none."""
    valid = checked.where("valid")
    w = Window.partitionBy("page_id", "table_ord", "data_row").orderBy("cand_ord")
    named = valid.withColumn("name_ord", F.row_number().over(w).cast("int")).select(
        "page_id", "table_ord", "data_row", "name_ord", "state", "score", F.col("candidate").alias("player_name"))
    rows = checked.groupBy("page_id", "table_ord", "data_row").agg(
        F.max(F.col("valid").cast("int")).alias("any_valid"), F.first("state").alias("state"),
        F.first("score").alias("score"))
    empty = rows.where((F.col("any_valid") == 0) & (F.coalesce(strip_ws(F.col("state")), F.lit("")) != "")).select(
        "page_id", "table_ord", "data_row", F.lit(1).alias("name_ord"), "state", "score",
        F.lit("").alias("player_name"))
    out = named.unionByName(empty).join(events, "page_id", "left")
    wr = Window.partitionBy("page_id").orderBy("table_ord", "data_row")
    rows_ord = (out.select("page_id", "table_ord", "data_row").distinct()
                .withColumn("row_ord", F.row_number().over(wr).cast("int")))
    out = out.join(rows_ord, ["page_id", "table_ord", "data_row"])
    return out.select("page_id", "row_ord", "name_ord", "event_name", F.col("state").alias("state_name"),
                      "player_name", "score")


def collect_rosters(checked: DataFrame) -> DataFrame:
    """Per page and state key, distinct valid names in row order."""
    v = checked.where("valid").withColumn("state_key", lookup_key(F.coalesce(F.col("state"), F.lit(""))))
    v = v.withColumn("name_key", lookup_key(F.col("candidate")))
    order = F.struct("table_ord", "data_row", "cand_ord")
    firsts = v.groupBy("page_id", "state_key", "name_key").agg(
        F.min(F.struct(order.alias("o"), F.col("candidate").alias("c"))).alias("f"))
    states = v.groupBy("page_id", "state_key").agg(
        F.min(F.struct(order.alias("o"), F.col("state").alias("s")))["s"].alias("state_name"))
    members = firsts.groupBy("page_id", "state_key").agg(
        F.transform(F.array_sort(F.collect_list("f")), lambda x: x["c"]).alias("members"))
    return members.join(states, ["page_id", "state_key"]).select("page_id", "state_key", "state_name", "members")


def merge_rosters(rosters: DataFrame) -> DataFrame:
    """Rosters (championship, category, state_key, event_no, page_id, members)
    accumulated over the events of a championship, category and state: for each
    event the names of all events up to it, each once, in order of appearance.

    Names are reduced to their first appearance before a team's list is put
    together, so every roster is read once however many events follow it."""
    keys = ["championship", "category", "state_key"]
    names = rosters.select(*keys, "event_no", "page_id", F.posexplode_outer("members").alias("pos", "name"))
    first = names.groupBy(*keys, "name").agg(
        F.min(F.struct("event_no", "page_id", "pos")).alias("at"), F.collect_set("event_no").alias("events"))
    teams = first.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.when(F.col("name").isNotNull(), F.struct("at", "name")))).alias("names"),
        F.array_distinct(F.flatten(F.collect_list("events"))).alias("events"))
    return teams.select(*keys, F.explode("events").alias("event_no"), "names").select(
        *keys, F.col("event_no").cast("int"), F.transform(
            F.filter("names", lambda n: n["at"]["event_no"] <= F.col("event_no")), lambda n: n["name"]).alias("members"))


def known_rosters(events: DataFrame, known: DataFrame) -> DataFrame:
    """Rosters known beforehand for events without any data.

    events: page_id, event_name. known: event (part of an event name), state,
    members. An event takes the rosters of the longest part that its name holds,
    both in lower case with other characters than letters and digits as spaces."""
    plain = lambda c: F.trim(F.regexp_replace(F.lower(c), "[^a-z0-9]+", " "))
    parts = known.select(plain(F.col("event")).alias("part"), lookup_key(F.col("state")).alias("state_key"),
                         F.col("state").alias("state_name"), "members").where("part != ''")
    names = events.select("event_name").distinct().withColumn("_name", plain(F.col("event_name")))
    best = names.join(bounded_broadcast(parts.select("part").distinct()), F.col("_name").contains(F.col("part"))) \
        .groupBy("event_name").agg(F.max(F.struct(F.length("part"), "part"))["part"].alias("part"))
    return events.join(best, "event_name").join(parts, "part").select("page_id", "state_key", "state_name", "members")


# --- tiles --------------------------------------------------------------------------------

def match_tiles(pages: DataFrame) -> DataFrame:
    """Tiles of every bracket with the name, state and score of both sides."""
    is_div = lambda n, *names: (n["tag"] == "div") & has_class(n, *names)
    kind = lambda n: (F.when(is_div(n, "team"), "team").when(is_div(n, "line-clamp-2"), "clamp")
                      .when((n["tag"] == "span") & has_class(n, "elimination-span-fixed-height"), "name")
                      .when(is_div(n, "score"), "score").when(n["tag"] == "p", "p"))
    part = lambda n: F.struct(n["node_ord"], n["parent_ord"], kind(n).alias("kind"), shown_text(n).alias("t"))
    tile = lambda t: F.transform(F.filter(below(t), lambda n: kind(n).isNotNull()), part)
    column = lambda c: F.transform(F.filter(below(c), lambda n: is_div(n, "event-tile")), tile)
    bracket = lambda b: F.transform(F.filter(children(b), lambda n: n["tag"] == "div"), column)
    brackets = F.filter("nodes", lambda n: is_div(n, "m-4", "flex", "gap-4") & ~has_class(n, "w-100"))
    numbered = lambda parts: F.transform(parts, lambda p, i: F.struct((i + 1).alias("ord"), p.alias("parts")))
    tiles = pages.select("page_id", F.explode(numbered(F.transform(brackets, bracket))).alias("b")) \
        .select("page_id", F.col("b.ord").alias("bracket_ord"), F.explode(numbered(F.col("b.parts"))).alias("c")) \
        .select("page_id", "bracket_ord", F.col("c.ord").alias("col_ord"), F.explode(numbered(F.col("c.parts"))).alias("t")) \
        .select("page_id", "bracket_ord", "col_ord", F.col("t.ord").alias("tile_ord"), F.col("t.parts").alias("parts"))

    def side(s: Column) -> Column:
        later = lambda *kinds: first_of(F.col("parts"), lambda p: (p["node_ord"] > s["node_ord"]) & p["kind"].isin(*kinds))
        name, after = later("name"), later("team", "clamp")
        own = F.when(after.isNull() | (name["node_ord"] < after["node_ord"]), name["t"])
        # p directly inside a div.team gives the state of that side
        state = first_of(F.col("parts"), lambda p: (p["kind"] == "p") & (p["parent_ord"] == s["node_ord"]))["t"]
        team = s["kind"] == "team"
        in_parentheses = F.when(s["t"].rlike(r"\([^)]*\)"), strip_ws(F.regexp_extract(s["t"], r"\(([^)]*)\)", 1)))
        return F.struct(
            F.when(team, own).otherwise(strip_ws(F.regexp_extract(s["t"], r"^(.*?)(?: \(|$)", 1))).alias("name"),
            F.when(team, state).otherwise(in_parentheses).alias("state"), later("score")["t"].alias("score"))

    sides = F.transform(F.filter("parts", lambda p: p["kind"].isin("team", "clamp")), side)
    return tiles.withColumn("sides", sides).select(
        "page_id", "bracket_ord", "col_ord", "tile_ord",
        *[F.get("sides", i)[c].alias(f"{c}_{s}") for i, s in enumerate("ab") for c in ("name", "state", "score")])


def round_labels(pages: DataFrame) -> DataFrame:
    """The labels above the columns of a page's first bracket."""
    header = first_of(F.col("nodes"), lambda n: (n["tag"] == "div") & has_class(n, "flex", "gap-4", "m-4", "w-100"))
    labels = F.transform(F.filter(children(header), lambda n: n["tag"] == "div"), shown_text)
    return pages.select("page_id", F.posexplode(labels).alias("pos", "label")) \
        .select("page_id", (F.col("pos") + 1).alias("col_ord"), "label")


def with_round_names(tiles: DataFrame, labels: DataFrame) -> DataFrame:
    """Tiles with the name of the round that each belongs to."""
    name = (F.when(F.col("bracket_ord") > 1, F.lit("Bronze"))
             .otherwise(F.coalesce(F.col("label"), F.concat(F.lit("Round "), F.col("col_ord").cast("string")))))
    return tiles.join(labels, ["page_id", "col_ord"], "left").withColumn("round_name", name).drop("label")


def label_tile_rounds(tiles: DataFrame, labels: DataFrame) -> DataFrame:
    keys = ["page_id", "bracket_ord", "col_ord", "tile_ord"]
    return with_round_names(tiles.select(*keys), labels).select(*keys, "round_name")


def div_grid_rows(pages: DataFrame, events: DataFrame) -> DataFrame:
    """Rows of leaderboards laid out in div elements; those without an athlete
    are counted but not returned."""
    cells = lambda row: F.transform(F.filter(children(row), lambda n: F.exists(n["classes"], lambda c: c.startswith("col-sm"))),
                                    shown_text)
    rows = F.transform(F.filter("nodes", lambda n: (n["tag"] == "div") & has_class(n, "row")), cells)
    rows = F.filter(rows, lambda r: F.size(r) >= 4)
    per_row = pages.select("page_id", F.posexplode(rows).alias("pos", "cells"))
    c = lambda i: F.get(F.col("cells"), i - 1)
    ok = lambda p, s: (p != "") & (s != "") & ~p.rlike("^[0-9]+$")
    player = F.when(ok(c(3), c(4)), c(3)).when(ok(c(2), c(3)), c(2))
    state = F.when(ok(c(3), c(4)), c(4)).when(ok(c(2), c(3)), c(3))
    out = per_row.select("page_id", (F.col("pos") + 1).alias("row_ord"), player.alias("player_name"),
                         state.alias("state_name"), F.element_at("cells", -1).alias("score"))
    out = out.where(F.col("player_name").isNotNull()).join(events, "page_id", "left")
    return out.select("page_id", "row_ord", "event_name", "player_name", "state_name", "score")


def tile_winner(score_a: Column, score_b: Column) -> Column:
    """Digit-run rule of bracket tiles: both scores must be present."""
    present = (F.coalesce(strip_ws(score_a), F.lit("")) != "") & (F.coalesce(strip_ws(score_b), F.lit("")) != "")
    ka, kb = digit_key(score_a), digit_key(score_b)
    return F.when(present & (ka > kb), F.lit("a")).when(present & (kb > ka), F.lit("b"))


def table_slug(event_no: Column, label: Column, table_ord: Column, n_tables: Column) -> Column:
    num = F.lpad(event_no.cast("string"), 2, "0")
    num = F.when(F.length(event_no.cast("string")) > 2, event_no.cast("string")).otherwise(num)
    base = F.concat(num, F.lit("-"), slugify(F.coalesce(label, F.lit("")), "event"))
    return F.when(n_tables > 1, F.concat(base, F.lit("-table-"), table_ord.cast("string"))).otherwise(base)

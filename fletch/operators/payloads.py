"""API payload operators: match rows, qualification rows, records, reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fletch.functions.text import strip_ws
from fletch.operators.joins import bounded_broadcast
from fletch.operators.labels import unambiguous_aliases
from fletch.sources.payloads import (MATCH_ITEM, QUALIFICATION_RESULT, keep_first_copies, record_list,
                                     vget, with_parsed)

WORLD_PREFIX = "World Archery Championship "


def person_name(given: Column, family: Column) -> Column:
    """'Given Family' from the non-empty parts; null when both are empty."""
    g = F.when(given != "", given)
    f = F.when(family != "", family)
    out = F.concat_ws(" ", g, f)
    return F.when(out != "", out)


def match_items(responses: DataFrame) -> DataFrame:
    """One row per (response, item, match) of object bodies with an 'items' list."""
    df = with_parsed(responses.select("response_id", "file_name", "page_no", "body"))
    items = vget(F.col("v"), "$.items", f"array<{MATCH_ITEM}>")
    df = df.where(F.col("valid")).select("response_id", "file_name", "page_no",
                                         F.posexplode(items).alias("ipos", "item"))
    df = df.select("response_id", "file_name", "page_no", (F.col("ipos") + 1).cast("int").alias("item_ord"),
                   F.col("item.Code").alias("code"), F.posexplode("item.Matches").alias("mpos", "m"))
    return df.withColumn("match_ord", (F.col("mpos") + 1).cast("int")).drop("mpos")


def _competitor_columns(k: int) -> list[Column]:
    c = F.col(f"m.Competitor{k}")
    has_athlete = c["Athlete"].isNotNull()
    members = F.filter(F.transform(c["Members"], lambda m: person_name(m["GName"], m["FName"])),
                       lambda n: n.isNotNull())
    return [
        c["Athlete"]["Id"].alias(f"athlete_id_{k}"),
        c["Athlete"]["GName"].alias(f"given_name_{k}"),
        c["Athlete"]["FName"].alias(f"family_name_{k}"),
        F.when(has_athlete, c["Athlete"]["NOC"]).otherwise(c["NOC"]).alias(f"noc_{k}"),
        c["Name"].alias(f"team_name_{k}"),
        members.alias(f"members_{k}"),
        c["Score"].alias(f"score_{k}"),
        c["QualRank"].alias(f"qual_rank_{k}"),
        c["WinLose"].alias(f"win_{k}"),
        c["Bye"].alias(f"bye_{k}"),
    ]


def api_matches(responses: DataFrame) -> DataFrame:
    """Both competitors' raw fields per match, first stored copy of each page."""
    rows = match_items(responses).select(
        "response_id", "file_name", "page_no", "item_ord", "match_ord", "code",
        F.col("m.Phase").alias("phase"), F.col("m.Cat").alias("cat"),
        F.col("m.TimeStamp").alias("time_stamp"), F.col("m.IsLive").alias("is_live"),
        *_competitor_columns(1), *_competitor_columns(2))
    return keep_first_copies(rows, responses)


def individual_matches(matches: DataFrame) -> DataFrame:
    """Individual matches between two identified athletes, neither a bye, with
    the winning side when exactly one side is flagged as the winner."""
    df = matches.where(~F.col("file_name").contains("team")
                       & F.col("athlete_id_1").isNotNull() & F.col("athlete_id_2").isNotNull()
                       & ~F.coalesce(F.col("bye_1"), F.lit(False)) & ~F.coalesce(F.col("bye_2"), F.lit(False)))
    w1 = F.coalesce(F.col("win_1"), F.lit(False))
    w2 = F.coalesce(F.col("win_2"), F.lit(False))
    return df.withColumn("won_side", F.when(w1 & ~w2, F.lit(1)).when(w2 & ~w1, F.lit(2)))


def athlete_sides(ind: DataFrame) -> DataFrame:
    """One row per match and side from the athlete's point of view."""
    sides = F.explode(F.array(*[
        F.struct(F.col(f"athlete_id_{k}").alias("athlete_id"), F.lit(k).alias("side"),
                 F.col(f"qual_rank_{k}").alias("qual_rank")) for k in (1, 2)]))
    out = ind.select("file_name", "page_no", "item_ord", "match_ord", "code", "phase", "time_stamp",
                     "won_side", sides.alias("s")).select("*", "s.*").drop("s")
    return (out.withColumn("won", F.col("won_side") == F.col("side"))
               .withColumn("lost", F.col("won_side").isNotNull() & (F.col("won_side") != F.col("side"))))


def athlete_records(ind: DataFrame) -> DataFrame:
    s = athlete_sides(ind)
    agg = s.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("won"), 1)).alias("wins"),
        F.count(F.when(F.col("lost"), 1)).alias("losses"),
        F.min("time_stamp").alias("first_seen"), F.max("time_stamp").alias("last_seen"))
    decided = F.col("wins") + F.col("losses")
    return agg.select("athlete_id", "matches", "wins", "losses",
                      (F.col("matches") - decided).alias("undecided"),
                      F.when(decided > 0, F.col("wins") / decided).alias("win_rate"),
                      "first_seen", "last_seen")


def head_to_head(ind: DataFrame) -> DataFrame:
    df = ind.where(F.col("athlete_id_1") != F.col("athlete_id_2"))
    lo = F.least("athlete_id_1", "athlete_id_2")
    winner_id = F.when(F.col("won_side") == 1, F.col("athlete_id_1")).when(F.col("won_side") == 2,
                                                                           F.col("athlete_id_2"))
    df = df.select(lo.alias("athlete_lo"), F.greatest("athlete_id_1", "athlete_id_2").alias("athlete_hi"),
                   winner_id.alias("winner_id"), "time_stamp")
    return df.groupBy("athlete_lo", "athlete_hi").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count(F.when(F.col("winner_id") == F.col("athlete_lo"), 1)).alias("wins_lo"),
        F.count(F.when(F.col("winner_id") == F.col("athlete_hi"), 1)).alias("wins_hi"),
        F.count(F.when(F.col("winner_id").isNull(), 1)).alias("undecided"),
        F.max("time_stamp").alias("last_met"))


def athlete_progress(ind: DataFrame) -> DataFrame:
    s = athlete_sides(ind)
    flag = lambda cond: F.max(F.when(cond, 1).otherwise(0)) == 1
    agg = s.groupBy("file_name", "code", "athlete_id").agg(
        F.min("phase").alias("best_phase"),
        flag((F.col("phase") == 0) & F.col("won")).alias("g"),
        flag((F.col("phase") == 0) & F.col("lost")).alias("s"),
        flag((F.col("phase") == 1) & F.col("won")).alias("b"),
        flag((F.col("phase") == 1) & F.col("lost")).alias("f"),
        F.count(F.lit(1)).alias("matches"), F.count(F.when(F.col("won"), 1)).alias("wins"))
    placing = (F.when(F.col("g"), F.lit("gold")).when(F.col("s"), F.lit("silver"))
                .when(F.col("b"), F.lit("bronze")).when(F.col("f"), F.lit("fourth")))
    return agg.select("file_name", "code", "athlete_id", F.col("best_phase").cast("int"),
                      placing.alias("placing"), "matches", "wins")


def arrow_stats(responses: DataFrame) -> DataFrame:
    """Arrows of every athlete and category in individual matches: 'X' is worth
    10, 'M' nothing. Shoot-off arrows, and values that are no arrow, do not count."""
    rows = match_items(responses).where(~F.col("file_name").contains("team"))
    sides = F.explode(F.array(*[F.struct(F.col(f"m.Competitor{k}.Athlete.Id").alias("athlete_id"),
                                         F.col(f"m.Competitor{k}.Arr").alias("text")) for k in (1, 2)]))
    rows = keep_first_copies(rows.select("response_id", "file_name", "page_no", "code", sides.alias("s")), responses)
    values = F.transform(F.split("s.text", ","), lambda v: F.upper(strip_ws(v)))
    rows = rows.where("s.athlete_id is not null").select(
        F.col("s.athlete_id").alias("athlete_id"), "code",
        F.filter(values, lambda v: v.rlike("^(X|M|[1-9]|10)$")).alias("arrows")).where(F.size("arrows") > 0)
    count = lambda *kinds: F.sum(F.size(F.filter("arrows", lambda v: v.isin(*kinds)))).cast("bigint")
    worth = F.aggregate("arrows", F.lit(0), lambda total, v: total + F.when(v == "X", 10).when(v == "M", 0)
                        .otherwise(v.try_cast("int")))
    return rows.groupBy("athlete_id", "code").agg(
        F.count(F.lit(1)).alias("matches"), F.sum(F.size("arrows")).cast("bigint").alias("arrows"),
        (F.sum(worth) / F.sum(F.size("arrows"))).alias("mean_arrow"), count("10", "X").alias("tens"),
        count("X").alias("xs"), count("M").alias("misses"))


def upset_rates(ind: DataFrame) -> DataFrame:
    df = ind.where(F.col("won_side").isNotNull() & F.col("qual_rank_1").isNotNull()
                   & F.col("qual_rank_2").isNotNull() & (F.col("qual_rank_1") != F.col("qual_rank_2")))
    worse_side = F.when(F.col("qual_rank_1") > F.col("qual_rank_2"), 1).otherwise(2)
    agg = df.groupBy("code", "phase").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count(F.when(F.col("won_side") == worse_side, 1)).alias("upsets"))
    return agg.withColumn("upset_rate", F.col("upsets") / F.col("matches"))


def championship_of(file_name: Column) -> Column:
    year = F.regexp_extract(file_name, "world_([0-9]{4})", 1)
    return F.when(year != "", F.concat(F.lit(WORLD_PREFIX), year)).otherwise(
        F.regexp_replace(file_name, r"\.json$", ""))


def file_metadata(responses: DataFrame) -> DataFrame:
    year = F.regexp_extract("file_name", "world_([0-9]{4})", 1)
    agg = responses.groupBy("file_name").agg(F.countDistinct("page_no").alias("page_count"))
    return agg.select("file_name", championship_of(F.col("file_name")).alias("championship_name"),
                      F.col("file_name").contains("team").alias("is_team"),
                      F.when(year != "", year.cast("int")).alias("year"), "page_count")


def invalid_files(responses: DataFrame) -> DataFrame:
    """Files with at least one unparsable body, with counts (the rejects table)."""
    df = with_parsed(responses.select("file_name", "endpoint", "page_no", "body"))
    agg = df.groupBy("file_name").agg(
        F.count(F.when(~F.col("valid"), 1)).alias("bad_pages"),
        F.count(F.lit(1)).alias("total_pages"),
        F.min(F.when(~F.col("valid"), F.col("page_no"))).alias("first_bad_page"),
        F.min("endpoint").alias("endpoint"))
    return agg.where("bad_pages > 0").select("file_name", "endpoint", "bad_pages", "total_pages",
                                             "first_bad_page")


def _side_player(k: int, team: Column) -> tuple[Column, Column]:
    c = F.col(f"m.Competitor{k}")
    member_names = F.filter(F.transform(c["Members"], lambda m: person_name(m["GName"], m["FName"])),
                            lambda n: n.isNotNull())
    team_player = F.when(F.size(c["Members"]) > 0, F.array_join(member_names, ", ")).otherwise(
        F.coalesce(c["Name"], F.lit("")))
    solo_player = F.coalesce(person_name(c["Athlete"]["GName"], c["Athlete"]["FName"]), F.lit(""))
    player = F.when(team, team_player).otherwise(solo_player)
    country = F.when(team, c["NOC"]).otherwise(c["Athlete"]["NOC"])
    return player, country


def match_result_rows(responses: DataFrame, aliases: DataFrame, keep_phase: bool = False) -> DataFrame:
    """Match rows of every stored response (copies and files with invalid
    pages included) with names, countries, labels and flag-based winners."""
    team = F.col("file_name").contains("team")
    pa, ca = _side_player(1, team)
    pb, cb = _side_player(2, team)
    rows = match_items(responses).select(
        "response_id", "file_name", "page_no", "item_ord", "match_ord", "code",
        F.col("m.Phase").alias("phase"),
        pa.alias("player_a"), ca.alias("country_a"), F.col("m.Competitor1.Score").alias("score_a"),
        pb.alias("player_b"), cb.alias("country_b"), F.col("m.Competitor2.Score").alias("score_b"),
        F.when(F.col("m.Competitor1.WinLose"), F.lit("a"))
         .when(F.col("m.Competitor2.WinLose"), F.lit("b")).alias("winner_side"))
    rows = rows.where((F.col("player_a") != "") | (F.col("player_b") != ""))
    labels = unambiguous_aliases(aliases)
    cat = bounded_broadcast(labels.where(F.col("kind") == "category")
                            .select(F.col("raw").alias("code"), F.col("canonical").alias("event_name")))
    phase = bounded_broadcast(labels.where(F.col("kind") == "phase")
                              .select(F.col("raw").alias("_phase"), F.col("canonical").alias("round_name")))
    rows = (rows.join(cat, "code", "left")
                .join(phase, F.col("phase").cast("string") == F.col("_phase"), "left"))
    return rows.select(
        "response_id", "file_name", "page_no", "item_ord", "match_ord",
        championship_of(F.col("file_name")).alias("championship_name"),
        F.coalesce("event_name", "code").alias("event_name"),
        F.coalesce("round_name", F.col("phase").cast("string")).alias("round_name"),
        "player_a", "country_a", "score_a", "player_b", "country_b", "score_b", "winner_side",
        F.when(F.col("winner_side") == "a", F.col("player_a"))
         .when(F.col("winner_side") == "b", F.col("player_b")).alias("winner"),
        F.when(F.col("winner_side") == "a", F.col("country_a"))
         .when(F.col("winner_side") == "b", F.col("country_b")).alias("winner_country"),
        *(["phase"] if keep_phase else []))


MATCH_RESULT_COLUMNS = ["file_name", "page_no", "item_ord", "match_ord", "championship_name", "event_name",
                        "round_name", "player_a", "country_a", "score_a", "player_b", "country_b", "score_b",
                        "winner_side", "winner", "winner_country"]


def match_results(responses: DataFrame, aliases: DataFrame, keep_phase: bool = False) -> DataFrame:
    """Match table with names, countries, labels and flag-based winners.

    Only the first stored copy of each page counts, and files holding any
    unparsable body are left out whole.
    """
    rows = keep_first_copies(match_result_rows(responses, aliases, keep_phase), responses)
    bad = invalid_files(responses).select("file_name")
    rows = rows.join(bad, "file_name", "left_anti")
    return rows.select(*MATCH_RESULT_COLUMNS, *(["phase"] if keep_phase else []))


def medal_table(results: DataFrame) -> DataFrame:
    """Gold, silver and bronze per championship and country from medal matches."""
    df = results.where(F.col("phase").isin(0, 1) & F.col("winner_side").isNotNull())
    win_c = F.when(F.col("winner_side") == "a", F.col("country_a")).otherwise(F.col("country_b"))
    lose_c = F.when(F.col("winner_side") == "a", F.col("country_b")).otherwise(F.col("country_a"))
    medals = F.explode(F.array(
        F.struct(win_c.alias("country"), F.when(F.col("phase") == 0, "gold").otherwise("bronze").alias("medal")),
        F.struct(lose_c.alias("country"), F.when(F.col("phase") == 0, "silver").alias("medal"))))
    m = df.select("championship_name", medals.alias("x")).select("championship_name", "x.*")
    m = m.where(F.col("medal").isNotNull()).withColumn("country", F.coalesce("country", F.lit("")))
    agg = m.groupBy("championship_name", "country").agg(
        *[F.count(F.when(F.col("medal") == k, 1)).alias(k) for k in ("gold", "silver", "bronze")])
    return agg.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))


def compose_names(matches: DataFrame) -> DataFrame:
    """Display names per match side: the person ('Given Family'), the team
    roster joined by ' / ', the label (person, else roster, else team name)
    and the label with the country code in parentheses."""
    sides = F.explode(F.array(*[F.struct(
        F.lit(k).alias("side"),
        person_name(F.col(f"given_name_{k}"), F.col(f"family_name_{k}")).alias("person"),
        F.when(F.size(F.col(f"members_{k}")) > 0, F.array_join(F.col(f"members_{k}"), " / ")).alias("roster"),
        F.col(f"team_name_{k}").alias("team_name"), F.col(f"noc_{k}").alias("noc")) for k in (1, 2)]))
    df = matches.select("file_name", "page_no", "item_ord", "match_ord", sides.alias("s")).select(
        "file_name", "page_no", "item_ord", "match_ord", "s.*")
    label = F.coalesce("person", "roster", "team_name")
    display = F.when(F.col("noc") != "", F.concat(label, F.lit(" ("), F.col("noc"), F.lit(")"))).otherwise(label)
    return df.select("file_name", "page_no", "item_ord", "match_ord", F.col("side").cast("int"), "person",
                     "roster", label.alias("label"), display.alias("display"))


def unwrap_records(responses: DataFrame) -> DataFrame:
    df = with_parsed(responses.select("response_id", "body")).where(F.col("valid"))
    out = df.select("response_id", F.posexplode(record_list(F.col("v"))).alias("pos", "r"))
    return out.select("response_id", (F.col("pos") + 1).cast("int").alias("record_ord"),
                      F.to_json("r").alias("record"))


def trim_page_runs(responses: DataFrame) -> DataFrame:
    """Pages of each file up to and including its first empty page."""
    df = with_parsed(responses.select("response_id", "file_name", "page_no", "body"))
    df = df.select("response_id", "file_name", "page_no",
                   (F.col("valid") & (F.coalesce(F.size(record_list(F.col("v"))), F.lit(0)) <= 0)).alias("empty"))
    w = Window.partitionBy("file_name", "page_no").orderBy("response_id")
    df = df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    stop = (df.where("empty").groupBy("file_name").agg(F.min("page_no").alias("stop_page")))
    out = df.join(stop, "file_name", "left")
    out = out.where(F.col("stop_page").isNull() | (F.col("page_no") <= F.col("stop_page")))
    return out.select("file_name", "page_no", "response_id",
                      F.coalesce(F.col("page_no") == F.col("stop_page"), F.lit(False)).alias("is_stop"))


def qualification_results(responses: DataFrame) -> DataFrame:
    q = responses.where(F.col("endpoint") == "QUALIFICATION")
    df = with_parsed(q.select("response_id", "file_name", "page_no", "body")).where(F.col("valid"))
    recs = df.select("response_id", "file_name", "page_no",
                     F.posexplode(record_list(F.col("v"))).alias("rpos", "rec"))
    res = recs.select("response_id", "file_name", "page_no", (F.col("rpos") + 1).cast("int").alias("record_ord"),
                      vget(F.col("rec"), "$.Code", "string").alias("code"),
                      vget(F.col("rec"), "$.GoldHeader", "string").alias("gold_header"),
                      vget(F.col("rec"), "$.XnineHeader", "string").alias("xnine_header"),
                      F.posexplode(vget(F.col("rec"), "$.Results", f"array<{QUALIFICATION_RESULT}>"))
                      .alias("qpos", "x"))
    out = res.select("response_id", "file_name", "page_no", "record_ord",
                     (F.col("qpos") + 1).cast("int").alias("result_ord"), "code",
                     F.col("x.Rnk").alias("rank"), F.col("x.Score").alias("score"),
                     F.col("x.Gold").alias("gold"), F.col("x.Xnine").alias("xnine"),
                     F.col("x.Athlete.Id").alias("athlete_id"), F.col("x.Athlete.FName").alias("family_name"),
                     F.col("x.Athlete.GName").alias("given_name"), F.col("x.Athlete.NOC").alias("noc"),
                     person_name(F.col("x.Athlete.GName"), F.col("x.Athlete.FName")).alias("athlete_name"),
                     "gold_header", "xnine_header")
    return keep_first_copies(out, responses).drop("response_id")


def score_quantiles(qual: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles and 90th percentile of qualification scores per category.

    percentile_approx keeps a bounded sketch per group and merges partial
    sketches, so rank error stays below n / accuracy with no full sort.
    """
    df = qual.where(F.col("score").isNotNull())
    agg = df.groupBy("code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("score", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"))
    return agg.select("code", "n", *[F.col("q")[i].cast("double").alias(name)
                                     for i, name in enumerate(("p25", "p50", "p75", "p90"))])

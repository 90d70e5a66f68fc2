"""Jobs over stored API response pages (the api_responses table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.operators import payloads as pl
from fletch.sources.tables import read_table

RESPONSE_COLUMNS = ["response_id", "file_name", "endpoint", "page_no", "body"]


def _responses(spark, base_dir):
    return read_table(spark, base_dir, "api_responses", RESPONSE_COLUMNS)


def api_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per page, item and match with both competitors' raw fields."""
    return pl.api_matches(_responses(spark, base_dir))


def api_match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The match table: names, countries, scores, labels and flag-based winners."""
    return pl.match_results(_responses(spark, base_dir), read_table(spark, base_dir, "label_aliases"))


def payload_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files holding unparsable bodies (the rejects table of the match job)."""
    return pl.invalid_files(_responses(spark, base_dir))


def add_file_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.file_metadata(read_table(spark, base_dir, "api_responses", ["file_name", "page_no"]))


def compose_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.compose_names(api_matches(spark, base_dir))


def unwrap_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.unwrap_records(_responses(spark, base_dir))


def trim_page_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.trim_page_runs(_responses(spark, base_dir))


def qualification_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.qualification_results(_responses(spark, base_dir))


def qualification_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.score_quantiles(qualification_results(spark, base_dir))


def _individual(spark, base_dir):
    return pl.individual_matches(api_matches(spark, base_dir))


def athlete_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Career win-loss table per athlete over individual matches."""
    return pl.athlete_records(_individual(spark, base_dir))


def head_to_head(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.head_to_head(_individual(spark, base_dir))


def athlete_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.athlete_progress(_individual(spark, base_dir))


def arrow_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrows shot by every athlete per category: their mean, tens, Xs and misses."""
    return pl.arrow_stats(_responses(spark, base_dir))


def upset_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return pl.upset_rates(_individual(spark, base_dir))


def _record_rows(spark, base_dir):
    """Records of the first copy of every valid page, exploded over their list
    fields."""
    from fletch.operators import records as rec
    from fletch.sources.payloads import keep_first_copies, record_list, with_parsed
    responses = _responses(spark, base_dir)
    parsed = with_parsed(keep_first_copies(responses, responses)).where("valid")
    records = parsed.select("endpoint", "file_name", "page_no", "response_id",
                            F.posexplode(record_list(F.col("v"))).alias("pos", "record"))
    records = records.withColumn("record_ord", (F.col("pos") + 1).cast("int")).drop("pos")
    keys = ["endpoint", "file_name", "page_no", "response_id", "record_ord"]
    return rec.explode_lists(records, keys), keys


def explode_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record's top-level list fields expanded into rows (a union over
    fields), with the row's fields as JSON text."""
    rows, keys = _record_rows(spark, base_dir)
    return rows.select(*keys, "row_ord", "_group",
                       F.transform_values("fields", lambda k, v: F.to_json(v)).alias("fields"))


def _flat_rows(spark, base_dir):
    """Record rows with all their fields under dotted names, written once: the
    long and the wide form read them."""
    from fletch.operators.records import flat_fields
    from fletch.session import shared_table, table_path
    rows, keys = _record_rows(spark, base_dir)
    keys += ["row_ord", "_group"]
    return shared_table(spark, "record-fields", [table_path(base_dir, "api_responses")],
                        lambda: rows.select(*keys, flat_fields(F.col("fields")).alias("flat"))), keys


def flatten_structs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Long form of the flat records: one row per record row and dotted
    column name, lists kept whole, values as JSON text."""
    rows, keys = _flat_rows(spark, base_dir)
    return rows.select(*keys, F.explode("flat").alias("column", "value"))


def api_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide table of records of every endpoint with dotted column names."""
    from fletch.operators.records import wide_records
    rows, keys = _flat_rows(spark, base_dir)
    return wide_records(rows, keys, "flat")


def athlete_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elo rating of every athlete after all decided individual matches, in
    time order, with the number of rated matches and the peak rating."""
    from fletch.operators.ratings import elo_ratings
    return elo_ratings(_individual(spark, base_dir))


def winner_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that side 1 wins, for every decided individual match from
    2026 on, from a model fitted on the earlier matches."""
    from fletch.operators.model import winner_model as fit_and_score
    return fit_and_score(_individual(spark, base_dir))[0]


def medal_table(spark: SparkSession, base_dir: str) -> DataFrame:
    results = pl.match_results(_responses(spark, base_dir), read_table(spark, base_dir, "label_aliases"),
                               keep_phase=True)
    return pl.medal_table(results)


# ---------------------------------------------------------------------------
# SQL statements of the results, run by DuckDB in the tests

_FIRST_COPIES = """(SELECT * FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY file_name, page_no ORDER BY response_id) = 1)"""

_MATCH_ROWS = f"""(
  WITH v AS (SELECT * FROM {_FIRST_COPIES} r WHERE json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(body, '$.items') = 'ARRAY'),
  i AS (SELECT response_id, file_name, page_no, unnest(json_extract(body, '$.items[*]')) AS item,
               generate_subscripts(json_extract(body, '$.items[*]'), 1) AS item_ord FROM v)
  SELECT i.*, unnest(json_extract(item, '$.Matches[*]')) AS mt,
         generate_subscripts(json_extract(item, '$.Matches[*]'), 1) AS match_ord
  FROM i WHERE json_type(item, '$.Matches') = 'ARRAY')"""


def _person(g: str, f: str) -> str:
    return f"nullif(concat_ws(' ', nullif({g}, ''), nullif({f}, '')), '')"


def _comp_sql(k: int) -> str:
    c = f"json_extract(mt, '$.Competitor{k}')"
    members = (f"CASE WHEN json_type({c}, '$.Members') = 'ARRAY' THEN list_filter(list_transform("
               f"json_extract({c}, '$.Members[*]'), lambda m: {_person(chr(109) + '->>' + repr('$.GName'), chr(109) + '->>' + repr('$.FName'))}), "
               f"lambda n: n IS NOT NULL) END")
    return f"""
    {c}->>'$.Athlete.Id' AS athlete_id_{k}, {c}->>'$.Athlete.GName' AS given_name_{k},
    {c}->>'$.Athlete.FName' AS family_name_{k},
    CASE WHEN json_type({c}, '$.Athlete') = 'OBJECT' THEN {c}->>'$.Athlete.NOC' ELSE {c}->>'$.NOC' END AS noc_{k},
    {c}->>'$.Name' AS team_name_{k}, {members} AS members_{k},
    TRY_CAST({c}->>'$.Score' AS INT) AS score_{k}, TRY_CAST({c}->>'$.QualRank' AS INT) AS qual_rank_{k},
    TRY_CAST({c}->>'$.WinLose' AS BOOLEAN) AS win_{k}, TRY_CAST({c}->>'$.Bye' AS BOOLEAN) AS bye_{k}"""


API_MATCH_ROWS_SQL = f"""
SELECT response_id, file_name, page_no, item_ord::INT AS item_ord, match_ord::INT AS match_ord,
  item->>'$.Code' AS code, TRY_CAST(mt->>'$.Phase' AS INT) AS phase, mt->>'$.Cat' AS cat,
  TRY_CAST(mt->>'$.TimeStamp' AS BIGINT) AS time_stamp, TRY_CAST(mt->>'$.IsLive' AS BOOLEAN) AS is_live,
  {_comp_sql(1)},
  {_comp_sql(2)}
FROM {_MATCH_ROWS} x"""

_INDIVIDUAL = f"""(SELECT *, CASE WHEN coalesce(win_1, false) AND NOT coalesce(win_2, false) THEN 1
                              WHEN coalesce(win_2, false) AND NOT coalesce(win_1, false) THEN 2 END AS won_side
  FROM ({API_MATCH_ROWS_SQL}) a
  WHERE NOT contains(file_name, 'team') AND athlete_id_1 IS NOT NULL AND athlete_id_2 IS NOT NULL
    AND NOT coalesce(bye_1, false) AND NOT coalesce(bye_2, false))"""

_SIDES = f"""(SELECT file_name, code, phase, time_stamp, athlete_id_1 AS athlete_id,
    won_side = 1 AS won, won_side = 2 AS lost FROM {_INDIVIDUAL} i1
  UNION ALL SELECT file_name, code, phase, time_stamp, athlete_id_2, won_side = 2, won_side = 1 FROM {_INDIVIDUAL} i2)"""

ATHLETE_RECORDS_SQL = f"""
SELECT athlete_id, count(*) AS matches, count(*) FILTER (WHERE won) AS wins,
  count(*) FILTER (WHERE lost) AS losses, count(*) FILTER (WHERE won IS NULL) AS undecided,
  CASE WHEN count(*) FILTER (WHERE won IS NOT NULL) > 0
       THEN (count(*) FILTER (WHERE won))::DOUBLE / count(*) FILTER (WHERE won IS NOT NULL) END AS win_rate,
  min(time_stamp) AS first_seen, max(time_stamp) AS last_seen
FROM {_SIDES} s GROUP BY athlete_id"""

HEAD_TO_HEAD_SQL = f"""
SELECT least(athlete_id_1, athlete_id_2) AS athlete_lo, greatest(athlete_id_1, athlete_id_2) AS athlete_hi,
  count(*) AS meetings,
  count(*) FILTER (WHERE (won_side = 1 AND athlete_id_1 < athlete_id_2) OR (won_side = 2 AND athlete_id_2 < athlete_id_1)) AS wins_lo,
  count(*) FILTER (WHERE (won_side = 1 AND athlete_id_1 > athlete_id_2) OR (won_side = 2 AND athlete_id_2 > athlete_id_1)) AS wins_hi,
  count(*) FILTER (WHERE won_side IS NULL) AS undecided, max(time_stamp) AS last_met
FROM {_INDIVIDUAL} i WHERE athlete_id_1 <> athlete_id_2 GROUP BY 1, 2"""

ATHLETE_PROGRESS_SQL = f"""
SELECT file_name, code, athlete_id, min(phase)::INT AS best_phase,
  CASE WHEN bool_or(phase = 0 AND won) THEN 'gold' WHEN bool_or(phase = 0 AND lost) THEN 'silver'
       WHEN bool_or(phase = 1 AND won) THEN 'bronze' WHEN bool_or(phase = 1 AND lost) THEN 'fourth' END AS placing,
  count(*) AS matches, count(*) FILTER (WHERE won) AS wins
FROM {_SIDES} s GROUP BY file_name, code, athlete_id"""

ARROWS_BY_ATHLETE_SQL = f"""
WITH s AS (SELECT file_name, item->>'$.Code' AS code, unnest([mt->'$.Competitor1', mt->'$.Competitor2']) AS c FROM {_MATCH_ROWS} m),
v AS (SELECT c->>'$.Athlete.Id' AS athlete_id, code,
        list_filter(list_transform(string_split(c->>'$.Arr', ','), lambda x: upper(trim(x))),
                    lambda x: regexp_full_match(x, 'X|M|[1-9]|10')) AS arrows
      FROM s WHERE NOT contains(file_name, 'team')),
n AS (SELECT *, list_transform(arrows, lambda x: CASE x WHEN 'X' THEN 10 WHEN 'M' THEN 0 ELSE TRY_CAST(x AS INT) END) AS worth
      FROM v WHERE athlete_id IS NOT NULL AND len(arrows) > 0)
SELECT athlete_id, code, count(*) AS matches, sum(len(arrows))::BIGINT AS arrows,
  sum(list_sum(worth)) / sum(len(arrows)) AS mean_arrow,
  sum(len(list_filter(worth, lambda x: x = 10)))::BIGINT AS tens,
  sum(len(list_filter(arrows, lambda x: x = 'X')))::BIGINT AS xs,
  sum(len(list_filter(arrows, lambda x: x = 'M')))::BIGINT AS misses
FROM n GROUP BY athlete_id, code"""

UPSET_RATES_SQL = f"""
SELECT code, phase, count(*) AS matches,
  count(*) FILTER (WHERE (won_side = 1 AND qual_rank_1 > qual_rank_2) OR (won_side = 2 AND qual_rank_2 > qual_rank_1)) AS upsets,
  (count(*) FILTER (WHERE (won_side = 1 AND qual_rank_1 > qual_rank_2) OR (won_side = 2 AND qual_rank_2 > qual_rank_1)))::DOUBLE
    / count(*) AS upset_rate
FROM {_INDIVIDUAL} i WHERE won_side IS NOT NULL AND qual_rank_1 IS NOT NULL AND qual_rank_2 IS NOT NULL
  AND qual_rank_1 <> qual_rank_2 GROUP BY code, phase"""

_CHAMPIONSHIP = """CASE WHEN regexp_matches(file_name, 'world_[0-9]{4}')
  THEN 'World Archery Championship ' || regexp_extract(file_name, 'world_([0-9]{4})', 1)
  ELSE regexp_replace(file_name, '\\.json$', '') END"""

FILE_METADATA_SQL = f"""
SELECT file_name, {_CHAMPIONSHIP} AS championship_name, contains(file_name, 'team') AS is_team,
  TRY_CAST(nullif(regexp_extract(file_name, 'world_([0-9]{{4}})', 1), '') AS INT) AS year,
  count(DISTINCT page_no) AS page_count
FROM api_responses GROUP BY file_name"""

UNPARSABLE_FILES_SQL = """
SELECT file_name, min(endpoint) AS endpoint, count(*) FILTER (WHERE NOT json_valid(body)) AS bad_pages,
  count(*) AS total_pages, min(page_no) FILTER (WHERE NOT json_valid(body)) AS first_bad_page
FROM api_responses GROUP BY file_name HAVING count(*) FILTER (WHERE NOT json_valid(body)) > 0"""


def _player_sql(k: int) -> str:
    c = f"json_extract(mt, '$.Competitor{k}')"
    names = (f"list_filter(list_transform(json_extract({c}, '$.Members[*]'), lambda m: "
             f"{_person(chr(109) + '->>' + repr('$.GName'), chr(109) + '->>' + repr('$.FName'))}), lambda n: n IS NOT NULL)")
    team = (f"CASE WHEN json_type({c}, '$.Members') = 'ARRAY' AND json_array_length({c}, '$.Members') > 0 "
            f"THEN array_to_string({names}, ', ') ELSE coalesce({c}->>'$.Name', '') END")
    solo = f"coalesce({_person(c + chr(45) + '>>' + repr('$.Athlete.GName'), c + chr(45) + '>>' + repr('$.Athlete.FName'))}, '')"
    return f"""CASE WHEN contains(file_name, 'team') THEN {team} ELSE {solo} END AS p{k},
    CASE WHEN contains(file_name, 'team') THEN {c}->>'$.NOC' ELSE {c}->>'$.Athlete.NOC' END AS c{k},
    TRY_CAST({c}->>'$.Score' AS INT) AS s{k}, TRY_CAST({c}->>'$.WinLose' AS BOOLEAN) AS w{k}"""


_RESULTS = f"""(
  WITH x AS (SELECT file_name, page_no, item_ord::INT AS item_ord, match_ord::INT AS match_ord,
                    item->>'$.Code' AS code, TRY_CAST(mt->>'$.Phase' AS INT) AS phase,
                    {_player_sql(1)}, {_player_sql(2)}
             FROM {_MATCH_ROWS} m
             WHERE file_name NOT IN (SELECT file_name FROM api_responses WHERE NOT json_valid(body))),
  la AS (SELECT kind, raw, min(canonical) AS canonical FROM label_aliases GROUP BY kind, raw
         HAVING count(DISTINCT canonical) = 1),
  y AS (SELECT x.*, CASE WHEN w1 THEN 'a' WHEN w2 THEN 'b' END AS winner_side,
               coalesce(lc.canonical, code) AS event_name, coalesce(lp.canonical, phase::VARCHAR) AS round_name
        FROM x LEFT JOIN la lc ON lc.kind = 'category' AND lc.raw = x.code
               LEFT JOIN la lp ON lp.kind = 'phase' AND lp.raw = x.phase::VARCHAR
        WHERE p1 <> '' OR p2 <> '')
  SELECT file_name, page_no, item_ord, match_ord, {_CHAMPIONSHIP} AS championship_name, event_name,
         round_name, p1 AS player_a, c1 AS country_a, s1 AS score_a, p2 AS player_b, c2 AS country_b,
         s2 AS score_b, winner_side, CASE winner_side WHEN 'a' THEN p1 WHEN 'b' THEN p2 END AS winner,
         CASE winner_side WHEN 'a' THEN c1 WHEN 'b' THEN c2 END AS winner_country, phase
  FROM y)"""

API_MATCH_RESULTS_SQL = f"""
SELECT file_name, page_no, item_ord, match_ord, championship_name, event_name, round_name, player_a,
       country_a, score_a, player_b, country_b, score_b, winner_side, winner, winner_country
FROM {_RESULTS} r"""

MEDAL_TABLE_SQL = f"""
WITH r AS (SELECT * FROM {_RESULTS} r WHERE phase IN (0, 1) AND winner_side IS NOT NULL),
m AS (SELECT championship_name, CASE winner_side WHEN 'a' THEN country_a ELSE country_b END AS country,
             CASE WHEN phase = 0 THEN 'gold' ELSE 'bronze' END AS medal FROM r
      UNION ALL
      SELECT championship_name, CASE winner_side WHEN 'a' THEN country_b ELSE country_a END, 'silver'
      FROM r WHERE phase = 0)
SELECT championship_name, coalesce(country, '') AS country,
  count(*) FILTER (WHERE medal = 'gold') AS gold, count(*) FILTER (WHERE medal = 'silver') AS silver,
  count(*) FILTER (WHERE medal = 'bronze') AS bronze, count(*) AS total
FROM m GROUP BY 1, 2"""

COMPETITOR_DISPLAY_NAMES_SQL = f"""
WITH a AS ({API_MATCH_ROWS_SQL}),
s AS (SELECT file_name, page_no, item_ord, match_ord, 1 AS side, {_person('given_name_1', 'family_name_1')} AS person,
             CASE WHEN len(members_1) > 0 THEN array_to_string(members_1, ' / ') END AS roster,
             team_name_1 AS team_name, noc_1 AS noc FROM a
      UNION ALL
      SELECT file_name, page_no, item_ord, match_ord, 2, {_person('given_name_2', 'family_name_2')},
             CASE WHEN len(members_2) > 0 THEN array_to_string(members_2, ' / ') END, team_name_2, noc_2 FROM a)
SELECT file_name, page_no, item_ord, match_ord, side, person, roster,
       coalesce(person, roster, team_name) AS label,
       CASE WHEN noc <> '' THEN coalesce(person, roster, team_name) || ' (' || noc || ')'
            ELSE coalesce(person, roster, team_name) END AS display
FROM s"""

QUALIFICATION_ROWS_SQL = """
WITH v AS (SELECT * FROM (SELECT * FROM api_responses
             QUALIFY row_number() OVER (PARTITION BY file_name, page_no ORDER BY response_id) = 1)
           WHERE endpoint = 'QUALIFICATION' AND json_valid(body)),
recs AS (SELECT file_name, page_no,
  CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
       WHEN json_type(body, '$.Items') = 'ARRAY' THEN json_extract(body, '$.Items[*]')
       WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]')
       WHEN json_type(body, '$.Results') = 'ARRAY' THEN json_extract(body, '$.Results[*]')
       WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]')
       WHEN json_type(body, '$.Data') = 'ARRAY' THEN json_extract(body, '$.Data[*]')
       WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
       ELSE [body::JSON] END AS rl FROM v),
r AS (SELECT file_name, page_no, unnest(rl) AS rec, generate_subscripts(rl, 1) AS record_ord FROM recs),
q AS (SELECT r.*, unnest(json_extract(rec, '$.Results[*]')) AS x,
             generate_subscripts(json_extract(rec, '$.Results[*]'), 1) AS result_ord
      FROM r WHERE json_type(rec, '$.Results') = 'ARRAY')
SELECT file_name, page_no, record_ord::INT AS record_ord, result_ord::INT AS result_ord, rec->>'$.Code' AS code,
  TRY_CAST(x->>'$.Rnk' AS INT) AS rank, TRY_CAST(x->>'$.Score' AS INT) AS score,
  TRY_CAST(x->>'$.Gold' AS INT) AS gold, TRY_CAST(x->>'$.Xnine' AS INT) AS xnine,
  x->>'$.Athlete.Id' AS athlete_id, x->>'$.Athlete.FName' AS family_name, x->>'$.Athlete.GName' AS given_name,
  x->>'$.Athlete.NOC' AS noc,
  nullif(concat_ws(' ', nullif(x->>'$.Athlete.GName', ''), nullif(x->>'$.Athlete.FName', '')), '') AS athlete_name,
  rec->>'$.GoldHeader' AS gold_header, rec->>'$.XnineHeader' AS xnine_header
FROM q"""

"""Jobs over raw match exports (the match_rows table).

Each job is job(spark, base_dir) -> DataFrame. Raw exports can hold the same
file loaded twice; rows sharing (source_file, line_no) are copies, so most
jobs first keep one row per line. Constants ending in _SQL are SQL statements
stating the same result over the stored tables, used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.operators import labels, matches
from fletch.plans.sqltext import (WS, collapse, digit_key, no_parens,
                                  role_names, strip)
from fletch.sources.tables import distinct_match_rows, match_rows, read_table

GRAND_OPEN = "Grand Open Archery Series 2025"

WINNER_COLUMNS = ["source_file", "line_no", "player_a", "score_a", "player_b", "score_b",
                  "winner_side", "winner"]


def _winner_job(spark: SparkSession, base_dir: str, rule: str) -> DataFrame:
    lines = distinct_match_rows(spark, base_dir, ["source_file", "line_no", "player_a", "player_b",
                                                   "score_a", "score_b"])
    return matches.decide_winner(lines, rule).select(*WINNER_COLUMNS)


def winner_integer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner when both scores are whole numbers; the greater wins."""
    return _winner_job(spark, base_dir, "integer")


def winner_digits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner by comparing all digit runs of the scores as lists."""
    return _winner_job(spark, base_dir, "digits")


def winner_shootoff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner by (set score, shoot-off arrow); ties go to side a."""
    return _winner_job(spark, base_dir, "shootoff")


def winner_starred(spark: SparkSession, base_dir: str) -> DataFrame:
    """Winner by first number, then a starred or plus-marked tiebreak."""
    return _winner_job(spark, base_dir, "starred")


def score_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized score text and every rule's comparison key, per side."""
    return matches.score_keys(distinct_match_rows(spark, base_dir, ["source_file", "line_no",
                                                                     "score_a", "score_b"]))


def drop_empty_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows except those naming nobody on either side."""
    return matches.drop_empty_matches(match_rows(spark, base_dir))


def select_matches(spark: SparkSession, base_dir: str, championship: str = GRAND_OPEN) -> DataFrame:
    """Rows of one championship, by exact name (pushed into the Parquet scan)."""
    return match_rows(spark, base_dir).where(F.col("championship_name") == championship)


def explode_members_cross(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.explode_members_cross(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def explode_members_zip(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.explode_members_zip(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def explode_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.explode_affiliations(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def strip_affiliations(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.strip_affiliations(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def split_affiliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.split_affiliation(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b"]))


def clean_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.clean_text(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def participants(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.participants(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"]))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.distinct_values(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "championship_name", "event", "round_name", "round"]))


def take_per_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last two lines of every event in each export file (medal matches)."""
    return matches.take_last_per_group(distinct_match_rows(spark, base_dir), 2)


def distinct_athletes_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return matches.athletes_per_championship(distinct_match_rows(
        spark, base_dir, ["source_file", "line_no", "championship_name", "player_a", "player_b", "winner"]))


def standardize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = distinct_match_rows(spark, base_dir, ["source_file", "line_no", "event", "round"])
    return labels.standardize_labels(lines, read_table(spark, base_dir, "label_aliases"))


def standardize_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = distinct_match_rows(spark, base_dir, ["source_file", "line_no", "player_a", "player_b", "winner"])
    return labels.standardize_countries(lines, read_table(spark, base_dir, "country_aliases"))


def clean_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All editions standardized into one row per athlete combination."""
    return labels.clean_matches(distinct_match_rows(spark, base_dir),
                                read_table(spark, base_dir, "label_aliases"),
                                read_table(spark, base_dir, "country_aliases"))


# ---------------------------------------------------------------------------
# SQL statements of the results, run by DuckDB in the tests

def _winner_sql(side_expr: str, keys: str) -> str:
    return f"""
WITH m AS (SELECT DISTINCT source_file, line_no, player_a, score_a, player_b, score_b FROM match_rows),
k AS (SELECT *, {keys} FROM m),
w AS (SELECT *, {side_expr} AS winner_side FROM k)
SELECT source_file, line_no, player_a, score_a, player_b, score_b, winner_side,
       CASE winner_side WHEN 'a' THEN player_a WHEN 'b' THEN player_b END AS winner
FROM w"""


WINNER_BY_INTEGER_SQL = _winner_sql(
    """CASE WHEN regexp_full_match(sa, '[0-9]+') AND regexp_full_match(sb, '[0-9]+') THEN
         CASE WHEN sa::DECIMAL(38,0) > sb::DECIMAL(38,0) THEN 'a'
              WHEN sb::DECIMAL(38,0) > sa::DECIMAL(38,0) THEN 'b' END END""",
    f"{strip('coalesce(score_a, %s)' % repr(''))} AS sa, {strip('coalesce(score_b, %s)' % repr(''))} AS sb")

WINNER_BY_DIGITS_SQL = _winner_sql(
    "CASE WHEN ka > kb THEN 'a' WHEN kb > ka THEN 'b' END",
    f"{digit_key('score_a')} AS ka, {digit_key('score_b')} AS kb")


def _shootoff_sql(x: str, p: str) -> str:
    c = collapse(x)
    t = f"regexp_extract({c}, '^[0-9]+ ([0-9Xx+*]+)$', 1)"
    return f"""
  CASE WHEN regexp_full_match({c}, '[0-9]+( [0-9Xx+*]+)?') THEN regexp_extract({c}, '^[0-9]+')::INT ELSE -1 END AS {p}_base,
  CASE WHEN regexp_full_match({c}, '[0-9]+ [0-9Xx+*]+') THEN
         CASE WHEN {t} IN ('X', 'x') THEN 11
              WHEN regexp_matches({t}, '[0-9]') THEN regexp_extract({t}, '[0-9]+')::INT
              WHEN regexp_matches({t}, '[+*]') THEN 1 ELSE 0 END
       ELSE -1 END AS {p}_tb"""


WINNER_BY_SHOOTOFF_SQL = _winner_sql(
    "CASE WHEN b_base > a_base OR (b_base = a_base AND b_tb > a_tb) THEN 'b' ELSE 'a' END",
    _shootoff_sql("score_a", "a") + "," + _shootoff_sql("score_b", "b"))


def _first_run(x: str) -> str:
    return f"coalesce(nullif(regexp_extract(coalesce({x}, ''), '[0-9]+'), '')::INT, -1)"


def _starred_sql(x: str, p: str) -> str:
    toks = f"list_filter(string_split({collapse(f'coalesce({x}, {chr(39)}{chr(39)})')}, ' '), lambda t: t <> '')"
    head = f"{toks}[1]"
    marked = f"list_filter({toks}[2:], lambda t: regexp_matches(t, '[+*]'))[1]"
    return f"""
  {_first_run(head)} AS {p}_first,
  CASE WHEN regexp_matches(coalesce({head}, ''), '[+*]') THEN {_first_run(head)}
       WHEN {marked} IS NOT NULL THEN {_first_run(marked)} ELSE -1 END AS {p}_tn,
  CASE WHEN regexp_matches(coalesce({head}, ''), '[+*]') OR {marked} IS NOT NULL THEN 1 ELSE 0 END AS {p}_tf"""


WINNER_BY_STARRED_SQL = _winner_sql(
    """CASE WHEN b_first > a_first THEN 'b' WHEN a_first > b_first THEN 'a'
            WHEN b_tn > a_tn OR (b_tn = a_tn AND b_tf > a_tf) THEN 'b' ELSE 'a' END""",
    _starred_sql("score_a", "a") + "," + _starred_sql("score_b", "b"))


def _score_side_sql(side: str) -> str:
    c = collapse(f"score_{side}")
    return f"""
SELECT source_file, line_no, '{side}' AS side, score_{side} AS score, {c} AS clean,
  CASE WHEN regexp_full_match({c}, '[0-9]+ [0-9Xx+*]+')
       THEN regexp_extract({c}, '^[0-9]+') || '^' || upper(regexp_extract({c}, '^[0-9]+ (.*)$', 1))
       ELSE {c} END AS norm,
  {digit_key(f'score_{side}')} AS digit_key,
  {_shootoff_sql(f'score_{side}', 'x').replace('x_base', 'base').replace('x_tb', 'tiebreak')}
FROM (SELECT DISTINCT source_file, line_no, score_a, score_b FROM match_rows)"""


SCORE_KEYS_SQL = _score_side_sql("a") + "\nUNION ALL" + _score_side_sql("b")

NON_EMPTY_MATCHES_SQL = f"""
SELECT * FROM match_rows
WHERE NOT (coalesce({strip('player_a')}, '') = '' AND coalesce({strip('player_b')}, '') = '')"""

GRAND_OPEN_ROWS_SQL = f"SELECT * FROM match_rows WHERE championship_name = '{GRAND_OPEN}'"


def _members(x: str) -> str:
    parts = f"list_filter(list_transform(string_split_regex({x}, '{WS}*[/,]{WS}*'), lambda p: {strip('p')}), lambda p: p <> '')"
    return f"coalesce({parts}, [])"


def _one_null(lst: str) -> str:
    return f"CASE WHEN len({lst}) = 0 THEN [NULL] ELSE {lst} END"


MEMBER_COMBINATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, player_a, player_b, winner FROM match_rows),
l AS (SELECT source_file, line_no, {_one_null(_members('player_a'))} AS la,
             {_one_null(_members('player_b'))} AS lb, {_one_null(_members('winner'))} AS lw FROM m)
SELECT source_file, line_no, xa AS member_a, xb AS member_b, xw AS member_winner
FROM l, (SELECT unnest(l.la) AS xa) ua, (SELECT unnest(l.lb) AS xb) ub, (SELECT unnest(l.lw) AS xw) uw"""

MEMBER_SLOTS_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, player_a, player_b, winner FROM match_rows),
l AS (SELECT source_file, line_no, {_members('player_a')} AS la, {_members('player_b')} AS lb,
             {_members('winner')} AS lw FROM m)
SELECT source_file, line_no, i::INT AS member_ord, la[i] AS member_a, lb[i] AS member_b, lw[i] AS member_winner
FROM l, (SELECT unnest(range(1, greatest(len(l.la), len(l.lb), len(l.lw), 1) + 1)) AS i) r"""


def _affs(x: str) -> str:
    return f"list_distinct(list_transform(regexp_extract_all({x}, '\\(([^)]*)\\)', 1), lambda t: {strip('t')}))"


ROLE_AFFILIATIONS_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, player_a, player_b, winner FROM match_rows),
r AS (SELECT source_file, line_no, 'a' AS role, {_affs('player_a')} AS affs FROM m
      UNION ALL SELECT source_file, line_no, 'b', {_affs('player_b')} FROM m
      UNION ALL SELECT source_file, line_no, 'winner', {_affs('winner')} FROM m)
SELECT source_file, line_no, role, x AS affiliation
FROM r, (SELECT unnest({_one_null('coalesce(r.affs, [])')}) AS x) u"""

STRIPPED_NAMES_SQL = f"""
SELECT DISTINCT source_file, line_no, {no_parens('player_a')} AS player_a,
       {no_parens('player_b')} AS player_b, {no_parens('winner')} AS winner
FROM match_rows"""


def _split_side(side: str) -> str:
    v = f"player_{side}"
    return f"""
SELECT source_file, line_no, '{side}' AS side, {v} AS value,
  {strip(f"regexp_extract({v}, '^([^(]*)', 1)")} AS name,
  CASE WHEN regexp_matches({v}, '\\([^)]*\\)') THEN {strip(f"regexp_extract({v}, '\\(([^)]*)\\)', 1)")} END AS affiliation,
  regexp_replace({strip(v)}, '{WS}*\\(.{{3}}\\)$', '') AS without_code
FROM (SELECT DISTINCT source_file, line_no, player_a, player_b FROM match_rows)"""


SPLIT_LABELS_SQL = _split_side("a") + "\nUNION ALL" + _split_side("b")


def _clean_name(x: str) -> str:
    c = collapse(f"regexp_replace({x}, '\\[[^\\]]*\\]', '', 'g')")
    return f"CASE WHEN {c} = '' OR lower({c}) = 'nan' THEN NULL ELSE {c} END"


CLEAN_NAME_FIELDS_SQL = f"""
SELECT DISTINCT source_file, line_no, {_clean_name('player_a')} AS player_a,
       {_clean_name('player_b')} AS player_b, {_clean_name('winner')} AS winner
FROM match_rows"""

ROLE_NAMES_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, player_a, player_b, winner FROM match_rows),
r AS (SELECT source_file, line_no, 'a' AS role, {role_names('player_a')} AS names FROM m
      UNION ALL SELECT source_file, line_no, 'b', {role_names('player_b')} FROM m
      UNION ALL SELECT source_file, line_no, 'winner', {role_names('winner')} FROM m)
SELECT role, name, count(*) AS matches
FROM r, (SELECT unnest(r.names) AS name) u GROUP BY role, name"""

LABEL_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT source_file, line_no, championship_name, event, round_name, round FROM match_rows),
k AS (SELECT 'championship' AS kind, championship_name AS value, source_file FROM m
      UNION ALL SELECT 'event', event, source_file FROM m
      UNION ALL SELECT 'section', round_name, source_file FROM m
      UNION ALL SELECT 'round', round, source_file FROM m)
SELECT kind, value, count(*) AS rows, count(DISTINCT source_file) AS files
FROM k WHERE value IS NOT NULL GROUP BY kind, value"""

LAST_TWO_PER_EVENT_SQL = """
SELECT source_file, event, pos::INT AS pos, line_no, round, player_a, player_b, score_a, score_b, winner
FROM (SELECT *, row_number() OVER (PARTITION BY source_file, event ORDER BY line_no DESC) AS pos
      FROM (SELECT DISTINCT * FROM match_rows)) WHERE pos <= 2"""

UNAMBIGUOUS_ALIASES = """(SELECT kind, raw, min(canonical) AS canonical FROM label_aliases
  GROUP BY kind, raw HAVING count(DISTINCT canonical) = 1)"""

LABEL_MAPPINGS_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, event, round FROM match_rows),
k AS (SELECT 'event' AS kind, event AS raw FROM m UNION ALL SELECT 'round', round FROM m),
c AS (SELECT kind, raw, count(*) AS rows FROM k WHERE raw IS NOT NULL GROUP BY kind, raw)
SELECT c.kind, c.raw, coalesce(a.canonical, c.raw) AS lenient, a.canonical AS strict, c.rows
FROM c LEFT JOIN {UNAMBIGUOUS_ALIASES} a ON a.kind = c.kind AND a.raw = c.raw"""

COUNTRY_CODES_SQL = f"""
WITH r AS ({ROLE_AFFILIATIONS_SQL}),
c AS (SELECT affiliation, count(*) AS mentions FROM r WHERE affiliation IS NOT NULL GROUP BY affiliation)
SELECT c.affiliation, coalesce(ca.code, c.affiliation) AS code, ca.code IS NOT NULL AS known, c.mentions
FROM c LEFT JOIN country_aliases ca ON ca.raw = c.affiliation"""

CHAMPIONSHIP_MENTIONS_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, line_no, championship_name, player_a, player_b, winner FROM match_rows
           WHERE championship_name IS NOT NULL),
r AS (SELECT championship_name, {role_names('player_a')} AS names FROM m
      UNION ALL SELECT championship_name, {role_names('player_b')} FROM m
      UNION ALL SELECT championship_name, {role_names('winner')} FROM m)
SELECT championship_name, count(DISTINCT name)::DOUBLE AS athletes_est, count(*) AS mentions
FROM r, (SELECT unnest(r.names) AS name) u GROUP BY championship_name"""


def _combo_lists(x: str) -> str:
    members = f"CASE WHEN {x} IS NULL THEN [NULL] ELSE string_split({no_parens(x)}, ' / ') END"
    countries = _one_null(f"list_distinct(coalesce(regexp_extract_all({x}, '\\(([^)]*)\\)', 1), []))")
    return f"{members} AS {x}_m, {countries} AS {x}_c"


CLEANED_MATCHES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM match_rows),
e AS (SELECT m.*, coalesce(le.canonical, m.event) AS ev, coalesce(lr.canonical, m.round) AS rd
      FROM m LEFT JOIN {UNAMBIGUOUS_ALIASES} le ON le.kind = 'event' AND le.raw = {strip('m.event')}
             LEFT JOIN {UNAMBIGUOUS_ALIASES} lr ON lr.kind = 'round' AND lr.raw = {strip('m.round')}),
l AS (SELECT *, {_combo_lists('player_a')}, {_combo_lists('player_b')}, {_combo_lists('winner')} FROM e),
x AS (SELECT l.*, pa, ca, pb, cb, pw, cw FROM l,
        (SELECT unnest(l.player_a_m) AS pa) u1, (SELECT unnest(l.player_a_c) AS ca) u2,
        (SELECT unnest(l.player_b_m) AS pb) u3, (SELECT unnest(l.player_b_c) AS cb) u4,
        (SELECT unnest(l.winner_m) AS pw) u5, (SELECT unnest(l.winner_c) AS cw) u6)
SELECT source_file, line_no, championship_name, ev AS event, rd AS round_name,
       pa AS player_a, coalesce(k1.code, ca) AS player_a_country, score_a,
       pb AS player_b, coalesce(k2.code, cb) AS player_b_country, score_b,
       pw AS winner, coalesce(k3.code, cw) AS winner_country
FROM x LEFT JOIN country_aliases k1 ON k1.raw = ca LEFT JOIN country_aliases k2 ON k2.raw = cb
       LEFT JOIN country_aliases k3 ON k3.raw = cw"""



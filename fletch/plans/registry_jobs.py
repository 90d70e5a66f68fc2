"""Jobs over athlete lists, document lines and name corrections, and the
enrichment of match exports with birth dates and states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.operators import registry as reg
from fletch.plans.sqltext import WS, collapse, digit_key, no_parens, role_names, strip, valid_dob
from fletch.sources.tables import distinct_match_rows, read_table

ATHLETE_COLUMNS = ["file_name", "priority", "row_no", "event_name", "name", "dob", "state_unit"]
NAME_LINE_COLUMNS = ["source_file", "line_no", "championship_name", "player_a", "player_b", "winner"]


def _athletes(spark, base_dir):
    return read_table(spark, base_dir, "athlete_rows", ATHLETE_COLUMNS)


def _fixes(spark, base_dir):
    return read_table(spark, base_dir, "name_fixes", ["fix_id", "alias", "canonical"])


def document_athletes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Athlete list rows read from document text lines."""
    return reg.document_athletes(read_table(spark, base_dir, "doc_lines"))


def normalize_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.normalize_labels(_athletes(spark, base_dir))


def keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.keep_first(_athletes(spark, base_dir))


def lookup_key(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.state_lookup_keys(read_table(spark, base_dir, "athlete_rows", ["state_unit"]))


def correct_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.correct_names(distinct_match_rows(spark, base_dir, NAME_LINE_COLUMNS), _fixes(spark, base_dir))


def name_fix_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closest athlete-list names for every match name that no list contains."""
    return reg.name_fix_candidates(distinct_match_rows(spark, base_dir, NAME_LINE_COLUMNS),
                                   _athletes(spark, base_dir), _fixes(spark, base_dir))


def compare_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    return reg.compare_vocabularies(_athletes(spark, base_dir),
                                    distinct_match_rows(spark, base_dir, ["source_file", "line_no", "event"]))


ENRICHED_COLUMNS = ["source_file", "line_no", "championship_name", "event_name", "round_name",
                    "player_a", "player_a_dob", "player_a_state", "score_a",
                    "player_b", "player_b_dob", "player_b_state", "score_b",
                    "winner", "winner_dob", "winner_state"]


# ---------------------------------------------------------------------------
# SQL statements of the results, run by DuckDB in the tests

def _clean_event(x: str) -> str:
    return (f"upper({strip(f'replace(replace({x}, {chr(39)}MEDAL TALLY - {chr(39)}, {chr(39)}{chr(39)}), '
                            f'{chr(39)}Junior National Archery Championship -{chr(39)}, {chr(39)}{chr(39)})')})")


NORMALIZED_ATHLETE_LABELS_SQL = f"""
SELECT file_name, row_no, {_clean_event('event_name')} AS event_name, upper({strip('name')}) AS name,
       upper({strip('state_unit')}) AS state_unit FROM athlete_rows"""

PARSED_DATES_SQL = f"""
SELECT file_name, row_no, {strip('dob')} AS dob_text, {valid_dob('dob')} AS dob,
  CASE WHEN dob IS NULL OR {strip('dob')} IN ('', 'nan') THEN 'missing'
       WHEN {valid_dob('dob')} IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM athlete_rows"""

_REGISTRY = f"""(SELECT upper({collapse('name')}) AS name, priority, file_name, row_no,
    {_clean_event('event_name')} AS event_name, {valid_dob('dob')} AS dob,
    upper({strip('state_unit')}) AS state_unit FROM athlete_rows WHERE upper({collapse('name')}) <> '')"""

REGISTRY_BY_NAME_SQL = f"""
SELECT name, count(*) AS record_count, count(DISTINCT dob) AS dob_count,
  list({{'priority': priority, 'file_name': file_name, 'row_no': row_no, 'event_name': event_name,
         'dob': dob, 'state_unit': state_unit}} ORDER BY priority, file_name, row_no) AS records
FROM {_REGISTRY} r GROUP BY name"""

FIRST_LISTINGS_SQL = f"""
SELECT name, file_name, row_no, event_name, dob, state_unit, listings FROM (
  SELECT upper({collapse('name')}) AS name, file_name, row_no, event_name, dob, state_unit,
         row_number() OVER (PARTITION BY upper({collapse('name')}) ORDER BY priority, file_name, row_no) AS rn,
         count(*) OVER (PARTITION BY upper({collapse('name')})) AS listings
  FROM athlete_rows WHERE upper({collapse('name')}) <> '') WHERE rn = 1"""

STATE_KEYS_SQL = """
SELECT state_unit,
  trim(regexp_replace(regexp_replace(regexp_replace(replace(lower(state_unit), '&', ' and '),
       '[^a-z0-9]+', ' ', 'g'), '\\band\\b', ' ', 'g'), ' +', ' ', 'g')) AS key,
  count(*) AS rows
FROM athlete_rows WHERE state_unit IS NOT NULL GROUP BY state_unit"""

_FIXES = "(SELECT alias, arg_max(canonical, fix_id) AS canonical FROM name_fixes GROUP BY alias)"

_ROLE_NAMES = f"""(
  WITH m AS (SELECT DISTINCT source_file, line_no, championship_name, player_a, player_b, winner FROM match_rows),
  r AS (SELECT source_file, line_no, championship_name, 'a' AS role, {role_names('player_a')} AS names FROM m
        UNION ALL SELECT source_file, line_no, championship_name, 'b', {role_names('player_b')} FROM m
        UNION ALL SELECT source_file, line_no, championship_name, 'winner', {role_names('winner')} FROM m)
  SELECT source_file, line_no, championship_name, role, name FROM r, (SELECT unnest(r.names) AS name) u)"""

_CORRECTED = f"""(SELECT n.source_file, n.line_no, n.championship_name, n.role,
    coalesce(f.canonical, n.name) AS name FROM {_ROLE_NAMES} n LEFT JOIN {_FIXES} f ON f.alias = n.name)"""

_BEST = f"""(SELECT name, dob, state_unit, file_name, row_no FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY priority, file_name, row_no) AS rn
    FROM {_REGISTRY} r WHERE dob IS NOT NULL) WHERE rn = 1)"""

NAME_CORRECTIONS_SQL = f"""
SELECT n.name, coalesce(f.canonical, n.name) AS corrected, f.canonical IS NOT NULL AS fixed, n.mentions
FROM (SELECT name, count(*) AS mentions FROM {_ROLE_NAMES} x GROUP BY name) n
LEFT JOIN {_FIXES} f ON f.alias = n.name"""

BIRTH_DATES_BY_NAME_SQL = f"""
SELECT c.name, b.dob, b.state_unit, b.file_name, b.row_no
FROM (SELECT DISTINCT name FROM {_CORRECTED} x) c LEFT JOIN {_BEST} b ON b.name = c.name"""

UNMATCHED_NAMES_SQL = f"""
WITH rn AS (SELECT DISTINCT role, name FROM {_CORRECTED} x),
reg AS (SELECT DISTINCT name FROM {_REGISTRY} r),
roles AS (SELECT unnest(['a', 'b', 'winner']) AS role)
SELECT 'registry_only' AS kind, roles.role, reg.name FROM reg, roles
WHERE NOT EXISTS (SELECT 1 FROM rn WHERE rn.role = roles.role AND rn.name = reg.name)
UNION ALL
SELECT 'no_dob', rn.role, rn.name FROM rn WHERE rn.name NOT IN (SELECT name FROM {_BEST} b)"""

VOCABULARY_SIDES_SQL = f"""
WITH r AS (SELECT {_clean_event('event_name')} AS label, count(*) AS n FROM athlete_rows
           WHERE {_clean_event('event_name')} <> '' GROUP BY 1),
m AS (SELECT upper({strip('event')}) AS label, count(*) AS n
      FROM (SELECT DISTINCT source_file, line_no, event FROM match_rows) WHERE upper({strip('event')}) <> '' GROUP BY 1)
SELECT coalesce(r.label, m.label) AS label,
  CASE WHEN r.n IS NOT NULL AND m.n IS NOT NULL THEN 'both' WHEN r.n IS NOT NULL THEN 'registry' ELSE 'matches' END AS side,
  coalesce(r.n, 0) AS registry_rows, coalesce(m.n, 0) AS match_rows
FROM r FULL OUTER JOIN m ON r.label = m.label"""

COVERAGE_BY_CHAMPIONSHIP_SQL = f"""
WITH c AS (SELECT DISTINCT championship_name, name FROM {_CORRECTED} x WHERE championship_name IS NOT NULL)
SELECT championship_name, count(*) AS names, count(b.dob) AS with_dob, count(b.dob) / count(*) AS coverage
FROM c LEFT JOIN {_BEST} b ON b.name = c.name GROUP BY championship_name"""


def _members_sql(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN [NULL] ELSE list_transform(string_split({no_parens(x)}, ' / '), "
            f"lambda p: upper({collapse('p')})) END")


_ENRICHED_BASE = f"""
WITH m AS (SELECT DISTINCT * FROM match_rows),
l AS (SELECT *, {_members_sql('player_a')} AS la, {_members_sql('player_b')} AS lb,
             {_members_sql('winner')} AS lw FROM m),
x AS (SELECT l.source_file, l.line_no, l.championship_name, l.event AS event_name, l.round AS round_name,
             l.score_a, l.score_b, xa, xb, xw FROM l,
      (SELECT unnest(l.la) AS xa) u1, (SELECT unnest(l.lb) AS xb) u2, (SELECT unnest(l.lw) AS xw) u3),
c AS (SELECT x.*, coalesce(f1.canonical, xa) AS player_a, coalesce(f2.canonical, xb) AS player_b,
             coalesce(f3.canonical, xw) AS winner0
      FROM x LEFT JOIN {_FIXES} f1 ON f1.alias = xa LEFT JOIN {_FIXES} f2 ON f2.alias = xb
             LEFT JOIN {_FIXES} f3 ON f3.alias = xw),
d AS (SELECT c.*, b1.dob AS player_a_dob, b1.state_unit AS player_a_state, b2.dob AS player_b_dob,
             b2.state_unit AS player_b_state, b3.dob AS dob0, b3.state_unit AS state0,
             {digit_key('score_a')} AS ka, {digit_key('score_b')} AS kb
      FROM c LEFT JOIN {_BEST} b1 ON b1.name = c.player_a LEFT JOIN {_BEST} b2 ON b2.name = c.player_b
             LEFT JOIN {_BEST} b3 ON b3.name = c.winner0),
r AS (SELECT d.*, CASE WHEN dob0 IS NULL AND ka > kb THEN player_a
                       WHEN dob0 IS NULL AND kb > ka THEN player_b END AS new_winner,
             coalesce(dob0 IS NULL AND ka <> kb, false) AS retried FROM d),
f AS (SELECT r.*, retried AND new_winner IS DISTINCT FROM winner0 AS repaired,
             CASE WHEN retried THEN new_winner ELSE winner0 END AS winner,
             CASE WHEN retried THEN b4.dob ELSE dob0 END AS winner_dob,
             CASE WHEN retried THEN b4.state_unit ELSE state0 END AS winner_state
      FROM r LEFT JOIN {_BEST} b4 ON b4.name = r.new_winner)"""

ENRICHED_MATCHES_SQL = _ENRICHED_BASE + """
SELECT source_file, line_no, championship_name, event_name, round_name, player_a, player_a_dob,
       player_a_state, score_a, player_b, player_b_dob, player_b_state, score_b, winner, winner_dob, winner_state
FROM f"""

REPAIRED_WINNERS_SQL = _ENRICHED_BASE + """
SELECT source_file, line_no, player_a, player_b, score_a, score_b, winner, winner_dob, winner_state, repaired
FROM f"""


def _doc_event(x: str) -> str:
    names = ["RECURVE MEN", "RECURVE WOMEN", "COMPOUND MEN", "COMPOUND WOMEN",
             "INDIAN ROUND MEN", "INDIAN ROUND WOMEN"]
    whens = " ".join(f"WHEN contains({x}, '{n}') THEN '{n}'" for n in names)
    return f"CASE {whens} END"


DOCUMENT_ATHLETES_SQL = f"""
WITH h AS (SELECT *, {_doc_event('text')} AS heading,
                  string_split_regex({strip('text')}, '{WS}+') AS t FROM doc_lines),
e AS (SELECT *, last_value(heading IGNORE NULLS) OVER (PARTITION BY doc_id ORDER BY page_no, line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_name FROM h)
SELECT doc_id, page_no, line_no, event_name, array_to_string(t[3:len(t) - 5], ' ') AS name,
       t[len(t) - 4] AS dob, t[len(t) - 2] AS state_unit
FROM e WHERE len(t) > 5 AND contains(text, '.')"""



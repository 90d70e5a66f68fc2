"""Match-export jobs compared with their SQL statements on small and odd data."""

import os

import pytest

from fletch.plans import match_jobs as mj
from tests.frames import assert_same_rows, duckdb_frame

CASES = [
    (mj.winner_integer, mj.WINNER_BY_INTEGER_SQL),
    (mj.winner_digits, mj.WINNER_BY_DIGITS_SQL),
    (mj.winner_shootoff, mj.WINNER_BY_SHOOTOFF_SQL),
    (mj.winner_starred, mj.WINNER_BY_STARRED_SQL),
    (mj.score_keys, mj.SCORE_KEYS_SQL),
    (mj.drop_empty_matches, mj.NON_EMPTY_MATCHES_SQL),
    (mj.select_matches, mj.GRAND_OPEN_ROWS_SQL),
    (mj.explode_members_cross, mj.MEMBER_COMBINATIONS_SQL),
    (mj.explode_members_zip, mj.MEMBER_SLOTS_SQL),
    (mj.explode_affiliations, mj.ROLE_AFFILIATIONS_SQL),
    (mj.strip_affiliations, mj.STRIPPED_NAMES_SQL),
    (mj.split_affiliation, mj.SPLIT_LABELS_SQL),
    (mj.clean_text, mj.CLEAN_NAME_FIELDS_SQL),
    (mj.participants, mj.ROLE_NAMES_SQL),
    (mj.distinct_values, mj.LABEL_COUNTS_SQL),
    (mj.take_per_group, mj.LAST_TWO_PER_EVENT_SQL),
    (mj.standardize_labels, mj.LABEL_MAPPINGS_SQL),
    (mj.standardize_countries, mj.COUNTRY_CODES_SQL),
    (mj.clean_matches, mj.CLEANED_MATCHES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))


def test_distinct_athletes_within_tolerance(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r["championship_name"]: r for r in mj.distinct_athletes_approx(spark, base).collect()}
    exact = duckdb_frame(base, mj.CHAMPIONSHIP_MENTIONS_SQL)
    assert len(got) == len(exact)
    for _, row in exact.iterrows():
        g = got[row["championship_name"]]
        assert g["mentions"] == row["mentions"]
        assert abs(g["athletes_est"] - row["athletes_est"]) <= 0.05 * row["athletes_est"]

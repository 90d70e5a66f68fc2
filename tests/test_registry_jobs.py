"""Registry and enrichment jobs compared with their SQL statements."""

import os

import pytest

from fletch.plans import registry_jobs as rj
from tests.frames import assert_same_rows, duckdb_frame

CASES = [
    (rj.normalize_labels, rj.NORMALIZED_ATHLETE_LABELS_SQL),
    (rj.keep_first, rj.FIRST_LISTINGS_SQL),
    (rj.lookup_key, rj.STATE_KEYS_SQL),
    (rj.correct_names, rj.NAME_CORRECTIONS_SQL),
    (rj.compare_vocabularies, rj.VOCABULARY_SIDES_SQL),
    (rj.document_athletes, rj.DOCUMENT_ATHLETES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))

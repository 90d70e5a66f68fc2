"""API payload jobs compared with SQL statements, or with plain-Python
versions of the same rules where SQL cannot state them."""

import json
import os
from collections import Counter

import pandas as pd
import pytest

from fletch.plans import api_jobs as aj
from tests.frames import assert_same_rows, duckdb_frame

CASES = [
    (aj.api_matches, aj.API_MATCH_ROWS_SQL),
    (aj.api_match_results, aj.API_MATCH_RESULTS_SQL),
    (aj.payload_parse_report, aj.UNPARSABLE_FILES_SQL),
    (aj.add_file_metadata, aj.FILE_METADATA_SQL),
    (aj.compose_names, aj.COMPETITOR_DISPLAY_NAMES_SQL),
    (aj.athlete_records, aj.ATHLETE_RECORDS_SQL),
    (aj.head_to_head, aj.HEAD_TO_HEAD_SQL),
    (aj.athlete_progress, aj.ATHLETE_PROGRESS_SQL),
    (aj.upset_rates, aj.UPSET_RATES_SQL),
    (aj.arrow_stats, aj.ARROWS_BY_ATHLETE_SQL),
    (aj.medal_table, aj.MEDAL_TABLE_SQL),
    (aj.qualification_results, aj.QUALIFICATION_ROWS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_root, folder, job, sql):
    base = os.path.join(data_root, folder)
    assert_same_rows(job(spark, base), duckdb_frame(base, sql))


def _records(body):
    """Plain-Python statement of the record-list rule."""
    try:
        v = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if isinstance(v, list):
        return v
    if isinstance(v, dict):
        for k in ("Items", "items", "Results", "results", "Data", "data"):
            if k in v and isinstance(v[k], list):
                return v[k]
        arrays = [x for x in v.values() if isinstance(x, list)]
        if len(arrays) == 1:
            return arrays[0]
        return [v]
    return []


def _canon(x):
    return json.dumps(x, sort_keys=True)


def _responses(base):
    return pd.read_parquet(os.path.join(base, "api_responses.parquet"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unwrap_records_matches_python_rule(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    expected = Counter()
    for r in _responses(base).itertuples():
        recs = _records(r.body)
        for i, rec in enumerate(recs or [], start=1):
            expected[(r.response_id, i, _canon(rec))] += 1
    got = Counter((r["response_id"], r["record_ord"], _canon(json.loads(r["record"])))
                  for r in aj.unwrap_records(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trim_page_runs_matches_python_rule(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    df = _responses(base).sort_values("response_id").drop_duplicates(["file_name", "page_no"])
    expected = set()
    for f, g in df.groupby("file_name"):
        empties = [p for p, b in zip(g.page_no, g.body) if _records(b) == []]
        stop = min(empties) if empties else None
        for p, rid in zip(g.page_no, g.response_id):
            if stop is None or p <= stop:
                expected.add((f, int(p), int(rid), stop is not None and p == stop))
    got = {(r["file_name"], r["page_no"], r["response_id"], r["is_stop"])
           for r in aj.trim_page_runs(spark, base).collect()}
    assert got == expected


def test_score_quantiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    qual = duckdb_frame(base, aj.QUALIFICATION_ROWS_SQL)
    qual = qual[qual.score.notna()]
    got = {r["code"]: r for r in aj.qualification_score_quantiles(spark, base).collect()}
    assert set(got) == set(qual.code)
    for code, g in qual.groupby("code"):
        scores = sorted(g.score.astype(int))
        n = len(scores)
        row = got[code]
        assert row["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            e = row[name]
            below = sum(s < e for s in scores)
            at_most = sum(s <= e for s in scores)
            assert below - 0.01 * n <= q * n <= at_most + 0.01 * n, (code, name, e)


def test_winner_model_held_out_quality(spark, data_root):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.sql import functions as F

    from fletch.operators import payloads as pl
    from fletch.operators.model import winner_model

    base = os.path.join(data_root, "sf0.01")
    ind = pl.individual_matches(aj.api_matches(spark, base))
    scores, labelled = winner_model(ind)
    test_rows = ind.where(F.col("won_side").isNotNull() & (F.col("athlete_id_1") != F.col("athlete_id_2"))
                          & (F.col("time_stamp") >= 1767225600))
    assert scores.count() == test_rows.count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_win_1", labelCol="label").evaluate(labelled)
    p = F.least(F.greatest(F.col("p_win_1"), F.lit(1e-15)), F.lit(1 - 1e-15))
    loss = labelled.select(F.avg(-(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p)))).first()[0]
    assert auc >= 0.78 and loss <= 0.55


def test_explode_lists_is_a_union_over_list_fields(spark):
    from pyspark.sql import functions as F

    from fletch.operators.records import explode_lists, flat_fields, wide_records

    bodies = [(1, '{"k": 1, "a": [{"k": 2}, {"x": 3}], "b": []}'), (2, '7'), (3, '{"k": {"z": {"y": [1, 2]}}}'),
              (4, '{"a":' * 30 + '"{"' + "}" * 30), (5, '{"e": {}, "n": null}')]
    recs = spark.createDataFrame(bodies, "rid int, body string").select("rid", F.parse_json("body").alias("record"))
    rows = explode_lists(recs, ["rid"])
    got = sorted((r.rid, r._group or "", tuple(sorted((k, None if v is None else v.toJson())
                                                      for k, v in r.fields.items())))
                 for r in rows.select("rid", "_group", "fields").collect())
    assert got == sorted([
        (1, "a", (("k", "2"),)), (1, "a", (("k", "1"), ("x", "3"))), (1, "", (("b", None), ("k", "1"))),
        (2, "", (("value", "7"),)), (3, "", (("k", '{"z":{"y":[1,2]}}'),)),
        (4, "", (("a", '{"a":' * 29 + '"{"' + "}" * 29),)), (5, "", (("e", "{}"), ("n", "null")))])
    flat = rows.select("rid", "row_ord", flat_fields(F.col("fields")).alias("flat"))
    assert {r.rid: r.flat for r in flat.where("rid > 2").collect()} == {
        3: {"k.z.y": "[1,2]"}, 4: {".".join("a" * 30): '"{"'}, 5: {"e": "{}", "n": "null"}}
    wide = wide_records(flat, ["rid", "row_ord"], "flat")
    assert {"k", "x", "k.z.y", "value"} < set(wide.columns) and wide.count() == 7


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_athlete_ratings_match_sequential_elo(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    m = duckdb_frame(base, f"""SELECT * FROM ({aj._INDIVIDUAL}) x
        WHERE won_side IS NOT NULL AND athlete_id_1 <> athlete_id_2
        ORDER BY time_stamp, file_name, page_no, item_ord, match_ord""")
    rating, count, peak = {}, {}, {}
    for a, b, won in zip(m.athlete_id_1, m.athlete_id_2, m.won_side):
        ra, rb = rating.get(a, 1500.0), rating.get(b, 1500.0)
        e = 1 / (1 + 10 ** ((rb - ra) / 400))
        d = 32 * ((1.0 if won == 1 else 0.0) - e)
        rating[a], rating[b] = ra + d, rb - d
        for x in (a, b):
            count[x] = count.get(x, 0) + 1
            peak[x] = max(peak.get(x, rating[x]), rating[x])
    got = {r.athlete_id: r for r in aj.athlete_ratings(spark, base).collect()}
    assert set(got) == set(rating)
    for x, r in got.items():
        assert r.rated_matches == count[x]
        assert abs(r.rating - rating[x]) < 1e-6 and abs(r.peak - peak[x]) < 1e-6


def test_ratings_of_a_long_rivalry_take_a_job_for_each_slice(spark):
    from fletch.operators.ratings import elo_ratings

    # made-up matches: A and B meet again and again, C comes in now and then
    played = [(t, "f", 1, 1, 1, 1 + t % 3 % 2, "A", "C" if t % 7 == 0 else "B") for t in range(60)]
    ind = spark.createDataFrame(played, "time_stamp long, file_name string, page_no int, item_ord int, match_ord int, "
                                        "won_side int, athlete_id_1 string, athlete_id_2 string")
    rating = dict.fromkeys("ABC", 1500.0)
    for *_, won, a, b in played:
        gain = 32 * ((won == 1) - 1 / (1 + 10 ** ((rating[b] - rating[a]) / 400)))
        rating[a], rating[b] = rating[a] + gain, rating[b] - gain
    spark.sparkContext.setJobGroup("ratings", "ratings of a long rivalry")
    got = {r.athlete_id: r for r in elo_ratings(ind, slice_matches=20).collect()}
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("ratings")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert {a: round(r.rating, 6) for a, r in got.items()} == {a: round(r, 6) for a, r in rating.items()}
    assert {a: r.rated_matches for a, r in got.items()} == {"A": 60, "B": 51, "C": 9}
    assert len(jobs) < 40

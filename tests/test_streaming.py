"""Incremental jobs: split a stored table into batches delivered out of order
and twice, stop and resume, and compare the final table with the batch job."""

import os
import tempfile
from collections import Counter

import pandas as pd

from fletch.plans import api_jobs, games_jobs
from fletch.sources.tables import read_table
from fletch.streaming import incremental as inc


def _split(df: pd.DataFrame, folder: str, name: str, parts: int, seed: int) -> list[str]:
    shuffled = df.sample(frac=1.0, random_state=seed)
    paths = []
    for i in range(parts):
        part = shuffled.iloc[i::parts]
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        part.to_parquet(path, index=False)
        paths.append(path)
    return paths


def _stage(src: str, dst: str, paths: list[str], suffix: str = "") -> None:
    for p in paths:
        base = os.path.basename(p).replace(".parquet", f"{suffix}.parquet")
        pd.read_parquet(p).to_parquet(os.path.join(dst, base), index=False)


def _resumed_run(spark, base, name, run):
    """Deliver the first half of the batches, stop, then deliver the rest
    plus a repeated batch, resuming from the same progress folder."""
    work = tempfile.mkdtemp(prefix="stream-test-")
    pieces = os.path.join(work, "pieces")
    os.makedirs(pieces)
    source = os.path.join(work, "source")
    os.makedirs(source)
    paths = _split(pd.read_parquet(os.path.join(base, f"{name}.parquet")), pieces, name, 6, seed=7)
    schema = read_table(spark, base, name).schema
    state = os.path.join(work, "state")
    _stage(pieces, source, paths[:3])
    run(inc.table_stream(spark, source, name, schema, max_files_per_trigger=1), state)
    _stage(pieces, source, paths[3:])
    _stage(pieces, source, paths[:1], suffix="-again")
    return run(inc.table_stream(spark, source, name, schema, max_files_per_trigger=1), state)


def test_page_snapshots_resume_and_repeat(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = _resumed_run(spark, base, "stored_pages",
                       lambda s, st: inc.update_page_snapshots(spark, s, st)).toPandas()
    pages = pd.read_parquet(os.path.join(base, "stored_pages.parquet")).drop_duplicates("page_id")
    pages["html_length"] = pages.html.str.len()
    expected = {}
    for url, g in pages.groupby("url"):
        cur = g.sort_values(["fetched_at", "page_id"]).iloc[-1]
        expected[url] = (int(cur.page_id), cur.site, int(cur.html_length), len(g),
                         pd.Timestamp(g.fetched_at.min()).tz_localize(None))
    actual = {r.url: (int(r.page_id), r.site, int(r.html_length), int(r.fetch_count),
                      pd.Timestamp(r.first_fetched_at).tz_localize(None)) for r in got.itertuples()}
    assert actual == expected


def test_api_match_stream_equals_batch_job(spark, data_root):
    base = os.path.join(data_root, "odd")
    aliases = read_table(spark, base, "label_aliases")
    got = _resumed_run(spark, base, "api_responses",
                       lambda s, st: inc.update_api_matches(spark, s, aliases, st))
    expected = api_jobs.api_match_results(spark, base)
    assert Counter(got.collect()) == Counter(expected.select(*got.columns).collect())


def test_leaderboard_stream_equals_batch_job(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = _resumed_run(spark, base, "stored_pages", lambda s, st: inc.update_leaderboards(spark, s, st))
    assert got.count() > 100
    batch = games_jobs.leaderboards(spark, base)
    urls = read_table(spark, base, "stored_pages", ["page_id", "url"])
    expected = batch.join(urls, "page_id").select(*got.columns)
    assert Counter(got.collect()) == Counter(expected.collect())

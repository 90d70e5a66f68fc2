"""The corpus operators on small tables with odd rows. All texts and personal
data here are made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fletch.llm import (bpe, credentials, fingerprints, language, neighbours, packing, passages, personal_data,
                        quality, similar)

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keys string, run int, block int, twin int"
STORY = " ".join(f"The {w} walked along the river and met nobody before noon on day {i}." for i, w in
                 enumerate("fox hen owl cat dog cow rat pig bee ant elk emu".split()))
ROWS = [(1, STORY), (2, STORY), (3, STORY.replace("hen", "goose")), (4, "Short text."), (5, None), (6, ""),
        (None, "A row without an id."), (7, "Repeated row."), (7, "Repeated row."), (8, "word " * 30000),
        (9, "mail ann@site.example or +1 (555) 123-4567 from 10.0.0.1"), (10, "Quite another opening. " + STORY)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "s", None, "k", 1, 2, 3) for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def model(spark):
    return personal_data.fit(spark)


def operators(model):
    return {
        "round trips": lambda d: bpe.round_trips(d, ["doc_id"], RANKS),
        "secrets": lambda d: credentials.scan_secrets(d, ["doc_id"]),
        "quality": lambda d: quality.score_quality(d, quality.fit(d), ["doc_id"]),
        "languages": lambda d: language.identify(d, language.fit(d), ["doc_id"]),
        "fingerprints": fingerprints.compare_with_next,
        "personal data": lambda d: personal_data.find_personal_data(d, model),
        "similar": similar.similar_texts,
        "passages": passages.remove_repeats,
    }


def test_every_row_gets_a_result(docs, model):
    for name, operator in operators(model).items():
        assert operator(docs).count() == len(ROWS), name
        assert operator(docs.limit(0)).count() == 0, name
    assert packing.pack_documents(docs.limit(0), RANKS).count() == 0
    packed = packing.pack_documents(docs, RANKS)
    assert packed.where("start = 0").count() == len(ROWS)


def test_similar_texts(docs):
    found = {r.doc_id: (r.class_id, r.n_links) for r in similar.similar_texts(docs).collect()}
    assert found[1] == found[2] == found[3] == (1, 3) and found[10] == (1, 3)
    assert found[7] == (7, 1) and found[5] == (5, 0) and found[6] == (6, 0)


def test_similar_texts_in_blocks(docs):
    whole, split = (similar.similar_texts(docs, block=b).drop("twin") for b in (2048, 2))
    assert sorted(map(str, whole.collect())) == sorted(map(str, split.collect()))


@pytest.fixture(scope="module")
def edited():
    """Families of made-up texts, each member with a few words changed, around the threshold."""
    draw = np.random.default_rng(3)
    texts = []
    for size in [60] + [5] * 30:
        words = draw.integers(0, 5000, draw.integers(40, 200))
        for _ in range(size):
            member = words.copy()
            at = draw.integers(0, len(words), draw.integers(0, 1 + len(words) // 25))
            member[at] = draw.integers(0, 5000, len(at))
            texts.append(" ".join(map(str, member)))
    return texts


@pytest.mark.parametrize("crowd", [1, 10, 1000])
def test_similar_texts_equal_brute_force(spark, edited, crowd):
    runs = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in map(str.split, edited)]
    linked = [[j for j, b in enumerate(runs) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(runs)]
    least = list(range(len(runs)))
    for _ in runs:
        least = [min([least[i]] + [least[j] for j in linked[i]]) for i in range(len(runs))]
    rows = spark.createDataFrame(list(enumerate(edited)), "doc_id long, text string")
    found = similar.similar_texts(rows, crowd=crowd, block=16).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {i: (least[i], len(l)) for i, l in enumerate(linked)}
    assert 500 < sum(map(len, linked)) and len(set(least)) > 31


def test_crowded_prefixes_stay_long(spark):
    # six texts that agree in two minima of every tree, and in the third by threes
    rows = [(i, [1000 * t + p for t in range(similar.TREES) for p in (1, 2, 3 + i % 2)]) for i in range(6)]
    classes = spark.createDataFrame(rows, "twin long, prefixes array<long>")
    last = lambda crowd: {r.twin: {k % 1000 for k in r["keys"]} for r in similar.shortened(classes, 3, crowd).collect()}
    assert last(6) == {i: {1} for i in range(6)}
    assert last(5) == {i: {3 + i % 2} for i in range(6)}


def test_passages_stay_once(docs):
    kept = {r.doc_id: r.text for r in passages.remove_repeats(docs).collect()}
    assert kept[1] == STORY and kept[2] == "" and kept[10].strip() == "Quite another opening."
    assert kept[4] == "Short text." and kept[5] is None


def test_personal_data_is_masked(docs, model):
    found = personal_data.find_personal_data(docs, model).where("doc_id in (5, 9)") \
        .select("doc_id", personal_data.masked(F.col("text"), F.col("personal_data")).alias("text")).collect()
    assert {r.doc_id: r.text for r in found} == {5: None, 9: "mail [EMAIL] or [PHONE] from [IP]"}


# Made-up sentences; personal data that no exact pattern finds stands in braces.
PROPOSED = """
Call me at {(212) 555-0187} after six.|My mobile: {0171 5550199}, evenings only.|Tel. {01 55 50 19 87} (office)
You can phone {555-010-4477} any time.|Fax {030 5550 1234}|Write to {jo.poe(at)mail(dot)example} for a copy.
Contact {desk[at]library[dot]example}.|The client {2001:0db8:85a3:0000:0000:8a2e:0370:7334} timed out.
Charged to card {4539.1488.0343.6467} on Monday.|The fair runs 2024-05-17 to 2024-05-19.|Born 12/10/1987 in a small town.
Order 4471 5520 was late.|ISBN 978-3-16-148410-0 is out of print.|Seasons 1998-2004 were lost.|It has 12 500 people.
Look at the dot in the middle.|We met at noon dot and left.|Laps took 01:12:44:09:31 in total.|Version 10.04.22 is old.
The score was 21-19 and 21-17.|About 250 000 copies were sold.|Invoice 2023/11/0045 is open.|Years 1990 1994 1998 2002 were wet.
"""


def test_proposals_on_new_sentences(spark, model):
    marked = [line for line in PROPOSED.replace("\n", "|").split("|") if line]
    rows = spark.createDataFrame([(i, m.replace("{", "").replace("}", "")) for i, m in enumerate(marked)], "doc_id int, text string")
    found = {(r.doc_id, s.start, s.end) for r in personal_data.find_personal_data(rows, model).collect()
             for s in r.personal_data if not s.exact}
    wanted = {(i, m.index("{"), m.index("}") - 1) for i, m in enumerate(marked) if "{" in m}
    assert len(found & wanted) >= 0.7 * len(wanted), (wanted - found, model.thresholds)
    assert len(found & wanted) >= 0.9 * len(found), [marked[i][a:b] for i, a, b in found - wanted]


def test_fingerprints_of_equal_and_edited_texts(docs):
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs.where("doc_id < 7")).select(
        "doc_id", "edited", "codes", fingerprints.likeness(F.col("codes"), F.col("edited_codes")).alias("near")).collect()}
    assert found[1].codes == found[2].codes and 0.3 < found[3].near < 1
    quarter = len("Short text.") // 4
    assert found[4].edited == "Short text."[:-quarter] and found[6].edited == ""


def test_languages_of_many_copies_are_learned(spark):
    copied = {f"l{i}": f"{w} {w}ing {w}ed" for i, w in enumerate("walk jump sail bark hunt".split())}
    rows = spark.createDataFrame([(t, l) for l, t in copied.items() for _ in range(200)], "text string, lang string")
    assert set(language.fit(rows, texts_per_language=2).languages) == set(copied)


def test_unusable_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [2.0, 0.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]),
            (6, [None, 1.0]), (7, [float("inf"), 1.0]), (8, [2.0, 0.0]), (9, [1.0, 1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors.where("vec_id = 0"), vectors, k=3, block=2).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 2.0), (0, 2, 8, 2.0), (0, 3, 1, 0.5)]


def test_pipeline_stages_keep_the_columns(spark, docs):
    for name, stage in corpus_pipeline.STAGES[1:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns, name
        assert {4, 5, 6, 7, 8, 9} <= {r.doc_id for r in kept.select("doc_id").collect()}, name

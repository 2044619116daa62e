"""The stages from raw documents to packed sequences, on texts made up for these tests."""

import random

import pytest

import corpus_pipeline

LETTERS = {"aa": "aeimnrst", "bb": "oukpzwhg"}
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def text(lang: str, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(LETTERS[lang]) for _ in range(draw.randint(3, 7))) for _ in range(60))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    own = tmp_path_factory.mktemp("corpus")
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(100, text("aa", 0), None), (101, text("bb", 101), None), (102, "12 34", "aa"), (103, None, None),
             (104, text("aa", 104) + " a.b@c.org", "aa"), (None, text("bb", 105) + " 10.0.0.1", "bb"),
             (106, text("aa", 106), "aa"), (107, text("aa", 2), "aa")]
    docs = spark.createDataFrame([(i, t, lang, None, len(t or "")) for i, t, lang in rows], COLUMNS)
    docs.write.parquet(f"{own}/documents.parquet")
    leak = " ".join(text("aa", 106).split()[10:30])
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{own}/benchmark.parquet")
    return str(own)


def test_languages_are_filled_in_and_unknown_ones_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.identify_languages(spark, docs, folder)
    assert kept.columns == docs.columns
    found = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert set(found) == {r["doc_id"] for r in docs.collect()} - {102, 103}
    assert found[100] == "aa" and found[101] == "bb"


def test_personal_data_is_masked_in_every_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, docs, folder).collect()}
    assert len(rows) == docs.count()
    assert rows[104]["text"] == text("aa", 104) + " [EMAIL]" and rows[None]["text"] == text("bb", 105) + " [IP]"
    assert rows[104]["n_chars"] == len(rows[104]["text"]) and rows[103]["text"] is None
    assert rows[1]["text"] == text("bb", 1)


def test_the_whole_way_packs_what_should_stay(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r["doc_id"] for r in packed}
    assert kept == {*range(40), 101, 104, None}  # without letters, near copies and the benchmark leak
    for doc in kept - {None}:
        own = [r for r in packed if r["doc_id"] == doc]
        assert sum(r["length"] for r in own) == own[0]["doc_tokens"]


def test_empty_tables_pass_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

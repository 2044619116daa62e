"""Operators on texts against brute force, on small rows made up for these tests."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from bandwise.llm import contamination, language, likelihood, near_copies, packing, personal_data, toxicity
from bandwise.llm.components import connected_components
from bandwise.llm.words import SPACED, word_hashes

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("na", "so", "pe", "di", "ru", "ba", "ge", "fo")]


def prose(seed: int, size: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(size))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[::every] = [f"x{i}" for i in range(len(words[::every]))]
    return " ".join(words)


ODD = [None, "", "   ", "one", "One  two\n\nthree \t", "é ß \U0001F600 x", "!!! ...", "a" * 5000]


@pytest.fixture(scope="module")
def documents(spark):
    base = [prose(i, 90) for i in range(12)]
    texts = ODD + base + base[:3] + [edited(t, 45) for t in base] + [edited(base[0], n) for n in range(7, 60, 4)]
    texts += [prose(99, 4000), base[1] + "\n" + prose(5, 12)]
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string"), dict(enumerate(texts))


def test_words_are_hashed_alike_wherever_they_stand():
    words = word_hashes(pa.array(["Ab cD", None, " x ", "AB\tx"]), SPACED)
    assert words.first.tolist() == [0, 2, 2, 3, 5]
    assert words.hashes[0] == words.hashes[3] and words.hashes[2] == words.hashes[4] != words.hashes[1]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (102, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == dict.fromkeys(range(41), 0) | dict.fromkeys((100, 101, 102), 100)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_copies_match_all_pairs(spark, documents):
    table, texts = documents
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_copies.near_copies(table, 3, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert near_copies.near_copies(table.limit(0)).count() == 0


def test_benchmark_passages_match_all_windows(spark, documents):
    table, texts = documents
    long = texts[9].split(" ")
    items = [(1, " ".join(long[20:33])), (2, " ".join(long[40:44])), (3, None), (4, ""), (5, " ".join(long[20:33])),
             (None, prose(1234, 15)), (7, "x " + " ".join(long[60:71]) + " y")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")

    def split(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    windows = {}
    for name, text in items:
        words = split(text)
        size = min(10, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add(str(name) if name is not None else "null")
    rows = {r["doc_id"]: r for r in contamination.benchmark_passages(table, benchmark).collect()}
    assert len(rows) == len(texts)
    for i, text in texts.items():
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if found := windows.get(tuple(words[k : k + size])):
                    hit.update(range(k, k + size))
                    names |= found
        assert rows[i]["n_words"] == len(words) and rows[i]["items"] == sorted(names)
        assert {w for s in rows[i]["spans"] for w in range(s["start"], s["end"])} == hit
    assert rows[9]["items"] == ["1", "2", "5", "7"]


def test_packing_is_an_exact_round_trip(spark, documents):
    table, texts = documents
    rows = packing.pack_documents(table, packing.default_tokenizer(), 128).collect()
    tokenizer = packing.Tokenizer.from_file(packing.default_tokenizer())
    pieces, sequences = {}, {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
        sequences.setdefault(r["sequence_id"], []).append(r)
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128 and at & (at - 1) == 0  # 128 itself or a smaller power of two: no padding


def test_sum_of_squares_picks_the_level_that_leaves_the_least():
    packer = packing.Packer(8, 0)
    packer.count[[3, 5]] = [2, 1]
    for size in range(1, 9):
        costs = {}
        for level in [0, 3, 5]:
            if level + size <= 8:
                after = packer.count.copy()
                after[level] -= level > 0
                after[level + size] += level + size < 8
                costs[level] = int((after**2).sum())
        assert costs[packer.level_for(size)] == min(costs.values())


def test_lattice_sums_over_all_segmentations():
    lattice = likelihood.Lattice([b"a", b"b", b" ", b" a", b"ab", b"ba", b"aba"])
    scores = dict(zip([b"a", b"b", b" ", b" a", b"ab", b"ba", b"aba"], np.exp(lattice.scores), strict=True))

    def total(text):
        return 1.0 if not text else sum(p * total(text[len(s):]) for s, p in scores.items() if text.startswith(s))

    words = [b" abab", b" ", b" aab"]
    data = np.frombuffer(b"".join(words), np.uint8)
    offsets = np.cumsum([0, *map(len, words)])
    sums, expected = lattice.sums(data, offsets, np.ones(3))
    assert np.allclose(np.exp(sums), [total(w) for w in words])
    assert np.isclose(expected @ [1, 1, 1, 2, 2, 2, 3], len(data))  # pieces cover every byte once


def test_likelihood_counts_and_tables(spark, documents):
    from pyspark.sql import functions as F
    table, texts = documents
    path = packing.default_tokenizer()
    rows = {r["doc_id"]: r for r in likelihood.text_likelihood(table, F.col("doc_id") % 3 != 0, path).collect()}
    counts = {}
    for i, text in texts.items():
        for word in [*(text or "").encode().lower().split(), "end"] if i % 3 else []:
            counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    for i, text in texts.items():
        seen = [counts.get(w, 0) for w in [*(text or "").encode().lower().split(), "end"]]
        base = sum(np.log10((c + 1) / (total + len(counts) + 1)) for c in seen)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (
            len(seen), sum(c > 0 for c in seen), total)
        assert np.isclose(rows[i]["base_score"], base) and np.isfinite(rows[i]["score"]) and rows[i]["score"] < 0
    assert likelihood.text_likelihood(table.limit(0), F.lit(True), path).count() == 0


def test_suffix_automaton_parses_by_longest_matches():
    sample, text = b"abcabdab", b"abdabcxxab"
    parser = language.Parser.of(sample)
    phrases, rest = 0, text
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in sample), 1)
        phrases, rest = phrases + 1, rest[size:]
    assert abs(int(parser.phrases(np.frombuffer(text, np.uint8)[:, None])[0]) - phrases) <= 1


def test_language_of_texts_not_learnt_from(spark):
    def word(letters, draw):
        return "".join(draw.choice(letters) for _ in range(draw.randint(2, 7)))
    draw = random.Random(4)
    kinds = {"aa": "aeimnrst", "bb": "oukpzwhg"}
    rows = [(i, " ".join(word(kinds[k], draw) for _ in range(60)), k) for i, k in enumerate(["aa", "bb"] * 30)]
    rows += [(100, None, "aa"), (101, "123 !", None), (102, "", "bb")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_language(
        table, language.learn_languages(table.where("doc_id < 30"))).collect()}
    assert all(found[i]["lang_pred"] == k for i, _, k in rows[30:60])
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (100, 101, 102))
    assert language.learn_languages(table.limit(0)) == {}
    assert {r["lang_pred"] for r in language.identify_language(table, {}).collect()} == {"und"}


def test_languages_with_many_copies_of_one_text_are_learnt(spark):
    kinds = {k: [f"{k} {prose(i, 20)}" for i in range(3)] for k in ("aa", "bb", "cc", "dd", "ee", "ff")}
    rows = [(t, k) for k, texts in kinds.items() for t in texts + texts[:1] * 20_000]
    table = spark.createDataFrame(rows, "text string, lang string")
    parsers = language.learn_languages(table)
    assert list(parsers) == list(kinds)
    for k, texts in kinds.items():
        for text in texts:  # learnt as a whole: one phrase
            assert parsers[k].phrases(np.frombuffer(text.encode(), np.uint8)[:, None])[0] == 1


def test_languages_are_learnt_beyond_a_common_beginning(spark):
    notice, kinds = prose(7, 80), {"aa": "aeimnrst", "bb": "oukpzwhg"}

    def text(kind, seed):
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(kinds[kind]) for _ in range(5)) for _ in range(150))

    rows = [(f"{notice} {text(k, i)}", k) for k in kinds for i in range(220)]
    parsers = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = spark.createDataFrame([(i, text(k, 1000 + i)) for i, k in enumerate(["aa", "bb"] * 5)],
                                "doc_id long, text string")
    found = dict(language.identify_language(new, parsers).select("doc_id", "lang_pred").collect())
    assert [found[i] for i in range(10)] == ["aa", "bb"] * 5


def test_personal_data_and_masking(spark):
    # Addresses and numbers are made up for this test.
    texts = ["write to a.b@mail.example.com or +1 (555) 010-0199.", "\U0001F600 10.0.0.255 and 10.0.0.256", None, "",
             "call +1 (578) 555-6437 4918187128635271 now", "4918 1871 2863 5271", "a@b@c.org", "9" * 3000]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    from pyspark.sql import functions as F
    spans = personal_data.personal_spans(table)
    rows = {r["doc_id"]: r for r in spans.collect()}
    cut = {i: [(personal_data.KINDS[s["kind"]], texts[i][s["start"] : s["end"]]) for s in r["spans"]]
           for i, r in rows.items()}
    assert cut[0] == [("email", "a.b@mail.example.com"), ("phone", "+1 (555) 010-0199")]
    assert cut[1] == [("ip", "10.0.0.255")] and cut[5] == [("card", texts[5])] and cut[6] == [("email", "b@c.org")]
    assert not rows[4]["base"] and not cut[2] and not cut[3] and not cut[7]
    masked = table.join(spans, "doc_id").select("doc_id", personal_data.masked(F.col("text"), F.col("spans")).alias("t"))
    assert dict(masked.collect())[0] == "write to [EMAIL] or [PHONE]."
    assert personal_data.personal_spans(table.limit(0)).count() == 0


def test_masks_cover_overlapping_spans(spark):
    # The number and the address are made up for this test.
    text = "at +49 301234567.anna@x.com now"
    kinds = [personal_data.KINDS.index(k) for k in ("phone", "email")]
    spans = [(3, kinds[0], 16), (7, kinds[1], 27), (8, kinds[0], 12)]
    table = spark.createDataFrame([(text, spans)], "text string, spans array<struct<start:int,kind:int,end:int>>")
    assert table.select(personal_data.masked(table["text"], table["spans"])).first()[0] == "at [PHONE] now"


def test_nearest_examples_are_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "FREQUENT", 12)  # so that terms of both kinds are compared
    monkeypatch.setattr(toxicity, "BLOCK", 16)
    counts = np.random.default_rng(0).poisson(0.1, (700, 30))
    example, term = np.nonzero(counts)
    entries = toxicity.tf_idf(example, counts[example, term], np.ones(len(term)), 700)
    index = toxicity.ExampleIndex(np.arange(700), np.ones(700), example, term, entries, 30)
    vectors = np.log1p(counts) / np.maximum(np.linalg.norm(np.log1p(counts), axis=1, keepdims=True), 1e-12)
    own = example < 60
    similar = index.similarities(example[own], term[own], entries[own], 60)
    exact = vectors[:60] @ vectors[index.ids].T
    compared = similar > 0
    assert np.allclose(similar[compared], exact[compared], atol=1e-5) and not compared.all()
    for query, found in zip(vectors[:60], np.round(similar, 5), strict=True):
        if query.any():
            rows = index.nearest(found, 15)
            every = np.sort(query @ vectors.T)[::-1]
            assert np.allclose(found[rows], every[: len(rows)], atol=2e-5) and every[len(rows)] <= every[14]


def test_toxicity_on_texts_not_learnt_from(spark):
    # "grumph" and "snarl" stand for toxic words in these made-up texts.
    rows = [(i, prose(i, 30) + (" Grumph! " + prose(-i, 5) + " snarl" if i % 5 == 0 else ""), int(i % 5 == 0))
            for i in range(400)] + [(900, None, None), (901, "", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(
        table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic")).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[300:400])
    assert scores[900] == scores[901] < 0.5
    assert toxicity.toxicity_scores(table, table.limit(0)).where("score <> 0").count() == 0


def test_toxic_words_of_a_small_group_count(spark):
    # "grumph" and "snarl" stand for toxic words in these made-up texts; "snarl" has three examples only.
    def toxic(i):
        return "snarl" if i in (50, 150, 250, 350) else "grumph" if i % 5 == 1 else ""
    rows = [(i, f"{prose(i, 30)} {toxic(i)}", int(bool(toxic(i)))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(
        table.drop("toxic"), table.where("doc_id < 300").select("doc_id", "toxic")).collect()}
    assert set(found[350]["evidence"]) == {50, 150, 250}
    assert found[350]["score"] >= 0.5 > max(found[i]["score"] for i, _, label in rows[300:] if not label)


def test_short_benchmark_items_drop_no_documents(spark, tmp_path):
    long = "It is é 4 " + prose(3, 6)
    items = [(1, "Paris"), (2, prose(1, 9)), (3, long), (4, None), (5, "-- yes, -- no --")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["We saw Paris in spring", prose(1, 30), f"so: {long}!", "yes no yes no yes no yes no yes no yes no", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in kept} == {0, 1, 3, 4}


def test_repeated_rows_are_kept_once(spark):
    texts = [(1, prose(1, 40)), (1, prose(1, 40)), (2, prose(2, 40)), (3, prose(1, 40)), (4, prose(4, 40)),
             (4, prose(5, 40))]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept)) == [texts[0], texts[2], min(texts[4:])]


def test_short_texts_are_told_apart_clearly(spark):
    words = {"aa": "kana lona mina tuna rena", "bb": "kofu lofu mifu tofu refu"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=60)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    learnt = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, "tuna mina kana rena"), (1, "mifu refu kofu lofu")]
    found = language.identify_language(spark.createDataFrame(asked, "doc_id long, text string"), learnt)
    found = {r.doc_id: r for r in found.collect()}
    assert found[0].lang_pred == "aa" and found[1].lang_pred == "bb"
    assert min(found[0].score, found[1].score) > 0.9


def test_repeated_words_make_few_pairs():
    zeros, tail = "0 " * 300, "one two three four five six seven eight nine ten"
    items = contamination.Items([["a"], ["b"]], [zeros + tail, zeros], 10)
    assert len(items.fingerprints.positions) < 60
    words = word_hashes(pa.array(["0 " * 5000 + "one two", "0 " * 9 + "1", "x " + tail]), contamination.ALPHANUMERIC)
    text = np.repeat(np.arange(3), np.diff(words.first))
    hit = np.zeros(len(text), bool)
    for start, end, _ in zip(*items.hits(words.hashes, text), strict=True):
        hit[start:end] = True
    assert [int(hit[text == i].sum()) for i in range(3)] == [5002, 0, 10]

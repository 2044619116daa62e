"""Long, dense and odd texts against plain Python; all texts, addresses and numbers are made up for these tests."""

import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from bandwise.llm import likelihood, near_copies, packing, personal_data


def luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    found = []
    for kind, pattern in enumerate(patterns):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == 0 or (kind == 1 and all(int(p) <= 255 for p in match[0].split("."))) \
                    or (kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)) or (kind == 3 and 10 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


def test_fixed_patterns_match_plain_regular_expressions(spark):
    draw = random.Random(11)
    parts = ["a.b@c.org", "@", "x", "+49 30", "1234567", "10.0.0.1", ".", "-", " ", "4918187128635271", "(0)", "é", "256.1.1.1",
             "4918 1871 2863 5271", "+", "@d-e.f.g", "\n", "7"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 60))) for _ in range(1500)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.personal_spans(table).select("doc_id", "base").collect():
        assert [tuple(s) for s in row["base"]] == plain_spans(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_counts_of_each_kind(spark, tmp_path):
    texts = ["4918187128635271", "10.0.0.1 and 10.0.0.2", "a.b@c.org, +49 30 12345678, d@e.org", "none", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data.personal_data_job(spark, str(tmp_path)).select("doc_id", *[f"n_{k}" for k in personal_data.KINDS])
    assert sorted(map(tuple, rows.collect())) == [
        (0, 0, 0, 1, 0), (1, 0, 2, 0, 0), (2, 2, 0, 0, 1), (3, 0, 0, 0, 0), (4, 0, 0, 0, 0)]


def test_the_classifier_adds_what_the_fixed_patterns_reject(spark):
    texts = [f"call +1 (578) 555-64{i:02} 4918187128635271 now" for i in range(40)] + ["mail a.b@c.org or 10.0.0.1"] * 40
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        added = [texts[row["doc_id"]][s["start"] : s["end"]] for s in row["spans"] if s not in row["base"]]
        assert added == ([f"+1 (578) 555-64{row['doc_id']:02}", "4918187128635271"] if row["doc_id"] < 40 else [])


def test_texts_with_very_many_matches(spark):
    text = "é ".join(f"10.{i % 250}.{i // 250}.7" for i in range(20_000))
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans = personal_data.personal_spans(table)
    masked = personal_data.masked(F.col("text"), F.col("spans"))
    row = table.join(spans, "doc_id").select("base", masked.alias("masked")).first()
    assert [(s["start"], s["end"]) for s in row["base"]] == [m.span() for m in re.finditer("[0-9.]+", text)]
    assert row["masked"] == "é ".join(["[IP]"] * 20_000)


def test_scores_sum_over_all_segmentations(spark):
    path = packing.default_tokenizer()
    texts = ["the cat sat", "The the catsat", None, "straße " + "nowhere" * 900 + " the", "cat"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["score"] for r in likelihood.text_likelihood(table, F.col("doc_id") < 3, path, rounds=0).collect()}
    pieces = likelihood.vocabulary_pieces(path)
    probability = 1 / (np.arange(len(pieces)) + 100.0)
    probability = dict(zip(pieces, np.log(probability / probability.sum()), strict=True))

    def spelled(word: bytes) -> float:
        reach = [0.0]
        for end in range(1, len(word) + 1):
            ways = [reach[start] + probability[word[start:end]] for start in range(max(0, end - 16), end)
                    if word[start:end] in probability]
            reach.append(np.logaddexp.reduce(ways))
        return reach[-1]

    words = [(t or "").encode().lower().split() for t in texts]
    seen = [w for own in words[:3] for w in own]
    counts = {w: seen.count(w) for w in seen}
    tokens, distinct = len(seen) + 3, len(counts) + 1
    once, twice = (sum(c == n for c in counts.values()) for n in (1, 2))
    discount = (once + 1) / (once + 2 * twice + 2)
    for i, own in enumerate(words):
        expected = math.log10((3 - discount) / tokens)
        for word in own:
            known = max(counts.get(word, 0) - discount, 0) / tokens
            free = math.log(discount * distinct / tokens) + spelled(b" " + word)
            expected += np.logaddexp(math.log(known) if known else -np.inf, free) / math.log(10)
        assert np.isclose(found[i], expected), i


def test_documents_apart_from_their_centre_find_each_other(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 4)  # so that a star takes several blocks
    words = [f"w{i}" for i in range(100)]
    texts = [" ".join(words[:i] + ["x"] * (i > 0) + words[i:]) for i in range(0, 40, 2)]
    texts += [" ".join(words[k:] + [f"y{j}" for j in range(k)]) for k in (9, 11, 13, 30, 32)]
    sets = [{tuple(t.split()[k : k + 3]) for k in range(len(t.split()) - 2)} for t in texts]
    group = list(range(len(sets)))
    for _ in sets:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if 100 * len(one & other) >= 85 * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3, 85)
    assert dict(rows.select("doc_id", "component_id").collect()) == dict(enumerate(group))


def test_only_documents_apart_from_their_centre_are_compared(spark):
    values = [list(range(i * 10, i * 10 + 8)) for i in range(200)]
    rows = [(i + 1, 0, 100, i > 0, v) for i, v in enumerate(values)] + [(500, 0, 100, False, values[7])]
    stars = spark.createDataFrame(rows, "id long, centre long, size long, linked boolean, apart array<long>")
    links = {tuple(r) for r in near_copies._star_links(stars, 99).collect()}
    assert links == {(500, 8)}
    assert near_copies._star_links(stars.where("linked"), 99).count() == 0

"""Similar names against all pairs in plain Python; the names are made up for this test."""

import contextlib
import io
import random

from bandwise.plans.names import scorer_name_variants


def triples(name: str) -> set[str]:
    return {name[i : i + 3] for i in range(max(1, len(name) - 2))}


def test_similar_names_meet_without_storing_those_that_only_meet(spark):
    draw = random.Random(5)
    names = {"".join(draw.choice("ab é") for _ in range(draw.randint(1, 9))).strip() for _ in range(300)} | {"aaa", "aaaa", "aaab"}
    goals = spark.createDataFrame([(n,) for n in sorted(names)], "scorer string")
    found = scorer_name_variants(goals)
    want = {(a, b): len(triples(a) & triples(b)) / len(triples(a) | triples(b)) for a in names for b in names if a < b}
    rows = found.collect()
    assert len(rows) == len({(r["name_a"], r["name_b"]) for r in rows})
    assert {(r["name_a"], r["name_b"]): r["similarity"] for r in rows} == {k: v for k, v in want.items() if v >= 0.5}
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        found.explain()
    assert "keys=[name_a" not in plan.getvalue()

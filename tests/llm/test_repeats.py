"""Removal of repeated strings and passages against plain brute force on small invented texts."""

import random
from collections import Counter

import pytest

from moorspark.llm.suffix_dedup import remove_earlier_strings
from moorspark.llm.window_dedup import remove_repeated_passages


def invented_texts(seed: int) -> list[tuple]:
    """Invented rows: copies, shared passages, repetitive, empty, null and non-ASCII texts."""
    rng = random.Random(seed)
    words = ["aa", "é", "ccc", "longer", "x", "to", "#", "\U0001f600"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", "\n", "\t "]) for _ in range(n))
    shared = [text(60), text(40), text(25)]
    rows = [None, "", " ", "a" * 49, "a" * 50, "a" * 51, "ab" * 200, "x y " * 200]
    for _ in range(60):
        parts = [text(rng.randrange(1, 90)), rng.choice(shared), text(rng.randrange(30))]
        rows.append("".join(parts[: rng.randrange(1, 4)]))
    rows += rng.sample(rows, 15)
    rng.shuffle(rows)
    return [(i * 3 + 1, x) for i, x in enumerate(rows)]


def strings_by_brute_force(rows: list[tuple], n: int) -> dict:
    least: dict[bytes, int] = {}
    texts = {i: (x or "").encode() for i, x in rows}
    for i, t in texts.items():
        for s in range(len(t) - n + 1):
            least[t[s:s + n]] = min(i, least.get(t[s:s + n], i))
    out = {}
    for i, t in texts.items():
        gone = {j for s in range(len(t) - n + 1) if least[t[s:s + n]] < i for j in range(s, s + n)}
        out[i] = (len(t), bytes(b for j, b in enumerate(t) if j not in gone), len(gone))
    return out


def passages_by_brute_force(rows: list[tuple], n: int) -> dict:
    texts = {i: (x or "").encode().split() for i, x in rows}
    seen = Counter(tuple(t[s:s + n]) for t in texts.values() for s in range(len(t) - n + 1))
    out = {}
    for i, t in texts.items():
        gone = {j for s in range(len(t) - n + 1) if seen[tuple(t[s:s + n])] > 1 for j in range(s, s + n)}
        out[i] = (len(t), b" ".join(w for j, w in enumerate(t) if j not in gone).decode(), len(gone))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_strings_and_passages(spark, seed):
    rows = invented_texts(seed)
    docs = spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, text string, key string, doc string").repartition(5)
    got = {r.doc_id: (r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.removed)) for r in remove_earlier_strings(docs).collect()}
    assert got == strings_by_brute_force(rows, 50)
    got = {r.doc_id: (r.n_words, r.kept, sum(s.end - s.start for s in r.removed)) for r in remove_repeated_passages(docs).collect()}
    assert got == passages_by_brute_force(rows, 35)


def test_empty_table_and_shared_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert remove_earlier_strings(none).count() == remove_repeated_passages(none).count() == 0
    long, other = "some words here " * 20, "quite another text " * 20
    rows = [(1, long), (2, long), (2, other), (None, other)]
    got = remove_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in got) == [(0, 0), (1, len(long)), (2, 0), (2, len(other))]


def test_own_text_after_a_common_phrase_stays(spark):
    """Many invented texts that share 40 bytes, too few for a repeat, and go on differently."""
    rng = random.Random(4)
    rows = [(i, "This phrase opens every text that we see" + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=40))) for i in range(60000)]
    found = remove_earlier_strings(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("size(removed) > 0").count() == 0

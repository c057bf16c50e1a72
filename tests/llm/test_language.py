"""Backoff from words to shorter and shorter letter sequences, against the same sums in plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from moorspark.llm.language_id import LONGEST, identify_languages, learn_languages


def words_of(text):
    return "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()


def brute_force(train, texts):
    langs = sorted({lang for lang, _ in train})
    counts = defaultdict(lambda: defaultdict(Counter))
    for lang, text in train:
        for w, n in Counter(words_of(text)).items():
            counts[0][w][lang] += n
            for size in range(1, LONGEST + 1):
                for i in range(len(w) - size + 1):
                    counts[size][w[i:i + size]][lang] += n
    totals = {s: {lang: sum(c[lang] for c in keys.values()) + 0.1 * len(keys) + 1 for lang in langs} for s, keys in counts.items()}
    log = lambda size, key: [math.log((counts[size][key][lang] + 0.1) / totals[size][lang]) for lang in langs]

    def score(word):
        if word in counts[0]:
            return log(0, word)
        for size in range(LONGEST, 0, -1):
            found = [log(size, word[i:i + size]) for i in range(len(word) - size + 1) if word[i:i + size] in counts[size]]
            if found:
                return [sum(x) / len(found) for x in zip(*found, strict=True)]
        return [0.0] * len(langs)

    for text in texts:
        total = [sum(x) for x in zip([0.0] * len(langs), *map(score, words_of(text)))] if not words_of(text) else [sum(x) for x in zip(*map(score, words_of(text)))]
        best = max(total)
        yield (langs[total.index(best)], 1 / sum(math.exp(x - best) for x in total)) if words_of(text) else ("und", 0.0)


@pytest.mark.parametrize("at_hand", [0, 20, 100_000])
def test_scores_equal_plain_sums(spark, at_hand):
    """Made-up words; unseen ones share four, three, two, one or no letters in a row with the known ones."""
    rng = random.Random(1)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(rng.randrange(1, 8)))
    known = {lang: [word(letters) for _ in range(60)] for lang, letters in (("de", "abcdeü"), ("en", "abcdex"), ("fr", "bcdefé"))}
    train = [(lang, " ".join(rng.choices(known[lang], k=12))) for lang in known for _ in range(15)]
    texts = [" ".join([*rng.choices(known[rng.choice(list(known))], k=5), word("abcdefxzü"), word("abzq"), word("qz")]) for _ in range(60)] + [None, "", "1 - 2", "zzqq"]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(train)], "doc_id long, lang string, text string, words string").repartition(3)
    new = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(new, learn_languages(docs, at_hand)).collect()}
    for i, (lang, score) in enumerate(brute_force(train, texts)):
        assert got[i][1] == pytest.approx(score, abs=1e-9) and (got[i][0] == lang or score < 0.5)

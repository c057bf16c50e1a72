"""The other corpus operators against brute force, exact round trips and held-out accuracy.

All texts, addresses and numbers are made up for these tests.
"""

import hashlib
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moorspark.llm import jobs
from moorspark.llm.decontamination import find_benchmark_items, within
from moorspark.llm.html_text import Weights, best_run, extract_main_text, learn_weights, main_text
from moorspark.llm.language_id import identify_languages, learn_languages
from moorspark.llm.packing import pack_documents, shortest_pack_first, token_ids
from moorspark.llm.pii import find_personal_data, mask
from moorspark.llm.quality_classifier import learn_quality, score_quality
from moorspark.llm.quality_rules import apply_rules, cheapest_first, rules
from moorspark.llm.simhash_dedup import group_near_copies, near, near_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **more):
    rows = [(i, t, more.get("lang", ["en"] * len(texts))[i], "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).withColumn("key", F.lit("x")).withColumn("fp", F.lit("y"))


def invented(rng, n, words=("the", "of", "river", "Stone", "a", "blue", "é", "house", "ran", "under")):
    return " ".join(rng.choice(words) for _ in range(n))


def fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()
    parts = [b" ".join(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(fps: dict[int, int], radius: int) -> dict[int, int]:
    out = {}
    for i in sorted(fps):
        if i not in out:
            out[i], todo = i, [i]
            while todo:
                now = todo.pop()
                for j in fps:
                    if j not in out and (fps[now] ^ fps[j]).bit_count() <= radius:
                        out[j] = i
                        todo.append(j)
    return out


def test_near_copies(spark):
    rng = random.Random(3)
    base = [invented(rng, 150) for _ in range(8)]
    texts = [None, "", " \n", "one", "One", "two words"]
    for text in base:
        for _ in range(6):
            words = text.split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    got = {r.doc_id: r for r in group_near_copies(documents(spark, texts).repartition(4)).collect()}
    want = {i: fingerprint(t or "", 4) for i, t in enumerate(texts)}
    assert {i: r.fp & (2**64 - 1) for i, r in got.items()} == want
    assert {i: r.component_id for i, r in got.items()} == reachable(want, 4)


def test_bit_planes_find_all_pairs():
    rng = np.random.default_rng(1)
    fps = rng.integers(0, 2**63, 150, dtype=np.uint64)
    for i in range(1, 150):  # chains of close fingerprints
        if i % 5:
            fps[i] = fps[i - 1] ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 8), False)))
    for radius in (0, 3, 4, 7):
        want = {(i, j) for i in range(150) for j in range(150) if int(fps[i] ^ fps[j]).bit_count() <= radius}
        assert set(zip(*(x.tolist() for x in near(fps, fps, radius)), strict=True)) == want
        assert {(j, i) for i, some in within(fps, fps, radius) for j in some.tolist()} == want


def test_large_group_of_one_key_is_dealt_out(spark):
    """Over a tile of fingerprints that share most bits; all of them hang together."""
    fps = [(x << 5) | 0x7000000000000000 for x in range(9000)]
    found = near_groups(spark.createDataFrame([(x,) for x in fps], "fp long"), 4).collect()
    assert len(found) == len(fps) - 1 and len({r.root for r in found}) == 1


def test_packing_round_trip(spark):
    rng = random.Random(5)
    texts = [None, "", "x", "a<|endoftext|>b", "  two  spaces\n\n", "\U0001f600 é"] + [invented(rng, rng.randrange(2500)) for _ in range(60)]
    rows = pack_documents(documents(spark, texts).repartition(4)).collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).encode
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = [x for r in parts for x in r.ids]
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in parts} == {len(ids)} and all(r.length == len(r.ids) for r in parts)
    filled = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024 and sorted(filled) == list(range(len(filled)))


def test_token_ids_are_not_shuffled(spark):
    """Only counts by length are; the pieces with their ids stay where they were read."""
    packed = pack_documents(documents(spark, ["one two three"] * 50).repartition(4))
    plan = packed._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
    assert "SortMergeJoin" not in packed._jdf.queryExecution().executedPlan().toString()


def test_long_white_space():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        ranks = file.read()
    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    long = " \n" * 60_000
    for text in (" " * 2_000_000, "\n" * 2_000_000, f"a {long}b", f"a{long}\u3000 b\x1c{long}", f"{long}<|endoftext|>{long}\t."):
        assert token_ids(text, ranks) == encode(text, add_special_tokens=False).ids


def test_patterns_use_every_length_once():
    rng = random.Random(2)
    lengths = Counter(rng.randrange(1, 100) for _ in range(5000))
    patterns = shortest_pack_first(lengths, 100)
    used = Counter()
    for sizes, count in patterns:
        assert sum(sizes) <= 100
        for size in sizes:
            used[size] += count
    assert used == lengths
    assert sum(c for _, c in patterns) * 100 < 1.03 * sum(k * n for k, n in lengths.items())


def test_rules_measure_like_brute_force(spark):
    rng = random.Random(4)
    texts = [None, "", "a b", "a a a a", "x\ny\n\nx\n \nx", "#a $b | c d"] + [invented(rng, n) + "\n" * (n % 3) for n in range(0, 400, 13)]
    texts += [" ".join(f"w{i}" for i in range(60)), " ".join(f"w{i % 50}" for i in range(300))]
    for r in apply_rules(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        repeated = {j for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        want = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (r.kept and r.base_failed)


def test_rules_have_one_order(spark):
    texts = [invented(random.Random(i), 80) + " |" * (i % 40) for i in range(300)] + ["SHOUTED words " * 30 + str(i) for i in range(50)]
    docs = documents(spark, texts)
    orders = [cheapest_first(docs.repartition(n), rules(), 100) for n in (1, 3, 7)]
    assert orders[0] == orders[1] == orders[2] and orders[0][0] == "symbols"


def test_personal_data(spark):
    texts = [
        None, "", "write to a.b@mail.example.com, or c@d", "\U0001f600 at 10.0.0.255 not 10.0.0.256", "card 4111 1111 1111 1111 and 4111 1111 1111 1112",
        "call +1 (017) 555-7713.", "x@y.z_w@v.u", "1 " * 30000, "a" * 50000 + "@", "." * 50000, "b@c" + ".d" * 30000,
    ]
    texts += [f"{name} {i} lives at number {i * 7} and answers Zebulon mail under z.q@mail.example.org says {name}" for i, name in enumerate(["Ann", "Bob", "Cleo", "Dan"])]
    texts += ["Zebulon spoke", *[f"nothing to see at number {i} and answers lives mail under says" for i in range(2000)]]
    found = find_personal_data(documents(spark, texts)).select("doc_id", "spans", mask(F.col("text"), F.col("spans")).alias("masked"))
    got = {r.doc_id: ([(s.kind, s.value) for s in r.spans], r.masked) for r in found.where("doc_id < 16").collect()}
    assert got[0] == ([], None) and got[1] == ([], "") and got[9] == ([], texts[9])
    assert got[2] == ([("email", "a.b@mail.example.com")], "write to [email], or c@d")
    assert got[3][1] == "\U0001f600 at [ip] not 10.0.0.256"
    assert got[4][1] == "card [card] and 4111 1111 1111 1112"
    assert got[5][1] == "call [phone]."
    assert [v for _, v in got[6][0]] == ["x@y.z", "_w@v.u"] and len(got[10][0]) == 1
    assert ("term", "Zebulon") in got[11][0] and got[15][1] == " spoke"
    assert all(v == "Zebulon" or k != "term" for spans, _ in got.values() for k, v in spans)


def terms_of(spark, texts):
    found = find_personal_data(documents(spark, texts)).select("doc_id", "spans").collect()
    return {r.doc_id: {s.value for s in r.spans if s.kind == "term"} for r in found}


def test_names_reveal_rare_addresses_from_afar(spark):
    plain = [f"nothing to see here, number {i}" for i in range(2000)]
    far = " nothing to see here" * 10
    texts = [f"Quillon went home.{far} write to box7@mail.example.org", f"Home is where Quillon was.{far} see box7@mail.example.org", "nothing", "only Tavish here, at tavish@mail.example.org"]
    texts += ["one copy of Umbriel and u7@mail.example.org"] * 4 + plain + ["went home is where was only write copy one and the"] * 9
    got = terms_of(spark, texts)
    assert got[0] == got[1] == {"Quillon"} and got[3] == {"Tavish"} and not any(got[i] for i in range(4, len(texts)))


def test_names_reveal_frequent_addresses_in_small_and_large_tables(spark):
    """A made-up address in a third of the rows, always with one name."""
    texts = [f"number {i} write to Quillon under box7@mail.example.org" if i % 3 == 0 else f"number {i} write to nobody under water" for i in range(30)]
    for many in (1, 20):
        got = terms_of(spark, texts * many)
        assert got[0] == {"Quillon"} and not got[1]
    more = terms_of(spark, texts + [f"number {i} write to nobody under water" for i in range(2000)])
    assert more[0] == {"Quillon"}


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(6)
    letters = {"en": ["th", "er", "ing", "ou", "wh"], "xx": ["zk", "ør", "ab", "uu", "ki"]}
    word = lambda lang: "".join(rng.choice(letters[lang]) for _ in range(rng.randrange(1, 5)))
    langs = [rng.choice(["en", "xx"]) for _ in range(300)]
    texts = [" ".join(word(lang) for _ in range(rng.randrange(3, 60))) for lang in langs]
    docs = documents(spark, [*texts, None, "", "12 !"], lang=[*langs, None, "en", "en"])
    found = identify_languages(docs, learn_languages(docs.where("doc_id < 200"))).collect()
    assert sum(r.lang_pred == langs[r.doc_id] for r in found if 200 <= r.doc_id < 300) >= 98
    assert [(r.lang_pred, r.score) for r in sorted(found) if r.doc_id >= 300] == [("und", 0.0)] * 3
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.where("false"))).collect()} == {"und"}

    good = [i % 3 > 0 for i in range(300)]
    texts = [t if g else t.replace(" ", " | ") for t, g in zip(texts, good, strict=True)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([*((i, int(g)) for i, g in enumerate(good[:200])), (250, None), (None, 1)], "doc_id long, quality int")
    scored = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(scored) == 302 and all(0 <= r.score <= 1 for r in scored)
    assert sum((r.score >= 0.5) == good[r.doc_id] for r in scored if 200 <= r.doc_id < 300) >= 95
    assert {r.score for r in score_quality(docs, learn_quality(docs, labels.where("false"))).collect()} == {0.5}


def test_rare_words_of_a_small_language_count(spark):
    """Two made-up languages with the same letters; the words of the small one are all rarer than those of the large one."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    large, small = [word() for _ in range(300)], [word() for _ in range(40)]
    texts = [" ".join(rng.choices(large, k=60)) for _ in range(200)] + [" ".join(rng.choices(small, k=12)) for _ in range(30)]
    docs = documents(spark, texts, lang=["en"] * 200 + ["xx"] * 30)
    few, all_of_them = ({r.doc_id: (r.lang_pred, round(r.score, 6)) for r in identify_languages(docs, learn_languages(docs, n)).collect()} for n in (50, 100_000))
    assert few == all_of_them and all(lang == ("en" if i < 200 else "xx") for i, (lang, _) in few.items())


def test_benchmark_items(spark):
    rng = random.Random(7)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    items = [fresh(40), fresh(25), fresh(4), None, "", "Zebra!"]
    changed = items[0].split()
    changed[1] = "other"
    texts = [None, "", fresh(80), f"{fresh(30)} {items[0]} {fresh(9)}", items[1].upper() + "!", f"{fresh(5)}\n{' '.join(changed)}.", f"{fresh(9)} {items[2]}", " ".join(items[0].split()[:20]), " ".join(items[2].split()[:3]), "a zebra"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block in (8 << 20, 1):  # all items at once, or one at a time
        got = find_benchmark_items(documents(spark, texts), benchmark, block=block).collect()
        assert {(r.doc_id, r.item_id) for r in got} == {(3, 0), (4, 1), (5, 0), (6, 2), (9, 5)}
        assert {(r.first_word, r.end_word) for r in got if r.doc_id == 3} == {(30, 70)}
    assert not find_benchmark_items(documents(spark, texts), benchmark.where("false")).count()


def test_page_texts(spark):
    story = ["First words of a story that goes on.", "It has more &amp; more to say, &eacute;ven   here.", "And it ends."]
    body = "".join(f"<p>{x}</p>" for x in story)
    want = "First words of a story that goes on.\nIt has more & more to say, éven here.\nAnd it ends."
    beside = "<nav><ul><li><a href='/'>Home</a></li><li><a>News</a></li></ul></nav>"
    pages = [
        None, "", f"<html><body>{beside}<article>{body}<div class='comments'><p>I said so</p></div></article><footer>End</footer></body></html>",
        f"<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body>{beside}<div>{body}</div><aside>Buy</aside><form><p>Name</p></form></body></html>",
        "plain text only", "<p>never closed <b>bold", "<!-- only a comment -->",
    ]
    df = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got == {0: "", 1: "", 2: want, 3: want, 4: "plain text only", 5: "never closed bold", 6: ""}


def test_story_outside_a_marked_teaser(spark):
    """Made-up pages: most mark their story, one marks only a teaser beside it."""
    line = "Some words of a long story that goes on and on until it ends after all."
    story, menu = f"<p>{line}</p>" * 12, "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    pages = [f"<body>{menu}<article>{story}</article><footer>End</footer></body>"] * 20
    pages.append(f"<body>{menu}<div>{story}</div><ul><li><a href='/'>More</a></li><li><a href='/'>News</a></li></ul><article><p>Read this too</p></article></body>")
    df = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert got[0] == "\n".join([line] * 12) and got[20].startswith(got[0])


def test_names_of_layouts_and_article_heads(spark):
    """Made-up pages whose class names speak of a sidebar, or whose title stands in a header of its own."""
    line = "Some words of a long story that goes on and on until it ends after all."
    story, menu = f"<p>{line}</p>" * 12, "<nav><ul><li><a href='/'>Home</a></li></ul></nav>"
    whole = "\n".join([line] * 12)
    pages = [
        f"<body>{menu}<div class='layout has-sidebar'><div>{story}</div><div class='sidebar'><p>Buy this now</p></div></div></body>",
        f"<body>{menu}<div class='sidebar-right wide'><div>{story}</div><div id='sidebar'><p>Buy this now</p></div></div></body>",
        f"<body>{menu}<article><header class='entry-header'><h1>A title</h1></header>{story}<div class='post-comments'><p>I said so</p></div></article></body>",
        f"<body>{menu}<article>{story}<div class='comments'>{story * 3}</div></article></body>",
    ]
    df = spark.createDataFrame([(i, "u", x) for i, x in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_main_text(df, Weights()).collect()}
    assert got == {0: whole, 1: whole, 2: f"A title\n{whole}", 3: whole}


@pytest.mark.parametrize("part", ["<a ", "<a b='", '<a b="<', "<!", "<!--", "<div class='comments'>", "</p>", "<p>x", "&amp", "<a href=x>"])
def test_time_grows_with_the_page(part):
    began = time.perf_counter()
    main_text(part * 50_000, Weights())
    assert time.perf_counter() - began < 20


def test_rare_tags_get_a_weight(spark):
    """One made-up tag with a long name, among more than 300 others."""
    rare = "x-" + "very-" * 12 + "rare"
    page = "<article>" + "".join(f"<t{i}>w w w" for i in range(400)) * 2 + f"</article><{rare}>no"
    weights = learn_weights(spark.createDataFrame([(page,)], "html string"))
    assert len(weights.tags) > 400 and weights.tags[rare] < weights.tags["t7"]


def test_best_run_is_the_largest_sum():
    rng = np.random.default_rng(8)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(1, 12))
        a, b = best_run(scores)
        assert scores[a:b].sum() == max(0, *(scores[i:j].sum() for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)))


@pytest.mark.parametrize("job", [jobs.near_copies, jobs.pack_sequences, jobs.language_id, jobs.quality_scores, jobs.rule_verdicts, jobs.personal_data, jobs.suffix_dedup, jobs.passage_dedup, jobs.similar_texts])
def test_jobs_on_odd_and_empty_tables(spark, odd, tmp_path, job):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    assert job(spark, odd).select("doc_id").distinct().count() == docs.count()
    for name in ("documents", "labels"):
        spark.read.parquet(f"{odd}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_hashes_of_kept_text(spark, small):
    row = jobs.passage_dedup(spark, small).where("n_words = 0").first()
    assert row is None or row.kept_sha256 == hashlib.sha256(b"").hexdigest()

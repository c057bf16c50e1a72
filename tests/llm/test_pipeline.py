"""The stages of corpus preparation, one by one on small made-up documents, and all together on empty tables."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, tmp_path):
    rng = random.Random(1)
    fresh = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    item, text = fresh(30), fresh(120)
    texts = {1: fresh(90), 2: text, 3: text, 4: f"{fresh(40)} {item} {fresh(9)}", 5: f"{fresh(60)} write to a.b@mail.example.org", 6: fresh(70), None: fresh(50)}
    docs = spark.createDataFrame([(i, t, "en", None, len(t)) for i, t in texts.items()], DOCS)
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda df: {r.doc_id for r in df.collect()}

    single = corpus_pipeline.drop_near_copies(spark, docs, str(tmp_path))
    assert single.schema == docs.schema and ids(single) == set(texts) - {3}
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and ids(clean) == set(texts) - {4}
    masked = {r.doc_id: r for r in corpus_pipeline.mask_personal_data(spark, docs, str(tmp_path)).collect()}
    assert masked[5].text == texts[5].replace("a.b@mail.example.org", "[email]") and masked[5].n_chars == len(masked[5].text)
    assert all(masked[i].text == texts[i] for i in texts if i != 5)
    assert ids(corpus_pipeline.pack(spark, docs, str(tmp_path))) == set(texts)


def test_empty_tables(spark, odd, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{odd}/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

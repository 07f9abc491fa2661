import random

import corpus_pipeline


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(9)
    new = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared, copy = new(60), new(200)
    rows = [(i, f"{new(80)}\n{shared}\n{new(80)}" if i % 3 == 0 else new(150), "en", f"s{i % 4}", 0) for i in range(60)]
    rows += [(100 + i, copy, "en", "s1", 0) for i in range(30)] + [(200, "too short", "en", "s1", 0), (201, "la " * 100, "en", "s1", 0), (202, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:4]):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left.append(docs.collect())
    assert {r.doc_id for r in left[0]} == {*range(60), *range(100, 130)}
    assert sorted(r.doc_id for r in left[1]) == [*range(60), 100] == sorted(r.doc_id for r in left[2])
    assert [r.doc_id for r in left[2] if shared in r.text] == [0] and all(r.n_chars == len(r.text) for r in left[2])
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in left[3]) and all(r.exact and r.n_tokens == len(r.ids) for r in tokens)

import random

import numpy as np
import pyarrow as pa

from changerelay.llm.features import byte_grams, text_shape
from changerelay.llm.language_id import codewords, fit_language_model, identify_languages
from changerelay.llm.quality_classifier import fit_quality_model, score_quality

SYLLABLES = {"one": "ba be bi bo du da", "two": "xa xé xi zo zu ña", "three": "tho the shi sha wha who"}


def text(rng, language, n=60):
    return " ".join("".join(rng.choices(SYLLABLES[language].split(), k=rng.randrange(1, 4))) for _ in range(n))


def test_codewords_differ_in_many_bits():
    for n in (1, 2, 3, 5, 12, 40):
        code = codewords(n)
        apart = [(code[i] != code[j]).sum() for i in range(n) for j in range(i)]
        assert not apart or min(apart) >= (1 if n < 3 else code.shape[1] // 4)


def test_features_do_not_depend_on_neighbouring_texts():
    texts = ["ab", None, "", "The end. 12 ###", "x" * 600_000, "la la la é"]
    for make in (lambda c: byte_grams(c, 64), text_shape):
        whole = make(pa.array(texts))
        assert np.isfinite(whole).all()
        for row, one in zip(whole, texts, strict=True):
            assert np.allclose(row, make(pa.array([one], pa.string()))[0])


def test_languages_are_told_apart_on_new_texts(spark):
    rng = random.Random(4)
    rows = [(text(rng, k), k, "clash") for k in SYLLABLES for _ in range(60)] + [(None, "one", ""), ("x", None, ""), ("", "two", "")]
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string, score string"), "text", "lang")
    fresh = [(text(rng, k), k, "clash") for k in SYLLABLES for _ in range(40)]
    odd = [(None, "und", ""), ("", "und", ""), ("12 --- !", "und", ""), (text(rng, "two", 50_000), "two", "")]
    docs = spark.createDataFrame(fresh + odd, "text string, lang string, score string")
    got = identify_languages(docs, model).collect()
    assert len(got) == len(fresh + odd) and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in got)
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert fit_language_model(docs.limit(0), "text", "lang") is None and identify_languages(docs.limit(0), model).count() == 0


def test_a_language_mostly_of_copies_is_learned_from_its_other_texts(spark):
    rng = random.Random(8)
    rows = [(text(rng, k), k) for k in ("one", "two") for _ in range(60)]
    copies = spark.range(200_000).selectExpr("'ba ba' text", "'two' lang")
    model = fit_language_model(spark.createDataFrame(rows, "text string, lang string").unionAll(copies), "text", "lang")
    fresh = spark.createDataFrame([(text(rng, k), k) for k in ("one", "two") for _ in range(40)], "text string, lang string")
    assert all(r.lang_pred == r.lang for r in identify_languages(fresh, model).collect())


def test_quality_is_learned_without_bad_examples(spark):
    rng = random.Random(6)
    make = lambda good: text(rng, "one") if good else " ".join(w + "$$$" for w in text(rng, "one").split())
    rows = [(i, make(i % 5 > 0)) for i in range(1200)] + [(5000, None), (5001, ""), (None, "ba"), (1, make(True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 600, 2)] + [(1, None), (None, 1), (2, 1), (9999, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    fresh = [(got[i].predicted, int(i % 5 > 0)) for i in range(600, 1200)]
    assert sum(a == b for a, b in fresh) > 0.95 * len(fresh)
    assert len(got) == 1203 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert fit_quality_model(docs, labels.limit(0)) is None and fit_quality_model(docs.limit(0), labels) is None
    assert score_quality(docs, None).first().score == 0.5

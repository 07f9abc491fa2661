import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from changerelay.llm.language_model import CLASSES, COMMON, LogBilinear, score_texts

SCHEMA = "doc_id long, text string, training boolean, Score string"


def tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


def corpus(rng, n):
    """Made-up texts in two vocabularies, which earlier words tell apart."""
    return [" ".join(rng.choice("aeiou") * rng.randrange(1, 3) + rng.choice(ends) + str(rng.randrange(30)) + end for _ in range(60))
            for ends, end in rng.choices([("bcd", "x"), ("klm", "É")], k=n)]


def test_scores_on_counts_and_a_model_that_beats_them(spark):
    rng = random.Random(1)
    rows = [(i, t, i % 4 > 0, "clash") for i, t in enumerate(corpus(rng, 400))] + [(900, None, True, ""), (901, "", False, ""), (None, "New WORDS É", False, ""), (3, " a0 ", True, "")]
    count = Counter(t for _, text, training, _ in rows if training for t in tokens(text))
    n, v = sum(count.values()), len(count)
    docs = spark.createDataFrame(rows, SCHEMA)
    for block_chars in (20_000, 10**8):
        got = score_texts(docs, "training", block_chars=block_chars).collect()
        want = sorted((-1 if i is None else i, len(tokens(t)), sum(count[x] > 0 for x in tokens(t)), sum(math.log10((count[x] + 0.5) / (n + 0.5 * (v + 1))) for x in tokens(t)))
                      for i, t, _, _ in rows)
        assert len(got) == len(rows) and {r.train_tokens for r in got} == {n}
        for r, w in zip(sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got), want, strict=True):
            assert r == pytest.approx(w)
        held_out = [r for r in got if not r.training and r.n_tokens > 10]
        assert sum(r.score for r in held_out) > 0.97 * sum(r.base_score for r in held_out)


def test_probabilities_add_up_to_one():
    model = LogBilinear({}, np.arange(COMMON + CLASSES))
    begin = np.array([0, 3])
    total = sum(math.exp(model.log_probabilities(np.array([5, 9, k]), begin)[2]) for k in range(COMMON + CLASSES))
    assert total == pytest.approx(1, abs=1e-5)


def test_no_training_rows_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b", False, ""), (2, None, False, "")], SCHEMA)
    assert {(r.n_tokens, r.n_known, r.base_score, r.score) for r in score_texts(docs, "training").collect()} == {(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)}
    assert score_texts(docs.limit(0), "training").count() == 0

"""The jobs over a ``documents`` table, by value: small made-up texts against plain Python."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from changerelay.llm import byte_pairs, language_id, language_model, quality_classifier, quality_rules, repeated_passages, source_mixing
from tests.llm.test_quality_rules import measures

WORD = r"[^\x20\x09-\x0D]+"
LABELS = {"en": "the river runs over old stones and down to the sea", "fi": "järven yllä lentää kaksi mustaa lintua kohti pohjoista"}


def texts():
    rng = random.Random(3)
    out = {1: None, 2: "", 3: "12 34 €", 4: "a \x85", 5: "\x85  a\n "}
    passage = " ".join(f"shared{i}" for i in range(20))
    for i in range(6, 90):
        words = LABELS["en" if i % 2 else "fi"].split()
        out[i] = " ".join(rng.choice(words) + rng.choice(["", "", ",", "\n"]) for _ in range(rng.randrange(5, 60)))
        if i % 9 == 0:
            out[i] += f" {passage}  tail{i}"
    return out


TEXTS = texts()
SOURCES = {i: None if i % 7 == 0 else f"s{min(i % 5, 3)}" for i in TEXTS}


def words(text):
    return re.findall(WORD, text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(i, parts):
    return zlib.crc32(str(i).encode()) % parts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    place = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, text, "en" if i % 2 else "fi", SOURCES[i]) for i, text in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(3).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in TEXTS], "doc_id long, quality int").write.parquet(f"{place}/labels.parquet")
    return place


def by_id(result):
    rows = {r.doc_id: r for r in result.collect()}
    assert set(rows) == set(TEXTS)
    return rows


def test_passages(spark, folder):
    got, seen = by_id(repeated_passages.passage_dedup(spark, folder)), set()
    for i, text in sorted(TEXTS.items()):
        found = words(text)
        windows = [tuple(found[k:k + 13]) for k in range(len(found) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen.update(windows)
        kept = " ".join(w for k, w in enumerate(found) if k not in gone)
        assert (got[i].n_words, got[i].n_removed, got[i].kept_sha256) == (len(found), len(gone), sha(kept))
    assert got[18].n_removed >= 20 and got[9].n_removed == 0


def test_tokens(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.no_truncation()
    library.no_padding()
    for i, r in by_id(byte_pairs.token_round_trip(spark, folder)).items():
        ids = library.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))


def test_probabilities(spark, folder):
    tokens = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(text)] + [None] for i, text in TEXTS.items()}
    counts = Counter(t for i, ts in tokens.items() if remainder(i, 5) != 1 for t in ts)
    total, different = sum(counts.values()), len(counts)
    for i, r in by_id(language_model.document_scores(spark, folder)).items():
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (different + 1))) for t in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(i, 5) == 1, len(tokens[i]), sum(counts[t] > 0 for t in tokens[i]), total)
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0


def test_quality_measures(spark, folder):
    for i, r in by_id(quality_rules.document_quality(spark, folder)).items():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(TEXTS[i])
        assert not (r.base_failed and r.kept)


def test_mix(spark, folder):
    sizes = {i: len(words(text)) for i, text in TEXTS.items()}
    whole = {s: sum(sizes[i] for i in TEXTS if SOURCES[i] == s) for s in set(SOURCES.values())}
    order = sorted(whole, key=lambda s: (s is None, s or ""))
    weight, full = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}, set()
    while True:
        left = 1.5 * sum(whole.values()) - sum(2 * whole[s] for s in full)
        target = {s: 2 * whole[s] if s in full else left * weight[s] / sum(weight[x] for x in whole if x not in full) for s in whole}
        above = {s for s in whole if target[s] > 2 * whole[s]}
        if not above:
            break
        full |= above
    got = by_id(source_mixing.source_mix(spark, folder))
    for i, r in got.items():
        assert (r.size, r.source_size, r.target) == (sizes[i], whole[SOURCES[i]], pytest.approx(target[SOURCES[i]])) and 0 <= r.taken <= 2 * r.size
    for s in whole:
        assert abs(sum(r.taken for i, r in got.items() if SOURCES[i] == s) - target[s]) <= max(sizes.values())


def test_languages_and_quality_scores(spark, folder):
    for i, r in by_id(language_id.document_languages(spark, folder)).items():
        assert r.held_out == (remainder(i, 3) == 1) and 0 <= r.score <= 1
        assert r.lang_pred == ("und" if i < 4 else r.lang_pred) and (i < 6 or r.lang_pred == ("en" if i % 2 else "fi"))
    right = 0
    for i, r in by_id(quality_classifier.document_quality_scores(spark, folder)).items():
        assert r.held_out == (remainder(i, 4) == 2) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7)
        right += i > 5 and (r.score >= 0.5) == bool(i % 2)
    assert right >= 0.9 * (len(TEXTS) - 5)


def test_given_columns_that_begin_with_an_underscore_stay(spark):
    names = ["_id", "_version", "_lost", "_own", "_block", "_letter", "_words", "_hash", "_source", "_salt", "_place", "_point"]
    rows = [(i, TEXTS[i], SOURCES[i], True, *[f"{n}{i}" for n in names]) for i in range(1, 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, learn boolean, " + ", ".join(f"{n} string" for n in names))
    for result in (quality_rules.text_measures(docs), quality_rules.judge_documents(docs), repeated_passages.remove_repeated_passages(docs),
                   source_mixing.mix_sources(docs), language_id.identify_languages(docs, None), language_model.score_texts(docs, "learn")):
        got = result.select("doc_id", *names).collect()
        assert sorted(map(tuple, got)) == [(r[0], *r[4:]) for r in rows]
    moved = docs.withColumnsRenamed({"text": "_text"})
    assert {r.doc_id: r.n_words for r in quality_rules.text_measures(moved, "_text").collect()} == {r[0]: len(words(r[1])) for r in rows}

"""All addresses, numbers and keys here are made up for the tests."""

import random
import re

from changerelay.llm.personal_data import labels_from_votes, personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind: str, span: str) -> bool:
    digits = [int(c) for c in re.sub("[^0-9]", "", span)]
    if kind == "ip":
        return all(int(p) <= 255 for p in span.split("."))
    if kind == "card":
        return 13 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def certain(text: str) -> list:
    return [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m.group())]


def found(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, row string, start int")
    return {r["given"]["doc_id"]: r["spans"] for r in personal_data(docs).collect()}


def test_certain_spans_equal_a_plain_search(spark):
    made = random.Random(1)
    parts = ["a.b@c.de", "x@y", "@", ".", "+1 (555) 010-9999", "+", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "300.1.1.1", "1.2.3", "7", "12 ", " ", "\n", "é", "_", "a@b.c_d@e.f", "𝒳"]
    texts = ["".join(made.choice(parts) for _ in range(made.randint(0, 14))) for _ in range(400)] + [None, "", "plain words only"]
    spans = found(spark, texts)
    assert len(spans) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["kind"], s["start"], s["end"]) for s in spans[i] if s["certain"]] == certain(text or ""), text
        assert all(s["span"] == text[s["start"]:s["end"]] for s in spans[i])


def test_very_long_runs_end_and_keep_their_places(spark):
    texts = ["1 " * 30_000 + "a@b.com", "7" * 300_000, "a" * 300_000 + "@", "1.2.3.4 " * 3_000]
    spans = found(spark, texts)
    assert [(s["start"], s["end"]) for s in spans[0]] == [(60_000, 60_007)]
    assert [len(spans[i]) for i in (1, 2, 3)] == [0, 0, 3_000]


def test_keys_are_learned_from_their_form_and_the_words_before(spark):
    made = random.Random(2)
    keys = ["".join(made.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    texts = [f'words token = "{k}" words' for k in keys] + [f"a part-number-{i}-of-the-catalogue here" for i in range(40)]
    spans = found(spark, texts)
    assert all([s["span"] for s in spans[i]] == [k] for i, k in enumerate(keys))
    assert not any(spans[i] for i in range(40, 80))


def test_reliable_labelers_outweigh_one_that_guesses(spark):
    made, rows = random.Random(4), {}
    for _ in range(4_000):
        truth = made.random() < 0.5
        votes = tuple((1 if (made.random() < p) == truth else -1) for p in (0.95, 0.9, 0.55))
        rows[votes] = rows.get(votes, 0) + 1
    table = spark.createDataFrame([("card", *v, n) for v, n in rows.items()], "kind string, form int, gazetteer int, context int, n long")
    likely = {(r["form"], r["gazetteer"], r["context"]): r["likely"] for r in labels_from_votes(table).collect()}
    assert likely[1, 1, -1] > 0.9 and likely[-1, -1, 1] < 0.1
    assert likely[1, -1, -1] > likely[-1, -1, 1]


def test_an_empty_table(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0

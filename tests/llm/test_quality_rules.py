import random
import re

from pyspark.sql import functions as F

from changerelay.llm.quality_rules import clean_documents, judge_documents, text_measures

SCHEMA = "doc_id long, text string, source string, kept string, n_words string"


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
            len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_measures_match_the_definitions(spark):
    rng = random.Random(5)
    texts = [None, "", " \n \n", "é🙂 # a\nb\nb\n", "x " * 12, "la " * 5000,
             *("".join(rng.choice(["a ", "b ", "ç\n", "d\x0b", "e& ", "\n"]) for _ in range(rng.randrange(80))) for _ in range(150))]
    docs = spark.createDataFrame([(i, t, "s", "clash", "clash") for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in text_measures(docs).collect()}
    assert got == {i: measures(t) for i, t in enumerate(texts) if i != 5} | {5: (5000, 10000, 0, 0, 5000, True)}


def test_lines_common_in_a_host_are_removed_and_depleted_documents_rejected(spark):
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    menu = "Home  About us Contact and much more of such words here"
    rows = [(i, f"{own(i, 30)}\n{menu}\n{own(-i - 1, 5)}", "a") for i in range(30)]
    rows += [(100, f"{own(100, 10)}\n{menu.upper()}\n" + "\n".join([menu] * 3), "a"), (101, f"{own(101, 12)}\n{menu}", "b"), (102, None, None), (103, menu, None)]
    rows += [(200 + i, f"{own(200, 12)}\n{own(201, 12)}\n{own(202, 12)}", "a") for i in range(50)]
    rows.append(rows[0])
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)
    kept = [(r.doc_id, r.kept) for r in judge_documents(docs).collect()]
    assert sorted(kept) == sorted((r[0], r[0] not in (100, 102)) for r in rows)
    clean = clean_documents(docs)
    assert clean.columns == docs.columns
    got = {r.doc_id: r.text for r in clean.collect()}
    assert sorted(r.doc_id for r in clean.collect()) == sorted(r[0] for r in rows if r[0] not in (100, 102))
    assert got[3] == f"{own(3, 30)}\n{own(-4, 5)}" and got[101].endswith(menu) and got[220] == rows[60][1]
    assert judge_documents(docs.limit(0)).count() == clean_documents(docs.limit(0)).count() == 0


def test_lines_count_once_for_each_different_document(spark):
    own = lambda i, n: " ".join(f"own{i}x{j}" for j in range(n))
    menu = "Home and more\nAbout us\nContact"
    rows = [(i, f"{menu}\n{own(i, 30)}", "menu") for i in range(30)]
    rows += [(100, "\n".join(f"{own(100 + i, 9)}\nagain" for i in range(40)), "one")]
    article = [own(200 + i, 12) for i in range(10)]
    rows += [(200 + i, "\n".join([*article, f"seen {i} times"]), "copies") for i in range(40)]
    got = {r.doc_id: r.text for r in clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: own(i, 30) if i < 100 else text for i, text, _ in rows}


def test_whether_a_line_is_common_does_not_depend_on_the_size_of_its_host(spark):
    own = lambda i: " ".join(f"own{i}x{j}" for j in range(15))
    line = lambda i: "menu of all" if i % 10 == 0 else "now and then" if i % 50 == 1 else f"line {i}"
    for n in (500, 3000):
        docs = spark.createDataFrame([(i, f"{own(i)}\n{line(i)}", "a") for i in range(n)], "doc_id long, text string, source string")
        cut = {r.doc_id for r in clean_documents(docs).collect() if "\n" not in r.text}
        assert cut == set(range(0, n, 10))


def test_different_windows_of_very_long_texts_are_told_apart(spark):
    docs = spark.range(1).select(F.array_join(F.transform(F.sequence(F.lit(1), F.lit(1_000_000)), lambda i: i.cast("string")), " ").alias("text"))
    assert text_measures(docs).first().n_repeat_words == 0

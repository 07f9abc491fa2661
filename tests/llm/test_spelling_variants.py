import random

from changerelay.llm.spelling_variants import near_words, spelling_variants, word_counts


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(spark):
    made, letters = random.Random(3), "abcéÿß"
    words = {"".join(made.choice(letters) for _ in range(made.randint(1, 6))) for _ in range(400)}
    return {w: made.randint(1, 50) for w in words}


def test_near_words_equal_a_comparison_of_all_pairs(spark):
    words = vocabulary(spark)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    wanted = sorted((a, words[a], b, words[b]) for a in words for b in words if one_letter_apart(a, b))
    assert sorted(map(tuple, near_words(table).collect())) == wanted
    # Filters too large for one broadcast are searched in parts, with the same result.
    assert sorted(map(tuple, near_words(table, filter_bytes=400).collect())) == wanted


def test_words_are_counted_and_follow_forms_to_their_root(spark):
    words = {"letters": 50, "leters": 10, "leter": 2, "leterr": 2, "Straßen": 1, "lettersx": 10, "aletters": 50}
    texts = [" ".join([w] * n) for w, n in words.items()] + [None, "", "1 2 3", "ab", "x" * 50_000]
    docs = spark.createDataFrame([(t, 1, "a") for t in texts], "text string, n int, word string")
    rows = {r["word"]: r for r in spelling_variants(docs, shortest=4, fewest=2).collect()}
    assert set(rows) == {"letters", "leters", "leter", "leterr", "lettersx", "aletters"}
    assert (rows["leter"]["form"], rows["leter"]["root"], rows["leter"]["n_near"]) == ("leters", "letters", 2)
    assert (rows["leters"]["form"], rows["leters"]["form_n"], rows["leters"]["n"]) == ("letters", 50, 10)
    assert (rows["letters"]["form"], rows["letters"]["root"], rows["letters"]["form_n"]) == (None, "letters", None)
    assert word_counts(docs, shortest=7, fewest=1).filter("word = 'straßen'").first()["n"] == 1


def test_the_first_of_equally_frequent_forms_counts(spark):
    docs = spark.createDataFrame([("zorder " * 9 + "border " * 9 + "xorder",)], "text string")
    row = spelling_variants(docs, fewest=1).filter("word = 'xorder'").first()
    assert (row["form"], row["n_near"]) == ("border", 2)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([(None,)], "text string")).count() == 0

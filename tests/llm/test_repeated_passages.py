import hashlib
import random
import re

from changerelay.llm.repeated_passages import remove_repeated_passages

SCHEMA = "doc_id long, text string, n_words string"


def expected(rows, window):
    """The definition, by brute force."""
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t in rows]
    key = [float("inf") if i is None else i for i, _ in rows]
    first = {}
    for k, w in zip(key, words, strict=True):
        for i in range(len(w) - window + 1):
            g = tuple(w[i:i + window])
            first[g] = min(first.get(g, k), k)
    out = []
    for k, w in zip(key, words, strict=True):
        gone = set()
        for i in range(len(w) - window + 1):
            if first[tuple(w[i:i + window])] < k:
                gone |= set(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


def test_matches_the_definition_across_blocks(spark):
    rng = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(7, None), (8, ""), (9, " \n\t"), (None, passage), (None, passage), (1, passage), (1, passage)]
    for i in range(60):
        own = " ".join(rng.choice("ab cdé") + str(rng.randrange(3)) for _ in range(rng.randrange(30)))
        cut = rng.randrange(30)
        rows.append((rng.randrange(100), own + rng.choice([" ", "\n", " "]) + " ".join(passage.split()[cut:cut + rng.randrange(25)]) + "  " + own))
    for block_chars in (300, 10**7):
        docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], SCHEMA)
        got = remove_repeated_passages(docs, window=5, block_chars=block_chars).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in got) == \
            sorted((-1 if i is None else i, *e) for (i, _), e in zip(rows, expected(rows, 5), strict=True))


def test_an_untouched_text_keeps_its_spaces_and_an_empty_table_works(spark):
    docs = spark.createDataFrame([(1, "one  two\nthree ")], "doc_id long, text string")
    assert remove_repeated_passages(docs, window=2).first().text == "one  two\nthree "
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_a_very_long_text_is_compared_whole(spark):
    long = " ".join(f"w{i}" for i in range(200_000))
    tail = " ".join(f"w{i}" for i in range(199_980, 200_000))
    got = {r.doc_id: r for r in remove_repeated_passages(spark.createDataFrame([(1, long), (2, "so " + tail)], "doc_id long, text string")).collect()}
    assert (got[1].n_removed, got[2].n_removed, got[2].text) == (0, 20, "so ")
    assert hashlib.sha256(got[1].text.encode()).hexdigest() == hashlib.sha256(long.encode()).hexdigest()

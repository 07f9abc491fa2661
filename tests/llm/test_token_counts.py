import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from changerelay.llm.token_counts import UnigramCounter, count_tokens, piece_scores

SCORES = piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
COUNTER = UnigramCounter(SCORES)
# The library's own unigram model with the same pieces, and bytes for characters that no piece has.
BYTES = [(f"<0x{b:02X}>", -1000.0) for b in range(256)]
LIBRARY = Tokenizer(models.Unigram([("<unk>", 0.0), *BYTES, *SCORES.items()], 0, True))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.one_of(st.text("aeinorst", min_size=1), st.text("abcé日🙂ation", min_size=1)), max_size=12))
def test_counts_equal_those_of_the_best_split(words):
    marked = ["▁" + w for w in words]

    def best(word):
        """Most probable split by trying every piece at every place; among equals any number of pieces is right."""
        top = [(0.0, {0})]
        for end in range(1, len(word) + 1):
            ways = [(top[b][0] + SCORES[word[b:end]], {n + 1 for n in top[b][1]}) for b in range(end) if word[b:end] in SCORES]
            ways.append((top[end - 1][0] + COUNTER.unknown, {n + len(word[end - 1].encode()) for n in top[end - 1][1]}))
            most = max(w[0] for w in ways)
            top.append((most, set().union(*(w[1] for w in ways if w[0] > most - 1e-9))))
        return top[-1][1]

    assert all(n in best(w) for n, w in zip(COUNTER.count(marked).tolist(), marked, strict=True))


def test_tables_agree_with_the_library(spark):
    rng = random.Random(8)
    words = ["the", "information", "was", "Erklärung", "12345", "çà", "x" * 200, "notwithstanding", "the."]
    texts = [None, "", " \n", *(" ".join(rng.choices(words, k=rng.randrange(50))) for _ in range(100)), "the information " * 50_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens string")
    for r in count_tokens(docs, SCORES).collect():
        own = (texts[r.doc_id] or "").split()
        count = {w: len(LIBRARY.encode("▁" + w).ids) for w in set(own)}
        assert (r.n_words, r.n_tokens) == (len(own), sum(count[w] for w in own))
    assert count_tokens(docs.limit(0), SCORES).count() == 0

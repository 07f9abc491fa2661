import os
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from changerelay.llm.byte_pairs import BytePairs, decode, encode, vocabulary


def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


MODEL, LIBRARY = BytePairs(vocabulary()), library()


def ids(text):
    return MODEL.encode_words([p.encode() for p in MODEL.pieces(text)])[0].tolist()


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text(), st.text("aeinorst ' \n"), st.text("aab  "), st.text(" \t  x1!")))
def test_any_text_is_encoded_as_by_the_library(text):
    assert ids(text) == LIBRARY.encode(text, add_special_tokens=False).ids


def test_tables_with_odd_texts(spark):
    rng = random.Random(1)
    words = ["the", "rationalisation", "aaaaaaaaaaa", "--------", "ÀÉ", "日本語", "🙂🙂", "x" * 300, "<|endoftext|>", "12345", "it's", "\n\n  "]
    texts = [None, "", " ", "<|endoftext|><|endoftext|>", *(" ".join(rng.choices(words, k=rng.randrange(40))) for _ in range(200)), "ab " * 100_000]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, IDS string, decoded string")
    got = {r.doc_id: r for r in decode(encode(docs, vocabulary()), vocabulary()).collect()}
    for i, text in enumerate(texts):
        want = LIBRARY.encode(text or "", add_special_tokens=False).ids
        assert got[i].ids == want
        assert got[i].decoded == LIBRARY.decode(want, skip_special_tokens=False) == (text or "")
    assert encode(docs.limit(0), vocabulary()).count() == 0


def test_cut_tokens_decode_as_by_the_library(spark):
    cut = LIBRARY.encode("🙂日").ids[:-1]
    got = decode(spark.createDataFrame([(cut,), (None,)], "ids array<int>"), vocabulary()).collect()
    assert [r.decoded for r in got] == [LIBRARY.decode(cut, skip_special_tokens=False), ""]

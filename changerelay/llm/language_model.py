"""Score whole texts with a log-bilinear language model learned from the corpus.

The model predicts a token's vector as a weighted sum of the vectors of the tokens before it, and compares it with every
output's vector. Outputs are the commonest words, the end of a text, and classes of the other words by their last
letters; inside a class, words have their smoothed share of its counts. So a probability is normalised over all words,
however many there are, and costs one product of small matrices.

Counts cover every training document. Blocks of documents send the hashes and counts of their distinct words, parts of
the vocabulary are added up in parallel, and each block is told the totals of its own words; no task sees the whole
vocabulary. The vectors are trained in every partition at once by noise-contrastive estimation and then averaged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changerelay.llm.features import id_remainder
from changerelay.llm.text import Words, block_count, own_names, packed, portions, unpacked, without
from changerelay.session import checkpoint_dir, ship_package

COMMON, CLASSES, WIDTH, CONTEXT = 128, 128, 24, 5
_OUTPUTS = COMMON + CLASSES


def _classes(words: pa.Array) -> np.ndarray:
    """The class of each distinct word: its last two bytes, hashed."""
    ends, data = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1], np.frombuffer(words.buffers()[2] or b"", np.uint8)
    last = data[ends[1:] - 1].astype(np.uint32)
    before = np.where(np.diff(ends) > 1, data[np.maximum(ends[1:] - 2, 0)], 0).astype(np.uint32)
    return ((before * np.uint32(40503) + last * np.uint32(2654435)) >> np.uint32(5)) % np.uint32(CLASSES)


class LogBilinear:
    """The model's vectors. Output 0 is the end of a text, and stands before its beginning."""

    def __init__(self, common: dict[int, int], share: np.ndarray):
        rng = np.random.default_rng(11)
        self.common, self.share = common, (share + 1) / (share + 1).sum()
        self.values = {"before": rng.normal(0, 0.1, (_OUTPUTS, WIDTH)), "output": rng.normal(0, 0.1, (_OUTPUTS, WIDTH)),
                       "bias": np.log(self.share), "weight": np.full((CONTEXT, WIDTH), 1 / CONTEXT)}
        self.values = {k: v.astype(np.float32) for k, v in self.values.items()}
        self._seen = {k: np.full_like(v, 1e-3) for k, v in self.values.items()}

    def outputs(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Outputs of all texts' tokens, each text with an end, and where each text begins (one more than texts)."""
        known = np.array(sorted(self.common), dtype=np.uint64)
        kind = COMMON + _classes(words.distinct).astype(np.int64) if len(hashes) else np.zeros(0, np.int64)
        if len(known) and len(hashes):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            kind[hit] = np.array([self.common[int(h)] for h in known])[at[hit]]
        begin = words.first + np.arange(len(words.first))
        tokens = np.zeros(begin[-1], dtype=np.int64)
        tokens[np.arange(len(words)) + words.documents()] = kind[words.codes]
        return tokens, begin

    @staticmethod
    def contexts(tokens: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The outputs before each token; before the beginning of its text stands the end."""
        place = np.arange(len(tokens)) - np.repeat(begin[:-1], np.diff(begin))
        out = np.zeros((CONTEXT, len(tokens)), dtype=np.int64)
        for j in range(CONTEXT):
            out[j, j + 1:] = tokens[:max(0, len(tokens) - j - 1)]
            out[j][place <= j] = 0
        return out

    def expected(self, contexts: np.ndarray) -> np.ndarray:
        v = self.values
        return sum(v["before"][c] * w for c, w in zip(contexts, v["weight"], strict=True))

    def learn(self, tokens: np.ndarray, begin: np.ndarray, rng: np.random.Generator, batch: int = 2048, noise: int = 64, rate: float = 0.08) -> None:
        """Noise-contrastive estimation: tell each token from tokens drawn by frequency alone. Few tokens are gone through more than once."""
        v, contexts, base = self.values, self.contexts(tokens, begin), np.log(noise * self.share).astype(np.float32)
        steps = math.ceil(len(tokens) / batch)
        order = np.concatenate([rng.permutation(steps) for _ in range(math.ceil(min(20, 200 / steps)))])
        columns = np.arange(WIDTH)

        def gathered(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
            return np.bincount((at[:, None] * WIDTH + columns).ravel(), rows.ravel(), _OUTPUTS * WIDTH).reshape(_OUTPUTS, WIDTH)

        for i in order.tolist():
            true, before = tokens[i * batch:(i + 1) * batch], contexts[:, i * batch:(i + 1) * batch]
            drawn = rng.choice(_OUTPUTS, noise, p=self.share)
            guess = self.expected(before)
            own, other = v["output"][true], v["output"][drawn]
            up = 1 / (1 + np.exp((guess * own).sum(axis=1) + v["bias"][true] - base[true]))
            down = -1 / (1 + np.exp(-(guess @ other.T + v["bias"][drawn] - base[drawn])))
            back = up[:, None] * own + down @ other
            output = gathered(true, up[:, None] * guess)
            np.add.at(output, drawn, down.T @ guess)
            bias = np.bincount(true, up, _OUTPUTS) + np.bincount(drawn, down.sum(axis=0), _OUTPUTS)
            slopes = {"output": output, "bias": bias, "before": sum(gathered(c, back * w) for c, w in zip(before, v["weight"], strict=True)),
                      "weight": np.array([(back * v["before"][c]).sum(axis=0) for c in before])}
            for name, slope in slopes.items():
                slope = slope / len(true)
                self._seen[name] += slope * slope
                v[name] += (rate * slope / np.sqrt(self._seen[name])).astype(np.float32)

    def log_probabilities(self, tokens: np.ndarray, begin: np.ndarray, batch: int = 2048) -> np.ndarray:
        """Natural logarithm of each token's normalised probability."""
        contexts, out, v = self.contexts(tokens, begin), np.empty(len(tokens)), self.values
        table, ones = np.empty((batch, _OUTPUTS), dtype=np.float32), np.ones(_OUTPUTS, dtype=np.float32)
        for i in range(0, len(tokens), batch):
            true = tokens[i:i + batch]
            scores = np.matmul(self.expected(contexts[:, i:i + batch]), v["output"].T, out=table[:len(true)])
            scores += v["bias"]
            own, top = scores[np.arange(len(true)), true].astype(float), scores.max(axis=1)
            scores -= top[:, None]
            np.exp(scores, out=scores)
            out[i:i + batch] = own - top - np.log(scores @ ones)
        return out

    def packed(self) -> bytes:
        return b"".join(x.tobytes() for x in self.values.values())

    def set(self, flat: np.ndarray) -> None:
        at = 0
        for name, x in self.values.items():
            self.values[name] = flat[at:at + x.size].reshape(x.shape).astype(np.float32)
            at += x.size


def _squeezed(values: np.ndarray) -> bytes:
    """Small numbers in any order, compressed."""
    return pa.compress(values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _released(data: bytes, count: int) -> np.ndarray:
    raw = pa.decompress(data, decompressed_size=8 * count, codec="zstd", asbytes=True)
    return np.frombuffer(raw, np.uint8).reshape(8, -1).T.copy().view("<i8").ravel()


@own_names
def score_texts(docs: DataFrame, training: str, id_column: str = "doc_id", text_column: str = "text", block_chars: int = 16_000_000) -> DataFrame:
    """Adds scores of every text under models learned from the rows in which the boolean column ``training`` is true.

    Tokens are words with A to Z in lower case, then one end; a NULL text has only the end. Added columns, which replace
    those of the same names: ``n_tokens``; ``n_known``, tokens that training texts hold; ``train_tokens``, the number of
    training tokens; ``base_score``, log10 of the text's probability by smoothed counts alone; and ``score``, that by
    the model. Without training rows the model is the counts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    docs = without(docs, "n_tokens", "n_known", "train_tokens", "base_score", "score")
    blocks = block_count(docs, text_column, block_chars)
    dealt = docs.withColumn("_block", F.pmod(F.xxhash64(id_column), F.lit(blocks)).cast("int"))
    piece = T.StructType.fromDDL("part int, block int, n int, hashes binary, counts binary, classes binary")

    def count(table: pa.Table) -> pa.Table:
        """The distinct words of a block by hash, with how often its training texts have them."""
        words = Words(table.column(text_column), lower=True)
        hashes, learn = words.hashes(), table.column(training).to_numpy()
        times = np.bincount(words.codes[learn[words.documents()]], minlength=len(hashes))
        by = np.argsort(hashes)
        hashes, times, kind = hashes[by], times[by], _classes(words.distinct)[by] if len(by) else by
        edges = np.array([math.ceil(i * 2**64 / blocks) for i in range(1, blocks)], dtype=np.uint64)
        at = [0, *np.searchsorted(hashes, edges).tolist(), len(hashes)]
        block = table.column("_block")[0].as_py()
        return pa.Table.from_pylist([{"part": i, "block": block, "n": b - a, "hashes": packed(hashes[a:b]), "counts": _squeezed(times[a:b]), "classes": kind[a:b].astype(np.uint8).tobytes()}
                                     for i, (a, b) in enumerate(zip(at, at[1:], strict=False)) if b > a],
                                    pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary()), ("classes", pa.binary())]))

    answer = pa.schema([("block", pa.int32()), ("part", pa.int32()), ("n", pa.int32()), ("counts", pa.binary()),
                        ("tops", pa.list_(pa.struct([("count", pa.int64()), ("hash", pa.int64()), ("kind", pa.int32())]))),
                        ("classes", pa.list_(pa.struct([("kind", pa.int32()), ("tokens", pa.int64()), ("words", pa.int64())])))])

    def add_up(table: pa.Table) -> pa.Table:
        """Total counts of a part of the vocabulary for each block that asked, and in one row for all a summary."""
        rows = table.to_pylist()
        hashes = np.concatenate([unpacked(r["hashes"], r["n"]) for r in rows])
        times = np.concatenate([_released(r["counts"], r["n"]) for r in rows])
        kind = np.concatenate([np.frombuffer(r["classes"], np.uint8) for r in rows])
        by = np.argsort(hashes, kind="stable")
        new = np.append(True, hashes[by][1:] != hashes[by][:-1])
        sums = np.add.reduceat(times[by], np.flatnonzero(new))
        total = np.empty(len(hashes), dtype=np.int64)
        total[by] = sums[np.cumsum(new) - 1]
        cuts = np.cumsum([0, *(r["n"] for r in rows)])
        out = [{"block": r["block"], "part": r["part"], "n": r["n"], "counts": _squeezed(total[a:a + r["n"]])} for r, a in zip(rows, cuts, strict=False)]
        one = by[new]
        seen = one[sums > 0]
        top = seen[np.argsort(-total[seen], kind="stable")[:COMMON]]
        classes = [{"kind": k, "tokens": int(n), "words": int(w)} for k, (n, w) in enumerate(zip(
            np.bincount(kind[seen], total[seen], CLASSES), np.bincount(kind[seen], minlength=CLASSES), strict=True))]
        out.append({"block": -1, "part": rows[0]["part"], "n": 0, "tops": [
            {"count": int(total[i]), "hash": int(hashes[i].view(np.int64)), "kind": int(kind[i])} for i in top], "classes": classes})
        return pa.Table.from_pylist(out, answer)

    answers = dealt.select("_block", text_column, training).groupBy("_block").applyInArrow(count, piece).groupBy("part").applyInArrow(
        add_up, "block int, part int, n int, counts binary, tops array<struct<count:long,hash:long,kind:int>>, "
                "classes array<struct<kind:int,tokens:long,words:long>>").checkpoint()
    summary = answers.filter("block = -1")
    ends = docs.filter(training).count()
    common = summary.select(F.inline("tops")).orderBy(F.desc("count"), "hash").limit(COMMON - 1).collect()
    tokens, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in summary.select(F.inline("classes")).groupBy("kind").agg(F.sum("tokens").alias("tokens"), F.sum("words").alias("words")).collect():
        tokens[r["kind"]], distinct[r["kind"]] = r["tokens"], r["words"]
    all_tokens, all_words = int(tokens.sum()) + ends, int(distinct.sum()) + (ends > 0)
    for r in common:
        tokens[r["kind"]] -= r["count"]
        distinct[r["kind"]] -= 1
    share = np.concatenate([[ends], [r["count"] for r in common], np.zeros(COMMON - 1 - len(common)), tokens])
    model = LogBilinear({r["hash"] % 2**64: i + 1 for i, r in enumerate(common)}, share)

    def learn(batches):
        rng, seen = np.random.default_rng(5), 0
        for batch in portions(batches, text_column):
            words = Words(pa.chunked_array([batch.column(0)]), lower=True)
            tokens, begin = model.outputs(words, words.hashes())
            model.learn(tokens, begin, rng)
            seen += len(tokens)
        if seen:
            yield pa.RecordBatch.from_pydict({"weight": [float(seen)], "vectors": [model.packed()]})

    def average(table: pa.Table) -> pa.Table:
        weight = table.column("weight").to_numpy()
        rows = np.stack([np.frombuffer(x.as_py(), np.float32) for x in table.column("vectors")])
        return pa.table({"weight": [weight.sum()], "vectors": [(weight @ rows / weight.sum()).astype(np.float32).tobytes()]})

    if ends:
        # Partitions' vectors are averaged in groups first, so that the driver gets few of them.
        trained = docs.filter(training).select(text_column).mapInArrow(learn, "weight double, vectors binary")
        groups = F.pmod(F.spark_partition_id(), F.lit(math.isqrt(blocks) + 1))
        last = average(trained.groupBy(groups).applyInArrow(average, "weight double, vectors binary").toArrow())
        model.set(np.frombuffer(last.column("vectors")[0].as_py(), np.float32))

    scale, inside = all_tokens + 0.5 * (all_words + 1), np.log10(tokens + 0.5 * distinct + 0.5)
    added = [("n_tokens", T.LongType()), ("n_known", T.LongType()), ("train_tokens", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())]

    def score(_, table: pa.Table, totals: pa.Table) -> pa.Table:
        words = Words(table.column(text_column), lower=True)
        hashes = words.hashes()
        known = np.zeros(len(hashes), dtype=np.int64)
        if len(hashes):
            known[np.argsort(hashes)] = np.concatenate([_released(r["counts"], r["n"]) for r in sorted(totals.to_pylist(), key=lambda r: r["part"])])
        outputs, begin = model.outputs(words, hashes)
        count = np.full(len(outputs), ends, dtype=np.int64)
        count[np.arange(len(words)) + words.documents()] = known[words.codes]
        by_count = np.log10(count + 0.5)
        base = by_count - math.log10(scale)
        if ends:
            rest = outputs >= COMMON
            own = model.log_probabilities(outputs, begin) / math.log(10)
            own[rest] += by_count[rest] - inside[outputs[rest] - COMMON]
        else:
            own = base
        sums = lambda x: np.add.reduceat(x, begin[:-1])
        columns = [np.diff(begin), sums((count > 0).astype(np.int64)), np.full(table.num_rows, all_tokens), sums(base), sums(own)]
        table = table.drop_columns(["_block"])
        for (name, kind), values in zip(added, columns, strict=True):
            table = table.append_column(name, pa.array(values, pa.int64() if kind == T.LongType() else pa.float64()))
        return table

    schema = T.StructType([*docs.schema.fields, *[T.StructField(n, k) for n, k in added]])
    return dealt.groupBy("_block").cogroup(answers.filter("block >= 0").select("block", "part", "n", "counts").groupBy("block")).applyInArrow(score, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document, by a model and by word counts learned from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", (id_remainder("doc_id", 5) != 1).alias("training"))
    scored = score_texts(docs, "training")
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

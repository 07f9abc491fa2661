"""Find personal data in texts by weak supervision, with DataFrame functions only.

Exact rules find the certain spans: e-mail addresses, IP addresses, card numbers and phone numbers in international form.
Looser patterns add candidates: addresses written as ``name (at) example (dot) com``, numbers that fail a check,
phone numbers in national form, and long keys. Three labelers then vote on every span: its form, a gazetteer of known
endings, prefixes and ranges, and the words before it. Nobody has labelled anything, so expectation-maximisation estimates how reliable
each labeler is for each kind of span, from how the votes agree. The labels that follow train the final classifier, which looks
at the span and its edges, and decides on the candidates. Certain spans always stay.

All patterns move on without going back, so very long runs of digits or letters cost no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changerelay.session import checkpoint_dir

KINDS = ("email", "ip", "card", "phone", "secret")
#: For each search the kind, the pattern, and a quicker pattern that texts without a match mostly fail.
SEARCHES = [
    ("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"@[A-Za-z0-9-]"),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
    ("card", r"[0-9](?:[\x20-]?+[0-9])++", r"[0-9](?:[\x20-]?+[0-9]){12}"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]"),
    ("email", r"(?i)(?:(?<![a-z0-9._%+-])|\G)[a-z0-9._%+-]++ ?[\[(] ?at ?[\])] ?[a-z0-9-]++(?: ?(?:\.|[\[(] ?dot ?[\])]) ?[a-z0-9-]++)++", r"(?i)[\[(] ?at ?[\])]"),
    ("phone", r"(?<![0-9+(.-])(?:\(0?[0-9]{2,4}\)|0[0-9]{2,4})[ ./-][0-9]{3,5}(?:[ .-][0-9]{3,5})?+(?![0-9])", r"[0-9][) ./-]{1,2}[0-9]{3}"),
    ("secret", r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+", r"[A-Za-z0-9_-]{20}"),
]
_EXACT = 4  # the first searches hold the certain spans

#: Top-level domains that most addresses end in.
DOMAINS = "com org net edu gov mil int info biz io eu de fr es it uk us ca mx br ar cl nl be ch at pt pl se no dk fi ie in jp cn au nz ru"
#: Ranges of IP addresses that belong to no person or company: this host, private networks, links, groups.
SHARED_RANGES = r"^0*(?:0|10|127|2(?:2[4-9]|[345][0-9])|169\.0*254|192\.0*168|172\.0*(?:1[6-9]|2[0-9]|3[01]))\."
#: First digits of the numbers of large card issuers.
ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[4-8]|6011|65)"
#: Beginnings of access keys.
KEY_PREFIXES = r"^(?:AKIA|ASIA|gh[pousr]_|github_pat_|sk-|pk_|rk_|xox[abprs]-|glpat-|AIza|eyJ)"
#: Words that come before personal data of each kind, and words that come before other things of the same form.
CUES = {
    "email": r"(?i)(?:e-?mail|mailto|correo|courriel|contact|write to)\W*$", "ip": r"(?i)(?:\bip|address|host|server|from)\W*$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte)(?: (?:no|number|nr))?\W*$",
    "phone": r"(?i)(?:tel|telephone|phone|call|fax|mobile|cell|telefon|tel[eé]fono|t[eé]l[eé]phone|handy)\W*$",
    "secret": r"(?i)(?:token|secret|password|passwd|passwort|api.?key|key|credential|bearer)\s*[:=]?\s*[\"']?$",
}
OTHER_CUES = r"(?i)(?:\bv|version|release|isbn|section|chapter|commit|revision|sha-?[0-9]*|md5|digest|hash|order|invoice)(?: (?:no|number|nr))?[\s.:=#]*$"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _pieces(text: Column, pattern: str, quick: str) -> Column:
    """The matches of a pattern, each with what stands between it and the one before; a last entry has no match. NULL without matches."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(
        F.length(gap).alias("gap"), F.substring(gap, F.greatest(F.length(gap) - 39, F.lit(1)), F.lit(40)).alias("before"), F.substring(gap, 1, 1).alias("head"), match.alias("match")))
    return F.when(text.rlike(quick), F.when(text.rlike(pattern), parts))


def candidate_spans(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every match of ``SEARCHES``: ``given`` (the row's columns but its text), ``row``, ``kind``, ``start`` and ``end`` (code points, end
    exclusive), ``span``, the text ``before`` it, the character ``after`` it, and whether it is ``certain``.

    A row whose text has no match, or is NULL, gives one entry with no kind, and so do matches that are too short or too long.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = F.struct(F.lit(True).alias("in_table"), *[F.col(f"`{c}`") for c in docs.columns if c != text_column])
    found = F.array(*[F.struct(F.lit(i).alias("search"), _pieces(text, pattern, quick).alias("pieces")) for i, (_, pattern, quick) in enumerate(SEARCHES)])
    each = docs.select(others.alias("given"), F.monotonically_increasing_id().alias("row"), F.filter(found, lambda s: s["pieces"].isNotNull()).alias("found")) \
        .select("given", "row", F.explode_outer("found").alias("f")).select("given", "row", "f.search", F.posexplode_outer("f.pieces").alias("place", "p"))
    order = Window.partitionBy("row", "search").orderBy("place")
    length = F.length("p.match")
    placed = each.select("given", "row", "search", "place", F.col("p.match").alias("span"), F.col("p.before").alias("before"), length.alias("length"),
                         F.sum(F.col("p.gap") + F.coalesce(length, F.lit(0))).over(order).cast("long").alias("end"), F.coalesce(F.lead("p.head").over(order), F.lit("")).alias("after")) \
        .filter("span is not null or search is null")
    kind, count = F.get(F.lit([s[0] for s in SEARCHES]), F.col("search")), F.length(_digits(F.col("span")))
    number = F.when(kind == "card", count.between(13, 19)).when(kind == "phone", count.between(7, 15)).otherwise(True)
    checked = F.when(kind == "ip", ~F.col("span").rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])(?:\.|$)")) \
        .when(kind == "card", F.when(number, passes_luhn(_digits(F.col("span"))))).when(kind == "phone", count.between(9, 15)).otherwise(True)
    return placed.withColumn("kind", F.when(number, kind)).select(
        "given", "row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", *[F.when(F.col("kind").isNotNull(), F.col(c)).alias(c) for c in ("span", "before", "after")],
        F.coalesce((F.col("search") < _EXACT) & F.col("kind").isNotNull() & checked, F.lit(False)).alias("certain"))


def with_votes(spans: DataFrame) -> DataFrame:
    """Adds what each labeler says of a span: 1 for personal data, -1 for something else, 0 for nothing."""
    kind, span, digits = F.col("kind"), F.col("span"), _digits(F.col("span"))

    def vote(yes: Column, no: Column | None = None) -> Column:
        return F.when(yes, 1).otherwise(0) if no is None else F.when(yes, 1).when(no, -1).otherwise(0)

    form = F.when(kind.isin("ip", "card"), vote(F.col("certain"), ~F.col("certain"))).when(kind == "secret", vote(span.rlike("^(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{64})$"))) \
        .otherwise(vote(F.col("certain")))
    ending = F.lower(F.regexp_extract(span, "([A-Za-z0-9-]+)$", 1))
    gazetteer = F.when(kind == "email", vote(ending.isin(DOMAINS.split()), ~ending.isin(DOMAINS.split()))).when(kind == "ip", vote(~span.rlike(SHARED_RANGES), span.rlike(SHARED_RANGES))) \
        .when(kind == "card", vote(digits.rlike(ISSUERS), ~digits.rlike(ISSUERS))).when(kind == "secret", vote(span.rlike(KEY_PREFIXES))).otherwise(0)
    cue = F.lit(False)
    for name, pattern in CUES.items():
        cue = F.when(kind == name, F.col("before").rlike(pattern)).otherwise(cue)
    return spans.withColumns({"form": form, "gazetteer": gazetteer, "context": vote(cue, F.col("before").rlike(OTHER_CUES))})


LABELERS = ("form", "gazetteer", "context")


def _shares(column: str, likely: Column, more: Column | int = 1, less: Column | int = 1) -> Column:
    """Log of how much more often a value of ``column`` occurs among a kind's personal data than among its other spans.

    ``more`` and ``less`` are added to the counts of the value on either side.
    """
    yes, no = F.sum(F.col("n") * likely), F.sum(F.col("n") * (1 - likely))
    here, all_ = Window.partitionBy("kind", column), Window.partitionBy("kind")
    return F.log((yes.over(here) + more) / (yes.over(all_) + 5)) - F.log((no.over(here) + less) / (no.over(all_) + 5))


def _odds(likely: Column) -> Column:
    kind = Window.partitionBy("kind")
    return F.log((F.sum(F.col("n") * likely).over(kind) + 1) / (F.sum(F.col("n") * (1 - likely)).over(kind) + 1))


def labels_from_votes(votes: DataFrame, steps: int = 10) -> DataFrame:
    """Adds ``likely``, the probability that spans with these votes are personal data, to counts ``n`` by ``kind`` and votes.

    Each step estimates how reliable each labeler is for each kind, given the labels so far, and the labels anew. Labelers start out as
    somewhat better than chance, and spans that none of them knows as rather something else. There are three votes with three values, so the table has 135 rows at most.
    """
    table = votes.withColumn("likely", 1 / (1 + F.exp(1 - F.lit(2.0) * sum(F.col(v) for v in LABELERS))))
    for _ in range(steps):
        likely, score = F.col("likely"), _odds(F.col("likely"))
        for v in LABELERS:
            score = score + _shares(v, likely, F.when(F.col(v) > 0, 4).otherwise(1), F.when(F.col(v) < 0, 4).otherwise(1))
        table = table.coalesce(1).withColumn("likely", 1 / (1 + F.exp(-score))).checkpoint()
    return table


def _features(spans: DataFrame) -> DataFrame:
    """What the classifier sees of a span. Each has few values, so there are far fewer different spans than spans."""
    span = F.col("span")
    edge = lambda c: F.when(c.rlike("[A-Za-z0-9]"), 1).when(c.rlike(r"[\"'`=:]"), 2).when(c.rlike(r"\s"), 3).when(c == "", 4).otherwise(5)
    return spans.withColumns({"size": F.least(F.length("span"), F.lit(64)), "groups": F.least(F.regexp_count("span", F.lit("[0-9]+")), F.lit(8)),
                              "digits": F.floor(F.length(_digits(span)) * 8 / F.length("span")).cast("int"), "left": edge(F.substring("before", -1, 1)), "right": edge(F.col("after"))})


FEATURES = ("size", "groups", "digits", "left", "right", "form", "context")


def personal_data(docs: DataFrame, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The personal data of each row: ``given``, a struct of its columns but the text (after a field ``in_table``), and ``spans``, an array of
    ``kind``, ``start``, ``end`` (code points, end exclusive), ``span``, ``likely`` and ``certain`` in order of ``KINDS`` and start.

    Candidates are kept from a probability of ``least``, unless they overlap a certain span of their kind. NULL and empty texts
    have no spans. Rows that repeat an id are rows of their own.
    """
    checkpoint_dir(docs.sparkSession)
    spans = _features(with_votes(candidate_spans(docs, text_column))).checkpoint()
    kinds = ["kind", *dict.fromkeys(LABELERS + FEATURES)]
    alike = spans.filter("kind is not null").groupBy(*kinds).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    labels = labels_from_votes(alike.groupBy("kind", *LABELERS).agg(F.sum("n").alias("n"))).drop("n")
    score = _odds(F.col("likely"))
    for f in FEATURES:
        score = score + _shares(f, F.col("likely"))
    judged = alike.join(labels, ["kind", *LABELERS]).withColumn("judged", 1 / (1 + F.exp(-score))).select(*kinds, "judged")
    order = Window.partitionBy("row", "kind").orderBy("start", "end")
    before = F.max(F.when(F.col("certain"), F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    behind = F.min(F.when(F.col("certain"), F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(behind, F.col("end")) >= F.col("end"))
    kept = F.col("certain") | ((F.col("judged") >= least) & F.col("free"))
    number = F.array_position(F.lit(list(KINDS)), F.col("kind"))
    span = F.struct(number.alias("order"), "start", "end", "kind", "span", F.col("judged").alias("likely"), "certain")
    return spans.join(judged, kinds, "left").withColumn("free", free).groupBy("row").agg(F.first("given").alias("given"), F.collect_list(F.when(kept, span)).alias("spans")) \
        .select("given", F.transform(F.array_sort("spans"), lambda s: s.dropFields("order")).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the number of certain spans of each kind, a digest of them, and all spans as ``kind:start:end``."""
    found = personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    certain = F.filter("spans", lambda s: s["certain"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(certain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("given.doc_id", *[count(k) for k in KINDS[:4]], F.sha2(listed(certain), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))

"""Personal data in texts: exact formats, and look-alikes that boosted trees accept.

Four formats are found by pattern and check: email addresses, IP addresses, card
numbers and telephone numbers. A generator with high recall then proposes every
other number for each numeric kind. Trees learn from the exact finds against
numbers that are certainly ordinary or of another kind. They see format and
context only, so they also accept a mistyped card number. The
work on texts is DataFrame expressions only; the trees are grown on a table of
counts that has at most one row per combination of features.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import stored
from tidewater.llm.quality import tree_paths

KINDS = ("email", "ip", "card", "phone")
#: Patterns of the exact formats. Greedy runs give nothing back, so time stays in proportion to the text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Any number of two digits or more, with the marks that may group it.
NUMBER = r"[+(]?[0-9](?:[\x20().-]{0,2}[0-9])++"
IP = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
#: Numbers that say what they are by their form: dates, maybe with a time, book numbers, and four dotted parts that are no address.
ORDINARY = "|".join([
    rf"^[(]?(?:19|20)[0-9]{{2}}([.-]){_DAY}\1{_DAY}(?![0-9])",
    rf"^[(]?{_DAY}([.-]){_DAY}\2(?:19|20)[0-9]{{2}}(?![0-9])",
    r"^97[89](?:[\x20-]?[0-9]){10}$",
    r"^(?=(?:-?[0-9]){10}$)[0-9]{1,5}-[0-9]+-[0-9]+-[0-9]$",
    r"^(?!(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$)[0-9]++(?:\.[0-9]++){3,}+$",
])

#: Matches that are handled together; the work for a text of n matches grows with n, not with its square.
BLOCK = 256


def once(value: Column, use) -> Column:
    """`use(value)`, with the value worked out once even where lambdas inside `use` read it again and again."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """An array cut into arrays of at most `BLOCK` items."""
    def cut(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(own), F.lit(1)), F.lit(BLOCK))
        return F.filter(F.transform(starts, lambda at: F.slice(own, at, F.lit(BLOCK))), lambda b: F.size(b) > 0)

    return once(items, cut)


def hits(text: Column, pattern: str, worth: Column) -> Column:
    """All matches in order, each with start and stop in code points, its text and its neighbours' characters."""
    none = F.array().cast("array<string>")
    between = F.when(worth, F.split(text, pattern, -1)).otherwise(none)
    found = F.when(worth, F.regexp_extract_all(text, F.lit(pattern), 0)).otherwise(none)
    pairs = F.zip_with(between, found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    pairs = F.zip_with(pairs, F.slice(between, 2, F.greatest(F.size(between), F.lit(1))), lambda p, b: F.struct(p["between"].alias("between"), p["found"].alias("found"), F.left(b, F.lit(1)).alias("after")))
    pairs = F.filter(pairs, lambda p: p["found"].isNotNull())

    def place(state: Column, block: Column) -> Column:
        stop = F.aggregate(block, state["at"], lambda at, p: at + F.length(p["between"]) + F.length(p["found"]))
        own = F.struct(state["at"].alias("at"), block.alias("pairs"))
        return F.struct(stop.alias("at"), F.concat(state["placed"], F.array(own)).alias("placed"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        stop = start + F.length(pair["found"])
        hit = F.struct(start.alias("start"), stop.alias("stop"), pair["found"].alias("found"), F.right(pair["between"], F.lit(1)).alias("before"), pair["after"].alias("after"))
        return F.struct(stop.alias("at"), F.concat(state["hits"], F.array(hit)).alias("hits"))

    zero = F.lit(0).cast("long").alias("at")
    unplaced = F.array().cast("array<struct<at:long,pairs:array<struct<between:string,found:string,after:string>>>>").alias("placed")
    empty = F.array().cast("array<struct<start:long,stop:long,found:string,before:string,after:string>>").alias("hits")
    placed = F.aggregate(blocks(pairs), F.struct(zero, unplaced), place, lambda s: s["placed"])
    return F.flatten(F.transform(placed, lambda b: F.aggregate(b["pairs"], F.struct(b["at"].alias("at"), empty), add, lambda s: s["hits"])))


def digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """The check digit rule of card numbers, for up to 20 digits."""
    padded = F.lpad(number, 20, "0")
    doubled = F.translate(F.regexp_replace(padded, "(.)(.)", "$1"), "0123456789", "0246813579")
    total = F.concat(doubled, F.regexp_replace(padded, "(.)(.)", "$2"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda s, i: s + F.substring(total, i, F.lit(1)).cast("int")) % 10 == 0


def is_exact(kind: str, found: Column) -> Column:
    if kind == "ip":
        return found.rlike(IP)
    if kind == "card":
        return F.length(digits(found)).between(14, 19) & passes_luhn(digits(found))
    if kind == "phone":
        return F.length(digits(found)).between(10, 15)
    return F.lit(True)


def features(kind: str, hit: Column) -> list[Column]:
    """What the trees see of a number proposed as `kind`: its format and what it touches."""
    n, found = F.length(digits(hit["found"])), hit["found"]
    return [
        *[F.lit(kind == k) for k in KINDS[1:]],
        *[n >= least for least in (7, 10, 14, 16, 17, 20)],
        found.contains("."),
        found.rlike("[ ()-]"),
        found.rlike(r"^[0-9]+(\.[0-9]+){3}$"),
        hit["before"].rlike(r"[\p{L}_]"),
        hit["after"].rlike(r"[\p{L}_]"),
    ]


N_FEATURES = 14


def propose(text: Column, worth: Column) -> Column:
    """For every number its candidates, one of each numeric kind: kind, start, stop, seen (feature bits) and ordinary."""

    def candidates(hit: Column) -> Column:
        few = F.length(digits(hit["found"])) < 7
        inside = hit["before"].rlike(r"[\p{L}_]") | hit["after"].rlike(r"[\p{L}_]")
        known = hit["found"].rlike(ORDINARY)

        def candidate(kind: str) -> Column:
            seen = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(features(kind, hit))), F.lit(0))
            return F.struct(F.lit(KINDS.index(kind)).alias("kind"), hit["start"].alias("start"), hit["stop"].alias("stop"), seen.cast("int").alias("seen"), (few | inside | known).alias("ordinary"))

        return F.array(*[candidate(k) for k in KINDS[1:]])

    return F.transform(hits(text, NUMBER, worth), candidates)


class Acceptance:
    """Boosted trees over feature bits, with a threshold for each kind."""

    def __init__(self, counts: list[tuple[int, int, int]], trees: int = 20, precision: float = 0.99):
        """`counts` has feature bits, exact finds and ordinary numbers with them."""
        self.paths: list[tuple[list[tuple[int, bool]], float]] = []
        self.thresholds = dict.fromkeys(range(1, len(KINDS)), float("inf"))
        seen = np.array([c[0] for c in counts], np.int64)
        good, bad = (np.array([c[k] for c in counts], float) for k in (1, 2))
        if not good.sum() or not bad.sum():
            return
        bits = seen[:, None] >> np.arange(N_FEATURES) & 1
        margin = np.zeros(len(seen))
        for _ in range(trees):
            p = 1 / (1 + np.exp(-margin))
            paths = tree_paths(bits, good - (good + bad) * p, (good + bad) * p * (1 - p), 3, 2, 1)
            inner = {tuple(path[:-1]) for path, _, _ in paths}
            for path, rows, value in paths:
                if tuple(path) not in inner:
                    margin[rows] += 0.5 * value
                    self.paths.append(([(f, above) for f, above, _ in path], round(0.5 * float(value), 6)))
        for kind in self.thresholds:
            own = np.flatnonzero(bits[:, kind - 1])
            own = own[np.argsort(-margin[own], kind="stable")]
            right = np.cumsum(good[own]) / np.maximum(np.cumsum(good[own] + bad[own]), 1)
            enough = np.flatnonzero((right >= precision) & (good[own] > 0))
            if len(enough):
                self.thresholds[kind] = float(margin[own[enough[-1]]]) - 1e-3

    def score(self, seen: Column) -> Column:
        total = F.lit(0.0)
        for path, value in self.paths:
            wanted, mask = sum(1 << f for f, above in path if above), sum(1 << f for f, _ in path)
            total = total + F.when(seen.bitwiseAND(F.lit(mask)) == wanted, value).otherwise(0.0)
        return total

    def threshold(self, kind: Column) -> Column:
        return F.element_at(F.array(*[F.lit(t) for t in self.thresholds.values()]), kind)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in every row's whole text.

    Matches of one kind do not overlap; those of different kinds may. What the
    trees add overlaps neither an exact span nor a better scored addition, and is
    never a date, a book number or a version such as 10.20.300.400. A null
    text counts as empty and has no spans. Rows may repeat; other columns are
    ignored, and an empty table gives an empty result.

    Returns doc_id, exact and added: arrays of start, kind (a place in KINDS) and
    stop, in code points with stop exclusive, sorted.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumns({"at": F.col("text").contains("@"), "number": F.col("text").rlike("[0-9]")})

    def exact(kind: str) -> Column:
        found = F.filter(hits(F.col("text"), PATTERNS[kind], F.col("at" if kind == "email" else "number")), lambda h: is_exact(kind, h["found"]))
        return F.transform(found, lambda h: F.struct(h["start"], F.lit(KINDS.index(kind)).alias("kind"), h["stop"]))

    # Exact spans in blocks with their bounds: a candidate looks only into blocks that it can meet.
    bounded = F.transform(blocks(F.col("exact")), lambda b: F.struct(b.alias("spans"), b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda e: e["stop"])).alias("stop")))
    found = rows.select("doc_id", F.array_sort(F.concat(*[exact(k) for k in KINDS])).alias("exact"), propose(F.col("text"), F.col("number")).alias("proposed"))
    found = stored(found.select("*", bounded.alias("blocks")), "spans")

    def meets(a: Column, b: Column) -> Column:
        return (a["start"] < b["stop"]) & (b["start"] < a["stop"])


    def met(c: Column, kind: Column | None = None) -> Column:
        return F.exists("blocks", lambda b: meets(b, c) & F.exists(b["spans"], lambda e: meets(e, c) & (F.lit(True) if kind is None else e["kind"] == kind)))

    judged = F.transform(F.flatten("proposed"), lambda c: F.struct(c["seen"].alias("seen"), met(c, c["kind"]).alias("hit"), (c["ordinary"] | met(c)).alias("bad")))
    labelled = found.filter("size(proposed) > 0").select(F.explode(judged).alias("c"))
    counts = labelled.groupBy("c.seen").agg(F.count_if("c.hit"), F.count_if(~F.col("c.hit") & F.col("c.bad"))).collect()
    model = Acceptance(sorted(tuple(r) for r in counts))

    def best(candidates: Column) -> Column:
        """The best scored candidate of one number; numbers never overlap each other."""
        scored = F.transform(candidates, lambda c: F.struct(model.score(c["seen"]).alias("score"), (-c["kind"]).alias("rank"), c["start"].alias("start"), c["stop"].alias("stop"), c["ordinary"].alias("ordinary")))
        good = F.filter(scored, lambda c: (c["score"] >= model.threshold(-c["rank"])) & ~c["ordinary"])
        return F.array_max(F.filter(good, lambda c: ~met(c)))

    good = found.withColumn("good", F.when(F.size("proposed") > 0, F.filter(F.transform("proposed", best), lambda c: c.isNotNull())))
    added = F.array_sort(F.transform("good", lambda c: F.struct(c["start"].alias("start"), (-c["rank"]).alias("kind"), c["stop"].alias("stop"))))
    return good.select("doc_id", "exact", F.coalesce(added, F.array().cast("array<struct<start:long,kind:int,stop:long>>")).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """`text` with every span replaced by its kind in brackets; of spans that overlap, the first counts."""
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])
    state = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text"))

    def step(s: Column, span: Column) -> Column:
        kept = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        return F.when(span["start"] < s["at"], s).otherwise(F.struct(span["stop"].alias("at"), F.concat(s["text"], kept, F.element_at(names, span["kind"] + 1)).alias("text")))

    return F.aggregate(spans, state, step, lambda s: F.concat(s["text"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the places of personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))
    names = F.array(*[F.lit(k) for k in KINDS])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

    def number(k: int) -> Column:
        return F.size(F.filter("exact", lambda s: s["kind"] == k)).cast("long")

    numbers = [number(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *numbers, F.sha2(written(F.col("exact")).cast("binary"), 256).alias("base_sha256"), written(F.array_sort(F.concat("exact", "added"))).alias("spans"))

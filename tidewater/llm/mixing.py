"""Mix sources to target weights with whole-number quotas of equal blocks of words.

Each source's documents lie on a few lines of words, its shards. Highest
quotients (Sainte-Lague) apportion blocks to shards, in proportion to what their
source shall give. A shard gives whole passes over its line and then a run of
consecutive blocks from a seeded start; the order on the line is seeded too.
Everything is a DataFrame expression, and no table but that of shards is
gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float, most: float) -> DataFrame:
    """Words each source shall give: shares by weight, none above `most` times its size.

    `sizes` has source and source_size. Sources in code point order, null last,
    take the weights in turn. What a full source cannot give is shared by weight
    among the others. Adds target.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    rows = sizes.withColumns({"weight": F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")), "most": most * F.col("source_size")})
    everyone = Window.partitionBy()
    rows = rows.withColumn("full", F.col("most") / F.col("weight"))  # the level at which a source is full
    later = Window.orderBy(F.col("full").desc())  # with all that are full at the same level
    left = total * F.sum("source_size").over(everyone) - F.sum("most").over(everyone) + F.sum("most").over(later)
    rows = rows.withColumn("level", left / F.sum("weight").over(later))
    settled = F.min_by("level", F.when(F.col("level") <= F.col("full"), F.col("full"))).over(everyone)
    return rows.select("source", "source_size", F.least("most", F.col("weight") * F.coalesce(settled, F.lit(float("inf")))).alias("target"))


def apportion(parties: DataFrame, block: int) -> DataFrame:
    """Sainte-Lague: give sum(share) / block seats to parties by the highest quotients share / (2 * seats + 1).

    `parties` has source, shard and share. All seats but a few per party are
    certain beforehand; only those few are ranked, about three rows per party.
    Adds quota.
    """
    everyone = Window.partitionBy()
    n, whole = F.count("*").over(everyone), F.sum("share").over(everyone)
    rows = parties.filter("share > 0").withColumns({"even": F.floor(F.col("share") / block), "doubt": F.ceil(F.col("share") / whole * (n / 2 + 1)) + 1, "seats": F.round(whole / block).cast("long")})
    rows = rows.withColumn("certain", F.greatest(F.lit(0).cast("long"), F.col("even") - F.col("doubt")))
    rows = rows.withColumn("open", F.col("seats") - F.sum("certain").over(everyone))
    claims = rows.select("*", F.explode(F.sequence("certain", F.col("even") + F.col("doubt") + 1)).alias("seat"))
    rank = F.row_number().over(Window.orderBy((F.col("share") / (2 * F.col("seat") + 1)).desc(), "source", "shard", "seat"))
    won = F.count(F.when(F.col("rank") <= F.col("open"), 1))
    return claims.withColumn("rank", rank).groupBy("source", "shard").agg((F.first("certain") + won).alias("quota"))


def mix_sources(
    docs: DataFrame,
    size: Column,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: Sequence[float] = (3, 1, 2),
    total: float = 1.5,
    most: int = 2,
    seed: int = 17,
    block: int = 16,
    shard_words: int = 250_000,
    most_shards: int = 4096,
) -> DataFrame:
    """Add to every row which of its words the mix takes.

    `total` times all words (`size` counts a row's) are shared among the sources
    by `weights` (see `source_targets`), in blocks of `block` words. No row gives
    more than `most` times its words; one without words gives none. Rows without
    a source form a source of their own. Reruns take the same words; rows that
    repeat an id and a size may swap theirs. An empty table gives an empty
    result. `most_shards`, a power of two, bounds how finely a source is split.

    Adds `mix`, a struct of size, source_size, target (the source's), taken,
    passes (whole copies) and cuts (further ranges of words, each with start and
    stop). A column of that name in `docs` is replaced.
    """
    place = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(source_col).alias("source"), F.coalesce(size, F.lit(0)).cast("long").alias("size"), place.alias("place"))
    slots = stored(rows.groupBy("source", F.pmod("place", F.lit(most_shards)).alias("slot")).agg(F.sum("size").alias("words")), "slots")

    sources = source_targets(slots.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most)
    halvings = F.ceil(F.log2(F.greatest(F.lit(1.0), F.col("source_size") / shard_words)))
    sources = sources.withColumn("shards", F.least(F.lit(most_shards), F.pow(F.lit(2.0), halvings)).cast("long"))
    same = F.col("s.source").eqNullSafe(F.col("t.source"))
    shards = slots.alias("s").join(sources.alias("t"), same).groupBy("t.source", "source_size", "target", "shards", F.pmod("slot", F.col("shards")).alias("shard")).agg(F.sum("words").alias("words"))
    shards = stored(shards.withColumn("share", F.col("target") * F.col("words") / F.greatest("source_size", F.lit(1))), "shards")
    quotas = apportion(shards, block)
    shards = shards.alias("s").join(quotas.alias("t"), same & (F.col("s.shard") == F.col("t.shard")), "left").select("s.*", F.coalesce("quota", F.lit(0)).alias("quota"))
    gives = F.least(F.col("quota") * block, most * F.col("words"))
    start = block * F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), F.greatest(F.lit(1), F.ceil(F.col("words") / block)))
    plan = shards.groupBy("source", "source_size", "target", "shards").agg(F.map_from_entries(F.collect_list(F.struct("shard", F.struct("words", gives.alias("gives"), start.alias("start"))))).alias("plan"))

    dealt = rows.alias("s").join(stored(plan, "plan").alias("t"), same).select("doc", "s.source", "size", "place", "source_size", "target", F.pmod("place", F.col("shards")).alias("shard"), F.col("plan")[F.pmod("place", F.col("shards"))].alias("plan"))
    line = Window.partitionBy("source", "shard").orderBy("place", F.col(f"doc.`{id_col}`"), "size").rowsBetween(Window.unboundedPreceding, 0)
    dealt = dealt.withColumn("begin", F.sum("size").over(line) - F.col("size"))
    words, begin, size, first = F.col("plan.words"), F.col("begin"), F.col("size"), F.col("plan.start")
    rest = F.when(words > 0, F.col("plan.gives") % words).otherwise(0)
    runs = [(first, F.least(first + rest, words)), (F.lit(0), first + rest - words)]
    cuts = F.array(*[F.struct(F.greatest(F.lit(0), a - begin).cast("long").alias("start"), F.least(size, b - begin).cast("long").alias("stop")) for a, b in runs])
    cuts = F.filter(cuts, lambda c: c["start"] < c["stop"])
    passes = F.when(words > 0, F.floor(F.col("plan.gives") / words)).otherwise(0).cast("int")
    dealt = dealt.withColumns({"cuts": cuts, "passes": passes})
    taken = F.col("passes") * size + F.aggregate("cuts", F.lit(0).cast("long"), lambda s, c: s + c["stop"] - c["start"])
    return dealt.select(*[F.col(f"doc.`{c}`") for c in docs.columns if c != "mix"], F.struct("size", "source_size", "target", taken.alias("taken"), "passes", "cuts").alias("mix"))


def mixed_texts(docs: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The mix itself: `docs` with a row for every copy or cut that `mix_sources` takes.

    All columns stay; the text of a cut holds its words with the white space after
    each. `options` go to `mix_sources`. A row that gives no words is left out.
    """
    mixed = mix_sources(docs, word_count(text_col), **options)
    text = F.col(f"`{text_col}`")
    words = F.regexp_extract_all(text, F.lit(WORD + r"[\x20\x09-\x0D]*"), 0)
    cut = F.transform("mix.cuts", lambda c: F.when(c["stop"] - c["start"] == F.col("mix.size"), text).otherwise(F.array_join(F.slice(words, (c["start"] + 1).cast("int"), (c["stop"] - c["start"]).cast("int")), "")))
    texts = F.concat(F.array_repeat(text, F.col("mix.passes")), cut)
    mixed = mixed.filter("mix.taken > 0").withColumn("mix", F.explode(texts))
    return mixed.select(*[F.col("mix").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns if c != "mix"])


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times all words takes, sources weighing 3, 1, 2 in turn."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(stored(docs, "sizes"), F.col("size"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")

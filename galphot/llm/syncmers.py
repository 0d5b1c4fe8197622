"""Document fingerprints by closed syncmers over words.

Of every run of K words, the runs of S words inside it are hashed. If the least of
those hashes is the first or the last one, the K words are an anchor. Whether a run
is an anchor depends on its own words alone, so an edit disturbs only the anchors
it touches, and a passage carries its anchors with it wherever it is moved. Any
stretch of words has an anchor at least every K - S places.

A fingerprint has the 64-bit hash of each anchor and where it first stands. Two texts are
compared by position: of the anchors that both have, in the order of the first text, those
count that follow each other in the second text too. So a moved passage costs one anchor,
while words that merely recur in another order don't make texts alike.

Text without spaces, as in Chinese or Thai, is cut into characters: a run of more than
`LONGEST_WORD` of them counts as that many words.

Everything is built of SQL functions. Equal texts have equal fingerprints.

Defined results: a text of fewer than K words is one anchor; a text without words has
none, and is like another only if both have none. NULL counts as empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galphot.llm.line_quality import bind, words_of

K, S = 5, 2
LONGEST_WORD = 24
#: Quantiles that key ranges are built of.
CELLS = 256


def tokens(text: Column) -> Column:
    """The words of a text, long runs without spaces as characters."""

    def cut(words: Column) -> Column:
        pieces = F.flatten(F.transform(words, lambda w: F.when(F.length(w) > LONGEST_WORD, F.split(w, "")).otherwise(F.array(w))))
        return F.when(F.exists(words, lambda w: F.length(w) > LONGEST_WORD), pieces).otherwise(words)

    return bind(words_of(F.coalesce(text.cast("string"), F.lit(""))), cut)


def anchors(text: Column) -> Column:
    """Every anchor of a text in order: an array of (hash, position in words)."""

    def of_hashes(words: Column) -> Column:
        inner = F.transform(F.sequence(F.lit(0), F.size(words) - S), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(S)]))

        def select(inner: Column) -> Column:
            def anchor(i: Column) -> Column:
                run = [F.get(inner, i + j) for j in range(K - S + 1)]
                return F.when(F.least(*run).isin(run[0], run[-1]), F.struct(F.xxhash64(*[F.get(words, i + j) for j in range(K)]).alias("hash"), i.alias("position")))

            return F.filter(F.transform(F.sequence(F.lit(0), F.size(words) - K), anchor), lambda a: a.isNotNull())

        whole = F.array(F.struct(F.xxhash64(words).alias("hash"), F.lit(0).alias("position")))
        return F.when(F.size(words) >= K, bind(inner, select)).when(F.size(words) > 0, whole).otherwise(F.filter(whole, lambda a: F.lit(False)))

    return bind(F.transform(tokens(text), lambda w: F.xxhash64(w)), of_hashes)


def fingerprint(text: Column) -> Column:
    """The distinct anchors of a text by rising hash, each where it first stands."""
    return bind(F.sort_array(anchors(text)), lambda a: F.filter(a, lambda x, i: (i == 0) | (F.get(a, i - 1)["hash"] != x["hash"])))


def as_text(prints: Column) -> Column:
    """A fingerprint as a string: 16 hexadecimal digits and a position for each anchor."""
    return F.array_join(F.transform(prints, lambda a: F.concat(F.lpad(F.hex(a["hash"]), 16, "0"), F.lit("@"), a["position"].cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Anchors that follow each other in both texts by the anchors of either, 0 to 1; 1 for two empty fingerprints."""
    tagged = lambda prints, text: F.transform(prints, lambda x: F.struct(x["hash"].alias("hash"), F.lit(text).alias("text"), x["position"].alias("position")))

    def pairs(every: Column) -> Column:
        """Equal hashes are neighbours, that of the first text ahead."""
        def pair(x: Column, i: Column) -> Column:
            after = F.get(every, i + 1)
            return F.when(after["hash"] == x["hash"], F.struct(x["position"].alias("a"), after["position"].alias("b")))

        return F.sort_array(F.filter(F.transform(every, pair), lambda p: p.isNotNull()))

    def share(found: Column) -> Column:
        n = F.size(F.filter(found, lambda p, i: (i == 0) | (p["b"] > F.get(found, i - 1)["b"])))
        return F.when(F.size(a) + F.size(b) == 0, F.lit(1.0)).otherwise(n / (F.size(a) + F.size(b) - n))

    return bind(bind(F.sort_array(F.concat(tagged(a, 0), tagged(b, 1))), pairs), share)


def key_range(docs: DataFrame, key: str) -> Column:
    """A number from 0 up that rises with `key` and has about sqrt(rows) values; -1 for NULL."""
    n, low, high, cuts = docs.agg(F.count("*"), F.min(key), F.max(key), F.percentile_approx(key, [i / CELLS for i in range(1, CELLS)], 100 * CELLS)).first()
    if low is None:
        return F.lit(-1)
    wanted = max(1, math.isqrt(n))
    edges = sorted({low, *cuts[::max(1, CELLS // wanted)]})
    parts = max(1, wanted // CELLS)  # of equal width in each cell
    bounds = F.array(*[F.lit(e).cast("bigint") for e in [*edges, high]])

    def place(cell: Column) -> Column:
        start, end = F.get(bounds, cell), F.get(bounds, cell + 1)
        return cell * parts + F.floor((F.col(key) - start) / (end - start + 1) * parts)

    cell = F.size(F.filter(bounds, lambda b: b <= F.col(key))) - 1
    return F.coalesce(bind(F.least(cell, F.lit(len(edges) - 1)), place), F.lit(-1))


def with_next(docs: DataFrame, key: str, values: list[str], **derived: Column) -> DataFrame:
    """`docs` with next_<value> columns from the row with the next larger key; the last
    row's next is the first. Columns in `derived` are computed after the shuffle, and have next_ columns too.

    Rows are dealt to about sqrt(rows) key ranges, each one window. The first row of
    a range is also sent to the range before it. What is broadcast or brought
    together is one row per range. Ranges follow the keys' quantiles, so gaps and
    outliers among the keys leave them of like size.
    """
    placed = docs.withColumn("_range", key_range(docs, key))
    firsts = placed.groupBy("_range").agg(F.min(key).alias("_first"))
    order = Window.orderBy("_range")
    before = firsts.select("_first", F.coalesce(F.lag("_range").over(order), F.max("_range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))).alias("_before"))
    sent = placed.join(F.broadcast(before), F.col(key).eqNullSafe(F.col("_first")), "left").withColumn("_to", F.explode(F.when(
        F.col("_before").isNull(), F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")))).otherwise(
        F.array(F.struct(F.lit(False).alias("copy"), F.col("_range").alias("range")), F.struct(F.lit(True).alias("copy"), F.col("_before").alias("range"))))))
    following = Window.partitionBy("_to.range").orderBy("_to.copy", key)
    there = sent.repartition("_to.range").withColumns(derived) if derived else sent
    found = there.select("*", *[F.lead(v).over(following).alias(f"next_{v}") for v in [*values, *derived]])
    return found.filter("NOT _to.copy").drop("_range", "_first", "_before", "_to")


def edited_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: doc_id, text, fingerprint, those of the next document, and `edited`:
    the text with its last quarter replaced by the start of the next document."""
    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    return with_next(rows, "doc_id", ["text"], prints=fingerprint(F.col("text"))).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - quarter), F.substring(F.col("next_text"), F.lit(1), quarter))).drop("next_text")

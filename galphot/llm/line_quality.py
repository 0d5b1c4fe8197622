"""Document quality from word statistics and from lines shared across documents.

Lines are normalised (lower case, single spaces) and hashed. A line that stands in
more than `max_documents` different documents of one host is boilerplate: menus,
licence notes, standing headers. Documents lose such lines, and one that holds fewer words
besides them than any document must have is depleted and rejected.

Nothing is lost altogether: of the documents with the same boilerplate, that with the
smallest key keeps it and stays whole. So a text of which there are many edited copies
survives, and a search for near-duplicates can choose among the few that are left.
Documents with the same lines throughout count as one.

Everything is built of SQL functions. Only hashes and counts are shuffled, and each
count is summed within tasks first. Lines with a great part of all occurrences are few, so
they are joined by broadcast, and a line that a third of all documents share is no burden.

Defined results: a NULL or empty text has no words and fails. The NULL host is one
host. Rows repeated with one key are judged alike. An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galphot.llm.components import stored

SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_DOCUMENTS = 10
#: Lines with at least this part of all lines are joined by broadcast; there can't be more of them than this.
HOT_LINES = 1000


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with `value` computed once however often `use` names it."""
    return F.transform(F.array(value), lambda x: use(x))[0]


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda w: w != "")


def line_hash(words: Column) -> Column:
    """The hash of a line given by its words: case and spaces don't count."""
    return F.xxhash64(F.lower(F.array_join(words, " ")))


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of `window` words that the text has at least twice."""
    place_bits = 28  # of a run's place in the text, beside the upper bits of its hash

    def place(packed: Column) -> Column:
        return packed.bitwiseAND((1 << place_bits) - 1).cast("int")

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda p, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - p, F.lit(window))))
        return F.aggregate(reach, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def count(runs: Column) -> Column:
        def repeated(ordered: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                near = F.shiftright(x, place_bits) == F.shiftright(y, place_bits)
                return F.coalesce(near & (F.get(runs, place(x)) == F.get(runs, place(y))), F.lit(False))

            return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(F.get(ordered, i - 1), x) | same(F.get(ordered, i + 1), x)), place))

        packed = F.transform(runs, lambda h, i: F.shiftleft(h, place_bits).bitwiseOR(i.cast("bigint")))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("bigint")).otherwise(
            bind(bind(F.sort_array(packed), repeated), covered))

    def runs_of(size: int) -> Column:
        return F.transform(F.slice(hashes, 1, F.size(hashes) - size + 1), lambda h, i: F.xxhash64(h, *[F.get(hashes, i + j) for j in range(1, size)]))

    # A repeated run repeats every three words inside it; few texts have that many, and they are quick to count.
    triples = bind(runs_of(3), lambda t: F.size(t) - F.size(F.array_distinct(t)))
    none = F.lit(0).cast("bigint")
    return F.when(F.size(hashes) <= window, none).when(triples < window - 2, none).otherwise(bind(runs_of(window), count))


def text_profile(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and `lines`:
    the hash and the number of words of every distinct normalised line with a word."""
    text = F.coalesce(text.cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(F.length(F.array_join(words, "")).cast("bigint").alias("chars"),
                        bind(F.transform(words, lambda w: F.xxhash64(w)), repeated_words).alias("repeated"), F.size(words).cast("bigint").alias("n"))

    def of_lines(lines: Column) -> Column:
        """`lines`: the words of each line."""
        full = F.filter(lines, lambda w: F.size(w) > 0)
        return F.struct(
            bind(F.flatten(lines), of_words).alias("words"),
            F.array_distinct(F.transform(full, lambda w: F.struct(line_hash(w).alias("line"), F.size(w).alias("words")))).alias("lines"))

    def duplicate_lines(lines: Column) -> Column:
        full = F.filter(lines, lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        return F.when(F.size(F.array_distinct(lines)) == F.size(lines), 0).otherwise(bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x)))).cast("bigint")

    raw = F.split(text, "\n")
    return F.struct(
        bind(F.transform(raw, words_of), of_lines).alias("parts"),
        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"),
        bind(raw, duplicate_lines).alias("n_dup_lines"))


def profiles(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """Per row of `docs` its profile, stored: texts are read and taken apart once."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(host).cast("string").alias("host"), text_profile(F.col(text)).alias("p"))
    return stored(rows, "line-quality").select(
        "doc_id", "host", F.col("p.parts.words.n").alias("n_words"), F.col("p.parts.words.chars").alias("word_chars"), "p.n_symbols", "p.n_dup_lines",
        F.col("p.parts.words.repeated").alias("n_repeat_words"), "p.parts.lines")


def frequent_lines(profile: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(host, line, n), stored: lines that stand in more than `max_documents` different documents of a host."""
    different = profile.groupBy("host", F.xxhash64("lines").alias("document")).agg(F.first("lines").alias("lines"))
    counts = different.select("host", F.explode("lines.line").alias("line")).groupBy("host", "line").agg(F.count("*").alias("n"))
    return stored(counts.filter(F.col("n") > max_documents), "frequent-lines")


def boilerplate(profile: DataFrame, max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """(doc_id, frequent, frequent_words, first) of each document that has boilerplate. `first`
    marks, of the documents that pass the other rules and have the same, that with the smallest key."""
    frequent = frequent_lines(profile, max_documents).select(F.col("host").alias("h"), F.col("line").alias("l"), "n")
    total = frequent.agg(F.sum("n")).first()[0] or 0
    hot = F.col("n") * HOT_LINES >= total
    lines = profile.select("doc_id", "host", "base_failed", F.inline("lines"))
    same = F.col("host").eqNullSafe(F.col("h")) & (F.col("line") == F.col("l"))
    found = lines.join(F.broadcast(frequent.filter(hot)), same, "left_semi").unionByName(lines.join(frequent.filter(~hot), same, "left_semi"))
    own = stored(found.groupBy("doc_id", "host", "base_failed").agg(F.sort_array(F.collect_set(F.struct("line", "words"))).alias("own")), "boilerplate")
    firsts = own.filter("NOT base_failed").groupBy("host", F.xxhash64("own").alias("set")).agg(F.min("doc_id").alias("k")).select("k").distinct()
    return own.join(firsts, F.col("doc_id").eqNullSafe(F.col("k")), "left").groupBy("doc_id").agg(
        F.max_by(F.col("own.line"), F.size("own")).alias("frequent"),
        F.max(F.aggregate("own", F.lit(0).cast("bigint"), lambda a, x: a + x["words"])).alias("frequent_words"), F.max(F.col("k").isNotNull()).alias("first"))


def judge(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", max_documents: int = MAX_DOCUMENTS,
          min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of `docs`: doc_id, its statistics, base_failed, the boilerplate lines to take out
    (`removed`), frequent_words, kept."""
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    stats = profiles(docs, key, host, text).withColumn("base_failed", failed)
    shared = boilerplate(stats, max_documents).withColumnRenamed("doc_id", "k")
    depleted = F.col("n_words") - F.col("frequent_words") < min_words
    return stats.drop("host", "lines").join(shared, F.col("doc_id").eqNullSafe(F.col("k")), "left").drop("k").withColumn(
        "frequent_words", F.coalesce("frequent_words", F.lit(0).cast("bigint"))).withColumn("first", F.coalesce("first", F.lit(False))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("first") | ~depleted)).withColumn("removed", F.when(~F.col("first"), F.col("frequent"))).drop("first", "frequent")


def clean(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", max_documents: int = MAX_DOCUMENTS) -> DataFrame:
    """The documents that pass, without the boilerplate lines that others keep; same columns as `docs`."""
    passed = judge(docs, key, host, text, max_documents).filter("kept").groupBy(F.col("doc_id").alias("_key")).agg(F.first("removed").alias("_removed"))
    kept_lines = F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains("_removed", line_hash(words_of(line))))
    new = F.when(F.col("_removed").isNull(), F.col(text)).otherwise(F.array_join(kept_lines, "\n"))
    return docs.join(passed, F.col(f"`{key}`").eqNullSafe(F.col("_key"))).withColumn(text, new).select(docs.columns)

"""Exact duplicates by a persistent index of text digests.

The index is a table of (digest, keep_id), bucketed and sorted by digest, in a folder
that outlives the application. A delivery of documents is grouped by digest first; a
sort-merge anti-join with the index leaves the digests it doesn't have, and these are
appended. The index is read in its buckets, so only the delivery is shuffled, as 40 bytes
a document.

The text that came first stays: a document is kept if the index names it. So a delivery
may be repeated, whole or after a stop halfway, and gives the same answer. Within a
delivery the row with the largest key stays. One delivery is added at a time.

Texts are equal when they are identical after lower-casing A to Z only. Defined results:
a NULL text counts as empty; rows repeated with one key stay or go together; a row with a
NULL key stays only if no row with its text has a key; an empty table adds nothing.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galphot.llm.components import stored
from galphot.session import read_marker, write_marker

#: Digests to a bucket (about 160 MB) that a new index is laid out for.
ROWS_PER_BUCKET = 4_000_000
MIN_BUCKETS = 8
#: Groups with at least this part of all rows are joined by broadcast; there can't be more of them than this.
HOT_GROUPS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A to Z in lower case, in UTF-8."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, digest) per row of `docs`, stored: texts are read once."""
    return stored(docs.select(F.col(f"`{key}`").cast("bigint").alias("id"), text_digest(F.col(f"`{text}`")).alias("digest")), "digests")


@dataclass(frozen=True)
class DigestIndex:
    """A digest index in the folder `path`."""

    spark: SparkSession
    path: str
    buckets: int

    @classmethod
    def open(cls, spark: SparkSession, path: str, expected_rows: int = 0) -> DigestIndex:
        """The index stored at `path`, or a new one laid out for `expected_rows` texts."""
        path = path.rstrip("/")
        found = read_marker(spark, f"{path}/_buckets")
        buckets = int(found) if found else max(MIN_BUCKETS, -(-expected_rows // ROWS_PER_BUCKET))
        if not found:
            write_marker(spark, f"{path}/_buckets", str(buckets))
        index = cls(spark, path, buckets)
        # The catalogue of a new session doesn't know the table; its files and layout are found by the path.
        spark.sql(f"CREATE TABLE IF NOT EXISTS {index.table} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")
        return index

    @property
    def table(self) -> str:
        return f"digest_index_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the rows of `groups` (digest, keep_id; one row a digest) that the index doesn't have."""
        rows = groups.select("digest", "keep_id").repartition(self.buckets, "digest")
        new = rows.join(self.read().select("digest").hint("merge"), "digest", "left_anti")
        new.sortWithinPartitions("digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def find_duplicates(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a delivery of documents to the index at `path`. Per row of `docs`: doc_id, keep_id (the
    document that stays for its text), group_size (rows of the delivery with this text), kept, digest."""
    rows = digests(docs, key, text)
    groups = stored(rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-groups")
    total, distinct = groups.agg(F.sum("group_size"), F.count("*")).first()
    index = DigestIndex.open(docs.sparkSession, path, distinct)
    index.add(groups)
    staying = groups.drop("keep_id").repartition(index.buckets, "digest").join(index.read().hint("merge"), "digest")
    # A text that a great part of all rows share would bring them to one task.
    hot = F.broadcast(staying.filter(F.col("group_size") * HOT_GROUPS >= max(total or 0, 100 * HOT_GROUPS)))
    judged = rows.join(hot, "digest").unionByName(rows.join(hot, "digest", "left_anti").join(staying, "digest"))
    return judged.select(F.col("id").alias("doc_id"), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def new_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` whose text is new to the index at `path`, one of each text; all columns."""
    kept = find_duplicates(docs, path, key, text).filter("kept").select(F.col("doc_id").alias("_key")).distinct()
    return docs.join(kept, F.col(f"`{key}`").eqNullSafe(F.col("_key")), "left_semi")

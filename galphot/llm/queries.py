"""Named queries over text tables: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id,
quality, ...), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding, label) as
`<name>.parquet`.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galphot.llm import exact_dedup, hard_negatives, html_text, line_quality, near_dup, quality_classifier, secrets, syncmers, warc, whitening
from galphot.llm import sentencepiece_codec as codec
from galphot.session import fresh_dir, read_table

#: A capture date for archives whose pages carry none.
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
PREDICT_AT = 0.3


def default_model() -> codec.Model:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return codec.load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text back."""
    docs, model = read_table(spark, data_dir, "documents").select("doc_id", "text"), default_model()
    encoded = codec.encode_column(docs.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit("")))), model)
    return codec.decode_column(encoded, model).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "token_ids", (F.xxhash64("text") == F.col("digest")).alias("exact"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score per document, learned from the labels of four fifths of the ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label")).filter(~held_out)
    weights = quality_classifier.train(docs, labels)
    return quality_classifier.score(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives in the work folder, and read all records back."""
    path = fresh_dir(spark, "warc")
    records = warc.mark_revisits(read_table(spark, data_dir, "pages"), "page_id", "url", "html")
    index = warc.write_archives(records, path, ARCHIVE_DATE)
    return warc.read_records(index, path).select(F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dup.near_duplicates(read_table(spark, data_dir, "documents"), words=3, percent=85)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = secrets.scan(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    base = [r.kind for r in secrets.BASE_RULES]
    spans = F.col("secret_spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, base), F.sha2(secrets.span_list(F.filter(spans, lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
                        secrets.span_list(spans).alias("spans"))


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the quality rules."""
    return line_quality.judge(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "frequent_words")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, and how alike they are."""
    rows = syncmers.edited_texts(read_table(spark, data_dir, "documents")).withColumn("edited_prints", syncmers.fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("prints")).alias("fingerprint"), syncmers.as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        syncmers.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        syncmers.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of equal documents stays, by an index of text digests that starts with this table."""
    found = exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"), fresh_dir(spark, "digest-index"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mined_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector. Every seventh counts under the next label, so
    that some near neighbours have another label."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, label=label)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of every vector."""
    found = whitening.whitened_vectors(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").try_cast("bigint").alias("deviation"), "whitened", "explained", "identity_error")

"""From raw documents to training tokens: quality rules, near-duplicates, secrets, mix, tokens.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. `run` writes every
stage's result to the shared work folder and reads it back as the next one's input, so
a stage starts from files, whatever executors were lost before. All stages but the
last keep the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galphot.llm import line_quality, mixing, near_dup, secrets
from galphot.llm import sentencepiece_codec as codec
from galphot.llm.components import stored
from galphot.llm.queries import default_model
from galphot.session import read_table


def _with_length(docs: DataFrame) -> DataFrame:
    """Keep n_chars true to a text that a stage has changed."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop boilerplate lines, and documents that fail or hold little else."""
    return _with_length(line_quality.clean(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and one of equal rows."""
    kept = stored(near_dup.near_duplicates(docs).filter("kept").groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_rows")), "kept")
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    # Keys are rarely repeated; only rows with such keys are compared.
    return rows.filter("_rows = 1").drop("_rows").unionByName(rows.filter("_rows > 1").drop("_rows").distinct())


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark."""
    return _with_length(secrets.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order documents as the training mix takes them."""
    return mixing.mixed_documents(docs, mixing.mixing_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, in the order of the mix, which `training_order` keeps."""
    return codec.encode_column(mixing.in_file_order(docs), default_model()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("secrets", redact_secrets),
    ("mix of sources", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn over the whole of `documents`."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs

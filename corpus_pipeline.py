"""From raw documents to token files: clean, deduplicate, decontaminate, mix and encode.

Every stage takes the documents that the one before kept, written as a table, so that a
stopped run loses one stage at most.  All but the last return the columns of documents,
further ones included, whatever their names.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolake.llm import decontamination, mixing, quality, simhash, token_files
from ferrolake.llm.queries import default_tokenizer
from ferrolake.session import fresh_dir, stored


def clean(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that fail the quality rules, and documents that the rules reject.

    Null and empty texts are rejected.  Repeated rows are judged alike, and all stay or go.
    """
    carried = {c: f"column_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # no clash with the rules' columns
    judged = quality.apply_quality_rules(docs.withColumnsRenamed(carried)).where("kept")
    columns = {"text": F.col("cleaned")} | {c: F.col(name) for c, name in carried.items()}
    if "n_chars" in docs.columns:
        columns["n_chars"] = F.length("cleaned").cast(docs.schema["n_chars"].dataType)
    return judged.select(*[columns[c].alias(c) for c in docs.columns])


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of repeated rows one stays.  Documents without an id go if their group has one with an id.
    """
    return simhash.drop_near_duplicates(docs, width=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that contain a benchmark item.

    Documents without an id are searched as well.  Null texts contain nothing and stay.
    """
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    A null source is a source of its own.  Of repeated rows some may be taken and others not.
    """
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return their index.

    A null text is written as an empty one, and repeated documents are written as often as they come.
    """
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(docs, path, default_tokenizer())
    return token_files.token_index(spark, path)


STAGES = [("clean", clean), ("deduplicate", deduplicate), ("decontaminate", decontaminate), ("mix", mix),
          ("encode", encode)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

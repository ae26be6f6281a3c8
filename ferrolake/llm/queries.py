"""The operators applied to whole tables, with the parameters used in production.

Each function takes a session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolake.llm import decontamination, html_text, language_id, mixing, packing, quality, secrets, simhash
from ferrolake.llm import token_files, url_filter
from ferrolake.session import fresh_dir, stored

#: Editorial rules of the crawl.
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _span_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the plain patterns, a digest of their spans, and all spans."""
    spans = F.col("spans")
    plain = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return secrets.scan_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", *map(count, plain),
        F.sha2(_span_text(F.filter(spans, lambda s: s["kind"].isin(*plain))), 256).alias("base_sha256"),
        _span_text(spans).alias("spans"))


def document_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise all documents into a new file set and return its index, read back from the files."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, default_tokenizer())
    return token_files.token_index(spark, path)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of them, chosen by id, is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    model = language_id.fit(language_id.training_sample(known))
    return language_id.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, one row per document and item."""
    return decontamination.contained_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every page."""
    return html_text.extract_text(_table(spark, data_dir, "pages"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its path template."""
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.apply_quality_rules(_table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document: four-word shingles, four bits."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), width=4, distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    return mixing.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document, cut where too long, in sequences of 2048 ids, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), default_tokenizer())
    # stored first, so that numbering the pieces needs no second Python worker beside the one that tokenises
    return packing.pack(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))

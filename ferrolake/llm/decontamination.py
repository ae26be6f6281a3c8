"""Benchmark decontamination: test items that a document contains, whole or nearly whole.

An item is found in a document if the document holds at least four fifths of the item's
distinct five-word shingles; an item of fewer words is one shingle of its own length.  A short item is a tiny part of a long document, too small for
MinHash signatures of whole documents.  So items are partitioned by size, documents are cut
into overlapping windows of twice each size, and only shingles that occur in some item
count: an item then fills most of a window that holds it, and their signatures meet.  The
candidates are verified by exact containment in the whole document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolake.session import stored

SHINGLE_WORDS = 5
#: MinHash values per window.  A window holds an item's shingles beside those of at most a few others; at a quarter
#: of the window, one of this many values agrees but for a chance of 1e-8.
SIGNATURE = 64


def _words(text: Column) -> Column:
    """Lower-case runs of letters and digits, so that punctuation and spacing don't hide a copy."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(df: DataFrame, key: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """(key, pos, shingle) for every run of ``width`` words; the shingle is a 64-bit hash of its words."""
    words = df.select(key, _words(F.col("text")).alias("words"))
    places = words.select(key, "words", F.explode(
        F.when(F.size("words") >= width, F.sequence(F.lit(0), F.size("words") - width))).alias("pos"))
    return places.select(key, "pos", F.xxhash64(*[F.col("words")[F.col("pos") + i] for i in range(width)])
                         .alias("shingle"))


def _short_items(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """(item_id, shingle) of the items too short for a full shingle, and the lengths they have."""
    short = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(
        F.size("words").between(1, SHINGLE_WORDS - 1))
    lengths = [row[0] for row in short.select(F.size("words")).distinct().collect()]
    return short.select("item_id", F.xxhash64(*[F.get("words", F.lit(i)) for i in range(SHINGLE_WORDS - 1)])
                        .alias("shingle")), lengths


def _signature(shingles: DataFrame, *group: str) -> DataFrame:
    """The smallest of each hash function's values per group."""
    seeds = F.explode(F.array(*[F.lit(i) for i in range(SIGNATURE)])).alias("seed")
    return (shingles.select(*group, "shingle", seeds)
            .groupBy(*group, "seed").agg(F.min(F.xxhash64("shingle", "seed")).alias("low")))


def contained_items(docs: DataFrame, benchmark: DataFrame, containment: float = 0.8) -> DataFrame:
    """Pairs (doc_id, item_id, shared, n_shingles) of documents and benchmark items they contain.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Rows that share an id count
    as one document or item; null ids and texts without words match nothing.  An item of one to four
    words is found wherever these words stand in a row, so a benchmark of single common words
    finds most documents.  Repeated items are all reported.
    """
    benchmark = benchmark.where("item_id IS NOT NULL")
    short, lengths = _short_items(benchmark)
    items = stored(_shingles(benchmark, "item_id").select("item_id", "shingle").union(short).distinct(), "item-shingles")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles")).withColumn(
        "width", F.pow(2.0, F.ceil(F.log2("n_shingles"))).cast("bigint"))
    items = stored(items.join(sizes, "item_id"), "sized-item-shingles")
    known = stored(items.select("shingle", "width").distinct(), "known-shingles")

    docs = docs.where("doc_id IS NOT NULL")
    places = reduce(DataFrame.union, [_shingles(docs, "doc_id", n) for n in [SHINGLE_WORDS, *lengths]])
    found = stored(places.join(known, "shingle"), "found-shingles")
    window = F.floor(F.col("pos") / F.col("width"))
    windows = found.select("doc_id", "shingle", "width", F.explode(F.array(window, window - 1)).alias("window"))
    near = _signature(windows, "doc_id", "width", "window").select("doc_id", "width", "seed", "low").distinct()
    wanted = stored(_signature(items, "item_id", "width"), "item-signatures")
    candidates = near.join(wanted, ["width", "seed", "low"]).select("doc_id", "item_id").distinct()

    return (candidates.join(items.select("item_id", "shingle", "n_shingles"), "item_id")
            .join(found.select("doc_id", "shingle").distinct(), ["doc_id", "shingle"])
            .groupBy("doc_id", "item_id", "n_shingles").agg(F.count("*").alias("shared"))
            .where(F.col("shared") >= containment * F.col("n_shingles"))
            .select("doc_id", "item_id", "shared", "n_shingles"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item.  Rows without an id are told apart by their text."""
    key = F.coalesce(F.concat(F.lit("id "), docs["doc_id"].cast("string")),
                     F.concat(F.lit("text "), F.xxhash64(docs["text"]).cast("string")))
    found = contained_items(docs.select(key.alias("doc_id"), "text"), benchmark)
    hit = stored(found.select(F.col("doc_id").alias("document")).distinct(), "contaminated")
    return docs.join(hit, key == hit["document"], "left_anti")

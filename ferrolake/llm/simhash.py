"""Near duplicates by SimHash: fingerprints within a few bits of each other are linked.

A fingerprint has two halves of 32 bits.  If two fingerprints differ in at most four bits,
one half differs in at most two, so the sets of half values within one bit of either meet.
Each fingerprint is therefore filed under every value within one bit of each half, files
are compared by their full distance, and links are joined to components.  Exact copies
share a fingerprint and are filed once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrolake.llm.components import connected_components
from ferrolake.session import stored

#: Distances at which one half always differs in at most two bits and a middle value is equally far from both ends.
DISTANCES = (2, 4)
#: Files with more fingerprints are split by the values of the other half instead of compared in one task.
FILE_LIMIT = 50_000


def fingerprint(text: str | None, width: int = 4) -> int:
    """SimHash of a text's word shingles; zero for a text without words.

    Letters A-Z count as lower case, words are runs without ASCII white space, and a bit is
    set if more than half of the shingles' XXH64 values (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    digest = xxhash.xxh64_intdigest
    shingles = max(1, len(words) - width + 1)
    bits = np.zeros(64, np.int64)
    for at in range(0, shingles, 1 << 15):
        a, b = starts[at:min(at + (1 << 15), shingles)].tolist(), ends[at + min(width, len(words)) - 1:].tolist()
        values = np.array([digest(line[i:j], 42) for i, j in zip(a, b, strict=False)], ">u8")
        bits += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * bits > shingles).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 4) -> DataFrame:
    """(doc_id, text_hash, fp) for every row of ``docs``; fp holds the 64 bits as a signed long."""
    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), width) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(values.view(np.int64))],
                names=["doc_id", "text_hash", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        computed, "doc_id bigint, text_hash bigint, fp bigint")


def _links_in_files(key: np.ndarray, fp: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all near fingerprints of each file; rows are sorted by key."""
    links, bits = [], fp.view(np.uint64)
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    sizes = np.diff(np.concatenate([first, [len(key)]]))
    small = np.repeat(sizes <= 8, sizes)
    for step in range(1, min(8, int(sizes.max(initial=0)))):
        at = np.flatnonzero(small[:-step] & (key[:-step] == key[step:]))
        at = at[np.bitwise_count(bits[at] ^ bits[at + step]) <= distance]
        links.append((fp[at], fp[at + step]))
    for start, size in zip(first[sizes > 8], sizes[sizes > 8], strict=True):
        rest = np.arange(start, start + size)  # walk from near to near; each is reached, and linked, once
        while len(rest):
            queue, rest = [rest[0]], rest[1:]
            while queue and len(rest):
                here = queue.pop()
                near = np.bitwise_count(bits[rest] ^ bits[here]) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    links.append((np.full(len(found), fp[here]), fp[found]))
                    queue.extend(found.tolist())
    return links


def _compare(distance: int, limit: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(a: np.ndarray, b: np.ndarray, crowded: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(np.full(len(a), crowded))],
                                              names=["a", "b", "crowded"])

        def finish(key: np.ndarray, fp: np.ndarray) -> Iterator[pa.RecordBatch]:
            for a, b in _links_in_files(key, fp, distance):
                if len(a):
                    yield rows(a, b, False)

        held_key, held_fp, crowded = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            key = np.concatenate([held_key, batch.column("key").to_numpy()])
            fp = np.concatenate([held_fp, batch.column("fp").to_numpy()])
            over = key == crowded
            if over.any():
                yield rows(fp[over], key[over], True)
                key, fp = key[~over], fp[~over]
            if not len(key):
                held_key, held_fp = key, fp
                continue
            last = int(np.searchsorted(key, key[-1]))  # the last file may go on in the next batch
            yield from finish(key[:last], fp[:last])
            held_key, held_fp = key[last:], fp[last:]
            if len(held_key) > limit:
                crowded = held_key[0]
                yield rows(held_fp, held_key, True)
                held_key, held_fp = held_key[:0], held_fp[:0]
        if len(held_key):
            yield from finish(held_key, held_fp)

    return compared


def _masks(most: int) -> Column:
    """All values of a half with at most ``most`` bits set."""
    return F.array(*[F.lit(sum(1 << b for b in bits)) for n in range(most + 1) for bits in combinations(range(32), n)])


def _links_in_crowded_files(crowded: DataFrame, distance: int) -> DataFrame:
    """Links within files too large for one task, without comparing their rows with each other.

    Two fingerprints within the distance have a value in the middle, at most half of it from
    both.  All that are so near to one value are within the distance of each other, and each
    is linked to the smallest of them.
    """
    first = F.col("key") < F.lit(1 << 32)
    low, high = F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32)
    own, other = F.when(first, high).otherwise(low), F.when(first, low).otherwise(high)
    exact = own == F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    middles = (crowded.select("fp", "key", F.explode(F.when(exact, _masks(distance // 2)).otherwise(_masks(distance // 2 - 1))).alias("mask"),
                              other.alias("other"))
               .select("fp", "key", F.col("other").bitwiseXOR(F.col("mask")).alias("middle")))
    lowest = middles.groupBy("key", "middle").agg(F.min("fp").alias("b"), F.count("*").alias("n")).where("n > 1")
    return middles.join(lowest, ["key", "middle"]).where("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def near_fingerprints(prints: DataFrame, distance: int = 4, file_limit: int = FILE_LIMIT) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``distance`` bits."""
    if distance not in DISTANCES:
        raise ValueError(f"the distance must be one of {DISTANCES} bits")
    halves = F.array(F.shiftrightunsigned("fp", 32), F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)) + F.lit(1 << 32))
    files = (prints.select("fp").distinct().select("fp", F.explode(halves).alias("half"))
             .select("fp", F.col("half"), F.explode(_masks(1)).alias("mask"))
             .select(F.col("half").bitwiseXOR(F.col("mask")).alias("key"), "fp"))
    compared = stored(files.repartition("key").sortWithinPartitions("key")
                      .mapInArrow(_compare(distance, file_limit), "a bigint, b bigint, crowded boolean")
                      .distinct(), "near")
    crowded = compared.where("crowded").select(F.col("a").alias("fp"), F.col("b").alias("key"))
    return compared.where("NOT crowded").select("a", "b").union(_links_in_crowded_files(crowded, distance))


def _components(docs: DataFrame, width: int, distance: int) -> DataFrame:
    """The rows of :func:`near_duplicates` with ``root``, a fingerprint that stands for the component."""
    prints = stored(fingerprints(docs, width), "fingerprints")
    groups = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    roots = connected_components(near_fingerprints(groups, distance))
    linked = groups.join(roots.select(F.col("id").alias("fp"), "root"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(lowest, "root").select("fp", "component_id", "root"), "fp").select(
        "doc_id", "text_hash", "fp", "component_id", "root")


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One row (doc_id, text_hash, fp, component_id) per row of ``docs`` (doc_id, text, ...).

    component_id is the smallest doc_id reachable over links between fingerprints that differ
    in at most ``distance`` bits.  Texts without words share the fingerprint zero and are
    linked like others.  Rows with a null doc_id take part; a component of only such rows has
    a null component_id.
    """
    return _components(docs, width, distance).drop("root")


def drop_near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """One row of ``docs`` per group of near duplicates: one with the group's smallest doc_id.

    Rows without a doc_id come last; of a group of only such rows, one stays.
    """
    key = ["doc_id", "text_hash"]
    grouped = stored(_components(docs, width, distance).select(*key, "root"), "near-duplicates")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), *key)
    chosen = grouped.groupBy("root").agg(F.min(row).alias("chosen"))
    stays = (F.col("doc_id").eqNullSafe(F.col("chosen.doc_id"))
             & F.col("text_hash").eqNullSafe(F.col("chosen.text_hash")))
    later = stored(grouped.join(chosen, "root").where(~stays).select(*key).distinct(), "later-copies")
    repeated = stored(grouped.groupBy(*key).count().where("count > 1").select(*key), "repeated-rows")

    def same(other: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(other["doc_id"]) & (F.xxhash64(docs["text"]) == other["text_hash"])

    first = docs.join(later, same(later), "left_anti")
    return first.join(repeated, same(repeated), "left_anti").union(
        first.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))

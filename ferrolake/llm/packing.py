"""Packs tokenised documents into as few training sequences as possible.

The plan is made from the histogram of lengths alone: best fit, longest first, places whole
groups of equal pieces into groups of equally full sequences.  It gives every length a list
of slots, numbered; a piece takes the slot with its own number among the pieces of its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferrolake.llm.storage import text_groups
from ferrolake.llm.token_files import GROUP_CHARS, shared_encoder
from ferrolake.session import stored

SEQUENCE_TOKENS = 2048

SLOTS = "length bigint, first bigint, last bigint, sequence bigint, each bigint, place bigint"


def token_pieces(docs: DataFrame, tokenizer_path: str, most: int = SEQUENCE_TOKENS, end_id: int = 0) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into pieces of at most ``most`` ids: doc_id, piece, start, length, ids.

    Every document ends with the end id; a null or empty text is the end id alone.  Only longer
    documents are cut.  Their first piece takes what the full pieces leave.  ``ids`` holds
    unsigned 32-bit little-endian numbers.  Repeated rows give repeated pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer.value)
        for batch in batches:
            for first, texts in text_groups(batch.column("text"), GROUP_CHARS):
                rows, numbers, starts, lengths, held = [], [], [], [], []
                for row, ids in enumerate(encoder.encode(texts), first):
                    ids = np.append(ids, end_id).astype("<u4")
                    cuts = [0, *range((len(ids) - 1) % most + 1, len(ids) + 1, most)]
                    for number, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(end - start)
                        held.append(ids[start:end].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(held, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def plan_slots(histogram: Mapping[int, int], most: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Slots for ``histogram`` (pieces by length), in groups: length, first and last slot number, the first
    sequence, pieces in each sequence, and the place of the first piece in them.

    A group of equally full sequences is used at most once per halving of its free space, and each
    length opens at most three groups, so the plan has under 3 * most * log2(most) rows at any size.
    """
    slots: list[tuple[int, int, int, int, int, int]] = []
    free: list[tuple[int, int, int]] = []  # free ids of each, first sequence, sequences; sorted
    sequences = 0
    for length in sorted(histogram, reverse=True):
        number, left = 0, histogram[length]
        while left:
            best = bisect_left(free, (length, 0, 0))
            if best < len(free):
                space, first, count = free.pop(best)
            else:
                space, first, count = most, sequences, -(-left // (most // length))
                sequences += count
            each = space // length
            # full sequences of the group, then one that takes the rest
            for used, held in ((min(count, left // each), each), (1, left % each if left < count * each else 0)):
                if used and held:
                    slots.append((length, number, number + used * held - 1, first, held, most - space))
                    insort(free, (space - held * length, first, used))
                    number, left, first, count = number + used * held, left - used * held, first + used, count - used
            if count:
                insort(free, (space, first, count))
    return slots


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to every row of ``pieces``, by its ``length`` from 1 to ``most``.

    The pieces of a sequence follow each other without gaps.  Equal rows get slots of their own.
    Columns of ``pieces`` named like an added one are replaced.
    """
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(most + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy(zero_copy_only=False).astype(np.int64)
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=most + 1)
            numbers = np.empty(len(lengths), np.int64)
            numbers[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(numbers)],
                names=[*batch.schema.names, "_part", "_number"])

    given = pieces.drop("sequence_id", "offset")
    schema = f"{', '.join(f'`{c}` {t}' for c, t in given.dtypes)}, _part int, _number bigint"
    numbered = stored(given.mapInArrow(number, schema), "numbered-pieces")
    counts = numbered.groupBy("length", "_part").agg(F.count("*").alias("_count"))
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.withColumn("_before", F.coalesce(F.sum("_count").over(earlier), F.lit(0))), "piece-counts")
    histogram = {row["length"]: row["n"] for row in before.groupBy("length").agg(F.sum("_count").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(plan_slots(histogram, most), SLOTS).withColumnRenamed("length", "_length")
    place = F.col("_before") + F.col("_number")
    within = place - F.col("first")
    return (numbered.join(before.drop("_count"), ["length", "_part"])
            .join(F.broadcast(slots), (F.col("length") == F.col("_length")) & place.between(F.col("first"), F.col("last")))
            .select(*[numbered[c] for c in given.columns],
                    (F.col("sequence") + F.floor(within / F.col("each"))).alias("sequence_id"),
                    (F.col("place") + within % F.col("each") * F.col("length")).alias("offset")))


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The sequences themselves: sequence_id and ids, joined from the pieces that :func:`pack` placed."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))

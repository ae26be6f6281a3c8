"""Token-id files: documents as token ids in document order, packed with Simple-8b.

A file set is a folder of Parquet files whose rows are blocks of whole documents in
ascending order.  Each block holds its packed words, escaped ids and the document lengths,
so a reader decodes any block alone and vectorised.  Ids are those of the ``tokenizers``
library; every document ends with an end id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrolake.llm import simple8b
from ferrolake.llm.storage import text_groups

#: A block is closed by the first document that brings it to this many ids.
BLOCK_IDS = 1 << 16
#: Characters of text that a task encodes at a time; a longer text is encoded alone.
GROUP_CHARS = 4_000_000
#: Pieces of text whose ids a Python worker remembers; beyond it, the most used half stays.
KEPT_PIECES = 500_000

#: ``before`` counts the ids of the same file's earlier blocks.
BLOCKS = ("part int, before bigint, doc_ids array<bigint>, lengths array<int>, n_ids bigint, words binary, "
          "escaped binary")

#: A space beside other white space.
_WIDE = r" [\s\p{Z}\x{85}\x0B]|[\s\p{Z}\x{85}\x0B] "
#: Pre-tokens also end where a line of visible characters does, and before a mark that follows a letter.
#: Cutting there too leaves fewer distinct pieces; a line end at a piece's start says that no space came before it.
_EDGES = ((r"([^\s\p{Z}\x{85}\x0B])\n([^\s\p{Z}\x{85}\x0B])", "\\1 \n\n \n\\2"), (r"(\pL)([.,;:?!])", "\\1 \n\\2"))
#: A piece that is empty or has white space at an end; its neighbours in running text might change its ids.
_OPEN = r"^\n?\z|^\n?[\t\x0B\f\r\p{Z}\x{85}\x1C-\x1F]|^\n\n|[\s\p{Z}\x{85}\x0B\x1C-\x1F]\z"


class PieceEncoder:
    """Encodes texts piece by piece, so that a task tokenises frequent words once.

    A space between two visible characters always starts a new pre-token of a byte-level
    tokenizer.  Cutting there and joining the ids of the pieces gives the ids of the whole text.
    Texts with wider gaps or names of special tokens are encoded whole.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores of a task's host belong to other tasks too
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        #: Names such as <|endoftext|> have ids of their own; texts that hold one are encoded whole.
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a byte-level token is written with one character per byte
            self.token_bytes[number] = len(token)
        #: Known pieces: the text after their space; one that no space comes before starts with a line end.
        self.names = pa.array([], pa.large_string())
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)
        self.uses = np.empty(0, np.int32)

    def _forget_rare(self) -> None:
        """Keep the half of the allowed pieces that most texts used."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:KEPT_PIECES // 2])
        counts = np.diff(self.ends)[kept]
        ends = np.cumsum(counts)
        self.ids = self.ids[np.repeat(self.ends[kept] - ends + counts, counts) + np.arange(int(counts.sum()))]
        self.ends, self.uses = np.concatenate([[0], ends]), self.uses[kept]
        self.names = self.names.take(pa.array(kept))

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [coded.ids for coded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _running(self, words: pa.Array, gap: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words in running text, each with ``gap`` before it, dealt out to them by their bytes."""
        ids = np.array(self._whole([gap + gap.join(words.to_pylist())])[0], np.int64)
        sizes = pc.binary_length(words).to_numpy() + len(gap)
        last = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes))
        return ids, np.diff(last + 1, prepend=0)

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Add new pieces and return their numbers."""
        line, alone = pc.starts_with(pieces, "\n"), pc.match_substring_regex(pieces, _OPEN)
        kinds = np.where(alone, 2, np.where(line, 1, 0))
        order = np.argsort(kinds, kind="stable")
        sorted_pieces, (words, lines, _) = pieces.take(pa.array(order)), np.bincount(kinds, minlength=3)
        coded = [self._running(sorted_pieces[at:min(at + 4096, words)], " ") for at in range(0, words, 4096)]
        for at in range(words, words + lines, 4096):  # their line ends, one id each, only keep them apart
            ids, counts = self._running(sorted_pieces[at:min(at + 4096, words + lines)], "")
            coded.append((np.delete(ids, np.cumsum(counts) - counts), counts - 1))
        own = self._whole([p[1:] if p[:1] == "\n" else " " + p for p in sorted_pieces[words + lines:].to_pylist()])
        coded.append((np.array([i for ids in own for i in ids], np.int64), np.array([*map(len, own)], np.int64)))
        numbers = np.empty(len(pieces), np.int64)
        numbers[order] = np.arange(len(self.names), len(self.names) + len(pieces))
        self.names = pa.concat_arrays([self.names, sorted_pieces])
        self.ids = np.concatenate([self.ids, *(ids for ids, _ in coded)]).astype(np.uint32)
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(np.concatenate([n for _, n in coded]))])
        self.uses = np.concatenate([self.uses, np.zeros(len(pieces), np.int32)])
        return numbers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        if len(self.names) > KEPT_PIECES:
            self._forget_rare()
        given = pa.array(texts, pa.large_string())
        wide = pc.match_substring_regex(given, _WIDE)
        for name in self.special:
            wide = pc.or_(wide, pc.match_substring(given, name))
        wide = wide.to_pylist()
        marked = pa.array(["\n" if w else "\n" + t for t, w in zip(texts, wide, strict=True)], pa.large_string())
        for edge, cut in _EDGES:
            marked = pc.replace_substring_regex(marked, edge, cut)
        pieces = pc.split_pattern(marked, " ")
        distinct = pieces.flatten().dictionary_encode()
        here = distinct.dictionary
        known = pc.fill_null(pc.index_in(here, value_set=self.names), -1).to_numpy().astype(np.int64)
        known[known < 0] = self._learn(here.filter(pa.array(known < 0)))
        self.uses[known] += 1
        which = known[distinct.indices.to_numpy()]
        starts = self.ends[which]
        counts = self.ends[which + 1] - starts
        ends = np.cumsum(counts)
        at = np.repeat(starts - ends + counts, counts)
        at += np.arange(len(at))
        last = ends[pieces.offsets.to_numpy()[1:] - 1]
        found = np.split(self.ids[at], last[:-1])
        for i, ids in zip([i for i, w in enumerate(wide) if w], self._whole([t for t, w in zip(texts, wide, strict=True) if w]),
                          strict=True):
            found[i] = np.array(ids, np.uint32)
        return found


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this Python worker; later tasks find the pieces of earlier ones."""
    return PieceEncoder(tokenizer_json)


def _block(part: int, before: int, docs: list, lengths: list[int], ids: np.ndarray) -> pa.RecordBatch:
    words, escaped = simple8b.encode(ids)
    values = [part, before, docs, lengths, len(ids), words.astype("<u8").tobytes(), escaped.astype("<u8").tobytes()]
    kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.int64(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds, strict=True)],
                                      names=["part", "before", "doc_ids", "lengths", "n_ids", "words", "escaped"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Tokenise ``docs`` (doc_id, text, ...) and write the file set to the new folder ``path``.

    Documents are ordered by doc_id, nulls first; rows that share an id follow each other
    in a fixed order.  A null or empty text is the end id alone.  The tokenizer file is read
    here and sent along with the tasks.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = shared_encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids, lengths, held, size = [], [], [], 0
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for start, texts in text_groups(batch.column("text"), GROUP_CHARS):
                for key, ids in zip(keys[start:start + len(texts)], encoder.encode(texts), strict=True):
                    held += [ids, np.array([end_id], np.uint32)]
                    doc_ids.append(key)
                    lengths.append(len(ids) + 1)
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield _block(part, before, doc_ids, lengths, np.concatenate(held))
                        doc_ids, lengths, held, size, before = [], [], [], 0, before + size
        if doc_ids:
            yield _block(part, before, doc_ids, lengths, np.concatenate(held))

    order = ["doc_id", "tie"]
    (docs.select(F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
     .mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(path))


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    for batch in batches:
        for row in batch.to_pylist():
            yield row, simple8b.decode(np.frombuffer(row["words"], "<u8"), np.frombuffer(row["escaped"], "<u8"),
                                       row["n_ids"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back: per document its place, length and the checksum of its decoded ids.

    Returns doc_id, start (ids of all documents before it), n_tokens (end id included) and
    ids_crc32 (of the ids as little-endian unsigned 32-bit integers).
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    files = blocks.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()  # one row per file
    ends = np.cumsum([row["n"] for row in files])
    first = {row["part"]: int(end) - row["n"] for row, end in zip(files, ends, strict=True)}

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _unpacked(batches):
            ids, ends = ids.astype("<u4"), np.cumsum(row["lengths"])
            starts = ends - row["lengths"]
            sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + first[row["part"]], pa.int64()),
                 pa.array(row["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read a file set back as (doc_id, ids array<bigint>)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, ids in _unpacked(batches):
            offsets = np.concatenate([[0], np.cumsum(row["lengths"])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.ListArray.from_arrays(offsets, ids.astype(np.int64))],
                names=["doc_id", "ids"])

    return spark.read.schema(BLOCKS).parquet(path).mapInArrow(documents, "doc_id bigint, ids array<bigint>")

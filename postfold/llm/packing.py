"""Pack tokenized documents into training sequences of a fixed length.

Every partition packs its documents as they come, with a fixed number of open sequences: a
piece goes where it leaves the least room; when it fits nowhere, the fullest sequence is
topped up and closed. What is still open at the end of a partition is laid end to end, and the
one sequence that this leaves unfilled is merged with those of other partitions.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postfold.workspace import Workspace

#: The split pattern and the special token that belong to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Distinct words whose ids a worker remembers before it starts afresh.
REMEMBERED = 400_000
ID_BYTES = 4

SEQUENCE_TOKENS = 1024
OPEN_SEQUENCES = 64
#: Pieces are not cut into parts shorter than this.
LEAST_PIECE = 16
#: Partitions whose leftovers are packed together.
MERGED_PARTITIONS = 64

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, part long, sequence long, offset long, open boolean"


class WordIds(dict):
    """Ids of words as bytes, little-endian and four to an id, found once per distinct word."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[word] = self.whole(" " + word)
        return ids

    def whole(self, text: str) -> bytes:
        return b"".join(i.to_bytes(ID_BYTES, "little") for i in self.encoding.encode(text, allowed_special="all"))

    def ids(self, text: str) -> bytes:
        """Ids of a text. A space after a non-space always starts a token, so the text can be taken word by word."""
        if SPACES.search(text) or END_OF_TEXT in text:
            parts = BEFORE_SPACE.split(text) if END_OF_TEXT not in text else [text]
            return b"".join([self[p[1:]] if p[:1] == " " else self.whole(p) for p in parts])
        first, *words = text.split(" ")
        return self.whole(first) + b"".join(map(self.__getitem__, words))


SPACES = re.compile(r"\s ")
BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=1)
def word_ids(folder: str) -> WordIds:
    return WordIds(os.path.join(folder, VOCABULARY))


class Packer:
    """The open sequences of one partition."""

    def __init__(self, size: int, most_open: int, least_piece: int):
        self.size, self.most_open, self.least_piece = size, most_open, least_piece
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence), least first
        self.made = 0
        self.closed: list[int] = []  # sequences that take no more, until the caller clears them

    def place(self, length: int) -> Iterator[tuple[int, int, int]]:
        """Where a document's next ``length`` tokens go: (sequence, offset, tokens) in order."""
        while length:
            take = min(length, self.size)
            at = bisect_left(self.room, (take, -1))
            if at < len(self.room):
                free, sequence = self.room.pop(at)
            elif len(self.room) < self.most_open or take == self.size:
                free, sequence, self.made = self.size, self.made, self.made + 1
            else:
                free, sequence = self.room.pop(0)  # the fullest is closed
                take = min(free, take - self.least_piece)
                if take < self.least_piece:
                    self.closed.append(sequence)
                    continue
            yield sequence, self.size - free, take
            if free > take:
                insort(self.room, (free - take, sequence))
            else:
                self.closed.append(sequence)
            length -= take


def pack(docs: DataFrame, tokenizer_dir: str, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text) into sequences of at most ``size``.

    Each text is tokenized and ended by id 0; a null text is empty. Returns one row per piece:
    doc_id, start and length (in its document), ids_crc32, doc_tokens, sequence_id and offset
    (in the sequence, without gaps). Repeated rows are packed each; other columns are ignored.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer, part = word_ids(tokenizer_dir), Packer(size, most_open, LEAST_PIECE), TaskContext.get().partitionId()
        waiting: dict[int, list[tuple]] = {}  # (doc_id, tokens of the document, start, ids, offset) by open sequence

        def written(sequence: int, held: list[tuple], is_open: bool = False) -> Iterator[tuple]:
            for doc_id, total, start, ids, offset in held:
                yield doc_id, start, len(ids) // ID_BYTES, zlib.crc32(ids), total, part, sequence, offset, is_open

        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = words.ids(text or "") + bytes(ID_BYTES)
                total, start = len(ids) // ID_BYTES, 0
                for sequence, offset, length in packer.place(total):
                    piece = ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    waiting.setdefault(sequence, []).append((doc_id, total, start, piece, offset))
                    start += length
                for sequence in packer.closed:
                    rows += written(sequence, waiting.pop(sequence))
                packer.closed.clear()
            yield _batch(rows)
        rows, held, filled, sequence = [], [], 0, packer.made
        for doc_id, total, start, ids, _ in (piece for left in waiting.values() for piece in left):
            while ids:
                now = ids[: (size - filled) * ID_BYTES]
                held.append((doc_id, total, start, now, filled))
                start, filled, ids = start + len(now) // ID_BYTES, filled + len(now) // ID_BYTES, ids[len(now) :]
                if filled == size:
                    rows += written(sequence, held)
                    held, filled, sequence = [], 0, sequence + 1
        yield _batch([*rows, *written(sequence, held, True)])

    def merge(left: pd.DataFrame) -> pd.DataFrame:
        packer = Packer(size, len(left) + 1, size)
        left = left.sort_values(["length", "part", "sequence", "offset"], ascending=[False, True, True, True])
        left["sequence"], left["offset"], _ = zip(*(spot for n in left["length"] for spot in packer.place(n)), strict=True)
        return left

    work = Workspace.new(docs.sparkSession, "packing")
    packed = work.stage(docs.select("doc_id", "text").mapInArrow(pieces, PIECES), "pieces")
    group = F.floor(F.col("part") / MERGED_PARTITIONS)
    merged = packed.where("open").withColumn("group", group).groupBy("group").applyInPandas(merge, packed.withColumn("group", group).schema)
    # closed sequences are numbered within their partition, merged ones within their group, apart from each other
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return packed.where("not open").select(*columns, F.expr("shiftleft(part, 33) + sequence").alias("sequence_id"), "offset").unionByName(
        merged.select(*columns, F.expr("shiftleft(1L, 62) + shiftleft(group, 33) + sequence").alias("sequence_id"), "offset")
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [column.split()[0] for column in PIECES.split(", ")]
    kinds = [pa.int64()] * (len(names) - 1) + [pa.bool_()]
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def packed_documents(spark, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; the vocabulary is read from TOKENIZER_DIR."""
    return pack(spark.read.parquet(f"{base_dir}/documents.parquet"), os.environ["TOKENIZER_DIR"])

"""Packing tokenised documents into fixed-length training sequences with bounded memory.

Every task keeps a fixed number of open windows. Full-length pieces of a
document leave at once; its remainder goes into the open window that it fills
best. When none has room, the fullest window is completed, or padded when its
gap is too small to be worth cutting a document, and leaves. The windows that
are still open when a task ends are merged with those of its neighbours.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from candela.functions.shipping import ensure_package_on_workers
from candela.llm.arrays import text_batches
from candela.session import run_folder

LENGTH = 2048
OPEN_WINDOWS = 32
LEAST_CUT = 32            # shorter gaps are padded rather than filled with a snippet
MERGED_TASKS = 64         # tasks whose open windows meet in one merge
END_OF_DOCUMENT = 1
RANK_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = "<|endoftext|>"   # one token wherever a text has it; its id follows the last rank
#: How the byte-level vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"(?<![^\S\x1c-\x1f])[^\S\x1c-\x1f]{65536,}")

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")
SCHEMA = pa.schema([(k, pa.int64()) for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                              "offset")] + [("ids", pa.binary())])


@lru_cache(maxsize=4)
def load_encoding(path: str, split: str = SPLIT):
    """Encoder for a file of base64 tokens and ranks."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)})


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a text under the vocabulary at ``path``.

    The splitter keeps a state for every character of white space and fails at
    about a million, so long white space is encoded apart, cut where the
    splitter would cut it: its last character goes with the word after it.
    """
    encoding, out, at = load_encoding(path), [], 0
    for m in LONG_SPACE.finditer(text) if len(text) >= 65536 else ():
        end = m.end() - (m.end() < len(text) and not text.startswith(SPECIAL, m.end()))
        out += encoding.encode(text[at:m.start()], allowed_special="all")
        out += load_encoding(path, r"\s+").encode_ordinary(text[m.start():end])
        at = end
    return out + encoding.encode(text[at:], allowed_special="all")


class Packer:
    """Open windows of one task. A piece is ``(doc_id, start, doc_tokens, ids)``."""

    def __init__(self, length: int, windows: int, numbers: Iterator[int], keep_ids: bool):
        self.length, self.most, self.numbers, self.keep_ids = length, windows, numbers, keep_ids
        self.open: list[list] = []        # [tokens used, pieces]
        self.rows: list[tuple] = []

    def close(self, pieces: list[tuple], keep_ids: bool | None = None) -> None:
        sequence, offset = next(self.numbers), 0
        for doc, start, total, ids in pieces:
            data = ids.tobytes()
            self.rows.append((doc, start, len(ids), zlib.crc32(data), total, sequence, offset,
                              data if (self.keep_ids if keep_ids is None else keep_ids) else None))
            offset += len(ids)

    def add(self, doc: int | None, start: int, total: int, ids: np.ndarray) -> None:
        while len(ids) >= self.length:
            self.close([(doc, start, total, ids[:self.length])])
            start, ids = start + self.length, ids[self.length:]
        while len(ids):
            fits = [w for w in self.open if w[0] + len(ids) <= self.length]
            if fits:
                window, size = max(fits, key=lambda w: w[0]), len(ids)
            elif len(self.open) < self.most:
                window, size = [0, []], len(ids)
                self.open.append(window)
            else:
                window = max(self.open, key=lambda w: w[0])
                size = self.length - window[0]
                if size < LEAST_CUT:
                    size = 0
            if size:
                window[1].append((doc, start, total, ids[:size]))
                window[0] += size
                start, ids = start + size, ids[size:]
            if window[0] == self.length or not size:
                self.open.remove(window)
                self.close(window[1])

    def take(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 8, SCHEMA.types)], schema=SCHEMA)


def _numbers(part: int) -> Iterator[int]:
    """Sequence ids of a task: even ones, as each may get a merged sequence after it."""
    return count(part << 32, 2)


def _pack(rank_file: str, length: int, windows: int, keep_ids: bool):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        packer = Packer(length, windows, _numbers(part), keep_ids)

        def rows(left_over: bool) -> pa.RecordBatch:
            done = packer.take()
            return done.append_column("merge", pa.array([part // MERGED_TASKS if left_over else None] * len(done), pa.int32()))

        for batch in text_batches(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.array(token_ids(rank_file, text or "") + [END_OF_DOCUMENT], "<u4")
                packer.add(doc, 0, len(ids), ids)
            yield rows(False)
        for _, pieces in packer.open:
            packer.close(pieces, keep_ids=True)
        yield rows(True)
    return task


def _merge(length: int, keep_ids: bool):
    """Task function: joins open windows end to end and cuts them where a sequence is full."""
    def task(key: tuple, table: pa.Table) -> pa.Table:
        firsts: list[int] = []    # a sequence follows the open window that it starts in, and no other starts there
        packer = Packer(length, 0, (number + 1 for number in iter(firsts.pop, None)), keep_ids)
        window: list[tuple] = []
        used = 0
        for row in table.sort_by([("sequence_id", "ascending"), ("offset", "ascending")]).to_pylist():
            start, ids = row["start"], np.frombuffer(row["ids"], "<u4")
            while len(ids):
                piece = ids[:length - used]
                if not window:
                    firsts.append(row["sequence_id"])
                window.append((row["doc_id"], start, row["doc_tokens"], piece))
                start, ids, used = start + len(piece), ids[len(piece):], used + len(piece)
                if used == length:
                    packer.close(window)
                    window, used = [], 0
        if window:
            packer.close(window)
        return pa.Table.from_batches([packer.take()])
    return task


def pack_documents(docs: DataFrame, rank_file: str, length: int = LENGTH, windows: int = OPEN_WINDOWS,
                   keep_ids: bool = True) -> DataFrame:
    """Packs the token ids of all documents into sequences of at most ``length`` tokens.

    ``rank_file`` is a byte-level vocabulary as tokens and ranks, at the same
    path on every machine. A document is its text's ids and then id 1; a null
    or empty text is id 1 alone. Returns one row for each piece of a document:
    ``doc_id, start`` (its document's ids before it), ``length, ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens, sequence_id,
    offset`` (its place in the sequence) and ``ids`` (those bytes, or null
    without ``keep_ids``). Every id lies in exactly one piece. Rows that repeat
    a ``doc_id``, or have none, are packed like any others. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ensure_package_on_workers(spark)
    folder = run_folder(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(_pack(rank_file, length, windows, keep_ids), f"{PIECES}, merge int").write.parquet(folder)
    pieces = spark.read.schema(f"{PIECES}, merge int").parquet(folder)
    merged = pieces.filter("merge is not null").groupBy("merge").applyInArrow(_merge(length, keep_ids), PIECES)
    return pieces.filter("merge is null").drop("merge").unionByName(merged)


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document lies; ``tokenizers`` defaults to the folder in ``TOKENIZER_DIR``."""
    rank_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), rank_file, keep_ids=False).drop("ids")

"""Tokenize documents and pack them into fixed-length rows of token ids.

Documents longer than a row are cut into pieces without losing a token. Pieces are packed
longest first, each into the fullest row that still has room, which a segment tree over the
free capacities finds. Every row carries its padded ids, the cumulative lengths of its
segments and position ids that start anew at each segment, as attention kernels for packed
rows want them, and where each segment comes from.

Packing happens inside tasks, a bounded number of tokens at a time, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from flowrank.sources.tables import read_table

ROW_TOKENS = 2048
TOKENS_AT_ONCE = 2_000_000  # tokens packed together; bounds a task's memory
CACHED_PIECES = 500_000

#: How byte-level BPE cuts a text into pieces that are encoded one by one.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PACK_SCHEMA = ("n_tokens int, token_ids binary, position_ids binary, segment_ends array<int>, "
               "doc_ids array<long>, doc_starts array<int>")


class Tokenizer(dict):
    """Byte-level BPE from the bytes of a rank file. Maps pieces of text to their ids.

    Words recur, so the ids of pieces are kept, up to a bounded number of them.
    """

    def __init__(self, rank_file: bytes) -> None:
        super().__init__()
        ranks = {base64.b64decode(k): int(v) for k, v in map(bytes.split, rank_file.splitlines())}
        self.end = max(ranks.values()) + 1  # the free id after the vocabulary ends a document
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(SPLIT)

    def __missing__(self, piece: str) -> list[int]:
        ids = self.bpe.encode_ordinary(piece)
        if len(self) < CACHED_PIECES and len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, ended by the end id; a null text is an empty one."""
        ids = chain.from_iterable(map(self.__getitem__, self.split.findall(text or "")))
        return np.fromiter(chain(ids, (self.end,)), dtype=np.int32)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Best-fit-decreasing: the row of each piece, by its length (1 to ``capacity``).

    Leaf ``c`` of the segment tree counts the rows with ``c`` places free; the row to take is
    the first non-empty leaf at or after the piece's length. Equal lengths keep their order.
    """
    leaves = 1 << capacity.bit_length()
    tree = [0] * (2 * leaves)
    free: list[list[int]] = [[] for _ in range(capacity + 1)]

    def change(room: int, by: int) -> None:
        at = room + leaves
        while at:
            tree[at] += by
            at >>= 1

    def first_from(room: int) -> int:
        at = room + leaves
        if tree[at]:
            return room
        while at > 1 and not (at % 2 == 0 and tree[at + 1]):
            at >>= 1
        if at <= 1:
            return -1
        at += 1
        while at < leaves:
            at = 2 * at if tree[2 * at] else 2 * at + 1
        return at - leaves

    row, rows = np.empty(len(lengths), dtype=np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = first_from(need)
        if room < 0:
            row[i], room, rows = rows, capacity, rows + 1
        else:
            row[i] = free[room].pop()
            change(room, -1)
        if room > need:
            free[room - need].append(int(row[i]))
            change(room - need, 1)
    return row


def _pack(ids: list, docs: list[np.ndarray], capacity: int, end: int) -> Iterator[pa.RecordBatch]:
    pieces = [(i, s) for i, tokens in enumerate(docs) for s in range(0, len(tokens), capacity)]
    lengths = np.array([min(capacity, len(docs[i]) - s) for i, s in pieces], dtype=np.int64)
    row = best_fit(lengths, capacity)
    order = np.argsort(row, kind="stable")
    dtype, places = (np.dtype("<u2") if n <= 1 << 16 else np.dtype("<u4") for n in (end + 1, capacity))
    out: list[tuple] = []
    for members in np.split(order, np.flatnonzero(np.diff(row[order])) + 1):
        ends = np.concatenate(([0], np.cumsum(lengths[members])))
        tokens = np.full(capacity, end, dtype=dtype)
        tokens[:ends[-1]] = np.concatenate([docs[pieces[m][0]][pieces[m][1]:pieces[m][1] + lengths[m]] for m in members])
        resets = np.concatenate([np.arange(n) for n in (*lengths[members], capacity - ends[-1])]).astype(places)
        out.append((int(ends[-1]), tokens.tobytes(), resets.tobytes(), ends.tolist(),
                    [ids[pieces[m][0]] for m in members], [pieces[m][1] for m in members]))
    types = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
    names = [f.split()[0] for f in PACK_SCHEMA.split(", ")]
    for i in range(0, len(out), 500):
        columns = zip(*out[i:i + 500])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def packed_rows(docs: DataFrame, rank_file: str, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Pack all documents into rows of ``row_tokens`` ids.

    Returns per row: n_tokens in use; token_ids and position_ids, little-endian unsigned
    integers of 2 bytes, padded with the end id (ids have 4 bytes in vocabularies of more than
    65,536, and positions in rows of more than that);
    segment_ends, the cumulative segment lengths from 0; doc_ids, and doc_starts, the place of
    a segment in its document. Every document ends with the end id, so an empty or null text is
    that id alone. A repeated row is packed as often as it occurs.
    """
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(tokenizer.encode(text.as_py()))
                held += len(tokens[-1])
                if held >= TOKENS_AT_ONCE:
                    yield from _pack(ids, tokens, row_tokens, tokenizer.end)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from _pack(ids, tokens, row_tokens, tokenizer.end)

    return docs.select("doc_id", "text").mapInArrow(run, PACK_SCHEMA)


def default_rank_file() -> str:
    """The byte-level BPE rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packed_rows(read_table(spark, tables, "documents", ["doc_id", "text"]), default_rank_file())

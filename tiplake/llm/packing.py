"""Training sequences of a fixed length by harmonic packing.

A document's tokens fill whole sequences; what is left over belongs to the
class of its reciprocal share of a sequence: class ``j`` takes pieces of up to
``capacity // j`` tokens and puts exactly ``j`` of them into each sequence. So
no search for a fitting sequence is needed, and workers pack independently.
A rest that would leave much of its place empty is cut at the next class's
length. At its end a worker lays its unfinished sequences end to end.
"""

from __future__ import annotations

import base64
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])

#: How the byte-level vocabulary's words are found in a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def tokenizer(path: str):
    """Function from a text to its ids, for a file of byte-level BPE ranks.
    Tokens that the tokenizer file of the same name adds, such as
    ``<|endoftext|>``, have their own ids wherever a text contains them.

    A text that the fast encoder gives up on, such as one with a million spaces
    in a row, is encoded by the tokenizer file itself, which takes longer."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    named = path.removesuffix(".tiktoken") + ".json"
    with open(named, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
    slow = cache(partial(Tokenizer.from_file, named))

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # too long a run of one kind for its regular expression
            return slow().encode(text, add_special_tokens=False).ids
    return encode


def cut(tokens: int, capacity: int, slack: int) -> list[tuple[int, int]]:
    """``(length, class)`` of the pieces of a document. A piece leaves at most
    ``slack`` tokens of its place empty."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        share = capacity // rest
        length = rest
        if capacity // share - rest > slack:
            share += 1
            length = capacity // share
        pieces.append((length, share))
        rest -= length
    return pieces


class _Packer:
    def __init__(self, capacity: int, worker: int):
        self.capacity, self.next, self.open, self.rows = capacity, worker << 32, defaultdict(list), []

    def add(self, share: int, piece: tuple) -> None:
        self.open[share].append(piece)
        if len(self.open[share]) == share:
            self.close(self.open.pop(share))

    def close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), tokens, self.next, offset))
            offset += len(ids)
        self.next += 1

    def finish(self) -> None:
        """Lay unfinished sequences end to end, cutting pieces where one is full."""
        line, free = [], self.capacity
        for doc_id, start, ids, tokens in (piece for share in sorted(self.open) for piece in self.open[share]):
            while len(ids):
                line.append((doc_id, start, ids[:free], tokens))
                start, ids, free = start + len(line[-1][2]), ids[free:], free - len(line[-1][2])
                if not free:
                    self.close(line)
                    line, free = [], self.capacity
        if line:
            self.close(line)

    def batch(self) -> pa.RecordBatch:
        rows, self.rows = self.rows, []
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_ARROW)], schema=_ARROW)


def pack(docs: DataFrame, ranks_path: str, capacity: int = 1024, end_id: int = 0, slack: int = 8) -> DataFrame:
    """Pieces of ``docs (doc_id, text)`` and their places in sequences.

    Each document's ids are followed by ``end_id``. ``ids`` holds a piece's ids
    as little-endian unsigned 32-bit numbers, ``start`` the document's ids
    before it, ``offset`` the sequence's. A null text is an empty one and
    gives one piece with the end id. Repeated rows are packed each. Nothing is
    shuffled; a task that runs again gives the same sequences."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = tokenizer(ranks_path), _Packer(capacity, TaskContext.get().partitionId())
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids, start = np.array([*encode(text.as_py() or ""), end_id], "<u4"), 0
                for length, share in cut(len(ids), capacity, slack):
                    packer.add(share, (doc_id, start, ids[start:start + length].copy(), len(ids)))
                    start += length
                if len(packer.rows) >= 5_000:
                    yield packer.batch()
        packer.finish()
        yield packer.batch()
    return docs.select("doc_id", "text").mapInArrow(packed, PIECE_SCHEMA)

"""Pack token ids of documents into training sequences of a fixed length.

Documents are placed one by one, in the order in which a task reads them, by the
sum-of-squares rule: of all fill levels that have an open sequence with enough
room, and an empty sequence, take the one after which the squared numbers of
open sequences at each level add up to the least. A level array holds those
numbers. The rule keeps levels varied, so later documents find a fit.

A document longer than a sequence first fills whole sequences, and only its rest
is placed. At the end of a task the sequences left with much room are unpacked
and their documents laid end to end and cut at full length; what is left after
that is cut into powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meadow.llm.tokens import broadcast_vocabulary, encoder

# Open sequences with at least this share of room are packed again at the end of a task.
ROOM = 1 / 64

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
     ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())]
)
PIECES_PER_BATCH = 2000


class Packer:
    """Places documents into sequences of ``length`` ids; yields (document, start, ids, size, sequence, offset).

    ``document`` is whatever the caller passes in; ``size`` is the whole document's number of ids.
    """

    def __init__(self, length: int):
        self.length = length
        # Number of open sequences at each fill level; level 0 and a full sequence cost nothing.
        self.levels = np.zeros(length + 1, dtype=np.int64)
        self.open: dict[int, list[list]] = {}
        self.sequences = 0

    def new_sequence(self) -> int:
        self.sequences += 1
        return self.sequences - 1

    def best_level(self, size: int) -> int:
        """The fill level to place ``size`` ids at; 0 opens a sequence."""
        last = self.length - size
        # A move from level h to h + size changes the sum of squares by 2 (N[h + size] - N[h]) + 2,
        # opening a sequence by 2 N[size] + 1, and filling one up by 1 - 2 N[h].
        change = 2 * (self.levels[size:] - self.levels[: last + 1]) + 2
        change[last] = 1 - 2 * self.levels[last]
        change[0] = 2 * self.levels[size] + 1 if size < self.length else 0
        change[1:][self.levels[1 : last + 1] == 0] = np.iinfo(np.int64).max
        # Of equal changes take the fullest level.
        return last - int(np.argmin(change[::-1]))

    def add(self, document, ids: np.ndarray) -> Iterator[tuple]:
        size = len(ids)
        whole = size - size % self.length
        for start in range(0, whole, self.length):
            yield document, start, ids[start : start + self.length], size, self.new_sequence(), 0
        rest = size - whole
        if not rest:
            return
        level = self.best_level(rest)
        held = self.open[level].pop() if level else []
        held.append((document, whole, ids[whole:], size))
        if level:
            self.levels[level] -= 1
        if level + rest == self.length:
            yield from self.close(held)
        else:
            self.levels[level + rest] += 1
            self.open.setdefault(level + rest, []).append(held)

    def close(self, held: list) -> Iterator[tuple]:
        sequence, offset = self.new_sequence(), 0
        for document, start, ids, size in held:
            yield document, start, ids, size, sequence, offset
            offset += len(ids)

    def finish(self) -> Iterator[tuple]:
        """Close the sequences that are nearly full and pack the others end to end."""
        loose = []
        for level, sequences in sorted(self.open.items()):
            for held in sequences:
                if self.length - level < self.length * ROOM:
                    yield from self.close(held)
                else:
                    loose.extend(held)
        left = sum(len(ids) for _, _, ids, _ in loose)
        sequence, offset, room = -1, 0, 0
        for document, start, ids, size in loose:
            while len(ids):
                if not room:
                    sequence, offset = self.new_sequence(), 0
                    # A full sequence, or the largest power of two that what is left can fill.
                    room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
                    left -= room
                taken, ids = ids[:room], ids[room:]
                yield document, start, taken, size, sequence, offset
                start, offset, room = start + len(taken), offset + len(taken), room - len(taken)
        self.open.clear()
        self.levels[:] = 0


def pack_documents(docs: DataFrame, length: int = 2048, end_id: int | None = 1, vocabulary_path: str | None = None) -> DataFrame:
    """Encode whole texts and pack them into sequences of at most ``length`` ids.

    One row per piece: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and
    ``ids`` as little-endian unsigned 32-bit integers. ``end_id`` is appended to each
    document if given; a null text counts as empty. A document without ids has no
    row. Rows with a null or repeated ``doc_id`` are packed like any other.

    Tasks pack what they read on their own, without a shuffle; a task that is run
    again after a failure gives its sequences the same ids.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    end = np.array([] if end_id is None else [end_id], dtype="<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode
        first = TaskContext.get().partitionId() << 36
        packer, rows = Packer(length), []

        def ready(least: int) -> Iterator[pa.RecordBatch]:
            if len(rows) > least:
                yield pa.RecordBatch.from_pylist(
                    [
                        {"doc_id": document, "start": start, "length": len(ids), "doc_tokens": size,
                         "sequence_id": first + sequence, "offset": offset, "ids": ids.tobytes()}
                        for document, start, ids, size, sequence, offset in rows
                    ],
                    PIECES,
                )
                rows.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.concatenate([np.frombuffer(encode(text.as_py() or ""), "<u4"), end])
                rows.extend(packer.add(doc_id.as_py(), ids))
                yield from ready(PIECES_PER_BATCH)
        rows.extend(packer.finish())
        yield from ready(0)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )

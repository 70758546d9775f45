"""Packed token-id matrices for training, filled best fit decreasing.

A segment tree over the free room of open sequences finds the fullest one that
still takes a piece. Overlong documents are cut without loss; each sequence comes
with its ids, where its segments end, and positions that restart with each segment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.rows import stored
from quarry.llm.tokens import TextTokenizer, cut, tokenizer_definition
from quarry.session import read_table


class Rooms:
    """A segment tree of how many open sequences have each free room."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.width)

    def add(self, room: int, change: int) -> None:
        node = room + self.width
        while node:
            self.counts[node] += change
            node //= 2

    def least(self, room: int) -> int | None:
        """The smallest free room of at least ``room`` that a sequence has."""
        node = room + self.width
        if self.counts[node]:
            return room
        while node > 1:
            if node % 2 == 0 and self.counts[node + 1]:
                node += 1
                while node < self.width:
                    node = 2 * node if self.counts[2 * node] else 2 * node + 1
                return node - self.width
            node //= 2
        return None


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """The pieces of each sequence, the longest pieces placed first, each where least room stays."""
    rooms, open_with, sequences = Rooms(capacity), defaultdict(list), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room = rooms.least(need)
        if room is None:
            room, place = capacity, len(sequences)
            sequences.append([])
        else:
            place = open_with[room].pop()
            rooms.add(room, -1)
        sequences[place].append(i)
        if room > need:
            open_with[room - need].append(place)
            rooms.add(room - need, 1)
    return sequences


def packed_matrices(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    pad_id: int = 0,
    tokenizer: str | None = None,
    id_col: str = "doc_id",
    most_tokens: int = 8_000_000,
    binary: str | None = None,
) -> DataFrame:
    """One row per sequence of ``capacity`` ids.

    ``input_ids`` and ``position_ids`` have ``capacity`` values (``pad_id`` and 0
    behind the last segment); with ``binary``, a numpy type such as ``<u2``, they are
    the bytes of such values instead of arrays. ``cu_seqlens`` starts at 0 and gives each segment's
    end; ``doc_ids`` and ``starts`` tell which document a segment is from and how
    many of its ids come before. A null text counts as empty, so its row has the
    end id alone. Each input partition is packed where it is read, without a
    shuffle, ``most_tokens`` at a time. Other columns aren't read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    kind = docs.schema[id_col].dataType.simpleString()

    def filled(pieces: list[np.ndarray], ids: pa.Array, starts: np.ndarray, first: int) -> pa.RecordBatch:
        lengths = np.array([len(p) for p in pieces])
        sequences = best_fit(lengths, capacity)
        order = np.array([i for s in sequences for i in s])
        segments = np.array([len(s) for s in sequences])
        matrix = np.full((len(sequences), capacity), pad_id, np.int32)
        positions = np.zeros((len(sequences), capacity), np.int32)
        ends = []
        for n, members in enumerate(sequences):
            ends.append(np.concatenate([[0], np.cumsum(lengths[members])]).astype(np.int32))
            matrix[n, : ends[-1][-1]] = np.concatenate([pieces[i] for i in members])
            positions[n, : ends[-1][-1]] = np.concatenate([np.arange(lengths[i]) for i in members])
        listed = lambda values, sizes: pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), values)

        def rows(values: np.ndarray) -> pa.Array:
            if not binary:
                return listed(pa.array(values.ravel()), np.full(len(values), capacity))
            if values.max(initial=0) > np.iinfo(binary).max:
                raise ValueError(f"{values.max()} doesn't fit {binary}")
            data = values.astype(binary)
            ends = np.arange(len(values) + 1, dtype=np.int64) * capacity * data.itemsize
            return pa.Array.from_buffers(pa.large_binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())

        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.arange(first, first + len(sequences))),
                rows(matrix),
                rows(positions),
                listed(pa.array(np.concatenate(ends)), segments + 1),
                listed(ids.take(pa.array(order)), segments),
                listed(pa.array(starts[order]), segments),
            ],
            ["sequence_id", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "starts"],
        )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextTokenizer(definition.value)
        first = TaskContext.get().partitionId() << 32
        pieces, ids, starts, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            return filled(pieces, pa.concat_arrays(ids), np.array(starts, np.int64), first)

        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                found = np.frombuffer(encoder.encode(text or "") + int(end_id).to_bytes(4, "little"), "<i4")
                for start, length in cut(len(found), capacity):
                    pieces.append(found[start : start + length])
                    ids.append(batch[id_col].slice(row, 1))
                    starts.append(start)
                held += len(found)
                if held >= most_tokens:
                    out = flush()
                    yield from (out.slice(i, 2048) for i in range(0, len(out), 2048))
                    first += len(out)
                    pieces, ids, starts, held = [], [], [], 0
        if pieces:
            out = flush()
            yield from (out.slice(i, 2048) for i in range(0, len(out), 2048))

    values = "binary" if binary else "array<int>"
    return docs.select(F.col(id_col), F.col("text")).mapInArrow(
        pack,
        f"sequence_id long, input_ids {values}, position_ids {values}, cu_seqlens array<int>, "
        f"doc_ids array<{kind}>, starts array<long>",
    )


def document_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed matrices of 1024 ids a row, written by the tasks that pack them and read back.

    Ids and positions are rows of 16-bit unsigned little-endian numbers.
    """
    return stored(packed_matrices(read_table(spark, tables_dir, "documents"), binary="<u2"), "token-matrices")

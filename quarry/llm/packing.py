"""Packing documents into fixed-length sequences by swap-based local search.

Each task packs a bounded number of pieces. Best fit gives a first packing;
then underfull bins exchange pieces one for one, two for one, or move them, and
every step raises the sum of squared fills. Mass gathers in full bins until
others are empty and go.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import TextTokenizer, cut, tokenizer_definition
from quarry.session import cut_lineage, read_table


def fewest(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the number of bins: pieces over half a bin never meet, smaller ones fill their gaps."""
    counts = np.bincount(lengths, minlength=capacity + 1)
    mass = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(counts)])
    half = capacity // 2
    best = -(-int(mass[-1]) // capacity)
    for least in range(1, half + 1):  # pieces shorter than this are left out
        alone = number[-1] - number[capacity - least + 1]
        shared = number[capacity - least + 1] - number[half + 1]
        gaps = shared * capacity - (mass[capacity - least + 1] - mass[half + 1])
        rest = mass[half + 1] - mass[least] - gaps
        best = max(best, int(alone + shared + max(0, -(-int(rest) // capacity))))
    return best


class Bins:
    """Bins of piece numbers, findable by free room and by what they could give away."""

    def __init__(self, lengths: np.ndarray, capacity: int):
        self.lengths, self.capacity = lengths.tolist(), capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        roomy, rooms = defaultdict(list), 0  # bins by free room; bit r of rooms: some bin has room r
        for i in np.argsort(-lengths, kind="stable").tolist():
            need = self.lengths[i]
            fits = rooms >> need
            if fits:
                room = need + (fits & -fits).bit_length() - 1
                b = roomy[room].pop()
                if not roomy[room]:
                    rooms ^= 1 << room
                self.items[b].append(i)
                self.free[b] = room - need
            else:
                b = len(self.items)
                self.items.append([i])
                self.free.append(capacity - need)
            if self.free[b]:
                roomy[self.free[b]].append(b)
                rooms |= 1 << self.free[b]

    def offers(self, b: int) -> dict[int, tuple[int, ...]]:
        """What bin ``b`` can give: nothing, one piece or two, by total length."""
        one = {self.lengths[i]: (i,) for i in self.items[b]}
        two = {self.lengths[i] + self.lengths[j]: (i, j) for i, j in combinations(self.items[b], 2)}
        return {0: ()} | two | one

    def search(self, bound: int) -> None:
        """Pass pieces on, from the emptiest bins to fuller ones, until ``bound`` bins are left or no exchange helps."""
        used, exchanged = sum(map(bool, self.items)), True
        while used > bound and exchanged:
            exchanged = False
            under = [b for b, f in enumerate(self.free) if f and self.items[b]]
            holders: dict[int, set[int]] = defaultdict(set)  # by the length that a bin can give
            most = np.full(self.capacity + 1, -1)  # the largest free room of a holder

            def index(b: int, put: bool, holders=holders, most=most) -> None:
                for total in self.offers(b):
                    (holders[total].add if put else holders[total].discard)(b)
                    if put:
                        most[total] = max(most[total], self.free[b])
                    elif most[total] == self.free[b]:
                        most[total] = max((self.free[x] for x in holders[total]), default=-1)

            for b in under:
                index(b, True)
            for donor in sorted(under, key=lambda b: -self.free[b]):
                index(donor, False)
                while self.items[donor] and self._pass_on(donor, holders, most, index):
                    exchanged = True
                if not self.items[donor]:  # other donors take nothing from fuller bins, so they stay out of this pass
                    used -= 1
                    if used <= bound:
                        return

    def _pass_on(self, donor: int, holders, most, index) -> bool:
        """One exchange that moves as much length as possible out of ``donor`` into a fuller bin."""
        fill = self.capacity - self.free[donor]
        best = (0, 0, 0)
        for total in self.offers(donor):
            gain = total - np.arange(total)
            fits = np.flatnonzero(most[:total] >= gain)
            if len(fits) and total - fits[0] > best[0]:
                best = (total - int(fits[0]), total, int(fits[0]))
        moved, given, taken = best
        if not moved:
            return False
        into = next(b for b in holders[taken] if self.free[b] == most[taken])
        if self.capacity - self.free[into] + moved <= fill:  # squared fill wouldn't rise
            return False
        out, back = self.offers(donor)[given], self.offers(into)[taken]
        index(into, False)
        self.items[donor] = [i for i in self.items[donor] if i not in out] + list(back)
        self.items[into] = [i for i in self.items[into] if i not in back] + list(out)
        self.free[donor] += moved
        self.free[into] -= moved
        if self.free[into]:
            index(into, True)
        return True


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """``(bin, offset)`` of each piece; bins are numbered from 0 and pieces stand gapless in them."""
    bins = Bins(lengths, capacity)
    bins.search(fewest(lengths, capacity))
    place, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for number, items in enumerate(x for x in bins.items if x):
        at = 0
        for i in items:
            place[i], offset[i] = number, at
            at += bins.lengths[i]
    return place, offset


def token_pieces(
    docs: DataFrame, capacity: int = 1024, end_id: int = 2, tokenizer: str | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each text's ids and ``end_id``, cut where longer than a sequence.

    A null text counts as empty and yields the end id alone. Other columns of ``docs`` are not read.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = int(end_id).to_bytes(4, "little")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextTokenizer(definition.value)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"].to_pylist()):
                ids = encoder.encode(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((row, piece, start, length, crc32(ids[4 * start : 4 * (start + length)])))
            row, piece, *numbers = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch[id_col].take(pa.array(row)), pa.array(piece.astype(np.int32)), *map(pa.array, numbers)],
                [id_col, "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col("text")).mapInArrow(
        pieces, f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long"
    )


def pack_pieces(pieces: DataFrame, capacity: int = 1024, pieces_per_task: int = 16_384) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every row needs a ``length`` from 1 to ``capacity``.

    Rows are dealt evenly, whatever their keys, so each task packs about
    ``pieces_per_task`` of them; tasks number their sequences apart. A task packs
    its rows in a fixed order, so one that is repeated finds the same places.
    """
    pieces = cut_lineage(pieces)
    tasks = max(1, -(-pieces.count() // pieces_per_task))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := list(batches):
            table = pa.Table.from_batches(rows)
            place, offset = pack(table["length"].to_numpy(), capacity)
            place += TaskContext.get().partitionId() << 32
            yield from table.append_column("sequence_id", [place]).append_column("offset", [offset]).to_batches()

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return pieces.repartition(tasks).sortWithinPartitions("length", *pieces.columns).mapInArrow(packed, f"{columns}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens; one row per piece."""
    return pack_pieces(token_pieces(read_table(spark, tables_dir, "documents")))

"""Which token ids of two tokenizers stand for the same text, from an inverted index of id pairs.

Both token sequences of a document cover the same bytes. Every pair of ids whose
tokens overlap has a posting: compressed bitmaps of the documents where it does.
Merging a pair's bitmaps counts its documents over the corpus, and the same
postings then carry those counts back to the documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quarry.llm.rows import stored
from quarry.llm.tokens import TextTokenizer, tokenizer_definition
from quarry.session import read_table

PIECE_FILE = "piece_bpe_32k.model"

#: Documents in a block, so that a place in it takes 16 bits.
MOST_PLACES = 1 << 16


def piece_model(path: str | None = None) -> bytes:
    """The bytes of a sentencepiece model; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


class Decimals:
    """Writes many ids as decimal numbers, each followed by one separator."""

    def __init__(self, most: int):
        names = [str(i).encode() for i in range(most)]
        self.sizes = np.array([len(n) for n in names], np.int64)
        self.digits = np.array(names, f"S{len(names[-1]) + 1}").view(np.uint8).reshape(most, -1)

    def write(self, ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text's bytes, and where each id's part ends."""
        rows, sizes = self.digits.take(ids, axis=0), self.sizes.take(ids)
        rows[np.arange(len(ids)), sizes] = separators
        return rows[np.arange(rows.shape[1]) <= sizes[:, None]], np.cumsum(sizes + 1)


@dataclass
class Aligned:
    """What the documents of one call have in common: counts per document, and id pairs with places and link counts."""

    counts: np.ndarray  # rows n_a, n_b, n_groups, n_links
    hashes: list[str]
    keys: np.ndarray  # pair << 16 | place, sorted
    times: np.ndarray


class Aligner:
    """Tokenizes texts both ways and links the tokens that share bytes."""

    def __init__(self, definition: str, model: bytes):
        self.first = TextTokenizer(definition).plain
        self.second = SentencePieceProcessor(model_proto=model)
        bytes_a = [self.first.decode_single_token_bytes(i) for i in range(self.first.max_token_value + 1)]
        pieces = [(i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size())]
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces
        ]
        self.sizes_a, self.sizes_b = (np.array([len(t) for t in known]) for known in (bytes_a, self.bytes_b))
        self.decimals = Decimals(max(len(bytes_a), len(pieces)))

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none if the text is null or empty or either one doesn't keep its bytes."""
        if text:
            whole = f" {text}".encode()
            a, b = self.first.encode_to_numpy(f" {text}"), self.second.encode(text)
            if b"".join(map(self.bytes_b.__getitem__, b)) == whole and self.sizes_a[a].sum() == len(whole):
                return a.astype(np.int64), np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, texts: list[str | None], first_place: int = 0) -> Aligned:
        """Links of all texts, whose places count from ``first_place``."""
        found = [self.tokens(t) for t in texts]
        n_a, n_b = (np.array([len(f[side]) for f in found], np.int64) for side in (0, 1))
        a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        under = np.searchsorted(ends_b, ends_a)  # the B token under each A token's last byte
        last_a = np.flatnonzero(ends_b[under] == ends_a)  # the last tokens of each group
        last_b = under[last_a]
        text_a = np.repeat(np.arange(len(texts)), n_a)
        n_groups = np.bincount(text_a[last_a], minlength=len(texts))

        # An A and a B token overlap once for each place where either ends.
        inner = np.ones(len(b), bool)
        inner[last_b] = False
        inner = np.flatnonzero(inner)
        over = np.searchsorted(ends_a, ends_b[inner])
        pairs = np.concatenate([a * len(self.sizes_b) + b[under], a[over] * len(self.sizes_b) + b[inner]])
        keys = np.sort(pairs << 16 | (np.concatenate([text_a, text_a[over]]) + first_place))
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        hashes = self._hashes(a, b, last_a, last_b, n_a + n_b)
        counts = np.array([n_a, n_b, n_groups, n_a + n_b - n_groups])
        return Aligned(counts, hashes, keys[starts], np.diff(starts, append=len(keys)))

    def _hashes(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, n: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written ``a1,a2|b1;a3|b2,b3``."""
        groups = np.arange(len(last_a))
        group_a = np.repeat(groups, np.diff(last_a, prepend=-1))
        group_b = np.repeat(groups, np.diff(last_b, prepend=-1))
        place_a = np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]
        place_b = np.arange(len(b)) + (last_a + 1)[group_b]
        ids, separators = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
        ids[place_a], ids[place_b] = a, b
        separators[place_a[last_a]], separators[place_b[last_b]] = ord("|"), ord(";")
        written, ends = self.decimals.write(ids, separators)
        stops = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(n)])].tolist()
        return [sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(stops, stops[1:], strict=False)]


def bitmaps(rows: np.ndarray, places: np.ndarray, n_places: int) -> Iterator[tuple[bool, np.ndarray, np.ndarray, pa.Array]]:
    """``(dense, row, count, bitmap)`` of the sorted ``(row, place)`` pairs.

    A row's bitmap is a list of 16-bit places where that is shorter, else one bit for each of ``n_places``.
    """
    found, starts, counts = np.unique(rows, return_index=True, return_counts=True)
    size = -(-n_places // 8)
    for dense in (False, True):
        chosen = np.flatnonzero((2 * counts > size) == dense)
        if not len(chosen):
            continue
        each = np.repeat(np.arange(len(chosen)), counts[chosen])
        members = places[np.arange(len(each)) + np.repeat(starts[chosen] - np.cumsum(counts[chosen]) + counts[chosen], counts[chosen])]
        if dense:
            bits = np.zeros((len(chosen), 8 * size), bool)
            bits[each, members] = True
            data, ends = np.packbits(bits, axis=1), np.arange(len(chosen) + 1) * size
        else:
            data, ends = members.astype("<u2"), np.concatenate([[0], 2 * np.cumsum(counts[chosen])])
        data = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        yield dense, found[chosen], counts[chosen], data


def members(bitmap: pa.Array, dense: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(row, place)`` of all bits that are set in ``bitmaps`` of one kind."""
    offsets = np.frombuffer(bitmap.buffers()[1], np.int32)[bitmap.offset : bitmap.offset + len(bitmap) + 1]
    data = np.frombuffer(bitmap.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    if not dense:
        return np.repeat(np.arange(len(bitmap)), np.diff(offsets) // 2), data.view("<u2").astype(np.int64)
    return np.nonzero(np.unpackbits(data.reshape(len(bitmap), -1), axis=1))


def aligned_documents(
    docs: DataFrame,
    definition: str | None = None,
    model: str | None = None,
    id_col: str = "doc_id",
    most_links: int = 4_000_000,
    most_characters: int = 1_000_000,
) -> DataFrame:
    """Rows of two kinds: documents with their counts, and postings of id pairs.

    A document row has its ``block`` and ``place`` there, ``n_a``, ``n_b``,
    ``n_groups``, ``n_links`` and ``groups_sha256``. A posting has an id ``pair``
    (``a * size of B's vocabulary + b``), the ``block``, a bitmap of ``places`` and a
    ``weight``. Weight 0 marks all documents that hold the pair linked. The others
    are multiplicity planes: a document's link count is the sum of the weights of
    the planes that hold it.

    A block has about ``most_links`` distinct pairs and documents; texts are
    tokenized ``most_characters`` at a time, but never cut.
    """
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((tokenizer_definition(definition), piece_model(model)))
    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"block long, place int, id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pair long, weight long, n long, dense boolean, places binary"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    kinds = {"place": pa.int32(), "groups_sha256": pa.string(), "dense": pa.bool_(), "places": pa.binary()}

    def batch(size: int, **columns: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns.get(c, pa.nulls(size, kinds.get(c, pa.int64()))) for c in names], names)

    def postings(block: int, held: list[Aligned], n_places: int, no_ids: pa.Array) -> Iterator[pa.RecordBatch]:
        keys, times = np.concatenate([h.keys for h in held]), np.concatenate([h.times for h in held])
        order = np.argsort(keys, kind="stable")
        keys, times = keys[order], times[order]
        planes = [(0, np.ones(len(keys), bool))]
        planes += [(1 << bit, times >> bit & 1 == 1) for bit in range(int(times.max(initial=0)).bit_length())]
        for weight, chosen in planes:
            for dense, pair, n, places in bitmaps(keys[chosen] >> 16, keys[chosen] & (MOST_PLACES - 1), n_places):
                size = len(pair)
                found = batch(
                    size,
                    block=pa.array(np.full(size, block)),
                    id=no_ids.take(pa.nulls(size, pa.int64())),
                    pair=pa.array(pair),
                    weight=pa.array(np.full(size, weight)),
                    n=pa.array(n),
                    dense=pa.array(np.full(size, dense)),
                    places=places,
                )
                yield from (found.slice(i, 50_000) for i in range(0, size, 50_000))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        block, held, places = TaskContext.get().partitionId() << 32, [], 0
        for given in batches:
            texts, no_ids, start = given["text"].to_pylist(), given[id_col].slice(0, 0), 0
            while start < len(texts):
                stop, size = start, 0
                while stop < len(texts) and size < most_characters and places + stop - start < MOST_PLACES:
                    size, stop = size + len(texts[stop] or ""), stop + 1
                found = aligner.align(texts[start:stop], places)
                n_a, n_b, n_groups, n_links = map(pa.array, found.counts)
                yield batch(
                    stop - start,
                    block=pa.array(np.full(stop - start, block)),
                    place=pa.array(np.arange(places, places + stop - start, dtype=np.int32)),
                    id=given[id_col].slice(start, stop - start),
                    n_a=n_a,
                    n_b=n_b,
                    n_groups=n_groups,
                    n_links=n_links,
                    groups_sha256=pa.array(found.hashes),
                )
                held.append(found)
                places, start = places + stop - start, stop
                if places == MOST_PLACES or sum(len(h.keys) for h in held) >= most_links:
                    yield from postings(block, held, places, no_ids)
                    block, held, places = block + 1, [], 0
        if held:
            yield from postings(block, held, places, no_ids)

    return docs.select(id_col, "text").mapInArrow(index, schema)


def pair_counts(postings: DataFrame, n_pieces: int, spans: int = 1) -> DataFrame:
    """``(pair, span, documents, best)`` over the corpus, for every span of blocks where the pair occurs.

    Blocks hold different documents, so the merged bitmap of a pair has as many bits
    as its parts together. ``best`` tells whether no other pair of its first id is in more documents.
    """
    span = F.pmod(F.xxhash64("block"), F.lit(spans)).alias("span")
    parts = postings.where("weight = 0").groupBy("pair", span).agg(F.sum("n").alias("n"))
    merged = parts.groupBy("pair").agg(F.sum("n").alias("documents"), F.collect_list("span").alias("spans"))
    first = Window.partitionBy(F.expr(f"pair div {n_pieces}"))
    best = F.col("documents") == F.max("documents").over(first)
    return merged.withColumn("best", best).select("pair", F.explode("spans").alias("span"), "documents", "best")


def align_tokenizers(docs: DataFrame, definition: str | None = None, model: str | None = None, id_col: str = "doc_id") -> DataFrame:
    """Per document, how its tokens of two tokenizers match, and how common its id pairs are.

    ``n_best`` counts the links whose pair is in the most documents of all with its
    first id, ties included; ``count_sum`` adds up the pairs' document counts over
    all links. Null and empty texts, and those that a tokenizer doesn't reproduce,
    have zeros and an empty ``groups_sha256``. Each row counts as a document,
    repeated or null ids too; other columns aren't read.
    """
    found = stored(aligned_documents(docs, definition, model, id_col), "token-links")
    postings, documents = found.where("pair is not null"), found.where("pair is null")
    n_pieces = SentencePieceProcessor(model_proto=piece_model(model)).get_piece_size()
    spans = 1 + documents.select("block").distinct().count() // 1024
    counts = pair_counts(postings, n_pieces, spans)
    span = F.pmod(F.xxhash64("block"), F.lit(spans)).alias("span")
    weighed = postings.where("weight > 0").select("pair", span, "block", "weight", "dense", "places").join(counts, ["pair", "span"])

    def scores(table: pa.Table) -> pa.Table:
        best, total = np.zeros(MOST_PLACES, np.int64), np.zeros(MOST_PLACES, np.int64)
        kinds = table["dense"].to_numpy()
        for dense in (False, True):
            part = table.filter(pa.array(kinds == dense)).combine_chunks()
            if len(part):
                row, place = members(part["places"].combine_chunks(), dense)
                weight = part["weight"].to_numpy()
                np.add.at(best, place, (weight * part["best"].to_numpy())[row])
                np.add.at(total, place, (weight * part["documents"].to_numpy())[row])
        places = np.flatnonzero(total)
        block = np.full(len(places), table["block"][0].as_py())
        return pa.table({"block": block, "place": places.astype(np.int32), "n_best": best[places], "count_sum": total[places]})

    returned = weighed.select("block", "weight", "dense", "places", "documents", "best").groupBy("block")
    returned = returned.applyInArrow(scores, "block long, place int, n_best long, count_sum long")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return documents.join(returned, ["block", "place"], "left").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )


def aligned_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents under a byte-level and a sentencepiece tokenizer."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))

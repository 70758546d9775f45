"""Token alignment against a plain two-pointer version. All texts are made up for the tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quarry.llm.alignment import align_tokenizers, aligned_documents, bitmaps, members, pair_counts

SCHEMA = "doc_id long, text string, n_a string, place string"


def bytes_of_levels() -> dict[str, int]:
    """The byte behind each character of a byte-level token."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_links(text, first, second, levels):
    """``(n_a, n_b, groups, links)`` of one text, or None without tokens."""
    if not text:
        return None
    found = first.encode(f" {text}", add_special_tokens=False)
    a = [(i, len(t)) for i, t in zip(found.ids, found.tokens, strict=True)]
    b, whole = [], b""
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        raw = bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()
        b.append((i, len(raw)))
        whole += raw
    if whole != f" {text}".encode() or bytes(levels[c] for t in found.tokens for c in t) != whole:
        return None
    links, groups, x, y, end_a, end_b = Counter(), [([a[0][0]], [b[0][0]])], 0, 0, a[0][1], b[0][1]
    while True:
        links[a[x][0], b[y][0]] += 1
        next_a, next_b = end_a <= end_b, end_b <= end_a
        x, y = x + next_a, y + next_b
        if x == len(a):
            return len(a), len(b), groups, links
        if next_a and next_b:
            groups.append(([], []))
        if next_a:
            end_a += a[x][1]
            groups[-1][0].append(a[x][0])
        if next_b:
            end_b += b[y][1]
            groups[-1][1].append(b[y][0])


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(2)
    words = ["straße", "the", "tokenization", "日本語", "a\tb", "  ", "\n\n", "12345", "naïve", "😀", "it's", "<s>", "<|endoftext|>", "\x00"]
    drawn = [" ".join(draw.choices(words, k=draw.randrange(1, 80))) for _ in range(150)]
    return [*drawn, drawn[0], drawn[0], "", None, " ", "▁ has a piece's own space sign", "x" * 3000, "word " * 30_000]


def test_counts_equal_a_plain_alignment(spark, texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    levels = bytes_of_levels()
    plain = [plain_links(t, first, second, levels) for t in texts]
    documents = Counter(pair for p in plain if p for pair in p[3])
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    wanted = {}
    for i, p in enumerate(plain):
        wanted[i] = (0, 0, 0, 0, 0, 0, "")
        if p:
            listed = ";".join("|".join(",".join(map(str, side)) for side in group) for group in p[2])
            best = sum(n for pair, n in p[3].items() if documents[pair] == most[pair[0]])
            total = sum(n * documents[pair] for pair, n in p[3].items())
            wanted[i] = (p[0], p[1], len(p[2]), sum(p[3].values()), best, total, sha256(listed.encode()).hexdigest())
    table = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    found = {r[0]: tuple(r)[1:] for r in align_tokenizers(table).collect()}
    assert found == wanted
    assert wanted[texts.index("▁ has a piece's own space sign")][-1] == ""


def test_small_blocks_and_spans_change_no_count(spark, texts):
    table = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA).coalesce(1)
    results = []
    for links, spans in ((4_000_000, 1), (200, 7)):
        postings = aligned_documents(table, most_links=links, most_characters=500).where("pair is not null")
        counts = pair_counts(postings, 32_000, spans).select("pair", "documents", "best").distinct()
        results.append(sorted(map(tuple, counts.collect())))
    assert results[0] == results[1]


def test_empty_table(spark):
    assert align_tokenizers(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bitmaps_round_trip():
    draw = np.random.default_rng(4)
    wanted = sorted({(int(r), int(p)) for r, p in zip(draw.zipf(1.3, 9000) % 50, draw.integers(0, 1000, 9000), strict=True)})
    rows, places = np.array(wanted).T
    found, kinds = [], set()
    for dense, row, n, data in bitmaps(rows, places, 1000):
        kinds.add(dense)
        for part in (slice(0, 2), slice(2, None)):
            at, place = members(data[part], dense)
            assert np.bincount(at, minlength=len(n[part])).tolist() == n[part].tolist()
            found += zip(row[part][at].tolist(), place.tolist(), strict=True)
    assert sorted(found) == wanted and kinds == {False, True}

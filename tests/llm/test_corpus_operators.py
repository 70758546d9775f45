"""The corpus operators against brute force, round trips and odd rows. All texts here are made up for the tests."""

import gzip
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import languages, licenses, matrices, mixing, packing, quality, sharding, similarity, vectors, warc
from quarry.llm.tokens import TextTokenizer, tokenizer_definition

SCHEMA = "doc_id long, text string, lang string, source string, row string"


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(draw.choices(words, k=draw.randrange(3, 900))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " more", "", None, "one", "  \n ", "x " * 5000]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    rows += [(3, texts[3], None, "s0", None), (None, "a null id", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_token_ids_equal_the_tokenizers(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, fast = Tokenizer.from_file(path), TextTokenizer(tokenizer_definition())
    for text in ["", " a  b\n\nc", "it's 12 ünï 日本\x85x\x1cy", "a<|endoftext|>b", "\t \r\n"]:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_local_search_beats_best_fit_and_keeps_every_piece():
    lengths = np.random.default_rng(1).integers(200, 500, 500)
    place, offset = packing.pack(lengths, 1024)
    assert place.max() + 1 < len(packing.Bins(lengths, 1024).items)
    assert place.max() + 1 >= packing.fewest(lengths, 1024)
    for b in range(place.max() + 1):
        at = np.argsort(offset[place == b])
        assert offset[place == b][at].tolist() == [0, *np.cumsum(lengths[place == b][at])[:-1]]
        assert lengths[place == b].sum() <= 1024


def test_packed_pieces_cover_each_document(docs, none):
    rows = packing.pack_pieces(packing.token_pieces(docs)).toPandas()
    for _, pieces in rows.dropna(subset="doc_id").query("doc_id != 3").groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        assert pieces["start"].tolist() == [0, *pieces["length"].cumsum()[:-1]]
        assert (pieces["length"].iloc[1:] == 1024).all()
    assert packing.pack_pieces(packing.token_pieces(none)).count() == 0


def test_packing_does_not_depend_on_the_order_of_rows(docs):
    places = []
    for order in ("doc_id", F.desc("doc_id")):
        pieces = packing.token_pieces(docs.where("doc_id <> 3").orderBy(order))
        places.append({r[:2]: r[5:] for r in packing.pack_pieces(pieces, pieces_per_task=10**6).collect()})
    assert places[0] == places[1]


def test_matrices_give_the_ids_back(docs, none):
    fast = TextTokenizer(tokenizer_definition())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    found = {}
    for r in matrices.packed_matrices(docs).collect():
        assert len(r.input_ids) == len(r.position_ids) == 1024
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            assert r.position_ids[a:b] == list(range(b - a))
            found.setdefault(doc, {})[start] = r.input_ids[a:b]
    for doc, text in texts.items():
        ids = [i for start in sorted(found[doc]) for i in found[doc][start]]
        assert ids == [*np.frombuffer(fast.encode(text), "<u4").tolist(), 2]
    assert matrices.packed_matrices(none).count() == 0


def test_repeated_windows_equal_a_plain_count():
    draw = random.Random(2)
    for _ in range(50):
        words = draw.choices(["a", "b", "c", "d"], k=draw.randrange(0, 25))
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        want = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.repeated(quality.word_numbers([w.encode() for w in words])[0]) == len(want)


def test_quality_drops_symbols_and_keeps_prose(spark, none):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(60)]
    prose = [" ".join(draw.choices(words, k=80)) for _ in range(60)]
    rows = [(i, t if i % 3 else t.replace(" ", "### "), None, None, None) for i, t in enumerate(prose)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame(rows, SCHEMA)
    rules = quality.learn_rules(docs, labels)
    assert all(r.kept == (r.doc_id % 3 > 0) for r in quality.quality_rules(docs, rules).collect())
    assert quality.keep_good(docs, rules).count() == 40
    assert quality.quality_rules(none, quality.learn_rules(none, labels)).count() == 0


def test_copies_of_a_whole_table_change_no_verdict(spark):
    draw = random.Random(6)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 3000}" for _ in range(80)) for _ in range(120)]
    rows = [(i, t if i % 3 else t.replace(" w1", " #"), None, None, None) for i, t in enumerate(texts)]
    found = []
    for copies in (1, 10):
        ids = [(i + 1000 * c, int(i % 3 > 0), 0) for i in range(60) for c in range(copies)]
        docs = spark.createDataFrame([(i + 1000 * c, *rest) for i, *rest in rows for c in range(copies)], SCHEMA)
        rules = quality.learn_rules(docs, spark.createDataFrame(ids, "doc_id long, quality int, toxic int"))
        found.append(rules.weights)
    assert found[0].any() and np.allclose(*found)


@pytest.mark.parametrize(("size", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_equal_brute_force(spark, size, threshold):
    draw = random.Random(size)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(draw.randrange(8, 250))]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 6)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(5000)}"
            texts.append(" ".join(copy))
    texts += ["", None, "two words", "Two WORDS", "two"]
    sets = [set(similarity.shingles(t, size).tolist()) for t in texts]
    want = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 100 * threshold * len(a | b) and want[i] != want[j]:
                low, high = sorted((want[i], want[j]))
                want = [low if x == high else x for x in want]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.component_id for r in similarity.similar_documents(rows, size, threshold).collect()}
    assert found == dict(enumerate(want))


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_barely_linked_sets_share_a_signature(threshold):
    draw, scheme = np.random.default_rng(7), similarity.PartEnum(threshold)
    for size in [*range(1, 60), *range(60, 900, 40)]:
        for other in range(int(np.ceil(threshold * size - 1e-9)), int(size / threshold + 1e-9) + 1, 1 + size // 30):
            common = int(np.ceil(threshold * (size + other) / (1 + threshold) - 1e-9))
            if common <= min(size, other):
                values = draw.integers(0, 1 << 63, size + other - common).astype(np.uint64)
                a, b = np.sort(values[:size]), np.sort(np.concatenate([values[:common], values[size:]]))
                assert len(np.intersect1d(scheme.signatures(a), scheme.signatures(b)))


def test_new_shard_only_takes_rows_and_slots_are_gapless(docs, none):
    rows = sharding.shard_records(docs, [1.0, 2.0, 1.0]).toPandas()
    assert ((rows["grown_shard"] == rows["shard"]) | (rows["grown_shard"] == 3)).all()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_records(none, [1.0]).count() == 0


def test_license_notices(spark, none):
    texts = ["x\nReleased under the MIT License. y", "All  rights-reserved, cc by CC-BY", None, "the license of a tree"]
    rows = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in licenses.license_notices(rows).collect()}
    assert [found[i].labels for i in range(4)] == ["mit", "cc-by,reserved", "", ""]
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].n_words) == (3, 0, 5, 7)
    assert licenses.license_notices(none).count() == 0


def test_wordings_of_any_length_are_found_where_their_words_stand_together(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(300)]
    wordings = [(f"l{n}", " ".join(draw.sample(words, n))) for n in (4, 9, 30, 44, 120)]
    texts = ["We released many tools under the old roof, and the mint, mit and others, want a license for them"]
    for _, wording in wordings:
        for changes in (0, 1, 4, 12):
            notice = wording.split(" ")
            for _ in range(changes):
                notice[draw.randrange(len(notice))] = "other"
            around = draw.choices(words, k=draw.randrange(200))
            at = draw.randrange(len(around) + 1)
            texts.append(" ".join([*around[:at], *notice, *around[at:]]))
    want = []
    for text in texts:
        found, labels = text.split(" "), []
        for label, wording in wordings:
            terms, span = set(wording.split(" ")), -(-10 * len(wording.split(" ")) // 9)
            if any(10 * len(terms & set(found[i : i + span])) >= 9 * len(terms) for i in range(len(found))):
                labels.append(label)
        want.append(",".join(sorted(labels)))
    docs = spark.createDataFrame([(i, t, None, None, None) for i, t in enumerate(texts)], SCHEMA)
    labels = {r.doc_id: r.labels for r in licenses.license_notices(docs, wordings).collect()}
    assert labels == dict(enumerate(want)) and sum(map(bool, want)) > 8
    assert licenses.license_notices(docs.where("doc_id = 0")).first().labels == ""


def test_mix_is_near_its_targets_and_repeats(docs, none):
    first = mixing.mix_sources(docs, mixing.word_count()).toPandas()
    again = mixing.mix_sources(docs, mixing.word_count()).toPandas()
    key = ["doc_id", "size", "copies"]
    assert sorted(map(str, first[key].values.tolist())) == sorted(map(str, again[key].values.tolist()))
    assert len(first) == docs.count() and first["copies"].max() <= 3
    assert mixing.targets({"a": 10, "b": 100, None: 10}) == {"a": 30, "b": 60, None: 30}
    assert mixing.mix_sources(none, mixing.word_count()).count() == 0


def test_mix_takes_close_to_the_target_of_every_source(spark):
    draw = random.Random(9)
    rows = [(i, "w " * int(draw.paretovariate(1.1) * 20 % 3000), None, f"s{i % 5}", None) for i in range(1500)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA), mixing.word_count()).toPandas()
    mixed["taken"] = mixed["size"] * mixed["copies"]
    for _, source in mixed.groupby("source"):
        assert source["taken"].sum() == pytest.approx(source["target"].iloc[0], rel=0.1)  # one document is up to a fifth of a source


def test_written_matrices_hold_every_document(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    read_back = matrices.document_matrices(spark, str(tmp_path))
    assert read_back.inputFiles()
    columns = ["cu_seqlens", "doc_ids", "starts", "input_ids", "position_ids"]
    numbers = lambda row: [*row[:3], *(np.frombuffer(part, "<u2").tolist() for part in row[3:])]
    made = matrices.packed_matrices(spark.read.parquet(f"{tmp_path}/documents.parquet")).select(columns)
    assert sorted(str(numbers(r)) for r in read_back.select(columns).collect()) == sorted(str(list(r)) for r in made.collect())


def test_languages_by_words_and_ngrams(spark, none):
    rows = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en")]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert [model.predict(t)[0] for t in ("the dog", "hunde", "12 !", None)] == ["en", "de", "und", "und"]
    assert [model.predict(t)[0] for t in ("½ ²", "① Ⅷ ٣", "_", "½the²")] == ["und", "und", "und", "en"]
    assert languages.identify(none, languages.learn_languages(none)).count() == 0


def test_copies_do_not_crowd_out_other_texts(spark):
    name = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    rows = [("der hund", "de")] * 2000 + [("the dog", "en")] * 2000 + [(f"the {name(i)}", "en") for i in range(40)]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"), most_documents=50)
    assert model.languages == ["de", "en"]
    assert set(model.words.places) == {"der", "hund", "the", "dog", *map(name, range(40))}
    the, dog = (model.words.values[model.words.places[w]][1] for w in ("the", "dog"))
    assert np.exp(the - dog) == pytest.approx(41.5 / 1.5, rel=1e-3)


def test_kept_words_have_their_counts_in_all_languages(spark):
    rows = [("the the the the the cat", "en"), ("der der der der der the the hund", "de")]
    model = languages.learn_languages(spark.createDataFrame(rows, "text string, lang string"), most_words=1)
    der, the = (model.words.values[model.words.places[w]][0] for w in ("der", "the"))
    assert np.exp(der - the) == pytest.approx(5.5 / 2.5, rel=1e-3)


def test_stages_keep_columns_named_like_the_operators_own(spark):
    text = "the quick brown fox jumps over the lazy dog again and again"
    rows = [(i, text, "en", f"s{i % 2}", "mine", "my size", "my fit") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, size string, fit string")
    for stage in (corpus_pipeline.in_known_language, corpus_pipeline.mixed_by_source):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("score", "size", "fit").collect()} == {("mine", "my size", "my fit")}


def test_texts_in_an_unlearned_language_go(spark):
    texts = [("the cat and the dog play in the garden", "en"), ("der hund und die katze spielen im garten", "de")]
    rows = [(i, *texts[i % 2]) for i in range(20)]
    rows += [(20, "lapset leikkivät pihalla kun vanhemmat valmistavat illallista ja puhuvat päivästä", None), (21, "dogs", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in corpus_pipeline.in_known_language(spark, docs, "").collect()}
    assert kept == {*range(20), 21}


def test_nearest_equal_brute_force(spark):
    values = np.random.default_rng(3).normal(size=(300, 8)).astype(np.float32)
    values[7] = values[9]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(300, None), (350, [float("nan")]), (400, [None])]
    found = vectors.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), vectors.F.col("vec_id") % 50 == 0, block=64)
    whole = np.floor(256 * values.astype(float)).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in range(300) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found.collect()} == want


def test_archives_round_trip_and_salvage(spark, tmp_dir):
    html = ["<p>" + "long " * 40, "<p>" + "long " * 40, "short", "short", None, "WARC/1.1\r\n" + "y" * 200]
    pages = spark.createDataFrame([(9 - i, "http://a/b c\n", t) for i, t in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{tmp_dir}/warc")
    rows = warc.read_archives(spark, f"{tmp_dir}/warc/part-*").collect()
    assert len(rows) == 6 and not any(r.problem for r in rows)
    assert [r.record_id.split(":")[2] for r in rows if r.record_type == "revisit"] == ["9"]
    record = lambda t: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(t), t)
    damaged = b"WARC/1.1\r\nContent-Length: 99\r\n\r\nlost"
    data = record(b"one") + damaged + record(b"two")
    found = list(warc.salvage(data))
    assert [x if isinstance(x, tuple) else x.payload for x in found] == [b"one", (len(record(b"one")), len(damaged), "content of another length"), b"two"]


def test_damage_costs_one_record_of_a_written_archive(spark, tmp_dir):
    pages = spark.range(40).selectExpr("id page_id", "'http://a/' url", "repeat(concat('<p>', sha2(string(id), 256)), 9) html")
    warc.write_archives(pages.coalesce(1), f"{tmp_dir}/warc")
    (file,) = Path(f"{tmp_dir}/warc").glob("part-*")
    data = file.read_bytes()
    whole = list(warc.salvage(data))
    assert len(whole) == 40 and gzip.decompress(data).count(b"WARC/1.1") == 40
    for hit in (0, 20, 39):
        for place in (0, 1, 30, whole[hit].length // 2, whole[hit].length - 6):
            damaged = bytearray(data)  # deliberately corrupted for the test
            damaged[whole[hit].offset + place] ^= 0x55
            found = {x.offset for x in warc.salvage(bytes(damaged)) if isinstance(x, warc.Record)}
            assert found >= {x.offset for x in whole} - {whole[hit].offset}
    os.mkdir(f"{tmp_dir}/damaged")
    Path(f"{tmp_dir}/damaged/part-0").write_bytes(damaged)
    with pytest.raises(Exception, match="gap in .*broken compression"):
        warc.without_gaps(warc.read_archives(spark, f"{tmp_dir}/damaged")).count()


def test_records_in_front_of_damage_in_a_member_are_kept():
    record = lambda t: b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(t), t)
    draw = random.Random(1)
    data = bytearray(gzip.compress(b"".join(record(draw.randbytes(400)) for _ in range(50))))
    data[-3000] ^= 0x55  # deliberately corrupted for the test
    data[-8] ^= 0x55
    assert sum(isinstance(x, warc.Record) for x in warc.salvage(bytes(data))) >= 40


def test_large_records_end_in_a_zero_byte():
    large = bytes(range(256)) * (1 << 16) + b"x"
    packed = warc.member(large)
    assert packed[-1] == 0 and gzip.decompress(packed) == large

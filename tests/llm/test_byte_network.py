"""The byte network: gradients, whole texts, odd rows and held-out accuracy. All texts are made up for the tests."""

import random

import numpy as np

from quarry.llm import byte_network
from quarry.llm.byte_network import ByteNetwork, fit, learn_quality, score_quality

SCHEMA = "doc_id long, text string, score string, quality string"


def plain_score(network, text):
    """One chunk after another, without blocks."""
    raw, step = (text or "").encode(), network.step
    whole = list(raw) + [byte_network.PADDING] * (max(1, -(-len(raw) // step)) * step + step - len(raw))
    filters = network.filters.reshape(-1, len(network.offsets))
    answers = [network.symbols[whole[i : i + 2 * step]].ravel() @ filters for i in range(0, len(whole) - step, step)]
    pooled = np.tanh(np.max(answers, 0) + network.offsets)
    return 1 / (1 + np.exp(-(pooled @ network.weights + network.bias[0])))


def test_scores_cover_whole_texts(monkeypatch):
    draw, network = random.Random(1), ByteNetwork.new(4)
    texts = ["".join(draw.choices("abc é!", k=k)) for k in (1, 5, 6, 7, 11, 12, 13, 600, 3)] + ["", None, "z" * 900]
    wanted = [plain_score(network, t) for t in texts]
    for chunks in (1 << 15, 7, 1):
        monkeypatch.setattr(byte_network, "MOST_CHUNKS", chunks)
        assert np.allclose(network.scores(texts), wanted, atol=1e-5)
    assert len(network.scores([])) == 0


def test_gradients_equal_small_differences():
    network, texts, good = ByteNetwork.new(2, width=3, step=2, filters=4), [b"hello there", b"x", b""], np.array([1, 0, 1])
    for name in ("symbols", "filters", "offsets", "weights", "bias"):
        setattr(network, name, getattr(network, name).astype(np.float64))

    def loss():
        p = network.scores([t.decode() for t in texts])
        return -np.mean(np.log(np.where(good == 1, p, 1 - p)))

    found = network.gradients(texts, good)
    for name, gradient in zip(("symbols", "filters", "offsets", "weights", "bias"), found, strict=True):
        flat = getattr(network, name).reshape(-1)
        for i in np.argsort(-np.abs(gradient.ravel()))[:5]:
            before, flat[i] = flat[i], flat[i] + 1e-3
            up = loss()
            flat[i] = before - 1e-3
            down = loss()
            flat[i] = before
            assert abs((up - down) / 2e-3 - gradient.ravel()[i]) < 2e-3


def test_learns_marks_anywhere_in_a_text(spark):
    draw = random.Random(3)
    words = ["river", "stone", "light", "green", "over", "under", "walks"]
    rows, labels = [], []
    for i in range(600):
        text = draw.choices(words, k=draw.randrange(5, 200))
        if i % 3 == 0:
            text[draw.randrange(len(text))] = "$$$click&&&"
        rows.append((i, " ".join(text), "clash", None))
        labels.append((i, int(i % 3 > 0) if i < 400 else None))
    rows += [(None, "a null id", None, None), (3, None, None, None), (601, "", None, None), (602, "light " * 50_000 + "$$$click&&&", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    network = learn_quality(docs, spark.createDataFrame([*labels, (None, 1)], "doc_id long, quality int"))
    found = score_quality(docs, network).toPandas()
    assert len(found) == len(rows) and found["score"].between(0, 1).all()
    judged = found[found["doc_id"].between(400, 599)]
    assert ((judged["score"] >= 0.5) == (judged["doc_id"] % 3 > 0)).mean() > 0.95
    assert found.set_index("doc_id")["score"][602] < 0.5


def test_one_label_or_none(spark):
    assert fit(["a", "b"], np.array([1, 1])).scores(["c"])[0] > 0.5
    assert fit(["a", "b"], np.array([0, 0])).scores(["c"])[0] < 0.5
    none = spark.createDataFrame([], SCHEMA)
    assert score_quality(none, learn_quality(none, spark.createDataFrame([], "doc_id long, quality int"))).collect() == []

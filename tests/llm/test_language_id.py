import random

import numpy as np

from stratum.llm.language_id import WINDOW, ByteNetwork, cut_windows, predict_language, train_languages

SYLLABLES = {"aa": "ka to mi ru ne", "bb": "sch ung eit ver ö", "cc": "qu eau ment é ion"}


def made_up(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_accuracy(spark):
    rng = random.Random(3)
    rows = [(lang, made_up(rng, lang, rng.choice([4, 30, 300]))) for lang in SYLLABLES for _ in range(200)]
    rng.shuffle(rows)
    learn = spark.createDataFrame(rows[:400] + [("aa", None), (None, "x y z"), ("dd", "")], "lang string, text string")
    names, network = train_languages(learn, max_windows=600)
    assert names == ["aa", "bb", "cc"]
    got = predict_language(spark.createDataFrame(rows[400:], "lang string, text string"), names, network).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 < r.score <= 1 for r in got)


def test_odd_rows(spark):
    rng = random.Random(4)
    long = made_up(rng, "bb", 40_000)
    learn = spark.createDataFrame([(lang, made_up(rng, lang, 50)) for lang in ("aa", "bb") for _ in range(40)], "lang string, text string")
    rows = [(None, None), ("", "x"), (" 12 \n$", "y"), (long, "z"), (long, "z")]
    docs = spark.createDataFrame(rows, "text string, score string")
    got = predict_language(docs, *train_languages(learn)).collect()
    assert [(r.lang_pred, r.score > 0.5) for r in got] == [("und", False)] * 3 + [("bb", True)] * 2
    assert {r.lang_pred for r in predict_language(docs, *train_languages(learn.limit(0))).collect()} == {"und"}
    assert predict_language(docs.limit(0), *train_languages(learn)).count() == 0


def test_windows_cover_texts():
    sizes = np.array([0, 1, WINDOW, WINDOW + 1, 0, 3 * WINDOW])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    starts, lengths = cut_windows(np.zeros(offsets[-1], np.uint8), offsets)
    assert lengths.sum() == offsets[-1] and (starts[1:] == starts[:-1] + lengths[:-1]).all() and lengths.max() <= WINDOW


def test_gradients():
    rng = np.random.default_rng(1)
    network = ByteNetwork(3)
    network.weights = {k: w.astype(np.float64) for k, w in network.weights.items()}
    windows, wanted = rng.integers(0, 256, (5, 20)).astype(np.uint8), np.array([0, 1, 2, 0, 1])
    loss = lambda: -network(windows)[np.arange(5), wanted].mean()
    for name, found in network.gradients(windows, wanted).items():
        weight = network.weights[name]
        for at in np.argwhere(np.abs(found) > 1e-3)[:5]:
            kept, step = weight[tuple(at)], 1e-6
            weight[tuple(at)] = kept + step
            above = loss()
            weight[tuple(at)] = kept - step
            slope = (above - loss()) / (2 * step)
            weight[tuple(at)] = kept
            assert abs(slope - found[tuple(at)]) < 1e-5

import random
import re

from stratum.llm.license_scan import PHRASES, TEMPLATES, scan_licenses, words_of

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, threshold=0.9, slack=1.25):
    words = plain_words(text)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    labels = {label for _, label in places}
    score = float(bool(places))
    for label, texts in TEMPLATES.items():
        for template in texts:
            own = plain_words(template)
            span = -int(-slack * len(own) // 1)
            most = max((len(set(words[i : i + span]) & set(own)) for i in range(len(words))), default=0)
            if most >= threshold * len(set(own)) - 1e-9:
                labels.add(label)
                score = max(score, most / len(set(own)))
    at = [i for i, _ in places]
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places})), ",".join(sorted(labels)), score


def test_equals_brute_force(spark):
    rng = random.Random(2)
    notices = [t for texts in TEMPLATES.values() for t in texts]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 8)):
            notice = rng.choice(notices).split()
            for _ in range(rng.randint(0, 2)):  # damaged on purpose
                notice[rng.randrange(len(notice))] = rng.choice(["foo", "license", "the"])
            parts.append(rng.choice([" ".join(notice), "some words of the work", "CC-BY cc BY cc by", "GNU  General\nPublic License", "éMIT License"]))
        rows.append((i, rng.choice([" ", "\n", ". "]).join(parts), "x"))
    rows += [(1000, None, "y"), (1001, "", None), (1001, "MIT license " * 5000, "z"), (None, "mit-license", "z")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string, labels string").repartition(3)).collect()
    assert len(got) == len(rows)
    for r in got:
        if len(r.text or "") < 50_000:
            assert tuple(r)[2:9] == brute_force(r.text)
        else:
            assert (r.n_base, r.first_word, r.last_word, r.labels) == (5000, 0, 9998, "mit")
    assert scan_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_words():
    text = "Äpfel_und C++ x1Y\x7fz\xa0q"
    assert [w.decode() for w in words_of(text)] == plain_words(text)

import random

from stratum.llm.suffix_dedup import remove_repeated_passages


def brute_force(rows, threshold=50):
    """Removed byte positions of each row, from all windows of all smaller ids."""
    out = []
    for i, text in rows:
        data = (text or "").encode()
        earlier = {t.encode()[k : k + threshold] for j, t in rows if t and i is not None and j is not None and j < i for k in range(len(t.encode()) - threshold + 1)}
        gone = [False] * len(data)
        for k in range(len(data) - threshold + 1):
            if data[k : k + threshold] in earlier:
                gone[k : k + threshold] = [True] * threshold
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((i, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word() for _ in range(rng.randint(15, 60))) for _ in range(6)]
    rows = [(i, " ".join(rng.choice([word(), word(), rng.choice(passages)]) for _ in range(rng.randint(0, 25)))) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "a" * 500), (63, "b" + "a" * 49), (64, "a" * 50), (65, "x" * 49), (66, "x" * 49), (None, passages[0]), (7, passages[1]), (7, passages[1])]
    rng.shuffle(rows)
    return rows


def test_equals_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    for sizes in ({}, {"block_bytes": 2000, "bucket_bytes": 3000}):
        got = remove_repeated_passages(docs, **sizes).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
        assert sorted(((*r[:4], bytes(r[4])) for r in got), key=str) == brute_force(rows)


def test_extra_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "t" * 60, 5, "x"), (2, "t" * 60, 6, None)], "doc_id int, text string, kept int, block string")
    got = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    assert got[2].n_removed == 60 and bytes(got[2].kept) == b"" and got[1].block == "x" and got[1].n_removed == 0
    assert remove_repeated_passages(docs.limit(0)).count() == 0

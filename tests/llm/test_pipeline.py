import random

import corpus_pipeline
from stratum.llm.curriculum import in_training_order, mix_sources


def test_stages(spark, tmp_path):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    text = lambda n=80: " ".join(word() for _ in range(n))
    passage = text(60)
    rows = [(i, text() + ("###" * (i % 5 == 0)) + " #" * (10 * (i % 5 == 0)), "en", f"s{i % 4}") for i in range(200)]
    rows += [(200, rows[1][1], "en", "s0"), (201, rows[1][1] + " end", "en", "s0"), (202, f"{text()} {passage} é", "en", "s1"), (203, f"{text()} é{passage}", None, None), (204, None, None, None), (None, "", "x", "s1"), (205, "short but fine", "en", "s1")]
    docs = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(150)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = {}
    for name, function in corpus_pipeline.STAGES:
        function(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        found[name] = docs.collect()
    kept = lambda name: {r.doc_id for r in found[name]}
    clean = {i for i in range(200) if i % 5}
    assert kept("quality rules") == clean | {200, 201, 202, 203, 205}
    assert kept("near duplicates") == clean | {202, 203, 205}
    cut = {r.doc_id: r for r in found["repeated passages"]}
    assert cut.keys() == kept("near duplicates") and passage in cut[202].text and passage[:50] not in cut[203].text and cut[203].n_chars == len(cut[203].text)
    assert all(r.text == rows[r.doc_id][1] for r in cut.values() if r.doc_id < 200)
    assert found["byte tokens"] and all(r.decodes and r.n_tokens * 4 == len(r.ids) for r in found["byte tokens"])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == len(found["byte tokens"])


def test_tokens_keep_the_training_order(spark, tmp_path):
    rows = [(i, " ".join(["word"] * (1 + i % 40)), f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    order = [(r.position, r.doc_id) for r in in_training_order(mix_sources(docs)).collect()]
    corpus_pipeline.mix_by_weight(spark, docs, "").write.option("maxRecordsPerFile", 100).parquet(f"{tmp_path}/mixed")
    assert len(list((tmp_path / "mixed").glob("*.parquet"))) > 1
    corpus_pipeline.encode(spark, spark.read.parquet(f"{tmp_path}/mixed"), "").write.parquet(f"{tmp_path}/tokens")
    got = [(r.position, r.doc_id) for r in spark.read.parquet(f"{tmp_path}/tokens").orderBy("position").collect()]
    assert sorted(got) == sorted(order) and [p for p, _ in got] == [p for p, _ in order] and len({p for p, _ in got}) > 500


def test_repetitive_texts_go_without_labels(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(1, "buy one get one " * 20), (2, "short but fine"), (3, "")], "doc_id bigint, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_bad_quality(spark, docs, str(tmp_path)).collect()] == [2]


def test_cuts_spare_other_characters(spark):
    # Made up: texts with a replacement character of their own; é and è share their first byte.
    passage = " ".join(f"word{i}" for i in range(30))
    rows = [(1, f"first {passage}é", 0), (2, f"a \ufffd b {passage}è end \ufffd", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint")
    got = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert got[1].text == rows[0][1] and got[2].text == "a \ufffd b end \ufffd" and got[2].n_chars == len(got[2].text)

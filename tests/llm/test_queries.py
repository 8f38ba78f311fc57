import hashlib

from stratum.llm import queries
from stratum.session import scratch_path


def stored(spark, rows):
    folder = scratch_path(spark, "documents")
    spark.createDataFrame(rows, "doc_id bigint, text string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def test_source_mix_follows_training(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3]) for i in range(300)] + [(300, None, None)]
    got = queries.source_mix(spark, stored(spark, rows)).collect()
    assert sorted(r.doc_id for r in got) == list(range(301))
    first = [r.positions[0] for r in got if r.positions]
    assert first == sorted(first) and not any(r.positions for r in got[len(first) :])
    for r in got:
        assert r.taken == r["size"] * len(r.positions) and r.positions == sorted(r.positions) and all(0 <= p <= 1 for p in r.positions)
    for source in "abc":
        own = [r for r in got if "abc"[r.doc_id % 3] == source and r.doc_id < 300]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 6


def test_repeated_passages_digest_what_is_kept(spark):
    passage = "".join(chr(97 + i * i % 23) + str(i) for i in range(40))
    rows = [(1, "first " + passage, "a"), (2, passage + " second", "a"), (3, None, "a"), (4, "short", None)]
    got = {r.doc_id: r for r in queries.repeated_passages(spark, stored(spark, rows)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    size = len(passage)
    assert tuple(got[1])[1:] == (size + 6, 0, 0, digest(rows[0][1]))
    assert tuple(got[2])[1:] == (size + 7, size, 1, digest(" second"))
    assert tuple(got[3])[1:] == (0, 0, 0, digest("")) and tuple(got[4])[1:] == (5, 0, 0, digest("short"))

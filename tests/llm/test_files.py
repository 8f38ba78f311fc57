import random

import pytest
from tokenizers import Tokenizer

from stratum.llm.token_files import TokenFile, default_vocabulary, read_token_files, write_token_files
from stratum.llm.warc import read_archives, write_archives


def test_archives_round_trip(spark):
    rng = random.Random(3)
    # Pages made up for the test, one with bytes that look like the start of a gzip member.
    pages = [(i, f"http://h.example/{i % 5} ä", rng.choice(["<p>same</p>", f"<p>{rng.random()}</p>" * rng.randint(0, 60), "\x1f\x08"])) for i in range(200)]
    pages += [(200, None, None), (201, "u", ""), (None, "v", "<p>same</p>"), (199, "w", pages[199][2])]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)
    archives = write_archives(df)
    for split in (700, 1 << 20):
        got = read_archives(archives, split).collect()
        key = lambda r: (r[0] is not None, r[0] or 0, r[1] or "")
        assert sorted(((r.page_id, r.url, r.payload_bytes) for r in got), key=key) == sorted(((i, u, len((h or "").encode())) for i, u, h in pages), key=key)
        stored = {}
        for i, _, h in pages:
            stored[h or ""] = max(stored.get(h or "", -1), -1 if i is None else i)
        html = {i: h or "" for i, _, h in pages}
        for r in got:
            text = html[r.page_id]
            assert r.record_type == ("response" if stored[text] == r.page_id else "revisit")
            assert r.refers_to == (None if r.record_type == "response" else stored[text])
            assert r.payload_bytes == len(text.encode()) and (r.payload is None or bytes(r.payload).decode() == text)
    assert read_archives(write_archives(df.limit(0))).count() == 0


def test_token_files(spark):
    rng = random.Random(4)
    words = ["the", "The,", "über", "i'll", "42nd", "###", "a\x1cb", "ΟΔΟΣ", "é", "́x", "<|endoftext|>", "naïve"]
    rows = [(i * 3, rng.choice([" ", "\n", "  "]).join(rng.choice(words) for _ in range(rng.randint(0, 40)))) for i in range(150)]
    rows += [(2, None), (4, ""), (5, "x" * 20000), (None, "no id"), (9, "twice"), (9, "twice")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3))
    got = read_token_files(files).orderBy("start").collect()
    plain = Tokenizer.from_file(default_vocabulary())
    start = 0
    for row, (i, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start) == (i, start)
        assert bytes(row.ids) == b"".join(x.to_bytes(4, "little") for x in ids)
        start += len(ids)
    one = TokenFile(files.orderBy("part").first().path)
    assert one.tokens(len(one.ids) - 1)[-1] == 1
    assert read_token_files(write_token_files(spark.createDataFrame([], "doc_id bigint, text string"))).count() == 0


def test_damage_is_noticed(spark, tmp_path):
    files = write_token_files(spark.createDataFrame([(1, "some words here")], "doc_id int, text string"), str(tmp_path))
    path = files.first().path
    data = bytearray(open(path, "rb").read())
    data[8] ^= 255  # deliberate damage in the first frame
    open(path, "wb").write(data)
    with pytest.raises(Exception):
        TokenFile(path).tokens(0)

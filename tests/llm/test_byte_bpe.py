import hashlib
import random
from pathlib import Path

import numpy as np
import tiktoken

from stratum.llm.byte_bpe import PATTERN, ByteBpe, decode_documents, default_vocabulary, encode_documents, read_ranks

PIECES = ["a", "b", " ", "\n", "\t", "é", "'s", "1", "\x1c", "\x85", "　", "​", "'", "th", "the", " ", "🙂", "\r", "<|endoftext|>"]


def plain(ranks):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_equals_tiktoken():
    ranks = read_ranks(Path(default_vocabulary()).read_bytes())
    bpe, expected, rng = ByteBpe(ranks), plain(ranks), random.Random(1)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(rng.choice("abcdeth") for _ in range(50_000)), "a" * 3001, " " * 999 + "x"]
    for text in texts:
        assert np.frombuffer(bpe.encode(text), "<u4").tolist() == expected.encode_ordinary(text)


def test_documents_round_trip(spark):
    rows = [(1, "The  quick\n brown fox", b"x"), (1, None, None), (None, "", None), (2, "ünï 🙂", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, ids binary")
    got = decode_documents(encode_documents(df)).collect()
    assert [bytes(r.decoded).decode() for r in got] == [r[1] or "" for r in rows]
    assert hashlib.sha256(bytes(got[1].ids)).digest() == hashlib.sha256(b"").digest()
    assert encode_documents(df.limit(0)).count() == 0

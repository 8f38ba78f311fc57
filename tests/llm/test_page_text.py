import random

import pytest

from stratum.llm import page_text
from stratum.llm.page_text import MAIN_LINE, common_lines, extract_text, text_lines


def table_length(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        row, old = [0], row
        for j, y in enumerate(b):
            row.append(old[j] + 1 if x == y else max(row[j], old[j + 1]))
    return row[-1]


def test_common_lines():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.randrange(rng.choice([2, 6, 40])) for _ in range(rng.randint(0, 30))] for _ in "ab")
        pairs = common_lines(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and len(pairs) == table_length(a, b)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_lines_of_a_page():
    html = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a>Menu</a></nav>
      <div class="side-bar ad">Buy</div><article><h1>Head &amp;&nbsp;tail</h1><p><b>bold</b>er<br>line <!-- gone > --><p>Next
      <div id="comments"><p>me first</p></div></article><footer>(c)</footer>"""
    assert [line for kind, line in text_lines(html) if kind == 2] == ["Head & tail", "bolder line", "Next"]
    assert text_lines(None) == text_lines("") == [] and text_lines("a<b") == [(1, "a<b")]


def test_shared_lines_go(spark):
    page = lambda i: f"<body><p>Welcome to the shop</p><div>story number {i}</div><div>told in {i} parts</div><p>All rights reserved</p></body>"
    rows = [(i, f"http://shop.example/a/{i:04}", page(i), "x") for i in range(1100)]
    rows += [(2000, "http://lone.example/", "<p>Only page</p>", "x"), (2001, None, "<p>no url</p>", "x"), (2002, "http://shop.example/z", None, "x"), (None, "http://lone.example/", "<p>Only page</p>", "y")]
    got = extract_text(spark.createDataFrame(rows, "page_id int, url string, html string, main_text string").repartition(4)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.page_id is not None and r.page_id < 1100:
            assert r.main_text == f"story number {r.page_id}\ntold in {r.page_id} parts"
        else:
            assert r.main_text == {2001: "no url", 2002: ""}.get(r.page_id, "Only page")
    assert extract_text(spark.createDataFrame([], "url string, html string")).count() == 0


@pytest.mark.parametrize("near", [False, True])
def test_copies_are_passed_over(spark, monkeypatch, near):
    monkeypatch.setattr(page_text, "NEIGHBOURS", 32)
    body = lambda name: [f"{name} tells part {i} of a story" for i in range(8)]
    page = lambda lines: "".join(f"<p>{x}</p>" for x in ["Welcome to the shop", *lines, "All rights reserved"])
    texts = {f"http://shop.example/m?x={i}": body("mary") + [f"Seen {i} times"] * near for i in range(300)}
    texts |= {f"http://shop.example/{name}": body(name) for name in ("adam", "zoe")}
    texts |= {f"http://copies.example/{i}": ["Welcome to the shop", *body("eve"), "All rights reserved"] for i in range(3)}
    rows = [(url, page(lines) if "shop.example" in url else "".join(f"<p>{x}</p>" for x in lines)) for url, lines in texts.items()]
    got = extract_text(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {r.url: r.main_text for r in got} == {url: "\n".join(lines) for url, lines in texts.items()}


def test_headers_inside_an_article_belong_to_it():
    html = """<div class="site-header">Shop</div><article><div class="entry-header"><h1>Title</h1></div>
      <div class="table-header">Year</div><p>Text</p><div class="post-comments">First!</div></article>"""
    assert [line for kind, line in text_lines(html) if kind == MAIN_LINE] == ["Title", "Year", "Text"]

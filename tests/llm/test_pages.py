"""Page text and WARC archives on made-up pages."""

from __future__ import annotations

import hashlib
import itertools
import time

import pytest

from sifter.llm.html_text import extract, main_text, minimum_cut
from sifter.llm.queries import archived_pages
from sifter.llm.warc import framed, read_archive, unframed, write_archive
from sifter.session import scratch_path

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><h1>A &amp; B</h1><p>First <b>bold</b>
 line<br>goes on &lt;here&gt;<p>Short.<div class="ad">Buy</div><p>a < b &copy; x</p></article>
<aside>More</aside><section id="comments"><p>Reader says a long thing about many words here</p></section>
<form><p>Sign up</p><textarea>x</textarea></form><footer>End"""


def test_main_text():
    assert main_text(PAGE) == "A & B\n\nFirst bold line goes on <here>\n\nShort.\n\na < b © x"
    prose = "many words of plain prose follow one another in this long line of text " * 3
    plain = f"<body><div><a href=x>menu</a></div><div><p>{prose}</p><p>Yes.</p><p>{prose}</p></div></body>"
    assert main_text(plain).split("\n\n") == [prose.strip(), "Yes.", prose.strip()]
    assert [main_text(t) for t in (None, "", "<", "<p", "<!-- open", "<nav>x</nav>")][0:2] == ["", ""]


def test_pages_without_article_or_main():
    prose = "many words of plain prose follow one another in this long line of text " * 4
    menu = "<div class=menu><a href=x>Home</a></div>"
    chinese = "这是一个为测试而写的很长的段落没有空格" * 8
    assert main_text(f"<body>{menu}<div><p>{chinese}</p></div><footer>End</footer>") == chinese
    comments = "<div id=comments><p>Nice one</p><p>I like it</p></div>"
    wrapped = f"<body><div class='has-sidebar'>{menu}<div><p>{prose}</p><p>Yes.</p><p>{prose}</p></div>{comments}</div>"
    assert main_text(wrapped).split("\n\n") == [prose.strip(), "Yes.", prose.strip()]
    widgets = "".join(f"<div class='text-widget'><p>{i} {prose}</p></div>" for i in range(4))
    assert main_text(f"<body>{menu}{widgets}").split("\n\n") == [f"{i} {prose}".strip() for i in range(4)]
    inner = f"<body><article><div class='has-sidebar'><p>{prose}</p><div class=ad>Buy</div></div></article>"
    assert main_text(inner) == prose.strip()


LONG = "many words of plain prose follow one another in this long line of text"


@pytest.mark.parametrize("page, want", [
    (f"<article><h1>News</h1><p>{LONG}</p><section class=comments><h2>Comments</h2>" + f"<p>I say {LONG}</p>" * 5 + "</section></article>", ["News", LONG]),
    (f"<main><article><h1>News</h1><p>{LONG}</p></article><div id=comments>" + f"<article><p>I say {LONG} {LONG}</p></article>" * 4 + "</div></main>", ["News", LONG]),
    (f"<body><h1>News</h1><p>{LONG}</p><ol class='comment-list'>" + f"<li><p>I say {LONG} {LONG}</p></li>" * 6 + "</ol></body>", ["News", LONG]),
    ("<body><p>One line.</p><p>Two lines.</p><p>The end.</p></body>", ["One line.", "Two lines.", "The end."]),
    (f"<form id=page><nav><a href=x>Home</a></nav><article><p>{LONG}</p></article><aside><article><p>Read this too {LONG}</p></article></aside></form>", [LONG]),
    (f"<div class='has-comments'><h1>News</h1><p>{LONG}</p></div><footer>End</footer>", ["News", LONG]),
], ids=["comments-in-article", "comments-as-articles", "comments-without-article", "short-page", "page-in-form", "named-wrapper"])
def test_reader_comments_go_and_the_article_stays(page, want):
    assert main_text(page).split("\n\n") == want


def test_deep_nesting_takes_linear_time():
    start = time.process_time()
    assert main_text("<div>" * 20_000 + f"<p>{LONG}</p>" + "</span></section>" * 20_000) == LONG
    assert time.process_time() - start < 2


def test_minimum_cut_is_the_cheapest_labelling():
    unary = [(3.0, 1.0), (0.5, 1.0), (2.0, 0.0), (0.0, 4.0), (1.0, 2.0)]
    edges = {(0, 1): 1.0, (1, 2): 0.7, (2, 3): 0.4, (3, 4): 1.0, (0, 4): 0.3}
    cost = lambda keep: sum(b if k else a for k, (a, b) in zip(keep, unary)) + sum(w for (i, j), w in edges.items() if keep[i] != keep[j])
    assert cost(minimum_cut(unary, edges)) == pytest.approx(min(map(cost, itertools.product([True, False], repeat=5))))


def test_extract_rows(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (1, PAGE, "x"), (None, None, None)], "page_id long, html string, text string")
    got = extract(pages)
    assert got.columns == ["page_id", "text"] and sorted(len(r.text) for r in got.collect())[0] == 0
    assert got.count() == 3 and extract(pages.limit(0)).count() == 0


def test_archive_round_trip(spark):
    long, odd = "é漢 line\r\n\r\nWARC/1.1\r\n" * 3000, "a\r\n\r\n0\r\n\r\n"
    rows = [(1, "u", long), (2, None, odd), (3, "a\r\nb", None), (4, "u", ""), (5, "u", "same " * 30), (6, "u", "same " * 30),
            (7, "u", odd), (8, "u", long)]
    path = scratch_path(spark, "archive-test")
    write_archive(spark.createDataFrame(rows, "id long, url string, html string").repartition(3), path, "id", "url", "html", segment_bytes=5000)
    found = read_archive(spark, path).collect()
    got, page_of = {int(r.page_id): r for r in found}, {r.record_id: int(r.page_id) for r in found}
    assert len(found) == len(got) == len(page_of) == len(rows)
    for i, _, text in rows:
        data = (text or "").encode()
        assert got[i].digest == hashlib.sha256(data).hexdigest()
        assert (got[i].kind, page_of.get(got[i].refers_to)) == (("revisit", {6: 5, 8: 1}[i]) if i in (6, 8) else ("response", None))
        assert (got[i].refers_to is None) == (i not in (6, 8))
        assert got[i].payload == (None if i in (6, 8) else data)


def test_archive_of_repeated_and_missing_ids(spark, tmp_path):
    long, other = "long line " * 20_000, "other line " * 20_000
    rows = [(1, "u", long), (1, "u", long), (1, "u", other), (None, "u", long), (None, None, "short"), (None, None, "short")]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2).write.parquet(str(tmp_path / "pages.parquet"))
    got = archived_pages(spark, str(tmp_path)).collect()
    size = lambda text: len(text.encode())
    want = [(1, size(long), "response", None), (1, size(long), "revisit", 1), (1, size(other), "response", None),
            (None, size(long), "revisit", 1), (None, 5, "response", None), (None, 5, "response", None)]
    assert sorted(map(str, want)) == sorted(str((r.page_id, r.payload_bytes, r.record_type, r.refers_to)) for r in got)


def test_framing():
    for size in (0, 1, 7, 8, 9):
        assert unframed(framed(b"x" * size, 8)) == b"x" * size
    with pytest.raises(ValueError):
        unframed(b"5\r\nabc\r\n0\r\n\r\n")

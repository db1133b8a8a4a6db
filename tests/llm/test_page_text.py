"""Main text of small web pages made up for the tests."""

from random import Random

import pytest

from feedmerge.llm import page_text
from feedmerge.llm.page_text import page_texts, shared_lines

SCHEMA = "page_id long, url string, html string, path string, host string, digest string"


def texts(spark, pages):
    rows = [(i, url, html, None, "x", None) for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, SCHEMA)).collect()}


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("no markup &amp; one\n line", "no markup & one line"),
        ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a>Menu</a></nav><article><h1>A\n title</h1><p>One <b>two</b>&nbsp;3<p>Four<br>five</article><footer>&copy; me", "A title\n\nOne two 3\n\nFour five"),
        ("<body><header>Site</header><main><header><h1>Head</h1></header><p>Text<aside>More</aside></main><div>Outside</div>", "Head\n\nText"),
        ("<article><p>Story</p><section class='user-comments'><p>First!</p></section><form><p>Mail <input> <button>Go</button></form><p>End</p></article>", "Story\n\nEnd"),
        ("<div class='content'><p>Story<div id=sidebar><p>Links<div>x</div></div><p class=ad>Buy<p>End</div><div role='contentinfo'>Me</div>", "Story\n\nEnd"),
        ("<article>Post</article><article class='comment'>Reply</article>", "Post"),
        ("<form id=all><nav>Menu</nav><article><p>Wrapped &lt;b&gt; a &gt; b</p></article></form>", "Wrapped <b> a > b"),
        ("<article><div class='ad'>never closed<p>gone</article><p>out", "out"),
        ("<p title='a > b'>kept <!-- <p>not this</p> --><p>last <!-- open <p>x", "kept\n\nlast"),
        ("<ul><li>One<li class='share'>Tell all<li>Two</ul><p hidden>x</p>", "One\n\nTwo"),
    ],
)
def test_text_of_one_page(spark, html, text):
    assert texts(spark, [("http://a.example/1", html)]) == {0: text}


def site(n):
    """Pages without any telling markup; every third one is at a second address as well."""
    for i in range(n):
        html = f"<div>Our site</div><div>Page {i}</div><div>Only here {i * i}</div><div>All rights with us</div>"
        yield f"http://a.example/x/{i:03d}?page=1", html
        if i % 3 == 0:
            yield f"http://A.example/x/{i:03d}b", html


@pytest.mark.parametrize("slice_rows", [4, 1000])
def test_lines_shared_with_neighbours_go(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(page_text, "SLICE_ROWS", slice_rows)
    pages = [*site(12), ("http://b.example/x/005", next(site(1))[1]), (None, "<div>Our site</div>")]
    rows = [(i, url, html, None, "x", None) for i, (url, html) in enumerate(pages)]
    frame = spark.createDataFrame(rows + rows, SCHEMA)
    got = page_texts(frame).collect()
    assert len(got) == 2 * len(pages)
    for page_id, _, text in got:
        lines = pages[page_id][1].removeprefix("<div>").removesuffix("</div>").split("</div><div>")
        assert text == "\n\n".join(lines[1:3] if "a.example" in (pages[page_id][0] or "").lower() else lines)


def test_articles_shared_with_neighbours_go(spark):
    teaser, licence = "<article><h2>Most read</h2><p>Look here</article>", "<p>Free to copy</p>"
    pages = [f"{teaser}<article><h1>Story {i}</h1><p>{'Told once. ' * i}</p>{licence}</article><article>More on {i}</article>" for i in range(1, 7)]
    got = texts(spark, [(f"http://a.example/{i}", html) for i, html in enumerate([*pages, teaser, f"<p>{'x' * 99}</p>{teaser}"])])
    for i in range(6):
        assert got[i] == "\n\n".join([f"Story {i + 1}", " ".join(["Told once."] * (i + 1)), "Free to copy", f"More on {i + 1}"])
    assert got[6] == got[7] == "Most read\n\nLook here"


def test_no_pages(spark):
    assert page_texts(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shared_lines_are_a_longest_common_subsequence():
    random = Random(3)
    for _ in range(500):
        a, b = ([random.randrange(4) for _ in range(random.randrange(12))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        found, rest = shared_lines(a, b), iter(b)
        assert len(found) == longest[-1][-1] and all(a[i] in rest for i in found)

"""Main text of web pages, on pages made up for the tests."""

from __future__ import annotations

import random

from footreach.llm import main_text

SCHEMA = "page_id bigint, url string, html string, text int"


def texts(spark, rows: list[tuple[str | None, str | None]]) -> list[str]:
    pages = spark.createDataFrame([(i, url, html, 0) for i, (url, html) in enumerate(rows)], SCHEMA).repartition(3)
    return [r["text"] for r in main_text.extract_main_text(pages).orderBy("page_id").collect()]


def test_marked_article(spark):
    html = """<!DOCTYPE html><html><head><title>Site</title><style>p > a {}</style></head><body class="home">
    <header>Site name</header><nav><ul><li><a href="/a">Menu</a></ul></nav><!-- <p>no --><div class="ad-box">Buy <b>now</b></div>
    <div class="with-sidebar"><article id=a><header><h1>Fish &amp; chips</h1></header><script>var t = "</article>";</script>
    <p><b>One
      two.<br><p>Three&nbsp;<i>four</i> &lt;5 a < b</p><form>Your mail <input></form><div class="share">Tell others</div><ul><li>Six<li>Seven</ul></article></div>
    <section id="comments"><article>Nice!</article></section><aside>See also</aside><footer>&copy; us</footer>"""
    assert texts(spark, [("http://a.b/1", html)]) == ["Fish & chips\n\nOne two.\n\nThree four <5 a < b\n\nSix\n\nSeven"]


def test_shared_lines(spark):
    """Without marks, lines of the page with the nearest address go, wherever they stand."""

    def page(*lines: str) -> str:
        return "<body>" + "".join(f"<div>{line}</div>" for line in ("Home", "News of the day", *lines, "Write to us"))

    rows = [
        ("http://a.b/x/1", page("First story", "goes on")),
        ("http://a.b/x/2", page("Second story", "Home")),
        ("http://a.b/y", "<body><div>Other part</div><div>First story</div><div>Third</div>"),
        ("http://c.d/x/1", page("Alone on its host")),
        (None, None),
        (None, ""),
    ]
    assert texts(spark, rows) == [
        "First story\n\ngoes on",
        "Second story\n\nHome",
        "Other part\n\nFirst story\n\nThird",
        "Home\n\nNews of the day\n\nAlone on its host\n\nWrite to us",
        "",
        "",
    ]


def test_copies_stay(spark):
    """Copies of a page, under one address or several, don't delete each other."""
    html = "<p>Only text</p><p>of the page</p>"
    assert set(texts(spark, [(f"http://a.b/{i % 4}", html + f"<!-- {i} -->") for i in range(12)])) == {"Only text\n\nof the page"}


def test_alignment():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (rng.choices(range(rng.choice([2, 9])), k=rng.randint(0, 30)) for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        pairs = main_text.aligned(a, b)
        assert len(pairs) == best[-1][-1] and all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))


def test_broken_markup():
    """Unfinished markup never fails and takes time in proportion to the page."""
    rng = random.Random(4)
    pieces = ["<", ">", "<![", "<!--", "-->", "&amp", "&#x0;", "<p", "<p>", "</p>", '"', "='", "<script", "</script", "<?", "<article>", "a", "İ"]
    for _ in range(3000):
        main_text.page_lines("".join(rng.choices(pieces, k=12)))
    for piece in pieces:
        main_text.page_lines(piece * 50_000)


def test_no_pages(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0

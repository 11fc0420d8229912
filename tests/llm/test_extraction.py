"""Main text of web pages: marked and unmarked articles, and broken markup. All pages are made up."""

import pytest

from podium.llm.extraction import article_texts, extracted, main_text

LONG, MORE = "long words " * 20, "more of them " * 12


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("just text", "just text"), ("<nav>a</nav><footer>b</footer>", ""),
    ("<nav>Menu</nav><article><h1>T</h1><p>a <b>b</b>c<br>d</p></article><p>" + LONG, "T\na bc d"),
    ("<article><p title='a > b'>x &amp; y&nbsp;\n z &lt;b&gt; &copy</p></article>", "x & y z <b> ©"),
    ("<article><ul><li>one<li>two</ul><p>last<p class=ad>buy<p>end<footer>no", "one\ntwo\nlast\nend"),
    ("<article>a<script>if (a < b) '<p>no</p>'</script><!-- <p>no --><style>no</style>b", "ab"),
    ("<article>text<div id='comments'><article><p>" + LONG + "</article></div></article>", "text"),
    ("<article><header><h1>Title</h1></header>x<aside>no</aside></article>", "Title\nx"),
    ("<header>no</header><main><p>yes<form>no<input></form></main>", "yes"),
    ("<form id=page><article>whole page in a form</article></form>", "whole page in a form"),
    ("<article>a</b></div><p>b</article><a href='cut", "a\nb"),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_surge_and_dive_without_marks():
    page = ("<body class='has-sidebar'><div>Menu</div><ul><li><a href=a>A rather long link text that "
            "is no article</a><li><a href=b>Another long link text of the menu</a></ul>"
            f"<h2>Title</h2><div>{LONG}</div><div>short</div><div>x</div><div>y</div><div>z</div>"
            f"<div>{MORE}</div><div>(c) site</div><div class='cookie-notice'>{LONG}</div></body>")
    assert main_text(page) == "\n".join(["Title", LONG.strip(), "short", "x", "y", "z", MORE.strip()])


def test_very_long_page():
    page = "<nav>" + "<a href=x>y</a>" * 50_000 + "</nav><article>" + "<p>One &amp; two</p>" * 50_000
    assert main_text(page) == "\n".join(["One & two"] * 50_000)


def test_table_of_pages(spark, tmp_path):
    rows = [(1, "u", "<article>Ä<p>b</p></article>", "kept"), (1, "u", "<article>Ä<p>b</p></article>", "kept"),
            (None, None, None, None), (3, "v", "", "kept")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, found string")
    assert extracted(pages).columns == [*pages.columns, "text"]
    assert extracted(pages.limit(0)).collect() == []
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted((tuple(r) for r in article_texts(spark, str(tmp_path)).collect()), key=str)
    assert found == [(1, "u", "Ä\nb", 3), (1, "u", "Ä\nb", 3), (3, "v", "", 0), (None, None, "", 0)]

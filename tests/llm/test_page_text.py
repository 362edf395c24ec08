"""Main text of made-up pages: declared, or found by comparing the pages of a site."""

import random

import pytest

from credere.llm.page_text import extract_text, host_of, main_text


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("plain  words\n here", "plain words here"), ("<p>one<p>two<br>more", "one\ntwo more"),
    ("<article><h1>A &amp; B</h1><p>x&nbsp;&lt;y&gt; &#8364;<b>z</b></p></article>", "A & B\nx <y> €z"),
    ("<nav><ul><li>Home</ul></nav><article><p>text</article><footer>foot", "text"),
    ("<main><header><h1>Title</h1></header><p>text</p><aside>more</aside><form>mail <input></form><div class='comments'><p>nice</p></div></main>", "Title\ntext"),
    ("<header>Site</header><div class='cookie-notice'>Agree</div><p>text</p><div id='sidebarLeft'>x</div>", "text"),
    ("<div class='has-sidebar'><main>text</main><div class='sidebar'>x</div></div>", "text"),
    ("<script>var a='</p><p>no</p>'</script><style>p{}</style><!-- <p>no --><p hidden>no</p><p>text</p>", "text"),
    ("<ul><li><a href=x>Home</a><li><a href=y>News</a></ul><p>text with <a href=z>a link</a></p>", "text with a link"),
    ("<article class='comment'><p>me too</p></article><div role='main'><p>text</p></div>", "text"),
    ("<article><ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>1<td>2</table></article>", "a\nb\nc\n1\n2"),
    ("<p>a < b && c</p></div></section><p>d", "a < b && c\nd"),
])
def test_page_by_itself(html, text):
    assert main_text(html) == text


def test_templates_of_a_site_are_left_out(spark):
    """Nothing in these pages says what is main text; only the comparison tells."""
    rng = random.Random(4)

    def page(i):
        body = "".join(f"<p>{' '.join(rng.choice('abcdefgh') * rng.randint(1, 9) for _ in range(8))} {i}</p>" for _ in range(rng.randint(1, 6)))
        return f"<body><div class=upper><p>Acme Times</p><p>Since 1901</p></div><div class=middle>{body}</div><div class=lower><p>All rights kept</p></div>"

    rows = [(i, f"https://Acme.example/{i}", page(i), "own") for i in range(30)]
    rows += [(100, "https://alone.example", rows[0][2], "own"), (101, None, None, None), (None, "x", "", None), rows[3], (102, "https://acme.example:80/copy", rows[3][2], "own")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, page string"))
    assert found.columns == ["page_id", "url", "html", "page", "main_text"]
    texts = {r.page_id: r.main_text for r in found.collect()}
    assert found.count() == len(rows)
    for i, _, html, _ in rows[:30]:
        inside = html.split("middle>")[1].split("</div>")[0]
        assert texts[i] == inside.replace("</p><p>", "\n").replace("<p>", "").replace("</p>", "")
    assert texts[102] == texts[3] and texts[100].startswith("Acme Times") and texts[101] == texts[None] == ""


def test_empty_table_stays_empty(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_hosts(spark):
    urls = ["http://A.b/c", "//x.y:8/", "https://me@h.i?q", "no host", None, "mailto:a@b"]
    assert [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(host_of("u")).collect()] == ["a.b", "x.y", "h.i", "", "", ""]

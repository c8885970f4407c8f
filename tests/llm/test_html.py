"""Main text of small pages written for the test."""

import random
from collections import Counter

import pytest

from tidewater.llm.html import main_text, page_blocks


def text(html):
    return "\n\n".join(t for t, _ in page_blocks(html))


@pytest.mark.parametrize("html, want", [
    ("", ""),
    ("plain &amp; simple", "plain & simple"),
    ("<p>a\n  b&nbsp;c<br>d<p><b>e<p>f</b> g", "a b c d\n\ne\n\nf g"),
    ("<body><nav>menu</nav><article><h1>T</h1><p>x <i>y</i>z</p></article><footer>f</footer></body>", "T\n\nx yz"),
    ("<article><header><h1>T</h1></header><p>x</p><aside>s</aside><div class='user-comments'><p>c</p></div></article>", "T\n\nx"),
    ("<div id=sidebar>s</div><div><p>one<script>var t='</p>';</script></p><form>f<input></form>two</div><!-- c -->", "one\n\ntwo"),
    ("<ul><li>a<li>b</ul><table><tr><td>c<td>d</table>", "a\n\nb\n\nc\n\nd"),
    ("<article><p>a</article></div></p>&lt;b&gt; &#233;", "a"),
    ("<div class='ad'><div><p>x</div></div>y < z", "y < z"),
    ("<div class='layout with-sidebar'><nav>n</nav><article>a</article><div class=sidebar>s</div></div>", "a"),
    ("<main><div class='has-comments'><form><article class='post has-comments'>a</article></form></div></main>", "a"),
    ("<form><div class='with-sidebar'><p>A long story</p><p>without marks</p><div id=sidebar>s</div></div></form><p>end</p>", "A long story\n\nwithout marks\n\nend"),
    ("<article>a</article><ol class=comments><li class=comment><article class='comment-body'>c</article></ol>", "a"),
    ("<article><p class='market-share'>a</p><section id='related-work'>b</section><div class=share-buttons>c</div></article>", "a\n\nb"),
    ("<div class='social-history'>a</div><div class='ad-slot-3'>b</div>", "a"),
    ("<template><article>t</article></template><p>x", "x"),
])
def test_blocks(html, want):
    assert text(html) == want


def test_template_of_a_host_goes(spark):
    page = lambda k: f"<div><p>Welcome to this site</p></div><div><p>Story {k}</p><p>Shared end</p></div>"
    rows = [(k, f"http://A.example/{k}", page(k)) for k in range(12)] + [(20 + k, f"http://b.example/{k}", page(k)) for k in range(5)]
    rows += [(40 + k, "http://c.example/", "<p>copy</p>") for k in range(15)] + [(60, None, None), (61, "", ""), (61, "", "")]
    rows += [(70 + k, "http://d.example/", f"<article><p>Same</p><div>Get the app</div><p>{k}</p></article>") for k in range(10)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in main_text(pages).collect()}
    assert found[3] == ("Story 3", 7)
    assert found[21][0] == "Welcome to this site\n\nStory 1\n\nShared end"
    assert found[41] == ("copy", 4) and found[60] == found[61] == ("", 0)
    assert found[75][0] == "Same\n\n5"
    assert main_text(pages).count() == len(rows)
    assert main_text(pages.limit(0)).count() == 0


def test_template_equals_counting_every_subtree(spark):
    """Made-up pages of sections in random order; a section on ten pages or more of its host is template."""
    rng = random.Random(4)
    pages = [(k, f"https://{rng.choice('ab')}.example/{k}", rng.sample(range(40), rng.randrange(1, 12))) for k in range(130)]
    hosts = Counter((url[:9], section) for _, url, sections in pages for section in sections)
    rows = [(k, url, "".join(f"<div><p>Section {s}</p><p>more of {s}</p></div>" for s in sections)) for k, url, sections in pages]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k, url, sections in pages:
        assert found[k] == "\n\n".join(f"Section {s}\n\nmore of {s}" for s in sections if hosts[url[:9], s] < 10)
    assert any(n >= 10 for n in hosts.values()) and any(n < 10 for n in hosts.values())

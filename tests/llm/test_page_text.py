"""Main text of pages: markup on small pages, and repeated strings against a plain count over a host.

All pages are made up for the tests.
"""

import random
from collections import defaultdict

import pytest

from candlewick.llm import pages

SCHEMA = "page_id long, url string, html string, host int, part string"


@pytest.mark.parametrize(("html", "texts"), [
    ('<main class="no-sidebar"><p>Whole text</p></main>', ["Whole text"]),
    ('<article class="post has-comments"><p>All of it</p></article>', ["All of it"]),
    ("<article><p class='share'>x<p>First real paragraph.</article>", ["First real paragraph."]),
    ("<nav><ul><li>a<li>b</nav><p>x<p>y<div class=ad>z</div>w", ["x", "y", "w"]),
    ("<ul class=menu><li>a<article>real</article>", ["real"]),
    ("<article>t</article><section class=comments><article>me too</article></section>", ["t"]),
    ("<article><ul><li class=ad>q<li>r</ul></div><p>s</article>", ["r", "s"]),
    ("<article><table><tr><td class=ad>q<td>r<tr><td>s</table></article>", ["r", "s"]),
    ("", []), ("no markup &amp; all", ["no markup & all"]), ("<p>" + "word " * 30_000, ["word " * 29_999 + "word"]),
])
def test_markup(html, texts):
    assert [text for text, _ in pages.blocks(html)] == texts


def site(n):
    """Pages of one host: notices with and without an article around them, copies, and short phrases in common."""
    rng = random.Random(n)
    words = [a + b for a in "bdfgklmnprst" for b in ("ado", "eru", "ina", "olm", "ush", "yve")]
    prose = lambda k: " ".join(rng.choice(words) for _ in range(k))
    notice, terms, copied = prose(15), prose(12), prose(40)
    out = []
    for k in range(n):
        own = f"{prose(25)} at the end of the road {prose(10)}"
        if k % 3 == 0:
            html = f"<article><p>{own}</p><p>{terms}</p></article>"
        else:
            html = f"<div>Home</div><div>{own} {notice if k % 8 == 1 else ''} {prose(3)}</div><p>{terms}</p>"
        if k % 100 == 7:
            html = f"<article>{copied}</article>"
        out.append(html)
    return out


def plain(htmls):
    """The same rule with a dictionary of strings over the whole host."""
    found, holders = [pages.blocks(h or "") for h in htmls], defaultdict(set)

    def strings(block):
        words = block.split(" ")
        return [(k, tuple(words[k:k + pages.STRING])) for k in range(max(1, len(words) - pages.STRING + 1))]

    for page in found:
        for block, _ in page:
            for _, string in strings(block):
                holders[string].add(tuple(b for b, _ in page))
    texts = []
    for page in found:
        kept = []
        for block, article in page:
            share, least = ((pages.ARTICLE_SHARE, pages.ARTICLE_HOLDERS) if article else (pages.SHARE, pages.HOLDERS))
            gone = {k + i for k, s in strings(block) for i in range(len(s)) if len(holders[s]) >= max(least, share * len(found))}
            kept.append(" ".join(w for k, w in enumerate(block.split(" ")) if k not in gone))
        texts.append("\n\n".join(b for b in kept if b))
    return texts


@pytest.mark.parametrize("n", [2, 60, 1300])
def test_repeated_strings_equal_plain_count(spark, n):
    htmls = site(n)
    rows = [(k, f"http://Host.example/{k}", html, 1, "x") for k, html in enumerate(htmls)]
    rows += [(n, None, None, 1, "x"), (n + 1, "http://other.example/", "<p>lone page</p>", 1, "x")]
    got = {r.page_id: r.text for r in pages.main_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(got) == len(rows)
    assert [got[k] for k in range(n)] == plain(htmls)
    assert got[n] == "" and got[n + 1] == "lone page"
    assert all("at the end of the road" in got[k] for k in range(n) if k % 100 != 7)


def test_repeated_pages_and_no_pages(spark):
    page = (1, "http://a.example/", "<p>one two three four five six seven eight nine</p>", 1, "x")
    rows = pages.main_text(spark.createDataFrame([page] * 40, SCHEMA)).collect()
    assert [r.text for r in rows] == ["one two three four five six seven eight nine"] * 40
    assert pages.main_text(spark.createDataFrame([], SCHEMA)).count() == 0

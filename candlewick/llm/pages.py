"""Main text of web pages.

A page is read into blocks of text. Markup drops menus, adverts, forms and the like, and
tells which of the other blocks an article holds. Then the host has its say on every
block: the token streams of its pages are joined, a suffix array orders them, and long
strings that stand on many distinct pages are boilerplate. An article's words go only if
most of the host's pages have them; where no markup vouches for a block, a small share is
enough. What is left is unique to few pages and stays.

A large host is dealt into parts of some hundred pages, each with an array of its own. The
counts of all parts add up to those of the host; only what a single page of a part has
goes uncounted there, which is far below any share that matters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick._shipping import ship_with_tasks
from candlewick.llm.storage import stored
from candlewick.llm.text import mix

#: Pages of a host whose streams are joined at most (about).
PAGES = 500
#: Tokens of a string that can count as repeated; a shorter block counts as a whole.
STRING = 8
#: Share of a host's pages, and number of them, that make a string boilerplate: in any block, in an article.
SHARE, HOLDERS = 0.05, 3
ARTICLE_SHARE, ARTICLE_HOLDERS = 0.5, 10

#: Elements whose text is never part of an article.
LEFT_OUT = frozenset("head title script style noscript template nav header footer aside form button select textarea "
                     "iframe svg canvas object menu dialog".split())
#: Elements that hold the main text.
MAIN = frozenset(["article", "main"])
#: Elements that stand within a line; all others begin and end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that may go unclosed: which ones a new one ends, up to the element around them.
PEERS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "option": ("option", "select"),
         "tr": ("tr", "table tbody thead tfoot"), "td": ("td th", "tr"), "th": ("td th", "tr")}
#: Words in class, id or role that mark parts outside the article, and those that mark readers' or other articles.
OUTSIDE = re.compile(r"(?:.*[_-])?(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|menu|"
                     r"nav\w*|sidebar|side|breadcrumbs?|footer|header|masthead|comments?|disqus|replies|share|sharing|social|"
                     r"related|newsletter|subscribe|signup|login|search|pagination|widget)(?:[_-].*)?", re.I)
OTHERS = re.compile(r"(?:.*[_-])?(?:comments?|disqus|reply|replies|related|teaser)(?:[_-].*)?", re.I)
#: Names that say what a page has or lacks, not what an element is.
ABOUT_PAGE = re.compile(r"(?:no|has|with|without|hide|is)[_-]", re.I)
SPACE = re.compile(r"\s+")
OPEN, ARTICLE, OUT, OTHER = range(4)


def _names(attrs: list[tuple[str, str | None]], kind: re.Pattern) -> bool:
    """Whether a class, id or role marks the element as of this kind."""
    words = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split()
    return any(kind.fullmatch(w) and not ABOUT_PAGE.match(w) for w in words)


class _Blocks(HTMLParser):
    """Collects (text, whether an article holds it) for each block in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, int]] = []  # elements around this place, and what their text is

    def state(self) -> int:
        return self.open[-1][1] if self.open else OPEN

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip()
        self.parts = []
        if text:
            self.blocks.append((text, self.state() == ARTICLE))

    def _end_unclosed(self, tag: str) -> None:
        """End what a new element ends without a tag: a paragraph, or a list item or cell before it."""
        ended, around = PEERS.get(tag, ("p", ""))
        for k in range(len(self.open) - 1, -1, -1):
            name = self.open[k][0]
            if name in ended.split():
                del self.open[k:]
                return
            if name in around.split() or (not around and name not in INLINE):
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self.state() < OUT:
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
            self._end_unclosed(tag)
        if tag in VOID:
            return
        state = self.state()
        if state == OTHER or _names(attrs, OTHERS):
            state = OTHER
        elif tag in MAIN:
            if state != OUT or all(s != ARTICLE for _, s in self.open):  # it also ends a menu never closed
                state = ARTICLE
        elif tag in LEFT_OUT or (tag not in ("html", "body") and _names(attrs, OUTSIDE)):
            state = OUT
        self.open.append((tag, state))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if self.open[k][0] in MAIN and tag not in MAIN and tag != "body":
                return  # a stray tag doesn't end an article

    def handle_data(self, data: str) -> None:
        if self.state() < OUT:
            self.parts.append(data)


def blocks(html: str) -> list[tuple[str, bool]]:
    """Blocks of a page outside menus and the like, with whether markup says that an article holds them.

    Where a page has an article or main part with text, only that part's blocks remain.
    """
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [b for b in parser.blocks if b[1]] or parser.blocks


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [blocks(h) if h else [] for h in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), batch.column("host"),
             pa.array([[t for t, _ in page] for page in found], pa.list_(pa.string())),
             pa.array([any(article for _, article in page) for page in found], pa.bool_())],
            ["page_id", "url", "host", "blocks", "article"])


class _Stream:
    """Tokens of many pages one after another, and the strings that begin at each.

    A short block is filled up to a whole string, so that it counts as one. Strings don't
    cross blocks. Pages with the same text count as one page.
    """

    def __init__(self, pages: list[list[str]]):
        numbers: dict[str, int] = {}
        tokens, block, page, same = [], [], [], {}
        self.sizes, n_blocks = [], 0
        for blocks in pages:
            number = same.setdefault(tuple(blocks), len(same))
            for text in blocks:
                words = text.split(" ")
                self.sizes.append(len(words))
                ids = [numbers.setdefault(w, len(numbers)) for w in words] + [-1] * (STRING - len(words))
                tokens += ids
                block += [n_blocks] * len(ids)
                page += [number] * len(ids)
                n_blocks += 1
        self.n_pages, self.page = len(pages), np.array(page, np.int64)
        self.block, self.tokens = np.array(block, np.int64), np.array(tokens, np.int64)
        codes = [int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8).digest(), "little") for w in numbers]
        self.codes = np.array([*codes, 0], np.uint64)  # the last one is for fillers, numbered -1
        n = max(0, len(tokens) - STRING + 1)
        self.begins = np.flatnonzero(self.block[:n] == self.block[len(tokens) - n:]) if n else np.empty(0, np.int64)

    def ranks(self) -> np.ndarray:
        """Rank of the string at each place in a suffix array ordered through ``STRING`` tokens:
        ranks of 1, 2, 4, ... tokens give those of twice as many."""
        _, rank = np.unique(self.tokens, return_inverse=True)
        done, n = 1, len(self.tokens)
        while done < STRING:
            step = min(done, STRING - done)
            after = np.full(n, -1, np.int64)
            after[:n - step] = np.where(self.block[step:] == self.block[:n - step], rank[step:], -1)
            _, rank = np.unique(rank.astype(np.int64) * (n + 2) + after + 1, return_inverse=True)
            done += step
        return rank[self.begins]

    def holders(self) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct string's code, the same in every part, and how many pages have it."""
        if not len(self.begins):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        rank, page = self.ranks(), self.page[self.begins]
        order = np.lexsort((page, rank))
        rank, page = rank[order], page[order]
        first = np.ones(len(order), bool)
        first[1:] = rank[1:] != rank[:-1]
        new = first.copy()
        new[1:] |= page[1:] != page[:-1]
        counts = np.add.reduceat(new.astype(np.int64), np.flatnonzero(first))
        return self.string_codes(self.begins[order[first]]), counts

    def string_codes(self, begins: np.ndarray) -> np.ndarray:
        code = np.zeros(len(begins), np.uint64)
        for k in range(STRING):
            code = mix(code + self.codes[self.tokens[begins + k]] + np.uint64(k + 1))
        return code.view(np.int64)

    def covered(self, strings: np.ndarray) -> np.ndarray:
        """Which tokens, fillers left out, lie in one of these strings."""
        begins = self.begins[np.isin(self.string_codes(self.begins), strings)]
        cover = np.zeros(len(self.tokens) + 1, np.int64)
        np.add.at(cover, begins, 1)
        np.add.at(cover, begins + STRING, -1)
        return (np.cumsum(cover[:-1]) > 0)[self.tokens >= 0]


def _shared(table: pa.Table) -> pa.Table:
    """Strings that several pages of this part have, and how many do."""
    codes, counts = _Stream(table.column("blocks").to_pylist()).holders()
    codes, counts = codes[counts > 1], counts[counts > 1]
    return pa.table({"host": pa.array([table.column("host")[0].as_py()] * len(codes), pa.string()), "string": codes,
                     "n": counts})


def _settle(table: pa.Table, common: pa.Table) -> pa.Table:
    """Take boilerplate out of the pages of one part."""
    found, article = table.column("blocks").to_pylist(), table.column("article").to_pylist()
    stream = _Stream(found)
    strings, usual = common.column("string").to_numpy(), common.column("usual").to_numpy(zero_copy_only=False)
    gone = {False: stream.covered(strings).tolist(), True: stream.covered(strings[usual.astype(bool)]).tolist()}
    texts, at = [], 0
    for page, held in zip(found, article, strict=True):
        kept = []
        for block in page:
            words = block.split(" ")
            kept.append(" ".join(w for w, g in zip(words, gone[held][at:at + len(words)], strict=True) if not g))
            at += len(words)
        texts.append("\n\n".join(b for b in kept if b))
    return pa.table({"page_id": table.column("page_id"), "url": table.column("url"), "text": pa.array(texts, pa.string())})


def main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: one row (page_id, url, text) per input row.

    Reads page_id, url and html. White space inside a block becomes one space,
    blocks are joined by an empty line. Null or empty html gives an empty text. A
    null url is a host of its own. Repeated pages count once as evidence and each get
    their text.
    """
    url = F.col("url").cast("string")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://([^/?#]+)", 1))
    # Stored, so that its size is known when the pages join it.
    sizes = stored(pages.groupBy(host.alias("host")).agg(F.count("*").alias("pages"))
                   .withColumn("parts", F.ceil(F.col("pages") / PAGES)))
    parsed = pages.select("page_id", url.alias("url"), host.alias("host"), F.col("html").cast("string").alias("html")).mapInArrow(
        _parse, "page_id long, url string, host string, blocks array<string>, article boolean")
    part = F.pmod(F.xxhash64("page_id", "url"), F.col("parts")).alias("part")
    # Dealt by host and part, or a join by host would leave a large host in one task.
    parts = (parsed.join(sizes, "host").select("host", part, "page_id", "url", "blocks", "article")
             .repartition("host", "part").groupBy("host", "part"))
    n, all_pages = F.sum("n"), F.first("pages")
    common = (parts.applyInArrow(_shared, "host string, string long, n long").join(sizes, "host")
              .groupBy("host", "string").agg(
                  (n >= F.greatest(F.lit(HOLDERS), SHARE * all_pages)).alias("common"),
                  (n >= F.greatest(F.lit(ARTICLE_HOLDERS), ARTICLE_SHARE * all_pages)).alias("usual"), F.first("parts").alias("parts"))
              .where("common"))
    for_all_parts = common.select("host", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                                  "string", "usual").groupBy("host", "part")
    return parts.cogroup(for_all_parts).applyInArrow(_settle, "page_id long, url string, text string")


ship_with_tasks(__name__)

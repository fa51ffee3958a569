"""Main text of web pages by host consensus.

Pages of one host share a layout. Every page's containers are scored by the prose in them, links
counting against it, and each page votes for the path of its best one - tags and classes from the
root, without numbers, so that pages of one template agree. The votes are added up per host. Then
every page is read again under its host's winning path, with the headline and lead beside it; a page
that lacks the path uses its own best container.
"""

from __future__ import annotations

import hashlib
import html
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.common import read, stored

#: What follows the name of a tag: attributes, whose quoted values may hold ">". Never tries a character twice.
_REST = re.compile(r"""(?>[^>=]++|=\s*+(?>"[^"]*+"|'[^']*+'|(?!["'])))*+>""")
_NAME = re.compile(r"/?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
#: Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "xmp", "noembed", "noframes"}
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that are no part of an article.
_ASIDE = set("nav footer aside form menu button select dialog svg canvas object audio video head fieldset label datalist math".split())
#: Elements that part blocks of text.
_BLOCK = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_CONTAINER = {"article", "main", "section", "div", "td", "body", "html", "blockquote"}
#: Words in classes, ids and roles of menus, notices, adverts, forms, sidebars and reader comments.
_NOISE = set(
    "ad ads adv advert adverts advertisement advertising adsense banner banners sponsor sponsored promo promoted promotion"
    " nav navbar navigation menu breadcrumb breadcrumbs crumbs sidebar side rail footer foot masthead topbar toolbar"
    " cookie cookies consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login"
    " comment comments commentlist disqus replies reply respond share sharing social related recommended recommendations"
    " widget widgets pagination pager search complementary contentinfo form copyright legal skip hidden".split()
)
#: Of these, words that mean reader comments, which may hold more prose than the article.
_READERS = {"comment", "comments", "commentlist", "disqus", "replies", "reply", "respond"}
#: Classes of containers that hold an article, whatever other classes they have.
_ARTICLE = set("article body content entry layout main page post story text wrapper".split())
#: Words in classes of what stands above an article's body and belongs to it.
_LEAD = set("abstract dek headline intro lead lede standfirst subhead subheadline subtitle summary title".split())
#: Elements whose text is never read; others may turn out to hold the article, as a form around a whole page does.
_NEVER = _ASIDE - {"aside", "form", "fieldset"}
_INLINE = set("a abbr b big cite code em font i kbd mark q s small span strong sub sup time u".split())
#: Share of a page's prose that its best container holds, and words of prose that no advert has.
_MOST, _LONG = 0.8, 50
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")


class _Node:
    """An element: a hash of its path, how it is judged (``noise``, ``out``) and the blocks in it."""

    __slots__ = ("tag", "path", "parent", "noise", "article", "lead", "inner", "out", "first", "last", "top", "items", "classes")

    def __init__(self, tag: str, path: int, parent: _Node | None, first: int):
        self.tag, self.path, self.parent, self.first, self.last = tag, path, parent, first, first
        self.noise = ""  # "never", "readers", "head" or "some"
        self.article = self.lead = self.out = False
        self.classes = ""
        self.inner = parent is not None and (parent.inner or tag in ("article", "main"))
        self.top: _Node | None = None
        # the open p and li that a new one would end
        self.items = {} if parent is None or tag in _CONTAINER or tag in ("ul", "ol") else parent.items


class Page:
    """Blocks of text in page order, the elements around them, and which of them are content.

    Unclosed and crossed tags are taken as browsers do: a closing tag ends everything open inside its
    element, and one without an opening tag is ignored. Time and memory follow the page's length,
    however broken it is.
    """

    def __init__(self, page: str):
        self.texts: list[str] = []
        self.words: list[int] = []
        self.linked: list[int] = []
        self.of: list[_Node] = []
        self.heads: list[int] = []  # blocks in an h1
        self.nodes = [_Node("html", 0, None, 0)]
        self._parse(page)
        self._judge()

    def _parse(self, page: str) -> None:
        node, at, length, odd = self.nodes[0], 0, len(page), False
        open_: dict[str, int] = {}
        run: list[str] = []
        link, linked = False, 0

        def flush() -> None:
            nonlocal linked
            text = _SPACE.sub(" ", html.unescape("".join(run))).strip()
            run.clear()
            if text:
                if node.tag == "h1" or node.parent is not None and node.parent.tag == "h1":
                    self.heads.append(len(self.texts))
                self.texts.append(text)
                self.words.append(text.count(" ") + 1)
                self.linked.append(linked)
                self.of.append(node)
            linked = 0

        def close(up: _Node) -> _Node:
            """End everything open inside ``up``, and itself."""
            n = node
            while n is not up.parent:
                n.last = len(self.texts)
                open_[n.tag] -= 1
                if n.items.get(n.tag) is n:
                    del n.items[n.tag]
                n = n.parent
            return n

        while at < length:
            start = page.find("<", at)
            if start < 0:
                start = length
            if start > at:
                run.append(page[at:start])
                linked += len(run[-1].split()) if link else 0
            if start == length:
                break
            if page.startswith("<!--", start):
                end = page.find("-->", start + 4)
                at = end + 3 if end >= 0 else length
                continue
            name = _NAME.match(page, start + 1)
            if not name and page[start + 1 : start + 2] not in ("!", "?"):
                run.append("<")
                at = start + 1
                continue
            rest = None if odd or not name else _REST.match(page, name.end())
            end = rest.end() if rest else page.find(">", start) + 1
            odd = odd or bool(name) and not rest  # a quote is never closed: from here on, tags end at the next ">"
            at = end or length  # a tag that never ends is no text
            if not name or not end:
                continue
            tag, marked = name[1].lower(), page[name.end() : end - 1]
            if tag in _BLOCK or tag in _ASIDE:
                flush()
            if page[start + 1] == "/":
                link = link and tag not in ("a", "p", "li", "td")
                if open_.get(tag):
                    up = node
                    while up.tag != tag:
                        up = up.parent
                    flush()
                    node = close(up)
                continue
            if tag in _RAW:
                closing = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = closing.end() if closing else length
                continue
            link = link or tag == "a"
            if tag in _VOID or marked.endswith("/"):
                continue
            marks = {a[0].lower(): (a[1] or a[2] or a[3]) for a in _ATTRIBUTE.findall(marked)} if marked else {}
            if tag in _INLINE and not marks:
                continue
            if tag in ("p", "li") and tag in node.items:  # either ends an open one
                node = close(node.items[tag])
            classes = marks.get("class", "").lower()
            step = hash_of(node.path, tag, sorted(set(_WORDS.findall(classes))))
            child = _Node(tag, step, node, len(self.texts))
            if tag in ("p", "li"):
                child.items[tag] = child
            names = set(_WORDS.findall(f"{classes} {marks.get('id', '')} {marks.get('role', '')}".lower())) if marks else set()
            child.classes = classes
            child.article = not _ARTICLE.isdisjoint(classes.split()) or classes.startswith("layout")
            child.lead = not _LEAD.isdisjoint(names)
            hidden = "hidden" in marks or marks.get("aria-hidden") == "true" or re.search(r"display\s*:\s*none", marks.get("style", ""))
            if tag in _NEVER or hidden:
                child.noise = "never"
            elif tag == "header" and not node.inner:
                child.noise = "head"
            elif tag in _ASIDE:
                child.noise = "some"
            elif tag not in ("body", "html", "article", "main") and {"no", "has", "with", "without"}.isdisjoint(names):  # "no-sidebar" tells of the layout
                child.noise = "" if _NOISE.isdisjoint(names) else "some" if _READERS.isdisjoint(names) else "readers"
            if child.noise:
                flush()
                child.first = len(self.texts)
            open_[tag] = open_.get(tag, 0) + 1
            node = child
            self.nodes.append(node)
        flush()
        while node is not None:
            node.last = len(self.texts)
            node = node.parent

    def has_head(self, n: _Node) -> bool:
        at = bisect_left(self.heads, n.first)
        return at < len(self.heads) and self.heads[at] < n.last

    def _judge(self) -> None:
        """Find out which elements are no content. One that holds most of the page's prose is, whatever its class says."""

        def may_be_content(n: _Node) -> bool:
            if n.noise == "head":  # of an article, not of the page: the only headline, and no link to a front page
                alone = self.has_head(n) and n.first <= self.heads[0] and self.heads[-1] < n.last
                return alone and n.parent.tag not in ("body", "html") and not any(self.linked[n.first : n.last])
            return n.noise != "never" and (n.article or n.noise == "some" and self.has_head(n))

        maybe = {n for n in self.nodes if n.noise and may_be_content(n)}
        for n in self.nodes[1:]:
            n.out = n.parent.out or bool(n.noise) and n not in maybe
        held = self.sums(self.words)
        for n in self.nodes[1:]:
            small = n in maybe and n.noise != "head" and 2 * (held[n.last] - held[n.first]) <= held[-1]
            n.out = n.out or n.parent.out or small
        if not any(not n.out for n in self.of):
            every = [0]
            for words, linked in zip(self.words, self.linked):
                every.append(every[-1] + max(0, words - 2 * linked))
            some = [n for n in self.nodes if n.noise == "some" and not (n.parent.out and n.parent.noise == "never")]
            best = max(some, key=lambda n: every[n.last] - every[n.first], default=None)
            if best and every[best.last] - every[best.first] >= _LONG:
                inside = {best}
                best.out = False
                for n in self.nodes[1:]:
                    if n.parent in inside:
                        inside.add(n)
                        n.out = n.parent.out or bool(n.noise)

    def sums(self, values: list[int]) -> list[int]:
        """Running sums over the content blocks."""
        out = [0]
        for value, n in zip(values, self.of):
            out.append(out[-1] + (0 if n.out else value))
        return out

    def best(self) -> _Node:
        """The smallest container that holds most of the page's prose. An ``article`` or ``main`` element wins if it holds a quarter of the words."""
        words = self.sums(self.words)
        prose = self.sums([max(0, w - 2 * k) for w, k in zip(self.words, self.linked)])
        if not prose[-1]:
            prose = words
        boxes = [n for n in self.nodes if n.tag in _CONTAINER and not n.out]
        held = lambda n, sums: sums[n.last] - sums[n.first]
        named = [n for n in boxes if n.tag in ("article", "main") and held(n, words) and 4 * held(n, words) >= words[-1]]
        if named:
            return max(named, key=lambda n: (n.tag == "article", held(n, words)))
        return min((n for n in boxes if held(n, prose) >= _MOST * prose[-1]), key=lambda n: (held(n, words), n.last - n.first), default=self.nodes[0])

    def text(self, path: int | None) -> str:
        """Text of the containers at ``path``, or else of the best one, with what belongs to it; blocks joined by a space."""
        words = self.sums(self.words)
        chosen = [n for n in self.nodes if n.path == path and not n.out and words[n.last] > words[n.first]] if path is not None else []
        best = self.best() if len(chosen) != 1 else None
        if best in chosen:  # others of its path may be columns that only a number tells apart
            chosen = [n for n in chosen if n.classes == best.classes]
        chosen = chosen or [best]
        inside, above = bytearray(len(self.texts)), set()
        done = 0
        for n in chosen:
            inside[max(n.first, done) : max(n.last, done)] = b"\1" * (max(n.last, done) - max(n.first, done))
            done = max(done, n.last)
            up = n.parent
            while up is not None and up not in above:
                above.add(up)
                up = up.parent
        headless = not any(self.has_head(n) for n in chosen)
        named = all(n.tag in ("article", "main") for n in chosen)

        def belongs(block: int) -> bool:
            n, way = self.of[block], []
            if n in above:
                return not named
            while n.top is None and n.parent not in above:
                way.append(n)
                n = n.parent
            top = n.top or n
            n.top = top
            for w in way:
                w.top = top
            if headless and top.first < chosen[0].first and (top.tag == "h1" or self.has_head(top)):
                return True
            return not named and (top.tag not in _CONTAINER or top.lead)

        return " ".join(text for i, text in enumerate(self.texts) if not self.of[i].out and (inside[i] or belongs(i)))


def hash_of(path: int, tag: str, classes: list[str]) -> int:
    """Hash of a path with one more step; the same in every process."""
    return int.from_bytes(hashlib.blake2b(f"{path}/{tag}.{'.'.join(classes)}".encode(), digest_size=8).digest(), "little", signed=True)


def main_texts(pages: DataFrame) -> DataFrame:
    """``pages`` (``url, html``) with the column ``text`` in place of ``html``: each page's main text.

    NULL or empty pages, and pages without content, have an empty text. Pages whose url has no host
    vote together. Ties between paths go to the one with more words, then to the smaller hash.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.withColumn("_host", host)
    columns = [c for c in pages.columns if c not in ("html", "_host", "text")]

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for h, page in zip(batch["_host"], batch["html"]):
                if page:
                    read_page = Page(page)
                    rows.append((h, read_page.best().path, 1, read_page.sums(read_page.words)[-1]))
            votes = pd.DataFrame(rows, columns=["_host", "path", "pages", "words"])
            yield votes.groupby(["_host", "path"], as_index=False).sum()

    def read_again(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text = [Page(page).text(int(path)) if page else "" for page, path in zip(batch["html"], batch["_path"])]
            yield batch[columns].assign(text=text)

    votes = pages.select("_host", "html").mapInPandas(vote, "_host string, path bigint, pages bigint, words bigint")
    sums = votes.groupBy("_host", "path").agg(F.sum("pages").alias("pages"), F.sum("words").alias("words"))
    best = sums.groupBy("_host").agg(F.min(F.struct(-F.col("pages"), -F.col("words"), "path"))["path"].alias("_path"))
    ruled = pages.join(stored(best, "layouts"), "_host", "left").withColumn("_path", F.coalesce("_path", F.lit(0)))
    kept = ruled.select(*columns, "html", "_path")
    return kept.mapInPandas(read_again, pages.select(*columns, F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_texts(read(spark, folder, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))

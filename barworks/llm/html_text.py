"""Main text of web pages, without what a site repeats on its pages."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate, compress, takewhile

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import written

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold article text.
DROPPED = frozenset("head title script style noscript template button select textarea iframe object svg canvas".split())
#: Elements that are dropped unless the article is in them.
ASIDE = frozenset("nav header footer aside menu dialog".split())
#: What may stand in a page's head; anything else ends it, closed or not.
IN_HEAD = frozenset("base link meta title script style noscript template".split())
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
#: Words in a class or id that mark adverts, menus, notices and reader comments.
DROPPED_NAMES = re.compile(r"(?<![a-z])(ads?|advert(s|isement|ising)?|sponsor(ed)?|promo|banner|nav(bar|igation)?|menu|"
                           r"breadcrumbs?|sidebar|side-bar|header|footer|masthead|cookies?|consent|gdpr|notice|popup|modal|newsletter|"
                           r"subscribe|subscription|share|sharing|social|related|recommended|comments?|"
                           r"disqus|respond|login|signup)(?![a-z])", re.I)
#: How a name begins that tells what an element has or lacks, not what it is.
ABOUT_OTHERS = re.compile(r"(has|have|no|not|with|without|hide|show|is|js)-", re.I)
#: Weight of the text in an element with a clear name: it stays only where there is next to no other text.
SURE = 0.01
#: Elements that may be a site's template; single paragraphs and headings are left to the article.
CONTAINERS = frozenset("div section ul ol dl table figure details center fieldset form".split()) | ASIDE
#: What a start tag closes if it is still open.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}


def doubt_of(tag: str, attrs: dict[str, str | None]) -> float | None:
    """How much an element's own text weighs against dropping it, or null if nothing speaks for that.

    A name with a listed word is a clear sign, as in ``comment-list``, unless it tells what the element has
    or lacks, as ``has-sidebar`` does.  A form may be around the whole page.
    """
    if tag in ASIDE or (role := (attrs.get("role") or "").lower()) in DROPPED_ROLES and role != "form":
        return 0
    names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}".replace("_", "-")
    if DROPPED_NAMES.search(names):
        return SURE if any(DROPPED_NAMES.search(n) and not ABOUT_OTHERS.match(n) for n in names.split()) else 1
    return 1 if tag == "form" or role == "form" else None


@dataclass
class Element:
    tag: str
    dropped: bool
    main: bool
    start: int
    doubt: float | None = None
    #: Grows with the blocks and the closed elements inside, so nothing is hashed twice.
    content: xxhash.xxh3_64 = field(default_factory=xxhash.xxh3_64)


@dataclass
class Page(HTMLParser):
    """Collects blocks of text and, of the elements that may be a template, the blocks and hash."""

    opened: list[Element] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    in_main: list[bool] = field(default_factory=list)
    subtrees: list[tuple[int, int, int]] = field(default_factory=list)
    articles: list[tuple[str, int, int]] = field(default_factory=list)
    asides: list[tuple[float, int, int]] = field(default_factory=list)
    text: list[str] = field(default_factory=list)
    #: Whether all text of the open block is in inline elements with a listed name.
    all_named: bool = True

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)

    def end_block(self) -> None:
        """White space inside a block becomes one space."""
        if block := " ".join("".join(self.text).split()):
            self.blocks.append(block)
            self.in_main.append(bool(self.opened and self.opened[-1].main))
            if self.all_named:
                self.asides.append((SURE, len(self.blocks) - 1, len(self.blocks)))
            if around := next((e for e in reversed(self.opened) if e.tag not in INLINE), None):
                around.content.update(block.encode() + b"\n")
        self.text.clear()
        self.all_named = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        if tag == "body" or tag not in IN_HEAD:
            self.end_head(tag == "body")
        if tag in VOID:
            return
        if tag in CLOSES:
            for i in range(len(self.opened) - 1, -1, -1):
                if self.opened[i].tag in CLOSES[tag]:
                    self.shut(i)
                    break
                if self.opened[i].tag in ("ul", "ol", "dl", "table", "select"):
                    break
        above = self.opened[-1] if self.opened else Element("", False, False, 0)
        named = dict(attrs)
        doubt = None if tag in ("html", "body", "main", "article") else doubt_of(tag, named)
        dropped = above.dropped or tag in DROPPED or "hidden" in named or named.get("aria-hidden") == "true"
        self.opened.append(Element(tag, dropped, above.main or tag in ("article", "main"), len(self.blocks), doubt))

    def end_head(self, anywhere: bool = False) -> None:
        """Close a head that has no end tag: one that is open innermost, or ``anywhere``."""
        for i, e in enumerate(self.opened[:2]):
            if e.tag == "head" and (anywhere or i == len(self.opened) - 1):
                self.shut(i)
                break

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.opened) - 1, -1, -1):
            if self.opened[i].tag == tag:
                self.shut(i)
                return
            if self.opened[i].tag not in INLINE and tag in INLINE:
                return

    def shut(self, index: int) -> None:
        """Close an element and what is still open in it; inline elements don't end a block."""
        if any(e.tag not in INLINE for e in self.opened[index:]):
            self.end_block()
        while len(self.opened) > index:
            e = self.opened.pop()
            if e.tag in INLINE:
                continue
            if e.dropped or len(self.blocks) == e.start:
                continue
            e.content.update(e.tag.encode())
            if around := next((a for a in reversed(self.opened) if a.tag not in INLINE), None):
                around.content.update(e.content.digest())
            if e.tag in CONTAINERS:
                self.subtrees.append((e.content.intdigest() - (1 << 63), e.start, len(self.blocks)))
            if e.tag in ("article", "main"):
                self.articles.append((e.tag, e.start, len(self.blocks)))
            if e.doubt is not None:
                self.asides.append((e.doubt, e.start, len(self.blocks)))

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self.end_head()
        if not (self.opened and self.opened[-1].dropped):
            self.text.append(data)
            if self.all_named and not data.isspace():
                inline = takewhile(lambda e: e.tag in INLINE, reversed(self.opened))
                self.all_named = any(e.doubt is not None for e in inline)

    def beside_article(self) -> list[bool]:
        """For each block, whether it is in an element that is dropped.

        Such an element stays if it holds ``main`` or the longest ``article``, or if its text, weighed by
        its doubt, is more than the text around it that is in no other such element.
        """
        ends = list(accumulate(map(len, self.blocks), initial=0))
        longest = max((a for a in self.articles if a[0] == "article"), key=lambda a: ends[a[2]] - ends[a[1]], default=None)
        hearts = [a for a in self.articles if a[0] == "main" or a == longest]
        # Outer elements close after inner ones, so backwards the innermost element writes its number last.
        innermost, around, above = [-1] * len(self.blocks), [-1] * len(self.asides), []
        for i, (_, s, e) in reversed(list(enumerate(self.asides))):
            while above and not self.asides[above[-1]][1] <= s < e <= self.asides[above[-1]][2]:
                above.pop()
            around[i] = above[-1] if above else -1
            above.append(i)
            innermost[s:e] = [i] * (e - s)
        clear = [0] * (len(self.asides) + 1)
        for i, block in zip(innermost, self.blocks, strict=True):
            clear[i] += len(block)
        for i in reversed(range(len(self.asides))):
            clear[i] += clear[around[i]]
        gone = [False] * len(self.blocks)
        for i, (doubt, s, e) in enumerate(self.asides):
            own = sum(len(self.blocks[j]) for j in range(s, e) if not gone[j])
            if not any(s <= first and end <= e for _, first, end in hearts) and own * doubt <= clear[around[i]]:
                gone[s:e] = [True] * (e - s)
        return gone

    def finish(self) -> tuple[list[str], list[bool], list[tuple[int, int, int, bool]]]:
        """All blocks, which of them seem to be the article, and all possible templates.

        Text outside ``main`` and ``article`` is left out only if most of the text is inside.
        """
        self.close()
        self.end_block()
        self.shut(0)
        left = [not gone for gone in self.beside_article()]
        marked = [inside and stays for inside, stays in zip(self.in_main, left, strict=True)]
        if 2 * sum(map(len, compress(self.blocks, marked))) > sum(map(len, compress(self.blocks, left))):
            left = marked
        sizes = list(accumulate((len(b) * stays for b, stays in zip(self.blocks, left, strict=True)), initial=0))
        return self.blocks, left, [(h, s, e, 2 * (sizes[e] - sizes[s]) > sizes[-1]) for h, s, e in self.subtrees]


def read_page(html: str | None) -> tuple[list[str], list[bool], list[tuple[int, int, int, bool]]]:
    """Text blocks of one page in order, whether each seems to be the article's, and what may be a template.

    The latter are hash, first and end block, and whether most of the article is in it.
    """
    page = Page()
    page.feed(html or "")
    return page.finish()


def page_parts(html: Column) -> Column:
    """``read_page`` as a column: a struct of ``blocks``, ``article`` and ``subtrees``."""
    subtree = pa.struct([("hash", pa.int64()), ("first", pa.int32()), ("end", pa.int32()), ("most", pa.bool_())])

    @F.arrow_udf("blocks array<string>, article array<boolean>, "
                 "subtrees array<struct<hash: long, first: int, end: int, most: boolean>>")
    def parts(pages: pa.Array) -> pa.Array:
        blocks, article, trees = zip(*(read_page(p.as_py()) for p in pages), strict=True) if len(pages) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(blocks, pa.list_(pa.string())), pa.array(article, pa.list_(pa.bool_())),
             pa.array([[dict(zip(subtree.names, s, strict=True)) for s in t] for t in trees], pa.list_(subtree))],
            names=["blocks", "article", "subtrees"])

    return parts(html)


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z lower-cased; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def main_text(pages: DataFrame, least_pages: int = 5, least_share: float = 0.05, enough_pages: int = 100,
              id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: its id, URL and the ``text`` of its article.

    The site's template goes first: subtrees, menus and footers included, are hashed and counted per
    host over different articles, and those on at least ``least_pages`` pages and
    ``least_share`` of the host's pages are deleted; on a large host, ``enough_pages`` suffice.  Copies of one page
    count once, so a copied article isn't taken for a template.  Where that would
    leave a page without text, a subtree with most of its text stays.  Menus, adverts and
    the like that differ from page to page go by element, role and name.  Only hashes and places of subtrees are shuffled
    until the deleted places return to their pages.

    A null or empty page has an empty text.  Repeated rows are pages of their own.
    """
    read = pages.select(F.col(id_col), F.col(url_col), page_parts(F.col(html_col)).alias("page")) \
        .select(id_col, url_col, "page.*", host_of(F.col(url_col)).alias("host"))
    read = written(read.withColumn("row", F.monotonically_increasing_id()), "pages")
    left = "filter(blocks, (b, i) -> article[i] and (gone is null or not exists(gone, g -> i >= g.first and i < g.end{})))".format
    joined = F.expr("concat_ws(' ', filter(blocks, (b, i) -> article[i]))").alias("text")
    trees = read.where(F.size("subtrees") > 0)
    if trees.isEmpty():
        return read.select(id_col, url_col, joined)
    texts = F.xxhash64(joined)
    sizes = read.select("host", texts.alias("page")).distinct().groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    spans = trees.select("row", "host", texts.alias("page"), F.explode("subtrees").alias("tree")) \
        .select("row", "host", "page", "tree.*")
    needed = F.greatest(F.lit(least_pages), F.least(F.lit(enough_pages), least_share * F.col("pages")))
    template = written(spans.select("host", "hash", "page").distinct().groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n"))
                       .join(sizes, "host").where(F.col("n") >= needed)
                       .select("host", "hash"), "templates")
    # A page has few subtrees, so its spans make a short list.
    gone = written(spans.join(template, ["host", "hash"]).groupBy("row")
                   .agg(F.collect_set(F.struct("first", "end", "most")).alias("gone")), "template-spans")
    clean = trees.join(gone, "row", "left").withColumn("left", F.expr(left(""))) \
        .select(id_col, url_col, F.concat_ws(" ", F.when(F.size("left") > 0, F.col("left"))
                                             .otherwise(F.expr(left(" and not g.most")))).alias("text"))
    return read.where(F.size("subtrees") == 0).select(id_col, url_col, joined).unionByName(clean)

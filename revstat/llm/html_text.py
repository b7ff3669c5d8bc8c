"""Main text of web pages by text-to-tag ratios."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose start or end ends a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody "
    "td tfoot th thead tr ul".split()
)
# Elements that never hold article text.
HIDDEN = frozenset(
    "head title script style noscript template nav footer aside button select textarea input iframe object embed svg math "
    "canvas audio video map menu dialog datalist noframes search".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words in class, id or role that mark a part beside the article.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|newsletter|subscri\w*|"
    r"sidebar|side|widget|related|recommend\w*|share|sharing|social|comments?|replies|disqus|respond|discussion|nav\w*|menu|breadcrumbs?|"
    r"pagination|pager|footer|header|masthead|toolbar|login|signup|search|complementary|contentinfo|navigation|dialog)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Whole names of sections for reader comments, which are never article text however long they are.
COMMENTS = re.compile(
    r"(?:^|\s)(?:(?:reader|user|post|article|page|blog|entry)s?[_-])?(?:comments?|replies|responses|discussion|disqus)(?:[_-]?(?:list|section|area|thread|wrapper|container|box|block|s))?(?:$|\s)",
    re.IGNORECASE,
)
# Elements that structure an article.  Their ids are link targets made of headings ("side-effects"), not names of page parts.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 hgroup dt figcaption caption".split())
# An id names a part of the page if it consists of words for such parts and of these.
PART = re.compile(
    r"(?:posts?|articles?|stories|links?|list|items?|box|bar|area|section|content|wrapper|wrap|container|block|panel|form|buttons?|icons?|"
    r"top|bottom|left|right|main|site|page|primary|secondary|global|[0-9]+)", re.IGNORECASE,
)
# Containers that hold the article of a page.
ARTICLE = frozenset(("article", "main"))
# Containers that can be the region of an article; "" is the page itself.
LAYOUT = frozenset(("", "html", "body", "div", "section", "td"))
# Names of an article's own header, which holds its title.
TITLE = re.compile(r"(?<![^\s_-])(?:entry|post|article|story|content)[_-]+header(?![^\s_-])", re.IGNORECASE)
HEADER = re.compile(r"(?<![^\s_-])header(?![^\s_-])", re.IGNORECASE)
# A new block of these closes an open paragraph, as browsers do.
_SPACES = re.compile(r"\s+")


def beside_article(tag: str, names: str, element_id: str) -> bool:
    """Whether an element's class, role or id puts it beside the article."""
    if tag in HEADINGS or tag in ("html", "body", "article", "main"):
        return False
    if BESIDE.search(names):
        return True
    words = re.split(r"[\s_-]+", element_id.strip())
    # On a section, an id of one word can be its heading too: "discussion", "search".
    if tag == "section" and len(words) == 1:
        return False
    return any(BESIDE.fullmatch(w) for w in words) and all(BESIDE.fullmatch(w) or PART.fullmatch(w) for w in words)


class Blocks(HTMLParser):
    """Collects the text blocks of a page with their tag counts and containers.

    Forms, and elements that their names put beside the article, are suspects.
    They are hidden, but for those whose numbers are in ``shown``; without
    ``shown`` none is.  Comment sections are always hidden.
    """

    def __init__(self, shown: set[int] | None = None):
        super().__init__(convert_charrefs=True)
        self.shown = shown
        self.suspects = [-1]  # suspect number -> number of the one around it; 0 stands for none
        self.around = [0]  # container number -> suspect around it
        self.open: list[tuple[str, bool, int, int]] = []  # tag, hidden, container number, suspect
        self.places: dict[str, list[int]] = {}  # tag -> where it stands in the list of open elements
        self.walls: list[int] = []  # where blocks stand in that list
        self.articles = 0
        self.hidden = 0
        self.parents = [0]  # container number -> number of the one around it
        self.kinds = [""]
        self.blocks: list[tuple[str, int, int]] = []  # text, tags, container
        self.within: list[int] = []  # suspect around each block
        self.parts: list[str] = []
        self.tags = 0

    def cut(self) -> None:
        text = _SPACES.sub(" ", "".join(self.parts)).strip()
        if text:
            _, _, where, suspect = self.open[-1] if self.open else ("", False, 0, 0)
            self.blocks.append((text, self.tags, where))
            self.within.append(suspect)
            self.tags = 0
        self.parts.clear()

    def handle_starttag(self, tag, attrs):
        self.tags += 1
        if tag in BLOCKS:
            self.cut()
            if self.open and self.open[-1][0] == "p":
                self._close(len(self.open) - 1)
        elif tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        values = {k: v for k, v in attrs if v}
        names, element_id = f"{values.get('class', '')} {values.get('role', '')}", values.get("id", "")
        title = bool(TITLE.search(f"{names} {element_id}"))
        if title or self.articles:
            names, element_id = HEADER.sub("", names), HEADER.sub("", element_id)
        _, _, where, suspect = self.open[-1] if self.open else ("", False, 0, 0)
        off = tag in HIDDEN or any(k == "hidden" for k, _ in attrs) or (tag == "header" and not self.articles and not title)
        if COMMENTS.search(names) or (tag not in HEADINGS and tag != "section" and COMMENTS.search(element_id)):
            off = True
        elif tag == "form" or beside_article(tag, names, element_id):
            self.suspects.append(suspect)
            suspect = len(self.suspects) - 1
            off = off or (self.shown is not None and suspect not in self.shown)
        if tag in BLOCKS and tag != "p":
            self.parents.append(where)
            self.kinds.append(tag)
            self.around.append(suspect)
            where = len(self.parents) - 1
        self.places.setdefault(tag, []).append(len(self.open))
        if tag in BLOCKS:
            self.walls.append(len(self.open))
        self.open.append((tag, off, where, suspect))
        self.articles += tag in ARTICLE
        self.hidden += off

    def _close(self, at: int) -> None:
        """Close the open elements from place ``at`` on."""
        while len(self.open) > at:
            tag, off, _, _ = self.open.pop()
            self.places[tag].pop()
            if tag in BLOCKS:
                self.walls.pop()
            self.articles -= tag in ARTICLE
            self.hidden -= off

    def handle_endtag(self, tag):
        self.tags += 1
        if tag in BLOCKS:
            self.cut()
        at = self.places.get(tag)
        # A formatting end tag does not close the blocks opened since.
        if at and (tag in BLOCKS or not self.walls or at[-1] > self.walls[-1]):
            self._close(at[-1])

    def handle_data(self, data):
        if not self.hidden:
            self.parts.append(data)


def content_mask(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """Which lines belong to the dense cluster of smoothed text-to-tag ratios.

    The ratios are smoothed with a Gaussian; the threshold then moves to the
    middle between the means of the lines above and below it until it rests.
    """
    radius = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    smooth = np.convolve(np.pad(ratios, radius, mode="edge"), kernel / kernel.sum(), mode="valid")
    threshold = smooth.mean()
    while True:
        high = smooth >= threshold
        if high.all():
            return high
        new = (smooth[high].mean() + smooth[~high].mean()) / 2
        if abs(new - threshold) < 1e-9 * max(1.0, abs(threshold)):
            return high
        threshold = new


def parsed(html: str, shown: set[int] | None = None) -> Blocks:
    parser = Blocks(shown)
    parser.feed(html)
    parser.close()
    parser.cut()
    return parser


def core_weights(parser: Blocks) -> tuple[np.ndarray, list[float]]:
    """The characters of each block that is core text, and their sum per container."""
    size = np.array([len(text) for text, _, _ in parser.blocks], float)
    core = size * content_mask(size / np.maximum(1, [tags for _, tags, _ in parser.blocks]))
    weight = [0.0] * len(parser.parents)
    for (_, _, at), n in zip(parser.blocks, core):
        weight[at] += n
    for i in range(len(weight) - 1, 0, -1):  # containers are numbered from the outside in
        weight[parser.parents[i]] += weight[i]
    return core, weight


def holding_article(parser: Blocks) -> set[int]:
    """Suspects that hold the article, or most of the core text."""
    core, weight = core_weights(parser)
    held = [0.0] * len(parser.suspects)
    for n, i in zip(core, parser.within):
        held[i] += n
    for i in range(len(held) - 1, 0, -1):  # suspects are numbered from the outside in
        held[parser.suspects[i]] += held[i]
    shown = {i for i, n in enumerate(held) if i and n > weight[0] / 2}
    articles = [i for i, kind in enumerate(parser.kinds) if kind in ARTICLE and weight[i]]
    around = parser.around[max(articles, key=weight.__getitem__)] if articles else 0
    while around:
        shown.add(around)
        around = parser.suspects[around]
    return shown


def main_text(html: str) -> str:
    """The article of a page, one line per block.

    Parser events give lines of text with the number of tags before them.  The
    lines with high smoothed text-to-tag ratios are the core of the article.
    The article's region is the container that holds most of the core text:
    the nearest ``article`` or ``main`` around it, or else the smallest layout
    element, widened while there is core text right beside it.  Every visible
    block in that region belongs to the article, short ones too.  So of several
    articles the one with over half of the core text is the page's, the others
    being teasers; if none has as much, the page is a list of posts and all stay.
    """
    parser = parsed(html)
    if len(parser.suspects) > 1:
        parser = parsed(html, holding_article(parser) if parser.blocks else set())
    blocks, parents, kinds = parser.blocks, parser.parents, parser.kinds
    if not blocks:
        return ""
    _, weight = core_weights(parser)
    held = [i for i in range(len(weight)) if weight[i] > weight[0] / 2]
    named = [i for i in held if kinds[i] in ARTICLE]
    if named:
        region = named[-1]
    else:
        count = [0] * len(parents)
        for _, _, at in blocks:
            count[at] += 1
        for i in range(len(count) - 1, 0, -1):
            count[parents[i]] += count[i]
        region = top = ([i for i in held if kinds[i] in LAYOUT] or [0])[-1]
        while top:
            top = parents[top]
            if weight[top] > weight[region]:
                region = top
            elif count[top] > count[region]:  # other text beside it, but no core text
                break
        while kinds[region] not in LAYOUT:
            region = parents[region]
    inside = [i == region for i in range(len(weight))]
    for i in range(region + 1, len(weight)):
        inside[i] = inside[parents[i]]
    return "\n".join(text for text, _, at in blocks if inside[at])


def _extract(batches):
    for batch in batches:
        texts = [main_text(x or "") for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` with the main text of every page.

    ``pages`` needs ``page_id, url, html``.  White space inside a block becomes
    one space; blocks are joined by newlines.  A null or empty page, or one
    without visible text, has an empty text.
    """
    kinds = dict(pages.dtypes)
    rows = pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
    return rows.mapInArrow(_extract, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")

"""Main text of web pages by two passes of block rules.

The first pass decides blocks by where they stand, how many of their words are
links, how many are stop words and how long they are.  Names of elements are
evidence only: they mark no more than a part of a page's text.  Short blocks that it
can't decide take the label of the nearest decided block of their article.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sevora.llm.stages import python_ready, read_table

#: Common function words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
the of and to in a is that for it was on are as with be by this at from or an have not they which you but his her all
de la le les et des en un une du est que qui dans pour au sur pas avec ce il se ne par plus
der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es an werden aus er hat dass
el los las del y una con no por su para al lo como más o pero sus
""".split())
#: Elements whose text is never shown or never part of an article.
OUTSIDE = frozenset("nav footer aside form button select textarea menu dialog head script style noscript template iframe svg "
                    "object canvas audio video".split())
#: Elements that end a block.
BLOCKS = frozenset("address article aside blockquote body br center dd details dialog div dl dt fieldset figcaption figure footer "
                   "form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table tbody td tfoot th thead "
                   "tr ul title".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Words of a class, id or role that mark menus, headers, footers, sidebars, notices, adverts and comments.
HINTS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr "
                  "notice notices alert popup modal overlay sidebar aside widget comment comments disqus respond replies reply "
                  "menu nav navbar navigation navigation breadcrumb breadcrumbs pagination pager masthead header footer "
                  "copyright contentinfo complementary search share sharing social related recommended newsletter subscribe "
                  "subscription login signup".split())
#: Words that may stand beside those in a compound name; with any other word the name says something else.
BESIDE = frozenset("site page main top bottom left right inner outer box bar block area list item items wrapper wrap container section "
                   "content text links link icon icons button buttons area zone slot unit form thread count entry post article story "
                   "global primary secondary fixed sticky mobile desktop js is has".split())
#: A header of one of these is the title of a text.
TITLED = frozenset("entry post article story content text".split())
ROOTS = frozenset("article main".split())
#: Elements whose start ends an open one of the given kinds, if its end tag was left out.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("ul ol menu dl table".split())

#: Letters of scripts that put no spaces between words; two of them count as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]")

LINK_SHARE, STOP_SHARE, SHORT_WORDS = 0.5, 0.15, 12
#: Hints that leave less than this share of the words are void.
LEFT_SHARE = 0.1


def length(text: str) -> int:
    """Words of a text."""
    return len(text.split()) + (0 if text.isascii() else len(UNSPACED.findall(text)) // 2)


def hinted(names: str) -> bool:
    """Whether a class, id or role says that an element stands beside the article."""
    for name in re.findall("[a-z]+(?:[-_][a-z]+)*", names.lower()):
        parts = set(re.split("[-_]", name))
        if parts & HINTS and parts <= HINTS | BESIDE and not (parts & TITLED and "header" in parts):
            return True
    return False


@dataclass
class Block:
    article: int
    outside: bool
    #: Elements with hints, around the block's article and within it.
    around: tuple[int, ...] = ()
    within: tuple[int, ...] = ()
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def running(self) -> int:
        """Words of a block that is long and has few links, else 0."""
        size = 0 if self.outside else length("".join(self.parts))
        return size if size >= SHORT_WORDS and self.linked <= LINK_SHARE * size else 0

    def label(self) -> bool | None:
        """True for main text, False for the rest, None when undecided."""
        if self.outside:
            return False
        text = "".join(self.parts)
        words, size = text.split(), length(text)
        if self.linked > LINK_SHARE * size:
            return None if self.article and size >= SHORT_WORDS else False
        if size < SHORT_WORDS:
            return None
        stop = sum(w.strip(".,;:!?").lower() in STOP_WORDS for w in words)
        return True if stop >= STOP_SHARE * len(words) else None


class Blocks(HTMLParser):
    """Splits a page into blocks; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool, tuple[int, ...], tuple[int, ...]]] = []
        self.articles = self.links = self.hints = 0
        self.blocks: list[Block] = []
        self.fresh = True

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>``, which is a comment in a page, up to the next bracket."""
        return self.rawdata.find(">", i) + 1 or -1

    def end_open(self, tag: str) -> None:
        """End the paragraph, list item or cell that the start of ``tag`` ends."""
        for i in range(len(self.open) - 1, -1, -1):
            name = self.open[i][0]
            if name == "p" or name in ENDS.get(tag, ()):
                del self.open[i:]
            elif name in LISTS or name in BLOCKS and tag not in ENDS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.fresh |= tag in BLOCKS
        if tag in BLOCKS and tag != "br" and self.open:
            self.end_open(tag)
        if tag == "a":
            self.links += 1
        elif tag not in VOID and (tag in BLOCKS or tag in OUTSIDE) and tag not in ("p", "li", "dt", "dd", "td", "th", "tr") or \
                tag not in VOID and any(k in ("class", "id", "role", "hidden") for k, _ in attrs):
            _, article, outside, around, within = self.open[-1] if self.open else ("", 0, False, (), ())
            named = any(k in ("class", "id", "role") and hinted(v or "") for k, v in attrs)
            if tag in ROOTS:
                self.articles += 1
                article = self.articles
                around, within = around + within, ()
            elif tag not in ("html", "body"):
                outside |= tag in OUTSIDE or any(k == "hidden" for k, _ in attrs) or tag == "header" and not article
                if named:
                    self.hints += 1
                    within += (self.hints,)
            self.open.append((tag, article, outside, around, within))

    def handle_endtag(self, tag: str) -> None:
        self.fresh |= tag in BLOCKS
        if tag == "a":
            self.links = max(0, self.links - 1)
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                self.links = self.links if tag not in BLOCKS else 0
                break

    def handle_data(self, data: str) -> None:
        if self.fresh and data.strip():
            _, article, outside, around, within = self.open[-1] if self.open else ("", 0, False, (), ())
            self.blocks.append(Block(article, outside, around, within))
            self.fresh = False
        if not self.fresh:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += length(data) if self.links else 0


def apply_hints(blocks: list[Block]) -> None:
    """Mark blocks in elements with hints as outside, unless that takes nearly all words that aren't links.

    An article clears the hints around it when no other article has text without them.
    """
    if not any(b.around or b.within for b in blocks):
        return
    sizes = [0 if b.outside else max(0, length("".join(b.parts)) - b.linked) for b in blocks]
    in_articles = sum(n for b, n in zip(blocks, sizes) if b.article and not b.within)
    if sum(n for b, n in zip(blocks, sizes) if b.article and not b.within and not b.around) < LEFT_SHARE * in_articles:
        for b in blocks:
            b.around = ()
    if in_articles:
        sizes = [n if b.article else 0 for b, n in zip(blocks, sizes)]
    inside = Counter()
    for b, n in zip(blocks, sizes):
        inside.update({hint: n for hint in b.around + b.within})
    most = (1 - LEFT_SHARE) * sum(sizes)
    for b in blocks:
        b.outside |= any(inside[hint] <= most for hint in b.around + b.within)


def first_labels(blocks: list[Block]) -> list[bool | None]:
    """Labels by the rules for single blocks; where stop words decide less text than they leave open, length decides."""
    labels = [b.label() for b in blocks]
    sizes = [b.running() if label is not False else 0 for b, label in zip(blocks, labels)]
    known = sum(n for n, label in zip(sizes, labels) if label)
    return [True if n else label for n, label in zip(sizes, labels)] if 2 * known < sum(sizes) else labels


def main_text(html: str) -> str:
    """The article of a page, its blocks joined by one space; empty if there is none."""
    parser = Blocks()
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    apply_hints(blocks)
    labels = first_labels(blocks)
    before: list[tuple[int, bool] | None] = []
    for order in (range(len(blocks)), range(len(blocks) - 1, -1, -1)):
        near: dict[int, tuple[int, bool]] = {}
        found = []
        for i in order:
            found.append(near.get(blocks[i].article))
            if labels[i] is not None and not (blocks[i].outside and blocks[i].article):
                near[blocks[i].article] = (i, labels[i])
        before.append(found if order.step == 1 else found[::-1])
    kept = []
    for i, label in enumerate(labels):
        if label is None:
            sides = [s for s in (before[0][i], before[1][i]) if s]
            # a tie goes to the main text, and so does an article with no decided block
            label = min(((abs(i - at), not good) for at, good in sides), default=(0, not blocks[i].article and len(blocks) > 1))[1] is False
        if label:
            kept.append(" ".join("".join(blocks[i].parts).split()))
    return " ".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page; a null html gives an empty text."""
    python_ready(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h.as_py() or "") for h in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")) \
        .mapInArrow(run, "page_id long, url string, text string")


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    return extract(read_table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))

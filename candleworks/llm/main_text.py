"""The main text of web pages, as the maximum-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score one each, tags lose
points, and one linear scan finds the contiguous run with the highest sum. How
much a tag costs is learned from labelled pages: those that name their own main
region with ``article`` or ``main``. A tag that lies outside such regions far more
often than inside costs as much as many words, so a run doesn't cross it.

Elements that hold menus, adverts, forms and the like are skipped with all that
they contain, also in the middle of an article. A class or id only makes this likely: an
element that holds the page's main region is read, whatever its name.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candleworks.llm.words import blocks

LABELLED_PAGES = 2000
# Only the most frequent tags have costs of their own; longer names are no tags that pages share.
KNOWN_TAGS, TAG_CHARS = 1000, 64
LIGHTEST_TAG = 0.001
WORDS_PER_NAT = 50

# Elements without text of their own, which never have an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that don't end a block of text.
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd mark q s samp small span strong sub "
                   "sup time tt u var wbr".split())
# Elements never part of a main text.
SKIPPED = frozenset("head title nav footer aside menu dialog script style noscript template svg canvas iframe "
                    "object select textarea button audio video".split())
# Whole names in a class, id or role that mark an element as not part of the main text.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies discussion disqus footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice notices notification pagination popup promo promotion related replies search "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
MAIN = frozenset(("article", "main"))
_TAG_START = re.compile(r"<[A-Za-z/!?]")
ENDED_BY_ITSELF = frozenset("p li dt dd tr td th option".split())


def _is_doubtful(tag: str, attributes: list[tuple[str, str | None]]) -> bool:
    """Whether to skip the element unless it holds the main region; a form may span the whole page."""
    if tag in ("html", "body"):
        return False
    return tag == "form" or any(
        name in ("class", "id", "role") and value and not SKIPPED_NAMES.isdisjoint(value.lower().split())
        or name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attributes)


class PageReader(HTMLParser):
    """Turns a page into its sequence of texts (``None`` as tag) and tags, without skipped elements.

    The first element named ``region`` is the main region.
    """

    def __init__(self, region: str) -> None:
        super().__init__(convert_charrefs=True)
        self.region, self.found = region, False
        self.items: list[tuple[str | None, str, bool]] = []
        self.open: list[str] = []
        # For each open element the number of items before it if it is doubtful.
        self.doubtful: list[int | None] = []
        self.count: Counter[str] = Counter()
        self.skipped_at: int | None = None

    def _in_main(self) -> bool:
        return any(self.count[tag] for tag in MAIN)

    def _close(self, tag: str | None) -> bool:
        """Close elements up to the last ``tag``; whether that one was skipped."""
        skipped = False
        while self.open:
            last, before = self.open.pop(), self.doubtful.pop()
            self.count[last] -= 1
            skipped = self.skipped_at is not None or before is not None
            if self.skipped_at == len(self.open):
                self.skipped_at = None
            if before is not None:
                self.items[before:] = [(None, " ", False)]
            if last == tag:
                break
        return skipped

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDED_BY_ITSELF and self.count[tag] and tag == next(
                (t for t in reversed(self.open) if t not in INLINE), None):
            self._close(tag)
        skipped = self.skipped_at is not None or tag in SKIPPED or tag == "header" and not self._in_main()
        doubtful = not skipped and _is_doubtful(tag, attrs)
        if tag == self.region and not skipped and not self.found:
            self.found, doubtful = True, False
            self.doubtful = [None] * len(self.open)
        before = len(self.items) if doubtful else None
        if not skipped and not (doubtful and tag in VOID):
            self.items.append((tag, "", self._in_main()))
        elif self.skipped_at is None:
            self.items.append((None, " ", False))
        if tag not in VOID:
            if skipped and self.skipped_at is None:
                self.skipped_at = len(self.open)
            self.open.append(tag)
            self.doubtful.append(before)
            self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.count[tag] and not self._close(tag):
            self.items.append((tag, "", self._in_main()))

    def close(self) -> None:
        super().close()
        self._close(None)

    def handle_data(self, data: str) -> None:
        if self.skipped_at is None:
            self.items.append((None, data, self._in_main()))


def _without_open_end(html: str) -> str:
    """The page without a last tag that never ends, and with comments that never end as text.

    The parser would look for their ends again from every sign in them.
    """
    unfinished = _TAG_START.search(html, html.rfind(">") + 1)
    html = html[:unfinished.start()] if unfinished else html
    last_end = html.rfind("-->") + 1
    return html[:last_end] + html[last_end:].replace("<!--", "&lt;!--")


def read_page(html: str) -> list[tuple[str | None, str, bool]]:
    """The page's items; its main region is the first ``main``, or without one the first ``article``."""
    html = _without_open_end(html)
    for region in ("main", "article") if "<main" in html.lower() else ("article",):
        reader = PageReader(region)
        reader.feed(html)
        reader.close()
        if reader.found:
            break
    return reader.items


def best_run(items: list[tuple[str | None, str, bool]], costs: dict[str, float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest score; the first of equal runs, (0, 0) without words."""
    best, bounds, total, begin = 0.0, (0, 0), 0.0, 0
    for i, (tag, text, _) in enumerate(items):
        if total <= 0:
            total, begin = 0.0, i
        total += len(text.split()) if tag is None else -costs.get(tag, LIGHTEST_TAG)
        if total > best:
            best, bounds = total, (begin, i + 1)
    return bounds


def extract(html: str, costs: dict[str, float]) -> str:
    """The main text: blocks in page order, all white space as single spaces."""
    items = read_page(html)
    begin, end = best_run(items, costs)
    return " ".join("".join(" " if tag and tag not in INLINE else text for tag, text, _ in items[begin:end]).split())


def _count_tags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[tuple[str, bool]] = Counter()
        for html in batch.column("html").to_pylist():
            items = read_page(html)
            if any(inside for _, _, inside in items):
                seen.update((tag, inside and tag not in MAIN) for tag, _, inside in items if tag)
        known = [(tag, inside, n) for (tag, inside), n in seen.items() if len(tag) <= TAG_CHARS]
        yield pa.record_batch([pa.array([row[k] for row in known], kind)
                               for k, kind in enumerate((pa.string(), pa.bool_(), pa.int64()))], ["tag", "inside", "n"])


def learn_costs(pages: DataFrame, html_column: str = "html", labelled_pages: int = LABELLED_PAGES) -> dict[str, float]:
    """What each tag costs, from at most ``labelled_pages`` different pages that name their main region.

    They are those with the lowest hashes; the hashes are compared first, so that no task gathers whole pages.

    Tags seen about as often inside as outside cost next to nothing, as do unseen ones.
    """
    labelled = pages.filter(F.col(html_column).rlike("(?i)<(article|main)[ >]")).select(
        F.xxhash64(html_column).alias("place"), F.col(html_column).alias("html"))
    lowest = labelled.select("place").distinct().orderBy("place").limit(labelled_pages)
    highest = lowest.agg(F.max("place")).first()[0]
    sample = labelled.filter(F.col("place") <= F.lit(highest).cast("long")).groupBy("place").agg(F.min("html").alias("html")).select("html")
    inside, outside = (F.sum(F.when(F.col("inside") == side, F.col("n")).otherwise(0)) for side in (True, False))
    totals = (sample.mapInArrow(_count_tags, "tag string, inside boolean, n long").groupBy("tag").agg(inside, outside, F.sum("n").alias("n"))
              .orderBy(F.desc(F.col("tag").isin(*MAIN)), F.desc("n"), "tag").limit(KNOWN_TAGS).drop("n").collect())
    return {tag: max(LIGHTEST_TAG, WORDS_PER_NAT * math.log((outside + 1) / (inside + 1))) for tag, inside, outside in totals}


def main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the page's markup by ``text``, its whole main text.

    Null, empty and wordless pages have an empty text. Each row is read on its own, so
    repeated rows have equal texts. Without labelled pages, ``article`` and ``main`` have the
    cost of other tags.
    """
    costs = learn_costs(pages, html_column)
    kept = [name for name in pages.columns if name not in (html_column, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, html_column):
            texts = [extract(html.as_py() or "", costs) for html in part.column(html_column)]
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name in kept)
    return pages.select(*kept, html_column).mapInArrow(run, f"{types}, text string")

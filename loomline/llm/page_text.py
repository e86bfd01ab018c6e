"""Main text of web pages from a chain model over their text blocks.

A page is cut into leaf blocks: runs of text between block-level tags.  A linear-chain
conditional random field labels each block article or not from the tags and the class, id
and role words of its ancestors and from its text, and Viterbi decoding picks the likeliest
labelling of the whole page.

The model learns from labelled pages.  Where a page marks its article with an ``article``
element, its blocks label themselves; :func:`layouts` shows every such page again under
other layouts, with comments, sidebars, notices and forms around and inside the article, so
that the model doesn't lean on one template.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm import crf

#: Pages the model is fitted on at most, and layouts shown of each.
TRAINING_PAGES = 120
LAYOUTS = 5

#: Elements without text of the page.
SKIPPED = frozenset(
    "head script style noscript template svg math iframe object canvas audio video select option textarea button".split()
)
#: What can stand in a page's head; anything else ends a head that is still open.
IN_HEAD = frozenset("html head base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter q "
    "ruby rp rt s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A start tag closes an open element of the same group.
CLOSES = {
    **{t: frozenset(["li"]) for t in ["li"]},
    **{t: frozenset(["dt", "dd"]) for t in ["dt", "dd"]},
    **{t: frozenset(["td", "th"]) for t in ["td", "th"]},
    "tr": frozenset(["td", "th", "tr"]),
}
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul".split()
)

#: Words in tags, classes, ids and roles that speak for one kind of page part.
HINTS = {
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs toolbar tabs pagination pager skip",
    "header": "header masthead topbar banner logo",
    "footer": "footer bottom copyright legal colophon contentinfo",
    "sidebar": "aside sidebar side rail widget widgets related recommended trending popular complementary archive tags",
    "notice": "notice notices cookie cookies consent gdpr alert popup modal overlay warning message newsletter subscribe paywall dialog",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion outbrain taboola",
    "form": "form search login signup register fieldset contact",
    "comment": "comment comments disqus reply replies respond responses discussion feedback",
    "share": "share sharing social follow byline author meta",
    "article": "article main content post entry story body text articlebody prose page",
}
_HINT_OF = {word: i for i, words in enumerate(HINTS.values()) for word in words.split()}
_BOILERPLATE = [name for name in HINTS if name != "article"]
TAGS = "h1 h2 h3 p li td blockquote pre div article section main nav".split()
_TAG = {t: i for i, t in enumerate(TAGS)}
N_FEATURES = len(HINTS) + len(TAGS) + 9


@dataclass
class Block:
    """A leaf block: its text, the share of it inside links, and the words of its ancestors."""

    text: str
    linked: float
    ancestors: tuple[str, ...]
    tag: str


#: Names that say what a page or article goes with, not what the element is: ``has-sidebar``, ``tag-menu``.
_GOES_WITH = re.compile(r"(?:^|[-_])(?:has|with|without|no)[-_]|^(?:tag|category)[-_]", re.IGNORECASE)


def hint_words(tag: str, attributes: list[tuple[str, str | None]]) -> tuple[str, ...]:
    """A start tag's own name and the words of its class, id and role.

    Names on ``html`` and ``body`` hold for every block of the page, so they tell nothing.
    """
    if tag in ("html", "body"):
        return (tag,)
    names = " ".join(v or "" for k, v in attributes if k in ("class", "id", "role")).split()
    named = " ".join(name for name in names if not _GOES_WITH.search(name))
    return (tag, *re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", named).lower())) if named else (tag,)


class BlockReader(HTMLParser):
    """Collects the leaf blocks of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.text: list[str] = []
        self.links = self.linked = self.skipped = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            tag = next((t for t, _ in reversed(self.open) if t not in INLINE), "")
            words = tuple(w for _, own in self.open for w in own)
            self.blocks.append(Block(text, min(1.0, self.linked / len(text)), words, tag))
        self.text.clear()
        self.linked = 0

    def close_to(self, depth: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[depth:]):
            self.end_block()
        for tag, _ in self.open[depth:]:
            self.links -= tag == "a"
            self.skipped -= tag in SKIPPED
        del self.open[depth:]

    def end_head(self) -> None:
        """Close an open head; pages may leave out its end tag."""
        depth = next((i for i, (tag, _) in enumerate(self.open) if tag == "head"), None)
        if depth is not None:
            self.close_to(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipped and (tag == "body" or (self.open[-1][0] == "head" and tag not in IN_HEAD)):
            self.end_head()
        closes = CLOSES.get(tag, frozenset())
        for depth in range(len(self.open) - 1, -1, -1):
            name = self.open[depth][0]
            if name in closes or (name == "p" and tag in CLOSES_P):
                self.close_to(depth)
                break
            if name not in INLINE and name != "p":
                break
        if tag not in INLINE:
            self.end_block()
        elif tag == "br":
            self.text.append(" ")
        if tag not in VOID:
            self.open.append((tag, hint_words(tag, attrs)))
            self.links += tag == "a"
            self.skipped += tag in SKIPPED

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag in ("svg", "math"):  # the only elements outside these two that a slash closes
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self.close_to(depth)
                return

    def handle_data(self, data: str) -> None:
        if self.skipped and self.open[-1][0] == "head" and data.strip():
            self.end_head()
        if not self.skipped:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def read_blocks(html: str | None) -> list[Block]:
    """The leaf blocks of a page in order; none for null, empty and text-free pages."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of ancestor and text features per block."""
    out = np.zeros((len(blocks), N_FEATURES))
    n = len(HINTS)
    for row, block in zip(out, blocks, strict=True):
        for word in block.ancestors:
            if (hint := _HINT_OF.get(word)) is not None:
                row[hint] = 1
        if (tag := _TAG.get(block.tag)) is not None:
            row[n + tag] = 1
        text, size = block.text, len(block.text)
        row[n + len(TAGS) :] = (
            1,
            min(size, 2000) ** 0.25 / 4,
            size < 30,
            block.linked,
            block.linked > 0.5,
            text[-1] in ".!?:;\"'”»…",
            "©" in text,
            min(1.0, (text.count(",") + text.count(".")) * 12 / size),
            text[0].isupper(),
        )
    return out


def self_labels(blocks: list[Block]) -> list[int]:
    """1 for blocks inside an ``article`` element that no boilerplate part encloses."""
    boilerplate = [_HINT_OF[w] for name in _BOILERPLATE for w in HINTS[name].split()]
    return [
        int("article" in b.ancestors and not any(_HINT_OF.get(w) in boilerplate for w in b.ancestors)) for b in blocks
    ]


def running_text(blocks: list[Block]) -> list[int]:
    """1 for blocks of running text outside boilerplate parts, for pages that don't mark their article."""
    boilerplate = {w for name in _BOILERPLATE for w in HINTS[name].split()}
    return [int(len(b.text) >= 80 and b.linked < 0.3 and boilerplate.isdisjoint(b.ancestors)) for b in blocks]


def layouts(blocks: list[Block], labels: list[int], rng: random.Random) -> tuple[list[Block], list[int]]:
    """The same article under a layout drawn at random, with other page parts made of its own text."""
    article = [b for b, y in zip(blocks, labels, strict=True) if y]
    spare = [b.text for b in blocks]

    def part(kind: str, around: tuple[str, ...]) -> list[Block]:
        words = HINTS[kind].split()
        named = (rng.choice(["div", "section", "ul", "aside"]), *rng.sample(words, min(len(words), rng.choice([1, 1, 2]))))
        short = kind in ("menu", "share", "header", "form") or rng.random() < 0.3
        out = []
        for _ in range(rng.randint(1, 6)):
            text = rng.choice(spare)
            text = " ".join(text.split()[: rng.randint(1, 5)]) if short else text
            tag = rng.choice(["p", "div", "li", "h3"])
            out.append(Block(text or "-", float(kind == "menu" or rng.random() < 0.3), (*around, *named, tag), tag))
        return out

    holder = rng.choice(
        [
            ("body", "article"),
            ("body", "main", "article"),
            ("body", "main"),
            ("body", "div", "content"),
            ("body", "div", "main", "div", "post", "body"),
            ("body", "section", "entry", "content"),
            ("body", "div"),
        ]
    )
    before = [b for kind in ("notice", "header", "menu", "advert", "form") if rng.random() < 0.5 for b in part(kind, ("body",))]
    after = [b for kind in ("share", "comment", "sidebar", "advert", "footer", "notice", "form") if rng.random() < 0.5 for b in part(kind, rng.choice([("body",), holder]))]
    middle: list[Block] = []
    inner: list[int] = []
    for b in article:
        text, tag = b.text, b.tag
        if rng.random() < 0.3:
            tag = rng.choice(["li", "td", "blockquote", "h2", "h3", "pre", "div"])
            text = " ".join(text.split()[: rng.randint(1, 30)])
        middle.append(Block(text, b.linked if rng.random() < 0.9 else 1.0, (*holder, tag), tag))
        inner.append(1)
        if rng.random() < 0.1:
            added = part(rng.choice(["advert", "sidebar", "share", "notice"]), holder)
            middle += added
            inner += [0] * len(added)
    return before + middle + after, [0] * len(before) + inner + [0] * len(after)


def fit_pages(pages: list[str], seed: int = 0) -> crf.ChainModel:
    """Fit on pages that mark their article or, if none does, on the running text of all."""
    rng, rows, labels, lengths = random.Random(seed), [], [], []
    read = [read_blocks(html) for html in pages]
    labelled = [self_labels(blocks) for blocks in read]
    if not any(map(any, labelled)):
        labelled = [running_text(blocks) for blocks in read]
    for blocks, marked in zip(read, labelled, strict=True):
        if not any(marked):
            continue
        for shown, y in [(blocks, marked), *(layouts(blocks, marked, rng) for _ in range(LAYOUTS))]:
            rows.append(block_features(shown))
            labels += y
            lengths.append(len(y))
    features = np.concatenate(rows) if rows else np.zeros((0, N_FEATURES))
    return crf.fit(features, np.array(labels, int), np.array(lengths, int), rounds=400, ridge=1e-5)


def train(pages: DataFrame) -> crf.ChainModel:
    """Fit on at most ``TRAINING_PAGES`` pages drawn by a hash of their id, those with an ``article`` element first."""
    marked = F.coalesce(F.col("html").contains("<article"), F.lit(False))
    ids = (
        pages.groupBy("page_id")
        .agg(F.max(marked).alias("marked"))
        .orderBy(F.desc("marked"), F.xxhash64("page_id"), "page_id")
        .limit(TRAINING_PAGES)
    )
    drawn = pages.select("page_id", "html").join(F.broadcast(ids), "page_id").where(marked == F.col("marked"))
    chosen = drawn.select("page_id", F.coalesce("html", F.lit("")).alias("html")).dropDuplicates(["page_id"])
    return fit_pages([row.html for row in sorted(chosen.collect())])


def extract_text(pages: DataFrame, model: crf.ChainModel) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Article blocks are joined by an empty line.  Character references are decoded and
    white space inside a block becomes one space.  Null and text-free pages give an
    empty text.  An untrained model, which knows no page, finds no text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                read = [read_blocks(html.as_py()) for html in part["html"]]
                blocks = [b for page in read for b in page]
                lengths = np.array([len(page) for page in read])
                kept = iter(crf.viterbi(model, block_features(blocks), lengths).tolist())
                texts = ["\n\n".join(b.text for b in page if next(kept)) for page in read]
                yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")
    ).mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))

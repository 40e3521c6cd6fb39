"""The main text of web pages, by two passes over their blocks.

The first pass labels blocks by what surrounds them and by length, stop words and links.
Short and middling blocks stay undecided; the second pass gives them the label of the
nearest decided neighbours.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be by for from has he in is it of on or that the this to was were what which will with you
aber als auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nicht sich sie und von war wie zu
au aux avec ce dans de des du elle en est et il la le les ne ont ou par pas plus pour que qui se sont sur un une
al como con del el ella está las lo los más no para pero por se ser si sin su sus una uno y
""".split())

#: Elements whose content is never text of the page.
SKIPPED = "script|style|noscript|template|textarea|select|iframe|object|svg|math|canvas|audio|video|title"
#: Elements that frame the main text.
FRAMES = frozenset("nav footer aside form menu dialog button fieldset".split())
ARTICLES = frozenset("article main".split())
BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary
table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one of these begins.
SELF_ENDING = {"p": BLOCKS, "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
               "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"])}
#: Words in class, id and role that name what is not main text.
_FRAME_WORDS = (
    r"(?:ads?|adv|advert\w*|adsense|adslot|banner|sponsor\w*|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|"
    r"footer|sidebar|cookies?|consent|gdpr|notice|alert|newsletter|subscri\w+|signup|login|comments?|commentlist|disqus|"
    r"repl(?:y|ies)|respond|share|sharing|social|related|recommended|popup|modal|toolbar|pagination|complementary|"
    r"contentinfo|search|widgets?|skip-link|paywall)")
_HEADER_WORDS = r"(?:header|masthead|topbar)"
#: Words that may stand beside these in one name; others ('no-sidebar', 'comments-open') tell of something else.
_PLAIN = (r"(?:site|page|main|global|top|bottom|left|right|primary|secondary|wrap|wrapper|container|area|list|block|box|section|inner|"
          r"links?|buttons?|bar|items?|unit|slot|form|post|entry|article|\d+)")


def _naming(words: str) -> re.Pattern:
    """Finds whole names made of the words and plain ones."""
    return re.compile(rf"(?<!\S)(?:{_PLAIN}[-_]+)*{words}(?:[-_]+(?:{words}|{_PLAIN}))*(?!\S)", re.I)


_FRAME_NAME, _HEADER_NAME = _naming(_FRAME_WORDS), _naming(_HEADER_WORDS)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.I)
#: A tag ends at the first > outside a quoted value; quotes elsewhere mean nothing.
_ATTRIBUTES = r"""(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+"""
_TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)
    |<({SKIPPED})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*+>|\Z)
    |<(/?)([a-z][a-z0-9:-]*+)({_ATTRIBUTES})>
    |<[!?][^>]*+>""", re.I | re.S | re.X)
_UNFINISHED = re.compile(r"<[/!?a-z]", re.I)
#: What short blocks beside an article begin with.
_CLOSING = re.compile(r"""(?:©|\(c\)|copyright\b|all\ rights\ reserved|related\ (?:stories|articles|posts|news)|you\ may\ (?:also\ )?like|
    read\ (?:more|next)\b|share\ this|more\ from)""", re.I | re.X)

SHORT, LONG = 70, 200  #: characters
FEW_STOPS, MANY_STOPS = 0.15, 0.3  #: shares of the words
MOST_TEXT = 0.5  #: share of a page's characters that no name alone can drop
MOST_LINKS = 0.5  #: share of the characters


@dataclass
class Block:
    """A run of text between block elements."""

    framed: bool = False
    article: int = 0  #: number of the innermost article; 0 outside
    name: int = 0  #: number of the innermost element around it whose name tells of a frame; 0 for none
    data: bool = False  #: in a table or preformatted
    parts: list[str] = field(default_factory=list)
    linked: list[str] = field(default_factory=list)
    text: str = ""


def _blocks(page: str) -> list[Block]:
    """Blocks with text, in page order; the page is read once."""
    blocks: list[Block] = []
    stack: list[tuple] = []  # element, then the first fields of its blocks
    opened: Counter = Counter()  # elements in the stack by name
    outer = {0: 0}  # the next named element around each named one
    current, links, at, number = Block(), 0, 0, 0
    # Behind the last > no tag can end; what is begun there is left out.
    end = page.rfind(">") + 1
    unfinished = _UNFINISHED.search(page, end)
    page = page[:unfinished.start() if unfinished else len(page)]

    def close(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop()[0]] -= 1

    def begin() -> None:
        nonlocal current
        if current.parts:
            blocks.append(current)
        current = Block(*(stack[-1][1:] if stack else ()))

    for token in _TOKEN.finditer(page, 0, end):
        if token.start() > at:
            current.parts.append(page[at:token.start()])
            if links:
                current.linked.append(page[at:token.start()])
        at = token.end()
        if not token[3]:
            continue
        name, attributes = token[3].lower(), token[4]
        if name == "a":
            links = 0 if token[2] else 1
        if name == "br":
            current.parts.append(" ")
        named = " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)) if attributes else ""
        hidden = bool(attributes and _HIDDEN.search(attributes))
        if name not in BLOCKS and name != "head" and not (named and _FRAME_NAME.search(named)) and not hidden and not any(
                s[0] == name for s in stack[-3:]):
            continue
        links = 0 if name in BLOCKS else links
        if token[2]:
            if opened[name]:
                close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name))
        elif name not in VOID:
            for i in range(len(stack) - 1, max(-1, len(stack) - 4), -1):
                if name in SELF_ENDING.get(stack[i][0], ()):
                    close(i)
                    break
            framed, article, inner, data = stack[-1][1:] if stack else (False, 0, 0, False)
            number += 1
            framed = framed or name in FRAMES or name == "head" or hidden or name == "header" and not article
            if name not in ("html", "body", "main") and (_FRAME_NAME.search(named) or not article and _HEADER_NAME.search(named)):
                outer[number], inner = inner, number
            stack.append((name, framed, number if name in ARTICLES else article, inner, data or name in ("pre", "table")))
            opened[name] += 1
        begin()
    current.parts.append(page[at:])
    begin()
    for block in blocks:
        block.text = " ".join(html.unescape("".join(block.parts)).split())
    held: Counter = Counter()  # characters in each named element, and in the page under 0
    for block in blocks:
        if not block.framed:
            held[block.name] += len(block.text)
    for n in sorted(outer, reverse=True)[:-1]:  # inner elements have higher numbers
        held[outer[n]] += held[n]
    frames = {0: False}
    for n in sorted(outer)[1:]:
        frames[n] = frames[outer[n]] or held[n] <= MOST_TEXT * held[0]
    for block in blocks:
        block.framed = block.framed or frames[block.name]
    return [b for b in blocks if b.text]


def _stops(text: str) -> tuple[int, int]:
    """Stop words and all words of a text."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def _label(block: Block, stops: float, known: bool) -> bool | None:
    """First pass: main text, frame, or undecided (None); ``known`` tells whether the page's stop words are."""
    if block.framed or len(" ".join(html.unescape("".join(block.linked)).split())) > MOST_LINKS * len(block.text):
        return False
    if len(block.text) < SHORT:
        return False if not block.article and _CLOSING.match(block.text) else None
    if not known and not block.name or stops >= MANY_STOPS or len(block.text) >= LONG and stops >= FEW_STOPS:
        return True
    # Code, tables and whatever an article holds need no stop words.
    return None if stops >= FEW_STOPS or block.data or block.article else False


def _nearest(labels: list[bool | None]) -> list[bool | None]:
    """Labels with the undecided ones taken from the nearest decided; of two at one distance, main text wins."""
    near: list[tuple[float, bool | None]] = [(math.inf, None)] * len(labels)
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        distance, last = math.inf, None
        for i in order:
            distance, last = (0, labels[i]) if labels[i] is not None else (distance + 1, last)
            if distance < near[i][0] or distance == near[i][0] and last:
                near[i] = distance, last
    return [label for _, label in near]


def main_text(page: str | None) -> str:
    """Main text of a page, one block a line; empty if there is none.

    Time and memory grow in proportion to the page, also where tags are broken or never closed.
    """
    blocks = _blocks(page or "")
    counts = [(0, 0) if b.framed else _stops(b.text) for b in blocks]
    # A language is known if it gives some paragraph its stop words; few shared ones do not.
    shares = [s / max(1, n) for s, n in counts]
    known = any(s >= FEW_STOPS and len(b.text) >= SHORT for b, s in zip(blocks, shares, strict=True))
    first = [_label(b, s, known) for b, s in zip(blocks, shares, strict=True)]
    # A terse paragraph between two of main text is main text.
    labels = [label or (label is False and not b.framed and len(b.text) >= SHORT and before is after is True and not b.linked) or label
              for b, label, before, after in zip(blocks, first, [None, *first], [*first[1:], None], strict=False)]
    # Undecided blocks of an article follow their neighbours in it, and are text if none is decided.
    articles: dict[int, list[int]] = defaultdict(list)
    for i, block in enumerate(blocks):
        if block.article and not block.framed:
            articles[block.article].append(i)
    for places in articles.values():
        for i, label in zip(places, _nearest([labels[i] for i in places]), strict=True):
            labels[i] = label is not False
    # Beside an article with text, undecided blocks are frame; elsewhere a page of undecided blocks is all text.
    if any(labels[i] for places in articles.values() for i in places):
        labels = [bool(label) for label in labels]
    else:
        labels = _nearest(labels)
    return "\n".join(b.text for b, label in zip(blocks, labels, strict=True) if label is not False)


def page_text(column):
    """Column expression: main text of an HTML column; '' for NULL and empty pages."""

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return of(column)


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return (pages.select("page_id", "url", page_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))

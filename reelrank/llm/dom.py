"""A small tree of the blocks of a web page, with what a classifier needs to know about each."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from math import log1p

# Comments, elements whose content is not text, and tags; an unfinished one reaches to the end of the page.  A menu of
# choices also ends where a block begins.  A quote counts only after an equals sign, and if it is closed.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<select\b.*?(?:</select\s*>|(?=<(?:p|div|h[1-6]|article|main|section|table|ul|ol|footer)\b)|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = frozenset("html body article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre "
                   "figure figcaption nav header footer aside form fieldset address details summary button".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTENT_TAGS = frozenset(("article", "main"))
OTHER_TAGS = frozenset("nav header footer aside form button fieldset".split())
CONTENT_WORDS = frozenset("article content entry main post story text".split())
OTHER_WORDS = frozenset("ad ads advert banner breadcrumb comment comments cookie footer header login menu nav newsletter notice "
                        "popup promo related share sidebar social sponsor subscribe widget".split())
FEATURES = ("own text", "text", "link share", "text per tag", "share of parent", "mean sibling", "siblings of the same tag", "text before",
            "links before", "text after", "links after", "depth", "content words", "other words")
# Elements that end when one of the same kind begins.
SELF_ENDING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}}


@dataclass(slots=True)
class Block:
    """An element that starts a new line, with the text that belongs to it directly."""

    tag: str
    parent: int
    depth: int
    words: frozenset[str] = frozenset()
    texts: list[tuple[int, str]] = field(default_factory=list)
    own: int = 0
    linked: int = 0
    inline: int = 0
    children: list[int] = field(default_factory=list)


def parse(page: str) -> list[Block]:
    """The blocks of a page in page order; the first is the root.  Broken markup is read as far as it makes sense."""
    blocks = [Block("", -1, 0)]
    now, at, anchor, order = 0, 0, False, 0

    def text(part: str) -> None:
        nonlocal order
        if part and not part.isspace():
            block = blocks[now]
            block.texts.append((order, part))
            size = len(part)
            block.own += size
            block.linked += size * anchor
        elif part:
            blocks[now].texts.append((order, " "))

    for token in TOKEN.finditer(page):
        text(page[at : token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag not in BLOCKS:
            if tag == "a":
                anchor = not token[2]
            if tag == "br":
                blocks[now].texts.append((order, " "))
            blocks[now].inline += 1
            continue
        order += 1
        if token[2]:
            place = now
            while place and blocks[place].tag != tag:
                place = blocks[place].parent
            if place:
                now = blocks[place].parent
            continue
        if blocks[now].tag == "p" or blocks[now].tag in HEADINGS:
            now = blocks[now].parent
        if blocks[now].tag in SELF_ENDING.get(tag, ()):
            now = blocks[now].parent
        words = frozenset(w for m in ATTRIBUTE.findall(token[4]) for w in re.split(r"[^a-z]+", "".join(m).lower())) if token[4] else frozenset()
        blocks[now].children.append(len(blocks))
        blocks.append(Block(tag, now, blocks[now].depth + 1, words))
        now = len(blocks) - 1
    text(page[at:])
    return blocks


def _text_sizes(blocks: list[Block]) -> list[int]:
    """Size of the text in each block and everything within it."""
    size = [b.own for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        size[blocks[i].parent] += size[i]
    return size


def is_content(blocks: list[Block]) -> list[int]:
    """For each block 1 if the page's own markup calls it content, -1 if something else, 0 if it says nothing.

    An element around both the named content and most of the page's text says nothing: a form may span the
    whole page, and words such as "sidebar" on the body describe the layout.  A header within named content holds its title.
    """
    size = _text_sizes(blocks)
    other = [b.tag in OTHER_TAGS or bool(b.words & OTHER_WORDS) for b in blocks]
    named = [not o and (b.tag in CONTENT_TAGS or bool(b.words & CONTENT_WORDS)) for b, o in zip(blocks, other)]
    around = [False] * len(blocks)
    for i in range(len(blocks) - 1, 0, -1):
        around[blocks[i].parent] |= named[i] or around[i]
    marks = []
    for i, block in enumerate(blocks):
        mark = marks[block.parent] if block.parent >= 0 else 0
        title = mark == 1 and block.tag == "header" and not block.words & OTHER_WORDS
        if other[i] and not title and not (around[i] and 2 * size[i] > size[0]):
            mark = -1
        elif mark == 0 and named[i]:
            mark = 1
        marks.append(mark)
    return marks


def features(blocks: list[Block]) -> list[list[float]]:
    """What is known of every block without its surroundings' names, in the order of FEATURES."""
    size, linked, tags = _text_sizes(blocks), [b.linked for b in blocks], [1 + b.inline for b in blocks]
    for i in range(len(blocks) - 1, 0, -1):
        parent = blocks[i].parent
        linked[parent] += linked[i]
        tags[parent] += tags[i]
    # The nearest blocks with text before and after each block; none at the ends of the page.
    before, after = [(0.0, 0.0)] * len(blocks), [(0.0, 0.0)] * len(blocks)
    for near, order in ((before, range(len(blocks))), (after, range(len(blocks) - 1, -1, -1))):
        last = (0.0, 0.0)
        for i in order:
            near[i] = last
            if blocks[i].own:
                last = (log1p(blocks[i].own), blocks[i].linked / blocks[i].own)
    alike = [Counter(blocks[j].tag for j in block.children) for block in blocks]
    rows = []
    for i, block in enumerate(blocks):
        family = blocks[block.parent].children if block.parent >= 0 else [0]
        around = size[block.parent] if block.parent >= 0 else size[0]
        names = block.words | {block.tag}
        rows.append([
            log1p(block.own), log1p(size[i]), linked[i] / (size[i] + 1), size[i] / tags[i],
            size[i] / (around + 1), log1p(around / len(family)), alike[block.parent][block.tag] / len(family) if i else 1.0,
            *before[i], *after[i], float(block.depth), float(len(names & CONTENT_WORDS)), float(len(names & OTHER_WORDS)),
        ])
    return rows


def block_texts(blocks: list[Block], chosen: list[bool]) -> str:
    """Text of the chosen blocks in page order, with an empty line between stretches of text that a block border divides."""
    pieces: dict[int, list[str]] = {}
    for block, take in zip(blocks, chosen):
        if take:
            for order, part in block.texts:
                pieces.setdefault(order, []).append(part)
    lines = (" ".join(html.unescape("".join(pieces[order])).split()) for order in sorted(pieces))
    return "\n\n".join(line for line in lines if line)

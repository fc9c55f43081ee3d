"""The main text of web pages: the stretch of a page with the highest score.

A page is a row of tokens.  Words that look like running text score positive;
tags, and words in the places where menus, notices and adverts stand, score
negative.  One linear scan finds the contiguous stretch with the largest sum, and
that stretch is the article.  The scores are log-odds learned from labelled
pages.  Blocks in places that are clearly no article, such as an advert between two
paragraphs, are taken out before the scan, so they don't part what stands on both sides.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A quote only opens a value right after an equals sign.
_ATTRIBUTES = r"""(?:=\s*(?:"[^"]*(?:"|$)|'[^']*(?:'|$)|[^\s>"'][^\s>]*)?|[^>=])*"""
_MARKUP = re.compile(rf"<!--.*?(?:-->|$)|<!\[CDATA\[.*?(?:\]\]>|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)({_ATTRIBUTES})(?:>|$)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Their content is never text of a page.
_OPAQUE = {"script", "style", "noscript", "template", "svg", "iframe", "object", "canvas", "textarea", "title", "select"}
_END_OF = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*(?:>|$)", re.I) for name in _OPAQUE}
#: First words of class names that tell what a page has, not what an element is, as in ``has-sidebar``.
_STATES = {"has", "with", "no", "is", "show", "hide"}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stand in a line of text and don't end a block.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that a new one of the same group closes, as their end tags may be left out.
_CLOSED_BY = {"p": {"p"}, "li": {"li"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr", "td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
_CLOSES_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
#: Elements that mark the main text, and those that say little inside them: menus have them, and articles too.
_MAIN = {"article", "main"}
_WEAK = set("a ul ol li dl dt dd header".split())
_SPACE = re.compile(r"\s+")

#: Labelled pages, made up for training: each line is a block of a page, ``+`` if it belongs to
#: the main text, with the elements around it and a typical number of words.
LABELLED_BLOCKS = """
- nav>ul>li>a 1
- nav>a 2
- header>div 4
- header>h1 3
- div.menu>ul>li>a 2
- div.navbar>a 1
- div.breadcrumb>a 2
- aside>p 14
- aside>ul>li>a 4
- div.sidebar>p 12
- div.widget>ul>li>a 3
- div.related>ul>li>a 6
- div.ad 8
- div.ads>p 9
- div.advert>p 12
- div.advertisement 7
- div.banner>p 10
- div.promo>p 11
- div.sponsored>p 13
- div.cookie>p 18
- div.consent>p 20
- div.notice>p 15
- div.popup>p 12
- div.newsletter>p 10
- div.subscribe>form>label 4
- form>label 2
- form>button 1
- div.share>a 1
- div.social>ul>li>a 1
- div.comments>div.comment>p 20
- section.comments>article>p 22
- div.comment>p 25
- ol.comments>li>p 16
- div.reply>p 12
- footer>p 12
- footer>ul>li>a 2
- footer 9
- div.footer>p 10
- div.copyright 6
- div.login>form>label 2
- div.pagination>a 1
- div.tags>a 1
+ article>h1 7
+ article>p 60
+ article>p 35
+ article>p>b 12
+ article>p>a 3
+ article>section>p 45
+ article>h2 5
+ article>ul>li 12
+ article>ol>li 12
+ article>dl>dt 2
+ article>dl>dd 12
+ article>h2>a 5
+ article>blockquote>p 25
+ article>pre 20
+ article>table>tr>td 3
+ article>header>h1 7
+ main>p 50
+ main>h1 7
+ main>div>p 40
+ main>ul>li 10
+ main>ol>li 10
+ div.content>p 50
+ div.content>h1 7
+ div.content>ul>li 12
+ div.content>ol>li 12
+ div.article>p 50
+ div.post>p 45
+ div.entry>p 40
+ div.story>p 42
+ div.text>p 40
+ div>h1 7
+ div>h2 6
+ div>p 45
+ body>p 40
+ body>h1 7
+ section>p 40
+ figure>figcaption 9
"""


@dataclass
class _Block:
    words: int = 0
    tags: int = 0
    around: frozenset[str] = frozenset()
    parts: list[str] = field(default_factory=list)

    @property
    def text(self) -> str:
        return _SPACE.sub(" ", unescape("".join(self.parts))).strip()


def _features(name: str, attributes: str) -> list[str]:
    """The element's name and the words of its class, id and role; those of a whole page say nothing of its parts."""
    own = [name] if name not in _INLINE else ["a"] if name == "a" else []
    if name in ("html", "body"):
        return own
    for found in _NAMES.finditer(attributes):
        for part in (found[1] or found[2] or found[3] or "").split():
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", part).lower())
            if words and words[0] not in _STATES:
                own += ["." + w for w in words]
    return own


def blocks(html: str) -> list[_Block]:
    """The blocks of text of a page, in order, with the tags before each and what surrounds it."""
    found, stack = [], []  # stack: (name, its features)
    now = _Block()
    at = 0

    def close() -> None:
        nonlocal now
        if now.words:
            found.append(now)
            now = _Block()
        else:
            now.parts.clear()

    def text(piece: str) -> None:
        if piece:
            if n := len(piece.split()):
                if not now.words or "a" not in {name for name, _ in stack}:
                    now.around = frozenset(f for _, own in stack for f in own)
                now.words += n
            now.parts.append(piece)

    while tag := _MARKUP.search(html, at):
        text(html[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name:
            continue
        if name == "br":
            now.parts.append(" ")
        if name not in _INLINE:
            close()
        now.tags += 1
        if tag[1]:
            if any(own == name for own, _ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if name in _OPAQUE:
            if not tag[3].endswith("/"):  # nothing inside is markup but its own end tag
                end = _END_OF[name].search(html, at)
                at = end.end() if end else len(html)
            continue
        closed = _CLOSED_BY.get(name, {"p"} if name in _CLOSES_P else set())
        if closed and any(own in closed for own, _ in stack):
            k = max(k for k, (own, _) in enumerate(stack) if own in closed)
            if all(own in _INLINE or own in closed for own, _ in stack[k:]):
                del stack[k:]
        if name not in _VOID and not tag[3].endswith("/"):
            stack.append((name, _features(name, tag[3])))
    text(html[at:])
    close()
    return found


def train(labelled: str = LABELLED_BLOCKS) -> dict[str, float]:
    """Log-odds of each surrounding feature, main text against the rest, over the labelled blocks."""
    counts = {"+": Counter(), "-": Counter()}
    totals: Counter[str] = Counter()
    for line in labelled.strip().splitlines():
        label, path, _ = line.split()
        totals[label] += 1
        counts[label].update({f for step in path.split(">") for f in re.sub(r"\.", " .", step).split()})
    return {
        f: log((counts["+"][f] + 0.2) / (totals["+"] + 0.4)) - log((counts["-"][f] + 0.2) / (totals["-"] + 0.4))
        for f in {*counts["+"], *counts["-"]}
    }


def best_stretch(scores: list[float]) -> tuple[int, int]:
    """Where the contiguous stretch with the largest sum starts and ends; nothing if no sum is positive."""
    best = (0.0, 0, 0)
    total, start = 0.0, 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best[0]:
            best = (total, start, k + 1)
    return best[1:]


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best stretch of ``html``, a line for each block; empty if there is none.

    A block scores its words times the log-odds of what surrounds it, less a little for every tag.
    The time grows with the length of the page alone, however long it is.
    """
    kept, scores = [], []
    for block in blocks(html or ""):
        weak = _WEAK if block.around & _MAIN else set()
        known = [weights[f] for f in block.around - weak if f in weights]
        if min(known, default=0) >= -1:
            kept.append(block)
            least = [0.5] if "p" in block.around or not known else []  # a paragraph is running text wherever it may stand
            scores.append(block.words * min(3.0, max(known + least)) - 0.2 * block.tags)
    a, b = best_stretch(scores)
    texts = [block.text for block, score in zip(kept[a:b], scores[a:b], strict=True) if score > -0.2 * block.tags]
    return "\n".join(t for t in texts if t)


def extracted(html: Column) -> Column:
    """The main text of each page; empty for null and for pages without one."""
    weights = train()

    @F.arrow_udf("string")
    def texts(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page, weights) for page in pages.to_pylist()], pa.string())

    return texts(html.cast("string"))

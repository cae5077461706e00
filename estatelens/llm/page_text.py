"""Main text of web pages as the maximum-scoring run of tokens.

A page is a sequence of tags and words.  Words are worth something by the elements
and class names they stand in, and tags cost a little; one linear scan finds the
run with the largest sum, which is the article.  Both weights are learned from
pages whose markup labels the article, starting from what common names mean."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.common import text_of
from estatelens.session import ship_package

_tag = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<name>[a-z][a-z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
_attributes = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE).findall
_names = re.compile(r"[a-z]+(?:[-_][a-z]+)*").findall

# Elements whose content is never text.  Without an end tag, a script or style
# runs to the end of the page, and the others end before the next tag.
SKIPPED = frozenset("script style noscript template svg title iframe object select textarea button".split())
# Elements within a block of text; all others end the block before them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand in articles and elsewhere alike.
PLAIN = frozenset(
    "html head body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption center hr details summary address".split()
)
# Names of elements, classes, ids and roles that usually stand for something
# else than the article, and for the article.
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement aside banner breadcrumb breadcrumbs comment comments complementary "
    "contentinfo cookie cookies consent dialog disqus footer form header menu nav navbar navigation newsletter "
    "notice notices option pagination popup promo related replies respond search share sharing sidebar social "
    "sponsor sponsored subscribe teaser teasers toolbar widget".split()
)
ARTICLE_NAMES = frozenset("article main post entry story".split())

BASE = 1.0  # what a word is worth where no name says anything
MOST = 3.0  # what a name can add or take
BESIDE = -5.0  # for words outside of the article element of a page that has one
TAG_COST = 0.4  # of a tag that only stands outside of articles


@dataclass(frozen=True)
class Weights:
    """What names add to the worth of a word, and what tags cost."""

    names: dict[str, float]
    tags: dict[str, float]

    def of_name(self, name: str) -> float:
        """A compound name counts half for each of its words, if it isn't known
        itself."""
        if name in self.names:
            return self.names[name]
        words = re.split("[-_]", name)
        if len(words) == 1 or words[0] in ("has", "with", "no"):
            return 0.0
        return sum(self.names.get(word, 0.0) for word in words) / 2

    def of_tag(self, name: str) -> float:
        return self.tags.get(name, TAG_COST / 2)


# The name given to blocks that are mostly links, as in menus.  Articles have some
# too, so it weighs less.
LINKS = "(links)"
USUAL = Weights({n: -MOST for n in OTHER_NAMES} | {n: MOST for n in ARTICLE_NAMES} | {LINKS: -MOST / 2}, {})


@dataclass
class Block:
    """Text between two block tags, the names it stands in, whether it is in an
    article element, what its words are worth, and the tags before it."""

    names: frozenset[str]
    in_article: bool
    worth: float
    tags: list[str]
    text: str


def blocks_of(page: str, weights: Weights) -> list[Block]:
    """The page's blocks of text in order.  Unclosed and stray tags are
    tolerated: an end tag closes the nearest open element of its name.  Inline
    elements whose own names speak against them, such as adverts, are left out of
    their block."""
    found: list[Block] = []
    # name, the names around it, in an article, what a word is worth
    open_: list[tuple[str, frozenset[str], bool, float]] = [("", frozenset(), False, BASE)]
    parts: list[str] = []
    tags: list[str] = []
    muted: list[str] = []  # the inline element left out, and those of its name within it
    endless: set[str] = set()
    linked = letters = at = 0
    in_link = False

    def add(text: str) -> None:
        nonlocal linked, letters
        if not muted:
            parts.append(text)
            size = len(text.strip())
            letters += size
            linked += size * in_link

    def close() -> None:
        nonlocal linked, letters, in_link, tags
        if text := " ".join(html.unescape("".join(parts)).split()):
            _, names, in_article, worth = open_[-1]
            if 2 * linked > letters:
                names, worth = names | {LINKS}, worth + weights.of_name(LINKS)
            found.append(Block(names, in_article, worth, tags, text))
            tags = []
        parts.clear()
        muted.clear()
        linked = letters = 0
        in_link = False

    while token := _tag.search(page, at):
        add(page[at : token.start()])
        at = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        tags.append(name)
        if name in SKIPPED and not token["end"]:
            end = None if name in endless else re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            if end:
                at = end.end()
            elif name in ("script", "style"):
                at = len(page)
            else:
                endless.add(name)
                following = page.find("<", at)
                at = following if following >= 0 else len(page)
            continue
        names = {n for value in _attributes(token["rest"]) for n in _names(value.lower())}
        if name in INLINE:
            if name == "br":
                add(" ")
            elif name in VOID:
                pass
            elif muted:
                if name == muted[0]:
                    muted.pop() if token["end"] else muted.append(name)
            elif not token["end"] and sum(map(weights.of_name, names)) <= -MOST / 2:
                muted.append(name)
            elif name == "a":
                in_link = not token["end"]
            continue
        close()
        if token["end"]:
            for i in range(len(open_) - 1, 0, -1):
                if open_[i][0] == name:
                    del open_[i:]
                    break
        elif name not in VOID:
            if name in ("p", "option") and open_[-1][0] == name or open_[-1][0] == "option":
                open_.pop()
            _, outer, in_article, worth = open_[-1]
            if name in ("html", "body", "article", "main"):
                # Names of whole pages and articles don't speak against them.
                names = {n for n in names if weights.of_name(n) > 0 or name == "article" and "comment" in n}
            if name not in PLAIN and not (name == "header" and in_article):
                names.add(name)
            if in_article:
                names -= {"header"}
            own = sum(map(weights.of_name, names))
            # A menu within an article is a menu, and so is all that is in it.
            worth = min(worth, BASE + own) if own < 0 or worth <= 0 else worth + own
            open_.append((name, outer | names, in_article or name == "article", worth))
    add(page[at:])
    close()
    return found


def learn_weights(pages: list[str]) -> Weights:
    """Weights from pages with an article element; others teach nothing.

    A name's weight is the log odds that words in it belong to the article, and a
    tag's cost the share of such tags outside of articles.  What names usually mean
    counts like 20 words."""
    inside: Counter[str] = Counter()
    outside: Counter[str] = Counter()
    tags_in: Counter[str] = Counter()
    tags_out: Counter[str] = Counter()
    for page in pages:
        blocks = blocks_of(page, USUAL)
        if not any(b.in_article for b in blocks):
            continue
        for block in blocks:
            is_text = block.in_article and block.worth > 0
            words = len(block.text.split())
            (inside if is_text else outside).update(dict.fromkeys(block.names, words))
            (tags_in if is_text else tags_out).update(block.tags)

    def odds(name: str) -> float:
        usual = USUAL.of_name(name)
        value = log((inside[name] + (20 if usual > 0 else 1)) / (outside[name] + (20 if usual < 0 else 1)))
        most = MOST / 2 if name == LINKS else MOST
        return max(-most, min(most, value))

    names = {name: odds(name) for name in inside | outside}
    cost = {tag: TAG_COST * (tags_out[tag] + 1) / (tags_in[tag] + tags_out[tag] + 2) for tag in tags_in | tags_out}
    return Weights(USUAL.names | names, cost)


def best_run(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """The run (start, end) with the largest sum, of items with a cost before
    them and a gain.  The cost before its first item doesn't count."""
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, (cost, gain) in enumerate(scores):
        total -= cost
        if total <= 0:
            total, start = 0.0, i
        total += gain
        if total > best:
            best, span = total, (start, i + 1)
    return span


def main_text(page: str, weights: Weights) -> str:
    """The text of the best run of tokens, a line for each block.  Words that
    are worth nothing, as in menus and comments, are left out of it."""
    blocks = blocks_of(page, weights)
    if any(b.in_article and b.worth > 0 for b in blocks):
        for block in blocks:
            block.worth += 0 if block.in_article else BESIDE
    scores = [(sum(map(weights.of_tag, b.tags)), max(0.0, b.worth) * len(b.text.split())) for b in blocks]
    return "\n".join(b.text for b in blocks[slice(*best_run(scores))] if b.worth > 0)


def learn_from_pages(pages: DataFrame, sample_rows: int = 300) -> Weights:
    """Learns from the `sample_rows` pages whose html has the smallest hashes."""
    sample = pages.where("html IS NOT NULL").select("html").orderBy(F.xxhash64("html"), "html").limit(sample_rows)
    return learn_weights([row["html"] for row in sample.toLocalIterator()])


def extract_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """page_id, url and text of every row of pages (page_id, url, html); other
    columns are ignored.  A null or empty page, and one without an article, has
    an empty text."""
    ship_package(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(texts: pd.Series) -> pd.Series:
        return texts.map(lambda page: main_text(page, weights))

    return pages.select("page_id", "url", extract(text_of("html")).alias("text"))

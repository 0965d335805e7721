"""Extract the main text of web pages by the text and punctuation of their tag paths.

A page is read as blocks of text, each with the path of block-level tags from the root to
it.  Articles repeat few paths with much punctuated text, while menus and notices spread
little text over many.  Text length and punctuation are averaged per path, smoothed over
neighbouring blocks and multiplied; paths above a share of the page's best one are content.
Headings, lists and short paragraphs beside them in the same element belong to the article too.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content isn't shown as text of the page.
HIDDEN = frozenset("head button select template noscript iframe object svg canvas audio video".split())
#: Elements that surround an article, unless they turn out to hold it.
SKIPPED = HIDDEN | frozenset("nav footer aside form menu dialog".split())
#: Elements that read as plain characters up to their own end tag.
RAW = frozenset("script style textarea title xmp".split())
#: Elements that part blocks of text. All others stand within a line.
BLOCKS = SKIPPED | frozenset(
    "html body header main article section div p h1 h2 h3 h4 h5 h6 hgroup ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "pre blockquote figure figcaption address details summary fieldset legend center hr".split()
)
#: An opening tag of these ends an open element of the same set in the same parent.
CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "alert popup modal overlay menu nav navbar navigation breadcrumb breadcrumbs sidebar sidebars rail widget widgets footer comment "
    "comments reply replies respond disqus share sharing social related recommended newsletter subscribe signup login search pagination pager "
    "toolbar copyright skip complementary contentinfo".split()
)
#: Surroundings that may have more text than the article itself; the others are also names of layouts around it.
WORDY = frozenset(
    "nav footer aside header menu dialog comment comments reply replies respond disqus cookie cookies consent gdpr notice notices related "
    "recommended copyright ad ads advert adverts advertisement advertising sponsor sponsored promo promotion newsletter subscribe".split()
)

_PIECE = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_HEADING = re.compile(r"h[1-6]|hgroup")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MARKS = re.compile(r"[.,;:!?…。、，！？]")


@dataclass
class _Surrounding:
    """An element that is skipped unless it holds the article; ``outer`` is the number of the next such element around it, or -1.

    ``articles`` tells whether articles stand in it, ``beside`` whether one has it as the innermost such element.
    """

    outer: int
    wordy: bool
    hidden: bool
    articles: bool = False
    beside: bool = False
    length: int = 0


def _left_out(skips: list[_Surrounding], article_outside: bool, length: int) -> list[bool]:
    """Whether to skip what stands in each element: all but those that hold the page's articles or most of its punctuated text.

    An article that stands outside an element is what the element surrounds, so articles inside, such as comments
    and teasers, don't count then.  Outer elements have smaller numbers, so each is settled in one pass inwards or outwards.
    """
    for skip in reversed(skips):
        if skip.outer >= 0:
            skips[skip.outer].length += skip.length
            skips[skip.outer].articles |= skip.articles
    out: list[bool] = []
    outside: list[bool] = []
    for skip in skips:
        around = skip.outer >= 0
        outside.append(article_outside or (around and (outside[skip.outer] or skips[skip.outer].beside)))
        most = skip.length > (0.9 if skip.wordy else 0.5) * length
        kept = not skip.hidden and (most or (skip.articles and not outside[-1]))
        out.append(not kept or (around and out[skip.outer]))
    return out


def _telling_words(name: str, named: list[tuple[str, str]], in_article: bool) -> set[str]:
    """Words in an element's names that may mark it as surroundings.

    Headings say what the article is about, and so do ids within an article, which are often made from headings
    ("related-work"); there, only an id of one word that means wordy surroundings counts ("comments").
    """
    if _HEADING.fullmatch(name):
        return set()
    words: set[str] = set()
    for attribute, value in named:
        found = {w.lower() for w in _WORD.findall(value)}
        if attribute != "id" or not in_article or (len(found) == 1 and found <= WORDY):
            words |= found
    return words


class TagPaths:
    """The different tag paths of a page, each a number: one more step from the path of its parent, whose number is smaller."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[int, str], int] = {}
        self.parents: list[int] = []
        self.steps: list[str] = []

    def number(self, parent: int, step: str) -> int:
        known = self.numbers.setdefault((parent, step), len(self.parents))
        if known == len(self.parents):
            self.parents.append(parent)
            self.steps.append(step)
        return known


def page_blocks(html: str) -> tuple[TagPaths, list[tuple[int, str, int]]]:
    """The tag paths, and ``(path, text, characters in links)`` of each block outside skipped elements, in page order.

    References are decoded and white space becomes single spaces.  Unclosed elements end
    with their parent, and a page that breaks off within a tag ends there.  The time taken doesn't depend on how deep elements nest.
    """
    paths = TagPaths()
    blocks: list[tuple[int, str, int, int]] = []
    open_tags: list[tuple[str, int, int]] = []  # name, path, number of the innermost surrounding it is in
    n_open: dict[str, int] = defaultdict(int)
    skips: list[_Surrounding] = []
    article_outside = False
    parts: list[str] = []
    linked, in_link, at = 0, False, 0

    def innermost() -> tuple[int, int]:
        return open_tags[-1][1:] if open_tags else (-1, -1)

    def hidden() -> bool:
        within = innermost()[1]
        return within >= 0 and skips[within].hidden

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                path, within = innermost()
                blocks.append((path, text, linked, within))
            parts.clear()
        linked = 0

    def close_element() -> str:
        name = open_tags.pop()[0]
        n_open[name] -= 1
        return name

    def add(text: str) -> None:
        nonlocal linked
        if text and not hidden():
            parts.append(text)
            linked += len(text.strip()) if in_link else 0

    while (piece := _PIECE.search(html, at)) is not None:
        add(html[at : piece.start()])
        at = piece.end()
        name = (piece[2] or "").lower()
        if not name:
            continue
        if name in RAW and not piece[1]:
            end = re.compile(rf"</{name}\b[^>]*(?:>|\Z)", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name == "a":
            in_link = not piece[1]
        elif name == "br":
            add(" ")
        elif name in BLOCKS:
            close_block()
            in_link = False
            if piece[1]:
                while n_open[name] and close_element() != name:
                    pass
                continue
            if open_tags and (open_tags[-1][0] in CLOSED_BY_NEXT.get(name, ()) or open_tags[-1][0] == "p"):
                close_element()
            if name == "hr" or piece[3].endswith("/"):
                continue
            named = [(m[0].lower(), "".join(m[1:])) for m in _NAMES.findall(piece[3])] if piece[3] else []
            names = " ".join(value for _, value in named)
            (path, within), unseen = innermost(), hidden()
            in_article = n_open["article"] + n_open["main"] > 0
            words = _telling_words(name, named, in_article)
            if name in ("article", "main"):
                if not unseen and (name == "main" or WORDY.isdisjoint(words)):
                    if within >= 0:
                        skips[within].articles = skips[within].beside = True
                    else:
                        article_outside = True
            elif name in SKIPPED or (name == "header" and not in_article) or (name not in ("html", "body") and not SURROUNDINGS.isdisjoint(words)):
                skips.append(_Surrounding(within, name in WORDY or not WORDY.isdisjoint(words), unseen or name in HIDDEN))
                within = len(skips) - 1
            open_tags.append((name, paths.number(path, f"{name}.{re.sub(r'[0-9]+', '', names)}" if names else name), within))
            n_open[name] += 1
    add(html[at:])
    close_block()
    length = 0
    for _, text, _, within in blocks if skips else ():
        if _MARKS.search(text):
            length += len(text)
            if within >= 0:
                skips[within].length += len(text)
    out = _left_out(skips, article_outside, length)
    return paths, [(path, text, linked) for path, text, linked, within in blocks if within < 0 or not out[within]]


def _homes(paths: TagPaths, content: set[int]) -> set[int]:
    """The elements that content paths belong to: the outermost article around each, or else the parent."""
    homes: list[int] = []
    in_article: list[bool] = []
    for path, parent in enumerate(paths.parents):
        around = parent >= 0 and in_article[parent]
        in_article.append(around or paths.steps[path].partition(".")[0] in ("article", "main"))
        homes.append(homes[parent] if around else path if in_article[path] or parent < 0 else parent)
    return {homes[path] if path >= 0 else path for path in content}


def main_text(html: str | None, share: float = 0.2) -> str:
    """The article of a page: its blocks joined by blank lines, or an empty text if there is none."""
    paths, blocks = page_blocks(html or "")
    totals: dict[int, list[int]] = defaultdict(lambda: [0, 0, 0, 0])
    for path, text, linked in blocks:
        total = totals[path]
        total[0] += 1
        total[1] += len(text)
        total[2] += len(_MARKS.findall(text))
        total[3] += linked
    blocks = [b for b in blocks if totals[b[0]][3] < 0.6 * totals[b[0]][1]]  # the others are lists of links
    if not blocks:
        return ""
    ratios = [(totals[p][1] / totals[p][0], 1 + totals[p][2] / totals[p][0]) for p, _, _ in blocks]
    best: dict[int, float] = defaultdict(float)
    for i, (path, _, _) in enumerate(blocks):
        near = ratios[max(0, i - 1) : i + 2] + [ratios[i]] * 2
        length, marks = (sum(r[k] for r in near) / len(near) for k in (0, 1))
        best[path] = max(best[path], length * marks * totals[path][1])
    top = max(best.values())
    content = {path for path, score in best.items() if score >= share * top}
    homes = _homes(paths, content)
    everywhere = -1 in homes  # text outside all elements is content, and so is what stands beside it
    inside: list[bool] = []
    for path, parent in enumerate(paths.parents):
        inside.append(everywhere or path in homes or (parent >= 0 and inside[parent]))
    return "\n\n".join(text for path, text, _ in blocks if path in content or (path >= 0 and inside[path]))


def with_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the ``text`` of the article in each ``html``; an existing ``text`` column is replaced.

    Null and empty pages, and pages without an article, get an empty text.  Whole pages are read
    and nothing in an article is cut; other columns and repeated rows stay as they are.
    """

    @F.arrow_udf("string")
    def extracted(html: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in html), pa.string())

    return pages.withColumn("text", extracted("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length in characters."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

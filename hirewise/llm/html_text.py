"""Main text of web pages, by the layout that each host uses.

On every page the container that holds the most running text casts votes for
its path: the tags and classes that lead to it, with numbers generalised. The
votes of a host add up in Spark. From the winning path each page is read outwards,
as far as the containers around it add text of the article and not the page's
frame, so headings and leads beside the longest box are kept. A page whose own best container misleads, such as a short article beside
a long comment thread, thus follows the rest of its host.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirewise.llm.tables import saved
from hirewise.llm.url_filter import url_host

# A comment, a declaration, or a tag with its attributes. Only a quoted attribute value can hold a ">".
TAG = re.compile(r"""<!--.*?(?:-->|$)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements whose content is not markup.
RAW = set("script style textarea title noscript template iframe svg".split())
# Elements that can hold an article, or something beside it.
CONTAINERS = set("html body main article section div td nav header footer aside form button select dialog menu".split())
# Elements that never hold the article.
ASIDES = set("nav footer aside form button select dialog menu".split())
# Other elements that begin and end a block of text.
BLOCKS = set("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr th pre blockquote figure figcaption hr address".split())
# Classes, ids and roles of menus, notices, adverts and reader comments.
BESIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|sidebar|menu|nav|navbar|navigation"
    r"|breadcrumbs?|header|footer|comments?|replies|discussion|disqus|share|social|related|recommended|newsletter"
    r"|subscribe|signup|popup|modal|login)(?:$|[\s_-])",
    re.I,
)
# Of these, the frame of a page: containers that hold it are larger than the article.
FRAME = re.compile(
    r"(?:^|\s)(?:(?:site|page|main|global|top)[_-])?(?:header|footer|nav|navbar|navigation|menu|sidebar)(?:$|\s)", re.I
)
# Reader comments can be most of a page's text and still are not its article.
REPLIES = re.compile(r"(?:^|[\s_-])(?:comments?|replies|discussion|disqus)(?:$|[\s_-])", re.I)
# Names that say what a layout has or lacks, not what the container is: has-sidebar, comments-open.
LAYOUT = re.compile(
    r"(?:^|(?<=[\s_-]))(?:has|no|with|without)[_-]\S*|\S+[_-](?:open|closed|enabled|disabled)(?=\s|$)", re.I
)
DEEPEST = 256  # containers nested deeper count as side by side, as in browsers; unclosed tags nest without end
WRAPS = 0.8  # a container with this share of the page's running text is a wrapper, whatever its name


def _value(match: re.Match) -> str:
    return match[1] or match[2] or match[3] or ""


@dataclass
class Box:
    """An open or closed container of a page."""

    parent: int
    tag: str = ""
    path: str = ""
    place: int = 0  # by its element: 0 for text that may be the article's, 1 beside it, 2 in the page's frame
    named: int = 0  # the same by its class, id and role
    replies: bool = False
    size: int = 0  # characters of running text inside
    mains: int = 0  # main elements inside
    articles: int = 0  # article elements inside
    depth: int = 0

    def wraps(self, page: Box) -> bool:
        """Whether it holds the page's article, so that its name speaks of the layout only."""
        alone = page.articles == self.articles == 1 and self.tag != "article"
        return self.mains > 0 or not self.replies and (alone or self.size > WRAPS * page.size)


def _box(boxes: list[Box], at: int, tag: str, attributes: str) -> Box:
    """The container that a tag opens inside the one numbered ``at``."""
    at = boxes[at].parent if boxes[at].depth == DEEPEST else at
    labels = LAYOUT.sub("", " ".join(_value(m) for m in LABELS.finditer(attributes)))
    kind = CLASS.search(attributes)
    names = sorted(re.sub(r"\d+", "#", _value(kind)).split()) if kind else []
    path = "/".join([boxes[at].path, ".".join([tag, *names])])
    header = tag == "header" and not any(p.split(".")[0] == "article" for p in path.split("/"))
    place = 2 if header or tag in ("nav", "footer") else int(tag in ASIDES)
    named = 0 if tag in ("html", "body") or not BESIDE.search(labels) else 2 if FRAME.search(labels) else 1
    return Box(at, tag, path, place, named, bool(named and REPLIES.search(labels)), 0, int(tag == "main"), int(tag == "article"), boxes[at].depth + 1)


def _places(boxes: list[Box], blocks: list[tuple[int, str]]) -> list[int]:
    """The place of each container's text, by its own element and name and those around it."""
    apart = [False]
    for box in boxes[1:]:
        apart.append(apart[box.parent] or box.place > 0 or box.replies and not box.mains)
    for at, text in blocks:
        boxes[at].size += 0 if apart[at] else len(text)
    for i in range(len(boxes) - 1, 0, -1):  # a container comes after the one around it
        box, outer = boxes[i], boxes[boxes[i].parent]
        outer.size += box.size
        outer.mains += box.mains
        outer.articles += 0 if apart[i] else box.articles
    places = [0]
    for box in boxes[1:]:
        places.append(places[box.parent] or box.place or (0 if box.wraps(boxes[0]) else box.named))
    return places


def text_blocks(page: str) -> list[tuple[str, int, str]]:
    """The page's blocks of text in order: path of the container, place (see :class:`Box`), text."""
    boxes, at = [Box(-1)], 0
    blocks: list[tuple[int, str]] = []
    parts: list[str] = []
    end = 0

    def close_block() -> None:
        if text := " ".join(entities.unescape("".join(parts)).split()):
            blocks.append((at, text))
        parts.clear()

    while match := TAG.search(page, end):
        parts.append(page[end : match.start()])
        end = match.end()
        tag = (match[2] or "").lower()
        if tag in RAW:
            if not match[1] and not match[3].endswith("/"):
                close = re.compile(rf"</{tag}\s*>", re.I).search(page, end)
                end = close.end() if close else len(page)
            continue
        if tag in CONTAINERS:
            close_block()
            if match[1]:
                opened = at
                while opened and boxes[opened].tag != tag:
                    opened = boxes[opened].parent
                at = boxes[opened].parent if opened else at
            else:
                boxes.append(_box(boxes, at, tag, match[3]))
                at = len(boxes) - 1
        elif tag in BLOCKS:
            close_block()
        elif tag == "br":
            parts.append(" ")
    parts.append(page[end:])
    close_block()
    places = _places(boxes, blocks)
    return [(boxes[i].path, places[i], text) for i, text in blocks]


def container_scores(blocks: list[tuple[str, int, str]]) -> Counter:
    """Running text per container path; a container gets half of what the ones inside it hold."""
    scores: Counter = Counter()
    for path, beside, text in blocks:
        share = 0.0 if beside else float(len(text))
        while path and share >= 1:
            scores[path] += share
            path, share = path.rpartition("/")[0], share / 2
    return scores


def _inside(where: str, top: str) -> bool:
    return where == top or where.startswith(f"{top}/")


def whole_article(blocks: list[tuple[str, int, str]], path: str) -> str:
    """The outermost container around ``path`` that adds text of the article and none of the page's frame."""
    parts = path.split("/")
    articles = [i for i, part in enumerate(parts) if part.split(".")[0] == "article"]
    parts = parts[: articles[0] + 1] if articles else parts
    # The places of the text that each container around the path adds to the one inside it.
    added: dict[int, set[int]] = {}
    for where, beside in {(where, beside) for where, beside, _ in blocks}:
        shared = takewhile(lambda pair: pair[0] == pair[1], zip(where.split("/"), parts, strict=False))
        added.setdefault(sum(1 for _ in shared), set()).add(beside)
    widest = len(parts)
    for size in range(len(parts) - 1, 1, -1):
        places = added.get(size, ())
        if 2 in places:
            break
        widest = size if 0 in places else widest
    return "/".join(parts[:widest])


def main_text(page: str | None, path: str | None) -> str:
    """The article around the containers at ``path``, one block a line; around the page's best one if it has none."""
    blocks = text_blocks(page or "")
    if path is None or not any(_inside(where, path) and not beside for where, beside, _ in blocks):
        scores = container_scores(blocks)
        path = max(scores, key=lambda p: (scores[p], p)) if scores else ""
    path = whole_article(blocks, path)
    return "\n".join(text for where, beside, text in blocks if not beside and _inside(where, path))


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        votes: Counter = Counter()
        for host, page in zip(batch["host"], batch["html"], strict=True):
            scores = container_scores(text_blocks(page or ""))
            whole = sum(scores.values())
            for path, score in scores.items():
                votes[host, path] += score / whole
        yield pd.DataFrame([(h, p, v) for (h, p), v in votes.items()], columns=["host", "path", "votes"])


def extract_main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """The main text of every page: (``key``, ``url``, ``text``, ``path``).

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are left out. Character references are decoded, white
    space in a block becomes one space, and blocks are joined by line feeds.
    ``path`` is the host's winning container path, around which each page's article
    is read; a page without it is read by its own best container.

    A page without text, or NULL, has an empty text. Pages without a host share
    one vote. Repeated rows come back repeated. No pages give no rows.
    """
    read = pages.select(
        F.col(key).alias("id"), F.col(url).alias("url"), url_host(F.col(url)).alias("host"), F.col(html).alias("html")
    )
    votes = read.select("host", "html").mapInPandas(_votes, "host string, path string, votes double")
    summed = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 6).alias("votes"))
    winners = saved(summed.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path")), "paths")

    @F.pandas_udf("string")
    def text(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, p) for h, p in zip(html, path, strict=True)], dtype=object)

    return read.join(winners, "host", "left").select(
        F.col("id").alias(key), "url", text("html", "path").alias("text"), "path"
    )

"""Extract the main text of web pages by deducing each host's page template.

Every tag path and every piece of text is a token. Over the different pages of one host, tokens that occur equally
often on each page (the same occurrence vector) form an equivalence class. The texts of classes that at least half
of the pages hold are the template, inside articles too: the host prints them everywhere. What remains are the
slots that each page fills. The main text is what fills the article's slots, or, where a page marks no article, all
slots outside menus, headers, footers and other parts around it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import map_columns, settle

#: A template part stands on at least this share of a host's pages, and on this many.
TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 4
#: With less than this share of text of its own, a page is a version of other pages.
OWN_SHARE = 0.1
#: Templates of so many hosts are sent to all tasks; more are joined by a shuffle.
BROADCAST_HOSTS = 20_000

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|template|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)
      | <(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
      | <[/!?a-z][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset figure footer form head header html main menu nav ol "
    "section table ul".split()
)
_ARTICLES = frozenset("article main".split())
_WHOLE_PAGE = frozenset("body html".split())
_AROUND = frozenset("aside dialog fieldset footer form head header menu nav".split())
#: Tags and names of parts that can be longer than a short article, and still are around it.
_EDGES = frozenset("aside footer menu nav navigation page-footer site-footer".split())
_AROUND_NAMES = frozenset(
    "ad ads ad-box ad-container ad-slot ad-wrapper advert advertisement adverts banner breadcrumb breadcrumbs consent "
    "cookie cookies cookie-banner cookie-bar cookie-consent cookie-notice footer form header login main-menu "
    "main-navigation main-nav menu modal nav navbar nav-bar nav-menu navigation newsletter newsletter-signup notice "
    "notices page-footer page-header popup post-navigation promo related related-articles related-posts search "
    "search-form share share-buttons sharing sidebar side-bar signup site-footer site-header site-navigation social "
    "social-links social-share sponsor sponsored subscribe toolbar widget widget-area".split()
)
_COMMENT_NAMES = frozenset(
    "comment comments comment-body comment-content comment-form comment-list comment-respond comment-section "
    "comment-thread comments-area comments-list comments-section commentlist disqus disqus_thread user-comments".split()
)


@dataclass(slots=True)
class Container:
    """An element that holds blocks; `around`, `edge` and `comments` tell what its tag or its names claim it to be.

    `path` stands for the names of all containers down to this one.
    """

    name: str
    parent: int
    path: int
    around: bool
    edge: bool
    comments: bool


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block borders, with the `path` of containers around it.

    `inside` is the place of the innermost container, -1 for none; `prose` the number of characters outside links.
    """

    text: str
    path: int
    inside: int
    prose: int


def _names(attributes: str) -> set[str]:
    """Whole class names, ids and roles in lower case, without the numbers that end them."""
    if "=" not in attributes:
        return set()
    values = (next(filter(None, found), "") for found in _NAMED.findall(attributes))
    return {re.sub(r"[-_]*[0-9]+$", "", name) for value in values for name in value.lower().split()}


def _token(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def parse(html: str | None) -> tuple[list[Container], list[Block]]:
    """A page's containers and blocks in order, with white space collapsed and character references decoded.

    Unclosed and misplaced tags are tolerated; scripts, styles, comments and titles are no text.
    """
    containers, found, pieces, stack, at = [], [], [], [], 0
    unclosed = Counter()
    in_link, linked = False, 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            inside = stack[-1] if stack else -1
            found.append(Block(text, containers[inside].path if stack else 0, inside, max(len(text) - linked, 0)))
        linked = 0

    def add(piece: str) -> None:
        nonlocal linked
        pieces.append(piece)
        if in_link:
            linked += len(" ".join(piece.split()))

    html = html or ""
    for markup in _MARKUP.finditer(html):
        add(html[at : markup.start()])
        at = markup.end()
        name = (markup["name"] or "").lower()
        if name in _INLINE:
            if name == "a":
                in_link = not markup["close"]
            elif name in ("br", "img"):
                pieces.append(" ")
        elif name:
            end_block()
            if name not in _CONTAINERS:
                continue
            in_link = False
            if name == "body":
                stack.clear()
                unclosed.clear()
            if not markup["close"]:
                names = set() if name in _WHOLE_PAGE else _names(markup["rest"])
                comments = not _COMMENT_NAMES.isdisjoint(names)
                around = comments or name in _AROUND or not _AROUND_NAMES.isdisjoint(names)
                edge = name in _EDGES or not _EDGES.isdisjoint(names)
                parent = stack[-1] if stack else -1
                path = _token(f"{containers[parent].path if stack else 0}>{name}")
                containers.append(Container(name, parent, path, around, edge, comments))
                stack.append(len(containers) - 1)
                unclosed[name] += 1
            elif unclosed[name]:
                closed = ""
                while closed != name:
                    closed = containers[stack.pop()].name
                    unclosed[closed] -= 1
    add(html[at:])
    end_block()
    return containers, found


def _inherited(containers: list[Container], own: list[bool]) -> list[bool]:
    """Which containers have a mark or lie in one that has it. The last entry stands for the page outside of all."""
    marks = [*own, False]
    for place, container in enumerate(containers):
        marks[place] = marks[place] or marks[container.parent]
    return marks


def main_blocks(containers: list[Container], found: list[Block], *, trust_names: bool = True) -> list[Block]:
    """Those of the blocks that lie in the page's article or, where none is marked, outside the parts around it.

    A form that holds a menu, a header or a footer is the page's own. All other parts that claim to be around the
    article stay apart at any length, as long as the page has text besides them. If it has none, a container with most
    of the text is not around it, whatever its names say. Only menus, footers, asides and reader comments still stay
    apart; if the page has nothing else, only tags tell them.
    """
    slots = [0] * (len(containers) + 1)
    for block in found:
        slots[block.inside] += block.prose
    sizes = slots.copy()
    for place in range(len(containers) - 1, -1, -1):
        if containers[place].parent >= 0:
            sizes[containers[place].parent] += sizes[place]
    total = sum(slots)
    comments = _inherited(containers, [trust_names and container.comments for container in containers])
    page_forms = set()
    for container in containers:
        if container.edge or container.name == "header":
            page_forms.add(container.parent)
    for place in range(len(containers) - 1, -1, -1):
        if place in page_forms and containers[place].name != "form":
            page_forms.add(containers[place].parent)
    claims = [
        comments[place]
        or container.name in _EDGES
        or (container.around and not (container.name == "form" and place in page_forms))
        for place, container in enumerate(containers)
    ]
    around = _inherited(containers, claims)
    own = claims
    if not any(size for size, apart in zip(slots, around, strict=True) if not apart):
        own = [
            claim and (comments[place] or container.name in _EDGES or 2 * sizes[place] <= total or (trust_names and container.edge))
            for place, (claim, container) in enumerate(zip(claims, containers, strict=True))
        ]
        around = _inherited(containers, own)
    in_article = _inherited(containers, [container.name in _ARTICLES for container in containers])
    articles = [place for place, container in enumerate(containers) if container.name in _ARTICLES and not own[place]]
    open_slots = [(size, inside) for size, apart, inside in zip(slots, around, in_article, strict=True) if not apart]
    largest_slot = max((size for size, inside in open_slots if not inside), default=0)
    hidden = max((place for place in articles if around[place]), key=sizes.__getitem__, default=-1)
    if hidden >= 0 and not comments[hidden]:
        if sizes[hidden] > max(largest_slot, sum(size for size, inside in open_slots if inside)):
            while hidden >= 0:
                own[hidden] = False
                hidden = containers[hidden].parent
            around = _inherited(containers, own)
    # Teasers can be articles too: they do not stand for the page if a larger text lies outside of them.
    has_article = any(sizes[place] >= largest_slot for place in articles if not around[place])
    kept = [block for block in found if not around[block.inside] and (in_article[block.inside] or not has_article)]
    return kept if kept or not trust_names else main_blocks(containers, found, trust_names=False)


def _text_token(block: Block) -> int:
    return _token(f"{block.path} {block.text}")


def _content(containers: list[Container], found: list[Block]) -> int:
    """One name for what a page has to say: pages that differ only around it are copies."""
    return _token("\n".join(block.text for block in main_blocks(containers, found) or found))


def host_templates(pages: DataFrame) -> DataFrame:
    """For each `host` of pages (`host`, `html`), the tokens of its template's `texts`.

    Copies of a page count once, so only what different pages share is template.
    """

    def occurrences(hosts: list, pages: list) -> Iterator[dict]:
        rows = []
        for host, html in zip(hosts, pages, strict=True):
            containers, found = parse(html)
            content = _content(containers, found)
            uses = Counter((block.path, False) for block in found)
            uses.update((_text_token(block), True) for block in found)
            # The page itself is a token that every page has once.
            rows += [(host, content, 0, False, 1)]
            rows += [(host, content, token, is_text, count) for (token, is_text), count in uses.items()]
        names = ("host", "content", "token", "is_text", "uses")
        yield dict(zip(names, zip(*rows, strict=True) if rows else [[]] * len(names), strict=True))

    uses = map_columns(
        pages.where("host is not null").select("host", "html"),
        occurrences,
        "host string, content bigint, token bigint, is_text boolean, uses int",
    )
    once = uses.groupBy("host", "content", "token", "is_text").agg(F.max("uses").alias("uses"))
    # The vector of a token's uses over all contents, as one order-free hash.
    vectors = once.groupBy("host", "token", "is_text").agg(
        F.bit_xor(F.xxhash64("content", "uses")).alias("vector"), F.count("*").alias("pages")
    )
    frequent = vectors.where(F.col("pages") >= TEMPLATE_PAGES)
    classes = frequent.groupBy("host", "vector", "pages").agg(
        F.count("*").alias("tokens"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts")
    )
    large = F.when(F.col("tokens") > 1, F.struct("pages", "texts"))
    return (
        classes.groupBy("host")
        .agg(F.max("pages").alias("host_pages"), F.collect_list(large).alias("classes"))
        .select(
            "host",
            F.expr(
                f"flatten(transform(filter(classes, one -> one.pages >= {TEMPLATE_SHARE} * host_pages), one -> one.texts))"
            ).alias("texts"),
        )
    )


def main_text(html: str | None, template: frozenset[int]) -> str:
    """The page's main text, one block a line.

    The template's texts are taken out first; what is left are the slots, among which tags and names choose.
    """
    containers, found = parse(html)
    slots = main_blocks(containers, [block for block in found if _text_token(block) not in template] if template else found)
    if template:
        # A page with next to nothing of its own is one of many versions of a text, which is no template then.
        whole = main_blocks(containers, found)
        if sum(len(block.text) for block in slots) < OWN_SHARE * sum(len(block.text) for block in whole):
            slots = whole
    return "\n".join(block.text for block in slots)


def extract_main_text(
    pages: DataFrame, *, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """The id, url and main `text` of every page.

    Null and empty pages give an empty text. Pages without a host, and hosts with few pages, have no template;
    their parts are told apart by tags and class names alone.
    """
    host = F.lower(F.regexp_extract(F.col(url_column), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.col(url_column).alias("url"),
        F.when(host != "", host).alias("host"),
        F.col(html_column).alias("html"),
    )
    templates = settle(host_templates(rows))
    if templates.limit(BROADCAST_HOSTS + 1).count() <= BROADCAST_HOSTS:
        templates = F.broadcast(templates)

    def extract(ids: list, urls: list, pages: list, texts: list) -> Iterator[dict]:
        found = [main_text(html, frozenset(template or ())) for html, template in zip(pages, texts, strict=True)]
        yield {"id": ids, "url": urls, "text": found}

    id_type = pages.schema[id_column].dataType.simpleString()
    joined = rows.join(templates, "host", "left").select("id", "url", "html", "texts")
    return map_columns(joined, extract, f"id {id_type}, url string, text string").withColumnsRenamed(
        {"id": id_column, "url": url_column}
    )


def page_articles(spark: SparkSession, tables: str) -> DataFrame:
    """The article text of every web page and its length."""
    return extract_main_text(spark.read.parquet(f"{tables}/pages.parquet")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )

"""Main text of web pages by template deduction over the pages of a site.

Each page is read as a sequence of tokens: its elements, told apart by their path, and its
text blocks. Tokens that occur equally often on nearly all pages form an equivalence class.
One class occurs on the pages of the whole site; the others nest in it and go with an
element that only some pages have, or have several times: a text that fills each of them.
The texts of these classes belong to the template, and what is left is content.

The smallest element that holds all content of nearly every page is the one around the
article. Nothing in it is removed for being repeated, and text that is no part of the
template stays wherever it is. Sites with few distinct pages show no template; they give
all text outside menus, adverts and the like.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import corpus_table, materialize

#: Distinct pages that a class of tokens needs, and the share of the pages in question on
#: which its tokens must agree, so that error pages and the like don't break it.
CLASS_PAGES = 5
CLASS_SHARE = 0.8
#: Elements that hold other blocks. Their paths number them among their siblings.
WRAPPERS = frozenset("div section table tbody tr td ul ol dl center".split())
#: Elements made for the article: what they hold is content, repeated or not.
ARTICLE = re.compile("/(?:article|main)/")
#: Elements without article text.
SKIPPED = frozenset("nav header footer aside form script style noscript template iframe svg button select menu "
                    "dialog head title".split())
RAW = frozenset("script style textarea title noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: Elements that end an open one of the same group.
SIBLINGS = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th",
            "option": "option"}
#: Words in a class or id that mark menus, adverts, notices and reader comments.
BOILERPLATE = re.compile(
    r"(?:^|[\s_-])(ad|ads|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|login|menu|modal|nav\w*|"
    r"newsletter|notice|pager|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|"
    r"subscribe|widget)(?:$|[\s_-])", re.IGNORECASE)
#: Class names that say how a page is laid out, such as "has-sidebar" or "comments-open".
LAYOUT = re.compile(r"^(?:has|no|with|without|is|hide|show)[_-]|[_-](?:open|opened|closed|enabled|disabled|on|off|yes|no)$", re.IGNORECASE)
#: Names that mark an element even where other names only describe the layout.
COMMENTS = re.compile(r"^(?:comments?|replies|disqus)", re.IGNORECASE)
#: Elements that a menu doesn't hold, and how much more text has to show when they end one.
TEXT_START = frozenset("article main h1 h2 p".split())
HIDDEN_SHARE = 10
#: Elements below this depth share the path of the one they lie in.
DEEPEST_PATH = 100
# A quote only counts as one after an equals sign, and a tag ends at the next "<" at the latest.
_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][\w:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^<>])*+)>", re.DOTALL)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def is_boilerplate(names: list[str], loose: bool) -> bool:
    """Whether the classes, id or role of an element mark a menu, an advert or the like.
    ``loose`` leaves out names that only contain such a word."""
    return any(found.end() - found.start() >= len(name) or not loose or COMMENTS.match(name)
               for name in names if not LAYOUT.search(name) and (found := BOILERPLATE.search(name)))


def read_page(html: str | None) -> tuple[list[str], list[tuple[str, str]]]:
    """The paths of all elements, and the text blocks outside menus, adverts and the like,
    each with the path of the element it lies in.

    Some pages lie in one form, in an element named after its sidebar, or in a menu that was
    never closed. If reading on through these shows far more text, that is the page's text.
    """
    strict, loose = parse_page(html, False), None
    if sum(len(text) for _, text in strict[1]) * HIDDEN_SHARE < len(html or ""):
        loose = parse_page(html, True)
    sizes = [sum(len(text) for _, text in page[1]) if page else 0 for page in (strict, loose)]
    return loose if sizes[0] * HIDDEN_SHARE < sizes[1] else strict


def parse_page(html: str | None, loose: bool) -> tuple[list[str], list[tuple[str, str]]]:
    """:func:`read_page` in one pass. If ``loose``, forms count as text, names have to match
    in full, and a menu ends where an article, headline or paragraph starts in it."""
    opened: Counter = Counter()
    stack: list[tuple[str, str, bool]] = [("", "/", False)]
    siblings: list[Counter] = [Counter()]
    paths, blocks, parts, at, where = [], [], [], 0, ""
    html = html or ""

    def close(depth: int) -> None:
        opened.subtract(name for name, _, _ in stack[depth:])
        del stack[depth:], siblings[depth:]

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((where, text))
        parts.clear()

    while at < len(html):
        token = _TOKEN.search(html, at)
        text = html[at:token.start() if token else len(html)]
        if text and not stack[-1][2]:
            if not parts:
                where = stack[-1][1]
            parts.append(text)
        if not token:
            break
        at = token.end()
        closing, name, attributes = token[1], (token[2] or "").lower(), token[3] or ""
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if closing:
            if opened[name] > 0:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name in SIBLINGS:
            ended = SIBLINGS[name].split()
            # Formatting left open inside a paragraph does not keep it open.
            depth = len(stack) - 1
            while depth and stack[depth][0] in INLINE:
                depth -= 1
            if depth and stack[depth][0] in ended:
                close(depth)
        names = " ".join(filter(None, (a or b or c for a, b, c in _NAMES.findall(attributes)))).split()
        if loose and name in TEXT_START and stack[-1][2] and not is_boilerplate(names, loose):
            menu = next(i for i, entry in enumerate(stack) if entry[2])
            if stack[menu][0] == "nav":
                close(menu)
        siblings[-1][name] += 1
        path = stack[-1][1]
        if len(stack) <= DEEPEST_PATH:
            path += f"{name}{siblings[-1][name] if name in WRAPPERS else ''}/"
        if name not in INLINE:
            paths.append(path)
        if name in VOID or attributes.endswith("/"):
            continue
        skipped = (stack[-1][2] or (name in SKIPPED and not (loose and name == "form"))
                   or (name not in ("html", "body") and is_boilerplate(names, loose)))
        if name in RAW:
            end = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        stack.append((name, path if name not in INLINE else stack[-1][1], skipped))
        siblings.append(Counter())
        opened[name] += 1
    end_block()
    return paths, blocks


def text_id(path: str, text: str) -> int:
    """A signed 64-bit hash of a text block and its place."""
    return int(xxh3_64_intdigest(f"{path}\n{text}".encode("utf-8", "surrogatepass"))) - 2 ** 63


def page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of each distinct ``(site, page, html)`` row that has text: one token ``/``
    for the page, its elements by path, and its text blocks by path and ``text_id``.
    ``fills`` says that a text occurs as often as its element. Text made to be an article's
    has no ``text_id``, and of its elements only the one around all of it is given."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for site, page, html in zip(batch["site"], batch["page"], batch["html"]):
                paths, blocks = read_page(html)
                if not blocks:
                    continue
                article = [path for path, _ in blocks if ARTICLE.search(path)]
                other = Counter(b for b in blocks if not ARTICLE.search(b[0]))
                elements = Counter(paths)
                rows.append((site, page, "/", 0, True))
                if article:
                    rows.append((site, page, around(article), None, False))
                rows += [(site, page, path, 0, True) for path in {path for path, _ in other} - {"/"}]
                rows += [(site, page, path, text_id(path, text), path != "/" and n == elements[path])
                         for (path, text), n in other.items()]
            yield pd.DataFrame(rows, columns=["site", "page", "path", "text_id", "fills"]).astype({"text_id": "Int64"})

    return pages.mapInPandas(read, "site string, page long, path string, text_id long, fills boolean").distinct()


def around(paths: Sequence[str]) -> str:
    """The path of the smallest element that holds all ``paths``."""
    shared = commonprefix(paths)
    return shared[:shared.rfind("/") + 1]


def site_templates(tokens: DataFrame) -> DataFrame:
    """Per site with template text, ``constants``, the ids of those text blocks, and
    ``main``, the path of the element around the article."""
    classes = materialize(tokens.where("text_id IS NOT NULL").groupBy("site", "path", "text_id")
                          .agg(F.count(F.lit(1)).alias("pages"), F.count_if("fills").alias("filled"))
                          .where(F.col("pages") >= CLASS_PAGES), "page_classes")
    sites = classes.where("path = '/' AND text_id = 0").select("site", F.col("pages").alias("site_pages"))
    elements = classes.where("text_id = 0").select("site", "path", F.col("pages").alias("element_pages"))
    constants = materialize(
        classes.where("text_id <> 0").join(sites, "site").join(elements, ["site", "path"])
        .where((F.col("pages") >= CLASS_SHARE * F.col("site_pages"))
               | (F.col("filled") >= F.greatest(F.lit(CLASS_PAGES), CLASS_SHARE * F.col("element_pages"))))
        .select("site", "path", "text_id"), "template_texts")

    @F.pandas_udf("string")
    def element_around(first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([around(p) for p in zip(first, last)], dtype="object")

    # All paths of a page share what the first and the last one in order share.
    content = (tokens.where("text_id IS NULL OR text_id <> 0").join(constants.select("site").distinct(), "site", "left_semi")
               .join(constants, ["site", "path", "text_id"], "left_anti")
               .groupBy("site", "page").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .groupBy("site", element_around("first", "last").alias("path")).agg(F.count(F.lit(1)).alias("n")))
    parts = F.split("path", "/")
    holding = (content.select("site", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, F.lit(1), k), "/"), F.lit("/"))))
        .alias("path")).groupBy("site", "path").agg(F.sum("n").alias("n")))
    total = holding.where("path = '/'").select("site", F.col("n").alias("total"))
    main = (holding.join(total, "site").where(F.col("n") >= CLASS_SHARE * F.col("total")).groupBy("site")
            .agg(F.max_by("path", F.struct(F.size(parts), "path")).alias("main")))
    return constants.groupBy("site").agg(F.collect_list("text_id").alias("constants")).join(main, "site", "left")


def main_text(html: str | None, main: str | None = None, constants: Sequence[int] = ()) -> str:
    """The text blocks of a page outside menus, adverts and the like, one per line, without
    those that the template repeats outside the article.

    Where the article has no element of its own below the body, the blocks directly in the
    body are its own. A page whose text is repeated for the most part is a copy of others,
    and all its text stays.
    """
    _, blocks = read_page(html)
    known = set(constants)
    repeated = [bool(known) and text_id(*b) in known for b in blocks]
    if 2 * sum(len(text) for (_, text), r in zip(blocks, repeated) if r) > sum(len(text) for _, text in blocks):
        repeated = [False] * len(blocks)

    def in_article(path: str) -> bool:
        if main and main not in ("/", "/html/", "/body/", "/html/body/"):
            return path.startswith(main)
        return not any(part.rstrip("0123456789") in WRAPPERS for part in path.split("/"))

    return "\n".join(text for (path, text), r in zip(blocks, repeated) if not r or in_article(path))


def extract_text(pages: DataFrame, url: str = "url", html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page as ``output``: white space inside a block becomes one
    space, blocks are joined by line ends, and character references are decoded.

    Null and empty pages give an empty text; pages without a url count as one site.
    """
    site = F.lower(F.coalesce(F.regexp_extract(url, r"^\w+://([^/?#:]+)", 1), F.lit("")))
    tokens = page_tokens(pages.select(site.alias("site"), F.xxhash64(html).alias("page"), F.col(html).alias("html")))
    templates = site_templates(materialize(tokens, "page_tokens"))
    templates = materialize(templates.select(F.col("site").alias("_site"), F.col("main").alias("_main"),
                                             F.col("constants").alias("_constants")), "site_templates")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, main: pd.Series, constants: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, m, () if c is None else c) for h, m, c in zip(pages, main, constants)],
                         dtype="object")

    return (pages.drop(output).withColumn("_site", site).join(templates, "_site", "left")
            .withColumn(output, extract(html, "_main", "_constants")).drop("_site", "_main", "_constants"))


def extract_corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its number of characters."""
    pages = corpus_table(spark, source_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

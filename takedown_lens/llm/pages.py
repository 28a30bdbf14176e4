"""Main text of web pages by deducing the template of each host.

Every page is a sequence of tokens: the path of each element it opens, and
each block of text at its path.  Tokens that occur equally often on every
page of a host form an equivalence class; the occurrence vectors are compared
by a hash that is combined as pages are counted, so no task sees all pages of
a host.  A class found on most pages of the host is valid: its elements nest
into the host's template, and its texts are fixed wording.  What a page holds
between them are slots; the slots of the article are kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takedown_lens.llm.common import read_table, stored
from takedown_lens.llm.urls import url_host

TEMPLATE_SHARE = 0.5
TEMPLATE_PAGES = 4

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|title|iframe|svg|select)\b(?:\"[^\"]*\"|'[^']*'|[^'\">])*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that run within a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements, and words in class, id or role, that mark what is not the article.
SIDE_TAGS = frozenset("nav footer aside form menu dialog button head".split())
SIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer menu modal nav navbar navigation newsletter notice popup promo promoted related replies share sharing "
    "sidebar social sponsor sponsored subscribe widget".split()
)
MAIN_TAGS = frozenset(("article", "main"))


def _is_side(tag: str, names: list[str], in_main: bool) -> bool:
    """Whether an element is no part of the article.  A header inside the
    article holds its title and stays."""
    if tag in SIDE_TAGS or tag == "header" and not in_main:
        return True
    return tag not in ("body", "html", *MAIN_TAGS) and any(w in SIDE_NAMES for name in names for w in re.split(r"[^a-z]+", name.lower()))


def parse(html: str):
    """Opened element paths, and text blocks as ``(path, text, is_main)`` in
    page order, with those outside any article marked by ``is_main`` None if
    they belong to menus and the like."""
    opened: list[str] = []
    blocks: list[tuple[str, str, bool | None]] = []
    stack: list[tuple[str, str, bool, bool]] = [("", "", False, False)]
    words: list[str] = []

    def end_block():
        text = " ".join("".join(words).split())
        words.clear()
        if text:
            _, path, main, side = stack[-1]
            blocks.append((path, text, None if side else main))

    for token in _TOKEN.finditer(html):
        if token["text"]:
            words.append(unescape(token["text"]))
            continue
        tag = (token["tag"] or "").lower()
        if not tag or tag in INLINE:
            if tag in ("br", "img"):
                words.append(" ")
            continue
        end_block()
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), 0)
            if depth:
                del stack[depth:]
            continue
        if tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option"):  # these end an open one of their kind
            while stack[-1][0] == tag or tag == "p" and re.fullmatch("h[1-6]", stack[-1][0]):
                stack.pop()
        elif stack[-1][0] == "p":
            stack.pop()
        _, path, main, side = stack[-1]
        names = [next(filter(None, found), "") for found in _NAMES.findall(token["rest"])]
        path = f"{path}/{'.'.join([tag, *names])}"
        opened.append(path)
        if tag not in VOID:
            stack.append((tag, path, main or tag in MAIN_TAGS, side or _is_side(tag, names, main)))
    end_block()
    return opened, blocks


def text_token(path: str, text: str) -> str:
    return f"{path}={xxhash.xxh64_hexdigest(text)}"


def _occurrences(batches):
    """Per page: its host and each token with its number of occurrences."""
    for batch in batches:
        hosts, tokens, counts, pages = [], [], [], []
        for host, page, html in zip(*(column.to_pylist() for column in batch.columns)):
            opened, blocks = parse(html or "")
            found = Counter(opened)
            found.update(text_token(path, text) for path, text, _ in blocks)
            hosts += [host] * len(found)
            pages += [page] * len(found)
            tokens += found.keys()
            counts += found.values()
        yield pa.RecordBatch.from_arrays(
            [pa.array(hosts, pa.string()), pa.array(pages, pa.int64()), pa.array(tokens, pa.string()), pa.array(counts, pa.int32())],
            ["host", "page", "token", "times"],
        )


def templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the tokens of each host's valid equivalence classes.

    A class is valid with two tokens or more on over half of the host's
    pages.  Hosts with fewer than four pages have no template.  A template is
    bounded: it holds at most twice the tokens of a mean page.
    """
    source = pages.select("host", F.xxhash64("page_id", "url").alias("page"), "html")
    seen = source.mapInArrow(_occurrences, "host string, page long, token string, times int")
    # Sums of hash halves: order does not matter, repeated pages do not cancel, and
    # four billion pages fit.
    occurrence = F.xxhash64("page", "times")
    vector = F.struct(F.sum(occurrence.bitwiseAND(0x7FFFFFFF)).alias("low"), F.sum(F.shiftrightunsigned(occurrence, 33)).alias("high"))
    tokens = seen.groupBy("host", "token").agg(F.count(F.lit(1)).alias("pages"), vector.alias("vector"))
    # More than half of at least four pages is more than two.
    tokens = tokens.where(F.col("pages") > TEMPLATE_SHARE * TEMPLATE_PAGES)
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= TEMPLATE_PAGES)
    common = tokens.join(sizes, "host").where(F.col("pages") > TEMPLATE_SHARE * F.col("size"))
    classes = common.groupBy("host", "vector").agg(F.collect_list("token").alias("tokens")).where(F.size("tokens") > 1)
    return classes.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_text(html: str | None, template: set[str]) -> str:
    """The article's blocks joined by line ends.

    The slot of the host's template with the most text is the article; if it
    lies in an element that the page marks as its article, the other slots in
    there belong to it.  Fixed wording stays where its parent element also holds
    slots, like a heading that all articles share, and goes otherwise.  The mark alone
    decides on hosts without a template, and where the template fixes every
    word of the marked article, as on a host that repeats one article.
    """
    _, blocks = parse(html or "")
    slots = [(path, text, main) for path, text, main in blocks if main is not None and text_token(path, text) not in template]
    marked = [text for _, text, main in blocks if main]
    if marked and not (template and any(main for _, _, main in slots)):
        return "\n".join(marked)
    if not slots:
        return ""

    def slot(path: str) -> str:
        """The nearest element around a block that the template fixes, or
        else the one that holds the block's element."""
        around = path.rpartition("/")[0]
        while template and around and around not in template:
            around = around.rpartition("/")[0]
        return around or path.rpartition("/")[0]

    sizes: Counter = Counter()
    for path, text, _ in slots:
        sizes[slot(path)] += len(text)
    best = max(sizes, key=lambda path: (sizes[path], path))
    inside = lambda path: path == best or path.startswith(f"{best}/")
    in_mark = any(main for path, _, main in slots if inside(path))
    own = {path for path, _, main in slots if (main if in_mark else inside(path))}
    holders = {path[:end] for path in own for end, letter in enumerate(path) if letter == "/"}
    return "\n".join(
        text for path, text, main in blocks
        if main is not None and (main if in_mark else inside(path)) and path.rpartition("/")[0] in holders
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` per page; a null page has no text.

    The templates are small beside the pages and stored first, so that pages
    are usually not shuffled to meet them.
    """
    hosted = pages.select("page_id", "url", "html", url_host("url").alias("host"))

    @F.arrow_udf("string")
    def extracted(htmls: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array((main_text(h.as_py(), set(t.as_py() or ())) for h, t in zip(htmls, found)), pa.string())

    return (
        hosted.join(stored(templates(hosted), "templates"), "host", "left")
        .select("page_id", "url", extracted("html", "template").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def extract_main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_main_text(read_table(spark, source_dir, "pages"))

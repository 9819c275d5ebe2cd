"""Main text of web pages from a tree-structured graphical model.

A page's block elements and text blocks form a tree. Every node is content or
not; what a node looks like (tag, words of its class, length, links) speaks
for one or the other, and a child tends to be what its parent is. Messages
passed up and then down the tree (sum-product) give each node's exact
probability of being content, so a bare paragraph is judged by what surrounds
it and a menu inside an article by what it is. What stands in an article
belongs to it, however short or full of links, unless it is marked as something
else: lists, tables, quotes and linked paragraphs stay with their article.

The probabilities are counted on pages whose authors marked the article with
``<article>`` or ``<main>``. Each such page is counted twice, the second time
with these marks hidden, so that the model also learns to do without them.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeline.llm.common import read_corpus_table

# Pages that the model is counted on, on average, chosen by their hashes.
LEARN_PAGES = 4_000

ARTICLE = {"article", "main"}
MARKS = ARTICLE | {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
BOILERPLATE_WORDS = set("""ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer form header login menu modal nav navbar navigation newsletter notice pagination popup promo related
    reply replies respond share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
CONTENT_WORDS = set("article body content entry main post story text".split())
# Blocks that articles may hold besides paragraphs, also where no training page shows one.
PLAIN = set("""blockquote caption dd div dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol pre section table tbody td tfoot
    th thead tr ul""".split())
# How often they are taken to be in articles at least, for every paragraph there.
PLAIN_SHARE = 0.1
INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark picture q rp rt
    ruby s samp small source span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base col embed hr input link meta param track".split())
HIDDEN = "script|style|noscript|template|textarea|title|select|svg|iframe|object"
# Drawings and embedded objects that end with their own tag; a slash at the end of an unquoted value does not close.
EMPTY = r"""<(?:svg|object)(?=[\s/])(?:\s++|/(?!>)|[^\s/>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+/>"""
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|{EMPTY}|<(?P<hidden>{HIDDEN})(?=[\s/>])[^>]*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[/!?a-z][^>]*>""",
    re.I | re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@dataclass
class Node:
    parent: int
    tag: str
    names: set[str] = field(default_factory=set)
    text: str = ""
    linked: int = 0


def parse_page(page: str) -> list[Node]:
    """Block elements and text blocks in page order, parents first. Unclosed and stray tags are tolerated."""
    nodes, open_nodes, links = [Node(-1, "page")], [0], 0
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(pieces)).split()):
            nodes.append(Node(open_nodes[-1], "text", text=text, linked=linked))
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        if token.start() > at:
            pieces.append(page[at:token.start()])
            linked += (token.start() - at) * (links > 0)
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                pieces.append(" ")
            elif tag == "a":
                links = 0 if token["close"] else 1
            continue
        end_block()
        if token["close"]:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if nodes[open_nodes[depth]].tag == tag:
                    del open_nodes[depth:]
                    links = 0
                    break
            continue
        if nodes[open_nodes[-1]].tag == "p" or nodes[open_nodes[-1]].tag in CLOSES.get(tag, ()):
            open_nodes.pop()
        names = {w for value in NAMES.findall(token["attrs"]) for w in re.findall("[a-z]+", value.lower())}
        nodes.append(Node(open_nodes[-1], tag, names))
        if tag not in VOID and not token["attrs"].endswith("/"):
            open_nodes.append(len(nodes) - 1)
    pieces.append(page[at:])
    end_block()
    return nodes


def signs(node: Node, marks: bool = True) -> list[str]:
    """What a node shows to the model; ``marks`` false hides the author's own division of the page."""
    if node.tag == "text":
        return [f"length {min(len(node.text), 2000).bit_length()}", f"linked {4 * node.linked // (len(node.text) + 1)}",
                f"sentence {node.text[-1] in '.!?…。'}", f"copyright {'©' in node.text}"]
    if not marks:
        return [f"tag {'div' if node.tag in MARKS else node.tag}"]
    return [f"tag {node.tag}", *(f"name {name}" for name in node.names)]


def marked_content(nodes: list[Node]) -> list[bool] | None:
    """Whether each node lies in the marked article and in nothing marked as other; None without an article."""
    if not any(node.tag in ARTICLE for node in nodes):
        return None
    inside: list[bool] = []
    barred: list[bool] = []
    for node in nodes:
        parent = node.parent
        barred.append(parent >= 0 and barred[parent] or node.tag in MARKS - ARTICLE
                      or bool(node.names & BOILERPLATE_WORDS))
        inside.append((parent >= 0 and inside[parent] or node.tag in ARTICLE) and not barred[-1])
    return inside


@dataclass
class TreeModel:
    """Log odds for content of every sign, and the chance of content under (other, content) parents."""

    odds: dict[str, float]
    under: tuple[float, float]


def count_signs(pages: Iterator[str]) -> Counter:
    counts: Counter = Counter()
    for page in pages:
        nodes = parse_page(page or "")
        content = marked_content(nodes)
        for marks in (True, False) if content else ():
            for node, is_content in zip(nodes, content):
                counts.update((sign, is_content) for sign in signs(node, marks))
                counts["kind text" if node.tag == "text" else "kind element", is_content] += 1
                if node.parent >= 0:
                    counts[f"under {int(content[node.parent])}", is_content] += 1
    return counts


def build_model(counts: Counter) -> TreeModel:
    """Smoothed odds. Names and tags with a well-known meaning start with twenty sightings of it."""
    known = {f"name {w}": (20, 0) for w in BOILERPLATE_WORDS} | {f"name {w}": (0, 5) for w in CONTENT_WORDS}
    known |= {f"tag {t}": (0, 20) if t in ARTICLE else (20, 0) for t in MARKS}
    odds, counts = {}, counts.copy()
    for tag in PLAIN:
        counts[f"tag {tag}", True] = max(counts[f"tag {tag}", True], int(PLAIN_SHARE * counts["tag p", True]))
    for sign in {s for s, _ in counts} | set(known):
        kind = "kind text" if sign.split()[0] in ("length", "linked", "sentence", "copyright") else "kind element"
        other, content = known.get(sign, (0, 0))
        totals = [counts[kind, c] + 40 for c in (False, True)]
        odds[sign] = math.log((counts[sign, True] + content + 1) / totals[1]) \
            - math.log((counts[sign, False] + other + 1) / totals[0])
    under = tuple((counts[f"under {p}", True] + (1, 20)[p]) / (counts[f"under {p}", True] + counts[f"under {p}", False] + 21)
                  for p in (0, 1))
    return TreeModel(odds, under)


def content_marginals(nodes: list[Node], model: TreeModel) -> list[float]:
    """Probability of content for every node, by one pass up the tree and one down."""
    from_other, from_content = model.under
    below, message = [], [(1.0, 1.0)] * len(nodes)
    for node in nodes:
        odds = sum(model.odds.get(sign, 0.0) for sign in signs(node))
        content = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        below.append([1 - content, content])
    for i in range(len(nodes) - 1, 0, -1):
        other, content = below[i]
        up = (other * (1 - from_other) + content * from_other, other * (1 - from_content) + content * from_content)
        message[i] = up
        parent = below[nodes[i].parent]
        parent[0] *= up[0]
        parent[1] *= up[1]
        total = parent[0] + parent[1]
        parent[0], parent[1] = parent[0] / total, parent[1] / total
    # The page itself is not content; from there on each node hears what its parent is without its own message.
    marginals = [0.0]
    for i in range(1, len(nodes)):
        parent, up = marginals[nodes[i].parent], message[i]
        other, content = (1 - parent) / up[0], parent / up[1]
        down_content = other * from_other + content * from_content
        down_other = other * (1 - from_other) + content * (1 - from_content)
        content, other = below[i][1] * down_content, below[i][0] * down_other
        marginals.append(content / (content + other))
    return marginals


def marked_as_other(node: Node, model: TreeModel) -> bool:
    """Whether a node's own tag or names say that it is not part of the text around it."""
    return node.tag in MARKS - ARTICLE or sum(model.odds.get(f"name {name}", 0.0) for name in node.names) < -1


def content_nodes(nodes: list[Node], model: TreeModel) -> list[bool]:
    """Which nodes are content: by their chance, except where they lie in something that settles it.

    A block that holds paragraphs, or is marked as an article, is content if
    most of its text is. All that lies in such a block stays with it, unless it
    is marked as something else. A block around article and menu may look like
    content too, so what is mostly links is judged by its chance there. What
    lies in a marked menu, footer or the like is not content, unless that holds
    most of the page's text.
    """
    chances = content_marginals(nodes, model)
    length, linked, likely = [[0] * len(nodes) for _ in range(3)]
    holds_text = [node.tag in ARTICLE for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        node = nodes[i]
        for total, own in ((length, len(node.text)), (linked, node.linked), (likely, len(node.text) * (chances[i] > 0.5))):
            total[i] += own
            total[node.parent] += total[i]
        holds_text[node.parent] |= node.tag in ("p", "text")
    content, barred, settled = [False], [False], [False]
    for i, chance in enumerate(chances[1:], 1):
        node, parent = nodes[i], nodes[i].parent
        marked, whole_page = marked_as_other(node, model), node.tag in ("html", "body")
        barred.append(node.tag not in ARTICLE and (barred[parent] or marked and chance <= 0.5 and 2 * length[i] < length[0]))
        inside = settled[parent] or content[parent] and 5 * linked[i] < 4 * length[i]
        text_block = holds_text[i] and 2 * likely[i] > length[i]
        content.append(not (barred[i] or marked and content[parent] or whole_page) and (inside or text_block or chance > 0.5))
        settled.append(content[i] and (settled[parent] or holds_text[i]))
    return content


def main_text(page: str | None, model: TreeModel) -> str:
    """Text blocks that are content, in page order."""
    nodes = parse_page(page or "")
    return "\n\n".join(node.text for node, content in zip(nodes, content_nodes(nodes, model)) if content and node.text)


def train_extractor(pages: DataFrame, most: int = LEARN_PAGES) -> TreeModel:
    """Count about ``most`` of the pages with a marked article. Without any the well-known meanings decide."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = count_signs(page for batch in batches for page in batch["html"])
        yield pd.DataFrame([(s, c, n) for (s, c), n in counts.items()], columns=["sign", "content", "seen"])

    marked = pages.select("html").where(F.regexp_like("html", F.lit("(?i)<(article|main)[ >]")))
    share = most / max(marked.count(), 1)
    chosen = marked.where(F.pmod(F.xxhash64("html"), F.lit(1_000_000)) < share * 1_000_000)
    rows = (chosen.mapInPandas(count, "sign string, content boolean, seen long")
            .groupBy("sign", "content").agg(F.sum("seen")).collect())
    return build_model(Counter({(sign, content): seen for sign, content, seen in rows}))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``text``, the main text of ``html``; empty where there is none or html is null."""
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page, model) for page in batch], dtype=object)

    return pages.withColumn("text", extract(F.col("html")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (extract_main_text(pages, train_extractor(pages))
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))

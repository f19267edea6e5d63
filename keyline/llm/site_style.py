"""Main text of web pages, by the style trees of their sites.

The pages of a host are merged into one tree whose nodes are the paths of block
elements, with tag and class.  A node that shows the same few texts on page after
page is presentation, one whose texts differ is content.  Its importance is one
minus the mean entropy of its texts over the pages: 0 if all pages share them, 1 if
each text stands on one page alone.  Branches of low importance are removed, from two
different pages of a host on.  The tree of all hosts together adds the texts that many
hosts share in a branch of low importance, so they also go from a host's only page.

Mark-up that states its purpose outweighs the statistics: navigation, footers,
forms, adverts, notices and comments always go.  A class, id or role removes no branch
that holds the ``main`` element or all articles of its page.  In an ``article`` or
``main`` element a text only goes if it recurs on more than half of the host's articles,
not counting those that mostly consist of such texts: they are copies, which keep theirs.

Null and empty pages, and pages without text, give an empty text.  A url without a
host belongs to the host ''.  Equal pages of a host count once in its tree, and
each repeated row gets its text.  Other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.llm.arrow_text import slices
from keyline.session import job_folder

#: Branches of less importance are removed.
LEAST_IMPORTANCE = 0.5
#: A page without article whose own texts are a smaller part of it is a copy, and tells nothing about what its host repeats.
OWN_PART = 0.1

_TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|noscript|template|textarea|select|svg|iframe|object|title)\b.*?(?:</\1\s*>|$)"
    # A tag that is never closed runs to the end of the page, so no part of a page is scanned again for each of them.
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[/!?][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header"
    " hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that a new one of the same kind, or for ``p`` any block, closes.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NOISE_TAGS = frozenset(("aside", "dialog", "fieldset", "footer", "form", "head", "menu", "nav"))
#: Whole names of noise, also with a word for the part of the page before or after them: ``site-footer``, but not ``has-sidebar``.
_NOISE_NAME = re.compile(
    r"(?:(?:site|page|main|post|entry|article|global|primary|secondary|top|bottom)[_-])?"
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|dialog|disqus|footer|hidden|menu|modal"
    r"|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)"
    r"(?:[_-](?:area|banner|bar|body|box|buttons?|container|form|icons?|links?|list|menu|notice|posts?|section|slot|widget|wrap|wrapper))*",
    re.IGNORECASE,
)

_HOST = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@]*@)?([^/:?#]*)"

#: A block: its node, whether mark-up makes it noise (0), leaves it open (1) or makes it content (2), and its text.
Block = tuple[str, int, str]


def _names(attributes: str) -> list[str]:
    """Classes, id and role of an element, and ``hidden`` if it has that attribute."""
    names: list[str] = []
    for name, *values in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            names += "".join(values).split()
        elif name == "hidden":
            names.append(name)
    return names


def page_blocks(html: str) -> list[Block]:
    """Blocks of text in page order."""
    blocks: list[tuple[str, int, str, tuple[int, ...]]] = []
    # Open elements: tag, path, what the mark-up says, and the branches around them that only a name makes noise.
    stack: list[tuple[str, str, int, tuple[int, ...]]] = [("", "", 1, ())]
    text: list[str] = []
    # Such branches are numbered; some hold the main element or an article that is in no other article.
    branches, with_main, with_article, free_article = 0, set(), set(), False

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words:
            blocks.append((stack[-1][1], stack[-1][2], words, stack[-1][3]))

    end = 0
    for token in _TOKEN.finditer(html):
        start = token.start()
        if start > end:
            text.append(html[end:start])
        end = token.end()
        tag = token[3]
        if not tag:
            continue
        tag = tag.lower()
        if tag not in _BLOCKS:
            if tag == "br":
                text.append(" ")
            continue
        close()
        if token[2]:
            if any(tag == opened[0] for opened in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack[-1][0] == "p" or stack[-1][0] in _CLOSED_BY.get(tag, ()):
            stack.pop()
        if tag == "hr":
            continue
        _, path, role, within = stack[-1]
        names = _names(token[4]) if token[4] else ()
        if role:
            if tag not in ("html", "body") and any(map(_NOISE_NAME.fullmatch, names)):
                branches += 1
                within = (*within, branches)
            if tag in _NOISE_TAGS or (tag == "header" and role == 1):
                role = 0
            elif tag == "main":
                role = 2
                with_main.update(within)
            elif tag == "article":
                role = 2
                if all(opened[0] != "article" for opened in stack):
                    with_article.update(within)
                    free_article |= not within
        stack.append((tag, f"{path}/{tag}.{' '.join(names)}" if names else f"{path}/{tag}", role, within))
    text.append(html[end:])
    close()
    # Comments and teasers are often articles too, so those in named branches count only if no article stands outside.
    kept = with_main if free_article else with_main | with_article
    return [(path, role if kept.issuperset(within) else 0, words) for path, role, words, within in blocks]


def _key(block: Column) -> Column:
    """Stands for a text and its node; numbers in names are left out, as they often count the pages."""
    return F.xxhash64(F.translate(block["node"], "0123456789", ""), block["text"])


def _different_pages(blocks: DataFrame) -> DataFrame:
    """Hosts and blocks of pages, equal pages once; only blocks that mark-up leaves open have their ``node``."""
    seen = F.transform(
        "blocks",
        lambda block: F.struct(F.when(block["role"] == 1, block["node"]).alias("node"), _key(block).alias("text"), F.length(block["text"]).alias("size")),
    )
    return blocks.select("host", seen.alias("blocks")).where("size(blocks) > 0").distinct()


def _unimportant_nodes(shown: DataFrame, keys: list[str], least_importance: float) -> DataFrame:
    """Nodes of low importance, from a row for each text that a page shows in a node."""
    texts = shown.groupBy(*keys, "node", "text").count()
    nodes = texts.groupBy(*keys, "node").agg(F.sum("count").alias("total"), F.sum(F.col("count") * F.log("count")).alias("common"))
    entropy = F.when(F.col("total") > 1, F.col("common") / F.col("total") / F.log("total")).otherwise(0.0)
    return nodes.where(1 - entropy < least_importance).select(*keys, "node")


def _on_most(articles: DataFrame) -> DataFrame:
    """Hosts and texts that stand in more than half of the host's articles, and one more, as two articles may share a text by chance."""
    totals = articles.groupBy("host").agg(F.count("*").alias("articles"))
    texts = articles.select("host", F.explode(F.array_distinct("blocks.text")).alias("text")).groupBy("host", "text").agg(F.count("*").alias("shown"))
    return texts.join(totals, "host").where("2 * shown > articles + 2").select("host", "text")


def _repeated_in_articles(pages: DataFrame) -> DataFrame:
    """Hosts and texts that recur in articles which otherwise differ."""
    in_article = F.transform(F.filter("blocks", lambda block: block["node"].isNull()), lambda block: F.struct(block["text"].alias("text"), block["size"].alias("size")))
    articles = pages.select("host", in_article.alias("blocks")).where("size(blocks) > 0").distinct()
    frequent = _on_most(articles)
    met = articles.join(frequent.groupBy("host").agg(F.collect_set("text").alias("frequent")), "host")
    own = F.aggregate("blocks", F.lit(0), lambda size, block: size + F.when(F.array_contains("frequent", block["text"]), -block["size"]).otherwise(block["size"]))
    return _on_most(met.where(own > 0)).join(frequent, ["host", "text"])


def _presentation(pages: DataFrame, least_importance: float) -> DataFrame:
    """Hosts with the list ``low`` of their nodes of low importance, and the list ``shared`` of texts that go wherever the host shows them.

    These are texts that many hosts show in nodes of low importance, and those that recur in articles.
    """
    is_open = F.filter("blocks", lambda block: block["node"].isNotNull())
    has_article = F.exists("blocks", lambda block: block["node"].isNull())
    shown = pages.select("host", F.xxhash64("blocks").alias("page"), has_article.alias("has_article"), F.explode(F.array_distinct(is_open)).alias("block"))
    shown = shown.select("host", "page", "has_article", "block.*")

    counted = shown.join(shown.groupBy("host", "node", "text").agg(F.count("*").alias("pages")), ["host", "node", "text"])
    own = F.sum(F.when(F.col("pages") == 1, F.col("size")).otherwise(0))
    telling = counted.groupBy("host", "page").agg((F.max("has_article") | (own >= OWN_PART * F.sum("size"))).alias("telling")).where("telling")
    low = _unimportant_nodes(shown.join(telling, ["host", "page"]), ["host"], least_importance)

    on_hosts = shown.select("host", "node", "text").distinct()
    hosts = on_hosts.select("host", "node").distinct().groupBy("node").agg(F.count("*").alias("hosts"))
    sharing = on_hosts.groupBy("node", "text").agg(F.count("*").alias("sharing")).where("sharing > 1")
    many = 1 - F.log("sharing") / F.log("hosts") < least_importance
    shared = sharing.join(hosts, "node").where(many).join(_unimportant_nodes(shown, [], least_importance), "node").select("node", "text")
    shared = on_hosts.join(shared, ["node", "text"]).select("host", "text").union(_repeated_in_articles(pages)).groupBy("host").agg(F.collect_set("text").alias("shared"))
    return low.groupBy("host").agg(F.collect_set("node").alias("low")).join(shared, "host", "full")


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    least_importance: float = LEAST_IMPORTANCE,
    trust_markup: bool = True,
) -> DataFrame:
    """One row per page: ``page_id``, ``url`` and ``text``, its blocks joined by line feeds.

    Without ``trust_markup`` the statistics alone decide.
    """
    spark = pages.sparkSession
    picked = pages.select(pages[id_column].alias("page_id"), pages[url_column].alias("url"), pages[html_column].alias("html"))
    kinds = {field.name: field.dataType.simpleString() for field in picked.schema}
    block_type = pa.struct([("node", pa.string()), ("role", pa.int8()), ("text", pa.string())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            found = [page_blocks(html or "") for html in batch.column("html").to_pylist()]
            if trust_markup:
                found = [[block for block in page if block[1]] for page in found]
            flat = [block for page in found for block in page]
            nodes, roles, texts = zip(*flat, strict=True) if flat else ((), (), ())
            parts = pa.StructArray.from_arrays(
                [pa.array(nodes, pa.string()), pa.array(roles if trust_markup else [1] * len(flat), pa.int8()), pa.array(texts, pa.string())],
                fields=list(block_type),
            )
            ends = list(accumulate(map(len, found), initial=0))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts)
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), lists], ["page_id", "url", "blocks"])

    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, blocks array<struct<node string, role tinyint, text string>>"
    folder = job_folder(spark, "page-blocks")
    host = F.coalesce(F.lower(F.regexp_extract("url", _HOST, 1)), F.lit(""))
    picked.mapInArrow(parse, schema).withColumn("host", host).write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    _different_pages(blocks).write.parquet(f"{folder}/pages")
    _presentation(spark.read.parquet(f"{folder}/pages"), least_importance).write.parquet(f"{folder}/presentation")

    judged = blocks.join(spark.read.parquet(f"{folder}/presentation"), "host", "left")
    low, shared = F.coalesce("low", F.array().cast("array<string>")), F.coalesce("shared", F.array().cast("array<long>"))
    kept = F.filter(
        "blocks",
        lambda block: ((block["role"] == 2) | ~F.array_contains(low, block["node"])) & ((F.size(shared) == 0) | ~F.array_contains(shared, _key(block))),
    )
    return judged.select("page_id", "url", F.array_join(kept["text"], "\n").alias("text"))

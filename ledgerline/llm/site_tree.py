"""Main text of web pages by a site style tree.

Pages of one host are built from one template, so their element trees are merged into one
tree for the host.  A branch of it is a path of elements with their classes.  What tells the
article from its surroundings is the share of the host's pages that have one text at one
branch.  The limit for it is the same for hosts of every size, so a licence line or quotation
that some articles share stays on a large host, too.

Branches that say what they are by tag, role or class (menus, footers, adverts, forms,
comments) have no importance at all, and are not even entered in the tree.  Within an article
a name is weaker evidence, as authors name their sections too: it only takes the article's
added importance away.  A text in a marked article goes only if practically every page of the
host repeats it.  The mark does not rule out the rest of a page: its story may lie beside
teasers that are marked, too.

Pages with the same blocks count once in the tree, so copies of an article on a host don't
make its text look like a template.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from .html_blocks import text_blocks
from .joins import broadcast_if_small, set_aside
from .textarrays import map_batches

MIN_PAGES = 8
TEMPLATE_SHARE = 0.75
ARTICLE_TEMPLATE_SHARE = 0.9

_BLOCKS = "blocks array<struct<branch: string, text: string, article: boolean>>"


def page_blocks(pages: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pages with ``blocks``: the text blocks that may belong to the article."""
    kind = pa.list_(pa.struct([("branch", pa.string()), ("text", pa.string()),
                               ("article", pa.bool_())]))

    def cut(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        out = []
        for page in batch.column("html"):
            out.append([{"branch": b.branch, "text": b.text,
                         "article": b.in_article and not b.doubtful}
                        for b in text_blocks(page.as_py() or "")])
        return {"blocks": pa.array(out, kind)}

    return map_batches(pages, cut, columns, _BLOCKS)


def host_of(url: Column) -> Column:
    """Lower-case host name of a URL; unreadable and null ones share the empty name."""
    found = F.regexp_extract(url, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.coalesce(F.lower(found), F.lit(""))


def template_texts(blocks: DataFrame) -> DataFrame:
    """``(host, texts)``: hashes of the blocks of each host that are no content.

    ``blocks`` has ``host`` and ``blocks``.  Every step groups by hashes and counts, so a
    host with very many pages is added up in parts.  Hosts with fewer than ``MIN_PAGES``
    different pages show no template and are left out.
    """
    seen = (blocks.where(F.size("blocks") > 0)
            .select("host", F.xxhash64("blocks").alias("page"), F.explode("blocks").alias("b"))
            .select("host", "page", F.xxhash64("b").alias("text"),
                    F.col("b.article").alias("article")).distinct())
    hosts = (seen.select("host", "page").distinct().groupBy("host")
             .agg(F.count("*").alias("host_pages")).where(F.col("host_pages") >= MIN_PAGES))
    share = F.when(F.col("article"), ARTICLE_TEMPLATE_SHARE).otherwise(TEMPLATE_SHARE)
    # No host is small enough for rarer texts to reach the share, so they needn't be joined.
    texts = (seen.groupBy("host", "text", "article").agg(F.count("*").alias("pages"))
             .where(F.col("pages") >= share * MIN_PAGES))
    return (texts.join(hosts, "host").where(F.col("pages") >= share * F.col("host_pages"))
            .groupBy("host").agg(F.collect_set("text").alias("texts")))


def extract_main_text(pages: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Pages with ``main_text``: their article, its blocks joined by an empty line.

    ``pages`` needs ``url`` and ``html``; ``columns`` names the ones to keep (default all;
    one called ``main_text`` is replaced).  Character references are decoded and white
    space within a block becomes one space.  Nothing else is left out or shortened.

    A null or empty page, and one without an article, has an empty text.  A null or broken
    url counts as a host of its own.  Repeated pages give repeated rows.
    """
    columns = [c for c in (pages.columns if columns is None else columns)
               if c.lower() != "main_text"]
    ensure_checkpoint_dir(pages.sparkSession)
    tree = page_blocks(pages.select(host_of(F.col("url")).alias("host"), "html"), ["host"])
    cut = template_texts(tree).select(F.col("host").alias("_host"), "texts").checkpoint()
    pages, own = set_aside(pages.select(*dict.fromkeys([*columns, "url", "html"])),
                           "blocks", "texts", "_host")
    carried = [c for c in pages.columns if c != "html" or "html" in columns]
    kept = page_blocks(pages, carried)
    content = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains(
        "texts", F.xxhash64(b)), F.lit(False)))
    return (kept.join(broadcast_if_small(cut, 20_000), host_of(F.col("url")) == F.col("_host"), "left")
            .select(*own[:len(columns)], F.array_join(F.transform(content, lambda b: b["text"]), "\n\n")
                    .alias("main_text")))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per page: the text of its article and the number of characters in it."""
    text = extract_main_text(read_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return text.select("page_id", "url", F.col("main_text").alias("text"),
                       F.length("main_text").cast("long").alias("n_chars"))

"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The outlines of a host's pages are merged into one tree, stored as one row per node, so a site of
any size is distributed across the cluster. Each node gets two importance scores between 0 and 1:

- presentation: the entropy of its styles (arrangements of children) across pages;
- content: one minus the mean entropy of its text blocks across pages.

A template has the same structure and text on every page and scores low on both, so its subtrees are
pruned from each page. Entropy cannot detect boilerplate that varies like an article, such as reader
comments, or the template of a single-page site. Markup hints cover these cases: nodes marked as
boilerplate score 0, article headings score 1, and link text outside an article is not content.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inktrail.llm.batches import Batches, split_large_batches, sanitize_text
from inktrail.llm.page_outline import Node, PageOutline, normalize_numbers
from inktrail.llm.url_filter import extract_host
from inktrail.operators.keyed import join_lookup
from inktrail.sources.scratch import materialize

# Smooth text entropy with this many extra distinct pages, since a small sample is weak evidence.
PRIOR_PAGE_COUNT = 2

# Each additional style of a subtree scales the uncertainty in its presentation by this factor.
ATTENUATION = 0.9

# A whole subtree is pruned only if it holds at most this fraction of a page's important text.
MINOR_SHARE = 0.1

_OUTLINE_SCHEMA = """
    identity bigint,
    layout bigint,
    nodes array<struct<node: bigint, parent: int, declared: double, in_article: boolean>>,
    sightings array<struct<
        node: bigint, style: bigint, n_chars: bigint, n_link_chars: bigint, texts: array<int>
    >>,
    blocks array<struct<place: int, text: string>>
"""


def _hash(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _markup_importances(nodes: list[Node]) -> list[float | None]:
    """Score each node from its markup: 0 for boilerplate, 1 for an article heading, else None.

    A node that wraps the title and most of the text is not boilerplate, even if marked as such.
    """
    n_chars = [node.n_chars for node in nodes]
    has_title = [node.has_title for node in nodes]
    for idx in range(len(nodes) - 1, 0, -1):
        n_chars[nodes[idx].parent] += n_chars[idx]
        has_title[nodes[idx].parent] |= has_title[idx]
    importances = [None] * len(nodes)
    for idx, node in enumerate(nodes[1:], start=1):
        is_wrapper = has_title[idx] and 2 * n_chars[idx] > n_chars[0]
        if importances[node.parent] == 0 or node.is_furniture and not is_wrapper:
            importances[idx] = 0.0
        elif node.is_article and node.is_heading:
            importances[idx] = 1.0
    return importances


def _build_outline_row(host: str, html: str) -> dict:
    """Parse a page into an `_OUTLINE_SCHEMA` row. A node's id is a hash of its host and path."""
    page = PageOutline(html)
    node_ids = [_hash(host)]
    for node in page.nodes[1:]:
        node_ids.append(_hash(node.label, node_ids[node.parent]))
    text_hashes = [set() for _ in node_ids]
    for idx, text in page.blocks:
        text_hashes[idx].add(_hash(normalize_numbers(text)) >> 32)

    hints = _markup_importances(page.nodes)
    nodes = [
        (node_id, node.parent, hint, node.is_article)
        for node_id, node, hint in zip(node_ids, page.nodes, hints)
    ]
    occurrences = [
        (
            node_id,
            _hash("\n".join(node.style)),
            node.n_chars,
            n_link_chars,
            sorted(hashes),
        )
        for node_id, node, hashes in zip(node_ids, page.nodes, text_hashes)
        for n_link_chars in [
            0 if node.is_article else min(node.n_link_chars, node.n_chars)
        ]
    ]
    content = [
        sorted(hashes)
        for hashes, hint in zip(text_hashes, hints)
        if hashes and hint != 0
    ]
    return {
        "identity": _hash(repr(content), node_ids[0]),
        "layout": _hash(repr(nodes)),
        "nodes": nodes,
        "sightings": occurrences,
        "blocks": page.blocks,
    }


def outline_pages(
    pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """Return each page's `page_id`, `url` and outline, materialized so HTML is parsed only once."""
    input_df = pages.select(
        F.col(key).alias("page_id"),
        F.col(url).cast("string").alias("url"),
        extract_host(sanitize_text(url)).alias("host"),
        sanitize_text(html).alias("html"),
    )
    outline_schema = StructType.fromDDL(_OUTLINE_SCHEMA)
    arrow_schema = to_arrow_schema(outline_schema)

    def parse_pages(batches: Batches) -> Batches:
        for batch in split_large_batches(batches, "html"):
            rows = map(
                _build_outline_row, batch["host"].to_pylist(), batch["html"].to_pylist()
            )
            outlines = pa.RecordBatch.from_pylist(list(rows), arrow_schema)
            columns = [batch["page_id"], batch["url"], *outlines.columns]
            yield pa.record_batch(columns, ["page_id", "url", *arrow_schema.names])

    schema = StructType([*input_df.schema[:2], *outline_schema])
    return materialize(input_df.mapInArrow(parse_pages, schema), compression="zstd")


def build_style_trees(outlines: DataFrame) -> DataFrame:
    """Compute importance scores for every `node` of every site. Duplicate pages count once."""
    occurrences = outlines.select("identity", F.inline("sightings"))
    occurrences = occurrences.groupBy("identity", "node").agg(
        F.min(F.struct("style", "n_chars", "n_link_chars", "texts")).alias("sighting")
    )
    occurrences = occurrences.select("node", "sighting.*")
    pages = F.col("pages")
    presentation = (
        occurrences.groupBy("node", "style")
        .agg(
            F.count("*").alias("pages"),
            *[F.sum(n).alias(n) for n in ("n_chars", "n_link_chars")],
        )
        .groupBy("node")
        .agg(
            F.sum(pages).alias("n_pages"),
            F.count("*").alias("n_styles"),
            (F.log(F.sum(pages)) - F.sum(pages * F.log(pages)) / F.sum(pages)).alias(
                "entropy"
            ),
            (F.sum("n_chars") / F.sum(pages)).alias("mean_chars"),
            F.try_divide(F.sum("n_link_chars"), F.sum("n_chars")).alias("link_share"),
        )
    )
    # A text block that appears once on each of k pages has entropy log k.
    content = (
        occurrences.select("node", F.explode("texts").alias("text"))
        .groupBy("node", "text")
        .agg(F.count("*").alias("pages"))
        .groupBy("node")
        .agg(F.avg(F.log(pages)).alias("text_entropy"))
    )
    max_entropy = F.log(F.col("n_pages") + PRIOR_PAGE_COUNT)
    importance = (1 - F.col("text_entropy") / max_entropy) * (1 - F.col("link_share"))
    return presentation.join(content, "node", "left").select(
        "node",
        "n_pages",
        "n_styles",
        "mean_chars",
        F.coalesce(F.try_divide("entropy", F.log("n_pages")), F.lit(1.0)).alias(
            "presentation"
        ),
        F.coalesce(importance, F.lit(0.0)).alias("content"),
    )


def _content_importances(nodes: list[dict], threshold: float) -> np.ndarray:
    """Return the content importance of each node in a layout.

    If a site's pages are revisions of one article, the body repeats like a template. As a fallback,
    the longest node inside article markup scores 1 when almost no text reaches the threshold.
    """
    content = np.array([node["content"] for node in nodes])
    n_chars = np.array(
        [node["mean_chars"] * (node["declared"] is None) for node in nodes]
    )
    article_chars = n_chars * [node["in_article"] for node in nodes]
    if n_chars[content >= threshold].sum() < MINOR_SHARE * article_chars.max():
        content[article_chars.argmax()] = 1
    return content


def _find_boilerplate_nodes(nodes: list[dict], threshold: float) -> list[int]:
    """Return the indices of a layout's boilerplate nodes. Parents must precede their children.

    A subtree's importance is the mean importance of its text, boosted if its presentation varies.
    """
    content = _content_importances(nodes, threshold)
    n_chars = np.array([node["mean_chars"] for node in nodes])
    important_chars = n_chars * content
    weighted_sums = important_chars.copy()
    composite = np.zeros(len(nodes))
    for idx, node in reversed(list(enumerate(nodes))):
        style_diversity = node["presentation"] * (
            1 - ATTENUATION ** (node["n_styles"] - 1)
        )
        mean_importance = weighted_sums[idx] / n_chars[idx] if n_chars[idx] else 0
        composite[idx] = style_diversity + (1 - style_diversity) * mean_importance
        if idx:
            weighted_sums[node["parent"]] += composite[idx] * n_chars[idx]
            n_chars[node["parent"]] += n_chars[idx]
            important_chars[node["parent"]] += important_chars[idx]

    is_pruned = (composite < threshold) & (
        important_chars <= MINOR_SHARE * important_chars[0]
    )
    for idx, node in enumerate(nodes[1:], start=1):
        is_pruned[idx] |= is_pruned[node["parent"]]
    is_pruned &= [not node["declared"] for node in nodes]
    return np.flatnonzero(is_pruned | (content < threshold)).tolist()


def extract_main_text(
    pages: DataFrame,
    *,
    threshold: float = 0.45,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return each row's `page_id`, `url` and the `text` of nodes with importance >= `threshold`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Malformed markup is parsed on a best-effort basis. Null or
    empty HTML yields empty text. Pages without a host are treated as one site. Duplicate rows are
    preserved but do not count as evidence of a template. Other columns are ignored.
    """
    outlines = outline_pages(pages, key=key, url=url, html=html)

    @F.arrow_udf("array<int>")
    def find_boilerplate(layouts: pa.Array) -> pa.Array:
        indices = [
            _find_boilerplate_nodes(nodes.as_py(), threshold) for nodes in layouts
        ]
        return pa.array(indices, pa.list_(pa.int32()))

    # Pages with the same layout have the same boilerplate nodes, so prune each layout only once.
    layouts = outlines.select("layout", F.posexplode("nodes").alias("place", "entry"))
    nodes = join_lookup(
        layouts.select("layout", "place", "entry.*").distinct(),
        build_style_trees(outlines),
        ["node"],
    )
    scored_node = F.struct(
        *["place", "parent", "declared", "in_article", "n_styles", "presentation"],
        F.when(F.col("declared") == 0, 0)
        .otherwise(F.col("mean_chars"))
        .alias("mean_chars"),
        F.coalesce("declared", "content").alias("content"),
    )
    trees = nodes.groupBy("layout").agg(
        F.sort_array(F.collect_list(scored_node)).alias("tree")
    )
    boilerplate = materialize(
        trees.select("layout", find_boilerplate("tree").alias("noise"))
    )

    content_blocks = F.filter(
        "blocks", lambda block: ~F.array_contains("noise", block["place"])
    )
    text = F.array_join(content_blocks["text"], "\n\n")
    return outlines.join(boilerplate, "layout").select(
        "page_id", "url", text.alias("text")
    )

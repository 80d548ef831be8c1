"""Extract the main text of web pages by wrapper induction.

Each layout is aligned with its host's most common layout, which maps every node to a slot shared
across the host's pages. Text is counted per slot over all articles. Slots with recurring text are
template, and slots with varying text are content. Tags and names are only used to choose among
the varying slots. A layout's wrapper specifies which of its nodes to extract.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    first,
    flatten,
    lit,
    max_by,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from riskloom.llm.dom import DECLARED, HINTED, Node, build_child_lists, outline
from riskloom.llm.frames import extract_host, join_salted, with_group_aggregates
from riskloom.llm.texts import Texts, map_texts
from riskloom.llm.tree_matching import match_trees
from riskloom.runtime.workspace import materialize

OUTLINE_SCHEMA = """layout array<struct<parent: int, label: string, headline: boolean, furniture: int>>,
    blocks array<struct<node: int, text: string>>"""

# Container tags that may hold a sidebar rather than part of the article.
COLUMN_TAGS = ("div", "section", "td", "article")


@dataclass(frozen=True)
class InductionConfig:
    """Thresholds for classifying text as template. Pages with the same article count once.

    A whole slot is template if at least ``slot_share`` of its text recurs in it across pages, as
    rotating ads do. A single block is template if it occurs on at least ``block_share`` of the
    slot's pages and on at least ``min_pages``. With fewer pages, markup takes precedence in
    classifying a slot.

    Pages have the same article if their highest-weighted content is the same. Text that is constant
    in its slot adds at most ``stamp_bytes`` to that weight, a cap chosen to be larger than a date
    box but smaller than an article.
    """

    slot_share: float = 0.8
    block_share: float = 0.9
    min_pages: int = 3
    stamp_bytes: int = 80


def extract_main_text(
    pages: DataFrame, rules: InductionConfig = InductionConfig()
) -> DataFrame:
    """Replace each page's ``html`` with ``text``: its content blocks, joined by blank lines.

    HTML entities are decoded and whitespace is collapsed. The largest varying slot is never dropped
    because of its name, unless that name declares reader comments and the page has other prose. A
    single-page host has no template, so its boilerplate is detected from markup alone. A host's
    exemplar is its most common layout, with ties broken by most nodes, then largest hash.

    Induction shuffles hashes rather than text, and skewed hosts are aggregated and salted like any
    other key. Every input row produces one output row, including duplicates. Null or empty ``html``
    produces empty text, long pages are not truncated, and pages without a ``url`` are grouped as
    one host. An existing ``text`` column is overwritten; all others pass through. Empty input
    produces empty output.
    """
    rows = pages.withColumn("text", lit("")).select(struct("*").alias("row"))
    parsed = rows.select(
        col("row").dropFields("html").alias("row"),
        extract_host("row.url").alias("host"),
        parse_page_outline("row.html").alias("outline"),
    ).select(
        "row",
        "host",
        xxhash64("host", "outline.layout").alias("layout_id"),
        "outline.*",
    )
    wrappers = materialize(induce_wrappers(parsed, rules))
    row_bytes = (
        32 + 24 * F.size("wrapper") + 8 * F.size(flatten(array_compact("wrapper")))
    )
    salt_key = col("row").cast("string")
    joined = join_salted(
        parsed.drop("layout"), wrappers, "layout_id", salt_key, "left", row_bytes
    )
    content = expr(
        "filter(blocks, b -> not array_contains(wrapper[b.node], xxhash64(b.text)))"
    )
    row = col("row").withField("text", array_join(content["text"], "\n\n"))
    return joined.select(row.alias("row")).select("row.*")


def parse_page_outline(html: Column | str) -> Column:
    """Parse a page into its ``layout`` and visible text ``blocks``, excluding link menus."""
    node_type = pa.struct(
        zip(Node._fields, [pa.int32(), pa.string(), pa.bool_(), pa.int32()])
    )
    block_type = pa.struct([("node", pa.int32()), ("text", pa.string())])
    schema = pa.struct(
        [("layout", pa.list_(node_type)), ("blocks", pa.list_(block_type))]
    )

    def parse_outlines(texts: Texts) -> pa.Array:
        return pa.array(
            [outline(page.decode(errors="replace")) for page in texts.texts], schema
        )

    return map_texts(html, OUTLINE_SCHEMA, lambda: parse_outlines)


def induce_wrappers(parsed: DataFrame, rules: InductionConfig) -> DataFrame:
    """Compute ``wrapper`` and ``n_rows`` per ``layout_id`` from ``host``, ``layout``, ``blocks``.

    A wrapper has one entry per node: null if the node is not extracted, otherwise the hashes of
    the constant blocks to skip within it.
    """
    cell = "struct(b.node, xxhash64(b.text) as hash, octet_length(b.text) as size)"
    hashed = parsed.selectExpr(
        "host", "layout_id", "layout", f"transform(blocks, b -> {cell}) cells"
    )
    deduped = hashed.groupBy(
        "layout_id", xxhash64("layout_id", "cells").alias("version")
    ).agg(
        first(struct("host", "layout", "cells")).alias("page"),
        F.count("*").alias("n_rows"),
    )
    pages = materialize(deduped.select("layout_id", "version", "n_rows", "page.*"))
    layouts = materialize(_align_layouts(pages))
    nodes = layouts.select(
        "layout_id", "n_pages", posexplode("slots").alias("node", "slot")
    )
    slots = materialize(_classify_slots(pages, layouts, nodes, rules))
    row_bytes = 48 + 8 * zeroifnull(array_size("constants"))
    node_stats = join_salted(nodes, slots, "slot", "layout_id", row_bytes=row_bytes)
    stats_list = collect_list(
        struct("node", "weight", "is_template", "is_proven", "constants")
    )
    layout_stats = node_stats.groupBy("layout_id").agg(
        sort_array(stats_list).alias("nodes")
    )

    @arrow_udf("array<array<long>>")
    def build_wrappers(layout: pa.Array, facts: pa.Array) -> pa.Array:
        wrappers = map(
            partial(_build_wrapper, rules), _as_layouts(layout), facts.to_pylist()
        )
        return pa.array(list(wrappers), pa.list_(pa.list_(pa.int64())))

    joined = layouts.join(layout_stats, "layout_id")
    return joined.select(
        "layout_id", "n_rows", build_wrappers("layout", "nodes").alias("wrapper")
    )


def _align_layouts(pages: DataFrame) -> DataFrame:
    """Return each host's distinct layouts, with a slot assigned to every node."""
    layouts = pages.groupBy("host", "layout_id").agg(
        first("layout").alias("layout"),
        F.count("*").alias("n_pages"),
        F.sum("n_rows").alias("n_rows"),
    )
    layouts = materialize(layouts)
    most_common = max_by("layout", struct("n_pages", F.size("layout"), "layout_id"))
    size = expr(
        "aggregate(exemplar, 48L + length(host), (n, one) -> n + 48 + length(one.label))"
    )
    with_exemplar = with_group_aggregates(
        layouts, "host", "layout_id", most_common.alias("exemplar"), row_bytes=size
    )

    @arrow_udf("array<long>")
    def align(layout: pa.Array, exemplar: pa.Array) -> pa.Array:
        slots = map(_assign_slots, _as_layouts(layout), _as_layouts(exemplar))
        return pa.array(list(slots), pa.list_(pa.int64()))

    aligned = with_exemplar.withColumn("slots", align("layout", "exemplar"))
    slots = transform("slots", lambda slot: xxhash64("host", slot))
    return aligned.select(
        "layout_id", "layout", "n_pages", "n_rows", slots.alias("slots")
    )


def _classify_slots(
    pages: DataFrame, layouts: DataFrame, nodes: DataFrame, rules: InductionConfig
) -> DataFrame:
    """Compute ``is_template``, ``is_proven`` (supported by enough pages), ``constants`` (constant
    block hashes) and ``weight`` (varying bytes per page) for each slot.

    All four are null for a slot without text. ``n_rows`` counts the slot's nodes.
    """
    layout_slots = layouts.selectExpr("layout_id", "slots", "n_pages as n_rows")
    row_bytes = 32 + 8 * F.size("slots")
    aligned = join_salted(
        pages, layout_slots, "layout_id", "cells", row_bytes=row_bytes
    )
    slots = materialize(
        nodes.groupBy("slot").agg(
            F.sum("n_pages").alias("n_pages"), F.count("*").alias("n_rows")
        )
    )
    aligned = aligned.select("version", "slots", "cells")
    aligned = aligned.join(
        _assign_article_ids(aligned, slots, rules), "version", "left"
    )
    aligned = materialize(aligned.withColumn("article", coalesce("article", "version")))
    blocks = (
        _distinct_page_blocks(aligned, "article")
        .groupBy("slot", "hash", "size")
        .agg(count_distinct("article").alias("n"), F.count("*").alias("n_copies"))
    )
    articles = aligned.select("article", explode("slots").alias("slot")).distinct()
    articles = articles.groupBy("slot").agg(F.count("*").alias("n_articles"))
    slots = materialize(slots.join(articles, "slot"))
    is_constant = f"n >= greatest({rules.min_pages}, {rules.block_share} * n_articles)"
    recurring_share = "sum(if(n > 1, n * size, 0)) / sum(n * size)"
    classified = (
        join_salted(blocks, slots.withColumn("n_rows", col("n_pages")), "slot", "hash")
        .groupBy("slot")
        .agg(
            expr(
                f"sum(if({is_constant}, 0, n_copies * size)) / max(n_pages) as weight"
            ),
            expr(f"{recurring_share} >= {rules.slot_share} as is_template"),
            expr(f"max(n_articles) >= {rules.min_pages} as is_proven"),
            expr(f"collect_list(if({is_constant}, hash, null)) as constants"),
        )
    )
    return slots.drop("n_pages", "n_articles").join(classified, "slot", "left")


def _assign_article_ids(
    pages: DataFrame, slots: DataFrame, rules: InductionConfig
) -> DataFrame:
    """Assign each page ``version`` with text an ``article`` id shared by its near-duplicates.

    Blocks that occur on exactly the same pages form one content group, keyed by a hash of those
    pages. An article is thus weighted as a whole, regardless of its slots or what else they hold.
    """
    cells = _distinct_page_blocks(pages, "version").withColumn(
        "block", xxhash64("slot", "hash")
    )
    blocks = cells.groupBy("slot", "block").agg(
        F.count("*").alias("n"), bit_xor("version").alias("content")
    )
    slot_counts = slots.withColumn("n_rows", col("n_pages"))
    shared_blocks = join_salted(
        blocks.filter("n > 1"), slot_counts, "slot", "block"
    ).selectExpr("block", "content", "n = n_pages as is_fixed", "n as n_rows")
    joined = join_salted(cells, materialize(shared_blocks), "block", "version", "left")
    weight = f"sum(if(is_fixed, 0, size)) + least(sum(if(is_fixed, size, 0)), {rules.stamp_bytes})"
    groups = joined.groupBy(
        "version", coalesce("content", "version").alias("content")
    ).agg(expr(weight).alias("weight"))
    main_content = max_by("content", struct("weight", "content"))
    return groups.groupBy("version").agg(main_content.alias("article"))


def _distinct_page_blocks(pages: DataFrame, key: str) -> DataFrame:
    """Return ``key``, ``slot``, ``hash`` and ``size`` for each distinct block of each page."""
    cells = (
        "sort_array(transform(cells, c -> struct(slots[c.node] slot, c.hash, c.size)))"
    )
    return pages.selectExpr(key, f"explode(array({cells})) as cells").selectExpr(
        key, "inline(filter(cells, (cell, i) -> i = 0 or cell != cells[i - 1]))"
    )


def _as_layouts(column: pa.Array) -> Iterator[list[Node]]:
    return ([Node(**node) for node in layout.as_py()] for layout in column)


def _assign_slots(layout: list[Node], exemplar: list[Node]) -> list[int]:
    """Map each node to its exemplar match, or to a hash of its path from a matched ancestor."""
    slot_by_node = match_trees(layout, exemplar)
    slots = []
    path_counts = Counter()
    for i, node in enumerate(layout):
        if i not in slot_by_node:
            path_counts[path := f"{slots[node.parent]}/{node.label}"] += 1
            slot_by_node[i] = xxhash.xxh3_64_intdigest(path, path_counts[path]) >> 1
        slots.append(slot_by_node[i])
    return slots


def _build_wrapper(
    rules: InductionConfig, layout: list[Node], facts: list[dict]
) -> list[list[int] | None]:
    weights = [stats["weight"] or 0 for stats in facts]
    is_proven = [bool(stats["is_proven"]) for stats in facts]
    is_varying = [
        not stats["is_template"] or node.label == "article" and not proven
        for node, stats, proven in zip(layout, facts, is_proven)
    ]
    varying_bytes = [w * keep for w, keep in zip(weights, is_varying)]
    is_candidate = _non_boilerplate_mask(
        layout, varying_bytes, is_proven, rules.stamp_bytes
    )
    weights = [w * keep for w, keep in zip(weights, is_candidate)]
    if not any(w * keep for w, keep in zip(weights, is_varying)):
        # Fall back to the largest node, since a host may publish every article several times.
        is_varying[weights.index(max(weights))] = True
    in_article = _select_article_nodes(
        layout, [w * keep for w, keep in zip(weights, is_varying)]
    )
    is_selected = map(all, zip(in_article, is_varying, is_candidate))
    return [
        stats["constants"] or [] if keep else None
        for stats, keep in zip(facts, is_selected)
    ]


def _non_boilerplate_mask(
    layout: list[Node],
    varying_bytes: list[float],
    is_proven: list[bool],
    stamp_bytes: int,
) -> list[bool]:
    """Return a mask of the nodes outside all boilerplate containers.

    A boilerplate marker is ignored if its container holds the largest slot or a headline that is
    proven to vary. Even without proof, a hint is ignored if its container has a headline and is
    either part of an article or holds most of the varying text.
    """
    nodes = range(len(layout))
    children = build_child_lists(layout)
    declared = _sum_over_ancestors(
        layout, (node.furniture == DECLARED for node in layout)
    )
    in_article = _sum_over_ancestors(layout, map(_is_content_tag, layout))
    largest = max(nodes, key=lambda n: varying_bytes[n] * (not declared[n]))
    if varying_bytes[largest] <= stamp_bytes and not in_article[largest]:
        largest = max(nodes, key=varying_bytes.__getitem__)

    def is_content(n: int) -> bool:
        is_headline = layout[n].headline and not any(
            layout[c].headline for c in children[n]
        )
        return is_proven[n] and varying_bytes[n] > 0 and (n == largest or is_headline)

    content_counts = _sum_over_descendants(layout, map(is_content, nodes))
    subtree_bytes = _sum_over_descendants(layout, varying_bytes)

    def is_boilerplate(n: int) -> bool:
        is_main = layout[n].headline and (
            in_article[n] or 2 * subtree_bytes[n] > subtree_bytes[0]
        )
        is_false_positive = (
            content_counts[n] or is_main and layout[n].furniture == HINTED
        )
        return layout[n].furniture > 0 and not is_false_positive

    return [
        not count for count in _sum_over_ancestors(layout, map(is_boilerplate, nodes))
    ]


def _is_content_tag(node: Node) -> bool:
    return node.label in ("article", "main")


def _sum_over_descendants(layout: list[Node], values: Iterable[float]) -> list[float]:
    """Sum ``values`` over each node and all its descendants."""
    sums = list(values)
    for i in range(len(layout) - 1, 0, -1):
        sums[layout[i].parent] += sums[i]
    return sums


def _sum_over_ancestors(layout: list[Node], values: Iterable[float]) -> list[float]:
    """Sum ``values`` over each node and all its ancestors."""
    sums = list(values)
    for i in range(1, len(layout)):
        sums[i] += sums[layout[i].parent]
    return sums


def _select_article_nodes(layout: list[Node], weights: list[float]) -> list[bool]:
    """Return a mask of the article's nodes, excluding sidebars whose text also varies.

    The search descends into the highest-scoring child until it reaches an ``article`` element or
    no child dominates. Sibling columns along that path are dropped unless they hold the headline.
    """
    children = build_child_lists(layout)
    subtree_weights = _sum_over_descendants(layout, weights)
    is_content = [
        _is_content_tag(node) and w > 0 for node, w in zip(layout, subtree_weights)
    ]
    has_content_tag = [count > 0 for count in _sum_over_descendants(layout, is_content)]

    def score_node(n: int) -> float:
        return (
            subtree_weights[n]
            * (1 + 3 * layout[n].headline)
            * (1 + 3 * has_content_tag[n])
        )

    mask, skipped_ancestors, node = [True] * len(layout), set(), 0
    while layout[node].label != "article" and children[node]:
        best = max(children[node], key=score_node)
        if score_node(best) < 2 * (subtree_weights[node] - subtree_weights[best]):
            break
        for child in set(children[node]) - {best}:
            is_column = (
                layout[child].label.split()[0] in COLUMN_TAGS
                or layout[child].furniture > 0
            )
            is_aside = has_content_tag[best] or is_column
            is_peer = (
                layout[child].label == layout[best].label and not has_content_tag[best]
            )
            mask[child] = (
                is_peer
                or not is_aside
                or layout[child].headline > layout[best].headline
            )
        if has_content_tag[best] and layout[best].headline:
            skipped_ancestors.add(node)
        node = best
    for i, descendant in enumerate(layout[1:], 1):
        mask[i] &= mask[descendant.parent]
    return [keep and i not in skipped_ancestors for i, keep in enumerate(mask)]

"""Near-duplicate detection using bottom-k sketches and an inverted index.

1. Sketch each text. Texts with identical shingle sets collapse into a single *node*, however many there are.
2. Apply prefix filtering: linked nodes share most of their sketches, so each is indexed only under its rarest values.
   A node with mostly unique content isn't indexed at all, even if it contains common passages.
3. Assign each indexed node to the candidate group (`team`) of its *hub*, the most representative node in its posting
   lists. Large groups are compared with their hub in blocks. Nodes that connect to it are *resolved* and never
   compared with each other again. If many remain, an exact count of unique shingles prunes those that can't be linked.
4. Compare groups that share a posting list, block by block. Each task estimates and verifies the overlaps between two
   blocks and returns a spanning forest rather than all pairs. Posting lists, groups and blocks are never truncated.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    mode,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from querytoll.llm.batches import make_text_udf
from querytoll.llm.columns import (
    row_key,
    unique_column_name,
    sanitize_text,
    with_struct_fields,
)
from querytoll.llm.sketches import Similarity, cluster_similar_sets, shingle_sets
from querytoll.operators.graphs import connected_components
from querytoll.operators.joins import salted_lookup
from querytoll.operators.lineage import materialise
from querytoll.operators.sieves import BloomFilter
from querytoll.operators.sizing import broadcast_if_small

_HASHES = pa.list_(pa.int64())
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "sketch": _HASHES}
)
# When sizing blocks, a long text counts as one node per this many shingles.
_SHINGLES_PER_NODE = 2000


def find_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), block_nodes: int = 200
) -> DataFrame:
    """Cluster near-duplicates and return each row's `doc_id`, `n_shingles`, `component_id`, `kept` flag and `row_key`.

    Text is split on ASCII whitespace and A-Z is lowercased. `component_id` is the smallest `doc_id` in the connected
    component, and the row with that id is kept. Every link is verified on the full sets of 64-bit shingle hashes.

    Null texts and texts with no words are never linked. Rows are linked by text only, even if they share an id, and
    `component_id` is null only if every id in the component is null. Other columns are ignored. Each task compares two
    blocks of about `block_nodes` texts at a time; the block size doesn't affect the result.
    """

    def compute_sketches(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, similarity.shingle_words)
        rows = [
            (
                len(hashes),
                xxhash.xxh3_128_digest(hashes.tobytes()),
                hashes[: similarity.sketch_size],
            )
            for hashes in sets
        ]
        return pa.array(rows, _SKETCH_TYPE)

    texts = docs.select("doc_id", "text", row_key().alias("row_key"))
    sketches = materialise(
        with_struct_fields(
            texts, make_text_udf(compute_sketches, _SKETCH_TYPE)(sanitize_text())
        ).drop("text")
    )
    non_empty_docs = sketches.filter("n_shingles > 0")
    first_row = F.min(
        struct(
            isnull("doc_id").alias("nameless"),
            "doc_id",
            "row_key",
            "n_shingles",
            "sketch",
        )
    )
    nodes = (
        non_empty_docs.groupBy("digest")
        .agg(first_row.alias("first"))
        .select("digest", "first.*")
    )
    nodes = materialise(nodes.withColumn("node", monotonically_increasing_id()))

    members = _with_shingles(
        _assign_hubs(_build_inverted_index(nodes, similarity), block_nodes),
        nodes,
        docs,
        similarity,
    )
    hub_links = _link_to_hubs(members, similarity, block_nodes)
    members = _prune_unlinkable_members(
        _split_candidate_groups(members, hub_links), similarity, block_nodes
    )
    links = materialise(_link_candidates(members, similarity, block_nodes)).unionByName(
        hub_links
    )

    clustered_docs = salted_lookup(
        non_empty_docs.drop("sketch"),
        _assign_components(nodes, links),
        ["digest"],
        "row_key",
    )
    empty_docs = (
        sketches.filter("n_shingles = 0")
        .drop("sketch")
        .withColumn("component_id", col("doc_id"))
    )
    return clustered_docs.unionByName(empty_docs).selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the full rows of `docs` that `find_near_duplicates` keeps, with repeated rows deduplicated."""
    row_counts = (
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "row_key", "kept")
        .count()
    )
    duplicate_keys = materialise(row_counts.filter("NOT kept OR count > 1"))
    unique_docs = _join_by_row_key(docs, duplicate_keys, "left_anti")
    if (repeated_keys := duplicate_keys.filter("kept")).isEmpty():
        return unique_docs
    return unique_docs.union(
        _join_by_row_key(docs, repeated_keys, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _join_by_row_key(
    docs: DataFrame, names: DataFrame, how: str, *extra_cols: str
) -> DataFrame:
    """Join `docs` to the materialised row keys in `names`, broadcasting them if small to avoid shuffling the texts."""
    id_col = unique_column_name(docs, "named_id")
    key_col = unique_column_name(docs, "named_key")
    names = broadcast_if_small(
        names.select(
            col("doc_id").alias(id_col), col("row_key").alias(key_col), *extra_cols
        )
    )
    return docs.join(
        names, col("doc_id").eqNullSafe(col(id_col)) & (row_key() == col(key_col)), how
    )


def _build_inverted_index(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the inverted index as (`value`, `node`) rows, with a `rank` that sorts representative nodes first.

    If two sketches share `min_overlap` values, the rarest is not among the `min_overlap - 1` most frequent of either.
    """
    postings = nodes.select("node", "n_shingles", explode("sketch").alias("value"))
    shared_values = postings.groupBy("value").count().filter("count > 1")
    rarest_first = sort_array(collect_list(struct("count", "value"))).value
    size = similarity.sketch_size
    percent = similarity.percent
    exact_min = f"int(({percent} * n_shingles + 99) div 100)"
    # The union of a small set and any set linked to it fits in one sketch, so the overlap is exact, not estimated.
    min_overlap = f"if(100 * n_shingles <= {percent * size}, {exact_min}, least({exact_min}, {similarity.least_shared}))"
    return materialise(
        salted_lookup(postings, shared_values, ["value"], "node", "inner")
        .groupBy("node", "n_shingles")
        .agg(rarest_first.alias("shared"), F.sum("count").alias("company"))
        .filter(f"size(shared) >= {min_overlap}")
        .selectExpr(
            "node",
            "struct(-company, n_shingles, node) AS rank",
            f"explode(slice(shared, 1, size(shared) - {min_overlap} + 1)) AS value",
        )
    )


def _assign_hubs(postings: DataFrame, block_nodes: int) -> DataFrame:
    """Return each `node` that shares a posting list, with its `hub` and those lists' `keys` and `smallest_set` size.

    The hub is the node that most often ranks first in the lists longer than `block_nodes` or, if there are none, the
    top-ranked node across all of the node's lists.
    """
    agg_exprs = (
        "min(rank) AS centre",
        "count(*) AS size",
        "min(rank.n_shingles) AS smallest_set",
    )
    list_stats = postings.groupBy("value").agg(*map(expr, agg_exprs)).filter("size > 1")
    long_list_hub = mode(
        when(col("size") > block_nodes, col("centre.node")), deterministic=True
    )
    hub = coalesce(long_list_hub, F.min("centre").node)
    shared_postings = salted_lookup(postings, list_stats, ["value"], "node", "inner")
    return shared_postings.groupBy("node").agg(
        hub.alias("hub"),
        collect_list("value").alias("keys"),
        F.min("smallest_set").alias("smallest_set"),
    )


def _with_shingles(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute the full `shingles` for `members` only, and add each one's weight for block sizing (`room`)."""
    shingle_udf = make_text_udf(
        lambda texts: pa.array(shingle_sets(texts, similarity.shingle_words), _HASHES),
        _HASHES,
    )
    members = materialise(
        members.join(nodes.select("node", "doc_id", "row_key"), "node")
    )
    texts = (
        _join_by_row_key(docs.select("doc_id", "text"), members, "inner", "node")
        .select("node", "text")
        .distinct()
    )
    shingled_members = (
        members.join(texts, "node")
        .withColumn("shingles", shingle_udf(sanitize_text()))
        .drop("text")
    )
    return materialise(
        shingled_members.withColumn(
            "room", ceil(F.size("shingles") / _SHINGLES_PER_NODE)
        )
    )


def _count_blocks(members: DataFrame, group_col: str, block_nodes: int) -> DataFrame:
    return members.groupBy(group_col).agg(
        least(ceil(F.sum("room") / block_nodes), count("*")).alias("blocks")
    )


def _link_to_hubs(
    members: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return a link from `a` to its hub `b` for each member of a large group that connects to the hub in its block."""
    large_groups = materialise(
        _count_blocks(members, "hub", block_nodes).filter("blocks > 1")
    )
    non_hubs = salted_lookup(
        members.filter("node != hub"), large_groups, ["hub"], "node", "inner"
    )
    hubs = members.drop("hub").join(large_groups, col("node") == col("hub"))
    blocks = non_hubs.withColumn(
        "block", expr("pmod(xxhash64(node), blocks)")
    ).unionByName(hubs.withColumn("block", expr("explode(sequence(0, blocks - 1))")))
    cells = blocks.selectExpr(
        "*", "struct(hub, block) AS cell", "0 AS side", "node = hub AS is_hub"
    )
    return materialise(_link_in_cells(cells, similarity).filter("to_hub"))


def _split_candidate_groups(members: DataFrame, hub_links: DataFrame) -> DataFrame:
    """Add the group id `team`: the member's hub id or, if resolved, the bitwise complement of the hub it links to."""
    endpoints = hub_links.selectExpr("explode(array(a, b)) AS node", "b")
    resolved_nodes = broadcast_if_small(
        endpoints.groupBy("node").agg(F.min("b").alias("settled_with"))
    )
    return members.join(resolved_nodes, "node", "left").withColumn(
        "team", expr("coalesce(~settled_with, hub)")
    )


def _prune_unlinkable_members(
    members: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Drop members of large unresolved groups that have too many unique shingles to meet the similarity threshold."""
    large_groups = materialise(
        _count_blocks(members, "team", block_nodes).filter("team >= 0 AND blocks > 1")
    )
    if large_groups.isEmpty():
        return members
    shingle = explode("shingles").alias("shingle")
    bloom_filter = BloomFilter.of(
        members.join(broadcast_if_small(large_groups), "team").select(shingle),
        [["shingle"]],
    )
    # Linked sets A and B share at least p / (100 + p) of their summed sizes, and at least p percent of each.
    size = F.size("shingles").cast("bigint")
    percent = similarity.percent
    min_overlap = greatest(
        percent * (size + col("smallest_set")) / (100 + percent), percent * size / 100
    )
    postings = members.withColumn("allowed", size - ceil(min_overlap)).select(
        "node", "allowed", shingle
    )
    unlinkable_nodes = materialise(
        bloom_filter.sift(postings, ["shingle"])
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.min("node").alias("node"),
            F.min("allowed").alias("allowed"),
        )
        .filter("holders = 1")
        .groupBy("node", "allowed")
        .count()
        .filter("count > allowed")
    )
    return members.join(broadcast_if_small(unlinkable_nodes), "node", "left_anti")


def _link_candidates(
    members: DataFrame, similarity: Similarity, block_nodes: int
) -> DataFrame:
    """Return links spanning all similar nodes within and across groups, skipping pairs within a resolved group."""
    block_counts = materialise(_count_blocks(members, "team", block_nodes))
    postings = materialise(
        members.select("team", explode("keys").alias("value"))
        .distinct()
        .join(block_counts, "team")
    )
    group_pairs = materialise(
        salted_lookup(
            postings,
            postings.toDF("other_team", "value", "other_blocks"),
            ["value"],
            "team",
            "inner",
        )
        .filter("team != other_team OR team >= 0")
        .drop("value")
        .distinct()
    )
    replicated_members = (
        salted_lookup(members, group_pairs, ["team"], "node", "inner")
        .selectExpr("*", "explode(sequence(0, other_blocks - 1)) AS other_block")
        .selectExpr(
            "*",
            "array(team, pmod(xxhash64(node), blocks)) AS own",
            "array(other_team, other_block) AS other",
        )
    )
    cell_expr = "concat(least(own, other), greatest(own, other)) AS cell"
    side_expr = (
        "CASE WHEN own < other THEN -1 WHEN own > other THEN 1 ELSE 0 END AS side"
    )
    return _link_in_cells(
        replicated_members.selectExpr("*", cell_expr, side_expr, "false AS is_hub"),
        similarity,
    )


def _link_in_cells(visits: DataFrame, similarity: Similarity) -> DataFrame:
    """Within each `cell`, link every node `a` to its cluster root `b`: the hub if connected, else the smallest node."""

    def link_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_hub", "descending"), ("node", "ascending")])
        keys = [node_keys.tolist() for node_keys in cell["keys"].to_numpy()]
        roots = cluster_similar_sets(
            cell["shingles"].to_numpy(), keys, cell["side"].to_pylist(), similarity
        )
        nodes = cell["node"].to_numpy()
        links = pa.table(
            {"a": nodes, "b": nodes[roots], "to_hub": cell["is_hub"].take(roots)}
        )
        return links.filter(nodes != nodes[roots])

    cells = visits.select("cell", "node", "keys", "shingles", "side", "is_hub").groupBy(
        "cell"
    )
    return cells.applyInArrow(link_cell, "a bigint, b bigint, to_hub boolean")


def _assign_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the `component_id` of each `digest`."""
    node_roots = materialise(
        nodes.select("node", "digest", "doc_id").join(
            connected_components(links), "node", "left"
        )
    )
    linked_nodes = node_roots.filter("root IS NOT NULL")
    component_ids = linked_nodes.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    assignments = salted_lookup(linked_nodes, component_ids, ["root"], "node").select(
        "digest", "component_id"
    )
    return assignments.union(
        node_roots.filter("root IS NULL").select("digest", "doc_id")
    )

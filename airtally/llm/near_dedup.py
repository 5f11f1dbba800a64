"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are collapsed into a single node.
2. Each node is indexed by the (coordinate, value) tokens of its signature, and token frequencies
   are counted. Two signatures with enough collisions must share one of their rarest tokens, so only
   that prefix is indexed. Prefix filtering drops unique texts and the long posting lists of common
   phrases.
3. Nodes with too many unique shingles to reach the similarity threshold, such as pages that share
   only a template, are pruned. The rest are partitioned into blocks, co-located with nodes from the
   same posting lists. Each task takes a tile of two blocks, counts collisions, verifies edges on
   the full shingle sets and emits a spanning forest. Candidate pairs are never materialized as rows.
4. Comparing adjacent blocks connects most of a large group in linear work. A second pass compares
   every pair of blocks that share a posting list but are still disconnected, so no edge is missed.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtally.llm.documents import (
    document_key,
    select_group_representatives,
    to_utf8_bytes,
)
from airtally.llm.minhash import MinHash
from airtally.llm.scratch import save, save_with_metrics
from airtally.llm.tasks import apply_in_slices
from airtally.operators.components import with_roots
from airtally.operators.keyed import skew_safe_join

_SKETCH_SCHEMA = "n_shingles bigint, digest binary, signature array<bigint>"
_SHINGLE_SET_SCHEMA = "shingles array<bigint>, signature array<bigint>"
_EDGES_SCHEMA = "src bigint, dst bigint"

# A document uses one extra block slot for every this many shingles.
_SHINGLES_PER_SLOT = 4096


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for every row.

    Near duplicates, as defined by `minhash`, are grouped into connected components. `component_id`
    is the smallest id in the component, and the row with that id is kept. Each task holds two blocks
    of about `block_size` documents (fewer if they are long); the size does not affect the result.

    Null texts and texts without words match nothing. `component_id` is null only if every id in the
    component is null. Duplicate rows get the same result. Other columns are ignored, and empty
    input returns no rows.
    """
    grouped = _assign_duplicate_groups(docs, minhash, id_col, text_col, block_size)
    return grouped.select(
        F.col("doc.id").alias(id_col), "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_size: int = 256,
) -> DataFrame:
    """Keep exactly one unmodified row from each group found by `near_duplicate_groups`."""
    grouped = _assign_duplicate_groups(docs, minhash, id_col, text_col, block_size)
    representatives = grouped.filter("kept").select("doc", F.col("root").alias("group"))
    return select_group_representatives(docs, representatives, id_col, text_col)


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, id_col: str, text_col: str, block_size: int
) -> DataFrame:
    texts = docs.select(
        document_key(id_col, text_col), to_utf8_bytes(text_col).alias("text")
    )
    sketch = apply_in_slices(minhash.sketches, F.col("text"), _SKETCH_SCHEMA).alias(
        "sketch"
    )
    sketches = save(
        texts.select("doc", sketch).select(
            "doc", "sketch.*", F.monotonically_increasing_id().alias("row")
        )
    )
    members = save(_with_nodes(sketches.drop("signature")))
    nodes = members.filter(F.col("row") == F.col("node")).select(
        "node", "doc", "n_shingles"
    )

    candidates = _assign_families(
        save(_build_prefix_postings(sketches, nodes, minhash.min_collisions))
    )
    shingle_set = apply_in_slices(
        minhash.sets_and_signatures, F.col("text"), _SHINGLE_SET_SCHEMA
    )
    candidates = save(
        texts.join(save(candidates), "doc")
        .dropDuplicates(["doc"])
        .withColumn("full", shingle_set)
        .select("node", "family", "prefix", "n_shingles", "smallest", "full.*")
    )
    roots = _find_component_roots(candidates, minhash, block_size)

    member_roots = members.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    component_ids = member_roots.groupBy("root").agg(
        F.min("doc.id").alias("component_id")
    )
    labelled = skew_safe_join(member_roots, component_ids, ["root"])
    return labelled.withColumn(
        "kept", F.col("doc.id").eqNullSafe(F.col("component_id"))
    )


def _with_nodes(sketches: DataFrame) -> DataFrame:
    """Add `node`, the lowest row number with the same shingle set. Empty sets are not merged."""
    duplicates = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("row").alias("node"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
    )
    joined = skew_safe_join(sketches, duplicates, ["digest"], "left")
    return joined.select(
        "doc", "row", "n_shingles", F.coalesce("node", "row").alias("node")
    )


def _build_prefix_postings(
    sketches: DataFrame, nodes: DataFrame, min_collisions: int
) -> DataFrame:
    """Index each `node` by its shared tokens, excluding the `min_collisions - 1` most frequent."""
    postings = sketches.select(
        F.col("row").alias("node"), F.explode("signature").alias("token")
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("list_size", "token")))["token"]
    shared_postings = postings.join(save(_find_shared_posting_lists(postings)), "token")
    shared_tokens = shared_postings.groupBy("node").agg(rarest_first.alias("tokens"))
    prefix = F.slice("tokens", 1, F.size("tokens") - min_collisions + 1)
    return (
        shared_tokens.filter(F.size("tokens") >= min_collisions)
        .join(nodes, "node")
        .select("node", "doc", "n_shingles", F.explode(prefix).alias("token"))
    )


def _find_shared_posting_lists(postings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the tokens shared by multiple nodes, with their `list_size` and any `extra_aggs`."""
    list_stats = postings.groupBy("token").agg(
        F.count("*").alias("list_size"), *extra_aggs
    )
    return list_stats.filter(F.col("list_size") > 1)


def _assign_families(postings: DataFrame) -> DataFrame:
    """Compute each node's `prefix` of shared tokens and its blocking key, `family`.

    `family` is the minimum node hash across the node's posting lists. All near duplicates of the
    node with that hash share a posting list with it, so a group stays together. `smallest` is the
    minimum shingle set size across the same lists.
    """
    agg_inputs = {"family": F.xxhash64("node"), "smallest": F.col("n_shingles")}
    list_stats = _find_shared_posting_lists(
        postings, *(F.min(col).alias(name) for name, col in agg_inputs.items())
    )
    return (
        skew_safe_join(postings, list_stats, ["token"])
        .groupBy("node", "doc", "n_shingles")
        .agg(
            *(F.min(name).alias(name) for name in agg_inputs),
            F.collect_list("token").alias("prefix")
        )
    )


def _prune_by_similarity_bound(
    candidates: DataFrame, similarity: Fraction
) -> DataFrame:
    """Keep the nodes whose Jaccard similarity upper bound is at least `similarity`.

    The bound assumes a best-case match that contains all of the node's non-unique shingles and is
    as small as the node's posting lists allow.
    """
    unique_shingle_counts = (
        candidates.select("node", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("holders"))
        .filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    n_unique = F.coalesce("own", F.lit(0))
    max_intersection = F.col("n_shingles") - n_unique
    min_union = n_unique + F.greatest("smallest", max_intersection)
    return (
        candidates.join(unique_shingle_counts, "node", "left")
        .filter(
            max_intersection * similarity.denominator
            >= min_union * similarity.numerator
        )
        .select("node", "family", "n_shingles")
    )


def _find_component_roots(
    candidates: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    """Return the connected component `root` of each candidate `node` that is not pruned."""

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_rows = tiles.join(candidates, "node")
        return save(
            tile_rows.groupBy("tile").applyInArrow(
                lambda tile: minhash.links(tile), _EDGES_SCHEMA
            )
        )

    nodes = save(_prune_by_similarity_bound(candidates, minhash.exact_similarity))
    assignments = save(_assign_blocks(nodes, ["family"], block_size))
    edges = find_edges(_build_adjacent_tiles(assignments))
    assignments = save(with_roots(assignments, edges))

    postings = candidates.select("node", F.explode("prefix").alias("token")).join(
        assignments, "node"
    )
    unresolved, metrics = save_with_metrics(
        _find_unresolved_postings(postings), postings=F.count("*")
    )
    if metrics["postings"]:
        extra_edges = find_edges(_remaining_tiles(unresolved, block_size))
        root_edges = assignments.select(
            F.col("node").alias("src"), F.col("root").alias("dst")
        )
        assignments = save(
            with_roots(assignments.select("node"), root_edges.union(extra_edges))
        )
    return assignments.select("node", "root")


def _total_slots() -> Column:
    return F.sum(1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT))


def _assign_blocks(nodes: DataFrame, keys: list[str], block_size: int) -> DataFrame:
    """Hash-partition each `keys` group into blocks, adding the count `parts` and index `part`."""
    part_counts = nodes.groupBy(*keys).agg(
        F.ceil(_total_slots() / block_size).alias("parts")
    )
    return skew_safe_join(nodes, part_counts, keys).withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )


def _build_adjacent_tiles(assignments: DataFrame) -> DataFrame:
    """Build a tile for each pair of adjacent blocks in a family, or for its only block."""
    last_step = F.greatest(F.col("parts") - 2, F.lit(0))
    steps = F.sequence(
        F.greatest(F.col("part") - 1, F.lit(0)), F.least("part", last_step)
    )
    return assignments.select("node", "family", F.explode(steps).alias("step")).select(
        F.xxhash64("family", "step").alias("tile"),
        "node",
        F.col("node").alias("root"),
        F.lit(True).alias("probes"),
    )


def _find_unresolved_postings(postings: DataFrame) -> DataFrame:
    """Return the postings of lists that span multiple components and were not covered by one tile.

    `main_root` is the most frequent root in the posting list, and `family` is its minimum family.
    """
    block = F.struct("family", "part")
    root_stats = postings.groupBy("token", "root").agg(
        F.count("*").alias("nodes"),
        F.min(block).alias("low"),
        F.max(block).alias("high"),
    )
    list_stats = root_stats.groupBy("token").agg(
        F.count("*").alias("roots"),
        F.max(F.struct("nodes", "root"))["root"].alias("main_root"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    spans_tiles = F.expr("low.family != high.family OR high.part - low.part > 1")
    unresolved_lists = list_stats.filter((F.col("roots") > 1) & spans_tiles)
    node_postings = postings.select("token", "node", "root", "n_shingles")
    return skew_safe_join(
        node_postings,
        unresolved_lists.select("token", "main_root", "low.family"),
        ["token"],
    )


def _remaining_tiles(postings: DataFrame, block_size: int) -> DataFrame:
    """Build a tile for each pair of blocks sharing a posting list that could yield a new edge.

    Large components get dedicated blocks. Only blocks with a node outside a posting list's main
    component probe that list, so the main component's blocks are never compared with each other.
    """
    nodes = postings.groupBy("node", "root", "n_shingles").agg(
        F.min("family").alias("family")
    )
    component_sizes = nodes.groupBy("family", "root").agg(
        _total_slots().alias("places")
    )
    cohort = F.when(F.col("places") >= block_size, F.col("root"))
    with_cohort = save(
        skew_safe_join(nodes, component_sizes, ["family", "root"]).withColumn(
            "cohort", cohort
        )
    )
    blocks = save(
        _assign_blocks(with_cohort, ["family", "cohort"], block_size).select(
            "node", "root", F.xxhash64("family", "part", "cohort").alias("block")
        )
    )
    token_blocks = (
        postings.join(blocks.drop("root"), "node")
        .groupBy("token", "block")
        .agg(F.bool_or(F.col("root") != F.col("main_root")).alias("has_outsiders"))
    )
    probe_blocks = token_blocks.filter("has_outsiders").select(
        "token", F.col("block").alias("seeker")
    )
    block_pair = F.array_distinct(F.sort_array(F.array("block", "seeker"))).alias(
        "pair"
    )
    tile_sides = (
        skew_safe_join(token_blocks, probe_blocks, ["token"])
        .select(block_pair)
        .distinct()
        .select(
            F.xxhash64("pair").alias("tile"),
            F.posexplode("pair").alias("side", "block"),
        )
    )
    is_probe_side = (F.col("side") == 0).alias("probes")
    return tile_sides.join(blocks, "block").select(
        "tile", "node", "root", is_probe_side
    )

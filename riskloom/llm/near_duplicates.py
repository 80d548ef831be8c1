"""Near-duplicate detection using circulant MinHash, LSH banding and exact verification.

1. Documents with identical shingle sets are deduplicated, keeping the smallest id.
2. Sets whose signatures match in a band share a bucket. Buckets with the same smallest member
   overlap heavily and are merged into one candidate pool to limit text replication. A Bloom filter
   drops texts that are in no pool before the shuffle.
3. Each task compares the full sets in a tile (a pool, or a block of a large pool) and emits one
   edge per member that matches an earlier one. Candidate pairs are never materialized as rows.
4. In multi-block pools, members still in different components are compared across block pairs,
   unless their shared shingle count rules out a match.
5. Connected components over the edges give the duplicate groups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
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
    lit,
    max_by,
    min_by,
    octet_length,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from riskloom.llm.components import connected_components
from riskloom.llm.frames import (
    join_salted,
    materialize_and_clean_shuffle,
    with_group_aggregates,
)
from riskloom.llm.membership import bloom_might_contain
from riskloom.llm.shingles import (
    band_keys,
    shingle_sets,
    minhash_signature,
    spanning_links,
)
from riskloom.llm.texts import Texts, to_list_array, chunks, map_texts
from riskloom.runtime.workspace import materialize

# One in this many members is replicated to a second block of its pool to connect large groups.
VISITOR_RATIO = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if the Jaccard similarity of their word shingles is at least ``percent``.

    With the default banding, a pair at exactly 80 percent shares no bucket with a probability of
    about one in eight million, and more similar pairs far less often. A task receives up to about
    ``block_bytes`` of text and ``block_members`` texts per pool; neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 5
    block_bytes: int = 4 << 20
    block_members: int = 500

    def __post_init__(self):
        if (
            not 0 < self.percent <= 100
            or min(self.shingle_words, self.bands, self.band_rows) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and all sizes positive")


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts are split on ASCII whitespace, with A to Z lowercased, and are never truncated. A text
    that is null or has no words has no shingles and matches nothing. Rows with the same id are one
    document; if their texts differ, the one with the smallest hash is used. Rows with a null id and
    all other columns are dropped. Empty input returns an empty DataFrame.
    """
    return _assign_groups(docs, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs`` to one row per near-duplicate group, keeping all rows with a null id."""
    duplicates = _assign_groups(docs, similarity).filter("not kept or n_rows > 1")
    duplicates = materialize_and_clean_shuffle(
        duplicates.select("doc_id", "version", "kept", "n_rows")
    )
    rows = docs.select(struct("*").alias("row"), "doc_id")
    maybe_duplicate = bloom_might_contain(duplicates, "doc_id")
    # Identical rows have no column to tell them apart, so salt by partition id.
    joined = join_salted(
        rows.filter(maybe_duplicate), duplicates, "doc_id", spark_partition_id(), "left"
    )
    deduplicated = (
        rows.filter(~maybe_duplicate)
        .select("row")
        .union(joined.filter("kept is null").select("row"))
    )
    if not duplicates.filter("kept").isEmpty():
        repeated_rows = joined.filter("kept and version = xxhash64(row.text)")
        deduplicated = deduplicated.union(
            repeated_rows.dropDuplicates(["doc_id"]).select("row")
        )
    return deduplicated.select("row.*").to(docs.schema.toNullable())


def _assign_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    texts = docs.select("doc_id", xxhash64("text").alias("version"), "text")
    texts = texts.filter("doc_id is not null")
    sketches = materialize_and_clean_shuffle(_compute_sketches(texts, similarity))
    non_empty = sketches.filter("n_shingles > 0")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_rows")
    )
    exact_groups = materialize(digest_groups.filter("n_rows > 1"))

    representatives = non_empty.groupBy("digest").agg(
        min_by(struct("*"), "doc_id").alias("first")
    )
    members = _build_candidate_pools(
        representatives.select("first.*").withColumnRenamed("doc_id", "node")
    )
    candidates = _fetch_member_texts(members, texts.withColumnRenamed("doc_id", "node"))
    members = members.withColumn(
        "blocks", ceil(col("pool_bytes") / similarity.block_bytes)
    )
    roots = connected_components(
        _verified(_build_within_block_tiles(members), candidates, similarity)
    )
    large_pools = members.filter("blocks > 1")
    if not large_pools.isEmpty():
        tiles = _build_cross_block_tiles(
            _find_unresolved_members(large_pools, candidates, roots, similarity),
            similarity,
        )
        roots = connected_components(
            roots.union(_verified(tiles, candidates, similarity))
        )

    # Look up the root once per exact-duplicate group. Texts with no words are not grouped.
    exact_groups = exact_groups.join(roots, "node", "left")
    exact_groups = materialize(
        exact_groups.selectExpr("digest", "n_rows", "coalesce(root, node) as original")
    )
    digests = sketches.withColumn("digest", expr("if(n_shingles > 0, digest, null)"))
    with_roots = digests.join(
        roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    with_roots = join_salted(
        with_roots, exact_groups, "digest", "doc_id", "left", row_bytes=48
    )
    component = coalesce("original", "root", "doc_id")
    return with_roots.withColumns(
        {"component_id": component, "kept": col("doc_id") == component}
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit shingle set ``digest`` and LSH ``buckets``."""

    def sketch_chunk(chunk: Texts) -> pa.Array:
        sets = shingle_sets(chunk, similarity.shingle_words)
        signatures = [
            minhash_signature(shingles, similarity.bands * similarity.band_rows)
            for shingles in sets
        ]
        keys = band_keys(np.array(signatures), similarity.bands)
        columns = {
            "n_shingles": pa.array([len(shingles) for shingles in sets]),
            "digest": pa.array([xxhash.xxh3_128_digest(shingles) for shingles in sets]),
            "buckets": to_list_array(keys.ravel(), [similarity.bands] * len(sets)),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    schema = "n_shingles long, digest binary, buckets array<long>"
    sketched = texts.withColumn(
        "sketch", map_texts("text", schema, lambda: sketch_chunk)
    )
    # Give short texts a minimum size so that the byte limit also bounds a block's member count.
    min_bytes = lit(similarity.block_bytes // similarity.block_members).cast("long")
    n_bytes = greatest(octet_length("text"), min_bytes).alias("n_bytes")
    versions = sketched.select(
        "doc_id", struct("version", n_bytes, "sketch.*").alias("one")
    )
    deduplicated = versions.groupBy("doc_id").agg(
        min_by("one", "one.version").alias("one"), count("*").alias("n_rows")
    )
    return deduplicated.select("doc_id", "n_rows", "one.*")


def _build_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Return one row per ``pool`` and member, with both sizes. Most documents are in no pool."""
    sketches = materialize(
        sketches.select("node", "version", "n_shingles", "n_bytes", "buckets")
    )
    entries = sketches.select("node", explode("buckets").alias("bucket"))
    n_rows = count("*").alias("n_rows")
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.min("node").alias("pool"), n_rows)
        .filter("n_rows > 1")
    )
    pooled = join_salted(
        entries, materialize_and_clean_shuffle(shared_buckets), "bucket", "node"
    ).select("pool", "node")
    members = materialize_and_clean_shuffle(
        pooled.distinct().join(sketches.drop("buckets"), "node")
    )
    pool_bytes = F.sum("n_bytes").alias("pool_bytes")
    return materialize(with_group_aggregates(members, "pool", "node", pool_bytes))


def _fetch_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialize ``node`` and ``text`` once for each distinct pool member."""
    prefiltered = texts.filter(bloom_might_contain(members, "node"))
    matched = prefiltered.join(
        members.select("node", "version"), ["node", "version"], "left_semi"
    )
    return materialize_and_clean_shuffle(
        matched.select("node", "text").dropDuplicates(["node"])
    )


def _build_within_block_tiles(members: DataFrame) -> DataFrame:
    replicas = f"sequence(0, int(pmod(xxhash64(node), {VISITOR_RATIO}) = 0))"
    blocks = f"array_distinct(transform({replicas}, n -> pmod(xxhash64(pool, node, n), blocks)))"
    assignments = members.selectExpr("pool", "node", f"explode({blocks}) as block")
    return assignments.selectExpr("struct(pool, block) as tile", "node")


def _verified(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified ``node`` to ``root`` edges spanning the similar members of each ``tile``."""

    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            nodes = iter(members.field("node").to_pylist())
            text_chunks = chunks(members.field("text"))
            sets = (
                shingles
                for chunk in text_chunks
                for shingles in shingle_sets(chunk, similarity.shingle_words)
            )
            edges = []
            for size in batch["members"].value_lengths().to_pylist():
                ids, tile_sets = zip(*[(next(nodes), next(sets)) for _ in range(size)])
                edges += [
                    (ids[a], ids[b])
                    for a, b in spanning_links(tile_sets, similarity.percent)
                ]
            node, root = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"node": node, "root": root})

    members = sort_array(collect_list(struct("node", "text"))).alias("members")
    grouped = tiles.join(texts, "node").repartition("tile").groupBy("tile").agg(members)
    return grouped.select("members").mapInArrow(verify_tiles, "node long, root long")


def _find_unresolved_members(
    large_pools: DataFrame,
    texts: DataFrame,
    roots: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the members of large pools that could still match another group, with their ``root``.

    ``n_shared`` is an upper bound on a member's shingle overlap with any member outside its group.
    This prunes texts that share only a passage, and edited copies too dissimilar from all others.
    """

    def extract_shingles(chunk: Texts) -> pa.Array:
        sets = shingle_sets(chunk, similarity.shingle_words)
        return to_list_array(
            np.concatenate(sets).view(np.int64), [len(shingles) for shingles in sets]
        )

    nodes = (
        large_pools.select("node")
        .distinct()
        .join(roots, "node", "left")
        .join(texts, "node")
    )
    sets = nodes.withColumn(
        "shingles", map_texts("text", "array<long>", lambda: extract_shingles)
    )
    sets = materialize(
        sets.selectExpr("node", "coalesce(root, node) as root", "shingles")
    )
    entries = sets.select("node", "root", explode("shingles").alias("shingle"))
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("n_rows"), (F.min("root") < F.max("root")).alias("bridges")
    )
    cross_group_shingles = materialize(shingle_stats.filter("bridges").drop("bridges"))
    shared = join_salted(entries, cross_group_shingles, "shingle", "node", row_bytes=16)
    counts = shared.groupBy("node", "root").agg(count("*").alias("n_shared"))
    percent = similarity.percent
    candidates = materialize(
        large_pools.join(counts, "node").filter(
            f"100 * n_shared >= {percent} * n_shingles"
        )
    )
    with_min_size = with_group_aggregates(
        candidates, "pool", "node", F.min("n_shingles").alias("smallest")
    )
    can_reach_threshold = (
        f"100 * n_shared >= {percent} * (n_shingles + smallest - n_shared)"
    )
    return materialize(with_min_size.filter(can_reach_threshold))


def _build_cross_block_tiles(
    members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build one tile per block pair, skipping pairs within a pool's largest group."""
    groups = members.groupBy("pool", "root").agg(
        F.sum("n_bytes").alias("n_bytes"), count("*").alias("n_rows")
    )
    layout = groups.groupBy("pool").agg(
        F.sum("n_rows").alias("n_rows"),
        max_by("root", struct("n_bytes", "root")).alias("largest"),
        ceil(F.max("n_bytes") / similarity.block_bytes).alias("settled"),
        ceil((F.sum("n_bytes") - F.max("n_bytes")) / similarity.block_bytes).alias(
            "loose"
        ),
    )
    assignments = join_salted(
        members, materialize(layout.filter("loose > 0")), "pool", "node"
    ).selectExpr(
        "pool",
        "node",
        """if(root = largest, loose + pmod(xxhash64(node), settled), pmod(xxhash64(node), loose))
            as block""",
        "explode(sequence(0, if(root = largest, loose, loose + settled) - 1)) as other",
    )
    return assignments.selectExpr(
        "struct(pool, least(block, other), greatest(block, other)) as tile", "node"
    )

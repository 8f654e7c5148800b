"""Near-duplicate detection using an exact Jaccard similarity self-join on word shingles.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity
join" (VLDB 2017), adapted to avoid materialising all pairs:

1. Deduplicate identical sets, and prune sets with too many private shingles (found in no other set).
2. Group highly similar sets into families, delta-encoded against each family's anchor set.
3. Find candidate family pairs with an inverted index of the members' prefixes. Posting lists are
   split into blocks by set size and sorted by position, so a probe can skip whole blocks and stop
   scanning a block at its first miss.
4. For each candidate pair, compare the anchors once and derive the members' overlaps from their
   deltas.

Family assignment affects only performance, not results. Shingles are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.cluster import checkpoint, checkpoint_all
from routecast.llm.frames import (
    KEY,
    NULL_ID_SENTINEL,
    with_document_key,
    prepare_lookup,
    exclude_documents,
)
from routecast.llm.hashing import to_arrow_lists, combine_hashes, shingle_sets
from routecast.llm.set_families import (
    BLOCK_SCHEMA,
    Block,
    build_family_blocks,
    prefix_entries,
    summarise_links,
)
from routecast.operators.components import with_component
from routecast.operators.joins import splittable_join

SHINGLE_WORDS = 5
MIN_PERCENT = 80

# Target block size when splitting a family. Blocks hold fewer members if their sets are large.
MEMBERS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**19

# MinHash LSH: sets that match in at least one band are candidates for the same family.
_BANDS, _HASHES_PER_BAND = 10, 3
_INDEX_SALTS = 16


def cluster_near_duplicates(
    docs_df: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_width: int = SHINGLE_WORDS,
    count_links: bool = True,
    members_per_block: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Cluster documents by linking pairs with a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and ``n_links`` (the number of other rows linked directly). Text is tokenised on ASCII
    whitespace, with A-Z lowercased. A text with fewer than ``shingle_width`` words is one shingle.

    Members close enough to their anchor are linked without being compared. Counting links halves
    the distance within which this applies, so ``count_links=False`` is faster on large clusters of
    loosely similar documents. It omits the ``n_links`` column.

    Null texts and texts without words are never linked. Each row is a separate document, so
    duplicate rows link to each other. Rows with a null id are included, and ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    components_df = _assign_components(
        docs_df, min_percent, shingle_width, count_links, members_per_block
    )
    component_id = F.nullif(F.col("first.id"), F.lit(NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    clusters_df = components_df.select("doc_id", "n_shingles", component_id, "n_links")
    return clusters_df if count_links else clusters_df.drop("n_links")


def drop_near_duplicates(
    docs_df: DataFrame,
    min_percent: int = MIN_PERCENT,
    shingle_width: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep only the row with the lowest id in each cluster (see ``cluster_near_duplicates``).

    Rows without words are always kept. The result has the same columns as ``docs_df``.
    """
    components_df = _assign_components(
        docs_df, min_percent, shingle_width, False, MEMBERS_PER_BLOCK
    ).filter("n_shingles > 0")
    is_canonical = (F.struct(*KEY) == F.col("first")).alias("stays")
    duplicates_df = checkpoint(
        components_df.groupBy(*KEY, is_canonical)
        .count()
        .filter("NOT stays OR count > 1")
    )
    unique_df = exclude_documents(docs_df, duplicates_df)
    repeated_keys_df = duplicates_df.filter("stays").select(KEY)
    if repeated_keys_df.isEmpty():
        return unique_df
    deduplicated_df = (
        with_document_key(docs_df)
        .join(prepare_lookup(repeated_keys_df), KEY, "left_semi")
        .dropDuplicates(KEY)
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def _assign_components(
    docs_df: DataFrame,
    min_percent: int,
    shingle_width: int,
    count_links: bool,
    members_per_block: int,
) -> DataFrame:
    """Assign each row to a connected component.

    Returns ``KEY``, ``doc_id``, ``n_shingles``, ``first`` (the lowest key in the component) and
    ``n_links``.
    """
    if not 0 < min_percent <= 100 or shingle_width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    texts_df = with_document_key(docs_df).select(*KEY, "row.doc_id", "text")
    with_sketch_df = texts_df.withColumn("sketch", _compute_sketch(shingle_width))
    sketches_df = checkpoint(with_sketch_df.select(*KEY, "doc_id", "sketch.*"))
    private_counts_df = _count_private_shingles(texts_df, min_percent, shingle_width)
    sets_df = checkpoint(
        _select_candidate_sets(sketches_df, private_counts_df, min_percent)
    )

    # Jaccard distance satisfies the triangle inequality, so all sets within half the maximum
    # distance of an anchor link to each other.
    core_percent = (100 + min_percent) / 2 if count_links else min_percent
    slots_df = _assign_family_slots(sets_df.filter("may_link"), members_per_block)
    blocks_df = checkpoint(
        _build_blocks(texts_df, slots_df, shingle_width, core_percent)
    )
    family_pairs_df = checkpoint(
        _find_candidate_family_pairs(
            checkpoint(_build_prefix_index(blocks_df, min_percent))
        )
    )
    verified_links_df, core_links_df = checkpoint_all(
        _compare_blocks(blocks_df, family_pairs_df, min_percent),
        _summarise_core_links(blocks_df, count_links),
    )
    links_df = verified_links_df.union(core_links_df)

    nodes_df = sets_df.select(F.col("set").alias("node"), "digest", "copies", *KEY)
    if count_links:
        degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes_df = nodes_df.join(degrees_df, "node", "left")
    else:
        nodes_df = nodes_df.withColumn("n_links", F.lit(0))
    components_df = checkpoint(
        with_component(nodes_df, links_df.select("node", "other"))
    )
    min_keys_df = components_df.groupBy("component").agg(
        F.min(F.struct(*KEY)).alias("first")
    )
    clusters_df = splittable_join(components_df.drop(*KEY), min_keys_df, ["component"])
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    return splittable_join(
        sketches_df.drop("bands"), clusters_df, ["digest"], "left"
    ).select(
        *KEY,
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("first", F.struct(*KEY)).alias("first"),
        n_links.alias("n_links"),
    )


def _compute_sketch(shingle_width: int) -> Column:
    """Compute the ``size``, 128-bit ``digest`` and LSH ``bands`` of the shingle set of ``text``."""
    n_hashes = _BANDS * _HASHES_PER_BAND
    bin_starts = np.array([2**64 * i // n_hashes - 2**63 for i in range(n_hashes)])

    @F.arrow_udf("size bigint, digest binary, bands array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes = np.zeros(len(texts), np.int64)
        digests = []
        minhashes = np.zeros((len(texts), n_hashes), np.int64)
        for row, shingles in enumerate(shingle_sets(texts, shingle_width)):
            sizes[row] = len(shingles)
            digests.append(hashlib.sha256(shingles).digest()[:16])
            if len(shingles):
                minhashes[row] = shingles.take(
                    np.searchsorted(shingles, bin_starts), mode="wrap"
                )
        bands = combine_hashes(
            np.split(minhashes.view(np.uint64), _HASHES_PER_BAND, axis=1)
        )
        columns = [
            sizes,
            pa.array(digests, pa.binary()),
            to_arrow_lists(bands.view(np.int64)),
        ]
        return pa.StructArray.from_arrays(columns, ["size", "digest", "bands"])

    return sketch("text")


def _row_group_fingerprint() -> list[Column]:
    """Return aggregates that identify a group of rows, even with null or duplicate ids."""
    return [
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.max(F.shiftrightunsigned("text_hash", 32)).alias("mark"),
    ]


def _count_private_shingles(
    texts_df: DataFrame, min_percent: int, shingle_width: int
) -> DataFrame:
    """Count shingles by the ``_row_group_fingerprint`` of the rows that contain them.

    A shingle is private to a set if it occurs only in that set's rows. Only part of the hash range
    is sampled: about 1.5 times the fraction of private shingles that a set can have and still link.
    The counts are therefore lower bounds, so sampling can only cause fewer sets to be pruned.
    """
    max_hash = min(2**64 * 3 * (101 - min_percent) // 200 - 2**63, 2**63 - 1)

    @F.arrow_udf("array<bigint>")
    def sample_shingles(texts: pa.Array) -> pa.Array:
        return to_arrow_lists(
            [
                shingles[shingles <= max_hash]
                for shingles in shingle_sets(texts, shingle_width)
            ]
        )

    return (
        texts_df.select(*KEY, F.explode_outer(sample_shingles("text")).alias("shingle"))
        .filter("shingle IS NOT NULL")
        .groupBy("shingle")
        .agg(*_row_group_fingerprint())
        .groupBy("id", "copies", "mark")
        .agg(F.count("*").alias("n_private"))
    )


def _select_candidate_sets(
    sketches_df: DataFrame, private_counts_df: DataFrame, min_percent: int
) -> DataFrame:
    """Select and assign ids to distinct sets that have duplicates or ``may_link`` to another set."""
    return (
        sketches_df.filter("size > 0")
        .groupBy("digest", "size")
        .agg(*_row_group_fingerprint(), F.min(F.struct(*KEY, "bands")).alias("first"))
        .select("digest", "size", "copies", "mark", "first.*")
        .join(private_counts_df, ["id", "copies", "mark"], "left")
        .fillna({"n_private": 0})
        .withColumn(
            "may_link", F.expr(f"100 * (size - n_private) >= {min_percent} * size")
        )
        .filter("may_link OR copies > 1")
        .withColumn("set", F.monotonically_increasing_id())
    )


def _assign_family_slots(sets_df: DataFrame, members_per_block: int) -> DataFrame:
    """Assign each set to one ``slot`` of its ``family``, and replicate anchors to all their slots.

    The leader of an LSH bucket is its most representative set: the one with the lowest fraction of
    private shingles. Each set takes the most frequent leader of its buckets, other than itself, as
    its anchor, so even a very large cluster has few anchors. The size of those buckets determines
    how many slots the family is partitioned into.
    """
    set_key = F.struct(*KEY, "set")
    leader_rank = F.struct(
        F.expr("n_private / size"), -F.col("size"), set_key.alias("anchor")
    )
    load = F.greatest(
        F.count("*") / members_per_block, F.sum("size") / SHINGLES_PER_BLOCK
    )
    set_bands_df = sets_df.withColumn("band", F.explode("bands"))
    buckets_df = set_bands_df.groupBy("band").agg(
        F.min(leader_rank).alias("leader"), F.ceil(load).alias("load")
    )

    anchor = F.col("anchor")
    has_other_leader = F.col("leader.anchor.set") != F.col("set")
    top_leader = F.mode(F.when(has_other_leader, F.col("leader")), deterministic=True)
    n_slots = F.array_max(
        F.filter("loads", lambda bucket: bucket.set == anchor.set).load
    )
    member_and_anchor = F.array(
        set_key.withField("copies", F.col("copies")),
        anchor.withField("copies", F.lit(0)),
    )
    return prepare_lookup(
        splittable_join(set_bands_df, buckets_df, ["band"])
        .groupBy(*KEY, "set", "copies")
        .agg(
            F.coalesce(top_leader.anchor, set_key).alias("anchor"),
            F.collect_list(F.struct("leader.anchor.set", "load")).alias("loads"),
        )
        .select(
            anchor.set.alias("family"),
            F.pmod(F.xxhash64("set"), n_slots).alias("slot"),
            F.inline(member_and_anchor),
        )
        .distinct()
    )


def _build_blocks(
    texts_df: DataFrame, slots_df: DataFrame, shingle_width: int, core_percent: float
) -> DataFrame:
    """Build ``BLOCK_SCHEMA`` rows for each slot. The anchor has zero copies so that it sorts first."""

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = batch["placed"].flatten()
            set_ids, copies = (
                entries.field(name).to_pylist() for name in ("set", "copies")
            )
            sets = zip(
                set_ids,
                copies,
                shingle_sets(entries.field("text"), shingle_width),
                strict=True,
            )
            rows = []
            for n_entries in batch["placed"].value_lengths().to_pylist():
                (family, _, anchor), *members = (next(sets) for _ in range(n_entries))
                rows += build_family_blocks(family, anchor, members, core_percent)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)

    slot_entries = F.sort_array(F.collect_set(F.struct("copies", "set", "text"))).alias(
        "placed"
    )
    return (
        texts_df.join(slots_df, KEY)
        .groupBy("family", "slot")
        .agg(slot_entries)
        .mapInArrow(encode_blocks, BLOCK_SCHEMA)
    )


def _build_prefix_index(blocks_df: DataFrame, min_percent: int) -> DataFrame:
    """Build an inverted index from each prefix ``shingle`` to the families that contain it.

    Posting lists (``listed``) are split into salted blocks by set ``size``. Within a block, an
    earlier prefix position means a larger ``reach`` (the largest set size that can still match),
    so postings are sorted by descending ``reach``.
    """

    def generate_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def get_block_postings(
            row: pa.StructScalar, ranked_shingles: pa.ListScalar
        ) -> dict[str, np.ndarray]:
            entries = prefix_entries(
                Block.read(row), ranked_shingles.values.to_numpy(), min_percent
            )
            return {
                **entries,
                "family": np.full(len(entries["size"]), row["family"].as_py()),
            }

        for batch in batches:
            yield from _concat_to_batch(map(get_block_postings, *batch.columns))

    block_shingles_df = blocks_df.select(
        "family",
        "block",
        F.explode(F.array_union("anchor", "changes")).alias("shingle"),
    )
    shared_shingles_df = (
        block_shingles_df.groupBy("shingle")
        .agg(
            F.count("*").alias("n_blocks"),
            (F.min("family") < F.max("family")).alias("shared"),
        )
        .filter("shared")
    )
    ranked_shingles_df = (
        splittable_join(
            block_shingles_df.drop("family"), shared_shingles_df, ["shingle"]
        )
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("n_blocks", "shingle"))).shingle.alias(
                "ranked"
            )
        )
    )
    sorted_postings = F.sort_array(
        F.collect_list(F.struct("reach", "family")), asc=False
    )
    return (
        _pack_blocks(blocks_df, "block", "members")
        .join(ranked_shingles_df, "block")
        .select("members", "ranked")
        .mapInArrow(
            generate_postings,
            "shingle bigint, size bigint, reach bigint, family bigint",
        )
        .groupBy("shingle", "family")
        .agg(F.min("size").alias("size"), F.max("reach").alias("reach"))
        .groupBy("shingle", "size", F.pmod(F.xxhash64("family"), F.lit(_INDEX_SALTS)))
        .agg(sorted_postings.alias("listed"))
    )


def _find_candidate_family_pairs(index_df: DataFrame) -> DataFrame:
    """Find family pairs that share a prefix shingle, with each ``size`` within the other's ``reach``."""
    probes_df = index_df.select("shingle", "size", F.inline("listed"))
    posting_lists_df = index_df.selectExpr("shingle", "size AS listed_size", "listed")
    size, postings = F.col("size"), F.col("listed")
    block_may_match = (F.col("listed_size") <= F.least("size", "reach")) & (
        postings[0].reach >= size
    )

    def advance_search(count: Column, step: Column) -> Column:
        return F.when(
            F.get(postings, count + step - 1).reach >= size, count + step
        ).otherwise(count)

    # Binary search for the number of leading postings whose reach is at least the probe's size.
    exponents = F.sequence(F.floor(F.log2(F.size(postings))), F.lit(0))
    steps = F.transform(
        exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
    )
    matching_postings = F.slice(
        postings, 1, F.aggregate(steps, F.lit(0), advance_search)
    )
    return (
        splittable_join(probes_df, posting_lists_df, ["shingle"])
        .filter(block_may_match)
        .select("family", F.explode(matching_postings.family).alias("other"))
        .filter("family <> other")
        .selectExpr(
            "least(family, other) AS family", "greatest(family, other) AS other_family"
        )
        .distinct()
    )


def _compare_blocks(
    blocks_df: DataFrame, family_pairs_df: DataFrame, min_percent: int
) -> DataFrame:
    """Compare blocks within each family and across candidate family pairs, and summarise the links."""

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(
                *(map(Block.read, column) for column in batch.columns), strict=True
            )
            yield from _concat_to_batch(
                summarise_links(left, right, min_percent) for left, right in pairs
            )

    left_df = blocks_df.select("family", "block", "core")
    right_df = left_df.toDF("other_family", "other_block", "other_core")
    non_core_df = left_df.filter("NOT core").withColumn("other_family", F.col("family"))
    probes_df = splittable_join(left_df, family_pairs_df, ["family"]).unionByName(
        non_core_df
    )
    block_pairs_df = (
        splittable_join(probes_df, right_df, ["other_family"])
        .filter("family <> other_family OR other_core OR block < other_block")
        .transform(splittable_join, _pack_blocks(blocks_df, "block", "left"), ["block"])
        .transform(
            splittable_join,
            _pack_blocks(blocks_df, "other_block", "right"),
            ["other_block"],
        )
        .select("left", "right")
    )
    self_pairs_df = blocks_df.filter("NOT core").selectExpr(
        "struct(*) AS left", "struct(*) AS right"
    )
    schema = "node bigint, other bigint, n_links bigint"
    return block_pairs_df.union(self_pairs_df).mapInArrow(compare_pairs, schema)


def _summarise_core_links(blocks_df: DataFrame, count_links: bool) -> DataFrame:
    """Summarise the links within each family's core, which need no comparison."""
    members_df = blocks_df.filter("core").select(
        "family", F.inline(F.arrays_zip("sets", "copies"))
    )
    if not count_links:
        return members_df.selectExpr("sets", "family", "NULL")
    totals_df = members_df.groupBy("family").agg(F.sum("copies").alias("total"))
    with_totals_df = splittable_join(members_df, totals_df, ["family"])
    return with_totals_df.selectExpr("sets", "family", "total - copies")


def _pack_blocks(blocks_df: DataFrame, join_key: str, struct_name: str) -> DataFrame:
    return blocks_df.select(
        F.col("block").alias(join_key), F.struct("*").alias(struct_name)
    )


def _concat_to_batch(
    chunks: Iterable[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Concatenate column chunks into one record batch. Yields nothing if there are no chunks."""
    if chunks := list(chunks):
        yield pa.record_batch(
            {
                name: np.concatenate([chunk[name] for chunk in chunks])
                for name in chunks[0]
            }
        )

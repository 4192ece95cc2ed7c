"""Exact Jaccard similarity self-join on word shingles, using pigeonhole signatures.

1. Deduplicate identical texts.
2. Index each shingle set by its `courtlake.llm.pigeonhole` signatures. Count the signatures across
   the corpus and use those counts to choose the cheapest lookups for each set.
3. Compare each set with the representative (most typical member) of every bucket it probes. This
   connects a cluster of near duplicates in linear time, regardless of its size.
4. Exhaustively compare, block by block, the buckets that still span multiple components.

This misses no connection between components and avoids enumerating the pairs within a cluster.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtlake.llm.arrays import run_start_mask, segment_sums
from courtlake.llm.batches import (
    add_batch_columns,
    arrow_schema,
    to_list_array,
    map_tasks,
    text_bytes,
    to_batch,
)
from courtlake.llm.corpus import Stage, select_texts, deduplicate_documents, workspace
from courtlake.llm.pigeonhole import BORROWED, REDUCED, Partitioning
from courtlake.llm.shingles import (
    hash_shingle_sets,
    prune_redundant_edges,
    find_similar_members,
)
from courtlake.operators.components import EDGES_PER_CHUNK, connected_components
from courtlake.operators.lookup import Lookup
from courtlake.runtime import checkpoint

SHINGLE_WORDS = 5
MIN_PERCENT = 80
# Approximate number of shingles on each side of a block comparison, in at most 512 documents.
SHINGLES_PER_BLOCK = 2**18

_DOCUMENTS_PER_BLOCK = 512


def near_duplicate_components(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster near duplicates and return each document's `doc_id`, `n_shingles` and `component_id`.

    `component_id` is the smallest `doc_id` in the connected component. Two documents share an edge
    if the Jaccard similarity of their shingle sets is at least `min_percent` percent.

    Shingles are the distinct runs of `width` words, with ASCII letters lowercased; a shorter text
    is a single shingle. A text that is null or has no words has an empty set and no edges, even to
    an identical text. Input rows are deduplicated with `deduplicate_documents`; other columns are
    ignored.
    """
    with workspace(docs.sparkSession) as stage:
        self_join = _SelfJoin(
            docs, width, Partitioning(min_percent), shingles_per_block, stage
        )
        return self_join.documents(self_join.components())


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and the mapping from documents to texts.

    Similarity is defined as in `near_duplicate_components`, and each text is identified by its
    smallest `doc_id`. The first DataFrame has `doc_id`, `other` (the larger ID) and `similarity`;
    the second has each document's `doc_id`, `n_shingles` and `text_id`. Unlike the component
    output, the number of pairs grows quadratically with the size of a near-duplicate cluster.
    """
    with workspace(docs.sparkSession) as stage:
        self_join = _SelfJoin(
            docs, width, Partitioning(min_percent), shingles_per_block, stage
        )
        pairs = checkpoint(self_join.pairs())
        empty_components = pairs.limit(0).selectExpr("doc_id", "other AS component_id")
        return pairs, self_join.documents(empty_components).withColumnRenamed(
            "component_id", "text_id"
        )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest ID in each `near_duplicate_components` cluster, unchanged."""
    duplicates = near_duplicate_components(docs, **options).filter(
        "doc_id != component_id"
    )
    return Lookup(duplicates.select("doc_id")).join(
        deduplicate_documents(docs), ["doc_id"], "left_anti"
    )


class _SelfJoin:
    """Similarity self-join over the staged distinct texts (`sets`) and their lookup `plans`."""

    def __init__(
        self,
        docs: DataFrame,
        width: int,
        partitioning: Partitioning,
        shingles_per_block: int,
        stage: Stage,
    ):
        self.width = width
        self.partitioning = partitioning
        self.shingles_per_block = shingles_per_block
        self.stage = stage
        digest = F.unhex(F.sha2("text", 256))
        self.texts = select_texts(deduplicate_documents(docs)).withColumn(
            "digest", digest
        )
        distinct_texts = self.texts.groupBy("digest").agg(
            F.expr("min(doc_id) AS doc_id"), F.expr("first(text) AS text")
        )
        self.sets = stage(
            add_batch_columns(
                distinct_texts,
                lambda batch: hash_shingle_sets(batch["text"], width)[1:],
                "n_shingles bigint",
            )
        )
        self.plans = stage(self._plan_lookups(stage(self._shared_entries())))

    def components(self) -> DataFrame:
        """Return the `doc_id` and `component_id` of every text that has an edge."""
        initial_components = self._connect(
            self._compare(*self._with_typical_members(self.plans))
        )
        remaining_edges = self._compare(
            *self._between_components(
                _with_component_ids(self.plans, initial_components)
            )
        )
        return self._connect(
            remaining_edges.drop("similarity").union(initial_components)
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs by treating each text as its own component."""
        singletons = self.plans.withColumn("component_id", F.col("doc_id"))
        edges = self._compare(*self._between_components(singletons), every_link=True)
        ordered_ids = (
            "least(doc_id, other) AS doc_id",
            "greatest(doc_id, other) AS other",
        )
        return (
            edges.filter("doc_id != other")
            .selectExpr(*ordered_ids, "similarity")
            .distinct()
        )

    def documents(self, components: DataFrame) -> DataFrame:
        """Return every document with the `n_shingles` and `component_id` of its text."""
        text_components = _with_component_ids(self.sets, components).select(
            "digest", "n_shingles", "component_id"
        )
        component_id = F.expr(
            "if(n_shingles > 0, component_id, doc_id) AS component_id"
        )
        joined = self.texts.join(text_components, "digest")
        return checkpoint(joined.select("doc_id", "n_shingles", component_id))

    def _shared_entries(self) -> DataFrame:
        """Return the index entries that can match another entry, with their signature counts."""
        width = self.width
        partitioning = self.partitioning

        def build_index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                hashes, sizes = hash_shingle_sets(batch["text"], width)
                for signatures, slots, row_indices in partitioning.entries(
                    hashes, sizes
                ):
                    yield signatures, slots, sizes[row_indices], batch["doc_id"].take(
                        row_indices
                    )

        entries = map_tasks(
            self.sets.select("doc_id", "text"),
            build_index_entries,
            "signature bigint, slot int, n_shingles int, doc_id bigint",
        )
        signature_counts = entries.groupBy("signature").agg(
            F.expr(f"count_if(slot & {REDUCED} = 0) AS wholes"),
            F.expr(f"count_if(slot & {REDUCED} > 0) AS reductions"),
        )
        shared_signatures = self.stage(
            signature_counts.filter("wholes > 0 AND wholes + reductions > 1")
        )
        return entries.join(shared_signatures, "signature")

    def _plan_lookups(self, entries: DataFrame) -> DataFrame:
        """List the buckets each document is indexed in (`member_of`) and probes (`looks_up`)."""
        partitioning = self.partitioning
        return map_tasks(
            entries.repartition("doc_id").sortWithinPartitions("doc_id"),
            lambda batches: (
                _plan(batch, partitioning)
                for batch in _align_batches_to_documents(batches)
            ),
            """doc_id bigint, n_shingles bigint, typicality double,
               member_of array<bigint>, looks_up array<bigint>""",
        )

    def _with_typical_members(self, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return single-document blocks of bucket representatives, and the probes against them."""
        representatives = self.stage(
            plans.selectExpr(
                "explode(member_of) AS bucket", "struct(typicality, doc_id) AS member"
            )
            .groupBy("bucket")
            .agg(F.expr("max(member).doc_id AS block"))
        )
        probes = self.stage(
            plans.selectExpr("explode(looks_up) AS bucket", "doc_id", "n_shingles")
            .join(representatives, "bucket")
            .filter("block != doc_id")
            .select("block", "doc_id", "n_shingles")
            .distinct()
        )
        return probes.selectExpr("block", "block AS doc_id").distinct(), probes

    def _between_components(self, plans: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return block members and probes that cover every cross-component candidate pair."""
        bucket_entries = plans.selectExpr(
            "posexplode(concat(member_of, looks_up)) AS (place, bucket)",
            "size(member_of) AS memberships",
            "doc_id",
            "n_shingles",
            "component_id",
        ).selectExpr(
            "* EXCEPT (place, memberships)", "place >= memberships AS is_lookup"
        )
        mixed_buckets = self.stage(
            bucket_entries.groupBy("bucket")
            .agg(
                F.expr("min(component_id) AS least"),
                F.expr(
                    "any(is_lookup) AND min(component_id) < max(component_id) AS is_mixed"
                ),
            )
            .filter("is_mixed")
        )
        bucket_entries = self.stage(bucket_entries.join(mixed_buckets, "bucket"))
        memberships = bucket_entries.filter("NOT is_lookup")
        lookups = bucket_entries.filter("is_lookup")
        members = self.stage(self._blocks(memberships))
        blocks = self.stage(
            memberships.join(members, "doc_id")
            .select("bucket", "family", "block")
            .distinct()
        )
        # Prune before joining to individual blocks: skip the block group of a document's own
        # component, and keep only one of the buckets that map to the same set of blocks.
        block_groups = self.stage(
            blocks.groupBy("bucket", "family").agg(F.expr("bit_xor(block) AS reach"))
        )
        probes = (
            lookups.join(block_groups, "bucket")
            .filter("NOT (family.is_component AND family.id = component_id)")
            .groupBy("doc_id", "n_shingles", "family", "reach")
            .agg(F.expr("min(bucket) AS bucket"))
            .join(blocks, ["bucket", "family"])
        )
        return members, self.stage(
            probes.select("block", "doc_id", "n_shingles").distinct()
        )

    def _blocks(self, memberships: DataFrame) -> DataFrame:
        """Assign each document to one `block` within its block group (`family`).

        A component larger than one block forms its own group. Other documents are grouped with
        their bucket neighbours, so that a single probe covers many candidates.
        """
        members = self.stage(
            memberships.groupBy("doc_id", "n_shingles", "component_id").agg(
                F.expr("min(least) AS neighbour")
            )
        )
        is_large_component = F.col("parts") > 1
        group_key = F.struct(
            is_large_component.alias("is_component"),
            F.when(is_large_component, F.col("component_id"))
            .otherwise(F.col("neighbour"))
            .alias("id"),
        )
        members = members.join(self._parts(members, "component_id"), "component_id")
        members = self.stage(
            members.select("doc_id", "n_shingles", group_key.alias("family"))
        )
        return members.join(self._parts(members, "family"), "family").select(
            "doc_id", "family", F.xxhash64("family", _doc_partition_id()).alias("block")
        )

    def _parts(self, docs: DataFrame, key: str) -> DataFrame:
        """Compute the number of block-sized partitions (`parts`) needed for each `key`."""
        weight = F.greatest(
            "n_shingles", F.lit(self.shingles_per_block // _DOCUMENTS_PER_BLOCK)
        )
        num_partitions = F.ceil(F.sum(weight) / self.shingles_per_block).alias("parts")
        return self.stage(docs.groupBy(key).agg(num_partitions))

    def _compare(
        self, members: DataFrame, probes: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Return the verified edges between probes and block members.

        A block with many probes is replicated across partitions of those probes.
        """
        width = self.width
        min_percent = self.partitioning.percent
        schema = "doc_id bigint, other bigint, similarity double"
        fields = arrow_schema(schema)

        def compare_block(block: pa.Table) -> pa.Table:
            (block,) = block.sort_by("is_visitor").combine_chunks().to_batches()
            doc_ids = block["doc_id"].to_numpy()
            num_members = block["is_visitor"].false_count
            matches = find_similar_members(
                block["text"], num_members, width, min_percent
            )
            member_indices, similarities = zip(
                *(
                    matches
                    if every_link
                    else prune_redundant_edges(matches, num_members)
                )
            )
            probe_ids = np.repeat(
                doc_ids[num_members:], [len(indices) for indices in member_indices]
            )
            edges = (
                probe_ids,
                doc_ids[np.concatenate(member_indices)],
                np.concatenate(similarities),
            )
            return pa.table(to_batch(edges, fields))

        block_assignments = members.selectExpr(
            "block", "doc_id", "false AS is_visitor"
        ).union(probes.selectExpr("block", "doc_id", "true"))
        partition_ids = F.when(F.col("is_visitor"), F.array(_doc_partition_id()))
        return (
            block_assignments.join(self._parts(probes, "block"), "block")
            .withColumn(
                "part",
                F.explode(partition_ids.otherwise(F.expr("sequence(0L, parts - 1)"))),
            )
            .join(self.sets, "doc_id")
            .select("block", "part", "is_visitor", "doc_id", text_bytes())
            .groupBy("block", "part")
            .applyInArrow(compare_block, schema)
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        edges = self.stage(edges.select("doc_id", "other"))
        # Graph contraction works best on full chunks, but comparisons leave sparse partitions.
        chunks = edges.repartition(max(ceil(edges.count() / EDGES_PER_CHUNK), 1))
        return self.stage(connected_components(chunks).toDF("doc_id", "component_id"))


def _doc_partition_id() -> Column:
    return F.pmod(F.xxhash64("doc_id"), "parts")


def _with_component_ids(docs: DataFrame, components: DataFrame) -> DataFrame:
    joined = docs.join(components, "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _align_batches_to_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `doc_id` so that no document is split across batches."""
    pending = []
    for batch in batches:
        doc_ids = batch["doc_id"].to_numpy()
        if last_doc_start := np.searchsorted(doc_ids, doc_ids[-1]):
            yield pa.concat_batches([*pending, batch[:last_doc_start]])
            pending = []
        pending.append(batch[last_doc_start:])
    if pending:
        yield pa.concat_batches(pending)


def _plan(entries: pa.RecordBatch, partitioning: Partitioning) -> tuple:
    """Build the lookup plan for each document in a batch of index entries.

    The bucket key is the signature for whole subsets and its bitwise complement for reduced ones.
    """
    entries = entries.take(np.lexsort((entries["slot"], entries["doc_id"])))
    signatures, doc_ids, sizes, slots, whole_counts, reduced_counts = (
        entries[name].to_numpy()
        for name in (
            "signature",
            "doc_id",
            "n_shingles",
            "slot",
            "wholes",
            "reductions",
        )
    )
    sizes = sizes.astype(np.int64)
    doc_starts = np.flatnonzero(run_start_mask(doc_ids))
    offsets = np.append(doc_starts, len(doc_ids))
    lookup_mask = np.stack(
        partitioning.allocate(doc_ids, sizes, slots, whole_counts, reduced_counts),
        axis=1,
    )
    lookup_buckets = np.stack([signatures, ~signatures], axis=1)[lookup_mask]
    member_buckets = np.where(slots & REDUCED, ~signatures, signatures)
    typicality = np.add.reduceat(
        np.log(whole_counts) * (slots & (REDUCED | BORROWED) == 0), doc_starts
    )
    return (
        doc_ids[doc_starts],
        sizes[doc_starts],
        typicality,
        to_list_array(member_buckets, np.diff(offsets)),
        to_list_array(lookup_buckets, segment_sums(lookup_mask.sum(axis=1), offsets)),
    )

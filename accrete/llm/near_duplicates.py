"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Candidates come from the pigeonhole filter described in ``segments``. The join has six steps.

1. Screen. Shuffle the segment signatures of all documents. Prune those with more unshared segments
   than the similarity threshold allows, as they cannot match. This eliminates most of a corpus.
2. Deduplicate. Collapse identical remaining texts into one node, so each is processed only once.
3. Allocate. Count the other nodes that share each segment, and choose each node's probe levels.
4. Block. Cluster nodes that probe the same posting lists, and split clusters into bounded blocks.
   Nodes close enough to the cluster centre form its core and need no pairwise comparison.
   Unless links are counted, expand and merge the cores using a few comparisons per block.
5. Probe. Join the probes to the index at block level, treating each core as a single unit.
   Near-duplicates therefore produce candidate block pairs, never document pairs.
6. Verify. Each task compares a block with a bounded bucket of candidate blocks on the actual words,
   and emits link counts and a spanning forest, from which connected components are computed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from accrete.llm.batches import (
    limit_arrow_batch_size,
    offsets,
    parent_indices,
    pack,
    slice_record_batches,
    sliced_udf,
    to_batch,
    unpack,
)
from accrete.llm.columns import unwrap_columns, sanitize_text, wrap_columns
from accrete.llm.screening import screen_candidates
from accrete.llm.segments import Segments
from accrete.llm.shingles import (
    Shingles,
    count_pairwise_intersections,
    intersection_and_union_sizes,
)
from accrete.operators.components import connected_components
from accrete.operators.skew import with_group_aggregates
from accrete.sources.folders import Materializer, materialize, scratch, transient

# Added to a node's shingle count to get its weight, so the node count per block is also bounded.
_NODE_WEIGHT = 400
# Below this cluster size, comparing all pairs is cheaper than expanding the core first.
_CROWD_NODES = 16

_ALLOCATED_SCHEMA = """node long, text string, copies long, weight long, unshared double, leader long,
    levels binary"""
_MARKED_SCHEMA = "node long, copies long, weight long, leader long, in_core boolean"
_VERIFIED_SCHEMA = "node long, root long, n_links long"


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity >= ``similarity`` percent.

    Each shingle is ``shingle_words`` words long. Only ``doc_id`` and ``text`` are read, so other
    columns may have any name. Null, empty and blank texts have no shingles and never match. Texts
    are never truncated. ``block_shingles`` sets the size of the blocks that a task compares and
    does not affect the result.
    """

    shingle_words: int = 5
    similarity: int = 75
    block_shingles: int = 500_000

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.similarity <= 100:
            raise ValueError(
                "A shingle has at least one word, and a similarity is 1 to 100"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component. Repeated rows are treated
        like any other duplicate. Rows with a null id are matched but never supply the component
        id. Empty input produces empty output.
        """
        linked = self._linked(documents, count_links=False)
        return linked.select("doc_id", "n_shingles", "component_id")

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return ``components`` plus ``n_links``, the number of other rows linked directly.

        Counting also compares texts already known to be connected, so the cost is quadratic in the
        size of a loose cluster of near-duplicates.
        """
        linked = self._linked(documents, count_links=True)
        return linked.select("doc_id", "n_shingles", "component_id", "n_links")

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        Null ids sort last, and ties are broken by the smaller text hash. Among rows with the same
        id and text, the other columns determine which one is kept.
        """
        linked = self._linked(documents, count_links=False)
        keep_keys = linked.where("is_first").select(_document_key("text_key"))
        other_columns = col("row").dropFields("text").cast("string")
        row_num = row_number().over(
            Window.partitionBy("identity").orderBy(other_columns)
        )
        df = wrap_columns(documents, identity=_document_key(_text_key())).withColumn(
            "place", row_num
        )
        return unwrap_columns(
            df.where("place = 1").join(keep_keys, "identity", "left_semi")
        )

    def _linked(self, documents: DataFrame, count_links: bool) -> DataFrame:
        texts = documents.select(
            col("doc_id").cast("long").alias("doc_id"),
            sanitize_text("text").alias("text"),
            _text_key().alias("text_key"),
        )
        limit_arrow_batch_size(documents.sparkSession)
        screened = screen_candidates(texts, self._cutter())
        with scratch(documents.sparkSession) as store:
            nodes = store(_deduplicate_texts(texts, screened.where("may_link")))
            allocated = store(self._allocate(nodes, store))
            if count_links:
                # Triangle inequality: texts within half the distance threshold of a centre all link.
                marked = store(self._with_cores(allocated, (100 + self.similarity) / 2))
            else:
                marked = store(self._with_cores(allocated, self.similarity))
                marked = self._grow_cores(marked, allocated, store)
            members = store(_with_texts(self._in_blocks(marked), allocated))
            core_links = members.where("in_core").selectExpr(
                "node", "root", "all_copies - copies"
            )
            links = store(
                self._verify(members, store(self._unit_pairs(members))).union(
                    core_links
                )
            )
            link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
            components = connected_components(
                nodes.drop("text").join(link_counts, "node", "left"),
                links.select(col("node").alias("source"), col("root").alias("target")),
                "node",
                first=F.min(struct(isnull("doc_id"), "doc_id", "text_key")),
            )
            components = materialize(
                components.select("text_key", "copies", "n_links", "first")
            )

        is_singleton = isnull("first")
        is_first = expr("first.doc_id <=> doc_id AND first.text_key = text_key")
        return screened.join(components, "text_key", "left").select(
            "doc_id",
            "text_key",
            "n_shingles",
            coalesce("first.doc_id", "doc_id").alias("component_id"),
            expr("coalesce(copies - 1, 0) + coalesce(n_links, 0)").alias("n_links"),
            (is_singleton | is_first).alias("is_first"),
        )

    def _cutter(self) -> Callable[[pa.Array], Segments]:
        width = self.shingle_words
        similarity = self.similarity
        return lambda texts: Segments(Shingles(texts, width), similarity)

    def _allocate(self, nodes: DataFrame, store: Materializer) -> DataFrame:
        """Assign probe ``levels`` to each node and drop the nodes that cannot have a match.

        ``leader`` is the smallest node id in any posting list that a node probes, so
        near-duplicates share the same leader.
        """
        segmenter = self._cutter()

        def compute_signatures(texts: pa.Array) -> pa.Array:
            segments = segmenter(texts)
            non_empty = segments.sizes > 0
            bounds = offsets(segments.per_text(non_empty))
            return pa.ListArray.from_arrays(
                bounds, segments.signatures[non_empty].view(np.int64)
            )

        def allocate_levels(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_record_batches(batches, "text"):
                yield _allocate_slice(batch, segmenter(batch["text"]))

        signatures = posexplode(sliced_udf(compute_signatures, "array<long>")("text"))
        postings = nodes.select("node", signatures.alias("place", "signature"))
        signature_stats = postings.groupBy("signature").agg(
            (count("*") - 1).alias("others"), F.min("node").alias("leader")
        )
        shared_segments = store(
            postings.join(store(signature_stats.where("others > 0")), "signature")
            .repartition("node")
            .groupBy("node")
            .agg(collect_list(struct("place", "others", "leader")).alias("shared"))
        )
        df = nodes.select("node", "text", "copies").join(
            shared_segments, "node", "left"
        )
        return df.mapInArrow(allocate_levels, _ALLOCATED_SCHEMA)

    def _with_cores(self, allocated: DataFrame, core_similarity: float) -> DataFrame:
        """Flag nodes as ``in_core`` if they meet ``core_similarity`` with their cluster centre.

        The centre is the node with the fewest unshared segments.
        """
        width = self.shingle_words

        def mark_core_nodes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_record_batches(batches, "text"):
                overlap, union = intersection_and_union_sizes(
                    batch["text"], batch["centre"], width
                )
                in_core = pa.array(100 * overlap >= core_similarity * union)
                yield batch.drop_columns(["text", "centre"]).append_column(
                    "in_core", in_core
                )

        centre = min_by("text", struct("unshared", "node"))
        clusters = with_group_aggregates(allocated, ["leader"], centre=centre)
        centre_pairs = clusters.select(
            "node", "copies", "weight", "leader", "text", "centre"
        )
        return centre_pairs.mapInArrow(mark_core_nodes, _MARKED_SCHEMA)

    def _grow_cores(
        self, marked: DataFrame, allocated: DataFrame, store: Materializer
    ) -> DataFrame:
        """Merge each large group of nodes found to be connected into a single core.

        A block is a random sample of its cluster, so a high-degree node links into any block. Each
        cluster uses one core block and one non-core block as hubs. Its other non-core blocks are
        compared only with these, and hubs with matching probes are compared to merge clusters.
        Anything left unconnected is fully verified afterwards, so no link is missed.
        """
        clusters = with_group_aggregates(
            marked, ["leader"], size=count("*"), total=F.sum("weight")
        )
        clusters = clusters.where(col("size") >= _CROWD_NODES)
        if clusters.where(col("total") > self.block_shingles).isEmpty():
            return marked

        blocks = store(self._in_blocks(clusters).withColumn("unit", col("block")))
        members = store(_with_texts(blocks, allocated))
        hubs = (
            blocks.groupBy("leader", "in_core")
            .agg(F.min("unit").alias("hub"))
            .drop("in_core")
        )
        is_hub = col("unit") == col("hub")
        non_core_units = blocks.where("NOT in_core").select("leader", "unit").distinct()
        spokes = non_core_units.join(hubs.select("hub"), is_hub, "left_anti").join(
            hubs, "leader"
        )
        hub_pairs = self._unit_pairs(
            members.join(hubs.select("hub"), is_hub, "left_semi")
        )
        verified = self._verify(
            members, store(hub_pairs.union(spokes.select("unit", "hub")))
        )
        links = verified.drop("n_links").union(
            blocks.where("in_core").select("node", "root")
        )
        with transient(marked.sparkSession):
            # Node ids start at 0, so a negative leader cannot collide with another cluster's.
            components = connected_components(
                blocks.select("node"),
                links.toDF("source", "target"),
                "node",
                core=-1 - F.min("node"),
                size=count("*"),
            )
            cores = components.where(col("size") >= _CROWD_NODES)
            expanded = marked.join(cores, "node", "left").withColumns(
                {
                    "leader": coalesce("core", "leader"),
                    "in_core": col("in_core") | isnotnull("core"),
                }
            )
            return store(expanded.select(*marked.columns))

    def _in_blocks(self, nodes: DataFrame) -> DataFrame:
        """Assign each node a ``block`` and a ``unit``: its core if it has one, else its block."""
        clusters = with_group_aggregates(
            nodes,
            ["leader", "in_core"],
            load=F.sum("weight"),
            root=F.min("node"),
            all_copies=F.sum("copies"),
        )
        blocks = clusters.withColumn(
            "block", xxhash64("root", self._share("node", "load"))
        )
        return blocks.withColumn("unit", expr("if(in_core, root, block)"))

    def _share(self, key_col: str, load_col: str) -> Column:
        """Hash keys into enough buckets that the average load is at most ``block_shingles``."""
        return pmod(xxhash64(key_col), ceil(col(load_col) / self.block_shingles))

    def _unit_pairs(self, members: DataFrame) -> DataFrame:
        """Return the unit pairs where a probe key of one matches an index key of the other."""
        segmenter = self._cutter()

        def build_keys(
            key_fn: Callable[[Segments, pa.Array], tuple], unit_col: str
        ) -> DataFrame:
            def extract_keys(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in slice_record_batches(batches, "text"):
                    text_indices, keys = key_fn(
                        segmenter(batch["text"]), batch["levels"]
                    )
                    key_table = pa.table(
                        {"key": keys, unit_col: batch["unit"].take(text_indices)}
                    )
                    grouped = key_table.group_by(
                        key_table.column_names, use_threads=False
                    )
                    yield from grouped.aggregate([]).to_batches()

            df = members.select("unit", "text", "levels")
            return df.mapInArrow(extract_keys, f"key long, {unit_col} long")

        index = build_keys(lambda segs, _: segs.postings(), "indexed")
        probes = build_keys(
            lambda segs, levels: segs.probes(unpack(levels, "u1")[0]), "probing"
        )
        pair = (least("probing", "indexed"), greatest("probing", "indexed"))
        return (
            probes.distinct()
            .join(index, "key")
            .select(*pair)
            .toDF("low", "high")
            .distinct()
        )

    def _verify(self, members: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify candidate block pairs, grouped by the larger block of each pair (the anchor).

        An anchor is shuffled once per bucket of its partner blocks.
        """
        loads = members.groupBy("unit", "block", "in_core").agg(
            F.sum("weight").alias("load")
        )
        for side, unit_col in (("one", "low"), ("other", "high")):
            blocks = loads.selectExpr(
                "unit", "in_core", f"struct(load, block) AS {side}"
            )
            join_condition = expr(f"unit = {unit_col} AND NOT (in_core AND low = high)")
            pairs = pairs.join(blocks, join_condition).drop("unit", "in_core")
        partners = pairs.select(
            greatest("one", "other")["block"].alias("anchor"),
            least("one", "other").alias("it"),
        ).select("anchor", "it.*")
        partners = with_group_aggregates(partners, ["anchor"], total=F.sum("load"))
        task_blocks = (
            partners.select(
                "anchor",
                self._share("block", "total").alias("share"),
                col("block").alias("partner"),
                explode(array("anchor", "block")).alias("block"),
            )
            .groupBy("anchor", "share", "block")
            .agg(bool_or(col("block") == col("partner")).alias("is_partner"))
        )
        width = self.shingle_words
        threshold = self.similarity

        def verify_group(table: pa.Table) -> pa.Table:
            return _verify_blocks(
                table, Shingles(table["text"].combine_chunks(), width), threshold
            )

        return (
            members.select("block", "node", "copies", "text")
            .join(task_blocks, "block")
            .groupBy("anchor", "share")
            .applyInArrow(verify_group, _VERIFIED_SCHEMA)
        )


def _text_key() -> Column:
    return unhex(sha2(coalesce("text", lit("")), 256))


def _document_key(text_key: Column | str) -> Column:
    key = struct(col("doc_id").cast("long"), text_key)
    return key.cast("struct<doc_id: long, text_key: binary>").alias("identity")


def _deduplicate_texts(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct candidate text, with its minimum id and ``copies`` count."""
    distinct_texts = candidates.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )
    return (
        texts.select(_document_key("text_key"), "text")
        .join(distinct_texts.select(_document_key("text_key"), "copies"), "identity")
        .select("identity.*", "copies", "text")
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )


def _with_texts(blocks: DataFrame, allocated: DataFrame) -> DataFrame:
    """Join ``text`` and ``levels`` onto the nodes and repartition to co-locate each block."""
    members = blocks.join(allocated.select("node", "text", "levels"), "node")
    return members.repartition("block").sortWithinPartitions("unit")


def _allocate_slice(batch: pa.RecordBatch, segments: Segments) -> pa.RecordBatch:
    shared = batch["shared"].flatten()
    text_idx = parent_indices(batch["shared"].value_lengths().fill_null(0).to_numpy())
    non_empty = np.flatnonzero(segments.sizes)
    seg_idx = non_empty[
        offsets(segments.per_text(non_empty))[text_idx]
        + shared.field("place").to_numpy()
    ]
    n_others = np.zeros(len(segments.sizes), np.int64)
    n_others[seg_idx] = shared.field("others").to_numpy()
    levels = segments.allocate(n_others)

    leaders = batch["node"].to_numpy().copy()
    is_probed = levels[seg_idx] > 0
    np.minimum.at(
        leaders, text_idx[is_probed], shared.field("leader").to_numpy()[is_probed]
    )
    unshared = np.bincount(
        segments.entry[non_empty], n_others[non_empty] == 0, len(segments.text)
    )
    allocated = to_batch(
        _ALLOCATED_SCHEMA,
        node=batch["node"],
        text=batch["text"],
        copies=batch["copies"],
        weight=segments.set_sizes + _NODE_WEIGHT,
        unshared=unshared[segments.depth == 0],
        leader=leaders,
        levels=pack(levels, segments.per_text()),
    )
    return allocated.take(np.unique(segments.text[unshared <= segments.tolerance()]))


def _verify_blocks(table: pa.Table, shingles: Shingles, threshold: int) -> pa.Table:
    """Return nodes with a link between the anchor block and a partner (possibly the anchor)."""
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    in_anchor = table["block"].to_numpy() == table["anchor"].to_numpy()
    left = np.flatnonzero(in_anchor)
    right = np.flatnonzero(table["is_partner"].to_numpy())
    sizes, overlap = count_pairwise_intersections(shingles, left, right)
    union = sizes[left, None] + sizes[right] - overlap
    adjacency = np.zeros((len(nodes), len(nodes)), bool)
    adjacency[left[:, None], right] = (100 * overlap >= threshold * union) & (
        left[:, None] != right
    )
    adjacency |= adjacency.T

    n_links = np.sum(np.broadcast_to(copies, adjacency.shape), axis=1, where=adjacency)
    roots = _find_component_roots(adjacency, nodes)
    return pa.table({"node": nodes, "root": roots, "n_links": n_links}).filter(
        n_links > 0
    )


def _find_component_roots(adjacency: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = nodes.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.arange(len(nodes)) == unvisited.argmax()
        visited = frontier.copy()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~visited
            visited |= frontier
        roots[visited] = nodes[visited].min()
        unvisited &= ~visited
    return roots

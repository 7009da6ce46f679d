"""Near-duplicate detection using an exact Jaccard self-join on word shingles.

1. Documents with identical shingle sets are deduplicated into one *set*.
2. Each set emits signatures, and similar sets share at least one (:mod:`signatures`). The lowest
   set id for a signature is its *leader*, and sets with the same leader form a candidate *bucket*
   (``_circles``).
3. A task joins a bucket using an R-tree of count vectors and verifies the candidate pairs against
   the actual words (:mod:`count_tree`).
4. A large bucket is split into blocks, which are first joined independently. This connects the
   dominant cluster of near-duplicates (the ``crowd`` column). Only sets outside that cluster are
   then joined across blocks, and only against sets with few enough unique shingles.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillroll.functions.expressions import named_columns, struct
from tillroll.llm.arrays import unflatten_bytes, flatten_bytes, parent_indices
from tillroll.llm.components import label_components
from tillroll.llm.corpus import Materializer, join_results, row_key, scratch, store
from tillroll.llm.count_tree import CountTree
from tillroll.llm.shingles import hash_shingles, encode_shingles
from tillroll.llm.signatures import (
    SKETCH_SLOTS,
    compute_frequency_scores,
    group_members,
    compute_prefix_signatures,
)
from tillroll.llm.tasks import (
    ColumnArrays,
    map_groups,
    map_slices,
    with_computed_columns,
)

# Fixed per-set overhead, added to the shingle count when sizing blocks.
_SET_WEIGHT = 1000
_SKETCH_STRIPES = 1024


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if their sets of ``width``-word shingles meet the Jaccard ``threshold``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``width``
    words is one shingle. ``block_shingles`` limits the work per task and never affects results.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10_000)


def group_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Label every row with its connected component in the similarity graph.

    Adds these columns, replacing any with the same name:

    - ``n_shingles``: the size of the document's shingle set;
    - ``component_id``: the minimum ``doc_id`` in the component;
    - ``component_size``: the number of rows in the component.

    A text that is null or has no words has an empty set and matches nothing. Duplicate rows share
    a component. A null ``doc_id`` sorts last, and sharing a ``doc_id`` does not make rows match.
    """
    return join_results(docs, _groups(docs, similarity).drop("least"), row_key())


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each :func:`group_near_duplicates` component."""
    retained_keys = _groups(docs, similarity).filter("least").select("key")
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return keyed_docs.join(retained_keys, "key").dropDuplicates(["key"]).select("row.*")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    A set is identified by its minimum ``doc_id``. Pairs have ``left_id``, the greater ``right_id``
    and ``jaccard``; the mapping has ``doc_id`` and ``set_id``. Documents with no words are excluded
    from both. A cluster of near-duplicates produces a quadratic number of pairs, which
    :func:`group_near_duplicates` avoids enumerating.
    """
    with scratch(docs.sparkSession) as materialize:
        self_join = _SelfJoin(docs, similarity, materialize)
        sets, edges = self_join.sets.filter("n_shingles > 0"), self_join.all_links()
        for side in "ab":
            endpoints = sets.select("set_id", "doc_id", "n_shingles")
            edges = edges.join(endpoints.toDF(side, f"{side}_id", f"{side}_size"), side)
        pair_cols = named_columns(
            left_id="least(a_id, b_id)",
            right_id="greatest(a_id, b_id)",
            jaccard="overlap / (a_size + b_size - overlap)",
        )
        members = self_join.documents.join(
            sets.select("digest", *named_columns(set_id="doc_id")), "digest"
        )
        return store(edges.select(*pair_cols)), store(
            members.select("doc_id", "set_id")
        )


def _groups(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return the component of each row ``key``, with ``least`` flagging its representative row."""
    with scratch(docs.sparkSession) as materialize:
        self_join = _SelfJoin(docs, similarity, materialize)
        labels = self_join.connect().toDF("set_id", "label")
        labelled_sets = materialize(
            self_join.sets.select("digest", "set_id").join(labels, "set_id", "left")
        )
        component_expr = (
            "if(n_shingles = 0, key, binary(string(coalesce(label, set_id))))"
        )
        members = self_join.documents.join(labelled_sets, "digest")
        members = materialize(
            members.select(
                "key", "doc_id", "n_shingles", *named_columns(component=component_expr)
            )
        )
        components = members.groupBy("component").agg(
            *named_columns(
                first="min(struct(doc_id IS NULL, doc_id, key))", size="count(*)"
            )
        )
        output_cols = named_columns(
            component_id="first.doc_id", component_size="size", least="key = first.key"
        )
        results = members.join(materialize(components), "component").select(
            "key", "n_shingles", *output_cols
        )
        return store(results.dropDuplicates(["key"]))


class _SelfJoin:
    """A similarity self-join and its materialized intermediate results.

    Wherever a join key may be skewed, both sides are materialized so that adaptive query execution
    can split the skewed partitions.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilaritySettings, materialize: Materializer
    ):
        self._similarity = similarity
        self._stash = materialize
        texts = docs.select(row_key().alias("key"), "doc_id", "text")
        self.documents = self._stash(_with_signatures(texts, similarity).drop("text"))
        distinct_sets = self.documents.groupBy("digest", "n_shingles").agg(
            *named_columns(
                doc_id="min(doc_id)", key="first(key)", signatures="first(signatures)"
            )
        )
        self.sets = self._stash(
            distinct_sets.withColumn("set_id", F.monotonically_increasing_id())
        )
        self._circles = self._form_circles()
        candidates = self.sets.select("key", "set_id").join(
            self._circles, "set_id", "left_semi"
        )
        self._texts = self._stash(
            texts.join(candidates, "key")
            .dropDuplicates(["key"])
            .select("set_id", "text")
        )

    def connect(self) -> DataFrame:
        """Return the ``node`` id and connected component ``label`` of each set with a match."""
        labels = label_components(self._join_within_blocks(spanning=True), self._stash)
        large_buckets = self._circles.filter("blocks > 1")
        if large_buckets.isEmpty():
            return labels
        states = self._compactness(large_buckets).join(
            labels.toDF("set_id", "label"), "set_id", "left"
        )
        states = states.withColumn("label", F.coalesce("label", "set_id"))
        members = self._stash(large_buckets.join(states, "set_id"))
        clusters = members.groupBy("leader", "label").agg(
            *named_columns(weight="sum(weight)")
        )
        dominant_clusters = self._stash(
            clusters.groupBy("leader").agg(
                *named_columns(crowd="max_by(label, weight)")
            )
        )
        # Any missing edge has an endpoint outside the dominant cluster, and a compact endpoint.
        edges = self._join_across_blocks(
            members.join(dominant_clusters, "leader"),
            [
                ("compact", "label <> crowd"),
                ("compact AND label <> crowd", "NOT compact AND label = crowd"),
            ],
            spanning=True,
        )
        return label_components(edges.select("a", "b").union(labels), self._stash)

    def all_links(self) -> DataFrame:
        """Return every matching pair of sets as ``a``, ``b`` and ``overlap``, with ``a < b``."""
        large_buckets = self._circles.filter("blocks > 1").withColumn(
            "label", F.col("set_id")
        )
        members = large_buckets.join(self._compactness(large_buckets), "set_id")
        cross_block_edges = self._join_across_blocks(
            members, [("compact", "true")], spanning=False
        )
        return (
            self._join_within_blocks(spanning=False).union(cross_block_edges).distinct()
        )

    def _compactness(self, members: DataFrame) -> DataFrame:
        """Flag a member as ``compact`` if it shares enough shingles to match a set of equal size.

        The smaller set of a matching pair is always compact. Pages that add a tenth of unique
        content to a common template are not, so they are not compared with each other, however
        many there are.
        """
        texts = self._texts.join(members, "set_id", "left_semi")
        explode_fn = partial(_explode_shingles, self._similarity.width)
        unshared_counts = (
            map_slices(texts, "text", explode_fn, "set_id bigint, shingle bigint")
            .groupBy("shingle")
            .agg(*named_columns(set_id="min(set_id)", sets="count(*)"))
            .filter("sets = 1")
            .groupBy("set_id")
            .agg(*named_columns(unshared="count(*)"))
        )
        numerator, denominator = self._similarity.ratio.as_integer_ratio()
        compact_expr = f"{denominator} * (n_shingles - unshared) >= {numerator} * (n_shingles + unshared)"
        sizes = self.sets.join(members, "set_id", "left_semi").join(
            unshared_counts, "set_id", "left"
        )
        return sizes.select(
            "set_id", *named_columns(compact=f"coalesce({compact_expr}, true)")
        )

    def _form_circles(self) -> DataFrame:
        """Return each bucket member's ``leader``, ``set_id``, ``weight`` and number of ``blocks``."""
        signatures = self.sets.select(
            "set_id", F.explode("signatures").alias("signature")
        )
        leaders = signatures.groupBy("signature").agg(
            *named_columns(leader="min(set_id)", sets="count(*)")
        )
        leaders = self._stash(leaders.filter("sets > 1").drop("sets"))
        # Cap the weight so that a block always fits two sets, however large they are.
        weight_expr = f"least(n_shingles + {_SET_WEIGHT}, {self._similarity.block_shingles // 2:d})"
        weights = self.sets.select("set_id", *named_columns(weight=weight_expr))
        members = (
            signatures.join(leaders, "signature").select("leader", "set_id").distinct()
        )
        members = self._stash(members.join(weights, "set_id"))
        block_counts = members.groupBy("leader").agg(
            *named_columns(blocks=self._blocks_for("sum(weight)"))
        )
        return self._stash(members.join(self._stash(block_counts), "leader"))

    def _blocks_for(self, weight: str) -> str:
        return f"ceil(({weight}) / {self._similarity.block_shingles:d})"

    def _join_within_blocks(self, spanning: bool) -> DataFrame:
        """Self-join each block, replicating the leader to all its blocks to connect their clusters."""
        hashed_block = "array(pmod(xxhash64(leader, set_id), blocks))"
        block_expr = (
            f"explode(if(set_id = leader, sequence(0, blocks - 1), {hashed_block}))"
        )
        cell_cols = named_columns(
            grid="0",
            block=block_expr,
            row="0L",
            label="set_id",
            indexed="true",
            asks="true",
        )
        return self._join(
            self._circles.select("leader", "set_id", *cell_cols), spanning
        )

    def _join_across_blocks(
        self, members: DataFrame, predicates: list[tuple[str, str]], spanning: bool
    ) -> DataFrame:
        """Join the members of each bucket once per pair of (build, probe) predicates.

        Each pair defines a grid: the indexed build side is hash-partitioned into blocks and the
        probe side into rows, and every block is joined with every row in a separate cell.
        """
        roles = (
            struct(grid=n, indexes=build, seeks=probe)
            for n, (build, probe) in enumerate(predicates)
        )
        member_cols = ("leader", "set_id", "label", "weight")
        members = self._stash(
            members.selectExpr(*member_cols, f"inline(array({', '.join(roles)}))")
        )
        grid_shapes = members.groupBy("leader", "grid").agg(
            *named_columns(
                blocks=self._blocks_for("sum(weight) FILTER (WHERE indexes)"),
                rows=self._blocks_for("sum(weight) FILTER (WHERE seeks)"),
            )
        )
        members = members.join(self._stash(grid_shapes.dropna()), ["leader", "grid"])
        hashed_block, hashed_row = (
            f"pmod(xxhash64(leader, set_id), {dim})" for dim in ("blocks", "rows")
        )
        all_blocks, all_rows = (
            f"explode(sequence(0, {dim} - 1))" for dim in ("blocks", "rows")
        )
        build_cols = named_columns(
            block=hashed_block, row=all_rows, indexed="true", asks="false"
        )
        probe_cols = named_columns(
            block=all_blocks, row=hashed_row, indexed="false", asks="true"
        )
        cells = members.filter("indexes").select(*member_cols, "grid", *build_cols)
        cells = cells.union(
            members.filter("seeks").select(*member_cols, "grid", *probe_cols)
        )
        return self._join(cells, spanning)

    def _join(self, cells: DataFrame, spanning: bool) -> DataFrame:
        return map_groups(
            cells.join(self._texts, "set_id"),
            ["leader", "grid", "block", "row"],
            partial(_join_cell, self._similarity, spanning),
            "a bigint, b bigint, overlap bigint",
        )


def _with_signatures(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Add the size, digest and prefix signatures of each text's shingle set."""
    broadcast_scores = texts.sparkSession.sparkContext.broadcast(
        compute_frequency_scores(_build_sketch(texts, similarity))
    )

    def compute_signature_columns(batch: pa.Array) -> ColumnArrays:
        sets = hash_shingles(batch, similarity.width)
        signatures, offsets = compute_prefix_signatures(
            sets, similarity.ratio, broadcast_scores.value
        )
        digests = [xxh3_128_digest(sets[i]) for i in range(len(batch))]
        return sets.sizes, digests, pa.ListArray.from_arrays(offsets, signatures)

    schema = "n_shingles bigint, digest binary, signatures array<bigint>"
    return with_computed_columns(texts, "text", compute_signature_columns, schema)


def _build_sketch(texts: DataFrame, similarity: SimilaritySettings) -> np.ndarray:
    """Build a fixed-size frequency sketch of the non-empty shingle groups in the corpus."""

    def count_slots(batches: Iterable[pa.RecordBatch]) -> Iterator[ColumnArrays]:
        counts = np.zeros(SKETCH_SLOTS, np.int64)
        for batch in batches:
            sets = hash_shingles(batch["text"], similarity.width)
            groups = group_members(sets, similarity.ratio)
            np.add.at(counts, groups.slots()[groups.fills > 0], 1)
        yield _split_into_stripes(counts)

    schema = "stripe int, counts binary"
    partial_counts = map_slices(
        texts.select("text"), "text", count_slots, schema
    ).repartition("stripe")
    merged = map_slices(
        partial_counts,
        "counts",
        lambda batches: [_split_into_stripes(_sum_stripes(batches))],
        schema,
    )
    return _sum_stripes(merged.toArrow().to_batches())


def _split_into_stripes(counts: np.ndarray) -> ColumnArrays:
    stripes = counts.reshape(_SKETCH_STRIPES, -1).view(np.uint8)
    nonzero_ids = np.flatnonzero(stripes.any(axis=1))
    return nonzero_ids, unflatten_bytes(
        stripes[nonzero_ids].ravel(), np.arange(len(nonzero_ids) + 1) * stripes.shape[1]
    )


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
    counts = np.zeros((_SKETCH_STRIPES, SKETCH_SLOTS // _SKETCH_STRIPES), np.int64)
    for batch in batches:
        stripes = (
            flatten_bytes(batch["counts"])[0]
            .view(np.int64)
            .reshape(-1, counts.shape[1])
        )
        np.add.at(counts, batch["stripe"].to_numpy(), stripes)
    return counts.ravel()


def _explode_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[ColumnArrays]:
    for batch in batches:
        sets = hash_shingles(batch["text"], width)
        yield batch["set_id"].take(parent_indices(sets.sizes)), sets.members.view(
            np.int64
        )


def _join_cell(
    similarity: SimilaritySettings, spanning: bool, cell: pa.Table
) -> ColumnArrays:
    """Return the edges between a cell's build-side and probe-side sets.

    If ``spanning`` is true, return only enough edges to preserve connectivity.
    """
    build_indices, probe_indices = (
        np.flatnonzero(cell[role].to_numpy()) for role in ("indexed", "asks")
    )
    matches = []
    if len(build_indices) and len(probe_indices):
        sets = encode_shingles(cell["text"].combine_chunks(), similarity.width)
        labels = cell["label"].to_numpy().copy() if spanning else None
        matches = list(
            CountTree(sets, build_indices, similarity.ratio).join(probe_indices, labels)
        )
    edges = np.array(matches, np.int64).reshape(-1, 3)
    a, b = np.sort(cell["set_id"].to_numpy()[edges[:, :2]], axis=1).T
    return a[a != b], b[a != b], edges[a != b, 2]

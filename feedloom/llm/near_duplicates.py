"""Group near-duplicate documents using LSH forest candidates verified on full shingle sets.

Documents with identical sets are deduplicated before indexing. The forest is then searched in two
passes. The first verifies only two candidates per document, which connects a component of any size
with linear work. The second verifies every candidate pair that still spans two components. Adaptive
depth skips pairs under skewed roots, so documents there get a final exact cross-component search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import in_multi_row_run, run_start_mask
from feedloom.llm.batches import (
    coalesce_batches,
    to_list_array,
    rows_as_lists,
    text_chunks,
)
from feedloom.llm.bloom import bloom_semi_join
from feedloom.llm.columns import quoted_col, row_struct, valid_text_col
from feedloom.llm.groups import linked_groups
from feedloom.llm.lsh_forest import (
    LSHForest,
    distance_limit,
    sketch_distance,
    compute_sketches,
)
from feedloom.llm.minhash import HashedSets, build_shingle_set
from feedloom.llm.prefix_filter import find_cross_component_pairs
from feedloom.workspace import ScratchTables, materialize

# Pairs that straddle a task or batch boundary are missed, but only in that one tree.
LEAVES_PER_BATCH = 250_000

SIGNATURE_SCHEMA = (
    "doc_id long, key long, n_shingles long, digest binary, "
    "roots array<long>, paths array<long>, sketch_low long, sketch_high long"
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    forest: LSHForest | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept (whether the two ids are equal) per row.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least
    ``threshold``, in exact arithmetic. ``component_id`` is the connected component's smallest id.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    are kept and have no component. Rows that share an id are treated as one document with the links
    of all its texts. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie in (0, 1]"
        )
    search = _SimilaritySearch(
        shingle_words, threshold, forest or LSHForest.for_threshold(threshold)
    )
    texts = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        valid_text_col(text_column).alias("text"),
    ).withColumn("key", F.xxhash64("doc_id", "text"))
    with ScratchTables() as scratch:
        signatures = scratch.store(
            texts.mapInArrow(search.sign, SIGNATURE_SCHEMA), "signatures"
        )
        components = _find_components(
            texts.dropna(),
            signatures.dropna().filter("n_shingles > 0"),
            search,
            scratch,
        )
        result = _with_component(signatures, components).selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share an id, the one whose text sorts first is kept. Rows with a null id are
    deduplicated by text.
    """
    groups = near_duplicate_groups(
        docs, shingle_words, threshold, None, id_column, text_column
    )
    rows = docs.select(
        quoted_col(id_column).cast("long").alias("doc_id"),
        row_struct(docs).alias("row"),
    )
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    with_id = (
        rows.dropna(subset="doc_id")
        .join(groups.filter(~F.col("kept")), "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(F.min_by("row", text).alias("row"))
    )
    without_id = (
        rows.filter(F.isnull("doc_id"))
        .withColumn("text", text)
        .dropDuplicates(["text"])
    )
    return with_id.select("row.*").union(without_id.select("row.*"))


def _find_components(
    texts: DataFrame,
    signatures: DataFrame,
    search: _SimilaritySearch,
    scratch: ScratchTables,
) -> DataFrame:
    """Map each id (``node``) to its component's smallest id (``root``), omitting the roots."""
    distinct, duplicate_edges = _deduplicate_signatures(signatures, scratch)
    initial_pairs = scratch.store(_best_candidate_pairs(distinct, search), "pairs")
    skewed_keys = scratch.store(
        _keys_under_skewed_roots(distinct, search.forest, scratch), "keys"
    )
    candidate_keys = scratch.store(
        _explode_pair_keys(initial_pairs).union(skewed_keys).distinct(), "keys"
    )
    texts = scratch.store(_filter_by_keys(texts, candidate_keys).distinct(), "texts")
    components = linked_groups(
        duplicate_edges.union(_verify_pairs(initial_pairs, texts, search))
    )

    labelled = scratch.store(
        _with_component(_filter_by_keys(distinct, candidate_keys), components),
        "signatures",
    )
    remaining_pairs = _deduplicate_pairs(
        _sorted_leaves(labelled).mapInArrow(search.open_pairs, "a long, b long")
    )
    remaining_pairs = scratch.store(
        remaining_pairs.join(initial_pairs, ["a", "b"], "left_anti"), "pairs"
    )
    components = _merge_components(components, remaining_pairs, texts, search)

    if skewed_keys.isEmpty():
        return components
    skewed_texts = _with_component(_filter_by_keys(texts, skewed_keys), components)
    sets = skewed_texts.mapInArrow(
        search.hashed_sets, "key long, component long, members array<long>"
    )
    missed_pairs = find_cross_component_pairs(
        scratch.store(sets, "sets"), search.threshold, scratch
    )
    return _merge_components(
        components, scratch.store(missed_pairs.distinct(), "pairs"), texts, search
    )


def _deduplicate_signatures(
    signatures: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the signature of each set's first document, and edges to it from its duplicates."""
    canonical = signatures.groupBy("digest").agg(
        F.min(F.struct("doc_id", "key")).alias("first")
    )
    canonical = scratch.store(canonical, "sets")
    edges = signatures.join(canonical, "digest").selectExpr(
        "doc_id AS a", "first.doc_id AS b"
    )
    distinct = signatures.join(
        canonical.select("first.*"), ["key", "doc_id"], "left_semi"
    )
    distinct = scratch.store(distinct.dropDuplicates(["key", "doc_id"]), "signatures")
    return distinct, edges.filter("a != b")


def _best_candidate_pairs(
    signatures: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Pair each key with its nearest candidate and its smallest-key candidate across all trees."""
    candidates = (
        _sorted_leaves(signatures.withColumn("component", F.col("doc_id")))
        .mapInArrow(search.partners, "a long, distance int, nearest long, least long")
        .groupBy("a")
        .agg(
            F.min(F.struct("distance", "nearest")).alias("best"),
            F.min("least").alias("least"),
        )
    )
    return _deduplicate_pairs(
        candidates.select("a", F.explode(F.array("best.nearest", "least")).alias("b"))
    )


def _keys_under_skewed_roots(
    signatures: DataFrame, forest: LSHForest, scratch: ScratchTables
) -> DataFrame:
    """Return keys under roots with more than ``region_size`` leaves, regardless of partitioning."""
    leaves = signatures.select("key", F.explode("roots").alias("root"))
    roots = leaves.groupBy("root").count().filter(F.col("count") > forest.region_size)
    roots = scratch.store(roots.select("root"), "roots")
    return (
        bloom_semi_join(leaves, roots, "root")
        .join(roots, "root")
        .select("key")
        .distinct()
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, F.col("doc_id") == F.col("node"), "left")
    return joined.select(*df.columns, F.coalesce("root", "doc_id").alias("component"))


def _merge_components(
    components: DataFrame, pairs: DataFrame, texts: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Merge the components connected by candidate pairs that pass verification."""
    if pairs.isEmpty():
        return components
    edges = components.selectExpr("node AS a", "root AS b")
    return linked_groups(
        edges.union(
            _verify_pairs(
                pairs, bloom_semi_join(texts, _explode_pair_keys(pairs)), search
            )
        )
    )


def _explode_pair_keys(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("key"))


def _filter_by_keys(df: DataFrame, distinct_keys: DataFrame) -> DataFrame:
    # Use an inner join because the optimizer would run a semi join before the Bloom filter.
    return bloom_semi_join(df, distinct_keys).join(distinct_keys, "key")


def _sorted_leaves(signatures: DataFrame) -> DataFrame:
    """Range-partition and sort the leaves of all trees, so even a skewed root spans many tasks."""
    label = F.arrays_zip(F.col("roots").alias("root"), F.col("paths").alias("path"))
    leaves = signatures.select(
        "key", "component", "sketch_low", "sketch_high", F.inline(label)
    )
    sort_cols = ["root", "path", "key"]
    return leaves.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Return the id pairs for the key pairs whose texts meet the similarity threshold."""
    for side in ("a", "b"):
        side_texts = texts.selectExpr(
            f"key AS {side}", f"doc_id AS id_{side}", f"text AS text_{side}"
        )
        pairs = pairs.join(side_texts, side)
    return pairs.drop("a", "b").mapInArrow(search.confirm, "a long, b long")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Search steps that run on executors through ``mapInArrow``."""

    shingle_words: int
    threshold: float
    forest: LSHForest

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = HashedSets.of(chunk["text"], self.shingle_words)
            signatures = sets.signatures(self.forest.signature_length)
            roots, paths = self.forest.labels(signatures)
            sketches = compute_sketches(signatures)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "key": chunk["key"],
                    "n_shingles": sets.sizes,
                    "digest": pa.array(sets.digests(), pa.binary()),
                    "roots": rows_as_lists(roots),
                    "paths": rows_as_lists(paths),
                    "sketch_low": sketches[:, 0],
                    "sketch_high": sketches[:, 1],
                }
            )

    def partners(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each leaf's nearest candidate by sketch and its smallest-key candidate, if any."""
        for leaves in self._leaves_with_company(batches):
            keys, rank = np.unique(leaves["key"].to_numpy(), return_inverse=True)
            nearest, min_rank = np.full((2, len(leaves)), np.iinfo(np.int64).max)
            for left, right, distance in self._screened(leaves):
                for leaf, candidate in ((left, right), (right, left)):
                    np.minimum.at(
                        nearest, leaf, distance.astype(np.int64) << 32 | rank[candidate]
                    )
                    np.minimum.at(min_rank, leaf, rank[candidate])
            has_candidate = min_rank < len(keys)
            yield pa.record_batch(
                {
                    "a": keys[rank[has_candidate]],
                    "distance": (nearest[has_candidate] >> 32).astype(np.int32),
                    "nearest": keys[nearest[has_candidate] & 0xFFFFFFFF],
                    "least": keys[min_rank[has_candidate]],
                }
            )

    def open_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield candidate key pairs that span different components."""
        for leaves in self._leaves_with_company(batches):
            keys = leaves["key"].to_numpy()
            for left, right, _ in self._screened(leaves):
                yield pa.record_batch({"a": keys[left], "b": keys[right]})

    def hashed_sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sets = HashedSets.of(chunk["text"], self.shingle_words)
            members = to_list_array(sets.hashes.view(np.int64), sets.offsets)
            yield chunk.select(["key", "component"]).append_column("members", members)

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = Fraction(str(self.threshold))

        def is_similar(*texts: pa.Scalar) -> bool:
            left, right = (
                build_shingle_set(text.as_py().encode(), self.shingle_words)
                for text in texts
            )
            overlap = len(left & right)
            return overlap >= threshold * (len(left) + len(right) - overlap)

        for pairs in batches:
            similar = pa.array(
                map(is_similar, pairs["text_a"], pairs["text_b"]), pa.bool_()
            )
            yield pa.record_batch({"a": pairs["id_a"], "b": pairs["id_b"]}).filter(
                similar
            )

    def _leaves_with_company(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for leaves in coalesce_batches(batches, LEAVES_PER_BATCH):
            yield leaves.filter(
                in_multi_row_run(run_start_mask(leaves["root"].to_numpy()))
            )

    def _screened(self, leaves: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield cross-component candidate pairs whose sketch distance is within the limit."""
        root, path, component = (
            leaves[name].to_numpy() for name in ("root", "path", "component")
        )
        sketches = np.column_stack([leaves["sketch_low"], leaves["sketch_high"]])
        max_distance = distance_limit(self.threshold)
        for left, right in self.forest.candidates(root, path, sketches):
            distance = sketch_distance(sketches[left], sketches[right])
            is_candidate = (distance <= max_distance) & (
                component[left] != component[right]
            )
            if is_candidate.any():
                yield left[is_candidate], right[is_candidate], distance[is_candidate]

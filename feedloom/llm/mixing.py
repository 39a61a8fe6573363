"""Mix sources to target weights with a low-discrepancy schedule, using only Spark expressions.

Each source's documents are shuffled once per epoch and split into blocks of equal word count.
The mix is a sequence of slots that hold one block each. Slot ``t`` maps to the golden-ratio point
``frac(t / phi)`` and is assigned to the source whose cumulative weight interval contains that
point; a source's k-th slot then holds its k-th block. Unlike random sampling, this keeps every
range of the sequence within a few blocks of the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.columns import (
    quoted_col,
    row_digest,
    row_struct,
    valid_text_col,
    word_count,
)
from feedloom.operators.ordering import number_rows
from feedloom.workspace import ScratchTables, materialize

GOLDEN_SECTION = (math.sqrt(5) - 1) / 2

# Points are bucketed into cells of this size so the range join to sources runs as an equi-join.
POINTS_PER_CELL = 256

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class Mix:
    """A mixing plan. It references documents by ``row_no`` and does not store their text.

    - ``documents``: row_no, doc_id, digest, source_no, size
    - ``sources``: source, source_no, weight, source_size, target, quota, blocks
    - ``pieces``: slot, position (in the slot's block), source_no, row_no, epoch, and the document
      segment at that position: first_word, words
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def account(self) -> DataFrame:
        """Return doc_id, size, source_size, target, taken (in words) and source per input row."""
        words_taken = self.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
        joined = self.documents.join(self.sources, "source_no").join(
            words_taken, "row_no", "left"
        )
        return joined.fillna({"taken": 0}).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def apply_to(self, docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
        """Return each row of the planned table once per use, with its ``slot`` and ``position``.

        Documents are not split here. The one that crosses a source's quota is included if the quota
        covers at least half of it, or if the source would otherwise be unused.
        """
        occurrences = self.pieces.groupBy("row_no", "epoch").agg(
            F.min(F.struct("slot", "position")).alias("place"),
            F.sum("words").alias("words"),
        )
        selected = (
            occurrences.join(self.documents, "row_no")
            .join(self.sources.select("source_no", "quota"), "source_no")
            .filter("2 * words >= size OR words = quota")
            .select(F.xxhash64("doc_id").alias("id_hash"), "digest", "place.*")
        )
        rows = docs.select(
            F.xxhash64(quoted_col(id_column)).alias("id_hash"),
            row_digest(docs).alias("digest"),
            row_struct(docs, without=("slot", "position")).alias("row"),
        )
        join_keys = ["id_hash", "digest"]
        return (
            rows.dropDuplicates(join_keys)
            .join(selected, join_keys)
            .select("row.*", "slot", "position")
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Allocate ``budget`` times the corpus word count across its sources by weight.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0), or a sequence
    that is cycled over the sources in code point order. No source is used more than ``max_epochs``
    times; any shortfall is redistributed to the others by weight. Every source supplies its target,
    rounded to a whole word, so only its last block can be partial.

    A null source is treated as its own source and sorts last. Null and empty texts have size 0 and
    are never sampled. Long texts span blocks. Duplicate rows and rows with a null id are treated
    like any other. Empty input produces an empty mix. The plan depends on the rows and the seed,
    not on partitioning.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(values) < 0
        or budget < 0
        or max_epochs <= 0
        or block_words < 1
    ):
        raise ValueError(
            "weights and budget can't be negative; epochs and blocks must be positive"
        )
    doc_stats = docs.select(
        quoted_col(id_column).alias("doc_id"),
        row_digest(docs).alias("digest"),
        F.monotonically_increasing_id().alias("copy"),
        quoted_col(source_column).alias("source"),
        word_count(valid_text_col(text_column)).alias("size"),
    )
    with ScratchTables() as scratch:
        sizes = scratch.store(doc_stats, "sizes")
        weighted = scratch.store(_with_source_weights(sizes, weights), "sources")
        sources = materialize(
            _with_targets(weighted, budget, max_epochs, block_words), "sources"
        )
        documents = materialize(_numbered_documents(sizes, sources), "documents")
    blocks = _shuffled_blocks(documents, sources, block_words, seed)
    pieces = blocks.join(schedule_blocks(sources), ["source_no", "block"]).select(
        "slot", "position", "source_no", "row_no", "epoch", "first_word", "words"
    )
    return Mix(documents, sources, pieces)


def schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign a source and ``block`` to each ``slot``, given ``source_no`` and ``blocks`` columns.

    The golden ratio is rounded to a fraction whose denominator is the number of slots. The points
    then cover a lattice once, and each source gets exactly as many slots as it has blocks.
    """
    num_sources, num_slots = sources.agg(
        F.count("*"), F.coalesce(F.sum("blocks"), F.lit(0))
    ).first()
    step = golden_step(num_slots)
    points = sources.sparkSession.range(num_slots).select(
        F.col("id").alias("slot"),
        (F.col("id").cast("decimal(19,0)") * step % max(num_slots, 1))
        .cast("long")
        .alias("point"),
    )
    active = sources.filter("blocks > 0").withColumn(
        "run", _run_index("source_no", num_sources)
    )
    intervals = _with_exclusive_prefix_sum(
        active, [], ["source_no"], F.col("blocks"), "first"
    ).selectExpr("source_no", "first", "first + blocks - 1 AS last")
    cells = F.sequence(_div("first", POINTS_PER_CELL), _div("last", POINTS_PER_CELL))
    assignments = (
        points.withColumn("cell", _div("point", POINTS_PER_CELL))
        .join(intervals.withColumn("cell", F.explode(cells)), "cell")
        .filter("point BETWEEN first AND last")
        .select("slot", "source_no", _run_index("slot", num_slots).alias("run"))
    )
    return _with_exclusive_prefix_sum(
        assignments, ["source_no"], ["slot"], F.lit(1), "block"
    )


def golden_step(num_slots: int) -> int:
    """Return the step near ``num_slots / phi`` that visits all ``num_slots`` points most evenly.

    A lattice's discrepancy is bounded by the sum of the partial quotients of ``step / num_slots``.
    """

    def sum_partial_quotients(step: int) -> int:
        total, dividend = 0, num_slots
        while step:
            total, dividend, step = total + dividend // step, step, dividend % step
        return total

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = sorted(
        range(max(1, ideal - 64), min(num_slots, ideal + 64)),
        key=lambda s: abs(s - ideal),
    )
    return min(
        (step for step in candidates if math.gcd(step, num_slots) == 1),
        key=sum_partial_quotients,
        default=1,
    )


def _with_source_weights(sizes: DataFrame, weights: Weights) -> DataFrame:
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = totals.withColumn("unnamed", F.isnull("source"))
    ranked = number_rows(totals, ["unnamed", "source"], {"source_no": []})
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(s), float(w)) for s, w in weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.lit([float(w) for w in weights])[F.col("source_no") % len(weights)]
    return ranked.select("source", "source_no", weight.alias("weight"), "source_size")


def _with_targets(
    sources: DataFrame, budget: float, epochs: float, block_words: int
) -> DataFrame:
    """Add targets by water-filling: raise words per unit weight until the budget is allocated."""
    capacity = F.col("source_size") * float(epochs)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget * total_words - epochs * capped_words) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            break
        level = next_level
    return (
        sources.withColumn("target", F.least(capacity, weight * level))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", _div(f"quota + {block_words - 1}", block_words))
    )


def _numbered_documents(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    numbered = number_rows(sizes, ["doc_id", "digest", "copy"], {"row_no": []})
    joined = numbered.join(sources, numbered["source"].eqNullSafe(sources["source"]))
    return joined.select("row_no", "doc_id", "digest", "source_no", "size")


def _shuffled_blocks(
    documents: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Shuffle each source's documents per epoch, concatenate them and split them into blocks."""
    num_runs = math.isqrt(documents.count()) + 1
    epochs = F.expr("sequence(0, (quota - 1) div source_size)")
    shuffled = (
        documents.filter("size > 0")
        .join(sources.filter("quota > 0"), "source_no")
        .select(
            "source_no", "row_no", "size", "quota", F.explode(epochs).alias("epoch")
        )
        .withColumn("draw", F.xxhash64("row_no", "epoch", F.lit(seed)))
        .withColumn("run", F.col("epoch") * num_runs + F.pmod("draw", F.lit(num_runs)))
    )
    segments = (
        _with_exclusive_prefix_sum(
            shuffled, ["source_no"], ["draw", "row_no"], F.col("size"), "start"
        )
        .filter("start < quota")
        .withColumn("end", F.expr("least(start + size, quota)"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(_div("start", block_words), _div("end - 1", block_words))
            ),
        )
        .withColumn("cut", F.expr(f"greatest(start, block * {block_words})"))
    )
    return segments.selectExpr(
        "source_no",
        "block",
        "row_no",
        "epoch",
        f"cut - block * {block_words} AS position",
        "cut - start AS first_word",
        f"least(end, (block + 1) * {block_words}) - cut AS words",
    )


def _with_exclusive_prefix_sum(
    df: DataFrame,
    keys: list[str],
    order_cols: list[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over preceding rows per key, ordered by ``run`` and ``order_cols``.

    Each window partition holds either one run of a key or that key's per-run totals, which is about
    sqrt(n) rows for n input rows.
    """

    def sum_preceding(
        column: Column, partition_by: list[str], order_by: list[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - column
        )

    run_keys = [*keys, "run"]
    totals = df.groupBy(*run_keys).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *run_keys, sum_preceding(F.col("total"), keys, ["run"]).alias("offset")
    )
    summed = df.join(offsets, run_keys).withColumn(
        output_col, F.col("offset") + sum_preceding(value, run_keys, order_cols)
    )
    return summed.drop("run", "offset")


def _run_index(index_col: str, count: int) -> Column:
    return _div(index_col, math.isqrt(count) + 1)


def _div(expression: str, divisor: int) -> Column:
    return F.expr(f"({expression}) div {divisor}")

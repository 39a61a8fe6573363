from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from feedloom.llm.mixing import golden_step, plan_mix, schedule_blocks
from feedloom.llm.queries import source_mix_account
from tests.llm.support import (
    assert_extra_columns_preserved,
    uses_python_udf,
    with_extra_columns,
    words_of,
)
from tests.support import (
    collect_sorted_dicts,
    create_df,
    collect_sorted_rows,
    stored_rows,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def reference_targets(sizes: dict, budget: float = 1.5) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped: dict = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        shares = {
            s: remaining_budget * weight / uncapped_weight
            for s, weight in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: 2 * sizes[s] for s, share in shares.items() if share > 2 * sizes[s]
        }
        if not newly_capped:
            return shares | capped
        capped |= newly_capped


def assert_budget_allocation(
    actual: list[dict], input_rows: list[tuple], budget: float = 1.5
) -> None:
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in input_rows:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes, budget)
    expected = Counter(
        (doc_id, len(words_of(text)), source) for doc_id, text, source in input_rows
    )
    assert (
        Counter((row["doc_id"], row["size"], row["source"]) for row in actual)
        == expected
    )
    for row in actual:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        epochs = row["target"] / max(row["source_size"], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
        )
        sampled_words[row["source"]] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5001
        for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def odd_rows() -> list[tuple]:
    rng = random.Random(2)
    sources = ["hot"] * 5 + ["", "Z", "é", "～", "😀", None]
    regular_rows = [
        (doc_id, "w " * rng.randrange(60), rng.choice(sources)) for doc_id in range(300)
    ]
    blank_rows = [(400, None, "silent"), (401, " \n", "silent"), (402, "", None)]
    duplicate_rows = [(5, "a b", "Z")] * 30
    return [
        *regular_rows,
        *blank_rows,
        *duplicate_rows,
        (None, "no id", "Z"),
        (403, "x " * 9_000, "hot"),
    ]


@pytest.fixture(scope="module")
def odd_mix(spark, odd_rows):
    return plan_mix(
        create_df(spark, DOCUMENT_SCHEMA, odd_rows),
        (3, 1, 2),
        budget=1.5,
        block_words=64,
    )


def test_sampled_word_counts_match_source_targets(odd_mix, odd_rows):
    assert_budget_allocation(collect_sorted_dicts(odd_mix.account()), odd_rows)
    assert not uses_python_udf(odd_mix.account())


def test_slots_are_contiguous_and_only_last_block_per_source_is_partial(odd_mix):
    blocks = defaultdict(list)
    block_sizes_by_source = defaultdict(list)
    for segment in collect_sorted_dicts(odd_mix.pieces):
        assert segment["position"] == sum(
            previous["words"] for previous in blocks[segment["slot"]]
        )
        blocks[segment["slot"]].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    for segments in blocks.values():
        (source,) = {segment["source_no"] for segment in segments}
        block_sizes_by_source[source].append(
            sum(segment["words"] for segment in segments)
        )
    assert all(
        set(sizes[:-1]) <= {64} and sizes[-1] <= 64
        for sizes in block_sizes_by_source.values()
    )


@pytest.mark.usefixtures("many_slices")
def test_mix_is_independent_of_partitioning(spark, odd_mix, odd_rows):
    docs = create_df(spark, DOCUMENT_SCHEMA, odd_rows[::-1]).repartition(5)
    repartitioned_mix = plan_mix(docs, (3, 1, 2), budget=1.5, block_words=64)
    assert collect_sorted_rows(repartitioned_mix.pieces) == collect_sorted_rows(
        odd_mix.pieces
    )


def test_every_schedule_prefix_approximates_source_weights(spark):
    block_counts = {0: 2_000, 1: 1, 2: 0, 3: 777, 4: 3_222}
    slots = collect_sorted_dicts(
        schedule_blocks(
            create_df(spark, "source_no long, blocks long", block_counts.items())
        )
    )
    seen: Counter = Counter()
    for count, row in enumerate(sorted(slots, key=lambda row: row["slot"]), 1):
        assert (row["slot"], row["block"]) == (count - 1, seen[row["source_no"]])
        seen[row["source_no"]] += 1
        assert all(
            abs(seen[source] - count * n / 6_000) < 5
            for source, n in block_counts.items()
        )
    assert seen == Counter(block_counts)


def test_step_approximates_golden_ratio_and_is_coprime_with_slot_count():
    assert golden_step(6_765) == 4_181
    assert golden_step(10**12) / 10**12 == pytest.approx(0.6180339887)
    assert all(
        math.gcd(golden_step(num_slots), num_slots) == 1 for num_slots in range(500)
    )


def test_mix_with_named_weights_preserves_whole_documents_and_extra_columns(spark):
    rows = [
        (1, "a b c d", "x"),
        (1, "a b c d", "x"),
        (2, "e f", None),
        (3, "g " * 10, "unwanted"),
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "slot", "source_no"
    )
    mixed = plan_mix(docs, {"x": 1, None: 1}, budget=5).apply_to(docs)
    assert (
        collect_sorted_rows(mixed.select("doc_id", "text"))
        == [(1, "a b c d")] * 4 + [(2, "e f")] * 2
    )
    assert_extra_columns_preserved(mixed)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", "a")]])
def test_corpus_without_words_gets_zero_allocation(spark, rows):
    mix = plan_mix(create_df(spark, DOCUMENT_SCHEMA, rows), (1,))
    assert collect_sorted_rows(mix.account()) == [
        (doc_id, 0, 0, 0.0, 0, source) for doc_id, _, source in rows
    ]


def test_source_mix_account_matches_reference_allocation(spark, corpus_dir):
    rows = [
        (r["doc_id"], r["text"], r["source"])
        for r in stored_rows(corpus_dir, "documents")
    ]
    assert_budget_allocation(
        collect_sorted_dicts(source_mix_account(spark, corpus_dir)), rows
    )

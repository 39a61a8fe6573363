"""The injected spam and PII are synthetic test data."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from corpus_pipeline import STAGES, run
from feedloom.workspace import materialize
from tests.llm.support import (
    assert_extra_columns_preserved,
    with_extra_columns,
    words_of,
)
from tests.support import create_df, stored_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def count_doc_ids(docs: DataFrame) -> Counter:
    return Counter(row.doc_id for row in docs.select("doc_id").collect())


def test_each_stage_applies_its_transformation(spark, corpus_dir):
    high_quality_ids = {
        row["doc_id"] for row in stored_rows(corpus_dir, "labels") if row["quality"]
    }
    clean_docs = [
        doc
        for doc in stored_rows(corpus_dir, "documents")
        if doc["doc_id"] in high_quality_ids
    ][:150]
    longest, second_longest = (
        doc["text"] for doc in sorted(clean_docs, key=lambda doc: -doc["n_chars"])[:2]
    )
    injected = {
        9001: "WIN!! CASH!! NOW!! " * 40,
        9002: longest,
        9003: longest + " And a few more words.",
        9004: " ".join(second_longest.split(" ")[::2])
        + " Write to pat@example.com or +1 202 555 0100.",
    }
    rows = [
        *clean_docs,
        *(
            (doc_id, text, "en", "planted", len(text))
            for doc_id, text in injected.items()
        ),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    outputs = {}
    for name, stage in STAGES:
        assert (
            docs.schema.simpleString()
            == create_df(spark, DOCUMENT_SCHEMA, []).schema.simpleString()
        )
        docs = outputs[name] = materialize(stage(spark, docs, corpus_dir), name)

    assert (
        9001 not in count_doc_ids(outputs["quality"])
        and len(count_doc_ids(outputs["quality"])) >= 150
    )
    assert set(injected) & set(count_doc_ids(outputs["near_duplicates"])) == {9004}
    assert count_doc_ids(outputs["personal_data"]) == count_doc_ids(
        outputs["near_duplicates"]
    )
    masked = outputs["personal_data"].filter("doc_id = 9004").first()
    assert masked.text.endswith("to [EMAIL] or [PHONE].") and masked.n_chars == len(
        masked.text
    )
    input_word_count, mixed_word_count = (
        sum(len(words_of(row.text)) for row in outputs[name].collect())
        for name in ("personal_data", "mixing")
    )
    assert mixed_word_count / input_word_count == pytest.approx(1.5, abs=0.1)
    assert max(count_doc_ids(outputs["mixing"]).values()) == 2
    assert count_doc_ids(docs.filter("round_trip AND n_tokens > 0")) == count_doc_ids(
        outputs["mixing"]
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality", {None: 1, 3: 2}),
        ("near_duplicates", {None: 1, 1: 1, 2: 1, 3: 1}),
        ("personal_data", {None: 1, 1: 1, 2: 1, 3: 2}),
        ("mixing", {None: 2, 3: 3}),
        ("tokenization", {None: 1, 1: 1, 2: 1, 3: 2}),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, kept
):
    text = "The thaning of the erst and it was in the hely, that is to be on."
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "b", 0),
        (None, text, "en", "a", None),
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, [*rows, *[(3, text, None, None, 7)] * 2])
    docs = with_extra_columns(
        docs, "score", "spans", "slot", "position", "others", "token_ids"
    )
    stage = dict(STAGES)[name]
    result = materialize(stage(spark, docs, corpus_dir), name)
    assert count_doc_ids(result) == kept
    if name != "tokenization":
        assert result.dtypes == docs.dtypes
        assert_extra_columns_preserved(result)
    assert stage(spark, docs.limit(0), corpus_dir).collect() == []


def test_end_to_end_pipeline_produces_tokens_that_round_trip(spark, data_root):
    result = run(spark, str(data_root / "sf0.001"))
    assert (
        result.count() > 100
        and result.filter("NOT round_trip OR n_tokens = 0").isEmpty()
    )

"""All addresses, numbers and names here are synthetic test data."""

from __future__ import annotations

import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from feedloom.llm.pii_patterns import find_spans
from feedloom.llm.queries import personal_data_spans
from feedloom.llm.sanitisation import Policy, find_risky_terms, sanitise
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    create_docs_df,
    uses_python_udf,
    with_extra_columns,
)
from tests.support import (
    assert_rows_equal,
    collect_sorted_dicts,
    collect_sorted_rows,
    stored_rows,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value: str) -> bool:
    terms = (
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 16 <= len(digits(value)) <= 19 and sum(terms) % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_pii_patterns_match_reference_regexes(spark):
    rng = random.Random(3)
    parts = "a b.c @ @d.e . .. - + +1 ( ) 0 07 255 256 1.2.3.4 10.0. 555 0100 é 😀 _ %".split()
    parts += [
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "0000-0000",
        "000000000000001",
        "99999999999",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3_000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.2.3.4", "+1 (555) 010-0000) x"]
    rows = documents(spark, texts).select("doc_id", find_spans(F.col("text"))).collect()
    actual = {
        doc_id: [(span.kind, span.start, span.end) for span in spans]
        for doc_id, spans in rows
    }
    assert actual == {
        doc_id: reference_pii_spans(text) for doc_id, text in enumerate(texts)
    }
    assert {span[0] for spans in actual.values() for span in spans} == set(
        REFERENCE_PII_RULES
    )


def test_preserves_edge_case_rows_and_fully_masks_overlapping_spans(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "é😀 a@example.com ß 10.0.0.1", "é😀 [EMAIL] ß [IP]"),
        *[(4, "+1 202 555 0100!", "[PHONE]!")] * 2,
        (5, "<x1.2.3.4y5.6.7.8z@example.org>", "<[EMAIL][IP][IP]>"),
        (6, "4111-1111-1111-1111, 4111-1111-1111-1112", "[CARD], 4111-1111-1111-1112"),
    ]
    docs = with_extra_columns(
        create_docs_df(spark, [row[:2] for row in rows]), "spans", "risky", "term"
    )
    result = sanitise(docs)
    assert_rows_equal(
        result.select("doc_id", "text"), [(doc_id, text) for doc_id, _, text in rows]
    )
    assert_extra_columns_preserved(result)
    assert not uses_python_udf(result)


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "a" * 500_000 + " @",
        "1 " * 200_000,
        "1." + "7" * 300_000,
        "+1" + "(" * 300_000,
    ]
    many_emails = "é ".join(f"u{number}@example.com " for number in range(20_000))
    texts = [*long_runs, "x@y" + ".z" * 100_000, many_emails]
    masked = [
        text
        for _, text in collect_sorted_rows(
            sanitise(documents(spark, texts)).drop("spans")
        )
    ]
    assert masked == [*long_runs, "[EMAIL]", "é ".join(["[EMAIL] "] * 20_000)]


def test_handles_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0


@pytest.fixture(scope="module")
def clinic() -> list[str]:
    """Return texts where Quorvane always, and Brixley almost always, co-occurs with one email address."""
    cooccurring = [
        f"note {n} for Quorvane of Brixley at q@example.com thanks" for n in range(10)
    ]
    duplicates = ["the hapax Zibble wrote from z@example.com"] * 5
    background = [f"note {n} for all of us at home thanks" for n in range(284)]
    return [*cooccurring, "a day in Brixley", *duplicates, *background]


def test_disclosure_is_mutual_information_over_information_content(spark, clinic):
    partial_disclosure = math.log((10 / 11) / (10 / 300)) / -math.log(10 / 300)
    assert_rows_equal(
        find_risky_terms(documents(spark, clinic)),
        [
            ("Brixley", partial_disclosure, "email:q@example.com", "[NAME]"),
            ("Quorvane", 1.0, "email:q@example.com", "[REDACTED]"),
            ("Zibble", 1.0, "email:z@example.com", "[NAME]"),
        ],
    )


@pytest.mark.parametrize(
    ("min_name_contexts", "lone_name"), [(1, "[NAME]"), (2, "Zibble")]
)
def test_risky_terms_are_redacted_or_generalised(
    spark, clinic, min_name_contexts, lone_name
):
    policy = Policy(min_name_contexts=min_name_contexts)
    rows = sanitise(documents(spark, clinic), policy).orderBy("doc_id").collect()
    assert rows[3].text == "note 3 for [REDACTED] of [NAME] at [EMAIL] thanks"
    assert [span[:3] for span in rows[3].spans] == [
        ("email", 34, 47),
        ("term", 11, 19),
        ("term", 23, 30),
    ]
    assert rows[10].text == "a day in [NAME]"
    assert rows[10].spans == [("term", 9, 16, "[NAME]")]
    assert rows[11].text == f"the hapax {lone_name} wrote from [EMAIL]"
    assert [row.text for row in rows[16:]] == clinic[16:]


def test_distant_cooccurrences_count_towards_disclosure(spark):
    near_texts = [f"note {n} for Quorvane at q@example.com" for n in range(6)]
    far_texts = [
        "Quorvane Quorvane " + "note " * 40 + "q@example.com q@example.com"
    ] * 4
    background = [f"note {n} for all at home" for n in range(90)]
    docs = documents(spark, [*near_texts, *far_texts, *background])
    assert_rows_equal(
        find_risky_terms(docs), [("Quorvane", 1.0, "email:q@example.com", "[REDACTED]")]
    )
    assert not any("Quorvane" in row.text for row in sanitise(docs).collect())


def test_term_spans_use_code_point_offsets_and_skip_pii_spans(spark):
    text = "😀 𝐀𝐛 the Zibble, é Zibble.Zibble@example.com (Zibble) the" + "!" * 300_000
    row = sanitise(documents(spark, [text, "the é"])).filter("doc_id = 0").first()
    assert row.text.rstrip("!") == "😀 [NAME] the [NAME], é [EMAIL] ([NAME]) the"
    assert [text[span.start : span.end] for span in row.spans[1:]] == [
        "𝐀𝐛",
        "Zibble",
        "Zibble",
    ]


def test_masks_many_names_in_single_document(spark):
    entries = "".join(
        f"Zib{number} at u{number}@example.com\n" for number in range(20_000)
    )
    masked = collect_sorted_rows(
        sanitise(documents(spark, [entries, "at home"])).drop("spans")
    )
    assert masked == [(0, "[NAME] at [EMAIL]\n" * 20_000), (1, "at home")]


def test_pii_report_lists_spans_for_every_document(spark, corpus_dir):
    report = {
        row["doc_id"]: row
        for row in collect_sorted_dicts(personal_data_spans(spark, corpus_dir))
    }
    docs = stored_rows(corpus_dir, "documents")
    assert len(report) == len(docs)
    for doc in docs:
        row, spans = report[doc["doc_id"]], reference_pii_spans(doc["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialised_spans.encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == serialised_spans.count(kind)
            for kind in REFERENCE_PII_RULES
        )
        assert row["spans"].startswith(serialised_spans) and bool(row["spans"]) == bool(
            spans
        )

"""Information-theoretic PII sanitisation using only native Spark expressions.

Masking an address offers little protection if a rare name next to it remains. Following Sánchez and
Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), each PII value
is a protected entity ``c`` with information content ``IC(c) = -log p(c)``. A term ``t`` discloses
``PMI(c; t) = log(p(c | t) / p(c))`` of that information. The *disclosure* ``PMI / IC`` is 0 for a
term that is independent of the entity and 1 for a term that identifies it. All probabilities are
relative document frequencies over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.bloom import bloom_semi_join, bloom_anti_join
from feedloom.llm.columns import (
    bind,
    quoted_col,
    prefix_scan,
    row_struct,
    valid_text_col,
    with_evaluated,
)
from feedloom.llm.pii_patterns import (
    PII_KINDS,
    SpanKind,
    between_spans,
    find_spans,
    replace_spans,
    find_run_spans,
)
from feedloom.workspace import ScratchTables, materialize

# Terms are runs of letters and digits. They are case-sensitive to distinguish names from common words.
TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM = SpanKind("term", f"[{TERM_CHARACTERS}]++")
NAME, NUMBER = r"^\p{Lu}", r"^\p{N}"

REDACTION_PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Policy:
    """The PII kinds to protect and the disclosure thresholds for related terms.

    A term is scored against an entity if it occurs within ``context_terms`` terms on either side,
    with no other entity in between. This must hold in at least ``min_contexts`` distinct contexts,
    so duplicated passages add no evidence. The score counts every document containing both, at any
    distance. A term with a disclosure of at least ``generalise_from`` is replaced by its class
    (name, number or word), and one with at least ``remove_from`` is redacted.

    Most PII is mentioned only once, so a name (a capitalised term) needs only ``min_name_contexts``
    distinct contexts. A name that meets only this minimum can be generalised but is never redacted.
    """

    kinds: Sequence[SpanKind] = PII_KINDS
    context_terms: int = 16
    min_contexts: int = 2
    min_name_contexts: int = 1
    generalise_from: float = 0.95
    remove_from: float = 0.99


def sanitise(
    docs: DataFrame, policy: Policy = Policy(), text_column: str = "text"
) -> DataFrame:
    """Mask PII and the terms that disclose it, and add or replace the ``spans`` column.

    Each span has ``kind``, ``start``, ``end`` (code point offsets in the original text, end
    exclusive) and ``replacement``. Spans are ordered by kind (policy order, with ``term`` last),
    then by start. When spans overlap, each replacement appears in the output.

    All rows, including duplicates, are returned, and other columns pass through. Null and empty
    texts are unchanged and have no spans. Texts of any length are searched in full. Empty input
    produces empty output. A risky term is replaced in every document, even those without PII. Only
    texts that contain a risky term, plus a few Bloom filter false positives, are shuffled.
    """
    annotated = materialize(
        _with_row_id(_with_pii_spans(docs, policy, text_column)), "marked"
    )
    texts = annotated.withColumn("text", _row_text(text_column))
    risky_terms = _find_risky_terms(
        docs, texts.filter(F.size("spans") > 0), policy, text_column
    )

    occurrences = materialize(_find_term_occurrences(texts, risky_terms), "terms")
    bloom_key = "xxhash64(row_no)"
    docs_with_terms = (
        bloom_semi_join(annotated, occurrences, bloom_key)
        .join(occurrences, "row_no", "left")
        .unionByName(
            bloom_anti_join(annotated, occurrences, bloom_key), allowMissingColumns=True
        )
        .withColumn("text", _row_text(text_column))
    )
    docs_with_spans = with_evaluated(docs_with_terms, "spans", _all_spans())
    masked_text = replace_spans(F.col("text"), F.col("spans"))
    masked_row = F.col("row").withField(f"`{text_column}`", masked_text)
    return docs_with_spans.select(
        F.when(F.size("spans") > 0, masked_row).otherwise(F.col("row")).alias("row"),
        F.transform("spans", _drop_value_field).alias("spans"),
    ).select("row.*", "spans")


def find_risky_terms(
    docs: DataFrame, policy: Policy = Policy(), text_column: str = "text"
) -> DataFrame:
    """Return each risky ``term``, its maximum ``disclosure``, that ``entity`` and a ``replacement``."""
    with ScratchTables() as scratch:
        annotated = _with_pii_spans(docs, policy, text_column).filter(
            F.size("spans") > 0
        )
        pii_docs = scratch.store(_with_row_id(annotated), "exposed")
        pii_docs = pii_docs.withColumn("text", _row_text(text_column))
        return _find_risky_terms(docs, pii_docs, policy, text_column)


def _with_pii_spans(docs: DataFrame, policy: Policy, text_column: str) -> DataFrame:
    df = docs.withColumn(text_column, quoted_col(text_column).cast("string"))
    df = df.select(row_struct(df, without=("spans",)).alias("row"))
    return with_evaluated(df, "spans", find_spans(_row_text(text_column), policy.kinds))


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("row_no", F.monotonically_increasing_id())


def _row_text(text_column: str) -> Column:
    return F.coalesce(F.make_valid_utf8(F.col("row")[text_column]), F.lit(""))


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TERM.pattern), 0)


def _document_frequencies(
    docs: DataFrame, text_column: str, candidates: DataFrame
) -> DataFrame:
    """Count documents (``n_term``) per candidate ``term``, including Bloom filter false positives."""
    terms = docs.select(
        F.explode(F.array_distinct(_extract_terms(valid_text_col(text_column)))).alias(
            "term"
        )
    )
    by_term = bloom_semi_join(terms, candidates, "xxhash64(term)").groupBy("term")
    return by_term.agg(F.count("*").alias("n_term"))


def _cooccurrence_counts(
    pii_docs: DataFrame, mentions: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Add ``n_both`` to ``pairs``: the number of documents with both entity and term, anywhere."""
    distinct_terms = F.array_distinct(_extract_terms(F.col("text")))
    terms = pii_docs.select("row_no", F.explode(distinct_terms).alias("term"))
    return (
        bloom_semi_join(terms, pairs, "xxhash64(term)")
        .join(pairs, "term")
        .join(mentions.select("row_no", "entity").distinct(), ["row_no", "entity"])
        .groupBy(*pairs.columns)
        .agg(F.count("*").alias("n_both"))
    )


def _find_term_occurrences(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Collect the ``risky`` terms per ``row_no`` as sorted (term index, value, replacement) structs."""
    doc_terms = texts.select(
        "row_no", F.posexplode(_extract_terms(F.col("text"))).alias("number", "term")
    )
    occurrence = F.struct("number", F.col("term").alias("value"), "replacement")
    by_row = (
        bloom_semi_join(doc_terms, terms, "xxhash64(term)")
        .join(terms, "term")
        .groupBy("row_no")
    )
    return by_row.agg(F.sort_array(F.collect_list(occurrence)).alias("risky"))


def _find_risky_terms(
    docs: DataFrame, pii_docs: DataFrame, policy: Policy, text_column: str
) -> DataFrame:
    has_min_contexts = F.col("wordings") >= policy.min_contexts
    is_candidate_name = F.col("term").rlike(NAME) & (
        F.col("wordings") >= policy.min_name_contexts
    )
    threshold = min(policy.generalise_from, policy.remove_from)
    with ScratchTables() as scratch:
        mentions = scratch.store(
            _extract_mentions(pii_docs, policy.context_terms), "mentions"
        )
        context_counts = (
            mentions.select("*", F.explode("terms").alias("term"))
            .groupBy("entity", "term", "row_no")
            .agg(F.min("wording").alias("wording"))
            .groupBy("entity", "term")
            .agg(F.count_distinct("wording").alias("wordings"))
            .filter(has_min_contexts | is_candidate_name)
        )
        entity_counts = mentions.groupBy("entity").agg(
            F.count_distinct("row_no").alias("n_entity")
        )
        pairs = scratch.store(context_counts, "pairs")
        term_counts = scratch.store(
            _document_frequencies(docs, text_column, pairs), "terms"
        )
        # Spark only splits a skewed join key (entity or term) if both sides are materialized tables.
        counts = pairs.join(scratch.store(entity_counts, "entities"), "entity").join(
            term_counts, "term"
        )
        information_content = F.log(F.lit(docs.count()) / F.col("n_entity"))

        def compute_disclosure(n_both: Column) -> Column:
            return F.try_divide(
                information_content + F.log(n_both / F.col("n_term")),
                information_content,
            )

        # Co-occurrence is bounded by the smaller document frequency, which prunes common words.
        candidates = counts.filter(
            compute_disclosure(F.least("n_entity", "n_term")) >= threshold
        )
        risks = (
            _cooccurrence_counts(pii_docs, mentions, scratch.store(candidates, "pairs"))
            .withColumn("disclosure", compute_disclosure(F.col("n_both")))
            .filter(F.col("disclosure") >= threshold)
            .groupBy("term")
            .agg(
                F.max(F.struct("disclosure", "entity")).alias("worst"),
                F.bool_or(
                    has_min_contexts & (F.col("disclosure") >= policy.remove_from)
                ).alias("goes"),
            )
        )
        return materialize(risks.select("term", "worst.*", _replacement()), "risks")


def _extract_mentions(pii_docs: DataFrame, context_terms: int) -> DataFrame:
    """Return one row per span with its entity, distinct context terms and context hash."""

    def build_mention(span: Column, before: Column, after: Column) -> Column:
        left_context = F.slice(
            before,
            F.greatest(F.size(before) - context_terms, F.lit(0)) + 1,
            context_terms,
        )
        return F.struct(
            F.concat_ws(":", span.kind, span.value).alias("entity"),
            F.concat(left_context, F.slice(after, 1, context_terms)).alias("context"),
        )

    def build_mentions(spans: Column) -> Column:
        return bind(
            F.transform(between_spans(F.col("text"), spans), _extract_terms),
            lambda gaps: F.transform(
                spans, lambda span, i: build_mention(span, gaps[i], gaps[i + 1])
            ),
        )

    return pii_docs.select(
        "row_no", F.inline(bind(F.sort_array("spans"), build_mentions))
    ).select(
        "row_no",
        "entity",
        F.xxhash64("context").alias("wording"),
        F.array_distinct("context").alias("terms"),
    )


def _replacement() -> Column:
    return (
        F.when(F.col("goes"), REDACTION_PLACEHOLDER)
        .when(F.col("term").rlike(NUMBER), "[NUMBER]")
        .when(F.col("term").rlike(NAME), "[NAME]")
        .otherwise("[WORD]")
        .alias("replacement")
    )


def _all_spans() -> Column:
    """Return the PII spans, then risky term spans not contained in them, all with replacements."""
    risky_terms = F.col("risky")
    pii_spans = F.transform(
        "spans",
        lambda span: span.withField("replacement", F.format_string("[%S]", span.kind)),
    )
    term_spans = F.zip_with(
        find_run_spans(F.col("text"), TERM.name, TERM_CHARACTERS, risky_terms),
        risky_terms,
        lambda span, term: span.withField("replacement", term.replacement),
    )
    uncovered = bind(F.sort_array(F.concat(pii_spans, term_spans)), _uncovered_terms)
    return F.when(risky_terms.isNull(), pii_spans).otherwise(
        F.concat(pii_spans, uncovered)
    )


def _uncovered_terms(ordered: Column) -> Column:
    """Return term spans not contained in another span. Input must be sorted by start and end."""

    def is_uncovered(span: Column, i: Column, max_ends: Column) -> Column:
        begins_longer_span = F.get(ordered, i + 1).start.eqNullSafe(span.start)
        return (span.kind == TERM.name) & (max_ends[i] < span.end) & ~begins_longer_span

    return bind(
        prefix_scan(
            ordered.getField("end"), lambda max_end, end: F.greatest(max_end, end)
        ),
        lambda max_ends: F.filter(
            ordered, lambda span, i: is_uncovered(span, i, max_ends)
        ),
    )


def _drop_value_field(span: Column) -> Column:
    return F.struct(
        *(span[name].alias(name) for name in ("kind", "start", "end", "replacement"))
    )

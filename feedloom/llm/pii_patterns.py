"""Detect PII with regex patterns and remove or replace text spans, using only Spark expressions.

A span is a struct of ``start`` and ``end`` (code points, end exclusive), ``kind``, ``value``,
``start_byte`` and ``end_byte``. Byte offsets allow slicing a long text without rescanning it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.llm.columns import bind, prefix_scan


@dataclass(frozen=True)
class SpanKind:
    """A span type: the leftmost non-overlapping matches of ``pattern`` that pass ``is_valid``.

    ``clue`` is a cheaper prefilter regex; texts that don't match it are skipped.
    """

    name: str
    pattern: str
    clue: str = ""
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        weighted = digit.cast("int") * (position % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(16, 19) & (checksum % 10 == 0)

    return bind(_extract_digits(value), has_valid_length_and_checksum)


# Quantifiers are possessive, and matches are anchored to the start of a run of leading characters.
# This doesn't change the matches, but keeps time linear and stack depth constant on very long runs.
EMAIL = SpanKind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    clue="@",
)
IP = SpanKind(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    r"[0-9]\.[0-9]",
    _has_valid_octets,
)
CARD = SpanKind(
    "card", r"[0-9](?:[\x20-]?[0-9])++", r"[0-9][\x20\-0-9]{15}", _is_card_number
)
PHONE = SpanKind(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    clue=r"\+[0-9]",
    is_valid=lambda value: F.length(_extract_digits(value)).between(8, 15),
)
PII_KINDS = (EMAIL, IP, CARD, PHONE)


def find_spans(text: Column, kinds: Sequence[SpanKind] = PII_KINDS) -> Column:
    """Return a text's spans in ``kinds`` order, then by start. Different kinds may overlap."""

    def search(bound_text: Column, kind: SpanKind) -> Column:
        def build_result(values: Column) -> Column:
            return F.struct(
                F.lit(kind.name).alias("kind"),
                values.alias("values"),
                F.transform(values, lambda value: kind.is_valid(value)).alias("valid"),
                F.split(bound_text, kind.pattern).alias("gaps"),
            )

        matches = F.regexp_extract_all(bound_text, F.lit(kind.pattern), 0)
        return F.when(bound_text.rlike(kind.clue), bind(matches, build_result))

    results = bind(
        text, lambda bound_text: F.array(*(search(bound_text, kind) for kind in kinds))
    )
    return F.flatten(F.transform(F.array_compact(results), _valid_spans))


def find_run_spans(
    text: Column, kind: str, char_class: str, selected_runs: Column
) -> Column:
    """Return the spans of selected runs of ``char_class``, a regex class without its brackets.

    ``selected_runs`` lists each run's ``number`` (0-based, ascending) and ``value``. Runtime is
    linear in the text length, regardless of how many runs are selected.
    """

    def build_segments(pieces: Column) -> Column:
        def segment_ending_at(run: Column, i: Column) -> Column:
            consumed = F.coalesce(F.get(selected_runs, i - 1).number + 1, F.lit(0))
            return F.array_join(
                F.slice(pieces, consumed + 1, run.number + 1 - consumed), ""
            )

        return F.transform(selected_runs, segment_ending_at)

    pieces = F.regexp_extract_all(
        text, F.lit(rf"\G[^{char_class}]*+[{char_class}]++"), 0
    )
    return _placed(
        F.lit(kind), selected_runs.getField("value"), bind(pieces, build_segments)
    )


def between_spans(text: Column, spans: Column) -> Column:
    """Return the n + 1 substrings around n spans sorted by start, empty where spans overlap."""

    def slice_gaps(data: Column, starts: Column) -> Column:
        stops = F.array_append(spans.getField("start_byte"), F.length(data))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: data.substr(start + 1, stop - start).cast("string"),
        )

    max_ends = prefix_scan(
        spans.getField("end_byte"), lambda acc, end: F.greatest(acc, end)
    )
    return bind(
        text.cast("binary"),
        lambda data: bind(max_ends, lambda ends: slice_gaps(data, ends)),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace all text covered by the spans with each span's ``replacement``."""

    def rebuild_text(sorted_spans: Column) -> Column:
        parts = F.zip_with(
            between_spans(text, sorted_spans),
            sorted_spans.getField("replacement"),
            lambda gap, replacement: F.concat_ws("", gap, replacement),
        )
        return F.array_join(parts, "")

    return bind(F.sort_array(spans), rebuild_text)


def _valid_spans(search: Column) -> Column:
    values, gaps = search["values"], search["gaps"]
    segments = F.transform(values, lambda value, i: F.concat(gaps[i], value))
    return F.filter(
        _placed(search.kind, values, segments), lambda _, i: search.valid[i]
    )


def _placed(kind: Column, values: Column, segments: Column) -> Column:
    """Build spans for ``values``, given consecutive text segments that each end with one value."""

    def compute_end_offsets(parts: Column) -> Column:
        def cumulative_lengths(length_fn: Callable[[Column], Column]) -> Column:
            lengths = F.transform(parts, lambda part: length_fn(part))
            return prefix_scan(lengths, lambda acc, length: acc + length)

        return F.struct(
            cumulative_lengths(F.length).alias("chars"),
            cumulative_lengths(F.octet_length).alias("bytes"),
        )

    def build_spans(offsets: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                (offsets.chars[i + 1] - F.length(value)).alias("start"),
                offsets.chars[i + 1].alias("end"),
                kind.alias("kind"),
                value.alias("value"),
                (offsets.bytes[i + 1] - F.octet_length(value)).alias("start_byte"),
                offsets.bytes[i + 1].alias("end_byte"),
            ),
        )

    return bind(bind(segments, compute_end_offsets), build_spans)

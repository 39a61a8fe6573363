"""Strict decoding of the JSON in a ``payload`` column, for both batch and streaming.

A record is invalid for the first of these reasons that applies:

* ``no_payload``: null or zero bytes;
* ``not_object``: not UTF-8, or not exactly one JSON object;
* ``missing_field``: a declared field is absent or null (names are case-sensitive);
* ``wrong_kind``: a field's JSON type differs from the declared type;
* ``bad_number`` or ``bad_timestamp``: a field has the right JSON type but an invalid value.

Nearly all messages are in plain form (see ``MessageFormat``) and take a fast path: a single regex
validates them and extracts their fields in less than half the time of parsing. Only the remaining
messages go through the JSON parser and the checks above.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.json_members import (
    json_kind_sql,
    extract_raw_number,
    decode_utf8,
    with_json_object,
)
from feedloom.functions.staging import with_computed
from feedloom.operators.formats import MessageField, MessageFormat

INVALID_RECORD = "invalid record"

OnError = Literal["skip", "fail"]

# Columns included in error messages to help locate the invalid record.
_RECORD_ID_COLUMNS = ("topic", "partition_no", "record_offset", "message_id")


def validate_messages(
    df: DataFrame, message_format: MessageFormat, fix_quoting: bool = False
) -> DataFrame:
    """Add a typed column per field, plus ``reason`` and ``field_name`` (null for valid records).

    For invalid records, the typed columns hold whichever values could be parsed.
    With ``fix_quoting``, misquoted numbers are accepted and counted in ``repaired_fields``.
    """
    members = message_format.members
    extracted_df = _with_parsed_fields(_with_plain_fields(df, message_format), members)
    typed_cols = {
        member.column: _decode_field(member, i) for i, member in enumerate(members)
    }
    validated_df = with_computed(
        with_computed(extracted_df, **typed_cols), _fault=_fault(members, fix_quoting)
    )

    status_cols = {"reason": F.expr("_fault[0]"), "field_name": F.expr("_fault[1]")}
    if fix_quoting:
        repair_flags = (
            f"int({_is_misquoted(member, i)})" for i, member in enumerate(members)
        )
        status_cols["repaired_fields"] = F.expr(" + ".join(repair_flags))
    return validated_df.withColumns(status_cols).drop(
        "_plain", "_kinds", "_texts", "_fault"
    )


def filter_valid_records(
    df: DataFrame, message_format: MessageFormat, on_error: OnError = "skip"
) -> DataFrame:
    """Return the valid records with a typed column per field.

    With ``on_error="fail"``, an invalid record raises an error that identifies it.
    """
    if on_error not in ("skip", "fail"):
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    validated_df = validate_messages(df, message_format)
    is_valid = F.isnull("reason")
    if on_error == "skip":
        return validated_df.filter(is_valid).drop("reason", "field_name")

    id_cols = [column for column in _RECORD_ID_COLUMNS if column in df.columns]
    details = F.to_json(F.struct(*id_cols, "reason", "field_name"))
    assertion = F.assert_true(is_valid, F.concat(F.lit(f"{INVALID_RECORD} "), details))
    # Compute the values in the same step as the assertion so filters can't be pushed below it.
    typed_cols = {
        member.column: F.col(member.column) for member in message_format.members
    }
    return with_computed(validated_df, **typed_cols, _check=assertion).drop(
        "_check", "reason", "field_name"
    )


def invalid_records(df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return the invalid records unchanged, with ``reason`` and the offending ``field_name``."""
    is_plain = (
        F.col("payload")
        .cast("string")
        .rlike(message_format.plain_pattern())
        .eqNullSafe(True)
    )
    validated_df = validate_messages(df.filter(~is_plain), message_format)
    return validated_df.filter("reason IS NOT NULL").drop(
        *(member.column for member in message_format.members)
    )


def _with_plain_fields(df: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Add ``_plain``: an array of raw field values for fast-path messages, otherwise null."""
    # Values are delimited by double quotes, which they never contain. Any other message matches
    # the catch-all alternative and is reduced to just the delimiters.
    pattern = rf"{message_format.plain_pattern()}|\A(?s:.*)"
    replacement = "".join(
        f'{message_format.plain_text(member)}"' for member in message_format.members
    )
    delimited = F.regexp_replace(F.col("payload").cast("string"), pattern, replacement)
    raw_values = F.when(
        F.octet_length("_plain") > len(message_format.members), F.split("_plain", '"')
    )
    return df.withColumn("_plain", delimited).withColumn("_plain", raw_values)


def _with_parsed_fields(df: DataFrame, members: Sequence[MessageField]) -> DataFrame:
    """Add field types (``_kinds``) and values (``_texts``) for objects that miss the fast path."""
    fallback_payload = F.when(F.isnull("_plain"), decode_utf8(F.col("payload")))
    field_exprs = [f"_object['{member.name}']" for member in members]
    kinds_sql = ", ".join(f"nvl({json_kind_sql(expr)}, 'null')" for expr in field_exprs)
    return with_computed(
        with_json_object(df, "_object", fallback_payload),
        _kinds=F.expr(f"nvl2(_object, array({kinds_sql}), null)"),
        _texts=F.when(F.isnotnull("_object"), F.array(*map(_parsed_text, members))),
    ).drop("_object")


def _parsed_text(member: MessageField) -> Column:
    """Return a field as a string, re-extracting integers parsed as doubles to keep precision."""
    value = F.col("_object")[member.name]
    if member.form.data_type != "bigint":
        return value.try_cast("string")
    raw_number = extract_raw_number(F.col("payload").cast("string"), member.name)
    is_double = F.schema_of_variant(value) == "DOUBLE"
    return F.when(is_double, raw_number).otherwise(value.try_cast("string"))


def _decode_field(member: MessageField, index: int) -> Column:
    field_type = member.form
    text = F.expr(f"_texts[{index}]")
    parsed = (
        field_type.read(text)
        if field_type.read
        else text.try_cast(field_type.data_type)
    )
    return F.coalesce(F.expr(f"{field_type.data_type}(_plain[{index}])"), parsed)


def _fault(members: Sequence[MessageField], fix_quoting: bool) -> Column:
    """Return the first validation error as ``[reason, field_name]``, or null for a valid record."""
    missing_cases = []
    wrong_kind_cases = []
    bad_value_cases = []
    for i, member in enumerate(members):
        name, field_type = member.name, member.form
        is_repairable = _is_misquoted(member, i) if fix_quoting else "false"
        is_accepted = f"_kinds[{i}] = '{field_type.json_kind}' OR {is_repairable}"
        missing_cases.append(
            f"WHEN _kinds[{i}] = 'null' THEN array('missing_field', '{name}')"
        )
        wrong_kind_cases.append(
            f"WHEN NOT ({is_accepted}) THEN array('wrong_kind', '{name}')"
        )
        if field_type.unreadable:
            bad_value_cases.append(
                f"WHEN `{member.column}` IS NULL THEN array('{field_type.unreadable}', '{name}')"
            )
    return F.expr(f"""CASE
            WHEN _plain IS NOT NULL THEN null
            WHEN nvl(octet_length(payload), 0) = 0 THEN array('no_payload', null)
            WHEN _kinds IS NULL THEN array('not_object', null)
            {" ".join(missing_cases + wrong_kind_cases + bad_value_cases)}
        END""")


def _is_misquoted(member: MessageField, index: int) -> str:
    condition = member.form.misquoted.format(
        kind=f"_kinds[{index}]", text=f"_texts[{index}]"
    )
    return f"({condition}) IS true"

"""Parse JSON messages, either permissively with a schema or strictly with per-field JSON types.

``from_json`` can't distinguish ``"7"`` from ``7`` and ignores trailing text after the object, which
is fine for permissive parsing. Strict parsing must detect both, so it uses variants instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.staging import with_computed

# Maps the first three letters of Spark's variant type names to JSON types.
_JSON_KINDS = """map(
    'STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
    'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object'
)"""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_IN_DOUBLE_QUOTES = r'(?:[^"\\]++|\\.)*+'
_IN_SINGLE_QUOTES = r"(?:[^'\\]++|\\.)*+"


def decode_utf8(payload: Column) -> Column:
    """Decode bytes to a string, returning null for invalid UTF-8."""
    return F.try_validate_utf8(payload.cast("string"))


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into a struct column; fields with a type mismatch are null.

    If ``text`` is not a JSON object, all fields are null.
    """
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "_unfit"}
    parsed_df = with_computed(
        df, **{output_col: F.from_json(text, f"{schema}, _unfit string", options)}
    )
    # The parser treats a malformed string as just a type mismatch, so revalidate corrupt records.
    is_json = f"{output_col}._unfit IS NULL OR try_parse_json({output_col}._unfit) IS NOT NULL"
    validated_df = with_computed(parsed_df, _is_json=F.expr(is_json))
    return validated_df.withColumn(
        output_col, F.expr(f"if(_is_json, {output_col}, null)")
    ).drop("_is_json")


def normalize_json_quotes(text: Column) -> Column:
    """Double-quote unquoted keys and single-quoted strings, leaving everything else unchanged.

    Unquoted keys must consist of ASCII letters and underscores. Standard JSON is unaffected.
    """

    def requote_token(token: Column) -> Column:
        content = token.substr(F.lit(2), F.length(token) - 2)
        # Unescape single quotes and escape any unescaped double quotes.
        content = F.regexp_replace(content, r"""\\(['"])|(\\.)""", "$1$2")
        escaped = F.replace(content, F.lit('"'), F.lit('\\"'))
        is_single_quoted = token.startswith("'") & (F.length(token) > 1)
        quoted_key = F.regexp_replace(token, r"\A([A-Za-z_]++)(?=\s*+:)", '"$1"')
        return F.when(
            is_single_quoted, F.concat(F.lit('"'), escaped, F.lit('"'))
        ).otherwise(quoted_key)

    string_pattern = "|".join([f'"{_IN_DOUBLE_QUOTES}"?', f"'{_IN_SINGLE_QUOTES}'"])
    token_pattern = rf"""{string_pattern}|[A-Za-z_]++(?:\s*+:)?|[^"'A-Za-z_]++|'"""
    normalized = F.array_join(
        F.transform(F.regexp_extract_all(text, F.lit(token_pattern), 0), requote_token),
        "",
    )
    return F.when(text.rlike(r"'|:(?<=[A-Za-z_\s]:)"), normalized).otherwise(text)


def extract_raw_number(text: Column, field_name: str) -> Column:
    """Extract a numeric JSON field as its original string, avoiding rounding by the parser."""
    quoted_json = F.regexp_replace(
        text, rf'"({_IN_DOUBLE_QUOTES})"|(-?\d[\d.eE+-]*+)', '"$1$2"'
    )
    return F.try_variant_get(
        F.try_parse_json(quoted_json), f"$['{field_name}']", "string"
    )


def json_kind_sql(variant: str) -> str:
    """Return SQL for a variant's JSON type: string, number, boolean, null, array or object."""
    return f"{_JSON_KINDS}[left(schema_of_variant({variant}), 3)]"


def with_json_object(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse ``text`` into a ``map<string, variant>`` column, null unless it is exactly one object.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash appended as a sentinel, which must parse as the second element.
    """
    # A failed parse throws a costly exception; checking for '}' skips most truncated payloads.
    wrapped_json = F.expr(
        """CASE WHEN contains(_body, '}')
                THEN try_parse_json(concat('[', _body, ',', xxhash64(_body), ']')) END"""
    )
    fields = F.expr(
        """CASE WHEN try_variant_get(_frame, '$[1]', 'bigint') = xxhash64(_body)
                THEN try_variant_get(_frame, '$[0]', 'map<string,variant>') END"""
    )
    parsed_df = df.withColumn("_body", text).withColumn("_frame", wrapped_json)
    return with_computed(parsed_df, **{output_col: fields}).drop("_body", "_frame")

"""Schema definitions for the required fields of JSON messages, used by ``validation`` to decode."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from feedloom.functions.numbers import read_measurement, read_whole_value


@dataclass(frozen=True)
class ValueFormat:
    """The wire format of a value.

    Attributes:
        json_kind: 'string' or 'number'.
        data_type: The SQL type of the decoded value.
        plain: A regex for the canonical form, with one capture group that casts to ``data_type``.
        read: Parses any other representation, returning null on failure. Defaults to a cast.
        unreadable: The rejection reason used when ``read`` returns null.
        misquoted: A SQL predicate on ``{kind}`` and ``{text}``, true if only the quoting is wrong.
    """

    json_kind: str
    data_type: str
    plain: str
    read: Callable[[Column], Column] | None = None
    unreadable: str | None = None
    misquoted: str = "false"


# Matches characters that need no escaping, up to U+D7FF; invalid UTF-8 bytes decode to U+FFFD.
# A negated character class is five times slower on Java 17 when several tasks share a JVM.
TEXT = ValueFormat("string", "string", plain=r'"([ !#-\[\]-\x{d7ff}]*)"')

NUMBER = ValueFormat("number", "double", plain=r"(-?(?:0|[1-9]\d*)(?:\.\d+)?)")

QUOTED_NUMBER = ValueFormat(
    "string",
    "double",
    plain=r'"(-?\d+(?:\.\d+)?)"',
    read=read_measurement,
    unreadable="bad_number",
    misquoted="{kind} = 'number'",
)

EPOCH_SECONDS = ValueFormat(
    "number",
    "bigint",
    plain=r"([1-9]\d{0,17})",
    read=read_whole_value,
    unreadable="bad_timestamp",
    misquoted="{kind} = 'string' AND {text} NOT RLIKE '[^0-9]' AND try_cast({text} AS bigint) >= 0",
)


@dataclass(frozen=True)
class MessageField:
    """A required message field, decoded into the column ``alias`` if set, otherwise ``name``."""

    name: str
    form: ValueFormat
    alias: str | None = None

    @property
    def column(self) -> str:
        return self.alias or self.name


@dataclass(frozen=True)
class MessageFormat:
    """The required fields of a JSON object, in validation order.

    A message is *plain* if it is compact JSON with exactly these fields, each in canonical form, in
    this order or one of ``usual_orders``. Other messages may be valid but are slower to decode.
    """

    members: Sequence[MessageField]
    usual_orders: Sequence[Sequence[str]] = ()

    def __post_init__(self) -> None:
        if len({tuple(sorted(order)) for order in self._plain_orders()}) > 1:
            raise ValueError("a usual order must name each member once")

    def plain_pattern(self) -> str:
        """Return a regex that matches plain messages."""
        patterns = {
            f.name: f'"{re.escape(f.name)}":{f.form.plain}' for f in self.members
        }
        bodies = "|".join(
            ",".join(map(patterns.get, order)) for order in self._plain_orders()
        )
        return rf"\A *\{{(?:{bodies})\}}\z"

    def plain_text(self, field: MessageField) -> str:
        """Return the regex replacement for a field: a group per field order, only one matching."""
        groups = (name for order in self._plain_orders() for name in order)
        return "".join(
            f"${index}" for index, name in enumerate(groups, 1) if name == field.name
        )

    def _plain_orders(self) -> list[Sequence[str]]:
        return [*self.usual_orders, [field.name for field in self.members]]

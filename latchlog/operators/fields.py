"""Extract typed values from the keys of a loosely typed JSON ``payload``.

Values are parsed as strings, which is by far the cheapest option. That can't distinguish "true"
from true, or a missing key from a null, so the payload is reparsed for ambiguous values only.
"""

from dataclasses import dataclass

from latchlog.functions import json
from latchlog.functions.numbers import finite_or_zero, format_plain
from latchlog.functions.sql import literal
from latchlog.functions.text import matches
from latchlog.functions.time import parse_iso_millis

# Matches the text that the parser can produce for a non-string value.
_OTHER_VALUE = r'\A(?:[\[{"]|(?:true|false|-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?)\z)'
_DECIMAL_TEXT = r"\s*+[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\s*+"
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class Field:
    """A SQL expression and the payload keys it reads, for ``records.parse_json_objects``."""

    sql: str
    keys: tuple["Key", ...]


@dataclass(frozen=True)
class Key:
    """A top-level key of the payload.

    Set ``typed`` if its values usually look like numbers or booleans and their JSON type
    matters. The first parse then preserves the type, which avoids reparsing every record.
    """

    name: str
    typed: bool = False

    @property
    def declaration(self) -> str:
        return f"`{self.name}` {'variant' if self.typed else 'string'}"

    @property
    def text(self) -> str:
        """SQL for the value: strings unchanged, others as compact JSON, null if missing or null."""
        return f"string(_fields.`{self.name}`)"

    @property
    def type(self) -> str:
        """SQL for the ``schema_of_variant`` type name: VOID for JSON null, null if missing."""
        if self.typed:
            return f"schema_of_variant(_fields.`{self.name}`)"
        return f"""CASE WHEN NOT {self.text} RLIKE {literal(_OTHER_VALUE)} THEN 'STRING'
            WHEN _fields IS NOT NULL THEN schema_of_variant({json.get_member('payload', self.name)})
            END"""

    def field(self, sql: str) -> Field:
        return Field(sql, (self,))

    def as_text(self) -> Field:
        return self.field(self.text)

    def as_written(self) -> Field:
        """Like ``as_text``, but preserve the payload's original number formatting."""
        raw_json = json.get_member_json("payload", self.name)
        return self.field(f"if({self.type} != 'STRING', {raw_json}, {self.text})")

    def is_present(self) -> Field:
        """Check whether the key exists, even if its value is an explicit null."""
        return self.field(f"({self.text} IS NOT NULL OR {self.type} IS NOT NULL)")

    def string(self) -> Field:
        """Extract the value if it is a JSON string, else null."""
        return self.field(f"if({self.type} = 'STRING', {self.text}, NULL)")

    def non_empty_string(self) -> Field:
        return self.field(f"nullif({self.string().sql}, '')")

    def boolean(self) -> Field:
        """Extract the value if it is a JSON boolean, else null."""
        return self.field(f"if({self.type} = 'BOOLEAN', {self.text} = 'true', NULL)")

    def number(self) -> Field:
        """Extract the value if it is a JSON number, else null."""
        is_number = (
            f"substring_index({self.type}, '(', 1) IN ('BIGINT', 'DECIMAL', 'DOUBLE')"
        )
        return self.field(f"if({is_number}, try_cast({self.text} AS double), NULL)")

    def iso_time(self) -> Field:
        """Parse a valid timestamp in the exact format 2026-01-31T23:59:59.000Z, else null."""
        return self.field(parse_iso_millis(self.text))

    def lenient_text(self, default: str = "") -> Field:
        """Coerce scalars to plain text, containers to '', and missing or null to ``default``."""
        # The parser renders a number that overflows as a quoted "Infinity".
        return self.field(f"""CASE WHEN {self.text} IS NULL THEN {literal(default)}
                WHEN {self.type} IN ('STRING', 'BOOLEAN', 'BIGINT') THEN {self.text}
                WHEN substring({self.text}, 1, 1) IN ('[', '{{') THEN ''
                WHEN contains({self.text}, '.') THEN {format_plain(f'double({self.text})')}
                ELSE replace({self.text}, '"') END""")

    def lenient_number(self) -> Field:
        """Coerce numbers and decimal strings to finite doubles, true to 1, anything else to 0."""
        return self.field(finite_or_zero(self._any_number()))

    def lenient_int(self) -> Field:
        """Like ``lenient_number``, but truncate toward zero and clamp to the 32-bit range."""
        return self.field(
            f"int(greatest(least({self._any_number()}, {_INT_MAX}), {_INT_MIN}))"
        )

    def _any_number(self) -> str:
        return f"""CASE WHEN {matches(self.text, _DECIMAL_TEXT)} THEN double({self.text})
            WHEN {self.text} IN ('"Infinity"', '"-Infinity"')
            THEN if({self.type} = 'STRING', 0D, double(replace({self.text}, '"')))
            WHEN {self.text} = 'true' THEN if({self.type} = 'BOOLEAN', 1D, 0D) ELSE 0D END"""


# Fields common to both log feeds.
EVENT_TIME = Key("@timestamp").iso_time()
RECORD_ID = Key("id", typed=True).non_empty_string()

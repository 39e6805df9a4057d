"""SQL expressions for strings and network addresses."""

from latchlog.functions.sql import literal


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or only ASCII whitespace."""
    return rf"(NOT coalesce({text} RLIKE r'\S', false))"


def matches(text: str, pattern: str) -> str:
    """Check for a full regex match. Unlike ``$``, this does not allow a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def decode_utf8(data: str) -> str:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return f"make_valid_utf8(string({data}))"


def format_log_line(text: str, tag: str | None = None, prefix: str = "") -> str:
    """Format a log line as ``TAG> `` (if a tag is given) followed by the prefix and the text."""
    full_prefix = f"{tag}> {prefix}" if tag else prefix
    return f"concat({literal(full_prefix)}, {text})"


def network_prefix(address: str, parts: int) -> str:
    """Return the first ``parts`` segments of an IPv4, IPv6 or masked address."""
    return f"substring_index(substring_index({address}, '.', {parts}), ':', {parts})"

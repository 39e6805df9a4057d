"""Checks and formatting for doubles, including very large values, infinities and NaN."""

# From this magnitude, Java 17 often emits extra digits, formatting 1e23 as 9.999999999999999E22.
_LARGE_NUMBER_THRESHOLD = "1E16"
# Enough decimal places to format any small double without an exponent.
_PLAIN_FORMAT = "concat('0.', repeat('#', 340))"


def is_finite(number: str) -> str:
    """Check that a value is neither infinite nor NaN, which Spark orders above every number."""
    return f"(abs({number}) < double('inf'))"


def finite_or_zero(number: str) -> str:
    return f"if({is_finite(number)}, {number}, 0D)"


def format_shortest(number: str) -> str:
    """Format a double as its shortest round-trip string: 10000.0, or 1.0E7 from ten million up."""
    large_expr = (
        rf"regexp_replace({_format_scientific(number)}, r'(\.\d+?)0*e\+', '$1E')"
    )
    return (
        f"if(abs({number}) < {_LARGE_NUMBER_THRESHOLD}, string({number}), {large_expr})"
    )


def format_plain(number: str) -> str:
    """Format like ``format_shortest``, but without an exponent or a trailing ``.0``."""
    large_expr = f"string(try_cast({_format_scientific(number)} AS decimal(38)))"
    default_expr = f"format_number({number}, {_PLAIN_FORMAT})"
    return f"coalesce(if(abs({number}) < {_LARGE_NUMBER_THRESHOLD}, NULL, {large_expr}), {default_expr})"


def _format_scientific(number: str) -> str:
    """Format in scientific notation with the fewest digits (15, 16 or 17) that round-trip."""
    when_clauses = (
        f"WHEN double(format_string('%.{n}e', {number})) THEN '%.{n}e'"
        for n in (14, 15)
    )
    return f"format_string(CASE {number} {' '.join(when_clauses)} ELSE '%.16e' END, {number})"

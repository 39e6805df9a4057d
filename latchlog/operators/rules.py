"""Declarative risk rules and record scoring.

Rules are Spark SQL over seven non-null inputs: ``auth_status`` and ``country`` (both upper case),
``event_type``, ``ip_address``, ``amount``, ``failed_attempts`` and ``error_msg_id``. Stream
records and typed events are normalized to these inputs first, so both are scored consistently.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from pathlib import Path

from pyspark.sql import DataFrame

from latchlog.functions.numbers import format_shortest
from latchlog.functions.sql import columns, literal


@dataclass(frozen=True)
class Rule:
    """Adds ``points`` when ``condition`` is true, with the reason ``name`` or ``name:detail``."""

    name: str
    condition: str
    points: int | str
    detail: str | None = None

    def awarded(self) -> str:
        return f"if({self.condition}, int({self.points}), 0)"

    def reason(self) -> str:
        """Return SQL for the reason text, which is null if the rule doesn't fire."""
        reason_expr = (
            f"concat_ws(':', {literal(self.name)}, string({self.detail or 'NULL'}))"
        )
        return f"if({self.condition}, {reason_expr}, NULL)"


HIGH_AMOUNT = 10_000
IS_TRANSACTION = "contains(event_type, 'TXN')"
IS_FAILED_AUTH = (
    "auth_status IN ('FAILED', 'LOCKED') OR failed_attempts >= 3"
    " OR error_msg_id BETWEEN 1101 AND 1104"
)

# IP prefixes treated as internal. '172.2' also matches public ranges such as 172.200.*.
INTERNAL_PREFIXES = (
    "10. 192.168. 172.16. 172.17. 172.18. 172.19. 172.2 172.30. 172.31.".split()
)
PRIVATE_PREFIXES = ["10.", "192.168.", *(f"172.{octet}." for octet in range(16, 32))]

# Minimum score for each risk level.
RISK_LEVEL_THRESHOLDS = {"NONE": 0, "LOW": 1, "MEDIUM": 20, "HIGH": 40, "CRITICAL": 70}

VERDICT_COLUMNS = (
    "auth_status",
    "is_failed_auth",
    "is_suspicious",
    "risk_score",
    "risk_level",
    "reasons",
)
VERDICT_SCHEMA = (
    "auth_status string, is_failed_auth boolean, is_suspicious boolean, risk_score int,"
    " risk_level string, reasons string"
)


def _is_transaction_from(prefixes: Sequence[str]) -> str:
    matches_prefix = " OR ".join(
        f"startswith(ip_address, '{prefix}')" for prefix in prefixes
    )
    return f"{IS_TRANSACTION} AND ({matches_prefix})"


STANDARD_RULES = (
    Rule(
        "HIGH_TRANSACTION_AMOUNT",
        f"amount >= {HIGH_AMOUNT}",
        30,
        format_shortest("amount"),
    ),
    Rule(
        "RESTRICTED_COUNTRY",
        "country != '' AND contains('NK,IR,CU', country)",
        40,
        "country",
    ),
    Rule(
        "REPEATED_FAILED_AUTH",
        "failed_attempts >= 3",
        "5 * least(failed_attempts, 10)",
        "failed_attempts",
    ),
    Rule(
        "INTERNAL_IP_ON_TXN", _is_transaction_from(INTERNAL_PREFIXES), 10, "ip_address"
    ),
    Rule("FAILED_TRANSACTION", f"{IS_TRANSACTION} AND auth_status = 'FAILED'", 20),
    Rule("TRANSACTION_ERROR_CODE", "error_msg_id >= 1200", 15, "error_msg_id"),
    Rule("ACCOUNT_LOCKED", "auth_status = 'LOCKED'", 25),
)


def with_conditions(rules: Sequence[Rule], **conditions: str) -> tuple[Rule, ...]:
    """Return a copy of the rule set with the named rules' conditions overridden."""
    unknown_names = conditions.keys() - {rule.name for rule in rules}
    if unknown_names:
        raise ValueError(f"no such rules: {sorted(unknown_names)}")
    return tuple(
        replace(r, condition=conditions.get(r.name, r.condition)) for r in rules
    )


# The standard rules without their three sources of false positives: partial country codes,
# public IP addresses that start with 172.2, and system errors counted as payment errors.
STRICT_RULES = with_conditions(
    STANDARD_RULES,
    RESTRICTED_COUNTRY="country IN ('NK', 'IR', 'CU')",
    INTERNAL_IP_ON_TXN=_is_transaction_from(PRIVATE_PREFIXES),
    TRANSACTION_ERROR_CODE="error_msg_id BETWEEN 1200 AND 1299",
)

RULE_SETS = {"standard": STANDARD_RULES, "strict": STRICT_RULES}


def load_rules(source: str) -> tuple[Rule, ...]:
    """Load a built-in rule set by name, or a JSON file containing a list of ``Rule`` objects."""
    if source in RULE_SETS:
        return RULE_SETS[source]
    return tuple(Rule(**entry) for entry in json.loads(Path(source).read_text("utf-8")))


def risk_score(rules: Sequence[Rule]) -> str:
    return f"({' + '.join(rule.awarded() for rule in rules) or 0})"


def fired_rules_bitmask(rules: Sequence[Rule]) -> str:
    """Return SQL for a bitmask of the rules that fire, with the first rule in the lowest bit."""
    bit_exprs = (
        f"if({rule.condition}, {1 << index}L, 0L)" for index, rule in enumerate(rules)
    )
    return f"({' + '.join(bit_exprs) or '0L'})"


def risk_level(score: str) -> str:
    (lowest_level, _), *higher_levels = RISK_LEVEL_THRESHOLDS.items()
    when_clauses = " ".join(
        f"WHEN {score} >= {min_score} THEN '{name}'"
        for name, min_score in reversed(higher_levels)
    )
    return f"CASE {when_clauses} ELSE '{lowest_level}' END"


def apply_rules(
    input_df: DataFrame, rules: Sequence[Rule] = STANDARD_RULES
) -> DataFrame:
    """Add is_failed_auth, risk_score, reasons, is_suspicious and risk_level."""
    concat_args = ", ".join(["'; '", *(rule.reason() for rule in rules)])
    scored_df = input_df.withColumns(
        columns(
            is_failed_auth=IS_FAILED_AUTH,
            risk_score=risk_score(rules),
            reasons=f"concat_ws({concat_args})",
        )
    )
    return scored_df.withColumns(
        columns(is_suspicious="risk_score > 0", risk_level=risk_level("risk_score"))
    )

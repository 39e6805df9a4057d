"""Synthetic traffic for load tests and demos. Contains no customer data.

Each generator turns ticks, rows of (seq_no, arrived_at), into stream records. Ticks can come from
a recorded stream (preserving its traffic pattern), a range, or the rate source. Every value is a
hash of the seed, the tick's sequence number and the field name, so the output is deterministic
regardless of partitioning or task retries.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.json import KEEP_NULLS_OPTION
from latchlog.functions.sql import (
    columns,
    literal,
    literals,
    to_aliased_columns,
    struct,
)
from latchlog.functions.time import (
    DISPLAY_TIME,
    ISO_MILLIS,
    format_timestamp,
    to_micros,
    timestamp,
)
from latchlog.operators.session_feed import SENSITIVE_PATHS
from latchlog.session import configure

# Percentage of authentication records with each status.
AUTH_STATUS_WEIGHTS = {
    "SUCCESS": 55,
    "FAILED": 25,
    "TIMEOUT": 8,
    "LOCKED": 7,
    "UNKNOWN": 5,
}
SESSION_STATUSES = ["IN", "OUT", "UNKNOWN", "FAILED", "TIMEOUT"]

# Error codes and descriptions for failed records.
ERROR_CODES = {
    1101: "Invalid credentials supplied",
    1102: "Account locked after repeated failures",
    1103: "Session expired or invalid token",
    1104: "Unauthorized access attempt",
    1200: "Transaction limit exceeded",
    1201: "Insufficient funds",
    1202: "Beneficiary validation failed",
    1203: "Duplicate transaction detected",
    9999: "Unknown system error",
}

_DIGITS_PER_DRAW = 14


@dataclass(frozen=True)
class ValuePools:
    """The values that generated fields are sampled from."""

    hosts: Sequence[str] = tuple(f"node-{i}.example" for i in range(1, 9))
    countries: Sequence[str] = ("AU", "BR", "DE", "FR", "GB", "IN", "JP", "US")
    event_types: Sequence[str] = tuple(
        f"WEB-{action}"
        for action in ("LOGIN", "SESSION", "VIEW", "PROFILE", "TXN", "LOGOUT")
    )
    activity_types: Sequence[str] = ("ENTRY", "BROWSE", "MONEY", "EXIT")
    paths: Sequence[str] = (
        "/signin",
        "/home",
        "/accounts",
        "/cards",
        "/signout",
        *SENSITIVE_PATHS,
    )
    shards: int = 8


DEFAULT_POOLS = ValuePools()


@dataclass(frozen=True)
class SeededRandom:
    """Builds SQL for reproducible random values per tick. Each salt gives an independent sample."""

    seed: int

    def between(self, salt: str, low: int, high: int) -> str:
        return (
            f"(pmod(xxhash64('{self.seed}/{salt}', seq_no), {high - low + 1}) + {low})"
        )

    def choice(self, salt: str, values: Sequence[str | int]) -> str:
        return f"get(array({literals(values)}), int({self.between(salt, 0, len(values) - 1)}))"

    def weighted(self, salt: str, weights: Mapping[str, int]) -> str:
        return self.choice(
            salt, [value for value, weight in weights.items() for _ in range(weight)]
        )

    def digits(self, salt: str, count: int) -> str:
        if count > _DIGITS_PER_DRAW:
            remaining_digits = self.digits(f"{salt}+", count - _DIGITS_PER_DRAW)
            return f"concat({self.digits(salt, _DIGITS_PER_DRAW)}, {remaining_digits})"
        return f"lpad({self.between(salt, 0, 10**count - 1)}, {count}, '0')"

    def hex_digits(self, salt: str, count: int) -> str:
        return f"lower(lpad(hex({self.between(salt, 0, 16**count - 1)}), {count}, '0'))"

    def token(self, salt: str) -> str:
        groups = (
            self.hex_digits(f"{salt}{n}", size)
            for n, size in enumerate((8, 4, 4, 4, 12))
        )
        return f"concat_ws('-', {', '.join(groups)})"

    def octets(self, salt: str, count: int) -> str:
        octet_exprs = (self.between(f"{salt}{n}", 1, 223) for n in range(count))
        return f"concat_ws('.', {', '.join(octet_exprs)})"


def range_ticks(
    spark: SparkSession, count: int, start: str, step: dt.timedelta
) -> DataFrame:
    """Generate ``count`` evenly spaced ticks, beginning at the ``start`` timestamp."""
    timestamp_expr = (
        f"timestamp_micros(unix_micros({timestamp(start)}) + id * {to_micros(step)})"
    )
    return (
        configure(spark)
        .range(count)
        .select(*to_aliased_columns(seq_no="id", arrived_at=timestamp_expr))
    )


def rate_ticks(spark: SparkSession, rows_per_second: int) -> DataFrame:
    """Return an unbounded stream of ticks from the rate source."""
    rate_df = (
        configure(spark)
        .readStream.format("rate")
        .option("rowsPerSecond", rows_per_second)
        .load()
    )
    return rate_df.select(*to_aliased_columns(seq_no="value", arrived_at="timestamp"))


def _with_request_fields(
    ticks: DataFrame, rng: SeededRandom, pools: ValuePools
) -> DataFrame:
    """Add the request columns shared by authentication and session records."""
    return ticks.withColumns(
        columns(
            shown_time=format_timestamp("arrived_at", DISPLAY_TIME),
            iso_time=format_timestamp("arrived_at", ISO_MILLIS),
            process=rng.digits("process", 6),
            customer=rng.digits("customer", 12),
            path=rng.choice("path", pools.paths),
            token=rng.token("token"),
            request=f"concat('REQ-', {rng.digits('request', 14)}, '-', {rng.digits('try', 7)})",
            slot=f"concat({rng.hex_digits('slot', 12)}, '-SLOT', {rng.between('lane', 1, 8)})",
        )
    )


def _as_records(
    df: DataFrame,
    rng: SeededRandom,
    pools: ValuePools,
    key_expr: str,
    fields: Mapping[str, str],
) -> DataFrame:
    common_fields = {
        "@timestamp": "iso_time",
        "Timestamp": "shown_time",
        "event_date": "substring(iso_time, 1, 10)",
        "messageType": "'DATA_MESSAGE'",
        "subscriptionFilters": "array('synthetic')",
        "logstash": struct({"hostname": rng.choice("host", pools.hosts)}),
        "jvmId": "process",
        "ifetype": "'app'",
    }
    record_cols = to_aliased_columns(
        seq_no="seq_no",
        shard_id=f"concat('shard-', pmod(xxhash64({key_expr}), {pools.shards}))",
        partition_key=key_expr,
        arrived_at="arrived_at",
        payload=f"to_json({struct({**common_fields, **fields})}, map({KEEP_NULLS_OPTION}))",
    )
    return df.select(*record_cols)


def auth_traffic(
    ticks: DataFrame, seed: int = 0, pools: ValuePools = DEFAULT_POOLS
) -> DataFrame:
    """Generate authentication feed records. About 40% of the IP addresses are private."""
    rng = SeededRandom(seed)
    ip_expr = f"""CASE {rng.between('range', 1, 5)}
        WHEN 1 THEN concat('10.', {rng.octets('address', 3)})
        WHEN 2 THEN concat('192.168.', {rng.octets('address', 2)})
        ELSE {rng.octets('address', 4)} END"""
    session_ids = (
        f"string({rng.between(f'session{n}', -(10**16), 10**16)})" for n in range(4)
    )
    random_cols = columns(
        status=rng.weighted("status", AUTH_STATUS_WEIGHTS),
        type=rng.choice("type", pools.event_types),
        country=rng.choice("country", pools.countries),
        address=ip_expr,
        sessions=f"slice(array({', '.join(session_ids)}), 1, int({rng.between('sessions', 2, 4)}))",
    )
    is_failed = "status IN ('FAILED', 'LOCKED', 'TIMEOUT')"
    error_code, error_detail = (
        rng.choice("code", values) for values in zip(*ERROR_CODES.items())
    )
    fields = {
        "id": rng.digits("id", 39),
        "message": r"""concat(
            shown_time, ' ', slot, '  ', type, '\\t', process, '\t N/A\t', customer,
            ' [GATE] [', lower(status), '] [', address, '] [', request, '] [', token, '] ',
            concat_ws(';', country, status, customer, sessions, address, path))""",
        "time_interval": "shown_time",
        "user_id": "customer",
        "event_type": "type",
        "auth_status": "status",
        "is_failed_auth": is_failed,
        "failed_attempts": f"if({is_failed}, {rng.between('attempts', 1, 5)}, 0)",
        "ErrorMsgId": f"if({is_failed}, {error_code}, 0)",
        "error_detail": f"if({is_failed}, {error_detail}, NULL)",
        "ip_address": "address",
        "country": "country",
        "app_url": "path",
        "rolb_id": "request",
        "ibf_token": "token",
        "session_ids": "sessions",
        "producer_meta": "struct(iso_time AS sent_at, seq_no AS record_no, 'synthetic' AS source)",
    }
    events_df = _with_request_fields(ticks, rng, pools).withColumns(random_cols)
    return _as_records(events_df, rng, pools, "string(pmod(seq_no, 100))", fields)


def session_traffic(
    ticks: DataFrame, seed: int = 0, pools: ValuePools = DEFAULT_POOLS
) -> DataFrame:
    """Generate session feed records, using the account number as the partition key."""
    rng = SeededRandom(seed)
    random_cols = columns(
        status=rng.choice("status", SESSION_STATUSES),
        type=rng.choice("type", pools.activity_types),
        address=rng.octets("address", 4),
    )
    error_code = rng.choice("code", ["None", *map(str, ERROR_CODES)])
    fields = {
        "id": rng.digits("id", 38),
        "message": r"""concat(
            shown_time, ' ', slot, ' `', type, '`\\t', process, '\tN/A\t', customer,
            '\t[', address, '] [', request, '] [', token, ']\t',
            concat_ws(';', status, customer, address, path))""",
        "account_number": "customer",
        "activity_type": "type",
        "auth_status": "status",
        "client_ip": "address",
        "url_path": "path",
        "session_id": "slot",
        "correlation_id": "token",
        "error_code": f"concat('ErrorMsg=', {error_code})",
    }
    events_df = _with_request_fields(ticks, rng, pools).withColumns(random_cols)
    return _as_records(events_df, rng, pools, "customer", fields)


def transaction_ticker(
    ticks: DataFrame, seed: int = 0, topic: str = "ticks"
) -> DataFrame:
    """Topic messages like 'Transaction-7 | Amount: 512.25', with amounts below 1000."""
    amount = f"{SeededRandom(seed).between('amount', 0, 99_999)} / 100"
    message_cols = to_aliased_columns(
        offset_no="seq_no",
        topic=literal(topic),
        partition_no="0",
        produced_at="arrived_at",
        msg_key="binary(NULL)",
        msg_value=f"binary(concat('Transaction-', seq_no, ' | Amount: ', {amount}))",
    )
    return ticks.select(*message_cols)

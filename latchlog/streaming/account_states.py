"""Check each payment against its account's state as of the payment time.

A stream-stream join would require a watermark. Instead, both sides are persisted, and each batch
combines its new rows with the relevant stored rows into one timeline per account.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from latchlog.functions.sql import literals, to_aliased_columns
from latchlog.operators import ordered, session_feed
from latchlog.operators.fields import EVENT_TIME, Key
from latchlog.operators.joins import lookup
from latchlog.operators.records import parse_json_objects
from latchlog.storage.loads import LoadId
from latchlog.storage.tables import MergeTable, aggregate_by_key
from latchlog.storage.workspace import cached, materialize
from latchlog.streaming.replay import replay_table_in_batches, replay
from latchlog.streaming.runner import StreamConfig, for_each_batch

STATE_TOPIC = "account-state"
# Account states in which payments are not allowed.
BLOCKING_STATES = ["held", "frozen", "deleted"]

_ACCOUNT = "account_number"
# seq_no is set for payments and null for state changes. The greater change struct takes precedence.
_TIMELINE_SCHEMA = (
    "account_number string, time timestamp, seq_no bigint,"
    " change struct<since: timestamp, partition_no: int, offset_no: bigint, state: string>"
)


def _table(spark: SparkSession, location: str) -> MergeTable:
    """Return a timeline table. Merges keep the max, as a payment's as-of change only advances."""
    merge_fn = aggregate_by_key([_ACCOUNT, "time", "seq_no"], change="max(change)")
    return MergeTable(
        spark, location, _TIMELINE_SCHEMA, merge_fn, looked_up_by=[_ACCOUNT]
    )


def _extract_payments(sessions: DataFrame) -> DataFrame:
    records = session_feed.classify_records(
        sessions, account_number=session_feed.ACCOUNT_NUMBER, time=EVENT_TIME
    )
    payments = records.filter("is_successful AND is_sensitive")
    return payments.selectExpr(_ACCOUNT, "coalesce(time, arrived_at) AS time", "seq_no")


def _extract_state_changes(messages: DataFrame) -> DataFrame:
    decoded_cols = to_aliased_columns(
        account_number="try_validate_utf8(string(msg_key))",
        payload="try_validate_utf8(string(msg_value))",
    )
    decoded = messages.filter(f"topic = '{STATE_TOPIC}'").select("*", *decoded_cols)
    parsed = parse_json_objects(
        decoded.filter(f"{_ACCOUNT} != ''"), state=Key("state").non_empty_string()
    )
    state_expr = "if(msg_value IS NULL, 'deleted', coalesce(state, 'unreadable'))"
    change_expr = (
        f"struct(produced_at AS since, partition_no, offset_no, {state_expr} AS state)"
    )
    return parsed.select(
        _ACCOUNT, *to_aliased_columns(time="produced_at", change=change_expr)
    )


def _payments_with_asof_state(timeline: DataFrame) -> DataFrame:
    """Return each payment with the latest state change at or before its timestamp."""
    order_by = ["time", "seq_no", "change"]
    last_change = ordered.latest("if(seq_no IS NULL, change, NULL)")
    with_state = ordered.running(
        materialize(timeline), [_ACCOUNT], order_by, deciding=last_change
    )
    payments = with_state.filter("seq_no IS NOT NULL")
    return payments.selectExpr(_ACCOUNT, "time", "seq_no", "deciding AS change")


def start_account_state_check(
    sessions: DataFrame, messages: DataFrame, output: str, progress: StreamConfig
) -> StreamingQuery:
    """Maintain a table of payments with their account state, correcting it for late changes."""
    spark = sessions.sparkSession
    payments = _table(spark, output)
    changes = _table(spark, progress.state("changes"))

    def process_batch(batch: DataFrame, load_id: LoadId) -> None:
        if changes.has(load_id):
            return
        with cached(batch):
            new_payments = batch.filter("seq_no IS NOT NULL")
            new_changes = batch.filter("seq_no IS NULL")
            timeline = batch.unionByName(
                changes.read_keys(new_payments.select(_ACCOUNT))
            )
            (min_change_micros,) = new_changes.selectExpr(
                "unix_micros(min(time))"
            ).first()
            if min_change_micros is not None:
                cutoffs = new_changes.groupBy(_ACCOUNT).agg(
                    *to_aliased_columns(since="min(time)")
                )
                time_filter = f"time >= timestamp_micros({min_change_micros})"
                stale = payments.read_keys(cutoffs.select(_ACCOUNT), time_filter)
                stale = lookup(stale, cutoffs, [_ACCOUNT])
                timeline = timeline.unionByName(
                    stale.filter("time >= since").drop("since")
                )
            payments.merge(_payments_with_asof_state(timeline), load_id)
            changes.merge(new_changes, load_id)

    events = _extract_payments(sessions).unionByName(
        _extract_state_changes(messages), allowMissingColumns=True
    )
    return for_each_batch(events, progress, process_batch)


def read_checked_payments(spark: SparkSession, output: str) -> DataFrame:
    """Read each payment with its account state, which is 'unknown' before the first change."""
    state_expr = "coalesce(change.state, 'unknown')"
    output_cols = to_aliased_columns(
        paid_at="time",
        account_state=state_expr,
        state_since="change.since",
        is_violation=f"{state_expr} IN ({literals(BLOCKING_STATES)})",
    )
    return _table(spark, output).read().select("seq_no", _ACCOUNT, *output_cols)


def stream_account_state_check(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Return payments with their as-of account state, flagging held, frozen and deleted accounts.

    A payment is a successful session record on a path that moves money. Its timestamp is the
    event time if valid, otherwise the arrival time.
    """
    tables = "session_stream", "topic_messages"
    feeds = [
        replay_table_in_batches(spark, data_dir, table, batches) for table in tables
    ]
    return read_checked_payments(spark, replay(start_account_state_check, *feeds))

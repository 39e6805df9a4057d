"""Parse the message feed's JSON records into a typed (message, event_time) table."""

from pyspark.sql import DataFrame

from latchlog.functions.time import parse_sql_time
from latchlog.operators.fields import Key
from latchlog.operators.records import parse_json_objects

DECLARED_LATENESS_MS = 5000


def parse_messages(records: DataFrame) -> DataFrame:
    """Keep records whose payload is a single JSON object, and add ``message`` and ``event_time``.

    Non-string messages become compact JSON, and unparseable timestamps become null.
    """
    time_key = Key("event_time")
    event_time = time_key.field(parse_sql_time(time_key.text))
    parsed = parse_json_objects(
        records, message=Key("message").as_written(), event_time=event_time
    )
    return parsed.filter("is_object").drop("is_object", "payload")

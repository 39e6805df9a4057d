"""Customer profiles parsed from the remote table's JSON column."""

from pyspark.sql import DataFrame

from latchlog.functions.sql import to_aliased_columns
from latchlog.operators.fields import Key
from latchlog.operators.records import parse_json_objects

PROFILE_FIELDS = {
    "user_id": Key("user_id", typed=True).non_empty_string(),
    "account_number": Key("account_number", typed=True).non_empty_string(),
    "segment": Key("segment").non_empty_string(),
    "home_country": Key("home_country").non_empty_string(),
}


def get_latest_profiles(customers: DataFrame, key: str, *field_names: str) -> DataFrame:
    """Return the latest profile for each value of ``key``, with the requested fields.

    A row is a valid profile if its data is a single JSON object with a user_id and the key.
    Duplicates are resolved by highest id (nulls last), with ties broken by greatest data value.
    """
    fields = {name: PROFILE_FIELDS[name] for name in ("user_id", key, *field_names)}
    return (
        parse_json_objects(customers.withColumnRenamed("data", "payload"), **fields)
        .filter(f"user_id IS NOT NULL AND {key} IS NOT NULL")
        .groupBy(key)
        .agg(
            *to_aliased_columns(
                winner=f"max(struct(id, payload, {', '.join(field_names)}))"
            )
        )
        .select(key, *(f"winner.{name}" for name in field_names))
    )

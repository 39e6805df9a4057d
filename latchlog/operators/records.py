"""Parse stream records once on input and serialize them once on output, with added JSON members.

Every step is a projection, so the same code handles batch and streaming data without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from latchlog.functions import json
from latchlog.functions.sql import columns, literal, to_aliased_columns, struct
from latchlog.operators.fields import Field


def with_pushdown_barrier(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns behind a pushdown barrier so later filters don't recompute them.

    Catalyst inlines a projected expression into every filter that it pushes down, but it doesn't
    push down filters on a generator's output.
    """
    computed_df = rows.selectExpr("*", f"{struct(expressions)} AS _computed")
    return computed_df.selectExpr("* EXCEPT (_computed)", "inline(array(_computed))")


def parse_json_objects(
    records: DataFrame, *, trailing_text: bool = False, **fields: Field
) -> DataFrame:
    """Parse each ``payload``, adding ``is_object`` and the requested fields.

    A payload must be exactly one JSON object, or start with one if ``trailing_text`` is set.
    Otherwise all its keys are treated as missing.
    """
    keys = dict.fromkeys(key for field in fields.values() for key in field.keys)
    if len({key.name for key in keys}) < len(keys):
        raise ValueError("a key must be read either typed or as text, not both")
    parser = json.leading_object if trailing_text else json.whole_object
    parse_expr, fields_expr = parser(
        "payload", ", ".join(key.declaration for key in keys)
    )
    parsed_df = records.select("*", *to_aliased_columns(_parsed=parse_expr)).select(
        "*", *to_aliased_columns(_fields=fields_expr)
    )
    column_exprs = {name: field.sql for name, field in fields.items()}
    extracted_df = with_pushdown_barrier(
        parsed_df, is_object="_fields IS NOT NULL", **column_exprs
    )
    return extracted_df.drop("_parsed", "_fields")


def parse_json_members(records: DataFrame) -> DataFrame:
    """Keep the payloads that are exactly one JSON object, and add their ``members`` as a map."""
    parse_expr, members_expr = json.whole_object("payload", None)
    parsed_df = records.select("*", *to_aliased_columns(_parsed=parse_expr))
    # Rebuilding the map deduplicates its keys, keeping the last value of each.
    objects_df = with_pushdown_barrier(
        parsed_df, members=f"map_concat({members_expr})"
    ).drop("_parsed")
    return objects_df.filter("members IS NOT NULL")


def serialize_documents(
    records: DataFrame, members: Mapping[str, str], envelope: Mapping[str, str]
) -> DataFrame:
    """Add ``document``, a single line of JSON, and ``field_names``, its sorted top-level keys.

    For ``is_error`` rows, the document is the ``envelope``. For other rows, ``members`` are merged
    into the payload's object and overwrite existing keys; a null member keeps the original value.
    In the common case, the payload is a single line with no trailing text and the merge yields no
    duplicate keys, so the members are appended to the original text. Other objects are rebuilt.
    """
    # The sentinel appears among the keys only if the payload's last byte closes its object.
    sentinel_json = literal(f'{{"{json.SENTINEL}":0}}')
    added_keys = (f"nvl2({sql}, {literal(key)}, NULL)" for key, sql in members.items())
    payload_keys = f"json_object_keys({json.append_members('payload', sentinel_json)})"
    prepared_df = records.withColumns(
        columns(
            _added=f"if(is_error, to_json({struct(envelope)}), to_json({struct(members)}))",
            _keys=f"if(is_error, NULL, concat({payload_keys}, array({', '.join(added_keys)})))",
        )
    )
    can_append = f"""array_contains(_keys, '{json.SENTINEL}')
        AND size(array_distinct(_keys)) = size(_keys)
        AND NOT contains(payload, '\\n') AND NOT contains(payload, '\\r')"""
    document_expr = f"""CASE WHEN is_error THEN _added
        WHEN _appends THEN {json.append_members('payload', '_added')}
        ELSE {json.merge_objects('payload', '_added')} END"""
    document_keys = f"if(_appends, array_remove(_keys, '{json.SENTINEL}'), json_object_keys(document))"
    return (
        prepared_df.withColumns(columns(_appends=can_append))
        .withColumns(columns(document=document_expr))
        .withColumns(
            columns(field_names=f"array_join(sort_array({document_keys}), ',')")
        )
        .drop("_added", "_keys", "_appends")
    )

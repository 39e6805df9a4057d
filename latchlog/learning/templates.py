"""Template mining on raw log lines, to detect new message types and surges in volume."""

from pyspark.sql import DataFrame, SparkSession

from latchlog.functions.sql import columns, literal, to_aliased_columns
from latchlog.functions.text import decode_utf8, is_blank
from latchlog.functions.time import hour_start
from latchlog.operators.joins import lookup
from latchlog.sources.tables import read_table
from latchlog.storage.workspace import materialize

WILDCARD = "<*>"
MIN_VARIANTS = 3
MIN_FIXED_WORDS = 2
MIN_SURGE_LINES = 5
SURGE_SCORE_THRESHOLD = 3.0

# A variable is a separator-delimited token that contains a digit or starts with a slash.
_SEPARATORS = r""" \t\r",=|()\[\]{}"""
_VARIABLE = rf"(?<![^{_SEPARATORS}])(:?)(?:/|[^{_SEPARATORS}\d]*+\d)[^{_SEPARATORS}]*+"
# Matches consecutive repeats of a phrase of up to four words.
_REPEATED_PHRASE = r"(?<= )((?:\S++ ){1,4}?)\1++"
_BASELINE_HOURS = 24


def normalize_line(line: str) -> str:
    """Return SQL that masks numbers, ids, times and paths in a line and normalises whitespace."""
    masked = f"regexp_replace({line}, {literal(_VARIABLE)}, '$1{WILDCARD}')"
    return rf"trim(regexp_replace({masked}, r'\s{{2,}}|[^\S ]', ' '))"


def learn_templates(shapes: DataFrame) -> DataFrame:
    """Infer the ``template`` of each distinct (topic, shape), where a shape is a normalised line.

    Repeated phrases are collapsed so that lists of any length share a template. Masking misses
    variables that look like words, so a word is also treated as a variable if several shapes
    differ only in that word. Shapes are matched on a hash of their remaining words, computed by
    XORing that word's hash out of the full shape hash, so the cost is linear in the word count.
    """
    collapsed = f"trim(regexp_replace(concat(' ', shape, ' '), {literal(_REPEATED_PHRASE)}, '$1'))"
    tokenized = shapes.withColumns(
        columns(words=f"split({collapsed}, ' ')", shape_id=f"md5({collapsed})")
    )
    shape_hash = "aggregate(transform(words, (w, i) -> xxhash64(w, i)), 0L, (a, b) -> a ^ b) AS whole"
    words = (
        tokenized.filter(
            f"array_size(array_remove(words, '{WILDCARD}')) > {MIN_FIXED_WORDS}"
        )
        .selectExpr("topic", "shape_id", "words", shape_hash)
        .distinct()
        .selectExpr("topic", "shape_id", "whole", "posexplode(words) AS (place, word)")
        .withColumns(columns(context="whole ^ xxhash64(word, place)"))
    )
    context_key = ["topic", "place", "context"]
    variable_contexts = (
        words.groupBy(*context_key).count().filter(f"count >= {MIN_VARIANTS}")
    )
    # The size of each collected list is bounded by the length of its line.
    variable_positions = (
        lookup(words, variable_contexts, context_key, "left_semi")
        .groupBy("topic", "shape_id")
        .agg(*to_aliased_columns(places="collect_list(place)"))
    )
    masked_words = (
        f"transform(words, (w, i) -> if(array_contains(places, i), '{WILDCARD}', w))"
    )
    return lookup(tokenized, variable_positions, ["topic", "shape_id"]).selectExpr(
        "topic", "shape", f"array_join({masked_words}, ' ') AS template"
    )


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per topic, template and hour, flagging templates that are new or surging.

    ``expected_lines`` is the template's hourly mean over the previous 24 hours, and ``surge_score``
    is the excess over that in Poisson standard deviations. Every non-blank line is counted once.
    """
    lines = read_table(spark, data_dir, "topic_messages").selectExpr(
        "topic",
        f"{hour_start('produced_at')} AS hour_start",
        rf"explode(split({decode_utf8('msg_value')}, '\n')) AS line",
    )
    hourly_counts = materialize(
        lines.filter(f"NOT {is_blank('line')}")
        .groupBy(
            "topic", "hour_start", *to_aliased_columns(shape=normalize_line("line"))
        )
        .count()
    )
    templates = learn_templates(
        materialize(hourly_counts.select("topic", "shape").distinct())
    )

    # Window partitions hold one row per hour, so frequent templates don't cause skew.
    window_spec = (
        "PARTITION BY topic, template ORDER BY unix_seconds(hour_start) div 3600"
    )
    baseline_window = f"OVER ({window_spec} RANGE BETWEEN {_BASELINE_HOURS} PRECEDING AND 1 PRECEDING)"
    baseline_cols = columns(
        expected_lines=f"coalesce(sum(line_count) {baseline_window}, 0) / {_BASELINE_HOURS}",
        is_new=f"row_number() OVER ({window_spec}) = 1",
    )
    surge_score = "(line_count - expected_lines) / sqrt(expected_lines + 1)"
    is_surge = (
        f"line_count >= {MIN_SURGE_LINES} AND {surge_score} >= {SURGE_SCORE_THRESHOLD}"
    )
    return (
        lookup(hourly_counts, templates, ["topic", "shape"], "inner")
        .groupBy("topic", "template", "hour_start")
        .agg(*to_aliased_columns(line_count="sum(count)"))
        .withColumns(baseline_cols)
        .withColumns(columns(surge_score=surge_score, is_surge=is_surge))
    )

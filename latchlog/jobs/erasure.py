"""Erase the records of deleted accounts from the JSON archives."""

from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession

from latchlog.functions.sql import columns, expand_template, literal, to_aliased_columns
from latchlog.functions.text import matches
from latchlog.operators.customers import get_latest_profiles
from latchlog.operators.fields import Field, Key
from latchlog.operators.joins import lookup
from latchlog.operators.records import parse_json_objects
from latchlog.sources.archive import read_lines
from latchlog.sources.tables import read_table
from latchlog.storage.folder import Folder
from latchlog.storage.workspace import Workspace, materialize, create_scratch_workspace
from latchlog.streaming.account_states import STATE_TOPIC
from latchlog.streaming.operations_log import run_main_jobs

# JSON keys that may contain a customer identifier, and each feed's processing timestamp key.
SEARCHED_KEYS = ("user_id", "account_number", "message", "rawPayload", "raw_record")
PROCESSING_TIME_KEYS = {
    "auth": "processingTimestamp",
    "session": "processing_timestamp",
}

_WORK, _PLAN = "_erasure", "plan.json"
_LINE_KEY = ["file", "digest"]


def get_erased_identifiers(messages: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the account numbers and user IDs of deleted accounts in an ``identifier`` column.

    An account is deleted if its latest message is a tombstone in every partition it appears in.
    """
    deleted_accounts = (
        messages.filter(
            f"topic = '{STATE_TOPIC}' AND {matches('string(msg_key)', '[0-9]{12}')}"
        )
        .groupBy("partition_no", *to_aliased_columns(account_number="string(msg_key)"))
        .agg(*to_aliased_columns(is_live="max_by(msg_value IS NOT NULL, offset_no)"))
        .groupBy("account_number")
        .agg(*to_aliased_columns(is_live="bool_or(is_live)"))
        .filter("NOT is_live")
    )
    owners = get_latest_profiles(customers, "account_number", "user_id")
    identifier_expr = (
        "explode(array_compact(array(account_number, user_id))) AS identifier"
    )
    return (
        deleted_accounts.join(owners, "account_number", "left")
        .selectExpr(identifier_expr)
        .distinct()
    )


def _searched_values_field() -> Field:
    """Build an array field with the string and integer values of ``SEARCHED_KEYS``."""
    keys = tuple(map(Key, SEARCHED_KEYS))
    # Check for null first, because checking the type of a missing key parses the line again.
    value_exprs = (
        f"if({key.text} IS NULL OR {matches(key.text, '-?[0-9]+')}, {key.text}, {key.string().sql})"
        for key in keys
    )
    return Field(f"array({', '.join(value_exprs)})", keys)


def _contains_identifier(text: str) -> str:
    escaped = rf"regexp_replace(identifier, r'\p{{Punct}}', {literal(r'\\$0')})"
    return f"contains({text}, identifier) AND {text} RLIKE '(?<![0-9])' || {escaped} || '(?![0-9])'"


def _find_matching_lines(lines: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Find lines whose ``texts`` contain an identifier with no adjacent digit, and count all lines.

    In any match, the identifier's first digit sequence is a complete digit sequence in the text,
    so these tokens serve as the join key. The texts only need to be carried through the join if
    an identifier contains non-digit characters.

    Returns one row per matching line with its ``archive_day``, ``file`` and ``digest``, plus one
    row per day and file with a null digest and the total line ``count``.
    """
    identifier_tokens = (
        identifiers.filter("identifier != ''")
        .selectExpr("identifier", "regexp_extract(identifier, '[0-9]+', 0) AS run")
        .withColumns(columns(is_number="identifier = run"))
    )
    aggregates = to_aliased_columns(
        shortest="coalesce(min(length(nullif(run, ''))), 1)",
        others="any(NOT is_number)",
    )
    min_length, has_non_numeric = identifier_tokens.agg(*aggregates).first()
    # Shorter tokens, such as parts of timestamps and addresses, can't match and would be hot keys.
    tokens_expr = f"array_distinct(regexp_extract_all(concat_ws(' ', texts), '[0-9]{{{min_length},}}', 0))"
    match_conditions = ["is_number"]
    if has_non_numeric:
        tokens_expr = f"array_append({tokens_expr}, '')"
        match_conditions += [
            _contains_identifier(f"texts[{n}]") for n in range(len(SEARCHED_KEYS))
        ]

    # Count each line via a sentinel token, which never matches and is unique to avoid a hot key.
    indexed_lines = lines.withColumns(columns(place="monotonically_increasing_id()"))
    line_tokens = indexed_lines.selectExpr(
        "*", f"explode(array_append({tokens_expr}, '#' || place)) AS run"
    )
    is_sentinel = "startswith(run, '#')"
    matches_and_sentinels = lookup(line_tokens, identifier_tokens, ["run"]).filter(
        " OR ".join([is_sentinel, *match_conditions])
    )
    match_columns = to_aliased_columns(
        **expand_template(f"if({is_sentinel}, NULL, {{}})", ["digest", "place"])
    )
    return (
        matches_and_sentinels.groupBy("archive_day", "file", *match_columns)
        .count()
        .drop("place")
    )


def _read_lines_with_digest(
    spark: SparkSession, paths: list[str], root: str
) -> DataFrame:
    lines = read_lines(spark, paths, root=root).select("value", "file", "block_start")
    return lines.withColumns(columns(digest="unhex(sha2(value, 256))"))


def erase(
    archive: str,
    identifiers: DataFrame,
    delete_path: Callable[[str], None],
    time_key: str = PROCESSING_TIME_KEYS["auth"],
) -> DataFrame:
    """Rewrite affected files without the lines that match ``identifiers``, preserving line order.

    The caller supplies ``delete_path`` because the archive's owner is responsible for deletion.
    All replacements are staged and listed in a plan before any original is deleted, so a run
    after an interruption first completes the pending plan. Returns the line counts before and
    after erasure and the number of lines to erase, for each day of ``time_key``.
    """
    spark = identifiers.sparkSession
    folder = Folder(spark, archive)
    for staging_dir in folder.find(f"{_WORK}-*"):
        _commit_replacements(folder, staging_dir, delete_path)

    def read_current_lines(**fields: Field) -> DataFrame:
        lines = _read_lines_with_digest(spark, [archive], archive).withColumnRenamed(
            "value", "payload"
        )
        parsed = parse_json_objects(lines, time=Key(time_key).as_text(), **fields)
        return parsed.select(
            *_LINE_KEY, *fields, *to_aliased_columns(archive_day="date(left(time, 10))")
        )

    def aggregate_by_day(lines: DataFrame, **aggregates: str) -> DataFrame:
        return materialize(
            lines.groupBy("archive_day").agg(*to_aliased_columns(**aggregates))
        )

    scan_results = materialize(
        _find_matching_lines(
            read_current_lines(texts=_searched_values_field()), identifiers
        )
    )
    total_lines_expr = "sum(count) FILTER (WHERE digest IS NULL)"
    counts_before = aggregate_by_day(
        scan_results, lines_before=total_lines_expr, lines_erased="count(digest)"
    )
    lines_to_erase = scan_results.filter("digest IS NOT NULL").select(_LINE_KEY)
    # One row per affected file.
    labels = lines_to_erase.selectExpr("file", "md5(file)").distinct().collect()
    if labels:
        _commit_replacements(
            folder,
            _write_replacements(folder, lines_to_erase.distinct(), labels),
            delete_path,
        )
    counts_after = aggregate_by_day(read_current_lines(), lines_after="count(*)")
    return lookup(counts_before, counts_after, ["archive_day"]).fillna(
        0, ["lines_after"]
    )


def _write_replacements(
    folder: Folder, lines_to_erase: DataFrame, labels: list[Row]
) -> str:
    """Stage the affected files' retained lines and a plan mapping each file to its replacement."""
    path_hashes = {
        Folder(folder.spark, unquote(file)).uri: path_hash for file, path_hash in labels
    }
    lines = _read_lines_with_digest(folder.spark, list(path_hashes), folder.uri)
    lines = lines.withColumns(
        columns(place="monotonically_increasing_id()", old="md5(file)")
    )
    retained_lines = lookup(lines, lines_to_erase, _LINE_KEY, "left_anti").repartition(
        "old"
    )
    sorted_lines = retained_lines.sortWithinPartitions(
        "old", "block_start", "place"
    ).select("value", "old")

    staging = Workspace(folder.spark, folder.uri, _WORK)
    sorted_lines.write.partitionBy("old").text(
        staging.path("new"), compression="none", lineSep="\n"
    )
    staged_files = {
        name.split("/")[1]: name for name in staging.find("new/old=*/part-*")
    }
    prefix_length = len(folder.uri) + 1
    plan = {
        path[prefix_length:]: staged_files.get(f"old={path_hash}")
        for path, path_hash in path_hashes.items()
    }
    staging.write_note(_PLAN, plan)
    return staging.name


def _commit_replacements(
    folder: Folder, staging_dir: str, delete_path: Callable[[str], None]
) -> None:
    """Apply a plan's pending replacements. If there is no plan, no file has been modified yet."""
    plan = (
        folder.read_note(f"{staging_dir}/{_PLAN}")
        if folder.exists(f"{staging_dir}/{_PLAN}")
        else {}
    )
    for name, replacement in plan.items():
        is_pending = replacement and folder.exists(f"{staging_dir}/{replacement}")
        if (is_pending or not replacement) and folder.exists(name):
            delete_path(folder.path(name))
        if is_pending:
            folder.move(f"{staging_dir}/{replacement}", name)
    delete_path(folder.path(staging_dir))


def archive_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both archives, erase deleted accounts and their users, and report daily line counts.

    Error envelopes are searched too. Erased lines and remaining lines are counted independently,
    so reconciling their sum with the original count verifies that nothing else was lost.
    """
    workspace = create_scratch_workspace(spark, "erasure")
    tables = (
        read_table(spark, data_dir, name)
        for name in ("topic_messages", "remote_customers")
    )
    identifiers = materialize(get_erased_identifiers(*tables))
    reports = (
        erase(
            archive, identifiers, workspace.discard, PROCESSING_TIME_KEYS[feed]
        ).selectExpr(f"'{feed}' AS feed", "*")
        for feed, archive in run_main_jobs(
            workspace, data_dir, log_level="ERROR"
        ).items()
    )
    return reduce(DataFrame.union, reports)

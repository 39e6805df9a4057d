"""What the queries must return: their plain SQL, or else a brute-force version in Python."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import fmean

from latchlog import plain_sql
from tests import by_hand
from tests.by_hand import (
    get_valid_auth_records,
    auth_records,
    event_time,
    get_valid_session_records,
    text,
)
from tests.support import assert_rows, group_by

SQL_STATEMENTS = plain_sql.load_statements()
REFERENCE_QUERIES = {}


def register_reference(schema):
    """Register a function of the tables that yields the rows of the query with its name."""

    def register(rows):
        REFERENCE_QUERIES[rows.__name__] = (" ".join(schema.split()), rows)
        return rows

    return register


def assert_result(name, result, tables):
    if name in SQL_STATEMENTS:
        columns, rows = tables.sql(SQL_STATEMENTS[name])
        assert result.columns == columns
        assert_rows(result, rows)
    else:
        schema, rows = REFERENCE_QUERIES[name]
        assert_rows(result, rows(tables), schema)


def _to_millis(span):
    return span // dt.timedelta(milliseconds=1)


def _get_alerts(tables):
    return [record for record in get_valid_session_records(tables) if record.suspicious]


@register_reference(
    """seq_no bigint, auth_status string, country string, event_type string, ip_address string,
    amount double, failed_attempts int, error_msg_id int"""
)
def auth_rule_inputs(tables):
    for r in get_valid_auth_records(tables):
        yield r.seq_no, r.status, r.country, r.event_type, r.address, r.amount, r.attempts, r.code


@register_reference(
    """seq_no bigint, folder string, is_error boolean, auth_status string,
    is_failed_auth boolean, is_suspicious boolean, risk_score int, risk_level string,
    reasons string"""
)
def risk_scoring_job(tables):
    for r in auth_records(tables):
        place = r.seq_no, f"{r.arrived_at:year=%Y/month=%m/day=%d}", r.is_error
        if r.is_error:
            yield *place, *[None] * 6
        else:
            yield *place, r.status, r.failed, r.suspicious, r.score, r.level, r.reasons


@register_reference(
    """risk_level string, record_count bigint, failed_records bigint, score_sum bigint,
    user_count bigint"""
)
def risk_level_summary(tables):
    by_level = group_by(get_valid_auth_records(tables), lambda r: r.level)
    for level in by_hand.RISK_LEVELS:
        rows = by_level[level]
        users = {text(r.fields, "user_id") for r in rows} - {None}
        yield level, len(rows), sum(r.failed for r in rows), sum(
            r.score for r in rows
        ), len(users)


@register_reference(
    """seq_no bigint, is_error boolean, is_failed_auth boolean, is_successful boolean,
    is_suspicious boolean, event_date string"""
)
def session_alert_job(tables):
    for r in by_hand.session_records(tables):
        if r.is_error:
            yield r.seq_no, True, None, None, None, None
        else:
            yield r.seq_no, False, r.failed, r.status == "IN", r.suspicious, r.date


def _format_fields(fields, absent, *keys):
    values = (fields.get(key, absent) for key in keys)
    return [
        str(v) if isinstance(v, str | bool | None) else by_hand.to_compact_json(v)
        for v in values
    ]


@register_reference("seq_no bigint, kind string, line string")
def session_log_lines(tables):
    keys = ("account_number", "client_ip", "url_path", "@timestamp")
    for r in get_valid_session_records(tables):
        account, address, path, _ = _format_fields(r.fields, "N/A", *keys)
        audit = (
            f"PROCESSED | account={account} auth={r.status} ip={address} path={path}"
            f" failed={r.failed} suspicious={r.suspicious}"
        )
        yield r.seq_no, "audit", audit
        if r.suspicious:
            alert = (
                "[ALERT] Suspicious transaction: account={} ip={} path={} timestamp={}"
            )
            yield r.seq_no, "warning", f"SUSPICIOUS ACTIVITY DETECTED: {audit}"
            yield r.seq_no, "alert", alert.format(
                *_format_fields(r.fields, None, *keys)
            )


def _parse_log_line(line):
    word, bracketed = r"([^\s\\]+)", r" \[([^\]]*)\]"
    layout = rf"(\d\d-\d\d-\d{{4}} \S{{12}}) {word}  {word}\\t{word}\t N/A\t{word}{bracketed * 5} "
    found = re.match(layout, line, re.ASCII)
    if not found:
        return None
    time, slot, event_type, _, user, _, _, address, _, _ = found.groups()
    time = by_hand.parse_timestamp(time, "%d-%m-%Y %H:%M:%S.%f")
    tail = line[found.end() :].split(";")
    if time and len(tail) >= 6:
        return (
            time,
            slot,
            event_type,
            user,
            address,
            tail[0],
            tail[1],
            tail[-1],
            len(tail) - 5,
        )
    return None


@register_reference(
    """seq_no bigint, parsed boolean, logged_at timestamp, slot string, event_type string,
    user_id string, ip_address string, country string, auth_status string, app_url string,
    session_count int, status_agrees boolean"""
)
def auth_message_parse(tables):
    for r in get_valid_auth_records(tables):
        if isinstance(message := r.fields.get("message"), str):
            if parts := _parse_log_line(message.split("\n")[0]):
                yield r.seq_no, True, *parts, parts[6] == r.status
            else:
                yield r.seq_no, False, *[None] * 10


def _list_failed_checks(fields, codes):
    attempts = fields.get("failed_attempts")
    code = fields.get("ErrorMsgId")
    amount = fields.get("amount", 0)
    statuses = "SUCCESS|FAILED|TIMEOUT|LOCKED|UNKNOWN"
    holds = {
        "id": by_hand.matches_pattern(r"\d{39}", fields.get("id")),
        "@timestamp": event_time(fields),
        "user_id": by_hand.matches_pattern(r"\d{12}", fields.get("user_id")),
        "auth_status": by_hand.matches_pattern(statuses, fields.get("auth_status")),
        "country": by_hand.matches_pattern("[A-Z]{2}", fields.get("country")),
        "failed_attempts": by_hand.is_number(attempts)
        and attempts >= 0
        and attempts % 1 == 0,
        "ErrorMsgId": by_hand.is_number(code) and code in codes,
        "amount": by_hand.is_number(amount) and amount >= 0,
    }
    return ",".join(key for key, fine in holds.items() if not fine)


@register_reference("seq_no bigint, is_valid boolean, problems string")
def auth_validation_quarantine(tables):
    codes = {0, *(row.code for row in tables.rows("error_codes"))}
    for r in tables.rows("auth_stream"):
        if (fields := by_hand.parse_leading_object(r.payload)) is None:
            yield r.seq_no, False, (
                "blank" if by_hand.is_blank(r.payload) else "not_object"
            )
        else:
            problems = _list_failed_checks(fields, codes)
            yield r.seq_no, not problems, problems


@register_reference(
    """seq_no bigint, element_no int, outcome string, record_id string, risk_score int,
    risk_level string"""
)
def dead_letter_replay(tables):
    for r in (record for record in auth_records(tables) if record.is_error):
        outcome = "array"
        contents = by_hand.parse_strict_json(r.payload)
        if isinstance(contents, str):
            outcome = "string"
            contents = [by_hand.parse_strict_json(contents)]
        numbered = enumerate(contents if isinstance(contents, list) else [], 1)
        found = {
            place: by_hand.judge(item)
            for place, item in numbered
            if isinstance(item, dict)
        }
        for place, item in found.items():
            name = (
                item.fields.get("id")
                if isinstance(item.fields.get("id"), str)
                else None
            )
            yield r.seq_no, place, outcome, name, item.score, item.level
        if not found:
            yield r.seq_no, 0, "unrecoverable", None, None, None


@register_reference(
    """feed string, arrival_day date, received bigint, blank bigint, dropped bigint,
    envelopes bigint, enriched bigint, suspicious bigint"""
)
def record_accounting(tables):
    for feed, judge in (("auth", auth_records), ("session", by_hand.session_records)):
        kept = group_by(judge(tables), lambda r: r.arrived_at.date())
        received = group_by(
            tables.rows(f"{feed}_stream"), lambda r: r.arrived_at.date()
        )
        for day, rows in received.items():
            blank = sum(by_hand.is_blank(r.payload) for r in rows)
            good = [r for r in kept[day] if not r.is_error]
            fates = (
                blank,
                len(rows) - blank - len(kept[day]),
                len(kept[day]) - len(good),
                len(good),
            )
            yield feed, day, len(rows), *fates, sum(r.suspicious for r in good)


@register_reference(
    """feed string, field_name string, json_type string, record_count bigint, share double,
    first_day date, last_day date"""
)
def payload_schema_profile(tables):
    names = {
        str: "string",
        bool: "boolean",
        type(None): "null",
        list: "array",
        dict: "object",
    }
    for feed in ("auth", "session"):
        objects = by_hand.parse_json_records(tables, f"{feed}_stream")
        seen = defaultdict(list)
        for r in objects:
            for key, value in r.fields.items():
                seen[key, names.get(type(value), "number")].append(r.arrived_at.date())
        for kind, days in seen.items():
            yield feed, *kind, len(days), len(days) / len(objects), min(days), max(days)


@register_reference(
    """auth_status string, by_sender boolean, by_risk_job boolean, by_alert_rule boolean,
    record_count bigint, agree boolean"""
)
def failed_definition_comparison(tables):
    def verdicts(r):
        sent = r.fields.get("is_failed_auth")
        by_sender = sent if isinstance(sent, bool) else None
        return (
            r.status,
            by_sender,
            r.failed,
            r.status in ("FAILED", "UNKNOWN", "TIMEOUT"),
        )

    for key, count in Counter(map(verdicts, get_valid_auth_records(tables))).items():
        yield *key, count, len(set(key[1:]) - {None}) == 1


@register_reference(
    """feed string, seq_no bigint, event_time timestamp, user_id string, ip_address string,
    url_path string, is_failed_auth boolean, is_suspicious boolean"""
)
def unified_auth_log(tables):
    for r in get_valid_auth_records(tables):
        texts = (text(r.fields, key) for key in ("user_id", "ip_address", "app_url"))
        yield "auth", r.seq_no, event_time(r.fields), *texts, r.failed, r.suspicious
    owners = by_hand.resolve_profiles(tables, "account_number")
    for r in get_valid_session_records(tables):
        user = owners.get(text(r.fields, "account_number"), {}).get("user_id")
        texts = user, text(r.fields, "client_ip"), text(r.fields, "url_path")
        yield "session", r.seq_no, event_time(r.fields), *texts, r.failed, r.suspicious


@register_reference(
    """alert_seq_no bigint, user_id string, auth_seq_no bigint, risk_score int,
    risk_level string, age_ms bigint"""
)
def alert_last_risk(tables):
    scores = defaultdict(list)
    for r in get_valid_auth_records(tables):
        if (user := text(r.fields, "user_id")) and (time := event_time(r.fields)):
            scores[user].append((time, r.seq_no, r.score, r.level))
    for feed, seq_no, time, user, *_, suspicious in unified_auth_log(tables):
        if feed == "session" and suspicious:
            if match := max(
                (s for s in scores[user] if time and s[0] <= time), default=None
            ):
                yield seq_no, user, *match[1:], _to_millis(time - match[0])
            else:
                yield seq_no, user, None, None, None, None


def _group_by_session(records):
    """Each session's records with a valid time, in order."""
    timed = [
        r for r in records if text(r.fields, "session_id") and event_time(r.fields)
    ]
    for r in timed:
        r.time = event_time(r.fields)
    timed.sort(key=lambda r: (r.time, r.seq_no))
    return group_by(timed, lambda r: r.fields["session_id"])


def _count_funnel_stages(steps):
    stages = [
        lambda r, since: r.status == "IN",
        lambda r, since: r.sensitive and r.time > since,
        lambda r, since: r.sensitive and r.status == "IN" and r.time >= since,
        lambda r, since: r.status == "OUT" and r.time > since,
    ]
    since = None
    for reached, fits in enumerate(stages):
        if not (since := next((r.time for r in steps if fits(r, since)), None)):
            return reached
    return len(stages)


@register_reference(
    """start_day date, session_count bigint, signed_in bigint, attempted bigint, paid bigint,
    signed_out bigint"""
)
def session_payment_funnel(tables):
    sessions = _group_by_session(get_valid_session_records(tables)).values()
    for day, started in group_by(sessions, lambda steps: steps[0].time.date()).items():
        reached = [_count_funnel_stages(steps) for steps in started]
        yield day, *(sum(count >= stage for count in reached) for stage in range(5))


@register_reference("session_id string, moves bigint, surprise double")
def session_path_surprise(tables):
    firsts = {
        r.payload: r
        for r in reversed(get_valid_session_records(tables))
        if text(r.fields, "url_path")
    }
    sessions = _group_by_session(firsts.values())
    routes = {
        name: [r.fields["url_path"] for r in steps] for name, steps in sessions.items()
    }
    paths = len({path for route in routes.values() for path in route})
    moves = Counter(move for route in routes.values() for move in pairwise(route))
    leaving = Counter(start for start, _ in moves.elements())
    for name, route in routes.items():
        if chances := [
            (moves[a, b] + 1) / (leaving[a] + paths) for a, b in pairwise(route)
        ]:
            yield name, len(chances), fmean(-math.log(chance) for chance in chances)


@register_reference("seq_no bigint, message string, event_time timestamp")
def message_table_select(tables):
    return [(r.seq_no, r.message, r.time) for r in by_hand.messages(tables)]


@register_reference("message string, processed_time timestamp, copies bigint")
def message_table_insert(tables):
    def stamped(r):
        return r.message, r.arrived_at.replace(
            microsecond=r.arrived_at.microsecond // 1000 * 1000
        )

    copies = Counter(map(stamped, by_hand.messages(tables)))
    return [(*row, count) for row, count in copies.items()]


@register_reference(
    """arrival_day date, row_count bigint, untimed bigint, out_of_order bigint, late bigint,
    max_behind_ms bigint"""
)
def lateness_audit(tables):
    rows, newest = by_hand.messages(tables), None
    for r in rows:
        newest = max(filter(None, [newest, r.time]), default=None)
        r.behind = _to_millis(newest - r.time) if r.time else 0
    for day, group in group_by(rows, lambda r: r.arrived_at.date()).items():
        behind = [r.behind for r in group]
        beyond = (sum(span > bound for span in behind) for bound in (0, 5000))
        yield day, len(group), sum(not r.time for r in group), *beyond, max(behind)


@register_reference(
    """folder_year string, folder_month string, folder_day string, risk_level string,
    line_count bigint, failed_lines bigint, score_sum bigint"""
)
def archive_day_scan(tables):
    def place(r):
        return *f"{r.arrived_at:%Y %m %d}".split(), "ERROR" if r.is_error else r.level

    for key, rows in group_by(auth_records(tables), place).items():
        if ("2025", "12", "29") <= key[:3] <= ("2026", "01", "04"):
            good = [r for r in rows if not r.is_error]
            yield *key, len(rows), sum(r.failed for r in good), sum(
                r.score for r in good
            )


@register_reference(
    "archive_day date, age_days int, expired boolean, lines_before bigint, lines_after bigint"
)
def archive_retention(tables):
    lines = Counter(r.arrived_at.date() for r in auth_records(tables))
    for day, count in lines.items():
        age = (max(lines) - day).days
        yield day, age, age >= 30, count, 0 if age >= 30 else count


@register_reference(
    "event_day string, arrival_day date, line_count bigint, days_late int"
)
def archive_refile_by_event_day(tables):
    times = ((event_time(r.fields or {}), r.arrived_at) for r in auth_records(tables))
    lines = Counter((time and time.date(), arrival.date()) for time, arrival in times)
    for (day, arrival), count in lines.items():
        yield str(day or "unknown"), arrival, count, day and (arrival - day).days


@register_reference("bucket string, line string, copies bigint")
def topic_archive_job(tables):
    lines = Counter(
        (f"{m.produced_at:%Y-%m-%d--%H}", line)
        for m in by_hand.decode_topic_messages(tables)
        for line in m.text.split("\n")
    )
    return [(*key, count) for key, count in lines.items()]


@register_reference(
    """archive_day date, line_count bigint, total_bytes bigint, file_count bigint,
    largest_file_bytes bigint"""
)
def archive_compaction(tables):
    for day, rows in group_by(
        by_hand.decode_topic_messages(tables), lambda m: m.produced_at.date()
    ).items():
        content = "".join(f"{m.text}\n" for m in rows).encode()
        yield day, content.count(b"\n"), len(content), 1, len(content)


@register_reference("topic string, partition_no int, offset_no bigint, line string")
def topic_echo_job(tables):
    for m in by_hand.decode_topic_messages(tables):
        yield m.topic, m.partition_no, m.offset_no, f"MSG> Processed: {m.text}"


@register_reference(
    "topic string, place int, partition_no int, offset_no bigint, preview string"
)
def topic_peek(tables):
    rows = sorted(
        tables.rows("topic_messages"), key=lambda m: (m.partition_no, m.offset_no)
    )
    for topic, messages in group_by(rows, lambda m: m.topic).items():
        for place, m in enumerate(messages[:5], 1):
            preview = (
                None
                if m.msg_value is None
                else m.msg_value.decode("utf-8", "replace")[:300]
            )
            yield topic, place, m.partition_no, m.offset_no, preview


@register_reference(
    "topic string, partition_no int, key_hex string, offset_no bigint, value_text string"
)
def topic_latest_per_key(tables):
    rows = sorted(tables.rows("topic_messages"), key=lambda m: m.offset_no)
    latest = {
        (m.topic, m.partition_no, m.msg_key.hex()): m
        for m in rows
        if m.msg_key is not None
    }
    for key, m in latest.items():
        if m.msg_value is not None:
            yield *key, m.offset_no, m.msg_value.decode("utf-8", "replace")


@register_reference(
    """seq_no bigint, topic string, msg_key string, risk_score int, risk_level string,
    reasons string"""
)
def topic_publish_high_risk(tables):
    for r in get_valid_auth_records(tables):
        if r.level in ("HIGH", "CRITICAL"):
            yield r.seq_no, "risk-alerts", text(
                r.fields, "user_id"
            ), r.score, r.level, r.reasons


@register_reference(
    """record_id string, first_seq_no bigint, last_seq_no bigint, deliveries bigint,
    auth_status string, risk_score int, risk_level string"""
)
def risk_table_upsert(tables):
    for name, rows in group_by(
        get_valid_auth_records(tables), lambda r: text(r.fields, "id")
    ).items():
        if name:
            last = rows[-1]
            yield name, rows[0].seq_no, last.seq_no, len(
                rows
            ), last.status, last.score, last.level


@register_reference(
    """window_start timestamp, risk_level string, record_count bigint, failed_records bigint,
    score_sum bigint, max_score int"""
)
def stream_risk_windows(tables):
    def window(r):
        time = event_time(r.fields) or r.arrived_at
        return (
            time.replace(minute=time.minute // 5 * 5, second=0, microsecond=0),
            r.level,
        )

    for key, rows in group_by(get_valid_auth_records(tables), window).items():
        scores = [r.score for r in rows]
        yield *key, len(rows), sum(r.failed for r in rows), sum(scores), max(scores)


@register_reference(
    """seq_no bigint, user_id string, risk_score int, known_customer boolean, segment string,
    home_country string, is_abroad boolean"""
)
def stream_customer_enrichment(tables):
    profiles = by_hand.resolve_profiles(tables, "user_id")
    for r in get_valid_auth_records(tables):
        user, country = text(r.fields, "user_id"), text(r.fields, "country")
        segment, home = (
            text(profiles.get(user, {}), key) for key in ("segment", "home_country")
        )
        is_abroad = country and home and country.upper() != home.upper()
        yield r.seq_no, user, r.score, user in profiles, segment, home and home.upper(), is_abroad


@register_reference(
    "seq_no bigint, record_id string, arrived_at timestamp, is_suspicious boolean"
)
def stream_drop_resends(tables):
    seen = set()
    for r in get_valid_session_records(tables):
        name = text(r.fields, "id")
        if name is None or name not in seen:
            yield r.seq_no, name, r.arrived_at, r.suspicious
        seen.add(name)


@register_reference(
    """seq_no bigint, user_id string, failures bigint, first_failure_seq_no bigint,
    same_address boolean"""
)
def stream_success_after_failures(tables):
    streaks = defaultdict(list)
    for r in get_valid_auth_records(tables):
        user = text(r.fields, "user_id")
        if user and r.status in ("FAILED", "LOCKED"):
            streaks[user].append(r)
        elif r.status == "SUCCESS" and len(streak := streaks.pop(user, [])) >= 3:
            same_address = r.address != "" and r.address == streak[-1].address
            yield r.seq_no, user, len(streak), streak[0].seq_no, same_address


@register_reference(
    """first_seq_no bigint, account_number string, opened_at timestamp, last_seq_no bigint,
    alerts bigint"""
)
def stream_alert_suppression(tables):
    incidents = []
    current = {}
    hold = dt.timedelta(minutes=15)
    for r in _get_alerts(tables):
        r.account = text(r.fields, "account_number")
        if (
            r.account
            and r.account in current
            and r.arrived_at < current[r.account][0].until
        ):
            current[r.account].append(r)
        else:
            r.until, current[r.account] = r.arrived_at + hold, [r]
            incidents.append(current[r.account])
    for alerts in incidents:
        first = alerts[0]
        yield first.seq_no, first.account, first.arrived_at, alerts[-1].seq_no, len(
            alerts
        )


@register_reference(
    """alert_seq_no bigint, ip_address string, failures bigint, max_score int,
    last_failure timestamp"""
)
def stream_alert_correlation(tables):
    failures = defaultdict(list)
    reach = dt.timedelta(minutes=10)
    for r in get_valid_auth_records(tables):
        if r.failed and (time := event_time(r.fields)):
            failures[text(r.fields, "ip_address")].append((time, r.score))
    for r in _get_alerts(tables):
        if (address := text(r.fields, "client_ip")) and (time := event_time(r.fields)):
            if matches := [
                one for one in failures[address] if time - reach <= one[0] <= time
            ]:
                times, scores = zip(*matches, strict=True)
                yield r.seq_no, address, len(matches), max(scores), max(times)


def _build_user_ip_maps(tables):
    """Each user's addresses, and each address's users."""
    addresses = defaultdict(set)
    users = defaultdict(set)
    for user, address in tables.sql(plain_sql.expand_subqueries("FROM {links}"))[1]:
        addresses[user].add(address)
        users[address].add(user)
    return addresses, users


@register_reference("user_id string, hops int, nearest_source string")
def fraud_exposure_hops(tables):
    addresses, users = _build_user_ip_maps(tables)
    sources = (
        "SELECT user_id FROM auth_events JOIN {fraud_labels} USING (log_id) WHERE label"
    )
    best = {
        user: (0, user)
        for (user,) in tables.sql(plain_sql.expand_subqueries(sources))[1]
        if user
    }
    waiting = list(best)
    for user in waiting:
        offer = best[user][0] + 1, best[user][1]
        for other in set().union(*(users[address] for address in addresses[user])):
            if other not in best or offer < best[other]:
                best[other] = offer
                waiting.append(other)
    return [(user, *found) for user, found in best.items()]


@register_reference("user_id string, base_score int, spread_score double")
def risk_propagation(tables):
    addresses, users = _build_user_ip_maps(tables)
    highest = "SELECT user_id, max(risk_score) FROM {scored_events} GROUP BY user_id"
    values = base = dict(tables.sql(plain_sql.expand_subqueries(highest))[1])
    for _ in range(10):
        means = {
            address: fmean(values[user] for user in its)
            for address, its in users.items()
        }
        values = {
            u: (base[u] + fmean(means[a] for a in its)) / 2
            for u, its in addresses.items()
        }
    return [(user, base[user], value) for user, value in values.items()]


@register_reference("seq_no bigint, routing_key string, accepted boolean")
def session_publish_job(tables):
    for r in by_hand.parse_json_records(tables, "session_stream"):
        key = text({"account_number": "default-partition"} | r.fields, "account_number")
        yield r.seq_no, key, key is not None


@register_reference(
    """record_id string, seq_no bigint, risk_score int, risk_level string,
    previous_seq_no bigint, previous_score int, previous_level string"""
)
def risk_score_corrections(tables):
    for name, rows in group_by(
        get_valid_auth_records(tables), lambda r: text(r.fields, "id")
    ).items():
        for old, new in pairwise(rows):
            if name and old.score != new.score:
                yield name, new.seq_no, new.score, new.level, old.seq_no, old.score, old.level


@register_reference(
    "feed string, seq_no bigint, kind string, level string, message string, raw_text string"
)
def operations_log_job(tables):
    for r in tables.rows("auth_stream"):
        if by_hand.is_blank(r.payload):
            yield "auth", r.seq_no, "blank", "WARNING", "Received blank record — skipping", None
        elif by_hand.parse_leading_object(r.payload) is not None:
            continue
        elif by_hand.parse_strict_json(r.payload) is by_hand.INVALID:
            yield "auth", r.seq_no, "malformed", "ERROR", "Failed to enrich record", r.payload
        else:
            message = "Record is not a JSON object — wrapping as-is"
            yield "auth", r.seq_no, "not_object", "WARNING", message, None
    for r in tables.rows("session_stream"):
        value = by_hand.parse_strict_json(r.payload)
        place = ("session", r.seq_no)
        if value is by_hand.INVALID and not by_hand.is_blank(r.payload):
            yield *place, "dropped", "WARNING", "Dropping invalid JSON", r.payload[:100]
        elif value is not by_hand.INVALID and not by_hand.compute_flags(value):
            yield *place, "failed", "ERROR", "Error enriching record", r.payload[:200]
    for seq_no, kind, line in session_log_lines(tables):
        yield "session", seq_no, kind, (
            "INFO" if kind == "audit" else "WARNING"
        ), line, None


def _group_state_messages(tables):
    rows = (
        row for row in tables.rows("topic_messages") if row.topic == "account-state"
    )
    return group_by(rows, lambda row: row.msg_key)


def _extract_state(value):
    try:
        fields = by_hand.parse_strict_json(value.decode())
    except UnicodeDecodeError:
        return None
    return isinstance(fields, dict) and text(fields, "state")


@register_reference(
    """seq_no bigint, account_number string, paid_at timestamp, account_state string,
    state_since timestamp, is_violation boolean"""
)
def stream_account_state_check(tables):
    changes = _group_state_messages(tables)
    for r in (
        r for r in get_valid_session_records(tables) if r.status == "IN" and r.sensitive
    ):
        account, paid_at = (
            text(r.fields, "account_number"),
            event_time(r.fields) or r.arrived_at,
        )
        own = changes[account.encode()] if account else []
        known = [message for message in own if message.produced_at <= paid_at]
        state, since = "unknown", None
        if known:
            last = max(
                known, key=lambda m: (m.produced_at, m.partition_no, m.offset_no)
            )
            state = (
                "deleted" if last.msg_value is None else _extract_state(last.msg_value)
            )
            state = state or "unreadable"
            since = last.produced_at
        yield r.seq_no, account, paid_at, state, since, state in (
            "held",
            "frozen",
            "deleted",
        )


@register_reference(
    """feed string, archive_day date, lines_before bigint, lines_erased bigint,
    lines_after bigint"""
)
def archive_account_erasure(tables):
    names, owners = set(), by_hand.resolve_profiles(tables, "account_number")
    for key, rows in _group_state_messages(tables).items():
        final = {
            m.partition_no: m.msg_value for m in sorted(rows, key=lambda m: m.offset_no)
        }
        if re.fullmatch(rb"\d{12}", key or b"") and set(final.values()) == {None}:
            names |= {key.decode(), owners.get(key.decode(), {}).get("user_id")} - {
                None
            }
    patterns = (rf"(?<![0-9]){re.escape(name)}(?![0-9])" for name in names)
    named = re.compile("|".join(patterns) or "(?!)")

    keys = ("user_id", "account_number", "message", "rawPayload", "raw_record")
    fates = []
    feeds = ("auth", auth_records(tables), None), (
        "session",
        by_hand.session_records(tables),
        500,
    )
    for feed, records, kept_chars in feeds:
        for r in records:
            values = [r.payload[:kept_chars]] if r.is_error else map(r.fields.get, keys)
            goes = any(
                type(value) in (str, int) and named.search(str(value))
                for value in values
            )
            fates.append((feed, r.arrived_at.date(), goes))
    for (feed, day), lines in group_by(fates, lambda fate: fate[:2]).items():
        erased = sum(goes for *_, goes in lines)
        yield feed, day, len(lines), erased, len(lines) - erased

"""Small edge-case tables covering ties, boundary values, nulls, duplicates and skewed keys.

All users, addresses and payloads, including the corrupted ones, are synthetic test data.
"""

import datetime as dt
import json
import os
import random

from tests.by_hand import SENSITIVE_PATHS
from tests.support import parse_utc

SEED = int(os.environ.get("TEST_SEED", "1"))
ABSENT = object()
USERS = [f"{n:012d}" for n in range(24)]
ACCOUNTS = [f"0099{n:08d}" for n in range(6)]
IP_ADDRESSES = [
    "10.0.0.1",
    "172.200.7.x",
    "172.20.1.1",
    "172.32.0.1",
    "2001:db8::1",
    "203.0.113.9",
]
COUNTRIES = ["GB"] * 6 + ["gb", "FR", "ir", "K", "R,C", " CU", "NK", "é", ""]
STATUSES = ["SUCCESS", "FAILED"] * 6 + [
    "LOCKED",
    "locked",
    "success",
    " FAILED",
    "TIMEOUT",
    "",
]
EVENT_TYPES = ["WEB-TXN"] * 4 + ["APP-LOGIN", "APP-PROFILE", "app-txn", ""]
URL_PATHS = [
    *SENSITIVE_PATHS * 3,
    "/home",
    SENSITIVE_PATHS[0].upper(),
    f"{SENSITIVE_PATHS[0]}?x=1",
]
DAYS = [
    "2025-12-01",
    "2025-12-28",
    "2025-12-31",
    "2026-01-04",
    "2026-01-09",
    "2026-01-11",
]
LAGS = [-1, 0, 5_000_999, 5_001_000, 9e11]
SESSION_IDS = [None, "", *map(str, range(300))]
MISTYPED_VALUES = [
    *(
        None,
        ABSENT,
        "",
        0,
        7,
        -2.5,
        100.0,
        True,
        False,
        [],
        ["FAILED"],
        {},
        {"z": 1, "a": "é"},
    ),
    *("true", "false", "null", "0", "7", "1.50", "[]", "{x", '"'),
]
NUMERIC_COERCION_VALUES = [
    *("4", " 3.9 ", "+1e4", "1,200", ".5e1", "5.", "0x10", "4d", "NaN", "true"),
    *(3.9, -3.9, 1e12, -1e12, True),
]
MALFORMED_PAYLOADS = [
    *(
        None,
        "",
        " \t\r\n",
        "\x0b\x0c",
        "\u00a0",
        "WARN plain text",
        "{'a':1}",
        '{"a":',
        '{"a":1,}',
    ),
    *(
        "42",
        "42 x",
        "null",
        "true",
        '"text"',
        '""',
        "[]",
        "[1,2]",
        "[1] x",
        "[1,2",
        "1,2",
        "01",
    ),
    *(
        "{}",
        " { } ",
        '{"amount":NaN}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"auth_status":"\\x"}',
    ),
    *(
        "\ufeff{}",
        '{"a":1}]}',
        '{"a":1},{"a":2}',
        '{"a":1}],"b":[{"a":2}',
        '{"a":1}}',
        "{} {}",
    ),
    *(
        '{"a":1}{"a":2}',
        '{"a":1} é',
        '"{}"',
        '"[{}]"',
        '"{} x"',
        '{"_broken":"x","_parsed":1}',
    ),
    '["{}",[{}],null,{"id":7},{"id":""}]',
    '{"a.b":1,"a":{"b":2},"":0,"\\u0061\\"":[],"😀":1,"\uff5e":2,"riskLevel":"mine","task_id":"x"}',
    '{"auth_status":"failed","id":123456789012345678901234567890123456789,"x":0.10,"y":1e2}',
    '{"a":"-1 \\\\\\" 2","a":[-0.5,{"3":-4E-2}],"b":false,"c":"$1\\\\"}\n',
]


class _TestDataBuilder:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, probability):
        return self.random.random() < probability

    def hot(self, values):
        """Simulate a hot key: pick the first value a third of the time, else pick uniformly."""
        return values[0] if self.maybe(1 / 3) else self.pick(values)

    def time(self, unit="microseconds"):
        """Return a timestamp around midnight, on or near a five-minute boundary."""
        minutes = 5 * self.random.randrange(24) + self.pick([0, 0, 0, 1, 1440])
        jitter = dt.timedelta(**{unit: self.pick([0, 0, 0, 1, -1])})
        return (
            parse_utc(f"{self.hot(DAYS[::-1])} 23:00")
            + dt.timedelta(minutes=minutes)
            + jitter
        )

    def iso_time(self):
        if self.maybe(0.05):
            return self.pick(
                ["2026-02-30T00:00:00.000Z", "2026-01-01T24:00:00.000Z", "2026-01-01"]
            )
        text = self.time("milliseconds").isoformat(timespec="milliseconds")[:-6] + "Z"
        return text + "\n" if self.maybe(0.02) else text

    def payload(self, record):
        if self.maybe(0.3):
            record[self.pick(list(record))] = self.pick(MISTYPED_VALUES)
        record = {key: value for key, value in record.items() if value is not ABSENT}
        indent = 1 if self.maybe(0.1) else None
        text = json.dumps(record, ensure_ascii=self.maybe(0.5), indent=indent)
        if self.maybe(0.1):
            text = text.replace(
                *self.pick([("/olb/", r"\/olb\/"), (".do", r"\u002edo")])
            )
        if self.maybe(0.85):
            return text
        dup_key_json = f'{{"{self.pick(list(record))}":"overridden",{text[1:]}'
        wrapped = [json.dumps(text), f"[{text},1,{text}]"]
        return self.pick(
            [f"{text} #eof", f"{text}{{}}", f"\r\n {text}\t\n", dup_key_json, *wrapped]
        )

    def letters(self, alphabet, max_length):
        return "".join(
            self.random.choices(alphabet, k=self.random.randint(0, max_length))
        )

    def any_value(self, depth=2):
        def random_string():
            return self.letters('{}[]",:\\ 1.e-true\né😀\x00', 5)

        if depth and self.maybe(0.3):
            items = [self.any_value(depth - 1) for _ in range(self.pick(range(3)))]
            return (
                items if self.maybe(0.5) else {random_string(): item for item in items}
            )
        int_val = self.random.randint(-9, 9) ** self.pick([1, 5, 50])
        float_val = float(
            f"{self.random.uniform(-9, 9):.3f}e{self.random.randint(-30, 30)}"
        )
        return self.pick(
            [None, True, False, int_val, float_val, random_string(), random_string()]
        )

    def corrupted(self, text):
        start = self.random.randrange(len(text) + 1)
        return (
            text[:start]
            + self.letters('{}[]",:\\ ', 2)
            + text[start + self.pick(range(3)) :]
        )

    def stream(self, make_record, count):
        payloads = MALFORMED_PAYLOADS + [
            self.payload(make_record()) for _ in range(count)
        ]
        payloads += self.random.choices(payloads, k=count // 10)
        self.random.shuffle(payloads)
        arrival_times = sorted(self.time() for _ in payloads)
        rows = [
            dict(
                seq_no=index * 7 - 100,
                shard_id=self.hot(["shard-0", "shard-1"]),
                partition_key=self.hot(["a", "A", "", "é", "😀", "\uff5e"]),
                arrived_at=(
                    self.time() if self.maybe(0.01) and index > count else arrival_time
                ),
                payload=payload,
            )
            for index, (payload, arrival_time) in enumerate(
                zip(payloads, arrival_times)
            )
        ]
        return self.random.sample(rows, len(rows))

    def log_line(self):
        day = self.pick(["31-12-2025"] * 8 + ["30-02-2026", "1-1-2026"])
        tail = self.pick(
            ["GB;FAILED;u;1;-2;ip;/a b\r", "GB;SUCCESS;u;1;ip;/$1", ";;;;;", ";;;;"]
        )
        slot = self.hot(["s-SLOT1", "é", "a b", "a\\b"])
        address = self.hot(["1.2.3.4", "", "[ x", "a]b"])
        line = f"{day} 23:59:59.999 {slot}  T\\t1\t N/A\tu [l] [s] [{address}] [r] [t] {tail}"
        return self.pick(
            [line] * 4 + [f"{line}\n\tat trace", line[:50], "2026-01-01 00:00:00"]
        )

    def auth_record(self):
        def pick_number(typical_values):
            return self.pick(
                NUMERIC_COERCION_VALUES if self.maybe(0.1) else typical_values
            )

        return {
            "@timestamp": self.iso_time(),
            "id": f"{self.random.randrange(250):039d}",
            "message": self.log_line(),
            "user_id": self.hot(USERS[:8]),
            "auth_status": self.pick(STATUSES),
            "event_type": self.pick(EVENT_TYPES),
            "ip_address": self.hot(IP_ADDRESSES),
            "country": self.pick(COUNTRIES),
            "app_url": self.pick(URL_PATHS),
            "is_failed_auth": self.maybe(0.5),
            "failed_attempts": pick_number([0, 0, 2, 3, 3.0, 12]),
            "ErrorMsgId": pick_number([0, 0, 0, 1100, 1101, 1104.0, 1199, 1200, 9999]),
            "amount": pick_number([ABSENT, 9999.99, 10000, 1e7, 12345678.9, 0]),
        }

    def session_record(self):
        return {
            "@timestamp": self.iso_time(),
            "Timestamp": self.pick(
                ["31-12-2025 23:59:59.999", "😀" * 12, ABSENT] * 8 + MISTYPED_VALUES
            ),
            "event_date": self.pick(["2025-12-31", ABSENT]),
            "id": f"{self.random.randrange(250):038d}",
            "account_number": self.hot(ACCOUNTS),
            "client_ip": self.hot(IP_ADDRESSES),
            "auth_status": self.pick(
                ["IN", "in", "OUT", "FAILED", "timeout", "UNKNOWN", "LOCKED"]
            ),
            "url_path": self.pick(URL_PATHS),
            "session_id": self.hot([f"visit-{n}" for n in range(40)]),
            "note": "😀" * self.pick([0, 600]),
        }

    def message_record(self):
        seconds = self.pick("00 05 05.001 04.9999999 10.123456789 60 00. 00Z".split())
        event_time = f"2026-01-01 00:{self.pick(['00', '00', '01'])}:{seconds}"
        return {
            "message": self.pick(["hello", "two\nlines", "é"]),
            "event_time": event_time,
        }

    def event(self, number):
        event_time = self.time()
        event = dict(
            log_id=f"{self.random.randrange(10)}{number:038d}",
            event_time=event_time,
            user_id=self.hot(USERS),
            event_type=self.pick(EVENT_TYPES),
            auth_status=self.pick(STATUSES),
            failed_attempts=self.pick([0] * 8 + [2, 3, 12, -1, 2**31 - 1]),
            error_msg_id=self.pick(
                [0] * 8 + [1101, 1104, 1199, 1200, 1203, 1300, 9999]
            ),
            amount=self.pick(
                [2500.0, 2500.0, 4999.995, 9999.99] * 3
                + [
                    10000.0,
                    1e7,
                    12345678.9,
                    0.001,
                    0.0,
                    -5.0,
                    float("nan"),
                    float("inf"),
                ]
            ),
            ip_address=self.hot(IP_ADDRESSES),
            country=self.pick(COUNTRIES),
            app_url=self.pick(URL_PATHS),
            hostname=self.hot(["host-a", "HOST-A", "host-b"]),
            jvm_id=self.pick(["1", "it's \\ ${spark.master}", ""]),
            session_ids=self.random.choices(SESSION_IDS, k=self.pick(range(4))) * 2,
            producer_meta=dict(
                sent_at=event_time + dt.timedelta(microseconds=self.pick(LAGS)),
                record_no=self.pick([None, -1, number]),
            ),
        )
        field = self.pick(list(event)[1:])
        if self.maybe(0.3):
            event[field] = (
                self.pick([None, ""]) if isinstance(event[field], str) else None
            )
        return event

    def events(self):
        events = [self.event(number) for number in range(1200)]
        # Add a chain of users linked by shared IPs, plus a user whose ID collides with an IP.
        edges = [
            (f"chain-{n * 5 % 6}", f"link-{n + step}")
            for n in range(6)
            for step in (0, 1)
        ]
        for number, (user_id, ip_address) in enumerate(
            [*edges, ("link-3", "chain-0")], 2000
        ):
            overrides = dict(
                user_id=user_id, ip_address=ip_address, auth_status="SUCCESS"
            )
            events.append(self.event(number) | overrides)
        # Add a baseline hour on one host, then password spraying from a single IP a day later.
        for number in range(20):
            failed = number >= 14
            spike = dict(
                event_time=parse_utc("2026-01-10 03:30") + dt.timedelta(days=failed),
                auth_status="FAILED" if failed else "SUCCESS",
                user_id=USERS[number],
            )
            events.append(
                dict(spike, log_id=f"spike-{number}", hostname="calm", ip_address="::1")
            )
        return events

    def verdicts(self, events):
        log_ids = self.random.choices(
            ["unknown", *(row["log_id"] for row in events[:300])], k=500
        )
        labels = [(log_id, self.pick([True, False, False, None])) for log_id in log_ids]
        return [
            dict(
                review_id=-index,
                log_id=log_id,
                reviewed_at=parse_utc(self.pick(DAYS)),
                is_fraud=is_fraud,
            )
            for index, (log_id, is_fraud) in enumerate(
                [*labels, (events[1200]["log_id"], True)]
            )
        ]

    def messages(self):
        values = [None, b"", b" padded ", b"a\r\nb\r", b"\n", b"caf\xe9", b"\xff\xfe"]
        values += [
            b"\xed\xa0\x80",
            b"\xf0\x9f\x98",
            b"\xe2\x82x",
            b"\xc0\xaf",
            b"\xf4\x90\x80",
        ]
        values += [
            "😀".encode() * 400,
            b"\xef\xbb\xbfmarked",
            b"pool waited 12 ms for a slot",
        ]
        rows = [
            dict(
                offset_no=3 * index + self.pick([0, 0, 1, 2]) - 50,
                topic=self.hot(["logs", "Logs"]),
                partition_no=self.hot([0, 1]),
                produced_at=self.time().replace(minute=0, second=0, microsecond=0),
                msg_key=self.pick([None, b"", b"k", b"K", b"\xff", b"\xfe"]),
                msg_value=self.pick(values),
            )
            for index in range(400)
        ]
        old_row = rows[0] | dict(
            topic="old", produced_at=parse_utc("2025-12-31 23:59:59")
        )
        new_row = rows[0] | dict(topic="new", produced_at=parse_utc("2026-01-01"))
        return [
            *rows,
            old_row,
            new_row,
            new_row | dict(offset_no=new_row["offset_no"] + 1),
        ]

    def account_states(self):
        values = [
            b'{"state":"%s"}' % state for state in b"open,held,frozen,HELD,".split(b",")
        ]
        values += [
            None,
            None,
            b"",
            b'{"state":7}',
            b'{"state":"held"} x',
            b'{"state":"held\xff"}',
        ]
        keys = [
            None,
            b"\xff",
            ACCOUNTS[1].encode() + b"\n",
            *map(str.encode, ACCOUNTS[:5]),
        ]
        changes = [
            (self.pick([0, 1]), self.pick(keys), self.pick(values)) for _ in range(120)
        ]
        # Two accounts end with a tombstone in every partition, and a third in only one partition.
        changes += [(partition, key, None) for partition in (0, 1) for key in keys[-3:]]
        changes += [(1, keys[-1], b"")]
        return [
            dict(
                offset_no=offset,
                topic="account-state",
                produced_at=self.time("milliseconds"),
            )
            | dict(partition_no=partition, msg_key=key, msg_value=value)
            for offset, (partition, key, value) in enumerate(changes)
        ]

    def receipts(self):
        rows = [
            dict(
                run_id=index % 3,
                record_no=index,
                batch_no=index // 25,
                sent_at=self.time(),
                seq_no=self.pick(
                    [None, -100, 1, index * 7 - 100, index * 7 - 100, index * 7]
                ),
                error_code=self.pick([None, None, None, "", "THROTTLED"]),
            )
            for index in range(300)
        ]
        return rows + rows[:1] * 100

    def customers(self):
        def make_profile():
            return {
                "user_id": self.pick(USERS[:6]),
                "account_number": self.pick(ACCOUNTS[:5]),
                "home_country": self.pick(COUNTRIES),
                "segment": self.pick(["personal", "business"]),
            }

        data = (
            MALFORMED_PAYLOADS
            + [self.payload(make_profile()) for _ in range(30)]
            + ["é " * 20_000]
        )
        rows = [
            dict(id=self.pick([None, -1, 2, 2, 2**62]), data=payload)
            for payload in data
        ]
        return rows + rows[-3:]


def generate_fuzz_payloads(count):
    """Yield ``count`` random JSON objects, each followed by four randomly mutated variants."""
    builder = _TestDataBuilder(SEED)
    keys = [
        "auth_status",
        "amount",
        "country",
        "riskScore",
        "Timestamp",
        "event_date",
        "other",
    ]
    for _ in range(count):
        fields = {key: builder.any_value() for key in builder.random.sample(keys, 4)}
        payload = json.dumps(fields, ensure_ascii=builder.maybe(0.5))
        yield payload
        yield from (builder.corrupted(payload) for _ in range(4))


def build_tables():
    """Generate the rows for every test table, keyed by table name."""
    builder = _TestDataBuilder(SEED)
    events = builder.events()
    duplicates = builder.random.choices(events, k=100) + events[5:6] * 300
    tables = {
        "auth_stream": builder.stream(builder.auth_record, 500),
        "session_stream": builder.stream(builder.session_record, 600),
        "message_stream": builder.stream(builder.message_record, 200),
        "auth_events": builder.random.sample(
            events + duplicates, len(events + duplicates)
        ),
        "fraud_reviews": builder.verdicts(events),
        "topic_messages": builder.messages(),
        "put_receipts": builder.receipts(),
        "remote_customers": builder.customers(),
        "error_codes": [
            dict(code=n, detail=f"error {n}") for n in (0, 1101, 1104, 1200, 2**40)
        ],
    }
    tables["topic_messages"] += builder.account_states()
    return tables

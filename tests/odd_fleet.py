"""A small edge-case fleet dataset: ties, nulls, duplicates, boundary timestamps, extreme IDs, and skewed user and message keys.

All rows, tokens, addresses and malformed documents are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta

from latchwork.sources import tables

FLEET_USER, HOT_LOCK = 7, 11
USER_IDS = [-3, 0, 1, 2, 3, 4, 5, 6, FLEET_USER, 8, 9, 10, 2**40, 2**62]
LOCK_IDS = [-5, 0, *range(10, 130), 2**63 - 1]
HOT_CAMPAIGN = "beb04be8-8e16-4385-a9f2-0fbeac1edebd"
KNOWN_CAMPAIGNS = [
    HOT_CAMPAIGN,
    *(f"{n:08x}-aaaa-4000-8000-00000000000f" for n in range(9)),
    "",
    "Odd",
]
UNKNOWN_CAMPAIGN = "ffffffff-ffff-4fff-8fff-ffffffffffff"

DAYS = [
    "2023-11-30",
    "2023-12-01",
    "2024-01-10",
    "2024-02-01",
    "2024-02-05",
    "2024-02-07",
    "2024-02-27",
    "2024-03-06",
]
OFFSET_SECONDS = [0, 0, 0, 1, 60, 300, 900, 1800, 86400, 8 * 86400, 28 * 86400]
TOKENS = ["t1", "t1", "t2", "t3", " ", "", "T1", "tür", "x" * 255]
TEXTS = [
    None,
    "",
    " pad ",
    'say "hi", ok',
    "two\nlines",
    "cr\r\nlf\r",
    "back\\slash",
    "null",
    "#1",
    "🔋",
    '""',
    "\\N",
]
CHECK_TIMES = [
    None,
    "",
    "unknown",
    "1689444075371",
    "2023-06-27",
    " 2024-03-01T00:00:00Z",
    "2023-01-01T00:00:00Z",
    "2023-12-20T10:00:00.123456Z",
    "2023-12-20T10:00:00.1234567Z",
    "2024-01-15T10:00:00Z\n",
    "2024-02-04T23:59:59.999Z",
    "2024-02-05T00:00:00.000Z",
    "2024-02-04T21:30:00-05:00",
    "2024-02-05T03:15:00+05:30",
    "2024-02-05T24:00:00Z",
    "2024-02-25T00:00:00Z",
    "2024-02-30T00:00:00Z",
    "2030-01-01T00:00:00Z",
]
VALID_IPV6 = ["::", "::1", "1::", "2001:DB8::8:1", "::ffff:10.0.0.1", "1:2:3:4:5:6:7:8"]
VALID_ADDRESSES = ["10.0.0.1", "255.255.255.255", *VALID_IPV6]
INVALID_IPV4 = [
    "10.0.0.256",
    "10.0.0",
    "10.0.0.1:80",
    " 10.0.0.1",
    "10.0.0.1\n",
    "1.1.1.1, 2.2.2.2",
]
INVALID_ADDRESSES = [*INVALID_IPV4, "1::2::3", "1:2:3"]
USER_AGENTS = [
    None,
    "",
    " ",
    "App (Android)",
    "App (iOS)",
    "iOS RoBOT",
    "App (İOS)",
    "kiosk",
    "desk",
]
JSON_ID_VARIANTS = ["7.0", "7.5", '"7x"', '" 7"', "[7]"]
JSON_EDGE_CASES = [
    "null",
    "false",
    "true",
    "0",
    '"0"',
    '""',
    "0.0",
    *JSON_ID_VARIANTS,
    "{}",
    str(2**63),
]


class _FleetRandom(random.Random):
    def often(self, hot_value, alternatives):
        return hot_value if self.random() < 0.4 else self.choice(alternatives)

    def maybe(self, value):
        return None if self.random() < 0.08 else value

    def time(self) -> datetime:
        offset = timedelta(
            seconds=self.choice(OFFSET_SECONDS),
            microseconds=self.choice([0, 0, 0, -1, 1]),
        )
        return datetime.fromisoformat(self.choice(DAYS)) + offset

    def campaign(self) -> str:
        return self.often(
            HOT_CAMPAIGN,
            [*KNOWN_CAMPAIGNS[:8], *KNOWN_CAMPAIGNS[-2:], UNKNOWN_CAMPAIGN],
        )

    def user(self) -> int:
        return self.often(FLEET_USER, [*USER_IDS, 999])

    def lock(self) -> int:
        return self.often(HOT_LOCK, LOCK_IDS[:6] + LOCK_IDS[-1:])

    def message(self) -> tuple[str, int, int]:
        return self.often(
            (HOT_CAMPAIGN, FLEET_USER, HOT_LOCK),
            [(self.campaign(), self.user(), self.lock())],
        )

    def document(self, **fields) -> str:
        """Serialize `fields` as a JSON object, occasionally corrupting a field or the whole document."""
        members = []
        for name, value in fields.items():
            valid_json = json.dumps(
                str(value) if isinstance(value, int) and self.random() < 0.2 else value
            )
            value_json = (
                self.choice(JSON_EDGE_CASES) if self.random() < 0.1 else valid_json
            )
            members.append(
                f'"{name.upper() if self.random() < 0.06 else name}":{value_json}'
            )
        doc = "{" + self.choice([",", ",\n "]).join(members) + "}"
        malformed_docs = [
            doc[:-3],
            f"[{doc}]",
            doc + " x",
            doc + doc,
            f"{doc},{doc}",
            "",
            " ",
            "7",
        ]
        return self.choice(malformed_docs) if self.random() < 0.12 else doc

    def with_copies(self, rows: list) -> list:
        rows = rows + self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows


def _random_click_path(rng: _FleetRandom) -> str:
    campaign = rng.choice([str, str, str.upper])(rng.campaign())
    user = rng.often(
        rng.user(), [rng.user(), "+7", "007", "7abc", "abc", "", 2**63, "7%20"]
    )
    route = rng.often(
        "/track-click",
        ["/track-click", "/Track-Click", "/track-click", "//track-click", "/health"],
    )
    return f"{route}/{campaign}/{user}" + rng.often(
        "", ["", "/", "?a=/b", "/?a", "//", "/open"]
    )


def _random_pending_write(rng: _FleetRandom, write_id: int) -> tuple:
    token = rng.maybe(rng.choice([*TOKENS, "🔋" * 255, "y" * 256]))
    timestamp = rng.often("2024-02-01T10:00:00+02:00", CHECK_TIMES)
    email = rng.maybe(
        rng.choice(
            [f"u{rng.randrange(30)}@example.test", "U1@example.test", "", "z" * 256]
        )
    )
    status = rng.often("sent", [None, "s" * 20, "s" * 21])
    target, operation, payload = rng.choice(
        [
            (
                "app_users",
                "insert",
                rng.document(name=rng.choice(TEXTS), email=email, created_at=timestamp),
            ),
            ("lock_user_mapping", "upsert", rng.maybe(rng.document(fcm_id=token))),
            ("lock_user_mapping", rng.often("delete", ["delete", "rename"]), None),
            (
                "notification_logs",
                "insert",
                rng.document(
                    campaign_id=rng.campaign().upper(),
                    fcm_id=token,
                    sent_at=timestamp,
                    status=status,
                ),
            ),
        ]
    )
    return (
        write_id,
        target,
        operation,
        rng.maybe(rng.user()),
        rng.maybe(rng.lock()),
        payload,
        rng.time(),
    )


def generate_edge_case_fleet(seed: int) -> dict[tables.Table, list[tuple]]:
    """Generate rows for every input table."""
    rng = _FleetRandom(seed)
    nullable, timestamp = rng.maybe, rng.time

    def sample_ids(count: int) -> list[int]:
        return rng.sample(range(2**31 - count, 2**31 + count), count)

    def sample_messages(count: int) -> list[tuple]:
        return [(row_id, *rng.message()) for row_id in sample_ids(count)]

    def sample_address() -> str | None:
        return rng.often(
            rng.choice(VALID_ADDRESSES),
            [None, "", *VALID_ADDRESSES, *INVALID_ADDRESSES],
        )

    lock_user_pairs = sorted(
        {(rng.often(rng.lock(), LOCK_IDS), rng.user()) for _ in range(1600)}
    )
    statuses = [
        "completed",
        "completed",
        "running",
        "running",
        "failed",
        "pending",
        "Running",
        None,
    ]
    errors = [None, "unregistered_token", "invalid_token", "unavailable", "unknown"]
    user_deletes = [
        (-n, "app_users", "delete", user, None, None, timestamp())
        for n, user in enumerate([2, 2, 999, None], 1)
    ]
    return {
        tables.USERS: [
            (
                user,
                rng.choice(TEXTS),
                nullable(f"u{user % 9}@example.test"),
                nullable(timestamp()),
            )
            for user in USER_IDS
        ],
        tables.LOCKS: rng.with_copies(
            [(rng.choice(LOCK_IDS), rng.choice(CHECK_TIMES)) for _ in range(220)]
        ),
        tables.MAPPINGS: [
            (
                row_id,
                *pair,
                rng.often(None, TOKENS),
                nullable(timestamp()),
                nullable(timestamp()),
            )
            for row_id, pair in zip(sample_ids(len(lock_user_pairs)), lock_user_pairs)
        ],
        tables.CAMPAIGNS: [
            (
                campaign,
                rng.choice(["a", "A"]),
                nullable(timestamp()),
                nullable(timestamp()),
                rng.choice([0, 30]),
            )
            + (
                rng.choice([None, -1, 0, 3, 32, 160, 160]),
                nullable(1),
                statuses[index % len(statuses)],
            )
            for index, campaign in enumerate(KNOWN_CAMPAIGNS)
        ],
        tables.SENDS: [
            (
                row_id,
                nullable(campaign),
                user,
                lock,
                rng.choice(TOKENS),
                nullable(timestamp()),
                nullable("sent"),
            )
            for row_id, campaign, user, lock in sample_messages(500)
        ],
        tables.CLICKS: [
            (
                row_id,
                nullable(campaign),
                user,
                nullable(timestamp()),
                rng.often("::1", [sample_address()]),
                rng.choice(USER_AGENTS),
            )
            for row_id, campaign, user, _ in sample_messages(300)
        ],
        tables.CHECKS: [
            (
                row_id,
                nullable(campaign),
                user,
                lock,
                nullable(timestamp()),
                nullable(rng.choice([-1, 0, 0, 1, 2, 7, 8])),
            )
            for row_id, campaign, user, lock in sample_messages(160)
        ],
        tables.RECEIPTS: rng.with_copies(
            [
                (
                    *row,
                    rng.choice(TOKENS),
                    rng.random() < 0.4,
                    rng.choice(errors),
                    nullable(timestamp()),
                )
                for row in sample_messages(300)
            ]
        ),
        tables.LOCK_EXPORT: rng.with_copies(
            [
                (
                    row_id,
                    timestamp(),
                    rng.document(
                        lock_id=lock, battery_check_timestamp=rng.choice(CHECK_TIMES)
                    ),
                )
                for row_id, lock in (
                    (row_id, rng.often(HOT_LOCK, LOCK_IDS))
                    for row_id in sample_ids(160)
                )
            ]
        ),
        tables.CLICK_REQUESTS: rng.with_copies(
            [
                (
                    row_id,
                    _random_click_path(rng),
                    sample_address(),
                    sample_address(),
                    rng.choice(USER_AGENTS),
                    timestamp(),
                )
                for row_id in sample_ids(300)
            ]
        ),
        tables.CHECK_REQUESTS: rng.with_copies(
            [
                (
                    row_id,
                    nullable(
                        rng.document(
                            campaignId=campaign.upper(), userId=user, lockId=lock
                        )
                    ),
                    timestamp(),
                )
                for row_id, campaign, user, lock in sample_messages(400)
            ]
        ),
        tables.PENDING_WRITES: rng.with_copies(
            [_random_pending_write(rng, write_id) for write_id in sample_ids(400)]
            + user_deletes
        ),
        tables.TRIAL_CASES: [
            (
                row_id,
                lock,
                user,
                timestamp(),
                rng.random() < 0.5,
                nullable(rng.randrange(99)),
                nullable(2),
                nullable("ios"),
            )
            for row_id, _, user, lock in sample_messages(200)
        ],
        tables.TRIAL_CHECKS: rng.with_copies(
            [(row_id, rng.lock(), nullable(timestamp())) for row_id in sample_ids(30)]
        ),
        tables.CLICK_REVIEWS: rng.with_copies(
            [
                (n, click, nullable(rng.choice(["human", "automated", "unsure"])))
                for n, click in enumerate(sample_ids(60) * 2)
            ]
        ),
    }

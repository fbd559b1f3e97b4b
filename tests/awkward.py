"""Small synthetic tables that reproduce the edge cases and data quality issues of real logs."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.rows import feed_row, message_row

USERS = [-(2**63), -7, 0, 2**63 - 1, 2**32 + 5, *range(1, 56)]
HOT_USER = 1

_FIRST_DAY = datetime(2023, 3, 10)
_DAYS_WITHOUT_FEED = {date(2023, 4, 10), date(2023, 4, 11)}
_DAYS_WITHOUT_MESSAGES = {date(2023, 4, 11), date(2023, 4, 12)}
_EVENT_GAPS_SECONDS = [
    0,
    0,
    0.4,
    1,
    1,
    30,
    63,
    64,
    319,
    320,
    321,
    1199,
    1200,
    1200,
    1201,
    4000,
]
_START_OFFSETS_SECONDS = [0, 2.5 * 3600, 9 * 3600, 12 * 3600 + 0.7, 23.8 * 3600]

_EDGE_CASE_VALUES = {
    "gender": [None, 0, 1],
    "age": [None, 0, 123],
    "os": [None, "", "iOS ", "android", "null", "x" * 3000],
    "country": [None, "", "Isle d'Orvane", "Brühlmark", "Brühlmark"],
    "source": [None, "", "Ads"],
    "exp_group": [None, 0, 1, 2, 3, 9],
    "post_id": [None],
    "receiver_id": [None, 900, 901],
    "action": [None, "", "share", "LIKE", "view "],
}

# Deliberately malformed field values for the text exports.
_MALFORMED_FIELDS = [
    *(
        "",
        " ",
        "\\N",
        "\\n",
        "N",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "-",
        "-0",
        "٣",
        "0x1F",
    ),
    *("0" * 30 + "7", "2147483647", "2147483648", "-2147483649", "9223372036854775808"),
    *(
        "-9223372036854775808",
        "2023-02-29 00:00:00",
        "2024-02-29 00:00:00",
        "2023-04-01",
    ),
    *(
        "1969-12-31 23:59:59",
        "1970-01-01 00:00:00",
        "2023-04-01 24:00:00",
        "2023-04-01 23:59:60",
    ),
    *(
        "2023-4-1 8:30:00",
        "2023-04-01T08:30:00",
        "2023-04-01 08:30:00\n",
        "2023-03-26 02:30:00",
    ),
    *("9999-12-31 23:59:59", "like", "Like", '"view"'),
]


def generate_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate rows for every table. A third of the feed rows are duplicates of two events."""
    rng = random.Random(seed)
    feed, messages = [], []
    for user in USERS:
        for day in rng.sample(range(39), rng.choice([1, 4, 15, 25])):
            start = _FIRST_DAY + timedelta(day, rng.choice(_START_OFFSETS_SECONDS))
            _add_session(rng, user, start, feed, messages)
    feed = [row for row in feed if row["time"].date() not in _DAYS_WITHOUT_FEED]
    messages = [
        row for row in messages if row["time"].date() not in _DAYS_WITHOUT_MESSAGES
    ]
    duplicates = [
        feed_row(HOT_USER, "2023-04-03 10:00:00"),
        feed_row(HOT_USER, "2023-04-14 10:00:00", "like"),
    ]
    feed += duplicates * (len(feed) // 4)
    feed += [feed_row(2, "1969-12-31 23:59:58.5"), feed_row(2, "1970-01-01", "like")]
    feed += [feed_row(3, "0001-01-01", loaded_at="2023-04-01")]
    messages += [message_row(HOT_USER, 2, "2023-04-03 10:00:00")] * (len(messages) // 2)
    rng.shuffle(feed)
    rng.shuffle(messages)
    return {
        "feed_actions": feed,
        "message_actions": messages,
        "feed_export": _generate_export_lines(
            "7\t3\tview\t2023-04-01 08:30:00\t1\t20\tiOS\tA\tads\t2"
        ),
        "message_export": _generate_export_lines(
            "7\t7\t2023-04-01 08:30:00\t1\t20\tiOS"
        ),
        "feature_exposures": _generate_exposures(rng),
        "experiments": _generate_experiments(),
    }


def _add_session(
    rng: random.Random, user: int, time: datetime, feed: list, messages: list
) -> None:
    user_attrs = dict(
        gender=user % 2, age=20 + user % 3, os=["iOS", "Android"][user % 7 % 2]
    )
    for _ in range(rng.randint(1, 12)):
        time += timedelta(seconds=rng.choice(_EVENT_GAPS_SECONDS))
        deadline = datetime.combine(time.date(), datetime.min.time()) + timedelta(
            hours=33
        )
        delayed_load_times = [
            deadline,
            deadline + timedelta(seconds=1),
            time + timedelta(20),
        ]
        loaded_at = rng.choice([time] * 9 + delayed_load_times)
        if rng.random() < 0.3 or user == 55:
            receiver = rng.choice([user, user % 55 + 1, abs(user % 55 - 1), 3])
            log = messages
            row = message_row(user, receiver, time, loaded_at, **user_attrs)
        else:
            action = rng.choice(["view", "view", "like"])
            feed_attrs = dict(post_id=rng.randint(1, 14), exp_group=user % 5)
            log = feed
            row = feed_row(user, time, action, loaded_at, **feed_attrs, **user_attrs)
        for column in sorted(row.keys() & _EDGE_CASE_VALUES.keys()):
            if rng.random() < 0.04:
                row[column] = rng.choice(_EDGE_CASE_VALUES[column])
        log.append(row)
        if rng.random() < 0.05:
            log.append(
                {**row, "loaded_at": row["loaded_at"] + timedelta(rng.randint(0, 3))}
            )


def _generate_export_lines(valid_line: str) -> list[dict]:
    fields = valid_line.split("\t")
    lines = [
        valid_line,
        valid_line,
        None,
        "",
        valid_line + "\t",
        valid_line + "\t" + valid_line,
        ",".join(fields),
    ]
    for i in range(len(fields)):
        lines += [
            "\t".join([*fields[:i], malformed, *fields[i + 1 :]])
            for malformed in _MALFORMED_FIELDS
        ]
    lines.append("\t".join(["x"] * len(fields)))
    return [dict(line_id=3 * index, line=line) for index, line in enumerate(lines)]


def _generate_exposures(rng: random.Random) -> list[dict]:
    times = [
        None,
        datetime(2023, 3, 20),
        datetime(2023, 4, 7, 23, 59, 59),
        datetime(2023, 4, 8),
    ]
    features = ["dark", "Dark ", None]
    exposures = [
        (rng.choice(USERS), rng.choice(features), rng.choice(times)) for _ in range(250)
    ]
    exposures += [(user, "everyone", times[1]) for user in USERS]
    exposures += [(1, "later", times[3]), (999, "stranger", times[1])]
    return [
        dict(user_id=user, feature=feature, exposed_at=time)
        for user, feature, time in exposures
    ]


def _generate_experiments() -> list[dict]:
    april = [date(2023, 4, day) for day in range(1, 31)]
    rows = [
        (1, 2, april[0], april[6]),
        (1, 2, april[0], april[6]),
        (0, 3, date(2023, 3, 20), None),
        (2, 2, april[0], april[3]),
        (0, 7, april[0], april[9]),
        (7, 0, april[0], april[9]),
        (None, 1, april[0], april[9]),
        (1, 3, None, april[9]),
        (1, 3, april[9], april[0]),
        (1, 3, april[25], None),
        (3, 1, april[2], april[2]),
    ]
    column_names = ("control_group", "treatment_group", "start_date", "end_date")
    return [
        dict(zip(column_names, row), experiment_id=index)
        for index, row in enumerate(rows)
    ]

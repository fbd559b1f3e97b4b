"""Test dataset of five users over three days, small enough to compute every metric by hand.

User 1 is active across midnight, with gaps of 0, 1,200 and 1,201 seconds between events. User 2
receives a message, sends none and is inactive for a day. User 3 uses messaging but not the feed.
User 4 has a like without a view. User 5 appears only as a message recipient.
"""

from datetime import date

from tests.rows import feed_row, message_row

AS_OF = date(2024, 1, 31)
YESTERDAY = date(2024, 1, 30)

_USER_2_ATTRIBUTES = dict(gender=1, os="Android")
_USER_3_ATTRIBUTES = dict(gender=1, age=30)

FEED = [
    feed_row(2, "2024-01-28 09:00:00", **_USER_2_ATTRIBUTES),
    feed_row(1, "2024-01-29 23:50:00"),
    feed_row(1, "2024-01-29 23:55:00", "like"),
    feed_row(1, "2024-01-30 00:05:00"),
    feed_row(1, "2024-01-30 00:05:00", "like"),
    feed_row(1, "2024-01-30 00:15:00"),
    feed_row(1, "2024-01-30 00:35:00"),
    feed_row(2, "2024-01-30 09:00:00", **_USER_2_ATTRIBUTES),
    feed_row(4, "2024-01-30 12:00:00", "like", age=30),
]
MESSAGES = [
    message_row(1, 3, "2024-01-30 00:55:01"),
    message_row(1, 3, "2024-01-30 00:56:01"),
    message_row(3, 1, "2024-01-30 10:00:00", **_USER_3_ATTRIBUTES),
    message_row(3, 2, "2024-01-30 10:05:00", **_USER_3_ATTRIBUTES),
    message_row(4, 5, "2024-01-30 12:02:00", age=30),
]
TABLES = dict(feed_actions=FEED, message_actions=MESSAGES)

YESTERDAYS_SLICES = [
    (YESTERDAY, "age", "20", 4, 1, 1, 2, 1, 1),
    (YESTERDAY, "age", "30", 0, 1, 2, 3, 1, 3),
    (YESTERDAY, "gender", "0", 3, 2, 1, 3, 1, 2),
    (YESTERDAY, "gender", "1", 1, 0, 2, 2, 1, 2),
    (YESTERDAY, "os", "Android", 1, 0, 0, 0, 0, 0),
    (YESTERDAY, "os", "iOS", 3, 2, 3, 5, 2, 4),
]

"""Redelivered messages pass once, however the feed is cut into batches."""

import datetime as dt
import random
from collections import Counter

import pytest

from bedside import schemas
from bedside.streaming import redeliveries

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def plain_filter(rows, hours):
    kept, last = Counter(), {}
    for row in sorted(rows, key=lambda r: r[1] or START):
        message_id, at, body = row
        before = last.get((message_id, body))
        if None in (message_id, at) or before is None or at - before > dt.timedelta(hours=hours):
            kept[row] += 1
        if at is not None:
            last[message_id, body] = at
    return kept


def passed(spark, batches, state_dir, hours, replay=False):
    out = Counter()
    for batch_id, rows in enumerate(batches):
        batch = spark.createDataFrame(rows, schemas.MESSAGES)
        for _ in range(2 if replay else 1):
            found = redeliveries.first_deliveries(batch, batch_id, state_dir, hours).collect()
        out.update((r.message_id, r.received_at.astimezone(dt.timezone.utc) if r.received_at else None, r.value) for r in found)
    return out


@pytest.mark.parametrize("parts", [1, 3])
def test_equals_a_plain_loop(spark, scratch, parts):
    """Made-up deliveries over five days, some at the same moment, some with another body, no id or no time."""
    rng = random.Random(parts)
    rows = [
        (rng.choice([*range(12), None]), START + dt.timedelta(hours=rng.randrange(120)), rng.choice(["a", "a", "b", None]))
        for _ in range(150)
    ]
    rows.sort(key=lambda r: r[1])
    rows += [(1, None, "a")] * 2
    # Deliveries of one moment stay in one batch or not, as it falls.
    size = -(-len(rows) // parts)
    batches = [rows[i : i + size] for i in range(0, len(rows), size)]
    assert passed(spark, [*batches, []], scratch, 7, replay=True) == plain_filter(rows, 7)


def test_an_older_copy_that_comes_late_is_a_repeat(spark, scratch):
    late, far = START + dt.timedelta(hours=1), START - dt.timedelta(hours=30)
    batches = [[(1, late, "a")], [(1, START, "a"), (1, far, "a"), (2, START, "a")]]
    assert passed(spark, batches, scratch, 24) == Counter({(1, late, "a"): 1, (1, far, "a"): 1, (2, START, "a"): 1})

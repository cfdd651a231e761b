"""Stock alerts against a replay row by row, however the rows are cut into micro-batches."""

import random

import pandas as pd

from pricemart.streaming.stock_alerts import sku_alerts


class State:
    """What the stream keeps between micro-batches."""

    def __init__(self):
        self.get = None

    @property
    def exists(self):
        return self.get is not None

    def update(self, value):
        self.get = value


def replay(rows):
    alerts, latest, stocked, since = [], None, None, None
    for seq, day, now in rows:
        if latest is not None and day < latest:
            continue
        latest = day
        if stocked is not None and now != stocked:
            alerts.append((seq, day, "back" if now else "out", day - since if now else None))
        if not now and stocked is not False:
            since = day
        stocked = now
    return alerts


def test_alerts_equal_a_replay_for_any_micro_batches():
    pick = random.Random(4)
    for _ in range(300):
        rows = [(seq, seq // 3 + pick.choice([0, 0, 0, 1, -4]), pick.random() < 0.5) for seq in range(pick.randint(1, 40))]
        rows = [row for row in rows for _ in range(pick.choice([1, 1, 1, 2]))]  # some rows come twice
        state, found, first = State(), [], 0
        while first < len(rows):
            last = first + pick.randint(1, 15)
            part = pd.DataFrame(rows[first:last], columns=["snap_seq", "day", "in_stock"]).sample(frac=1, random_state=1)
            first = last
            for alerts in sku_alerts(("A",), iter([part.iloc[:3], part.iloc[3:]]), state):
                found += [(r.snap_seq, r.day, r.alert, None if pd.isna(r.outage_days) else r.outage_days) for r in alerts.itertuples()]
        assert found == replay(rows)

"""As-of joins against a plain search, with blocks much shorter than the series."""

import datetime as dt
import random

from candela.operators.align import as_of

START = dt.datetime(2024, 1, 1)


def test_equals_plain_search(spark):
    rnd = random.Random(2)

    def times(n):
        return [rnd.choice([None, *range(400)]) if rnd.random() < 0.02 else rnd.randrange(400) for _ in range(n)]

    def at(minute):
        return None if minute is None else START + dt.timedelta(minutes=minute)

    keys = ["A", "A", "A", "B", "C", None]
    asked = [(rnd.choice(keys), at(m), i) for i, m in enumerate(times(300))]
    seen = [(rnd.choice(["A", "B", None]), at(m), rnd.choice([None, 1.0, 2.0, 3.0]), i) for i, m in enumerate(times(60)) if m is None or m > 20]
    rows = spark.createDataFrame(asked, "k string, t timestamp, n int")
    observations = spark.createDataFrame(seen, "k string, t timestamp, v double, i int")
    want = {}
    for key, time, n in asked:
        known = [(t, i, v) for k, t, v, i in seen if key is not None and k == key and None not in (t, time) and t <= time]
        want[n] = (max(known)[2], max(known)[0]) if known else (None, None)
    for seconds in (600, 86_400):
        got = as_of(rows, observations, "k", "t", "v", "i", seconds).collect()
        assert len(got) == len(asked) and {r.n: (r.v, r.observed_at) for r in got} == want

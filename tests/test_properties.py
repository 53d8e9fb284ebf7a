"""Property tests: laws that hold for any input, checked on generated rows."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderflow.operators.quality import split_valid
from orderflow.operators.schedule import assign_next_attempt
from orderflow.operators.upsert import upsert
from orderflow.plans.orders import ORDER_RULES, refine

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

SCHEMA = ("order_id string, customer_name string, quantity int, order_timestamp timestamp, "
          "total_amount double, _landed_at timestamp, _line_id bigint")

order_rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "", None]),
        st.sampled_from(["Ann", None]),
        st.sampled_from([1, 2, 0, -1, None]),
        st.sampled_from([datetime(2024, 1, 1, 10), None]),
        st.sampled_from([5.0, None]),
        st.integers(0, 5),
    ),
    max_size=25,
)


@SETTINGS
@given(rows=order_rows)
def test_every_row_is_silver_quarantine_or_duplicate(spark, rows):
    data = [(o, c, q, t, a, datetime(2024, 1, 2) + timedelta(minutes=m), i) for i, (o, c, q, t, a, m) in enumerate(rows)]
    df = spark.createDataFrame(data, SCHEMA)
    silver, quarantine = refine(df)
    valid, _ = split_valid(df, ORDER_RULES)
    s, q, v = silver.count(), quarantine.count(), valid.count()
    assert s + q + (v - s) == len(data)
    assert s == len({r[0] for r in data if r[0] is not None and r[1] is not None and r[2] is not None and r[2] > 0
                     and r[3] is not None})
    # The kept copy of each order is its earliest valid row.
    kept = {r.order_id: r._line_id for r in silver.collect()}
    for oid, line in kept.items():
        earliest = min((r[5], r[6]) for r in data if r[0] == oid and r[1] is not None and r[2] is not None
                       and r[2] > 0 and r[3] is not None)
        assert line == earliest[1]


keyed = st.dictionaries(st.sampled_from(["a", "b", "c", "d", None]), st.integers(0, 9), max_size=5)


@SETTINGS
@given(target=keyed, source=keyed)
def test_upsert_is_idempotent_and_matches_recompute(spark, target, source):
    schema = "k string, v int"
    t = spark.createDataFrame(list(target.items()), schema)
    s = spark.createDataFrame(list(source.items()), schema)
    once = upsert(t, s, ["k"])
    twice = upsert(once, s, ["k"])
    expected = {**target, **source}
    assert {r.k: r.v for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)


@SETTINGS
@given(starts=st.lists(st.integers(0, 72 * 60), min_size=1, max_size=12, unique=True),
       events=st.lists(st.integers(-120, 80 * 60), max_size=30))
def test_as_of_assignment_matches_brute_force(spark, starts, events):
    base = datetime(2024, 5, 6)
    attempts = [(i, base + timedelta(minutes=m)) for i, m in enumerate(sorted(starts))]
    evs = [(i, base + timedelta(minutes=m, seconds=7)) for i, m in enumerate(events)]
    a = spark.createDataFrame(attempts, "attempt_id long, started_at timestamp")
    e = spark.createDataFrame(evs, "event_id long, ts timestamp")
    got = {r.event_id: r.x_attempt_id for r in assign_next_attempt(e, "ts", a, "x").collect()}
    for i, ts in evs:
        later = [aid for aid, s in attempts if s > ts]
        assert got[i] == (later[0] if later else None)

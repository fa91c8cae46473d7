"""Abandoned carts over micro-batches in any order. All messages are made up."""

import random

import pytest
from pyspark.sql import functions as F

from clickpulse.streaming.carts import AbandonedCarts

from .conftest import rows_of

MINUTE = 60_000
SCHEMA = "adjustedTimestamp bigint, action string, visitor string, product string"


def carts_by_hand(events):
    newest = max(e[0] for e in events)
    found = {}
    for at, action, visitor, product in events:
        bought = any(e[1:] == ("purchase", visitor, product) and e[0] >= at for e in events)
        if action == "add_to_cart" and visitor is not None and not bought:
            last, count = found.get((visitor, product), (at, 0))
            found[visitor, product] = (max(last, at), count + 1)
    return {(*k, *v) for k, v in found.items() if v[0] <= newest - 120 * MINUTE}


@pytest.mark.parametrize("seed", [1, 2])
def test_order_batches_retries_and_restarts_change_nothing(spark, scratch, seed):
    pick = random.Random(seed)
    events = [(pick.randrange(300) * MINUTE, pick.choice(["add_to_cart", "add_to_cart", "purchase", "page_view", None]),
               pick.choice(["a", "b", "", None]), pick.choice(["X", "Y", "Z", "", None])) for _ in range(60)]
    name = f"carts_in_any_order_{seed}"
    sink = AbandonedCarts(f"{scratch}/carts", name, merge_every=2)
    for n in range(6):
        if n in (3, 4):
            sink = AbandonedCarts(f"{scratch}/carts", name, merge_every=2)
        batch = spark.createDataFrame(events[n * 10:n * 10 + 10], SCHEMA)
        for _ in range(2 if n in (2, 4) else 1):  # a retried batch
            sink(batch, n)
        assert set(rows_of(spark.newSession().table(name))) == carts_by_hand(events[:n * 10 + 10])


def test_a_late_purchase_withdraws_its_row(spark, scratch):
    sink = AbandonedCarts(f"{scratch}/carts", "carts_withdrawn")
    steps = [[], [(0, "add_to_cart", "v", None), (5, "add_to_cart", "v", None)], [(5 + 120 * MINUTE - 1, "x", None, None)],
             [(5 + 120 * MINUTE, "x", None, None)], [(4, "purchase", "v", None)], [(5, "purchase", "v", None)], [(1, "add_to_cart", "v", None)]]
    shown = []
    for n, rows in enumerate(steps):
        sink(spark.createDataFrame(rows, SCHEMA), n)
        shown.append(rows_of(spark.table("carts_withdrawn").where(F.col("product").isNull())))
    assert shown == [[], [], [], [("v", None, 5, 2)], [("v", None, 5, 1)], [], []]

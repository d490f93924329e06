"""Common raters are counted for every two products, however many products a user rated."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from recengine.operators import overlaps
from recengine.operators.overlaps import count_common_raters


def test_slices_count_every_pair_once(spark):
    choose = random.Random(1)
    users = {u: {choose.randint(1, 60) for _ in range(choose.choice([1, 2, 9, 80]))} for u in range(40)}
    rated = spark.createDataFrame([(u, p) for u, products in users.items() for p in products], "user_id int, product_id int")
    expected = Counter(pair for products in users.values() for pair in combinations(sorted(products), 2))
    for size in (4, 1000):
        assert {(r.low, r.high): r.common_users for r in count_common_raters(rated, size).collect()} == expected


def test_the_heaviest_users_count_without_pairing_all_their_products(spark, monkeypatch):
    choose = random.Random(2)
    users = {u: set(choose.sample(range(300), choose.choice([2, 5, 9]))) for u in range(60)}
    users |= {100: set(range(300)), 101: set(range(290, 330)), 102: set(range(1000, 1400))}
    rated = spark.createDataFrame([(u, p) for u, products in users.items() for p in products], "user_id int, product_id int")
    counts = Counter(pair for products in users.values() for pair in combinations(sorted(products), 2))
    expected = {pair: n for pair, n in counts.items() if n > 1}
    for heaviest in (1, 62):
        monkeypatch.setattr(overlaps, "HEAVIEST", heaviest)
        assert {(r.low, r.high): r.common_users for r in count_common_raters(rated, 50, fewest=2).collect()} == expected
    # Nobody else rated two products of the last user, so they aren't paired at all.
    kept = overlaps._mark_heaviest(rated)
    assert kept.where("user_id = 102").isEmpty() and kept.where("user_id = 101").count() == 10

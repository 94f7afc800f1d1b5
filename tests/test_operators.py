"""Operators checked against brute-force computations on small made-up baskets and orders."""

import itertools
from collections import Counter

from pyspark.sql import functions as F

from salesmart.operators import association_rules, baskets, bernoulli_sample, frequent_itemsets, item_pairs, latest_by_key

BASKETS = {1: [1, 2, 3], 2: [1, 2], 3: [2, 3], 4: [1, 2, 3, 4], 5: [4], 6: [1, 3], 7: [2, 2, 3]}


def _lines(spark):
    rows = [(o, i, 1) for o, items in BASKETS.items() for i in items] + [(8, 1, 0), (9, 5, -1)]
    return spark.createDataFrame(rows, "order_id bigint, menu_item_id bigint, quantity bigint")


def _sets():
    return [set(v) for v in BASKETS.values()]


def test_item_pairs_match_brute_force(spark):
    got = {(r.item_a, r.item_b): (r.orders, r.support, r.lift) for r in item_pairs(baskets(_lines(spark)), min_orders=2).collect()}
    sets = _sets()
    n = len(sets)
    share = Counter(i for s in sets for i in s)
    want = {}
    for a, b in itertools.combinations(sorted({i for s in sets for i in s}), 2):
        c = sum(1 for s in sets if a in s and b in s)
        if c >= 2:
            want[(a, b)] = (c, c / n, (c / n) / ((share[a] / n) * (share[b] / n)))
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][0] == want[k][0]
        assert abs(got[k][1] - want[k][1]) < 1e-12 and abs(got[k][2] - want[k][2]) < 1e-9


def test_frequent_itemsets_and_rules_match_brute_force(spark):
    b = baskets(_lines(spark))
    sets = _sets()
    n = len(sets)
    items = sorted({i for s in sets for i in s})
    count = lambda c: sum(1 for s in sets if set(c) <= s)
    want = {tuple(c): count(c) for k in range(1, len(items) + 1) for c in itertools.combinations(items, k) if count(c) >= 0.3 * n}
    got = {tuple(r.items): r.orders for r in frequent_itemsets(b, min_support=0.3).collect()}
    assert got == want
    rules = {(tuple(r.antecedent), r.consequent): r.confidence for r in association_rules(b, min_support=0.3, min_confidence=0.5).collect()}
    want_rules = {}
    for s, c in want.items():
        for item in s if len(s) > 1 else []:
            a = tuple(x for x in s if x != item)
            if c / want[a] >= 0.5:
                want_rules[(a, item)] = c / want[a]
    assert rules.keys() == want_rules.keys()
    assert all(abs(rules[k] - want_rules[k]) < 1e-12 for k in rules)


def test_sample_is_reproducible_and_near_rate(spark):
    df = spark.range(20000).withColumnRenamed("id", "order_id").repartition(7)
    a = {r.order_id for r in bernoulli_sample(df, "order_id", 0.1, 42).collect()}
    b = {r.order_id for r in bernoulli_sample(df.repartition(3), "order_id", 0.1, 42).collect()}
    c = {r.order_id for r in bernoulli_sample(df, "order_id", 0.1, 7).collect()}
    assert a == b and a != c
    assert abs(len(a) - 2000) <= 4 * (0.09 * 20000) ** 0.5 + 1


def test_latest_by_key_with_hot_key(spark):
    rows = [(1, i, f"v{i}") for i in range(3000)] + [(2, 5, "x"), (2, 4, "y")]
    df = spark.createDataFrame(rows, "k bigint, seq bigint, v string").repartition(8)
    got = sorted(tuple(r) for r in latest_by_key(df, ["k"], F.col("seq"), ["k", "v"], "n").collect())
    assert got == [(1, "v2999", 3000), (2, "x", 2)]


def test_stored_order_across_files(spark, tmp_path):
    import os

    from salesmart.plans.dimensions import current_orders
    from salesmart.sources import read_in_stored_order

    folder = str(tmp_path / "orders")
    schema = "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double"
    runs = [[("a", 1, 1, "pix", 1.0), ("b", 1, 2, "pix", 2.0)], [("c", 1, 1, "cash", 3.0)], [("d", 2, 2, None, None), ("e", 2, 3, "pix", 5.0)]]
    seen = set()
    # three landing runs appended to one folder; part-file names carry a random id, so only the
    # write time (spaced a second apart here) tells the runs' order
    for run, rows in enumerate(runs):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        for name in sorted(os.listdir(folder)):
            if name.endswith(".parquet") and name not in seen:
                seen.add(name)
                os.utime(os.path.join(folder, name), (1_700_000_000 + run, 1_700_000_000 + run))
    raw = read_in_stored_order(spark, folder)
    assert raw.schema["stored_order"].dataType.typeName() == "long"
    got = sorted((r.id, r.created_at, r.copies) for r in current_orders(raw).collect())
    assert got == [(1, "c", 2), (2, "d", 2), (3, "e", 1)]


def test_stored_order_does_not_depend_on_which_task_finished_first(spark, tmp_path):
    import os

    from salesmart.plans.dimensions import current_orders
    from salesmart.sources import read_in_stored_order

    folder = str(tmp_path / "orders")
    schema = "created_at string, establishment_id bigint, id bigint, payment_method string, total_amount double"
    rows = [(version, 1, k, "pix", 1.0) for version in ("old", "new") for k in range(50)]
    spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema).write.parquet(folder)
    parts = sorted(name for name in os.listdir(folder) if name.endswith(".parquet"))
    assert len(parts) == 2
    os.utime(os.path.join(folder, parts[0]), (1_700_000_900, 1_700_000_900))  # the first part ends last
    os.utime(os.path.join(folder, parts[1]), (1_700_000_000, 1_700_000_000))
    assert {r.created_at for r in current_orders(read_in_stored_order(spark, folder)).collect()} == {"new"}

"""Learned keyword rules: worked names, held-out accuracy on the catalogue and counts of what each rule decides."""

from __future__ import annotations

import pytest

from hallmark.operators import items as it
from hallmark.plans import items as jobs
from hallmark.plans.common import catalogue


def test_words_inside_longer_words_wait_their_turn(spark):
    rows = [(f"{word}{i}", "Gold", f"{style} {word}", kind) for word, kind, n in (("EARRING", "Earrings", 9), ("RING", "Rings", 6), ("haar", "Necklaces", 3))
            for i in range(n) for style in [["PLAIN", "KIDS", "WAVE"][i % 3]]] + [("odd", "Gold", "", "Gifts"), ("s", "Silver", "X RING", "Toe Rings")]
    items = spark.createDataFrame(rows, "item_id string, metal string, item_name string, item_category string")
    rules = it.learn_category_rules(items)
    found = {(r.metal, r.keyword): (r.category, r["items"], r.correct) for r in rules.collect()}
    assert found == {("Gold", "EARRING"): ("Earrings", 9, 9), ("Gold", "RING"): ("Rings", 6, 6), ("Gold", "HAAR"): ("Necklaces", 3, 3),
                     ("Gold", ""): ("Gifts", 1, 1), ("Silver", ""): ("Toe Rings", 1, 1)}
    placed = it.item_categories(items, rules)
    assert placed.where("stored_category <> derived_category").count() == 0
    assert it.learn_category_rules(items.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["root", "odd_root"])
def test_rules_place_held_out_items(spark, tables, request):
    folder = request.getfixturevalue(tables)
    rules = jobs.learned_category_rules(spark, folder)
    items = it.learning_items(catalogue(spark, folder))
    for r in it.rule_accuracy(items, rules).collect():
        assert r.accuracy >= 0.8 > r.commonest_accuracy
    learned = items.where("not held_out")
    right = it.item_categories(learned, rules).where("stored_category = derived_category").count()
    total = rules.groupBy().sum("items", "correct").first()
    assert tuple(total) == (learned.count(), right)

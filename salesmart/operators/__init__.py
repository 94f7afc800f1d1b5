"""Table operators built from Spark joins, grouped aggregates and windows."""

from salesmart.operators.basket import association_rules, basket_count, baskets, frequent_itemsets, item_pairs
from salesmart.operators.latest import duplicate_keys, earliest_by_key, latest_by_key
from salesmart.operators.merge import upsert_by_key
from salesmart.operators.quality import column_profile, first_failure, typing_failures
from salesmart.operators.sampling import bernoulli_sample

__all__ = [
    "association_rules", "basket_count", "baskets", "frequent_itemsets", "item_pairs",
    "duplicate_keys", "earliest_by_key", "latest_by_key", "upsert_by_key", "column_profile",
    "first_failure", "typing_failures", "bernoulli_sample",
]

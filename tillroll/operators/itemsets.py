"""Frequent itemset mining over product baskets.

Itemsets grow by one product per level, following AprioriTid (Agrawal and Srikant, 1994). Baskets
are represented as *branches*: an itemset ``prefix``, a ``tail`` of the products that sort after it,
and a ``baskets`` count. Tails are pruned to products that extend the prefix to a frequent itemset,
so a candidate is counted only if two of its subsets are frequent and it occurs in a basket. Each
level is a DataFrame, and partial aggregation before the shuffle avoids skew from popular products.
Branches are checkpointed only after pruning, as their unpruned size is quadratic in basket size.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame

from tillroll.functions.expressions import named_columns
from tillroll.operators.baskets import (
    count_baskets,
    count_lines_by_product,
    build_filtered_baskets,
)
from tillroll.workspace import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    run_concurrently,
)


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets (sorted ``itemset``, ``basket_count``) and the number of baskets mined."""

    sets: DataFrame
    baskets: int


def mine_itemsets(
    cleaned_df: DataFrame,
    min_support: float,
    min_basket_size: int = 2,
    max_size: int | None = None,
) -> Itemsets:
    """Find all itemsets of up to ``max_size`` products with support of at least ``min_support``."""
    if not 0 < min_support <= 1:
        raise ValueError(f"The minimum support must lie in (0, 1], not {min_support}")
    total_baskets, (line_counts, metrics) = run_concurrently(
        cleaned_df.sparkSession,
        [
            lambda: count_baskets(cleaned_df, min_basket_size),
            lambda: checkpoint_with_metrics(
                count_lines_by_product(cleaned_df), lines="coalesce(sum(lines), 0)"
            ),
        ],
    )
    min_count = max(math.ceil(Fraction(str(min_support)) * total_baskets), 1)
    # Line count is an upper bound on basket count, so drop rare products before building baskets.
    candidates = line_counts.filter(f"lines >= {min_count}").select("stock_code")
    candidates = broadcast_if_small(candidates, metrics["lines"] // min_count)
    branches = checkpoint(
        build_filtered_baskets(cleaned_df, candidates, min_basket_size)
        .groupBy(
            *named_columns(prefix="CAST(array() AS ARRAY<STRING>)", tail="stock_codes")
        )
        .agg(*named_columns(baskets="count(*)"))
    )

    levels = [checkpoint(_frequent_extensions(branches, min_count))]
    while len(levels) != max_size:
        branches = _expand_branches(branches)
        level_df, metrics = checkpoint_with_metrics(
            _frequent_extensions(branches, min_count), sets="count(*)"
        )
        levels.append(level_df)
        # A frequent itemset of size n + 1 requires n + 1 frequent subsets of size n.
        if metrics["sets"] <= len(levels) or len(levels) == max_size:
            break
        branches = checkpoint(_prune_branches(branches, level_df, metrics["sets"]))
    itemset_cols = named_columns(itemset="concat(prefix, array(code))")
    return Itemsets(
        reduce(DataFrame.union, levels).select(*itemset_cols, "basket_count"),
        total_baskets,
    )


def _frequent_extensions(branches: DataFrame, min_count: int) -> DataFrame:
    """Return the (``prefix``, ``code``) pairs that occur in at least ``min_count`` baskets."""
    return (
        branches.select("prefix", "baskets", *named_columns(code="explode(tail)"))
        .groupBy("prefix", "code")
        .agg(*named_columns(basket_count="sum(baskets)"))
        .filter(f"basket_count >= {min_count}")
    )


def _prune_branches(
    branches: DataFrame, level_df: DataFrame, itemset_count: int
) -> DataFrame:
    """Restrict each tail to its prefix's frequent extensions and drop branches that cannot grow."""
    extensions = level_df.groupBy("prefix").agg(
        *named_columns(frequent="collect_list(code)")
    )
    return (
        branches.join(
            broadcast_if_small(extensions.filter("size(frequent) > 1"), itemset_count),
            "prefix",
        )
        .select(
            "prefix", *named_columns(tail="array_intersect(tail, frequent)"), "baskets"
        )
        .filter("size(tail) > 1")
    )


def _expand_branches(branches: DataFrame) -> DataFrame:
    """Extend the prefix by each tail product except the last; later products form the new tail."""
    return (
        branches.selectExpr("*", "posexplode(tail) AS (place, code)")
        .filter("place + 1 < size(tail)")
        .select(
            *named_columns(
                prefix="concat(prefix, array(code))",
                tail="slice(tail, place + 2, size(tail))",
            ),
            "baskets",
        )
    )

"""Test itemsets, association rules, recommendations and bundles against brute-force counts."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests.building import make_basket_lines, cleaned, line, write_table
from tests.comparing import assert_rows_equal, normalize_rows
from tillroll.operators import itemsets, rule_views
from tillroll.operators.graph import connected_components
from tillroll.operators.rules import derive_rules, recommend, with_product_names
from tillroll.queries.baskets import frequent_pairs, product_bundles
from tillroll.workspace import create_local_dataframe

_rng = random.Random(4)
BASKETS = [frozenset(_rng.sample("ABCDEFé", _rng.randint(1, 5))) for _ in range(100)]

# Duplicate lines, plus lines with a null invoice number or stock code that belong to no basket.
EDGE_CASE_LINES = [
    *make_basket_lines(BASKETS[:1]),
    line(invoice_no=None),
    line(stock_code=None),
]


def get_nonempty_subsets(codes):
    return [
        subset
        for size in range(len(codes))
        for subset in combinations(sorted(codes), size + 1)
    ]


def find_frequent_itemsets(min_support_pct, min_basket_size=1):
    eligible_baskets = [basket for basket in BASKETS if len(basket) >= min_basket_size]
    counts = Counter(
        itemset
        for basket in eligible_baskets
        for itemset in get_nonempty_subsets(basket)
    )
    return {
        itemset: n
        for itemset, n in counts.items()
        if 100 * n >= min_support_pct * len(eligible_baskets)
    }


def assert_itemsets(actual, expected_counts):
    assert_rows_equal(
        actual.sets, [(list(itemset), n) for itemset, n in expected_counts.items()]
    )


@pytest.fixture(scope="module")
def lines(spark):
    return cleaned(spark, make_basket_lines(BASKETS) + EDGE_CASE_LINES)


@pytest.fixture(scope="module")
def mined(lines):
    return itemsets.mine_itemsets(lines, 0.07, min_basket_size=1)


def test_itemset_at_exactly_min_support_is_frequent(mined):
    # In floating point, 0.07 * 100 is slightly greater than 7.
    assert 7 in find_frequent_itemsets(7).values()
    assert_itemsets(mined, find_frequent_itemsets(7))


@pytest.mark.usefixtures("either_join")
@pytest.mark.parametrize("min_size", [2, 3])
def test_mining_excludes_baskets_below_min_size(lines, min_size):
    assert_itemsets(
        itemsets.mine_itemsets(lines, 0.1, min_size),
        find_frequent_itemsets(10, min_size),
    )


@pytest.mark.parametrize("max_size", [1, 2, 3])
def test_mining_respects_max_itemset_size(lines, max_size):
    expected = {
        itemset: n
        for itemset, n in find_frequent_itemsets(3).items()
        if len(itemset) <= max_size
    }
    assert len(expected) < len(find_frequent_itemsets(3))
    assert_itemsets(itemsets.mine_itemsets(lines, 0.03, 1, max_size), expected)


def test_large_basket_counts_toward_support(spark):
    large_basket = ["A", "B", *map(str, range(3000))]
    lines = cleaned(spark, make_basket_lines([large_basket, "AB", "AC"]))
    assert_itemsets(
        itemsets.mine_itemsets(lines, 0.5), {("A",): 3, ("B",): 2, ("A", "B"): 2}
    )


def test_all_pairs_in_large_basket_can_be_frequent(spark, tmp_path):
    codes = [f"P{i}" for i in range(1001)]
    write_table(
        tmp_path, "invoice_lines", make_basket_lines([codes, *[codes[:2]] * 49])
    )
    assert frequent_pairs(spark, str(tmp_path)).count() == 500_500
    bundles = product_bundles(spark, str(tmp_path))
    assert_rows_equal(bundles, [(code, "P10", 999, 998) for code in codes[2:]])


def test_derives_rule_for_every_itemset_split(mined):
    counts, expected = find_frequent_itemsets(7), []
    for itemset, n in counts.items():
        for antecedent in get_nonempty_subsets(itemset)[:-1]:
            consequent = tuple(code for code in itemset if code not in antecedent)
            lift = n * len(BASKETS) / (counts[antecedent] * counts[consequent])
            expected.append(
                (
                    [*antecedent],
                    [*consequent],
                    n / counts[antecedent],
                    lift,
                    n / len(BASKETS),
                )
            )
    rules = derive_rules(mined, all_splits=True)
    assert_rows_equal(
        rules.select("antecedent", "consequent", "confidence", "lift", "support"),
        expected,
    )
    assert rules.select("rule_id").distinct().count() == len(expected)


@pytest.mark.usefixtures("either_join")
def test_recommends_only_products_not_in_basket(lines, mined):
    rules = derive_rules(mined, min_confidence=0.4)
    rule_counts = Counter(
        (str(basket_id), code)
        for antecedent, (code,) in normalize_rows(
            rules.select("antecedent", "consequent")
        )
        for basket_id, basket in enumerate(BASKETS)
        if basket.issuperset(antecedent) and code not in basket
    )
    assert max(rule_counts.values()) > 1
    result = recommend(lines, rules).select(
        "invoice_no", "recommended_code", "rule_count"
    )
    assert_rows_equal(result, [(*key, n) for key, n in rule_counts.items()])


def test_search_matches_antecedent_or_consequent_case_insensitively(mined):
    result = rule_views.search_rules(
        derive_rules(mined), 0, 0, 0, product="É", limit=1000
    )
    assert result.count() == sum(
        len(itemset) for itemset in find_frequent_itemsets(7) if "é" in itemset[1:]
    )


def test_product_names_preserve_stock_code_order(spark):
    rules = create_local_dataframe(
        spark,
        [(["A", "B"], ["C"])],
        "antecedent array<string>, consequent array<string>",
    )
    products = [(" A", "Teapot"), ("A", "Urn"), ("B", None), ("C", "Cup")]
    result = with_product_names(
        rules,
        create_local_dataframe(
            spark, products, "stock_code string, description string"
        ),
    )
    assert_rows_equal(result, [(["A", "B"], ["C"], ["Teapot", "B"], ["Cup"])])


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = [(node, node + 1) for node in range(40)]
    star = [(100, leaf) for leaf in range(101, 140)]
    result = connected_components(
        create_local_dataframe(spark, chain + star, "a int, b int")
    )
    degrees = Counter(node for edge in chain + star for node in edge)
    expected = [
        (node, n, *((0, 41) if node < 100 else (100, 40)))
        for node, n in degrees.items()
    ]
    assert_rows_equal(result, expected)

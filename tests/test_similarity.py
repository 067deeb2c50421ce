import random
from itertools import combinations, product

import pytest

from tests.support import row_multiset, table
from tradepanel.operators.edit_distance import join_within_distance
from tradepanel.operators.pair_comparison import compare_pairs
from tradepanel.operators.set_similarity import find_similar_sets


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    words = {"".join(rng.choices("abé", k=rng.randrange(10))) for _ in range(220)} | {
        ""
    }
    left_df, right_df = (
        table(spark, f"{name} string", zip([*words, None])) for name in "lr"
    )
    distances = ((a, b, edit_distance(a, b)) for a, b in product(words, words))
    expected = [row for row in distances if row[2] <= max_distance]
    assert row_multiset(
        join_within_distance(left_df, "l", right_df, "r", max_distance)
    ) == row_multiset(expected)


@pytest.mark.parametrize(
    ("pairs_per_task", "entries_per_task"), [(1000, 10_000), (5, 25)]
)
def test_compare_pairs_is_independent_of_task_size(
    spark, pairs_per_task, entries_per_task
):
    rng, rates = random.Random(2), [0.0, 0.25, 2.0]
    values = {
        (year, owner): {str(i): rng.choice(rates) for i in rng.sample(range(20), n)}
        for year in (2002, 2003)
        for owner, n in zip("abcdefghi", [20, 15, 12, 9, 9, 5, 1, 1, 0], strict=True)
    }
    pairs = [
        (year, *pair)
        for year in (2002, 2003, 2004)
        for pair in combinations("abcdefghi", 2)
    ]
    expected = []
    for year, src, dst in pairs:
        src_values, dst_values = values.get((year, src), {}), values.get(
            (year, dst), {}
        )
        diffs = [
            abs(src_values[item] - dst_values[item])
            for item in src_values.keys() & dst_values.keys()
        ]
        above_tolerance = [diff for diff in diffs if diff > 0.25]
        if diffs:
            expected.append(
                (
                    year,
                    src,
                    dst,
                    len(diffs),
                    len(diffs) - len(above_tolerance),
                    sum(above_tolerance),
                )
            )
    entries = [
        (*key, *entry)
        for key, item_values in values.items()
        for entry in item_values.items()
    ]
    result_df = compare_pairs(
        table(spark, "year int, src string, dst string", pairs),
        table(spark, "year int, owner string, item string, value double", entries),
        ["year"],
        tolerance=0.25,
        pairs_per_task=pairs_per_task,
        entries_per_task=entries_per_task,
    )
    assert row_multiset(result_df) == row_multiset(expected)


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similar_sets_match_brute_force_jaccard_with_many_duplicates(spark, threshold):
    rng = random.Random(5)
    sets = {
        "single": {0},
        "single too": {0},
        "four": {1, 2, 3, 4},
        "five": {1, 2, 3, 4, 5},
    }
    for cluster in range(3):
        base_set = set(rng.sample(range(80), 30))
        sets |= {
            f"copy {cluster}.{n}": base_set for n in range(25 if cluster == 0 else 2)
        }
        for n_changes in range(1, 14):
            sets[f"near {cluster}.{n_changes}"] = base_set ^ set(
                rng.sample(range(80), n_changes)
            )
    similarities = (
        (2002, a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    entries = [
        (2002, owner, str(item)) for owner, items in sets.items() for item in items
    ]
    df = table(
        spark,
        "year int, owner string, item string",
        [*entries, (2003, "other year", "0")],
    )
    expected = [row for row in similarities if row[3] >= threshold]
    assert row_multiset(find_similar_sets(df, ["year"], threshold)) == row_multiset(
        expected
    )

"""Tests for audience overlap, device clusters and stored profiles against pure-Python references."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from bidweave.operators.cooccurrence import count_cooccurrences
from bidweave.operators.identity import build_device_clusters
from bidweave.plans.profiles import apply_days, profile_table
from bidweave.sources.files import Files
from bidweave.sources.literals import literal_rows
from tests.awkward import EDGE_CASE_STRINGS
from tests.comparing import row_multiset, file_mtimes
from tests.rows import make_effects_df
from tests.stopping import stopped_at


@pytest.mark.parametrize(
    ("min_users", "strip_items"), [(1, 256), (1, 2), (5, 256), (5, 3)]
)
def test_cooccurrence_counts_match_brute_force(spark, min_users, strip_items):
    rng = Random(5)
    all_items = sorted([*EDGE_CASE_STRINGS, *(f"rare{i}" for i in range(30))])
    item_sets = (
        [sorted(rng.sample(EDGE_CASE_STRINGS, rng.randrange(7))) for _ in range(60)]
        + [all_items] * 4
        + [["a", "rare1"]]
    )

    item_counts = Counter(item for items in item_sets for item in items)
    pair_counts = Counter(
        pair for items in item_sets for pair in combinations(items, 2)
    )
    expected = [
        (a, b, item_counts[a], item_counts[b], count)
        for (a, b), count in pair_counts.items()
        if count >= min_users
    ]

    rows = [(str(pyid), items) for pyid, items in enumerate(item_sets)]
    users = literal_rows(spark, rows, "pyid string, tags array<string>")
    assert row_multiset(
        count_cooccurrences(users, "tags", min_users, strip_items)
    ) == row_multiset(expected)


def test_device_clusters_merge_across_chains_and_hubs(spark):
    rng = Random(7)
    chain = rng.sample(range(100, 999), 60)
    edges = [
        (str(user), f"link{index + offset}")
        for index, user in enumerate(chain)
        for offset in (0, 1)
    ]
    edges += [(name, "hub") for name in EDGE_CASE_STRINGS] + [
        ("clone", f"own{i}") for i in range(40)
    ] * 2
    edges += [
        ("alone", ""),
        ("apart", ""),
        ("hub", "clone"),
        ("deviceless", None),
        ("", "link0"),
        ("", "own0"),
    ]

    clusters = []
    for user, device in edges:
        if user:
            users, devices = {user}, {device} - {"", None}
            connected = [
                cluster
                for cluster in clusters
                if cluster[0] & users or cluster[1] & devices
            ]
            clusters = [cluster for cluster in clusters if cluster not in connected]
            clusters.append(
                (
                    users.union(*(c[0] for c in connected)),
                    devices.union(*(c[1] for c in connected)),
                )
            )
    expected = [
        (user, min(users), len(users), len(devices))
        for users, devices in clusters
        for user in users
    ]

    bids = literal_rows(spark, edges, "pyid string, device_id string")
    assert row_multiset(build_device_clusters(bids)) == row_multiset(expected)


def test_each_day_is_applied_to_profiles_exactly_once_in_any_order(spark, tmp_path):
    tags_by_day = {"20240228": "a,b", "20240229": "a=1,a", "20240301": "a,c"}
    effects_df = make_effects_df(
        spark,
        [
            {"pday": pday, "pyid": pyid, "pytags": tags_by_day[pday]}
            for pday in tags_by_day
            for pyid in ("u", "")
        ],
    )
    table = profile_table(spark, str(tmp_path))
    day1, day2, day3 = tags_by_day

    apply_days(table, effects_df, [day2])
    initial_mtimes = file_mtimes(table.data)
    with stopped_at(Files, "move", call=2):
        apply_days(table, effects_df, [day3])
    assert apply_days(table, effects_df, [day3, day1, day1, day2]) == [day1]
    expected = [
        ("u", "a", day1, day3, 3),
        ("u", "b", day1, day1, 1),
        ("u", "c", day3, day3, 1),
    ]
    assert row_multiset(table.read().drop("bucket")) == row_multiset(expected)
    assert initial_mtimes.items() < file_mtimes(table.data).items()

    table.compact()
    assert row_multiset(spark.read.parquet(table.data).drop("bucket")) == row_multiset(
        expected
    )

"""Tests for the rollup jobs: partition overwrites, upserts and failure recovery."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import explode, lit, sequence

from bidweave.plans.rollup import (
    rollup_backfill,
    rollup_day,
    rollup_delivered_days,
    rollup_folders,
)
from bidweave.plans.rollup_catalog import overwrite_rollup_partitions
from bidweave.plans.rollup_upsert import (
    incremental_rollup_table,
    upsert_rollup,
    with_merge_actions,
)
from bidweave.sources.day_folders import DayFolders
from bidweave.sources.files import Files
from tests.comparing import row_multiset, file_mtimes, values
from tests.rows import make_effects_df
from tests.stopping import stopped_at

DAYS = ["20240228", "20240229", "20240301"]


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "rollup")


@pytest.fixture
def three_days(spark):
    partners = ("007", "b")
    return make_effects_df(
        spark,
        [
            {"pday": pday, "partner_id": partner, "imp": 1}
            for pday in DAYS
            for partner in partners
        ],
    )


def stored(spark, root):
    return row_multiset(
        rollup_folders(root).read(spark), "pday", "phour", "partner_id", "imp"
    )


def test_daily_rollup_writes_orc_partitioned_by_partner(spark, root):
    rows = [{"partner_id": partner, "imp": 1} for partner in ("007", "", None)] + [
        {"pday": DAYS[0]}
    ]
    rollup_day(make_effects_df(spark, rows), "20240229", root)
    assert stored(spark, root) == row_multiset(
        [("20240229", "08", "007", 1), ("20240229", "08", None, 2)]
    )
    assert any(
        name.startswith("pday=20240229/partner_id=007/") and name.endswith(".orc")
        for name in file_mtimes(root)
    )
    assert Files(spark, root).glob("*/_SUCCESS") == ["pday=20240229/_SUCCESS"]


def test_rerun_with_empty_input_clears_only_target_partition(spark, root, three_days):
    rollup_delivered_days(three_days, root)
    other_day_mtimes = {
        name: mtime
        for name, mtime in file_mtimes(root).items()
        if "20240229" not in name
    }
    rollup_day(make_effects_df(spark, []), "20240229", root)
    assert file_mtimes(root) == other_day_mtimes


def test_restatement_fully_overwrites_affected_days(spark, root, three_days):
    rollup_delivered_days(three_days, root)
    mtimes_before = file_mtimes(f"{root}/pday={DAYS[0]}")
    days = [*DAYS[1:], "20240302"]
    restated_df = make_effects_df(
        spark, [{"pday": pday, "partner_id": "b", "imp": 9} for pday in days]
    )
    expected = [
        (DAYS[0], "08", "007", 1),
        (DAYS[0], "08", "b", 1),
        *((pday, "08", "b", 9) for pday in days),
    ]

    for _ in range(2):
        assert rollup_delivered_days(restated_df, root) == days
        assert stored(spark, root) == row_multiset(expected)
    assert file_mtimes(f"{root}/pday={DAYS[0]}") == mtimes_before
    assert Files(spark, root).glob("*/partner_id=007") == [
        f"pday={DAYS[0]}/partner_id=007"
    ]


def test_failed_run_preserves_existing_partition(spark, root, three_days):
    rollup_delivered_days(three_days, root)
    mtimes_before = file_mtimes(root)
    with pytest.raises(ValueError, match="advertiser_id"):
        rollup_day(three_days, "20240229", root, partition_column="advertiser_id")
    with pytest.raises(ValueError, match="yyyyMMdd"):
        rollup_day(three_days, "../..", root)
    with pytest.raises(Exception, match="ARITHMETIC_OVERFLOW"):
        rollup_day(make_effects_df(spark, [{"imp": 2**62}] * 2), "20240229", root)
    with pytest.raises(Exception, match="TASK_WRITE_FAILED|Mkdirs failed"):
        rollup_day(
            make_effects_df(spark, [{"partner_id": "a"}, {"partner_id": "x" * 300}]),
            "20240229",
            root,
        )
    assert Files(spark, root).glob("_staging*") == []
    assert file_mtimes(root) == mtimes_before


def test_backfill_defaults_to_three_days_ago_and_validates_range(
    spark, root, three_days
):
    with pytest.raises(ValueError, match="before the start"):
        rollup_backfill(three_days, root, DAYS[1], DAYS[0])
    assert rollup_backfill(three_days, root, DAYS[0], DAYS[0]) == []
    assert rollup_backfill(three_days, root, now=datetime(2024, 3, 3, 23, 59)) == [
        "20240229"
    ]
    assert values(rollup_folders(root).read(spark), "pday") == ["20240229"] * 2


def test_restarted_backfill_skips_completed_days(spark, root, three_days, tmp_path):
    backfill_kwargs = {
        "start": DAYS[0],
        "end": "20240302",
        "progress": str(tmp_path / "progress"),
        "step_rows": 2,
    }
    with stopped_at(DayFolders, "replace", call=2):
        rollup_backfill(three_days, root, **backfill_kwargs)
    mtimes_before = file_mtimes(f"{root}/pday={DAYS[0]}")

    assert rollup_backfill(three_days, root, **backfill_kwargs) == DAYS[1:]
    assert file_mtimes(f"{root}/pday={DAYS[0]}") == mtimes_before != {}
    assert stored(spark, root) == row_multiset(
        three_days, "pday", "phour", "partner_id", "imp"
    )


@pytest.mark.parametrize(
    "stop",
    [
        (Files, "write_note", 1),
        (Files, "move", 2),
        (Files, "move", 3),
        (Files, "write_note", 2),
    ],
    ids=["staged", "committed", "half published", "published"],
)
def test_upsert_is_idempotent_after_failure(spark, root, stop):
    table = incremental_rollup_table(spark, root)
    on_time_rows = [
        {"pyid": "both", "pytags": "b"},
        {"pyid": "timely", "imp": 1},
        {"pday": DAYS[0], "pyid": "earlier"},
    ]
    upsert_rollup(table, make_effects_df(spark, on_time_rows), "first")
    mtimes_before = file_mtimes(f"{table.data}/pday={DAYS[0]}")
    late_rows = [
        {"pyid": "both", "imp": 2, "pytags": "a=1"},
        {"pday": DAYS[2], "pyid": "late", "imp": 3},
    ]
    late_df = make_effects_df(
        spark, [{**row, "loaded_at": datetime(2024, 3, 4)} for row in late_rows]
    )

    with stopped_at(*stop):
        upsert_rollup(table, late_df, "second")
    for _ in range(2):
        upsert_rollup(incremental_rollup_table(spark, root), late_df, "second")

    assert file_mtimes(f"{table.data}/pday={DAYS[0]}") == mtimes_before
    assert row_multiset(
        with_merge_actions(table.read()), "pyid", "imp", "pytags", "merge_action"
    ) == row_multiset(
        [
            ("both", 2, "a,b", "updated"),
            ("timely", 1, "", "kept"),
            ("earlier", None, "", "kept"),
            ("late", 3, "", "inserted"),
        ]
    )


def test_single_row_upsert_appends_one_file_without_rewrites(spark, root, three_days):
    table = incremental_rollup_table(spark, root)
    upsert_rollup(table, three_days, "first")
    mtimes_before = file_mtimes(table.data)
    upsert_rollup(
        table, make_effects_df(spark, [{"partner_id": "b", "imp": 4}]), "second"
    )

    mtimes_after = file_mtimes(table.data)
    assert (
        mtimes_before.items() < mtimes_after.items()
        and len(mtimes_after) == len(mtimes_before) + 1
    )
    assert values(table.read(), "imp") == [1, 1, 1, 1, 1, 5]


@pytest.mark.parametrize(
    "moves", [4, 5, 6, 7], ids=["staged", "emptied", "noted", "moved"]
)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, root, monkeypatch, moves
):
    monkeypatch.setattr("bidweave.sources.upsert_table.MIN_DELTAS", 1)
    table = incremental_rollup_table(spark, root)
    batch_df = make_effects_df(spark, [{"imp": 1}])
    upsert_rollup(table, batch_df, "first")
    with stopped_at(Files, "move", moves):
        upsert_rollup(table, batch_df, "second")
    for batch_id in ("second", "third"):
        upsert_rollup(table, batch_df, batch_id)
    assert values(spark.read.parquet(table.data), "imp") == [3]


def test_catalog_overwrite_replaces_only_partitions_in_source(spark, three_days):
    source, target = (f"{name}_{uuid.uuid4().hex}" for name in ("source", "target"))
    three_days.write.saveAsTable(source)
    overwrite_rollup_partitions(spark, source, target)

    skewed_df = make_effects_df(
        spark, [{"partner_id": "", "imp": 1, "pytags": "b,a"}]
    ).withColumn("copy", explode(sequence(lit(1), lit(100_000))))
    skewed_df.drop("copy").union(make_effects_df(spark, [{"imp": 5}])).write.insertInto(
        source, overwrite=True
    )
    overwrite_rollup_partitions(spark, source, target)

    target_df = spark.table(target)
    assert values(target_df, "pday") == sorted(DAYS * 2)
    overwritten_df = target_df.filter("pday = '20240229'")
    assert row_multiset(overwritten_df, "partner_id", "imp", "pytags") == row_multiset(
        [("", 100_000, "a,b"), (None, 5, "")]
    )

"""Tests for incremental log reads, which skip rows that a step has already processed."""

import random
from pathlib import Path

from shelftide.plans import crawl
from shelftide.sources.arrivals import get_incremental_rows, find_unprocessed_rows
from shelftide.sources.schemas import PRIORITIES_TOPIC
from shelftide.sources.store import Store
from tests.support.compare import collect_tuples
from tests.support.exports import message
from tests.support.frames import make_df


def test_each_id_is_processed_once_including_late_arrivals(spark, export, target):
    rng = random.Random(0)
    store = Store.for_job(spark, export(), target)
    seen_ids = set()
    boundary_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    for ids in (
        [],
        *(rng.choices(range(-200, 200), k=150) for _ in range(2)),
        boundary_ids,
        boundary_ids,
    ):
        log_df = make_df(spark, "serial long", [(row_id,) for row_id in ids])
        expected = sorted((row_id,) for row_id in ids if row_id not in seen_ids)
        incremental_df, state_updates = get_incremental_rows(
            store, "step", log_df, "serial"
        )
        unprocessed_df = find_unprocessed_rows(store, "plain", log_df, "serial")
        assert (
            collect_tuples(incremental_df)
            == expected
            == ([] if unprocessed_df is None else collect_tuples(unprocessed_df))
        )
        store.commit(append={"plain": incremental_df, **state_updates})
        seen_ids.update(ids)
    assert state_updates == {} and unprocessed_df is None


def test_dense_ids_are_packed_64_per_row(spark, export, target):
    store = Store.for_job(spark, export(), target)
    for size in (6400, 12_800):
        store.commit(
            append=get_incremental_rows(store, "step", spark.range(size), "id")[1]
        )
    assert store.read("handled_step").count() == 200


def test_scheduling_skips_state_writes_when_log_has_no_new_rows(spark, export, target):
    def run_and_get_written_tables():
        crawl.crawl_priority_schedule(spark, source, target, tiers=["high"])
        run_dir = Path(target, f"run={Store(spark, target).run}")
        return {
            table_dir.name.removeprefix("table=")
            for table_dir in run_dir.glob("table=*")
        } - {"next_high_batch"}

    source = export(products=[{"id": 1}])
    assert run_and_get_written_tables() and not run_and_get_written_tables()
    source.add(
        topic_messages=[
            message(0, PRIORITIES_TOPIC, {"product_id": "p1", "priority": 8})
        ]
    )
    assert run_and_get_written_tables() == {
        "crawl_facts",
        "crawl_priorities",
        "handled_priority_messages",
        "refused_priority_messages",
    }
    assert collect_tuples(
        Store(spark, target).read("next_high_batch"), "external_id", "priority"
    ) == [("p1", 8)]

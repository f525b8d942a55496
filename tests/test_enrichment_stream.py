"""Averages kept current by the feed equal averages of the final documents.  All events are made up."""

import random
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_same_rows
from tickframe.operators.series import enrich_ticks
from tickframe.session import work_dir
from tickframe.sources import layers
from tickframe.sources.state import DocumentState
from tickframe.sources.tables import CHANGE_SCHEMA, TICK_SCHEMA
from tickframe.streaming.enrichment import EnrichedCollection, start_enrichment


def document(rng, key):
    day = rng.choice([0, 0, 0, 1, 2, 9, 20])
    time = datetime(2026, 3, 2) + timedelta(days=day, minutes=rng.randrange(300))
    text = rng.choice([time.isoformat() + "Z"] * 8 + [None, "N/A"])
    return (key, rng.choice(["A", "A", "A", "B", "C", None]), "N", rng.choice([None, 1.0, 2.5, 7.0, 9.0]), text)


@pytest.mark.parametrize("most_layers, frame", [(50, (1, 1)), (2, (2, 1))])
def test_enriched_table_follows_the_feed(spark, monkeypatch, most_layers, frame):
    monkeypatch.setattr(layers, "MOST_LAYERS", most_layers)
    rng = random.Random(most_layers)
    ids = [f"69a4{rng.randrange(3):02x}00{i:016x}" for i in range(120)] + ["odd id"]
    start = [document(rng, i) for i in ids[:70]]
    events, state = [], {d[0]: d for d in start}
    for seq in range(90):
        key = rng.choice(ids)
        kind = "delete" if rng.random() < 0.3 else "update" if key in state else "insert"
        doc = None if kind == "delete" else document(rng, key)
        events.append((seq, datetime(2026, 3, 2) + timedelta(seconds=seq), kind, key, doc))
        state.pop(key, None)
        if doc:
            state[key] = doc
    base = work_dir(spark, "enrichment-test")
    enriched = EnrichedCollection(spark, f"{base}/table", *frame)
    enriched.start(spark.createDataFrame(start + start[:5], TICK_SCHEMA))
    rng.shuffle(events)  # late and repeated events
    for part in (events[:30], events[20:60], events[60:] + events[:9]):
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        start_enrichment(spark, f"{base}/feed", enriched, f"{base}/checkpoint").awaitTermination()
    expected = enrich_ticks(spark.createDataFrame(list(state.values()), TICK_SCHEMA), *frame)
    assert_same_rows(enriched.read(), expected.toPandas())
    enriched.apply(spark.createDataFrame(events, CHANGE_SCHEMA))  # a replayed batch
    assert_same_rows(enriched.read(), expected.toPandas())


def test_a_batch_that_failed_half_way_can_be_applied_again(spark, monkeypatch):
    ticks = [(f"{i:024x}", "A", "N", float(i), f"2026-03-02T00:00:{i:02}Z") for i in range(6)]
    enriched = EnrichedCollection(spark, work_dir(spark, "enrichment-test"))
    enriched.start(spark.createDataFrame(ticks, TICK_SCHEMA))
    moved = (ticks[1][0], "A", "N", 50.0, "2026-03-05T00:00:00Z")
    batch = spark.createDataFrame([(1, datetime(2026, 3, 2), "update", moved[0], moved), (2, datetime(2026, 3, 2), "delete", ticks[4][0], None)], CHANGE_SCHEMA)
    with monkeypatch.context() as patch:
        patch.setattr(enriched.state, "merge_latest", lambda latest: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            enriched.apply(batch)
    enriched.apply(batch)
    final = [ticks[0], ticks[2], ticks[3], ticks[5], moved]
    assert_same_rows(enriched.read(), enrich_ticks(spark.createDataFrame(final, TICK_SCHEMA)).toPandas())


def test_a_new_latest_tick_reads_only_the_last_days(spark, monkeypatch):
    days = [datetime(2026, 3, 2) + timedelta(days=d) for d in range(10)]
    ticks = [(f"{i:024x}", "A", "N", float(i), f"{d.isoformat()}Z") for i, d in enumerate(days)]
    enriched = EnrichedCollection(spark, work_dir(spark, "enrichment-test"))
    enriched.start(spark.createDataFrame(ticks, TICK_SCHEMA))
    read, seen = enriched.table.read, []
    monkeypatch.setattr(enriched.table, "read", lambda days=None: seen.append(days) or read(days))
    new = (f"{99:024x}", "A", "N", 5.0, f"{days[9].date()}T01:00:00Z")
    enriched.apply(spark.createDataFrame([(1, days[9], "insert", new[0], new)], CHANGE_SCHEMA))
    monkeypatch.undo()
    assert sorted(seen[0]) == [d.date() for d in days[7:]]
    assert_same_rows(enriched.read(), enrich_ticks(spark.createDataFrame([*ticks, new], TICK_SCHEMA)).toPandas())


def test_the_state_of_documents_is_moved_once_for_merging_and_writing(spark, monkeypatch, capsys):
    ticks = spark.createDataFrame([(f"69a4{i % 3:02x}00{i:016x}", "A", "N", 1.0, "2026-03-02T00:00:00Z") for i in range(9)], TICK_SCHEMA)
    state = DocumentState(spark, work_dir(spark, "state-test"))
    checkpoint = type(ticks).checkpoint
    monkeypatch.setattr(type(ticks), "checkpoint", lambda df, eager=True: df.explain() or checkpoint(df, eager))
    state.start(ticks.unionByName(ticks.limit(4)).localCheckpoint())
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and "Exchange rangepartitioning" in plan
    assert_same_rows(state.documents().drop("last_seq"), ticks.toPandas())

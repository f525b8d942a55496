"""Alerts after any order of arrival equal those of the sorted events.  All events are made up."""

import random
from datetime import datetime, timedelta

import pytest

from tickframe.session import work_dir
from tickframe.sources import layers
from tickframe.sources.tables import CHANGE_SCHEMA
from tickframe.streaming.alerts import PriceAlerts, start_alerts

START = datetime(2026, 3, 2)


def expected_alerts(events, threshold):
    series = {}
    for seq, _, kind, _, doc in set(events):
        if kind == "insert" and doc[1] and doc[3] and doc[4] != "N/A":
            series.setdefault(doc[1], []).append((doc[4], seq, doc[3]))
    found = set()
    for symbol, rows in series.items():
        rows.sort()
        averages = [(price + rows[max(i - 1, 0)][2]) / 2 for i, (_, _, price) in enumerate(rows)]
        for i in range(1, len(rows)):
            if (averages[i] > threshold) != (averages[i - 1] > threshold):
                found.add((rows[i][1], symbol, averages[i], "up" if averages[i] > threshold else "down"))
    return found


@pytest.mark.parametrize("most_layers, chunk_seconds", [(50, None), (2, 3600)])
def test_late_repeated_and_replayed_events(spark, monkeypatch, most_layers, chunk_seconds):
    monkeypatch.setattr(layers, "MOST_LAYERS", most_layers)
    rng = random.Random(most_layers)
    events = []
    for seq in range(150):
        time = START + timedelta(days=rng.choice([0, 0, 1, 3, 4, 9, 30]), minutes=rng.randrange(200))
        text = rng.choice([time.isoformat() + "Z"] * 9 + ["N/A"])
        doc = (f"{seq:024x}", rng.choice(["A", "A", "A", "B", "C", None]), "N", rng.choice([None, 40.0, 42.0, 44.0, 46.0]), text)
        events.append((seq, START, rng.choice(["insert"] * 9 + ["update"]), doc[0], doc))
    rng.shuffle(events)
    base = work_dir(spark, "alerts-test")
    alerts = PriceAlerts(spark, f"{base}/alerts", 43.0)
    apply = alerts.apply
    monkeypatch.setattr(alerts, "apply", lambda batch: apply(batch, chunk_seconds))
    seen = []
    for part in (events[:60], events[50:62], events[62:] + events[:9]):
        spark.createDataFrame(part, CHANGE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{base}/feed")
        with monkeypatch.context() as patch:
            patch.setattr(alerts.days, "change", lambda rows: 1 / 0)
            with pytest.raises(Exception):
                start_alerts(spark, f"{base}/feed", alerts, f"{base}/checkpoint").awaitTermination()
        start_alerts(spark, f"{base}/feed", alerts, f"{base}/checkpoint").awaitTermination()
        seen += part
        found = {(r.event_seq, r.company_symbol, r.average, r.direction) for r in alerts.read().collect()}
        assert found == expected_alerts(seen, 43.0)


def test_distant_days_are_not_read(spark, monkeypatch):
    alerts = PriceAlerts(spark, work_dir(spark, "alerts-test"))
    days = [START + timedelta(days=d) for d in range(10)]
    schema = "event_seq long, company_symbol string, tx_ts timestamp, price double"
    alerts.apply(spark.createDataFrame([(i, "A", d, 40.0) for i, d in enumerate(days)], schema))
    read, seen = alerts.events.read, []
    monkeypatch.setattr(alerts.events, "read", lambda days=None: seen.append(days) or read(days))
    alerts.apply(spark.createDataFrame([(99, "A", days[9] + timedelta(hours=1), 60.0)], schema))
    assert sorted(seen[0]) == [d.date() for d in days[7:]]
    monkeypatch.undo()
    assert [(r.event_seq, r.direction) for r in alerts.read().collect()] == [(99, "up")]

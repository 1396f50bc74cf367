import datetime as dt

import pytest
import pyarrow.parquet as pq

from conftest import data_dir
from oracle import assert_same, rows
from slipyard import schemas
from slipyard.operators.ordered import row_numbers
from slipyard.plans import capture, result_sql


def _model(log_rows):
    """Row-by-row replay of the capture rules, as a device would apply them."""
    first = {}
    for r in log_rows:
        k = (r["session_id"], r["event_seq"])
        if k not in first or r["uploaded_at"] < first[k]["uploaded_at"]:
            first[k] = r
    sessions = {}
    for (s, _), r in first.items():
        sessions.setdefault(s, []).append(r)
    pages, rejected, abandoned, stats = [], [], [], {}
    for s, events in sessions.items():
        events.sort(key=lambda e: e["event_seq"])
        stage = []
        st = dict(adds=0, clears=0, saves=0, accepted=0, rejected=0, pages_saved=0)
        for e in events:
            a = e["action"]
            if a == "add":
                st["adds"] += 1
                if e["content"] is not None:
                    stage.append(e)
            elif a == "clear":
                st["clears"] += 1
                abandoned += [(s, p["event_seq"], p["event_time"], "cleared") for p in stage]
                stage = []
            elif a == "save":
                st["saves"] += 1
                valid = bool((e["note_number"] or "").strip()) and bool((e["supplier_name"] or "").strip())
                if valid and stage:
                    st["accepted"] += 1
                    st["pages_saved"] += len(stage)
                    key = f"{s}:{e['event_seq']}"
                    pages += [(key, s, p["event_seq"], i, p["content"]) for i, p in enumerate(stage)]
                    stage = []
                else:
                    st["rejected"] += 1
                    reason = "no_pages" if valid else "missing_field"
                    rejected.append((s, e["event_seq"], e["event_time"], reason, len(stage)))
        abandoned += [(s, p["event_seq"], p["event_time"], "pending") for p in stage]
        st["first_event"] = min(e["event_time"] for e in events)
        st["last_event"] = max(e["event_time"] for e in events)
        stats[s] = st
    raw = {}
    for r in log_rows:
        raw[r["session_id"]] = raw.get(r["session_id"], 0) + 1
    stat_rows = [(s, v["adds"], v["clears"], v["saves"], v["accepted"], v["rejected"],
                  v["pages_saved"], v["first_event"], v["last_event"],
                  raw[s] - len(sessions[s])) for s, v in stats.items()]
    return pages, rejected, abandoned, stat_rows


@pytest.mark.parametrize("where,blocks", [("sf0.01", None), ("sf0.01", 64), ("odd", 32),
                                           ("sf0.001", 1)])
def test_replay_matches_row_by_row_model(spark, where, blocks):
    d = data_dir(where)
    log_rows = pq.read_table(f"{d}/bl_capture_log.parquet").to_pylist()
    pages, rejected, abandoned, stats = _model(log_rows)

    def got(df):
        return rows(df.toArrow())

    def exp(xs):
        return sorted([tuple(_n(v) for v in x) for x in xs], key=repr)

    assert got(capture.assemble_capture_sessions(spark, d, blocks)) == exp(pages)
    assert got(capture.rejected_saves_report(spark, d, blocks)) == exp(rejected)
    assert got(capture.abandoned_captures(spark, d, blocks)) == exp(abandoned)
    assert got(capture.capture_session_stats(spark, d, blocks)) == exp(stats)


def _n(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _log(spark, events):
    """A capture log made up for the test: one session, one event per minute."""
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    out = []
    for i, (action, content, number, supplier) in enumerate(events):
        ts = t0 + dt.timedelta(minutes=i)
        out.append((1, 100 + i, ts, ts, action, content, number, supplier, None))
    return spark.createDataFrame(out, schemas.CAPTURE_LOG)


def test_dedupe_captures_matches_sql(spark):
    d = data_dir("sf0.01")
    assert_same(capture.dedupe_captures(spark, d), d, result_sql("dedupe_captures"))


@pytest.mark.parametrize("blocks", [1, 4])
def test_rows_without_a_key_are_numbered_too(spark, blocks):
    rows = spark.createDataFrame([(None if i % 2 else "k", i) for i in range(10)], "key string, place int")
    got = row_numbers(rows, ["key"], ["place"], "n", blocks).collect()
    assert {r.place: r.n for r in got} == {i: i // 2 + 1 for i in range(10)}

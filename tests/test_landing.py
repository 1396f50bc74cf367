"""The landing stream takes every file in once, whatever its time and however often it restarts."""

import os
import pickle

import pytest

from slipyard.sources import landing


def run(spark, tmp_path, rounds):
    """One run of the stream for each round of (name, content, time) of made-up files."""
    folder, sink, checkpoint = (str(tmp_path / x) for x in ("landing", "sink", "checkpoint"))
    os.makedirs(folder)
    for files in rounds:
        for name, content, time in files:
            with open(os.path.join(folder, name), "wb") as f:
                f.write(content)
            os.utime(os.path.join(folder, name), (time, time))
        stream = landing.read_stream(spark, folder, f"{checkpoint}-record").select("file_name", "length", "content")
        (stream.writeStream.foreachBatch(lambda df, e: df.write.mode("overwrite").parquet(f"{sink}/epoch={e}"))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    rows = spark.read.schema("file_name string, length long, content binary").parquet(sink)
    return sorted((r["file_name"], r["length"], bytes(r["content"])) for r in rows.collect())


def test_older_and_equal_times_are_taken_once(spark, tmp_path):
    rounds = [[("m.jpg", b"1", 1000), ("z.jpg", b"", 1000)],
              [("a.jpg", b"22", 1000), ("old.jpg", b"3", 5), ("new.jpg", b"4", 2000), (".hidden", b"5", 1000)],
              [],
              [("b.jpg", b"6", 1000)]]
    want = sorted((n, len(c), c) for files in rounds for n, c, _ in files if n != ".hidden")
    assert run(spark, tmp_path, rounds) == want


def test_record_stays_small_and_survives_a_stop(tmp_path, monkeypatch):
    monkeypatch.setattr(landing, "BATCHES_PER_RECORD_FILE", 3)
    folder, record = tmp_path / "landing", str(tmp_path / "record")
    folder.mkdir()
    seen, offset, reader = [], {"batch": 0}, landing._StreamReader(str(folder), 2, record)
    for i in range(10):
        (folder / f"{9 - i}.jpg").write_bytes(b"x")
        if i == 4:
            (folder / "9.jpg").unlink()
        end = reader.latestOffset()
        if i % 4 == 3:  # stopped after the offset was known, before the files were read
            reader = landing._StreamReader(str(folder), 2, record)
            assert reader.latestOffset() == end
        seen += [name for part in reader.partitions(offset, end) for name, _ in part.files]
        reader.commit(end)
        offset = end
    assert sorted(seen) == [f"{i}.jpg" for i in range(10)]
    assert len(os.listdir(record)) < 8 and "9.jpg" not in landing._Record(record).taken


def test_stream_needs_a_record(spark, tmp_path):
    landing.register(spark)
    with pytest.raises(Exception, match="record"):
        spark.readStream.format(landing.FORMAT).load(str(tmp_path)).writeStream.format("noop").option(
            "checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start().awaitTermination()


def test_driver_holds_few_bytes_a_file(tmp_path):
    folder, n = tmp_path / "landing", 1500
    folder.mkdir()
    for i in range(n):
        (folder / f"a-rather-long-name-of-a-page-{i:040}.jpg").touch()
    reader = landing._StreamReader(str(folder), landing.FILES_PER_PARTITION, str(tmp_path / "record"))
    parts = reader.partitions({"batch": 0}, reader.latestOffset())
    assert sum(len(part.files) for part in parts) == n
    assert len(pickle.dumps((parts, reader.record().taken))) < 60 * n


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    for i in range(600):
        (tmp_path / f"{i}.jpg").write_bytes(b"x" * (i % 3))
    landing.register(spark)
    files = spark.read.format(landing.FORMAT).load(str(tmp_path))
    assert files.rdd.getNumPartitions() == 1
    assert {r["file_name"]: r["length"] for r in files.collect()} == {f"{i}.jpg": i % 3 for i in range(600)}

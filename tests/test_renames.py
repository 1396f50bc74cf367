import datetime as dt
import unicodedata
from collections import Counter

import pytest

from conftest import data_dir
from oracle import assert_same
from slipyard import schemas
from slipyard.operators import renames as ops
from slipyard.operators.graph import connected_components
from slipyard.plans import renames
from slipyard.sources import tables
from slipyard.streaming import renames as rename_stream

JOBS = {
    "latest_rename": renames.latest_rename,
    "rename_change_log": renames.rename_change_log,
    "rename_audit": renames.rename_audit,
    "apply_supplier_renames": renames.apply_supplier_renames,
    "supplier_rename_clusters": renames.supplier_rename_clusters,
    "note_supplier_history": renames.note_supplier_history,
}


def _ts(m):
    return dt.datetime(2024, 1, 1, 0, m, tzinfo=dt.timezone.utc)


def test_rename_and_revert_in_one_batch(spark):
    d = dt.date(2024, 1, 1)
    notes = spark.createDataFrame([("n1", "BL-1", "Acme", d, _ts(0)),
                                   ("n2", "BL-2", "Acme", d, _ts(0))], schemas.NOTES)
    reqs = spark.createDataFrame([
        (1, "n1", " Beta ", _ts(1)),
        (2, "n1", "Acme　", _ts(2)),   # back to the stored name
        (3, "n2", "ACME", _ts(1)),         # case-only change
        (4, "n2", "  ", _ts(5)),           # blank: ignored
        (5, "ghost", "Zed", _ts(1)),       # unknown note
    ], schemas.RENAME_REQUESTS)
    out = {r.note_id: r for r in ops.apply_supplier_renames(notes, reqs).collect()}
    assert out["n1"].supplier_name == "Acme"
    assert out["n2"].supplier_name == "ACME"
    assert out["n2"].entered_at == _ts(0).replace(tzinfo=None)
    changes = ops.effective_renames(notes, reqs).collect()
    assert [(c.note_id, c.old_name, c.new_name) for c in changes] == [("n2", "Acme", "ACME")]


def test_ties_broken_by_larger_request_id(spark):
    reqs = spark.createDataFrame([(7, "n1", "A", _ts(1)), (9, "n1", "B", _ts(1)),
                                  (8, "n1", "C", _ts(1))], schemas.RENAME_REQUESTS)
    assert [(r.request_id, r.new_name) for r in ops.latest_rename(reqs).collect()] == [(9, "B")]


def test_components_follow_long_chains(spark):
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)]
    other = [("x", "y"), ("y", "z")]
    edges = spark.createDataFrame(chain + other, "a string, b string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert all(got[f"n{i:03d}"] == "n000" for i in range(41))
    assert got["z"] == "x" and len(got) == 44


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_every_supplier_gets_its_most_frequent_spelling(spark, tmp_path, sf):
    d = data_dir(sf)
    notes = tables.scan_notes(spark, d).collect()
    spellings = {}
    for name, n in Counter(r.supplier_name for r in notes if r.supplier_name is not None).items():
        plain = "".join(c for c in unicodedata.normalize("NFKD", name) if not unicodedata.combining(c))
        spellings.setdefault(" ".join(plain.lower().split()), []).append((-n, name))
    standard = {name: min(found)[1] for found in spellings.values() for _, name in found}
    want = Counter((r.note_id, standard.get(r.supplier_name), r.supplier_name,
                    standard.get(r.supplier_name) != r.supplier_name) for r in notes)
    out = f"{tmp_path}/notes"
    got = renames.standardise_supplier_names(spark, d, out)
    assert Counter(map(tuple, got.collect())) == want
    stored = tables.read_table(spark, out, schemas.NOTES).collect()
    assert Counter(map(tuple, stored)) == Counter(
        tuple((r.asDict() | {"supplier_name": standard.get(r.supplier_name)}).values()) for r in notes)


def _stream_table(spark, tmp_path):
    d = dt.date(2024, 1, 1)
    notes = spark.createDataFrame([(f"n{i:02d}", f"BL-{i}", "Acme", d, _ts(0)) for i in range(20)],
                                  schemas.NOTES)
    reqs = spark.createDataFrame([(i, f"n{i:02d}", f"S{i}", _ts(1)) for i in range(0, 20, 3)],
                                 schemas.RENAME_REQUESTS)
    table = str(tmp_path / "notes")
    rename_stream.init_table(spark, notes, table, buckets=4)
    expected = sorted((r.note_id, r.supplier_name)
                      for r in ops.apply_supplier_renames(notes, reqs).collect())
    return reqs, table, expected


def _names(spark, table):
    return sorted((r.note_id, r.supplier_name)
                  for r in rename_stream.corrected_notes(spark, table).collect())


def test_rename_merge_removes_its_staging_folder(spark, tmp_path):
    reqs, table, expected = _stream_table(spark, tmp_path)
    stage = tmp_path / "stage"
    rename_stream.merge_requests(spark, reqs, table, buckets=4, stage=str(stage))
    assert _names(spark, table) == expected
    assert not stage.exists()


def test_rename_merge_redoes_a_swap_cut_short(spark, tmp_path, monkeypatch):
    # Made-up notes and requests.  The stop is simulated: the first attempt
    # deletes one of the table's bucket folders, as the swap does, then fails.
    import shutil
    reqs, table, expected = _stream_table(spark, tmp_path)
    stage = tmp_path / "stage"

    def cut_short(spark, staged, path):
        bucket = sorted(p.name for p in stage.iterdir() if p.name.startswith("bucket="))[0]
        shutil.rmtree(tmp_path / "notes" / bucket)
        raise RuntimeError("driver stopped")

    with monkeypatch.context() as m:
        m.setattr(rename_stream, "_swap", cut_short)
        with pytest.raises(RuntimeError):
            rename_stream.merge_requests(spark, reqs, table, buckets=4, stage=str(stage))
    assert len(_names(spark, table)) < 20
    rename_stream.merge_requests(spark, reqs, table, buckets=4, stage=str(stage))
    assert _names(spark, table) == expected


def test_rename_stream_redoes_an_unfinished_copy_and_reads_folder_tables(spark, tmp_path):
    # Made-up notes and requests, stored as folders of files.
    notes = spark.createDataFrame([(f"n{i}", "1", "Acme", None, _ts(0)) for i in range(9)], schemas.NOTES)
    requests = spark.createDataFrame([(1, "n3", "Other", _ts(1))], schemas.RENAME_REQUESTS)
    notes.write.parquet(str(tmp_path / "bl_notes.parquet"))
    requests.write.parquet(str(tmp_path / "bl_rename_requests.parquet"))
    target = tmp_path / "target"
    (target / "notes" / "_temporary").mkdir(parents=True)
    run = dict(target=str(target), buckets=4)
    got = rename_stream.apply_renames_stream(spark, str(tmp_path), **run)
    assert {r.note_id: r.supplier_name for r in got.collect()} == {
        f"n{i}": "Other" if i == 3 else "Acme" for i in range(9)}
    with pytest.raises(ValueError, match="buckets"):
        rename_stream.apply_renames_stream(spark, str(tmp_path), str(target), buckets=5)
    # New files are taken in after a restart.
    spark.createDataFrame([(2, "n4", "Third", _ts(2))], schemas.RENAME_REQUESTS).write.mode("append").parquet(
        str(tmp_path / "bl_rename_requests.parquet"))
    got = rename_stream.apply_renames_stream(spark, str(tmp_path), **run)
    assert {r.note_id for r in got.where("supplier_name <> 'Acme'").collect()} == {"n3", "n4"}


@pytest.mark.parametrize("order", ["ascending", "descending", "mixed"])
def test_a_chain_of_a_thousand_names_is_one_component(spark, order):
    names = list(range(1000))
    if order == "descending":
        names = [0, *names[:0:-1]]
    elif order == "mixed":
        names = [i * 377 % 1000 for i in names]
    edges = spark.createDataFrame(list(zip(names, names[1:])), "a long, b long")
    got = connected_components(edges).collect()
    assert len(got) == 1000 and {r.component for r in got} == {0}

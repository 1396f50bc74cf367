import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from oracle import assert_same, duck
from slipyard.plans import integrity, result_sql, reports

JOBS = {
    "recover_page_index": integrity.recover_page_index,
    "missing_page_files": integrity.missing_page_files,
    "orphan_page_files": integrity.orphan_page_files,
    "orphan_attachments": integrity.orphan_attachments,
    "damaged_page_files": integrity.damaged_page_files,
    "duplicate_page_images": integrity.duplicate_page_images,
    "page_index_gaps": integrity.page_index_gaps,
    "note_integrity_report": integrity.note_integrity_report,
    "repair_missing_attachments": integrity.repair_missing_attachments,
    "unsaved_submission_photos": integrity.unsaved_submission_photos,
    "number_captured_pages": integrity.number_captured_pages,
    "duplicate_note_saves": integrity.duplicate_note_saves,
    "note_number_collisions": integrity.note_number_collisions,
    "supplier_activity_monthly": reports.supplier_activity_monthly,
    "intake_daily_volume": reports.intake_daily_volume,
    "entry_lag_by_supplier": reports.entry_lag_by_supplier,
    "page_storage_by_supplier": reports.page_storage_by_supplier,
    "page_state_distribution": reports.page_state_distribution,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_job_matches_sql(spark, name, sf):
    d = data_dir(sf)
    assert_same(JOBS[name](spark, d), d, result_sql(name))


@pytest.mark.parametrize("blocks", [1, 48])
def test_numbering_and_chaining_are_independent_of_blocks(spark, blocks):
    d = data_dir("odd")
    assert_same(integrity.number_captured_pages(spark, d, blocks), d,
                result_sql("number_captured_pages"))
    assert_same(integrity.duplicate_note_saves(spark, d, blocks), d,
                result_sql("duplicate_note_saves"))


def _canonical(s):
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c))
    return " ".join(s.lower().split())


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_supplier_name_variants_matches_python(spark, sf):
    d = data_dir(sf)
    names = pq.read_table(f"{d}/bl_notes.parquet").column("supplier_name").to_pylist()
    counts = {}
    for n in names:
        counts[n] = counts.get(n, 0) + 1
    groups = {}
    for n in counts:
        if n is not None:
            groups.setdefault(_canonical(n), []).append(n)
    exp = sorted((n, c, len(v), counts[n]) for c, v in groups.items() if len(v) >= 2 for n in v)
    got = sorted(tuple(r) for r in integrity.supplier_name_variants(spark, d).collect())
    assert got == exp and len(exp) > 0


def test_approx_distinct_suppliers_within_five_percent(spark):
    d = data_dir("sf0.1")
    exact = duck(d, """SELECT CAST(date_trunc('month', received_on) AS DATE) AS month,
                              count(DISTINCT supplier_name) AS s, count(*) AS n
                       FROM bl_notes GROUP BY 1""").to_pylist()
    exact = {r["month"]: r for r in exact}
    got = reports.approx_distinct_suppliers_monthly(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.month]
        assert r.notes == e["n"]
        assert abs(r.suppliers - e["s"]) <= 0.05 * e["s"]


def _rank_ok(values, v, q, eps=1e-9):
    n = len(values)
    below = sum(1 for x in values if x < v - eps)
    at_or_below = sum(1 for x in values if x <= v + eps)
    held = any(math.isclose(v, x, rel_tol=0, abs_tol=eps) for x in values)
    return below <= (q + 0.01) * n and at_or_below >= (q - 0.01) * n and held


def test_approx_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    lags = duck(d, """SELECT supplier_name,
                             (epoch_us(entered_at) - epoch_us(CAST(received_on AS TIMESTAMPTZ)))
                               / 3600000000.0 AS lag
                      FROM bl_notes""").to_pylist()
    by_supplier = {}
    for r in lags:
        by_supplier.setdefault(r["supplier_name"], []).append(r["lag"])
    for r in reports.approx_entry_lag_quantiles(spark, d).collect():
        vals = by_supplier[r.supplier_name]
        assert r.notes == len(vals)
        assert _rank_ok(vals, r.p50, 0.5)
        assert _rank_ok(vals, r.p90, 0.9)
    pages = duck(d, """SELECT CAST(date_trunc('month', CAST(n.entered_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS m,
                              count(a.note_id) AS c
                       FROM bl_notes n LEFT JOIN bl_attachments a ON a.note_id = n.note_id
                       GROUP BY n.note_id, n.entered_at""").to_pylist()
    by_month = {}
    for r in pages:
        by_month.setdefault(r["m"], []).append(r["c"])
    got = reports.approx_pages_per_note_quantiles(spark, d).collect()
    assert len(got) == len(by_month)
    for r in got:
        vals = by_month[r.month]
        assert r.notes == len(vals)
        for v, q in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q)


def test_rebuilt_attachments_are_appended_once(spark, tmp_path):
    d = data_dir("sf0.01")
    table = str(tmp_path / "attachments")
    spark.read.parquet(f"{d}/bl_attachments.parquet").write.parquet(table)
    before = spark.read.parquet(table).count()
    expected = integrity.repair_missing_attachments(spark, d).count()
    assert expected > 0
    assert integrity.append_missing_attachments(spark, table, d) == expected
    assert spark.read.parquet(table).count() == before + expected
    assert integrity.append_missing_attachments(spark, table, d) == 0
    assert spark.read.parquet(table).count() == before + expected


def test_repaired_rows_are_appended_once(spark, tmp_path):
    d, table = data_dir("sf0.01"), str(tmp_path / "attachments")
    before = spark.read.parquet(f"{d}/bl_attachments.parquet").count()
    added = integrity.repair_missing_attachments(spark, d, table)
    assert added.count() > 0 and spark.read.parquet(table).count() == before + added.count()
    assert integrity.repair_missing_attachments(spark, d, table).count() == 0
    assert spark.read.parquet(table).count() == before + added.count()

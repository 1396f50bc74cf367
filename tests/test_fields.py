import datetime as dt

from slipyard import schemas
from slipyard.operators import fields


def _jpeg_with_comment(text: str) -> bytes:
    body = text.encode("utf-8")
    return b"\xff\xd8" + b"\xff\xfe" + (len(body) + 2).to_bytes(2, "big") + body + b"\xff\xd9"


def test_comments_are_read_from_jpeg_segments():
    assert fields.jpeg_comments(_jpeg_with_comment("BL-2024-000123")) == "BL-2024-000123"
    assert fields.jpeg_comments(b"\xff\xd8\xff\xd9") == ""
    assert fields.jpeg_comments(b"not an image") == ""


def test_typed_fields_are_checked_against_page_text(spark):
    # Made-up notes and pages, with the printed text stored as JPEG comments.
    d = dt.date(2024, 3, 12)
    ts = dt.datetime(2024, 3, 13, 9, tzinfo=dt.timezone.utc)
    notes = spark.createDataFrame([
        ("n1", "BL-2024-000123", "Primeurs Dupont", d, ts),
        ("n2", "BL0045789", "Acme", d, ts),
        ("n3", "77", "Acme", d, ts),
        ("n4", "88", "Acme", d, ts),
        ("n5", "99", "Acme", d, ts),
        ("n6", "100", "Acme", d, ts),
        ("n7", "101", "Société Générale", d, ts),
    ], schemas.NOTES)
    attachments = spark.createDataFrame([
        ("a1", "n1", 0, "/p/n1_0_a1.jpg"),
        ("a2", "n1", 1, "/p/n1_1_a2.jpg"),
        ("a3", "n2", 0, "/p/n2_0_a3.jpg"),
        ("a4", "n3", 0, "/p/n3_0_a4.jpg"),
        ("a5", "n5", 0, "/p/n5_0_a5.jpg"),
        ("a6", "n5", 1, "/p/n5_1_a6.jpg"),
        ("a7", "n6", 0, "/p/n6_0_a7.jpg"),
        ("a8", "n7", 0, "/p/n7_0_a8.jpg"),
    ], schemas.ATTACHMENTS)
    pages = spark.createDataFrame([
        ("/p/n1_0_a1.jpg", _jpeg_with_comment("Primeurs Dupont - BL 2024/000123 - livré le 12/03/2024")),
        ("/p/n1_1_a2.jpg", _jpeg_with_comment("page 2")),
        ("/p/n2_0_a3.jpg", _jpeg_with_comment("Bon BL0045789 du 2024-03-11")),
        ("/p/n3_0_a4.jpg", b"\xff\xd8\xff\xd9"),
        ("/p/n5_0_a5.jpg", _jpeg_with_comment("Acme, 99/99/2024")),
        ("/p/n5_1_a6.jpg", _jpeg_with_comment("zone 2")),
        ("/p/n6_0_a7.jpg", _jpeg_with_comment("Livraison\nFournisseur : Primeurs Dupont \nPommes")),
        ("/p/n7_0_a8.jpg", _jpeg_with_comment("fournisseur: SOCIÉTÉ GÉNÉRALE")),
    ], "storage_path string, content binary")
    texts = fields.read_page_text(pages)
    got = {r.note_id: r for r in fields.note_fields(notes, attachments, texts).collect()}
    assert got["n1"].status == "matches" and got["n1"].number_matches and got["n1"].date_matches
    assert got["n1"].supplier_seen and got["n1"].text_pages == 2
    assert got["n2"].status == "differs" and got["n2"].number_matches
    assert got["n2"].found_date == dt.date(2024, 3, 11) and not got["n2"].date_matches
    assert got["n3"].status == "no_text"
    assert got["n4"].status == "no_pages" and got["n4"].pages_read == 0
    # The supplier stands on the first page only, with a date that doesn't exist.
    assert got["n5"].supplier_seen and got["n5"].found_date is None and got["n5"].found_supplier is None
    assert got["n6"].found_supplier == "Primeurs Dupont" and got["n6"].status == "differs"
    assert got["n7"].found_supplier == "SOCIÉTÉ GÉNÉRALE" and got["n7"].status == "matches"


def test_a_failing_reader_marks_the_page(spark):
    pages = spark.createDataFrame([("/p/x.jpg", b"\xff\xd8\xff\xd9")],
                                  "storage_path string, content binary")

    def broken():
        def read(data):
            raise RuntimeError("reader offline")
        return read

    row = fields.read_page_text(pages, broken).collect()[0]
    assert row.text is None and "reader offline" in row.error

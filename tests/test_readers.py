"""Readers on small files the tests write, including awkward values."""

from __future__ import annotations

import io
import json
import os
import zipfile
from datetime import datetime
from xml.sax.saxutils import escape

import pytest

from tidewater.plans import etl
from tidewater.sources import extract, readers
from tidewater.sources.tables import DROP_COLUMNS


def test_csv_header_quotes_tokens_and_spaces(spark, scratch):
    path = os.path.join(scratch, "customers.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Customer ID,Full Name, Email ,Phone,City,Created At\n')
        fh.write('1," Ann, ""the"" first ",a@b,N/A,,2024-01-01\n')
        fh.write('2,"two\nlines",NULL,  7 ,"",nan\n')
        fh.write(' 3 ,x,y,z,w,v\n')
    df = readers.read_delimited(spark, path)
    rows = [r.asDict() for r in df.orderBy("row_pos").collect()]
    assert df.columns == ["file", "row_pos"] + DROP_COLUMNS["customers"]
    assert [r["row_pos"] for r in rows] == [1, 2, 3]
    assert rows[0]["full_name"] == ' Ann, "the" first ' and rows[0]["phone"] is None and rows[0]["city"] is None
    assert rows[1]["full_name"] == "two\nlines" and rows[1]["email"] is None and rows[1]["phone"] == "  7 "
    assert rows[1]["city"] is None and rows[1]["created_at"] is None and rows[2]["customer_id"] == " 3 "


def test_caret_separated(spark, scratch):
    path = os.path.join(scratch, "payments.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("payment_id^order_id^payment_method^amount^currency^payment_timestamp\n")
        fh.write("1^2^card^12,50^ rub^2024-01-01\n2^^^NA^^\n")
    rows = readers.read_delimited(spark, path, sep="^").orderBy("row_pos").collect()
    assert (rows[0].amount, rows[0].currency) == ("12,50", " rub")
    assert rows[1].order_id is None and rows[1].amount is None


def test_json_documents_and_a_broken_file(spark, scratch):
    good = [{"order_id": " 1 ", "customer_id": None, "product_id": "2.0", "quantity": "two"},
            {"order_id": "", "status": "x"}]
    os.makedirs(os.path.join(scratch, "orders"))
    with open(os.path.join(scratch, "orders", "a.json"), "w", encoding="utf-8") as fh:
        json.dump(good, fh, indent=2, ensure_ascii=False)
    with open(os.path.join(scratch, "orders", "b.json"), "w", encoding="utf-8") as fh:
        fh.write('[{"order_id": "9",')  # made-up truncated document
    rows, bad = readers.read_json_documents(spark, os.path.join(scratch, "orders"), DROP_COLUMNS["orders"])
    got = [r.asDict() for r in rows.orderBy("row_pos").collect()]
    assert [r["order_id"] for r in got] == [" 1 ", ""]
    assert got[0]["customer_id"] is None and got[0]["quantity"] == "two" and got[1]["unit_price"] is None
    assert [os.path.basename(r.file) for r in bad.collect()] == ["b.json"]
    # Once for the records and once for their positions.
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2


def test_xml_events_at_any_depth(spark, scratch):
    path = os.path.join(scratch, "events.xml")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('<?xml version="1.0"?><d><event><event_id> 1 </event_id><event_type>a &amp; b</event_type></event>'
                 '<g><h><event><event_id>2</event_id><customer_id></customer_id></event></h></g>'
                 '<g><event><product_id>7</product_id></event></g></d>')
    rows = readers.read_xml_rows(spark, path, "event", DROP_COLUMNS["events"]).orderBy("row_pos").collect()
    assert [(r.row_pos, r.event_id) for r in rows] == [(1, " 1 "), (2, "2"), (3, None)]
    assert rows[0].event_type == "a & b" and rows[1].customer_id is None and rows[2].product_id == "7"


def workbook(sheets: dict[str, list[list]]) -> bytes:
    """A minimal workbook with inline-string cells (empty or None cells left out)."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        entries, rels = [], []
        for i, (name, rows) in enumerate(sheets.items(), start=1):
            xml_rows = []
            for r, cells in enumerate(rows, start=1):
                xml_cells = "".join(
                    f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t xml:space="preserve">{escape(v)}</t></is></c>'
                    for c, v in enumerate(cells) if v)
                xml_rows.append(f'<row r="{r}">{xml_cells}</row>')
            zf.writestr(f"xl/worksheets/sheet{i}.xml",
                        f'<worksheet xmlns="{main}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
            entries.append(f'<sheet name="{name}" sheetId="{i}" r:id="rId{i}"/>')
            rels.append(f'<Relationship Id="rId{i}" Type="{rel}/worksheet" Target="worksheets/sheet{i}.xml"/>')
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>{"".join(entries)}'
                                       '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{pkg}">{"".join(rels)}</Relationships>')
    return buf.getvalue()


def test_workbooks_named_sheet_only(spark, scratch):
    header = ["product_id", "Product Name", "category", "price", "currency", "is_active"]
    folder = os.path.join(scratch, "books")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.xlsx"), "wb") as fh:
        fh.write(workbook({"other": [["x"], ["y"]],
                           "products": [header, ["1", " Tea ", "", "1.5", "rub", "yes"], [], ["3", "Jam"]]}))
    with open(os.path.join(folder, "b.xlsx"), "wb") as fh:
        fh.write(workbook({"products": [header, ["2", "Salt & pepper", "Food", "2", "USD", "1.0"]]}))
    rows = readers.read_workbooks(spark, folder, "products", DROP_COLUMNS["products"]).collect()
    got = sorted((r.file, r.row_pos, r.product_id, r.product_name, r.category) for r in rows)
    assert got == [("a.xlsx", 1, "1", " Tea ", None), ("a.xlsx", 2, None, None, None), ("a.xlsx", 3, "3", "Jam", None),
                   ("b.xlsx", 1, "2", "Salt & pepper", "Food")]


def test_extract_skips_missing_and_empty_sources(spark, scratch):
    with open(os.path.join(scratch, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write("customer_id,full_name,email,phone,city,created_at\n1,a,b,c,d,e\n")
    with open(os.path.join(scratch, "events.xml"), "w", encoding="utf-8") as fh:
        fh.write("<d></d>")
    with open(os.path.join(scratch, "orders.json"), "w", encoding="utf-8") as fh:
        fh.write("{not json")  # made-up unreadable file
    sources, report = extract.extract_sources(spark, scratch)
    assert sorted(sources) == ["customers"]
    assert [tuple(r) for r in report.collect()] == [("customers", 1)]
    assert "line_no" in sources["customers"].columns


def test_positions_follow_file_order_across_splits(spark, scratch):
    n = 3000
    csv_path = os.path.join(scratch, "big.csv")
    with open(csv_path, "w", encoding="utf-8") as fh:
        fh.write("a,b\n")
        for i in range(n):
            fh.write(f"{i},{'x' * (i % 17)}\n")
    xml_path = os.path.join(scratch, "big.xml")
    with open(xml_path, "w", encoding="utf-8") as fh:
        fh.write("<d>")
        for i in range(n):
            fh.write(f"<g><event><event_id>{i}</event_id><event_type>{'y' * (i % 13)}</event_type></event></g>\n")
        fh.write("</d>")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        csv_df = readers.read_delimited(spark, csv_path, multiline=False)
        assert csv_df.rdd.getNumPartitions() > 1
        csv_rows = csv_df.select("row_pos", "a").collect()
        xml_rows = readers.read_xml_rows(spark, xml_path, "event", DROP_COLUMNS["events"]).select(
            "row_pos", "event_id").collect()
    finally:
        spark.conf.set(key, before)
    assert sorted((r.row_pos, int(r.a)) for r in csv_rows) == [(i + 1, i) for i in range(n)]
    assert sorted((r.row_pos, int(r.event_id)) for r in xml_rows) == [(i + 1, i) for i in range(n)]


def test_load_job_from_a_delivery_folder(spark, scratch):
    folder = os.path.join(scratch, "delivery")
    os.makedirs(folder)
    with open(os.path.join(folder, "customers.csv"), "w", encoding="utf-8") as fh:
        fh.write("Customer ID,Full Name, Email ,Phone,City,Created At\n1,Ann,ann@x,,Town,2024-01-01 10:00:00\n"
                 "1.0,Ann again,b@x,,Town,2024-01-02\n2,Bob,nope,,,2024-01-03\n")
    with open(os.path.join(folder, "payments.csv"), "w", encoding="utf-8") as fh:
        fh.write("payment_id^order_id^payment_method^amount^currency^payment_timestamp\n"
                 "p1^o9^card^5^rub^2024-01-05 10:00:00\n")
    counts = {c.table_name: c.row_count for c in etl.run_etl_from_folder(
        spark, folder, os.path.join(scratch, "stg"), os.path.join(scratch, "wh"), datetime(2024, 2, 1))}
    assert counts["stg_customers"] == 2 and counts["stg_payments"] == 1 and "stg_orders" not in counts
    assert counts["dim_customer"] == 3 and counts["error_log"] == 1 and counts["fact_order"] == 0
    with pytest.raises(etl.NoSourceLoaded):
        etl.run_etl_from_folder(spark, os.path.join(scratch, "empty"), os.path.join(scratch, "stg2"),
                                os.path.join(scratch, "wh2"), datetime(2024, 2, 1))

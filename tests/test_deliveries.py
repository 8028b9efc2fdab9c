"""Delivered files: CSV text, archives and workbooks built in the test."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from basketlens.sources.files import read_csv_inferred

HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"

# Made-up delivery contents for the test.
CSV_A = ("\ufeff" + HEADER + "\r\n1,A,\"MUG, \"\"BIG\"\"\",2,2021-01-01 10:00:00,1.5,10.0,UK\r\n2,B,\"two\nlines\",x,,2.0,,France\r\n3,C,short\r\n").encode()
CSV_B = ("5,E,PLATE,1,2021-02-01 10:00:00,3.0,11.0,Spain\n").encode()


def _xlsx() -> bytes:
    sheet = (
        '<?xml version="1.0" encoding="UTF-8"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        '<row r="1">' + "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{n}</t></is></c>' for i, n in enumerate(HEADER.split(","))) + "</row>"
        '<row r="2"><c r="A2" t="inlineStr"><is><t>7</t></is></c><c r="B2" t="s"><v>0</v></c>'
        '<c r="D2"><v>4</v></c><c r="F2"><v>2.5</v></c><c r="G2"><v>12345.0</v></c></row>'
        "</sheetData></worksheet>"
    )
    book = io.BytesIO()
    with zipfile.ZipFile(book, "w") as zf:
        zf.writestr("xl/workbook.xml", '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        zf.writestr("xl/sharedStrings.xml", '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><t>BOWL</t></si></sst>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet)
    return book.getvalue()


def _zip(members: dict[str, bytes]) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return out.getvalue()


def _landing(spark):
    day = dt.datetime(2023, 1, 1)
    archive = _zip({"a.csv": CSV_A, "b.CSV": CSV_B, "manifest.json": b"{}"})
    rows = [
        (1, "inbound/a.csv", day, CSV_A),
        (2, "inbound/pack.zip", day + dt.timedelta(days=1), archive),
        (3, "inbound/book.zip", day + dt.timedelta(days=2), _zip({"book.xlsx": _xlsx(), "README.txt": b"hi"})),
        (4, "inbound/broken.zip", day + dt.timedelta(days=3), archive[: len(archive) // 2]),
        (5, "inbound/resend/a.csv", day + dt.timedelta(days=4), CSV_A),
    ]
    return spark.createDataFrame(rows, "file_id bigint, path string, received_at timestamp_ntz, content binary")


def test_column_types_are_inferred_from_the_content(spark, scratch):
    with open(f"{scratch}/forecast.csv", "w", encoding="utf-8") as file:
        file.write('ds,weeks,revenue,note,mixed\n2024-01-01,3,10.5,"said ""yes"", left",7\n2024-01-08,,-2,"two\nlines",x\n2024-01-15,12,1e3,,\n')
    table = read_csv_inferred(spark, f"{scratch}/forecast.csv")
    assert dict(table.dtypes) == {"ds": "date", "weeks": "int", "revenue": "double", "note": "string", "mixed": "string"}
    assert [tuple(r) for r in table.orderBy("ds").collect()] == [
        (dt.date(2024, 1, 1), 3, 10.5, 'said "yes", left', "7"),
        (dt.date(2024, 1, 8), None, -2.0, "two\nlines", "x"),
        (dt.date(2024, 1, 15), 12, 1000.0, None, None),
    ]

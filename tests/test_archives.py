"""Archive expansion and workbook decoding round-trip on files built here."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from clientele.plans import jobs

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _cell(ref, value, strings):
    if value is None:
        return ""
    if isinstance(value, tuple):  # ("inline", text)
        return f'<c r="{ref}" t="inlineStr"><is><t>{value[1]}</t></is></c>'
    if isinstance(value, str):
        strings.append(value)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_workbook(sheets: dict[str, list[list]]) -> bytes:
    """A minimal .xlsx with shared strings, inline strings, numbers and gaps."""
    strings: list[str] = []
    parts = {}
    for i, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = "".join(_cell(f"{chr(65 + c)}{r}", v, strings) for c, v in enumerate(row))
            xml_rows.append(f'<row r="{r}">{cells}</row>')
        parts[f"xl/worksheets/sheet{i}.xml"] = f'<worksheet {NS}><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sheet_list = "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1))
    rels = "".join(
        f'<Relationship Id="rId{i}" Type="x/worksheet" Target="worksheets/sheet{i}.xml"/>'
        for i in range(1, len(sheets) + 1)
    ) + '<Relationship Id="rIdS" Type="x/sharedStrings" Target="sharedStrings.xml"/>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f"<workbook {NS} {RNS}><sheets>{sheet_list}</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f"<sst {NS}>{sst}</sst>")
        for path, xml in parts.items():
            z.writestr(path, xml)
    return buf.getvalue()


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


# Made-up export rows for the test.
BOOK_A = make_workbook({
    "Year 1": [
        ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", " Country "],
        [536365, "85123A", "WHITE HEART", 6, 44217.5, 2.55, 17850, "United Kingdom"],
        ["C536379", 22, ("inline", "café"), -1, 44217.25, 0.5, None, "France"],
        [],
    ],
    "Notes": [["Comment"]],
})
BOOK_B = make_workbook({
    "Year 2": [
        ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"],
        [536366, "POST", None, 1, 44218, 18.0, 12583.0, "Spain"],
    ],
})


def _archives(spark):
    good = make_zip({"a.xlsx": BOOK_A, "sub/b.xlsx": BOOK_B, "README.txt": b"hello", "__MACOSX/._a.xlsx": b"x"})
    # A truncated upload, corrupted on purpose for the test.
    bad = good[: len(good) // 2]
    rows = [(1, "in/good.zip", dt.datetime(2021, 1, 1), good), (2, "in/bad.zip", dt.datetime(2021, 1, 2), bad),
            (3, "in/good.zip", dt.datetime(2021, 1, 3), good)]
    return spark.createDataFrame(rows, "archive_id long, path string, received_at timestamp_ntz, content binary")


def test_ingest_keeps_good_rows_beside_values_that_do_not_fit(spark, tmp_path):
    # Made-up rows: a quantity beyond the integer range and a date that no calendar has.
    book = make_workbook({"Year": [
        ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"],
        [1, "A", "x", 99999999999, 44217.5, 1.0, 7, "France"],
        [2, "B", "y", 3, 1e15, 1.0, 7, "France"],
    ]})
    rows = [(1, "in/a.zip", dt.datetime(2021, 1, 1), make_zip({"a.xlsx": book, "b.xlsx": b"no workbook"})),
            (2, "in/b.zip", dt.datetime(2021, 1, 2), b"no archive")]
    uploads = spark.createDataFrame(
        rows, "archive_id long, path string, received_at timestamp_ntz, content binary")
    lines, problems = jobs.workbook_ingest(uploads, str(tmp_path / "lines"))
    got = {r.invoice: (r.quantity, r.invoice_date) for r in lines.collect()}
    assert got == {"1": (None, dt.datetime(2021, 1, 21, 12, 0)), "2": (3, None)}
    assert {(r.archive_id, r.member) for r in problems.collect()} == {(1, "b.xlsx"), (2, None)}

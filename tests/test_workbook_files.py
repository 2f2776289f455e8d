"""Decoding .xlsx exports on executors, and landed CSV files by header."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

from ledgerline.operators import contracts as ct
from ledgerline.plans import jobs, workbook_files
from ledgerline.sinks import zones as z
from ledgerline.sources import landed_files
from ledgerline.sources.workbooks import decode_workbooks, folder_files, number_text, sheet_tables, shows_time, time_text

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i):
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def _write_xlsx(path, sheets):
    """A minimal workbook.  ``sheets`` maps a name to rows; a cell is None
    (left out), a str (shared string), ('inline', text), a number, or
    ('date', datetime) stored as a serial with a date style."""
    shared = []
    sheet_parts = []
    for rows in sheets.values():
        xml_rows = []
        for r, row in enumerate(rows, start=1):
            cells = []
            for i, v in enumerate(row):
                ref = f"{_col(i)}{r}"
                if v is None:
                    continue
                if isinstance(v, str):
                    shared.append(v)
                    cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
                elif isinstance(v, tuple) and v[0] == "inline":
                    cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1])}</t></is></c>')
                elif isinstance(v, tuple) and v[0] == "date":
                    serial = (v[1] - dt.datetime(1899, 12, 30)).total_seconds() / 86400
                    cells.append(f'<c r="{ref}" s="1"><v>{serial}</v></c>')
                else:
                    cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
        sheet_parts.append(f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>')
    names = list(sheets)
    workbook = (
        f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
        + "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(names))
        + "</sheets></workbook>"
    )
    rels = (
        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        + "".join(
            f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
            for i in range(len(names))
        )
        + "</Relationships>"
    )
    strings = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    styles = (
        f'<styleSheet xmlns="{MAIN}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs></styleSheet>'
    )
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", workbook)
        book.writestr("xl/_rels/workbook.xml.rels", rels)
        book.writestr("xl/sharedStrings.xml", strings)
        book.writestr("xl/styles.xml", styles)
        for i, part in enumerate(sheet_parts):
            book.writestr(f"xl/worksheets/sheet{i + 1}.xml", part)


LOYALTY_HEADER = ["date", "userId", "country", "total_lp_earned"]
PURCHASE_HEADER = ["date", "userId", "revenue", "transaction_id"]


def _inbox(tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Made-up exports: one workbook with both feeds and a note, one skipped by name.
    _write_xlsx(
        inbox / "export_1.xlsx",
        {
            "Loyalty Earned Hourly": [
                LOYALTY_HEADER,
                [("date", dt.datetime(2024, 3, 1, 10)), "ab12cde", "US", 100],
                ["2024-03-01 11:00:00", ("inline", "ab12cde"), "US", None],
                ["2024-03-01 12:00:00", "XY34zzz", None, 5],
            ],
            "Purchases": [
                PURCHASE_HEADER,
                ["2024-03-01 10:05:00.100", "ab12cde", "PriceInUSD=1.00", "t1"],
                ["2024-03-01 10:55:00", "ab12cde", "PriceInUSD=2.00", "t2"],
            ],
            "Notes": [["note"], ["made-up free text"]],
            "Empty": [],
        },
    )
    _write_xlsx(inbox / "export_2.XLSX", {"Loyalty Earned Hourly": [LOYALTY_HEADER, ["2024-03-01 10:00:00", "ab12cde", "US", 7]]})
    return str(inbox)


def test_workbooks_decode_to_sheets_and_rows(spark, tmp_path):
    sheets, rows = sheet_tables(decode_workbooks(folder_files(spark, _inbox(tmp_path))))
    by_name = {r.sheet_name: r for r in sheets.collect()}
    assert set(by_name) == {"Loyalty Earned Hourly", "Purchases", "Notes", "Empty"}
    assert by_name["Loyalty Earned Hourly"].header == LOYALTY_HEADER
    assert by_name["Purchases"].sheet_pos == 1
    assert by_name["Empty"].header == []
    key = by_name["Loyalty Earned Hourly"].sheet_key
    cells = {r.row_num: r.cells for r in rows.filter(rows.sheet_key == key).collect()}
    assert cells == {
        2: ["2024-03-01 10:00:00", "ab12cde", "US", "100"],
        3: ["2024-03-01 11:00:00", "ab12cde", "US"],
        4: ["2024-03-01 12:00:00", "XY34zzz", None, "5"],
    }


def test_run_from_workbook_files(spark, sf0001, tmp_path):
    contracts = ct.read_contracts(spark, sf0001)
    zones = z.Zones(str(tmp_path / "run"))
    summary = jobs.run_workbook_files(spark, _inbox(tmp_path), contracts, zones, batch_id="2024-03-02-00-00-00")
    got = {(r.app_date, r.country): (r.user_total_lp_earned, str(r.user_total_revenue), r.user_total_purchases) for r in summary.collect()}
    # 10:00 pairs with both purchases; 11:00 is rejected (empty points); 12:00 has a missing country.
    assert got == {(dt.datetime(2024, 3, 1, 10), "US"): (200, "3.00", 2)}


def test_numbers_and_times_of_cells():
    assert [number_text(v) for v in (4.99, 12.0, 1e-7, 1e22)] == ["4.99", "12", "0.0000001", "10000000000000000000000"]
    assert time_text(45336.4166666667, False) == "2024-02-14 10:00:00"
    assert time_text(45336.5 + 0.25 / 86400, False) == "2024-02-14 12:00:00.250"
    assert [shows_time(f) for f in ("yyyy\\-mm", "[h]:mm", '0.00" USD"', "[Red]0", "General")] == [True, True, False, False, False]


def test_files_are_summarised_apart_and_unreadable_ones_reported(spark, sf0001, tmp_path):
    # Made-up exports: two equal files, one without purchases, one cut off.
    content = (tmp_path / "a.xlsx")
    row = ["2024-03-01 10:00:00", "ab12cde", "US", 5]
    _write_xlsx(content, {
        "Purchases": [[*PURCHASE_HEADER, "note"], ["2024-03-01 10:05:00", "ab12cde", "2.5", "t1", "x"],
                      ["2024-03-01 10:06:00", "ab12cde", "2.5", "t2"]],
        "Loyalty Earned Hourly": [LOYALTY_HEADER[::-1], row[::-1]],
    })
    _write_xlsx(tmp_path / "b.xlsx", {"Loyalty Earned Hourly": [LOYALTY_HEADER, row]})
    whole, half = content.read_bytes(), (tmp_path / "b.xlsx").read_bytes()
    when = dt.datetime(2024, 3, 2)
    names = {"x/1.xlsx": whole, "x/_2.xlsx": whole, "x/3.xlsx": half, "x/4.xlsx": whole[:300], "x/5.XLSX": whole}
    files = spark.createDataFrame(
        [(n, when, bytearray(c)) for n, c in names.items()], "file_path string, file_modified timestamp_ntz, content binary"
    )
    zones = z.Zones(str(tmp_path / "run"))
    summary = workbook_files.summarise_files(spark, files, ct.read_contracts(spark, sf0001), zones)
    got = sorted((r.file_path, r.user_total_lp_earned, str(r.user_total_revenue), r.user_total_purchases) for r in summary.collect())
    assert got == [("x/1.xlsx", 5, "2.50", 1), ("x/_2.xlsx", 5, "2.50", 1)]
    left_out = dict(map(tuple, spark.read.csv(f"{zones.root}/reports/left_out", header=True).collect()))
    assert left_out["x/3.xlsx"] == "no sheet Purchases" and left_out["x/4.xlsx"].startswith("BadZipFile")
    assert len(left_out) == 2


def test_landed_csv_files_are_read_by_header(spark, tmp_path):
    a = tmp_path / "landing" / "loyalty" / "batch_id=b1"
    a.mkdir(parents=True)
    (a / "one.csv").write_text('date,userId,country,total_lp_earned\n2024-03-01 10:00:00,ab12cde,US,""\n')
    (a / "two.csv").write_text("userId,date,total_lp_earned,country,campaign\nab12cde,2024-03-01 11:00:00,NA,CA,\n")
    rows = landed_files.read_feed_files(spark, [str(a / "one.csv"), str(a / "two.csv")], [*LOYALTY_HEADER, "campaign"])
    got = sorted((r.batch_id, r.date, r.userId, r.country, r.total_lp_earned, r.campaign) for r in rows.collect())
    assert got == [
        ("b1", "2024-03-01 10:00:00", "ab12cde", "US", "", None),
        ("b1", "2024-03-01 11:00:00", "ab12cde", "CA", "NA", None),
    ]
    assert {r.source_file.rsplit("/", 1)[-1] for r in rows.collect()} == {"one.csv", "two.csv"}


def test_files_of_many_layouts_are_written_and_read_back(spark, tmp_path):
    headers = {1: ["b", "a"], 2: ["a", 'x,"\n', "a", ""], 3: ["only"], 4: ["a", "b"]}
    odd = [' "q" ', "x\r\ny,", "", None, "\\", "Ä\t"]
    lines = [(k, -1, h) for k, h in headers.items()]
    lines += [(k, n, [odd[(n + i) % 6] for i in range(len(headers[k]))]) for k in (1, 2) for n in range(3000)]
    lines += [(3, 0, ["v"])]
    frame = spark.createDataFrame(lines, "k int, line_num int, fields array<string>")
    landed_files.write_files(frame.repartition(7), str(tmp_path / "files"), "k")
    assert all(len(list((tmp_path / "files" / f"k={k}").glob("*.txt"))) == 1 for k in headers)
    back = landed_files.read_lines(spark, [str(tmp_path / "files")]).collect()
    got = [(tuple(r.header), tuple(r.cells)) for r in back]
    wanted = [(tuple(headers[k]), tuple(f)) for k, n, f in lines if n >= 0]
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def test_folder_without_files_gives_no_lines(spark, tmp_path):
    assert landed_files.read_lines(spark, [str(tmp_path)]).collect() == []

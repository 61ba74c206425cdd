"""Ingestion, write jobs, merge by key and quarantine (fresh folders per test)."""

import io
import os
import zipfile
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tables import data_dir, spark_bag
from helpers import booking_row, bookings
from tripfold.layout import BOOKINGS
from tripfold.plans import jobs, queries
from tripfold.plans.keyed import keyed_trips
from tripfold.plans.quality import quarantine_counts, rejected_legs_strict
from tripfold.profiles import STRICT
from tripfold.sources.catalog import create_table_as, describe_table, replace_table, restore_table
from tripfold.sources.csv_folder import REPORT, header_fields, ingest_csv_folder, ingested_columns, table_name_for
from tripfold.sources.excel import first_sheet_cells, read_excel_folder


def test_table_names():
    assert table_name_for("2021 sales-q1.csv") == "_2021_sales_q1"
    assert table_name_for("a-b.csv") == "a_b"
    assert table_name_for("rapor_000_ağustos.csv") == "rapor_000_a_ustos"
    assert table_name_for("batch000.final.v2.csv") == "batch000_final_v2"


def test_csv_folder_ingest_reports_clash_and_continues(spark, scratch):
    folder = os.path.join(scratch, "in")
    os.makedirs(folder)
    for name, text in [("2021 sales-q1.csv", "a,b\n1,2\n3,4"), ("a-b.csv", "x;y\n0123;z"),
                       ("a_b.csv", "p,q\n1,2"), ("only header.csv", "h1,h2")]:
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    spark.sql(f"CREATE DATABASE ingest_t LOCATION '{scratch}/wh'")
    report = {r.file_name: r for r in ingest_csv_folder(spark, folder, "ingest_t").collect()}
    assert report["2021 sales-q1.csv"].status == "created" and report["2021 sales-q1.csv"].rows == 2
    assert report["a-b.csv"].status == "created" and report["a-b.csv"].columns == 2
    assert report["a_b.csv"].status == "failed" and report["a_b.csv"].rows is None
    assert report["only header.csv"].rows == 0
    assert report["a_b.csv"].reason == "table a_b exists already" and report["a-b.csv"].reason is None
    listed = ingested_columns(spark.createDataFrame(report.values(), REPORT))
    assert sorted(map(tuple, listed.where("table_name != '_2021_sales_q1'").collect())) == [
        ("a_b", 1, "x", "int"), ("a_b", 2, "y", "string"), ("only_header", 1, "h1", "string"), ("only_header", 2, "h2", "string")]
    empty = os.path.join(scratch, "empty")
    os.makedirs(empty)
    assert ingest_csv_folder(spark, empty, "ingest_t").count() == 0


def test_header_fields_keep_their_text():
    assert header_fields('"a, b", c ,"say ""x""",') == ["a, b", " c ", 'say "x"', ""]
    assert header_fields("x;a,b") == ["x", "a,b"] and header_fields(None) == []


def _xlsx(header, rows, second_sheet=True):
    """A tiny workbook written for the test (inline strings, two sheets)."""
    def sheet(data):
        out = []
        for r, row in enumerate(data, start=1):
            cells = "".join(f'<c r="{chr(65 + c)}{r}" t="inlineStr"><is><t>{v}</t></is></c>'
                            for c, v in enumerate(row) if v)
            out.append(f'<row r="{r}">{cells}</row>')
        return ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                f'<sheetData>{"".join(out)}</sheetData></worksheet>')
    ns = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml",
                    '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                    '<sheets><sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/>'
                    '</sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    f'<Relationships {ns}><Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                    f'<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        zf.writestr("xl/worksheets/sheet1.xml", sheet([header, *rows]))
        zf.writestr("xl/worksheets/sheet2.xml", sheet([["other"], ["x"]]))
    return buf.getvalue()


def test_excel_folder_combines_by_name(spark, scratch):
    folder = os.path.join(scratch, "wb")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(_xlsx(["a", "b"], [["1", "2"], ["3", ""], ["1", "2"]]))
    with open(os.path.join(folder, "two.xlsx"), "wb") as fh:
        fh.write(_xlsx(["b", "c"], [["x", " y "]]))
    out = read_excel_folder(spark, folder)
    assert out.columns == ["a", "b", "c", "source_file"]
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [("1", "2", None, "one.xlsx"), ("3", None, None, "one.xlsx"), ("1", "2", None, "one.xlsx"),
         (None, "x", " y ", "two.xlsx")], key=str)
    empty = os.path.join(scratch, "none")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        read_excel_folder(spark, empty)


def test_workbooks_are_decoded_once_and_not_shuffled(spark, scratch, capsys):
    # A made-up workbook for the test, with one column name twice.
    folder = os.path.join(scratch, "once")
    os.makedirs(folder)
    with open(os.path.join(folder, "one.xlsx"), "wb") as fh:
        fh.write(_xlsx(["a", "b", "a"], [["1", "2", "3"], ["4", "", ""]]))
    out = read_excel_folder(spark, folder, ["b", "a", "absent"])
    out.explain()
    plan = capsys.readouterr().out
    assert (plan.count("binaryFile"), plan.count("Exchange")) == (1, 0)
    assert sorted(map(tuple, out.collect()), key=str) == [("2", "3", None, "one.xlsx"), (None, "4", None, "one.xlsx")]


def test_cells_leave_out_phonetic_hints():
    # A made-up workbook for the test, with a hint on how to read a name.
    book = io.BytesIO(_xlsx(["name"], [["@"]]))
    with zipfile.ZipFile(book) as old:
        parts = {name: old.read(name).decode() for name in old.namelist()}
    parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace(
        "<t>@</t>", "<r><t>Tokyo</t></r><r><t> Ueno</t></r><rPh sb='0' eb='1'><t>toukyou</t></rPh>")
    with zipfile.ZipFile(book := io.BytesIO(), "w") as new:
        for name, text in parts.items():
            new.writestr(name, text)
    assert [c for c in first_sheet_cells(book.getvalue()) if c[1]] == [(1, 1, "name"), (2, 1, "Tokyo Ueno")]


def test_workbooks_and_uploads_replace_their_tables(spark, scratch):
    # Made-up bookings for the test.
    spark.sql(f"CREATE DATABASE folders_t LOCATION '{scratch}/wh'")
    books, uploads = os.path.join(scratch, "books"), os.path.join(scratch, "uploads")
    os.makedirs(books)
    os.makedirs(uploads)
    row = ["DOE JOHN", "REF1", "TK 012", "2024-01-01 10:00", "IST", "ESB"]
    with open(os.path.join(books, "one.xlsx"), "wb") as fh:
        fh.write(_xlsx(["pax_name", "pnr_crs", "s1_flt_no", "s1_date", "airport_1", "airport_2"], [row, row]))
    with open(os.path.join(uploads, "one.csv"), "w") as fh:
        fh.write("\n".join([",".join(BOOKINGS.columns), "A,R1,012" + "," * 4 + "TK1" + "," * 7 + "2024-01-01 10:00" + "," * 14]))
    for _ in range(2):  # the second run replaces the tables of the first
        loaded, trips, master = jobs.run_agency_workbooks(spark, books, "folders_t.agency", "folders_t.agency_trips", "folders_t.master")
        assert (loaded, trips.final_rows, master) == (2, 1, 1)
        assert jobs.run_uploads(spark, uploads, "folders_t.uploaded", "folders_t.trips").final_rows == 1
    assert spark.table("folders_t.agency").count() == 2 and spark.table("folders_t.master").first().s1_flt_no == "TK12"
    assert spark.table("folders_t.uploaded").first().ETicketNo == "012"
    lines = spark.createDataFrame([("f", 1, "PaxName,BookingRef"), ("f", 2, "A,R1"), ("f", 3, "B")], "file_name string, line_no long, line string")
    report = jobs.load_upload_lines(lines, "folders_t.uploaded", "folders_t.bad_lines")
    assert (report.loaded_rows, report.quarantined_lines) == (1, 1) and spark.table("folders_t.bad_lines").first().line_no == 3


def test_tables_are_created_after_a_stopped_write(spark, scratch):
    spark.sql(f"CREATE DATABASE stopped_t LOCATION '{scratch}/wh'")
    for name in ("one", "two"):  # as a stopped write leaves them
        os.makedirs(f"{scratch}/wh/{name}/_temporary/0")
        open(f"{scratch}/wh/{name}/part-0.parquet", "w").close()
    for n in (3, 5):
        assert create_table_as(spark.range(n), "stopped_t.one") == n == spark.table("stopped_t.one").count()
    replace_table(spark, "stopped_t.two", spark.range(1).schema)
    assert spark.table("stopped_t.two").count() == 0 and describe_table(spark, "stopped_t.two") == [("id", "bigint")]


def test_withdrawn_delivery_leaves_no_trace(spark, scratch):
    # Made-up bookings for the test: the withdrawn rows repeat a booking, extend one and bring a new passenger.
    spark.sql(f"CREATE DATABASE back_t LOCATION '{scratch}/wh'")
    one, two, three = (booking_row([(f"TK{i}", f"2024-0{i}-01 10:00")], pax=pax) for i, pax in ((1, None), (2, None), (3, "NEW")))
    source = bookings(spark, [one])
    days = [date(2024, 5, 1), date(2024, 5, 2)]
    parts = [bookings(spark, rows).selectExpr(f"date'{day}' AS delivery_date", "*") for day, rows in zip(days, ([two], [one, two, three]))]
    source.write.saveAsTable("back_t.src")
    parts[0].unionByName(parts[1]).write.saveAsTable("back_t.delivered")
    whole = source.unionByName(spark.table("back_t.delivered").drop("delivery_date"))
    keyed_trips(whole, STRICT).write.saveAsTable("back_t.trips")
    expected = spark_bag(keyed_trips(source.unionByName(parts[0].drop("delivery_date")), STRICT))
    for rows in (3, 0):  # the second time there is nothing left to withdraw
        assert jobs.withdraw_delivery(spark, "back_t.trips", "back_t.src", "back_t.delivered", days[1]) == rows
        assert spark_bag(spark.table("back_t.trips")) == expected and expected.total() == 2
        assert spark_bag(spark.table("back_t.delivered")) == spark_bag(parts[0])


def test_strict_job_writes_and_reports(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS jobs_t LOCATION '{scratch}/wh'")
    rows = [booking_row([("TK1", "2021-03-10 10:00:00"), ("TK2", "2021-03-20 10:00:00")]),
            booking_row([("TK3", "2021-04-10 10:00:00")], pax="B")]
    bookings(spark, rows).createOrReplaceTempView("src_t")
    report = jobs.run_trips_strict(spark, "src_t", "jobs_t.trips")
    assert (report.source_rows, report.added_rows, report.final_rows) == (2, 3, 3)
    again = jobs.run_trips_strict_restartable(spark, "src_t", "jobs_t.trips")
    assert again.final_rows == 3
    assert spark_bag(spark.table("jobs_t.trips")) == spark_bag(keyed_trips(spark.table("src_t"), STRICT))


def test_parquet_job_missing_source_and_empty_output(spark, scratch):
    r = jobs.run_trips_strict_first(spark, os.path.join(scratch, "nope.parquet"), os.path.join(scratch, "out"))
    assert r.status == "missing_source" and not os.path.exists(os.path.join(scratch, "out"))
    src = os.path.join(scratch, "export.parquet")
    export = jobs.export_as_bookings(bookings(spark, [booking_row([("TK000", "n/a")])]))
    export.write.parquet(src)
    r = jobs.run_trips_strict_first(spark, src, os.path.join(scratch, "out"))
    out = spark.read.parquet(os.path.join(scratch, "out"))
    assert r.output_rows == 0 and out.count() == 0 and len(out.columns) == 28


def test_purge_writes_new_table(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS purge_t LOCATION '{scratch}/wh'")
    spark.read.parquet(os.path.join(data_dir("sf0.001"), "agency_bookings.parquet")).createOrReplaceTempView("ag_t")
    report = jobs.purge_source(spark, "ag_t", "purge_t.purged")
    assert report.removed_rows > 0
    assert spark.table("purge_t.purged").count() == report.kept_rows
    with pytest.raises(ValueError):
        jobs.purge_source(spark, "ag_t", "AG_T")


def test_upsert_equals_full_recompute(spark):
    sf = data_dir("sf0.001")
    b = spark.read.parquet(os.path.join(sf, "bookings.parquet"))
    delivery = jobs.export_as_bookings(spark.read.parquet(os.path.join(sf, "booking_export.parquet")))
    merged = queries.trips_strict_upsert(spark, sf)
    full = keyed_trips(b.select(*BOOKINGS.columns).unionByName(delivery), STRICT)
    assert spark_bag(merged) == spark_bag(full)
    twice = jobs.upsert_keyed_trips(merged, b.unionByName(delivery), delivery)
    assert spark_bag(twice) == spark_bag(full)


def test_rejected_legs_account_for_every_filled_slot(spark):
    sf = data_dir("sf0.01")
    rejected = queries.rejected_legs_strict(spark, sf)
    kept = queries.numbered_legs_strict(spark, sf).count()
    filled = queries.slot_departures(spark, sf).where(
        (F.trim("flight") != "") | (F.trim("departure_text") != "")).count()
    assert rejected.count() + kept == filled
    reasons = {r.reason for r in rejected.select("reason").distinct().collect()}
    assert reasons <= {"no_flight", "bad_departure", "out_of_years", "placeholder", "duplicate_departure"}


@pytest.mark.parametrize("crowded", [0, 10**6])
def test_rejected_legs_of_crowded_keys(spark, crowded):
    same = [("TK1", "2024-01-01 10:00"), ("TK2", "bad"), ("6E000", "2024-01-02 10:00"), ("TK3", "2024-01-01 10:00")]
    rows = [booking_row(same, pax=pax) for pax in ("PAX/ONE", None)] * 3
    found = rejected_legs_strict(bookings(spark, rows), crowded=crowded).collect()
    assert Counter((r.PaxName, r.slot, r.reason) for r in found) == Counter({
        (pax, slot, reason): n for pax in ("PAX/ONE", None) for slot, reason, n in (
            (1, "duplicate_departure", 2), (2, "bad_departure", 3), (3, "placeholder", 3), (4, "duplicate_departure", 3))})


def test_quarantine_counts_account_for_every_filled_slot(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = queries.trip_table_quarantine_counts(spark, odd).collect()
    rejected = Counter((r.slot, r.reason) for r in queries.rejected_legs_strict(spark, odd).collect())
    kept = Counter(r.slot for r in queries.numbered_legs_strict(spark, odd).select("slot").collect())
    assert len(rows) == 35 and {(r.slot, r.reason): r.rejected for r in rows if r.rejected} == rejected
    assert all(r.kept_legs == kept[r.slot] for r in rows)
    none = spark.read.parquet(os.path.join(odd, "bookings.parquet")).limit(0)
    assert quarantine_counts(rejected_legs_strict(none), none.selectExpr("1 AS slot")).where("rejected + kept_legs = 0").count() == 35


def test_swap_survives_leftovers_and_half_done_swaps(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS swap_t LOCATION '{scratch}/wh'")
    bookings(spark, [booking_row([("TK1", "2021-03-10 10:00:00")])]).createOrReplaceTempView("swap_src")
    os.makedirs(f"{scratch}/wh/trips__staged/_temporary/0")  # as a killed write leaves it
    assert jobs.run_trips_strict_restartable(spark, "swap_src", "swap_t.trips").final_rows == 1
    spark.sql("ALTER TABLE swap_t.trips RENAME TO swap_t.trips__previous")  # stopped between the renames
    restore_table(spark, "swap_t.trips")
    assert spark.table("swap_t.trips").count() == 1
    assert jobs.run_trips_strict_restartable(spark, "swap_src", "swap_t.trips").final_rows == 1
    assert [t.name for t in spark.catalog.listTables("swap_t") if not t.isTemporary] == ["trips"]


def test_repeated_upsert_changes_nothing(spark, scratch):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS upsert_t LOCATION '{scratch}/wh'")
    first = bookings(spark, [booking_row([("TK1", "2021-03-10 10:00:00")]), booking_row([("TK5", "2021-03-10 10:00:00")], pax="B")])
    delivery = bookings(spark, [booking_row([("TK2", "2021-05-10 10:00:00")])] * 2)
    first.write.saveAsTable("upsert_t.src")
    keyed_trips(first, STRICT).write.saveAsTable("upsert_t.trips")
    seen = []
    for _ in range(2):
        jobs.run_upsert(spark, "upsert_t.trips", "upsert_t.src", delivery)
        seen.append((spark_bag(spark.table("upsert_t.trips")), spark_bag(spark.table("upsert_t.src"))))
    assert seen[0] == seen[1] and sum(seen[0][0].values()) == 3 and sum(seen[0][1].values()) == 4

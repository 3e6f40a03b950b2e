"""CSV files with drifting headers and zip archives, built here (made-up bars)."""

import zipfile

import pytest

from eodlake.schemas import line_column
from eodlake.sources.deliveries import raw_from_lines, register_parquet_views
from eodlake.sources.files import read_csv_files, read_zip_archives, staged_from_files

FULL = "Date,Symbol,Prev Close,Open,High,Low,Last,Close,VWAP,Volume,Turnover,Trades,Deliverable Volume,%Deliverble"
REORDERED = "Symbol,Date,Close,Open,High,Low,Prev Close,Volume,Turnover,Last,VWAP"
EXTRA = "Date,Symbol,Series,Prev Close,Open,High,Low,Last,Close,VWAP,Volume,Turnover,Trades,Deliverable Volume,%Deliverble"
NO_DATE = "Symbol,Series,Open,High,Low,Close,Volume"

FILES = {
    "A_2020.csv": FULL + "\n2020-03-04,AAA,10,10,11,9,10.5,10.5,10.2,100,1020,5,50,0.5\n",
    "B_2020.csv": REORDERED + "\nBBB,2020-03-04,21,20,22,19,20,7,147,21,21\nBBB,2020/03/05,22,21,23,20,21,\"1,200\",0,22,22\n",
    "C_2020.csv": EXTRA + "\n2020-03-04,CCC,EQ,5,5,6,4,5,5.5,5,3,15,1,2,0.6\n",
    "D_2020.csv": NO_DATE + "\nDDD,EQ,1,1,1,1,1\n",
}


def write_files(folder):
    for name, text in FILES.items():
        (folder / name).write_text(text)


def test_csv_files_align_by_header_name(spark, tmp_path):
    write_files(tmp_path)
    (tmp_path / "notes.txt").write_text("not a bar file")
    lines = read_csv_files(spark, str(tmp_path))
    assert lines.count() == 5
    staged = {(r.symbol, str(r.trade_date)): r for r in staged_from_files(lines).collect()}
    assert set(staged) == {("AAA", "2020-03-04"), ("BBB", "2020-03-04"), ("BBB", "2020-03-05"), ("CCC", "2020-03-04")}
    bbb = staged[("BBB", "2020-03-04")]
    assert (bbb.close_price, bbb.prev_close_price, bbb.last_price, bbb.trades) == (21.0, 20.0, 21.0, None)
    assert staged[("BBB", "2020-03-05")].volume is None
    assert staged[("CCC", "2020-03-04")].delivery_pct == 0.6


def test_folder_without_csv_raises(spark, tmp_path):
    (tmp_path / "readme.txt").write_text("nothing here")
    with pytest.raises(FileNotFoundError):
        read_csv_files(spark, str(tmp_path))


def test_zip_archives_read_top_level_csv_members_only(spark, tmp_path):
    for i, names in enumerate([["A_2020.csv", "B_2020.csv"], ["C_2020.csv", "D_2020.csv"]]):
        with zipfile.ZipFile(tmp_path / f"eod_{i}.zip", "w") as zf:
            for n in names:
                zf.writestr(n, FILES[n])
            zf.writestr("README.txt", "made-up readme")
            zf.writestr(f"backup/{names[0]}", FILES[names[0]])
    lines = read_zip_archives(spark, str(tmp_path / "*.zip"))
    rows = lines.collect()
    assert len(rows) == 5 and {r.archive_name for r in rows} == {"eod_0.zip", "eod_1.zip"}
    assert {r.file_name for r in rows} == set(FILES)
    b = [r for r in rows if r.file_name == "B_2020.csv"]
    assert [r.line_no for r in b] == [2, 3] and b[1][line_column("Volume")] == "1,200"
    assert staged_from_files(lines).count() == 4


def test_sector_map_csv_keeps_text_as_written(spark, tmp_path):
    # Made-up sector map rows, with an apostrophe, a trailing blank and a missing sector.
    (tmp_path / "sectors.csv").write_text(
        "symbol,company_name,sector\nAAA,Alpha's Ltd,Tech\nBBB ,\"Beta, Inc\",\nM&M,Mahin & Co,tech \n")
    from eodlake.sources.deliveries import load_sector_map_csv

    rows = [tuple(r) for r in load_sector_map_csv(spark, str(tmp_path / "sectors.csv")).collect()]
    assert rows == [("AAA", "Alpha's Ltd", "Tech"), ("BBB ", "Beta, Inc", None), ("M&M", "Mahin & Co", "tech ")]


def test_zip_member_with_a_ragged_line_is_read_whole(spark, tmp_path):
    # Made-up file: the second line has an unquoted thousands separator, so one field too many.
    text = FULL + "\n2020-03-04,AAA,10,10,11,9,10.5,10.5,10.2,100,1020,5,50,0.5\n" \
        "2020-03-05,AAA,10,10,11,9,10.5,10.5,10.2,1,200,1020,5,50,0.5\n2020-03-06,AAA\n"
    with zipfile.ZipFile(tmp_path / "eod_r.zip", "w") as zf:
        zf.writestr("A_2020.csv", text)
    rows = read_zip_archives(spark, str(tmp_path / "eod_r.zip")).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4]
    assert rows[2][line_column("Close")] is None and rows[1][line_column("Volume")] == "1"


def test_undeclared_columns_are_kept_by_name(spark, tmp_path):
    """Made-up files with a security code and remarks, a blank line and a quoted line break."""
    text = "Date,Security Code,Symbol,Close,Remarks\n2020-03-04,00123,AAA,10,ok\n\n2020-03-05,00123,AAA,11,\n"
    (tmp_path / "A_2020.csv").write_text(text)
    (tmp_path / "B_2020.csv").write_text(FILES["A_2020.csv"])
    read = read_csv_files(spark, str(tmp_path))
    assert {(r.raw_date, r.file_name): r.other_fields for r in read.collect()} == {
        ("2020-03-04", "A_2020.csv"): {"Security Code": "00123", "Remarks": "ok"},
        ("2020-03-05", "A_2020.csv"): {"Security Code": "00123", "Remarks": None}, ("2020-03-04", "B_2020.csv"): None}
    assert {r.other_fields["Remarks"] for r in raw_from_lines(read).where("other_fields IS NOT NULL").collect()} == {"ok", None}
    with zipfile.ZipFile(tmp_path / "eod_x.zip", "w") as zf:
        zf.writestr("A_2020.csv", "\ufeff" + text + '2020-03-06,00123,AAA,12,"two\nlines"\n2020-03-09,00123,AAA,13,end\n')
        zf.writestr("B_2020.csv", FILES["A_2020.csv"])
        zf.writestr("C_2020.csv", "\n")
    rows = read_zip_archives(spark, str(tmp_path / "eod_x.zip")).collect()
    a = sorted((r.line_no, r.raw_date, r.other_fields["Remarks"]) for r in rows if r.file_name == "A_2020.csv")
    assert a == [(2, "2020-03-04", "ok"), (4, "2020-03-05", ""), (5, "2020-03-06", "two\nlines"), (7, "2020-03-09", "end")]
    assert [r.other_fields for r in rows if r.file_name == "B_2020.csv"] == [None]


def test_every_parquet_dataset_of_a_folder_becomes_a_table(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/data/bars.parquet")
    spark.range(4).selectExpr("id", "id % 2 AS part").write.partitionBy("part").parquet(f"{tmp_path}/data/by part")
    spark.range(5).write.parquet(f"{tmp_path}/data/_hidden")
    (tmp_path / "data" / "notes.txt").write_text("no table")
    assert register_parquet_views(spark, f"{tmp_path}/data", "folder_views") == ["folder_views.bars", "folder_views.by_part"]
    assert spark.table("folder_views.bars").count() == 3
    spark.range(7).write.mode("overwrite").parquet(f"{tmp_path}/data/bars.parquet")
    register_parquet_views(spark, f"{tmp_path}/data", "folder_views")
    assert spark.table("folder_views.bars").count() == 7

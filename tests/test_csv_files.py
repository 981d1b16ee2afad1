"""Reading headed CSV files: columns by name, cells as landed."""

from __future__ import annotations

import csv
import random

import pytest

from rankfeat.sources.csv_files import scan_csv


def test_cells_as_landed_by_header_name(spark, tmp_path):
    # Made-up files: another order of columns, a missing column, quotes, breaks and spaces.
    (tmp_path / "a.csv").write_text('x,y,z\n1, two ,"say ""hi"", now"\nNULL,,"line\nbreak"\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text("z,x\nété,01.50\n,null\n", encoding="utf-8")
    got = {tuple(r) for r in scan_csv(spark, str(tmp_path), ["x", "y", "z"]).collect()}
    assert got == {("a.csv", "1", " two ", 'say "hi", now'), ("a.csv", None, None, "line\nbreak"),
                   ("b.csv", "01.50", None, "été"), ("b.csv", "null", None, None)}


def test_known_columns_behind_unknown_ones(spark, tmp_path):
    (tmp_path / "a.csv").write_text('x,"other, and\nmore",b,c,y\n1,2,3,4,5\n')
    (tmp_path / "b.csv").write_text("y,x\n6,7\n")
    got = {tuple(r) for r in scan_csv(spark, str(tmp_path), ["x", "y"]).collect()}
    assert got == {("a.csv", "1", "5"), ("b.csv", "7", "6")}


def test_a_file_without_header_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1,2\n3,4\n")
    with pytest.raises(Exception, match="no header"):
        scan_csv(spark, str(tmp_path), ["x", "y"]).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_one_file_is_read_by_many_tasks(spark, tmp_path, ending):
    # Made-up cells with commas, quotes and line breaks, some longer than several blocks.
    rng = random.Random(4)
    pieces = ["a", "ü ", ",", '"', "\n", "\r\n", "x" * 30, " 7 "]
    rows = [[str(i), "".join(rng.choices(pieces, k=rng.choice([1, 3, 9]))), "c"] for i in range(1500)]
    rows[700][1] = "long\n" * 3000
    rows[701][1] = 'q"\n'
    plain = [[str(i), "no breaks", "here"] for i in range(3000)]
    for name, content in (("a.csv", rows), ("b.csv", plain)):
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=ending)
            writer.writerow(["x", "y", "z\nz" if name == "a.csv" else "z"])
            writer.writerows(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
        got = [tuple(r) for r in scan_csv(spark, str(tmp_path), ["x", "y"]).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted([("a.csv", x, y) for x, y, _ in rows] + [("b.csv", x, y) for x, y, _ in plain])


def test_marks_blank_lines_and_empty_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\ufeffx,y\n\n1,2\n\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("")
    (tmp_path / "c.csv").write_text("y,x")
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path), ["x", "y"]).collect()] == [("a.csv", "1", "2")]

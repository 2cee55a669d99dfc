"""Tests for reading landing files and replaying them from an archive. The malformed lines are synthetic."""

from pyspark.sql import functions as F

from smeltery.sources.landing import read_csv, read_lines
from smeltery.sources.replay import replay_files
from tests.support import assert_rows, frame, rows

SCHEMA = "id bigint, name string, price double"
LINES = {
    "1,plain,2.5": (1, "plain", 2.5, False),
    ' 2 ,"Lima, \\"Zé\\" 李", 3 ': (2, 'Lima, "Zé" 李', 3.0, False),
    "3,  padded ,": (3, "  padded ", None, False),
    'four,x,"1,5"': (None, "x", None, True),
    "5,short": (5, "short", None, True),
    "6,long,1,extra": (6, "long", 1.0, True),
    "id,name,price": (None, "name", None, True),
    ",,": (None, None, None, False),
}


def test_malformed_row_keeps_its_valid_fields(spark, tmp_path):
    (tmp_path / "a 1+1%.csv").write_text(
        "id,name,price\n" + "\n\n".join(LINES) + "\n", encoding="utf-8"
    )
    (tmp_path / "empty.csv").write_text("id,name,price\n")
    parsed_df = read_csv(spark.read, str(tmp_path), SCHEMA)
    assert_rows(parsed_df, [("a 1+1%.csv", *row) for row in LINES.values()])
    assert rows(parsed_df, "malformed") == {(True,): 4, (False,): 4}


def test_carriage_return_terminates_line_only_in_crlf(spark, tmp_path):
    (tmp_path / "a").write_bytes(
        b'id,name,price\r\n1,a\rb,2\r\n\r\n2,"c\r","3"\r\n3,d\r\n4,,\r\n'
    )
    assert_rows(
        read_csv(spark.read, str(tmp_path), SCHEMA).drop("file_name"),
        [
            (1, "a\rb", 2, False),
            (2, "c\r", 3, False),
            (3, "d", None, True),
            (4, None, None, False),
        ],
    )
    assert ("a", "1,a\rb,2") in rows(read_lines(spark.read, str(tmp_path)))


def test_blank_lines_are_skipped(spark, tmp_path):
    (tmp_path / "log").write_text(" a \n\n \t\nb")
    assert_rows(read_lines(spark.read, str(tmp_path)), [("log", " a "), ("log", "b")])


def test_replay_splits_long_file_without_losing_lines(spark, tmp_path):
    file_name = "_2026/a b=c:%20 é李.csv"
    data = [
        (0, "shop", file_name, line_no, line)
        for line_no, line in enumerate(["id,name,price", *LINES], 1)
    ]
    archive_df = frame(
        spark,
        "delivery int, folder string, file_name string, line_no bigint, line string",
        data[::-1],
    )
    assert list(
        replay_files(
            archive_df, str(tmp_path), F.lit("id,name,price"), lines_per_piece=2
        )
    ) == [0]
    parsed_df = read_csv(spark.read, f"{tmp_path}/shop", SCHEMA)
    assert len(parsed_df.inputFiles()) == 5
    assert_rows(parsed_df, [(file_name, *row) for row in LINES.values()])

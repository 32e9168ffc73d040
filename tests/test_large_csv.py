"""Large CSV files give the same rows wherever they are cut."""

from __future__ import annotations

import pytest

from cohortforge.plans.bronze import ingest_raw, read_rejected_records
from cohortforge.sources.layers import read_all_batches, read_raw_csv

# Made up for the test: line breaks, separators and doubled quotes inside values, empty
# fields and lines, and a quoted value longer than several blocks.
ODD_NOTES = [
    '1,plain', '2,"two\nlines"', '3,"a ""quoted"" word,\n\nand an empty line"', "", "4,", '5,""', '6," é, ü\n"',
    '7,"' + "long line\n" * 40 + '"', '8,"""\n"""', "9, spaces ",
]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def block_size(spark):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    yield lambda size: spark.conf.set(key, str(size))
    spark.conf.set(key, before)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_rows_do_not_depend_on_the_cuts(spark, tmp_path, block_size, end):
    text = end.join(["encounter_id,note_text", *ODD_NOTES]) + end
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv").write_bytes(b"note_text,encounter_id\n\"x\ny\",10")
    (tmp_path / "c.csv").write_bytes(b"encounter_id,note_text\n")
    expected = _rows(read_raw_csv(spark, str(tmp_path)))
    assert len(expected) == 10
    for size in (7, 50, 333, 1 << 20):
        block_size(size)
        assert _rows(read_raw_csv(spark, str(tmp_path), split_files=True)) == expected, size


def test_damaged_records_of_split_files_are_set_aside(spark, tmp_path, block_size):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text('encounter_id,note_text\n1,"a\nb"\n2,c,"sur\nplus"\n3\n4,d\n')
    block_size(10)
    found = {}
    for split in (False, True):
        root = str(tmp_path / f"bronze-{split}")
        ingest_raw(spark, {"notes": str(tmp_path / "in")}, root, "2024-01-01", split_files=split)
        kept = read_all_batches(spark, root, "notes").select("encounter_id", "note_text")
        found[split] = _rows(kept), _rows(read_rejected_records(spark, root).select("fields", "record"))
    assert found[True] == found[False]
    assert found[True] == ([("1", "a\nb"), ("4", "d")], [(1, "3"), (3, '2,c,"sur\nplus"')])

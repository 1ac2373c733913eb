"""Tests that an archive of many small files is read into few partitions."""

from factorloom.sources.raw_csv import read_lines


def test_small_files_are_coalesced_into_few_partitions(spark, tmp_path):
    for i in range(300):
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / "bars.csv").write_text("DT,TRADE_CODE\n2025-01-06,A\n")
    lines_df = read_lines(spark, str(tmp_path))
    assert lines_df.rdd.getNumPartitions() <= 4
    assert [line.line_no for line in lines_df.collect()] == [2] * 300

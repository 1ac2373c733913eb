"""A longer history is written to more files, since each file is read by a single task."""

from pathlib import Path

from factorloom.sources.history_store import HistoryStore


def test_history_file_size_is_bounded(spark, settings, monkeypatch, folder):
    monkeypatch.setattr(
        "factorloom.operators.skew._ROWS_PER_PARTITION", 100, raising=False
    )
    settings("spark.sql.shuffle.partitions", 1)
    bars = spark.range(1000).selectExpr(
        "date_add(date'2024-01-01', int(id % 50)) AS dt",
        "string(id div 50) AS trade_code",
    )
    store = HistoryStore(folder)
    store.save(bars)
    files = Path(folder.path).rglob("part-*.csv")
    assert max(len(file.read_text().splitlines()) for file in files) < 200
    stored_bars = store.read().orderBy("line_no").drop("line_no")
    assert stored_bars.collect() == bars.orderBy("trade_code", "dt").collect()
    assert spark.conf.get("spark.sql.shuffle.partitions") == "1"

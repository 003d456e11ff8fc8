"""The store of feed lines that streams revisit; all lines here are made up."""

from __future__ import annotations

from solarchive.streaming import incremental


def path_of(station: str, year: int) -> str:
    return f"/data/formatted/{station}/Solarimetricos/{year}/{station}_{year}_04_SD_formatado.csv"


def test_only_touched_folders_are_read(spark, tmp_path, capsys):
    store = str(tmp_path / "lines")
    batches = [
        [(path_of("PTR", 2020), 0, "a"), (path_of("PTR", 2021), 0, "b"), ("/odd/name", 0, "c")],
        [],
        [(path_of("PTR", 2020), 0, "a"), (path_of("PTR", 2020), 1, "d"), (path_of("123", 2020), 0, "e")],
    ]
    schema = incremental.FEED_LINE_SCHEMA
    for epoch, rows in enumerate(batches):
        incremental.store_lines(spark.createDataFrame(rows, schema), store, epoch)

    def read(*paths):
        found = incremental.stored_lines(spark, store, spark.createDataFrame([(p,) for p in paths], "path string"))
        found.explain()
        return sorted((r.seq, r.line) for r in found.collect())

    assert read(path_of("PTR", 2020)) == [(0, "a"), (1, "d")]
    filters = capsys.readouterr().out.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    assert "file_station" in filters and "file_year" in filters
    assert read("/odd/name", path_of("123", 2020)) == [(0, "c"), (0, "e")]
    assert read() == []

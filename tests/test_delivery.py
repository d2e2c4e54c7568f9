"""Text deliveries lose no value. The taps are made up for this test."""

import datetime as dt

from gateflow.sources.delivery import CSV_FORMAT, read_csv_taps
from gateflow.sources.taps import TAP_SCHEMA

TIME = dt.datetime(2031, 1, 5, 7, 0, 0, 1)
LINES = [None, "", " B", "C ", 'say "A"', "a,b", "x\ny", "x\r\ny", "\\", "\\\"", "'", "Ünï 漢", "null", "#c", '"']


def test_texts_nulls_and_microseconds_survive(spark, tmp_path):
    rows = [(TIME, line, i, None if i % 2 else i, 1, line, None, TIME, f"record_2031-01-0{5 + i % 2}.csv") for i, line in enumerate(LINES)]
    taps = spark.createDataFrame(rows, TAP_SCHEMA)
    taps.write.options(**CSV_FORMAT, emptyValue='""').partitionBy("record_file").csv(str(tmp_path / "folders"))
    assert sorted(map(tuple, read_csv_taps(spark, str(tmp_path / "folders")).collect()), key=lambda r: r[2]) == rows


def test_a_single_file_names_its_taps(spark, tmp_path):
    head = "time,lineID,stationID,deviceID,status,userID,payType,received_at\n"
    (tmp_path / "record_2031-01-05.csv").write_text(head + '2031-01-05 07:00:00.000001,"",3,,1,,2,2031-01-05 07:00:00.000001\n')
    assert [tuple(r) for r in read_csv_taps(spark, str(tmp_path)).collect()] == [(TIME, "", 3, None, 1, None, 2, TIME, "record_2031-01-05.csv")]

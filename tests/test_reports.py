"""CSV reports read back as written."""

import os

from telemetry_lake.sources.reports import export_csv, read_csv_report, replace_report


def test_line_breaks_and_empty_texts_survive(spark, scratch):
    rows = [("Rain\nand wind", 1), ("", 2), (None, 3), (" Sunny ", 4)]  # made up for the test
    report = spark.createDataFrame(rows, "weatherCondition string, n int")
    export_csv(report, f"{scratch}/report")
    got = read_csv_report(spark, f"{scratch}/report", report.schema).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == rows


def test_a_second_report_takes_the_place_of_the_first(spark, scratch):
    for n in (1, 2, 3):
        replace_report(spark.range(n), f"{scratch}/report")
        assert spark.read.option("header", True).csv(f"{scratch}/report").count() == n
    assert len([f for f in os.listdir(f"{scratch}/report") if f.startswith("part-")]) == 1
    assert len(os.listdir(scratch)) == 3  # the earlier ones are set aside

"""Writing many named CSV files."""

import os

import pytest
from pyspark.sql import functions as F

from tillsight.sources.sinks import write_csv_files


def rows_for(spark, files):
    return spark.createDataFrame([(f, n, f"{f} {n}") for f in files for n in (2, 1)], "file string, place int, text string")


def test_each_file_has_its_rows_in_order_or_a_header(spark, tmp_path):
    folder = str(tmp_path / "out [1]")
    write_csv_files(rows_for(spark, ["a, b/x=1.csv", "c/ü.csv"]), folder, ["a, b/x=1.csv", "c/ü.csv", "c/none.csv"], [F.col("place")])
    read = {os.path.relpath(os.path.join(at, f), folder): open(os.path.join(at, f), encoding="utf-8").read()
            for at, _, found in os.walk(folder) for f in found if not f.endswith(".crc")}
    assert read == {"a, b/x=1.csv": "place,text\n1,\"a, b/x=1.csv 1\"\n2,\"a, b/x=1.csv 2\"\n",
                    "c/ü.csv": "place,text\n1,c/ü.csv 1\n2,c/ü.csv 2\n", "c/none.csv": "place,text\n"}
    with pytest.raises(FileExistsError):
        write_csv_files(rows_for(spark, ["new.csv"]), folder, ["new.csv", "c/none.csv"], [F.col("place")])
    assert not os.path.exists(f"{folder}/new.csv")


def test_a_file_takes_few_calls_to_the_jvm(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send, calls = client.send_command, []

    def counted(*args, **named):
        calls.append(1)
        return send(*args, **named)

    monkeypatch.setattr(client, "send_command", counted)

    def used(n):
        files = [f"{i}/x.csv" for i in range(n)]
        rows = rows_for(spark, files)
        calls.clear()
        write_csv_files(rows, str(tmp_path / str(n)), files, [F.col("place")])
        return len(calls)

    few = used(5)
    assert used(65) - few < 60 * 12

"""Text files read in splits and Kafka subscriptions."""

from __future__ import annotations

import pytest

from meterworks.plans.publish import plug_csv_load
from meterworks.sources.message_log import subscription_options
from meterworks.sources.plug_csv import read_plug_lines
from meterworks.sources.run_logs import read_run_log_lines


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_split_files_keep_exact_line_numbers(spark, tmp_path, small_splits):
    # Made-up lines of uneven length, some empty, one longer than a split.
    texts = {
        "a.csv": "".join(f"{i},{'x' * (i * 7 % 40)}\r\n" if i % 9 else "\n" for i in range(400)),
        "b.csv": "first\n" + "y" * 3000 + "\nlast without an end",
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
    want = {(name, no, line) for name, text in texts.items()
            for no, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1)}
    got = [tuple(row) for row in read_plug_lines(spark, str(tmp_path)).collect()]
    assert len(got) == len(want) and set(got) == want


def test_run_log_lines_of_matching_files(spark, tmp_path):
    (tmp_path / "results_1.csv").write_bytes(b"run,secs\r\n1,2.5\r\n")
    (tmp_path / "other.csv").write_bytes(b"no\n")
    rows = read_run_log_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [tuple(row) for row in rows] == [("results_1.csv", 1, "run,secs"), ("results_1.csv", 2, "1,2.5")]


def test_csv_files_are_published(spark, tmp_path):
    # Made-up readings.
    (tmp_path / "plugs.csv").write_text("".join(f"{i},{100 + i},1.5,1,0,0,{i % 3}\n" for i in range(200)))
    assert plug_csv_load(spark, str(tmp_path), csv_files=True).count() == 200


def test_kafka_subscription_options():
    assert subscription_options(["a", "b"], starting="latest") == {"subscribe": "a,b", "startingOffsets": "latest"}
    assert subscription_options(["a"], "plug|tele") == {
        "subscribePattern": "(?:plug|tele).*", "startingOffsets": "earliest"}
    assert subscription_options()["subscribePattern"] == "(?:).*"
    with pytest.raises(ValueError):
        subscription_options([])
    with pytest.raises(ValueError):
        subscription_options(["a"], starting="yesterday")

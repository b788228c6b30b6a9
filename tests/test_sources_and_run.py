"""Text-file reading, strict mode and the whole run on the hand-worked set."""

from __future__ import annotations

import os
import tempfile

import pytest

from tagtrail.plans.inputs import AudienceData, RejectedInputError
from tagtrail.plans.run import audience_run
from tagtrail.sources.tables import read_text_lines
from tests.hand_case import write_hand_case


def test_read_text_lines_numbers_lines_per_file(spark):
    folder = tempfile.mkdtemp(prefix="tagtrail-text-")
    big = [f"line {i}\twith\ttabs" for i in range(1, 20001)]
    with open(os.path.join(folder, "a.log"), "w") as f:
        f.write("\n".join(big) + "\n")
    with open(os.path.join(folder, "b.log"), "w") as f:
        f.write("first\n\nthird\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = read_text_lines(spark, folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    # Read under other settings, which would split the text elsewhere.
    rows = lines.collect()
    assert "Scan text" not in lines._jdf.queryExecution().toString()
    by_file: dict[str, dict[int, str]] = {}
    for r in rows:
        by_file.setdefault(os.path.basename(r.log_file), {})[r.line_no] = r.value
    assert by_file["b.log"] == {1: "first", 2: "", 3: "third"}
    assert by_file["a.log"] == {i: v for i, v in enumerate(big, start=1)}


@pytest.fixture(scope="module")
def hand(spark):
    return write_hand_case(spark)


def test_strict_mode_fails_on_rejects(spark, hand):
    with pytest.raises(RejectedInputError):
        AudienceData(spark, hand).enriched(strict=True)
    assert AudienceData(spark, hand).enriched().count() == 7


def test_audience_run_writes_every_output(spark, hand):
    out = tempfile.mkdtemp(prefix="tagtrail-run-")
    manifest = {r.output: r.rows for r in audience_run(spark, hand, os.path.join(out, "run")).collect()}
    assert manifest["enriched_logs"] == 7
    assert manifest["log_rejects"] == 1
    assert manifest["frequent_attendees"] == 3
    assert manifest["event_summary"] == 3
    lines = spark.read.text(os.path.join(out, "run", "unique_tags_report")).collect()
    assert [r.value for r in lines] == ["Unique tags: ", "art", "chess", "food", "jazz"]
    report = [r.value for r in spark.read.text(os.path.join(out, "run", "event_summary_report")).collect()]
    assert report[0].startswith("TAG : chess,      CITY : Unknown,      DATE : 2000-01-01,      ATTENDS : 7,")


def test_text_inputs_give_the_same_reports(spark, hand):
    """The hand-worked set written out as text files reads back to the same
    city-day tags and event summary."""
    from tagtrail.operators import city_day
    from tagtrail.plans import queries as q
    from tests.compare import spark_rows
    from tests.hand_case import CITY_LINES, LOG_LINES, TAG_LINES
    folder = tempfile.mkdtemp(prefix="tagtrail-text-in-")
    logs_dir = os.path.join(folder, "logs")
    os.makedirs(logs_dir)
    files: dict[str, list[str]] = {}
    for name, _, value in LOG_LINES:
        files.setdefault(name.replace("/", "_"), []).append(value)
    for name, lines in files.items():
        with open(os.path.join(logs_dir, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    for name, lines in (("tags.txt", TAG_LINES), ("cities.txt", CITY_LINES)):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    data = AudienceData.from_text(spark, logs_dir, os.path.join(folder, "tags.txt"),
                                  os.path.join(folder, "cities.txt"), hand)
    got = spark_rows(city_day.city_day_tags(data.keys))
    assert sorted(map(repr, got)) == sorted(map(repr, spark_rows(q.city_day_tags(spark, hand))))
    assert sorted(map(repr, spark_rows(data.summary))) == sorted(map(repr, spark_rows(q.event_summary(spark, hand))))

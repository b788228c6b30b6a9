"""Command line: run the whole analysis on text inputs.

    python -m tagtrail LOGS TAGS CITIES REPLIES_DIR OUT_DIR [--strict]

LOGS, TAGS and CITIES are text files, folders or globs; REPLIES_DIR holds
the stored reply tables (search_replies.parquet, attendee_replies.parquet);
every table and report is written under OUT_DIR.  Spark settings come from
spark-submit or the environment.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tagtrail.plans.inputs import AudienceData
from tagtrail.plans.run import audience_run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tagtrail", description=__doc__.splitlines()[0])
    parser.add_argument("logs")
    parser.add_argument("tags")
    parser.add_argument("cities")
    parser.add_argument("replies_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--strict", action="store_true", help="fail when any input line is rejected")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tagtrail").getOrCreate()
    data = AudienceData.from_text(spark, args.logs, args.tags, args.cities, args.replies_dir)
    audience_run(spark, data, args.out_dir, strict=args.strict).show(truncate=False)


if __name__ == "__main__":
    main()

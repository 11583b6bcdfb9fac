"""Command-line batch job: ``spark-submit tillroll/cli.py REPORT MONTHS FORMAT OUTPUT RECEIPTS ITEMS``.

REPORT is analytics1 (best and least store per state, written to OUTPUT + '1' and + '2'),
analytics2 (top five sub-category shares per store) or analytics3 (top item per state), in
any case. MONTHS is a whole number, FORMAT csv, json or parquet. RECEIPTS and ITEMS are CSV
files or folders with a header row. Use REPORT ``all`` to write all three reports to
OUTPUT + '1' .. '4' from one read of the inputs.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession

from tillroll.plans.jobs import run_all_reports, run_report, validate

USAGE = __doc__


def main(argv: list[str]) -> int:
    if len(argv) != 6:
        print(USAGE, file=sys.stderr)
        return 2
    report, months, fmt, output, receipts, items = argv
    try:
        validate("analytics1" if report.lower() == "all" else report, months, fmt, output, receipts, items)
    except ValueError as error:
        print(f"invalid arguments: {error}\n{USAGE}", file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName("tillroll-report").getOrCreate()
    if report.lower() == "all":
        written = list(run_all_reports(spark, months, fmt, output, receipts, items).values())
    else:
        written = run_report(spark, report, months, fmt, output, receipts, items)
    print("\n".join(written))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))

"""Run metrics reports, written alongside a job's output."""

import logging

from pyspark.sql import DataFrame

from staylake.sources.tables import write_table

log = logging.getLogger(__name__)

MAX_LOGGED_ROWS = 20


def write_report(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write a report to ``<root>/reports/<name>``, log its first rows and return it in full."""
    path = f"{root}/reports/{name}"
    report_df = write_table(df, path)
    if log.isEnabledFor(logging.INFO):
        lines = (str(row.asDict()) for row in report_df.take(MAX_LOGGED_ROWS))
        log.info("Wrote %s\n%s", path, "\n".join(lines))
    return report_df

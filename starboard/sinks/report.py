"""Printed leaderboards."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("starboard.report")

FIVE_STAR_TITLE = "top businesses by 5 star count in one hour block"
REVIEWER_TITLE = "top businesses by unique reviewers"


def report_lines(title: str, lines: list[str]) -> list[str]:
    """Title between dashed lines, then one line per row; nothing for no rows."""
    if not lines:
        return []
    return ["", "-------", title, "-------", *lines]


def print_report(ranked: DataFrame, title: str, line_col: str = "line", out=print) -> list[str]:
    """Print a ranked top-k table (at most k rows reach the driver)."""
    rows = [r[line_col] for r in ranked.orderBy("rank").collect()]
    text = report_lines(title, rows)
    for t in text:
        out(t)
    return text

"""Conditions that split a database scan into tasks of about the same size.

Spark splits a JDBC scan into ranges of equal width, so that a few active athletes
leave most tasks idle. Here the ranges come from the distribution of the ids in rows
loaded before: a fine grid of quantiles, counted exactly, is joined to ranges from
the smallest id upwards. The ranges have no gaps and no ends, so rows added since,
with any id or none, are read once too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A range may hold this much more than an even share.
SLACK = 1.25
#: Quantiles per task; between two of them lies a small part of a share.
GRID = 32


def _cells(rows: DataFrame, column: str, tasks: int) -> list[tuple[int | None, int]]:
    """(greatest id, rows) of small adjoining ranges, rows without an id first. An id
    with many rows is a range of its own."""
    points = rows.agg(F.percentile_approx(column, [k / (GRID * tasks) for k in range(GRID * tasks + 1)],
                                          100 * GRID * tasks)).first()[0] or []
    # Each quantile ends two ranges: the one before it, and itself.
    ends = sorted({end for point in points for end in (point - 1, point)})
    per_id = rows.groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    grid = F.lit(ends) if ends else F.array().cast("array<bigint>")
    cell = F.when(F.col(column).isNotNull(), F.size(F.filter(grid, lambda end: end < F.col(column))))
    counted = dict(per_id.groupBy(cell.alias("cell")).agg(F.sum("n")).collect())
    return [(None, counted.get(None, 0))] + [(end, counted.get(k, 0)) for k, end in enumerate(ends)]


def even_predicates(rows: DataFrame, column: str, tasks: int) -> list[tuple[str, int]]:
    """(condition on ``column``, rows that fulfil it) per task.

    No task has more than ``SLACK`` shares, unless all its rows have the same id or
    none. Two neighbours have more than that together, so at most 2 / ``SLACK`` times
    ``tasks`` conditions come out, and one more."""
    cells = _cells(rows, column, tasks)
    most = SLACK * sum(n for _, n in cells) / tasks
    ranges: list[list] = [[*cells[0]]]  # greatest id, rows
    for end, n in cells[1:]:
        if ranges[-1][1] and n and ranges[-1][1] + n > most:
            ranges.append([end, n])
        else:
            ranges[-1] = [end, ranges[-1][1] + n]
    conditions = []
    for k, (end, n) in enumerate(ranges):
        bounds = [f"{column} > {ranges[k - 1][0]}"] if k and ranges[k - 1][0] is not None else []
        bounds += [f"{column} <= {end}"] if k < len(ranges) - 1 and end is not None else []
        condition = " AND ".join(bounds) or f"{column} IS NOT NULL"
        if k == 0:
            alone = end is None and len(ranges) > 1
            condition = f"{column} IS NULL" + ("" if alone else f" OR {condition}")
        conditions.append((condition, n))
    return conditions

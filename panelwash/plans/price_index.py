"""House prices over the years from repeat sales of the same parcels.

Comparing a parcel only with itself keeps the index still when other kinds of homes are
sold. Each resale says how much prices moved between two years; the index is the set of
yearly levels that fits all resales best.
"""

from __future__ import annotations

from math import exp

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwash.plans.sales_reports import run_repeat_sale_appreciation

INDEX_SCHEMA = "year int, price_index double, resales bigint"


def yearly_levels(moves: list[tuple[int, int, int, float]]) -> dict[int, float | None]:
    """The log price level of each year that fits ``moves`` with the least squares.

    A move is (from year, to year, resales, sum of log price changes). The earliest year has
    level 0; a year that no chain of moves links to it has None.
    """
    years = sorted({year for move in moves for year in move[:2]})
    linked = set(years[:1])
    while more := {year for a, b, *_ in moves if (a in linked) != (b in linked) for year in (a, b)} - linked:
        linked |= more
    free = sorted(linked)[1:]
    place = {year: i for i, year in enumerate(free)}
    weights, totals = np.zeros((len(free), len(free))), np.zeros(len(free))
    for start, end, resales, change in moves:
        if start == end or start not in linked:
            continue
        for year, other, sign in ((start, end, -1), (end, start, 1)):
            if year in place:
                weights[place[year], place[year]] += resales
                totals[place[year]] += sign * change
                if other in place:
                    weights[place[year], place[other]] -= resales
    solved = np.linalg.solve(weights, totals) if free else totals
    return {year: None for year in years} | {year: 0.0 for year in years[:1]} | {year: float(solved[place[year]]) for year in free}


def repeat_sale_price_index(resales: DataFrame) -> DataFrame:
    """Price level per year, the earliest being 100, and how many resales took place in it.

    ``resales`` come from ``repeat_sale_appreciation``; those on the day of the previous sale
    have no growth and are left out. All that leaves the cluster is one row per pair of years.
    """
    moves = (
        resales.where("annual_growth IS NOT NULL")
        .groupBy(F.year("previous_date").alias("start"), F.year("sale_date").alias("end"))
        .agg(F.count("*").alias("resales"), F.sum(F.log(F.col("price") / F.col("previous_price"))).alias("change")).collect())
    counts: dict[int, int] = {}
    for row in moves:
        counts[row["end"]] = counts.get(row["end"], 0) + row["resales"]
    levels = yearly_levels([tuple(row) for row in moves])
    rows = [(year, None if level is None else 100 * exp(level), counts.get(year, 0)) for year, level in levels.items()]
    return resales.sparkSession.createDataFrame(rows, INDEX_SCHEMA)


def run_repeat_sale_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_sale_price_index(run_repeat_sale_appreciation(spark, source_dir))

"""Lasting changes in the sales level of each product and warehouse."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.schema import PAIR


SERIES_TOGETHER = 64


def period_starts(sold: np.ndarray, shortest: int, penalty: float) -> list[int]:
    """Where each period starts in the cheapest split of a series into periods of ``shortest`` or more.

    A split costs the squared distances from the mean of each period and, per period after the first,
    ``penalty`` times the variance of the series. Of equally cheap splits the one with the fewest
    periods counts, then the one with the earliest starts.
    """
    return all_period_starts([sold], shortest, penalty)[0]


def all_period_starts(series: list[np.ndarray], shortest: int, penalty: float) -> list[list[int]]:
    """``period_starts`` of each series, with series of similar length worked on together."""
    found: list[list[int]] = [[]] * len(series)
    by_length = sorted(range(len(series)), key=lambda i: -len(series[i]))
    for first in range(0, len(series), SERIES_TOGETHER):
        together = by_length[first : first + SERIES_TOGETHER]
        for i, starts in zip(together, _split_together([series[i] for i in together], shortest, penalty)):
            found[i] = starts
    return found


def _split_together(series: list[np.ndarray], shortest: int, penalty: float) -> list[list[int]]:
    """The cheapest split of each series; the first is the longest.

    Series are rows that end in the same column. The cheapest split from each position to the end is
    found from those of later positions, for all rows at once.
    """
    last = len(series[0])
    lead = np.array([last - len(sold) for sold in series])  # the column in which each series starts
    total, squares = np.zeros((2, len(series), last + 1))
    for row, sold in enumerate(series):
        level = sold.astype(float) - float(sold[0])
        level -= np.rint(level.mean())  # small numbers keep the sums of squares exact
        total[row, lead[row] + 1 :] = np.cumsum(level)
        squares[row, lead[row] + 1 :] = np.cumsum(level * level)
    days = last - lead
    spread = squares[:, -1] - total[:, -1] ** 2 / days
    step, same = penalty * spread / days, 1e-12 * squares[:, -1]
    cost = np.full(total.shape, np.inf)
    periods, following = np.zeros(total.shape, int), np.full(total.shape, last)
    cost[:, last] = -step  # the first period is free
    for start in range(last - shortest, -1, -1):
        rows = np.flatnonzero((lead == start) | (lead + shortest <= start))
        if not len(rows):
            continue
        rows = slice(None) if len(rows) == len(series) else rows
        ends = np.arange(start + shortest, last + 1)
        own = total[rows, ends[0] :] - total[rows, start, None]
        own = squares[rows, ends[0] :] - squares[rows, start, None] - own**2 / (ends - start)
        whole = own + step[rows, None] + cost[rows, ends[0] :]
        least = whole.min(axis=1)
        cheapest = whole <= (least + same[rows])[:, None]
        fewest = np.where(cheapest, periods[rows, ends[0] :], last + 1)
        cost[rows, start], periods[rows, start] = least, fewest.min(axis=1) + 1
        following[rows, start] = ends[fewest.argmin(axis=1)]
    found = []
    for own_lead, own_following in zip(lead.tolist(), following.tolist()):
        starts = [own_lead]
        while own_following[starts[-1]] < last:
            starts.append(own_following[starts[-1]])
        found.append([start - own_lead for start in starts])
    return found


def sales_change_points(panel: DataFrame, shortest: int = 28, penalty: float = 15.0) -> DataFrame:
    """Each pair's days with known sales, cut into periods of a steady sales level.

    One row per period with its mean daily sales and the change from the period before. Days without
    known sales are skipped. A higher ``penalty`` gives fewer, more certain changes.
    """

    @F.pandas_udf("array<int>")
    def starts(series: pd.Series) -> pd.Series:
        return pd.Series(all_period_starts([np.asarray(sold) for sold in series], shortest, penalty), dtype=object)

    # A pair has one row per day, so its series is bounded by the calendar.
    series = panel.where("units_sold is not null").groupBy(*PAIR).agg(
        F.array_sort(F.collect_list(F.struct("date", "units_sold"))).alias("days")
    )
    cut = series.withColumn("starts", starts(F.col("days.units_sold")))
    bounds = F.arrays_zip(
        F.col("starts").alias("start"), F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("days"))).alias("end")
    )
    levels = F.transform(bounds, lambda b: _period(F.slice("days", b["start"] + 1, b["end"] - b["start"])))
    periods = cut.select(*PAIR, levels.alias("periods")).select(*PAIR, "periods", F.posexplode("periods").alias("at", "period"))
    before = F.when(F.col("at") > 0, F.col("periods")[F.col("at") - 1]["mean_sales"])
    return periods.select(*PAIR, "period.*", (F.col("period.mean_sales") - before).alias("change"))


def _period(days):
    sold = F.aggregate(days, F.lit(0).cast("decimal(38,0)"), lambda so_far, day: (so_far + day["units_sold"]).cast("decimal(38,0)"))
    return F.struct(
        days[0]["date"].alias("start_date"),
        F.element_at(days, -1)["date"].alias("end_date"),
        F.size(days).cast("long").alias("days"),
        (sold.cast("double") / F.size(days)).alias("mean_sales"),
    )

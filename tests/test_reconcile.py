"""Tables compared by day digests."""

import datetime as dt

from tidemark.operators.reconcile import compare_by_day


def test_only_unmatched_keys_are_listed(spark):
    days = [dt.date(2025, 1, d) for d in (1, 2, 3, 4)]

    def table(*rows):
        return spark.createDataFrame([(k, days[d - 1], k * 0.5) for k, d in rows], "k long, day date, v double")

    left = table((1, 1), (2, 1), (3, 2), (4, 2), (5, 3))
    right = table((1, 1), (2, 1), (4, 2), (6, 2), (7, 4))
    found, counts = compare_by_day(left, right, "k", "day", ("a", "b"))
    assert [tuple(r) for r in found.orderBy("k").collect()] == [
        (3, days[1], "a", 2, 2), (5, days[2], "a", 1, 0), (6, days[1], "b", 2, 2), (7, days[3], "b", 0, 1)]
    assert [tuple(r) for r in counts.orderBy("day").collect()] == [(days[0], 2, 2), (days[1], 2, 2), (days[2], 1, 0), (days[3], 0, 1)]
    assert compare_by_day(left, left, "k", "day", ("a", "b"))[0].count() == 0

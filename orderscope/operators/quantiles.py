"""Exact quantiles of columns too large to sort or to hold in one task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sketch's rank is off by at most one in so many rows.
ACCURACY = 10_000


def exact_quantiles(rows: DataFrame, wanted: list[tuple[str, float]], parts: int = 4096) -> list[float | None]:
    """The quantile of each (column, share) pair, interpolated linearly like ``percentile``; None without values.

    A sketch first gives a narrow range for each wanted value. Every pass then
    cuts that range into ``parts`` equal ranges, counts their rows and those
    below, and goes on in the one range that holds the value, until it is a
    single value. No task or driver holds more than the sketch and the counts.
    ``rows`` is read once for the sketch and once for each pass, of which money
    and whole numbers need one or two, so store it first if it is expensive.
    NULL and NaN do not count.
    """
    names = sorted({c for c, _ in wanted})
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in names}
    around = {c: [min(1.0, max(0.0, p + d)) for own, p in wanted if own == c for d in (-2 / ACCURACY, 2 / ACCURACY)] for c in names}
    found = rows.agg(*[x.alias(f"{kind}_{i}") for i, c in enumerate(names) for kind, x in (
        ("n", F.count(value[c])), ("low", F.min(value[c])), ("high", F.max(value[c])), ("near", F.percentile_approx(value[c], around[c], ACCURACY)))]).first()
    size = {c: found[f"n_{i}"] for i, c in enumerate(names)}
    whole = {c: (found[f"low_{i}"], found[f"high_{i}"]) for i, c in enumerate(names)}
    near = {c: iter(found[f"near_{i}"] or ()) for i, c in enumerate(names)}
    # (column, rank) -> smallest and largest value it can have, and whether counting has confirmed that range.
    ranges: dict[tuple[str, int], tuple[float, float, bool]] = {}
    for c, share in wanted:
        if size[c]:
            low, high, place = next(near[c]), next(near[c]), share * (size[c] - 1)
            ranges |= {(c, rank): (low, high, False) for rank in (math.floor(place), math.ceil(place))}
    while targets := [(key, r) for key, r in ranges.items() if r[0] < r[1] or not r[2]]:
        spots = []
        for i, ((c, _), (low, high, _)) in enumerate(targets):
            # Halves keep the width of the widest range finite.
            inside = F.floor((value[c] / 2 - low / 2) / (high / 2 - low / 2) * parts) if low < high else F.lit(0)
            part = F.when(value[c] < low, -1).when(value[c] <= high, F.least(inside, F.lit(parts - 1)))
            spots.append(F.when(part.isNotNull(), F.struct(F.lit(i).alias("target"), part.alias("part"), value[c].alias("value"))))
        counted = (rows.select(F.explode(F.array_compact(F.array(*spots))).alias("s")).groupBy("s.target", "s.part")
                   .agg(F.count("*").alias("n"), F.min("s.value").alias("low"), F.max("s.value").alias("high")).orderBy("target", "part"))
        below = [0] * len(targets)
        for i, (key, _) in enumerate(targets):
            ranges[key] = (*whole[key[0]], False)  # where the sketch was wrong
        for r in counted.collect():
            key = targets[r.target][0]
            if r.part >= 0 and below[r.target] <= key[1] < below[r.target] + r.n:
                ranges[key] = (r.low, r.high, True)
            below[r.target] += r.n
    out = []
    for c, share in wanted:
        if not size[c]:
            out.append(None)
            continue
        place = share * (size[c] - 1)
        low, high = (ranges[c, rank][0] for rank in (math.floor(place), math.ceil(place)))
        out.append(low if low == high else (math.ceil(place) - place) * low + (place - math.floor(place)) * high)
    return out

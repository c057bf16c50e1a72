"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorspark.session import run_folder, write_and_reload


def join_sets(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Labels (each a member of its set) after joining the sets of i and j."""
    while True:
        a, b = label[i], label[j]
        if (a == b).all():
            return label
        up = np.arange(len(label))
        np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
        while (up != up[up]).any():
            up = up[up]
        label = up[label]


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's neighbours to its least neighbour: the larger ones, or the others and itself.

    Least neighbours come from an aggregate and a join, so a node with very many links is never gathered.
    """
    if larger:
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        ways = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    new = ways.join(least, "a")
    if larger:
        new = new.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        new = new.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(least.select("a", F.col("low").alias("b")))
    return new.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node in ``links`` (a, b: long) but the roots themselves.

    ``root`` is the least node reachable.  Alternates stars over larger and smaller neighbours until
    nothing changes, which takes about as many turns as the logarithm of the longest path.  Each turn is
    written to the shared folder, so a lost executor costs one turn.  Loops and repeated links don't matter.
    """
    root = run_folder(links.sparkSession, "components")
    now = write_and_reload(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{root}/0")
    state = lambda x: x.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, turn = state(now), 0
    while before[0]:
        turn += 1
        now = write_and_reload(_star(_star(now, True), False), f"{root}/{turn}")
        after = state(now)
        if after == before:
            break
        before = after
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))

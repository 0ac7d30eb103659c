"""Connected groups of linked rows: within one task in numpy, and over a whole table in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samovar.operators.components import connected


class Forest:
    """Rows 0 to n - 1 of one task, joined by arrays of links.

    However many links a task finds, it passes on at most one per row: the
    row and the smallest row of its group.
    """

    def __init__(self, size: int) -> None:
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(above := self.root[self.root], self.root):
                self.root = above

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Each row that isn't the smallest of its group, and that smallest row."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]


def lowest_in_group(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each ``node`` the smallest ``low`` among all nodes its links lead to, itself included, and their ``root``."""
    roots = connected(links)
    members = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = members.groupBy("root").agg(F.min("low").alias("lowest"))
    return members.join(lowest, "root").select("node", "root", "lowest")

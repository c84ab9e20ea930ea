"""Expressions for points and axis-aligned bounding boxes.

A point is an array of doubles. A bounding box is a struct of two points, `low` and `high`.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, greatest, lit, sqrt, struct


@dataclass(frozen=True)
class EuclideanSpace:
    """Euclidean geometry expressions, unrolled per axis so that Spark can use code generation."""

    dimensions: int

    def per_axis(self, axis_fn: Callable[[int], Column]) -> Column:
        """Build an array by applying `axis_fn` to each axis index."""
        return array(*map(axis_fn, range(self.dimensions)))

    def distance(self, a: Column, b: Column) -> Column:
        return self._length(lambda axis: a[axis] - b[axis])

    def gap(self, a: Column, b: Column) -> Column:
        """Return the minimum distance between bounding boxes `a` and `b`."""
        return self._length(
            lambda axis: greatest(
                a["low"][axis] - b["high"][axis],
                b["low"][axis] - a["high"][axis],
                lit(0.0),
            )
        )

    def enclosing(self, box: Column) -> Column:
        """Aggregate a group's boxes into their minimum bounding box."""
        return struct(
            self.per_axis(lambda axis: F.min(box["low"][axis])).alias("low"),
            self.per_axis(lambda axis: F.max(box["high"][axis])).alias("high"),
        )

    def _length(self, component_fn: Callable[[int], Column]) -> Column:
        components = map(component_fn, range(self.dimensions))
        return sqrt(reduce(operator.add, (value * value for value in components)))


def point_bounding_box(point: Column) -> Column:
    """Return the bounding box of a single point."""
    return struct(point.alias("low"), point.alias("high"))

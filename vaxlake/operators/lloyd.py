"""Many K-Means fits that share their passes over the points.

MLlib fits one model at a time, so comparing seven counts from four starts would read the points 28
times as often.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

# If there are no more points than this, all are fetched, and moving the centres takes no jobs.
LOCAL_POINTS = 2048
MAX_ITERATIONS = 100
TOLERANCE = 1e-4


def fit_kmeans_multi_k(
    points: DataFrame, counts: Sequence[int], starts: int, seed: int
) -> dict[int, list[list[float]]]:
    """For each count, the centres of least cost from several starts, fitted to every `point`.

    There must be at least as many distinct points as the greatest count.
    """
    if not counts:
        return {}
    fits = _init_kmeans_plus_plus(
        points, [count for count in counts for _ in range(starts)], seed
    )
    fetched = np.array([row.point for row in points.take(LOCAL_POINTS + 1)])
    for _ in range(MAX_ITERATIONS):
        if len(fetched) <= LOCAL_POINTS:
            totals = [_compute_cluster_totals(fetched, centres) for centres in fits]
        else:
            totals = _aggregate_cluster_totals(points, fits)
        moved = [_update_centres(centres, sums) for centres, sums in zip(fits, totals)]
        settled = all(
            np.abs(new - old).max() <= TOLERANCE for new, old in zip(moved, fits)
        )
        fits = moved
        if settled:
            break
    flaws = [(np.count_nonzero(sums[:, 0] == 0), sums[:, 1].sum()) for sums in totals]
    worst_first = sorted(range(len(fits)), key=flaws.__getitem__, reverse=True)
    return {len(fits[number]): fits[number].tolist() for number in worst_first}


def _init_kmeans_plus_plus(
    points: DataFrame, counts: list[int], seed: int
) -> list[np.ndarray]:
    """K-Means++ over all points: each pass gives one more centre to every fit that lacks some."""
    fits: list[list] = [[] for _ in counts]
    for step in range(max(counts)):
        short = {
            fit: np.array(fits[fit]) for fit, count in enumerate(counts) if step < count
        }
        for fit, point in _sample_next_centres(points, short, [seed, step]).collect():
            fits[fit].append(point)
    return [np.array(centres) for centres in fits]


def _sample_next_centres(
    points: DataFrame, fits: dict[int, np.ndarray], seeds: list[int]
) -> DataFrame:
    """For each fit, one point drawn by its squared distance from the nearest centre, if any.

    Every point waits an exponential time at that rate, and the first to finish is taken.
    """

    def race(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        generator = np.random.default_rng([*seeds, TaskContext.get().partitionId()])
        for batch in batches:
            some = _to_coordinate_matrix(batch)
            winners = []
            times = []
            for centres in fits.values():
                gaps = (
                    _squared_distances(some, centres).min(axis=1)
                    if len(centres)
                    else 1.0
                )
                waits = np.full(len(some), np.inf)
                np.divide(
                    generator.exponential(size=len(some)),
                    gaps,
                    out=waits,
                    where=gaps > 0,
                )
                winners.append(waits.argmin())
                times.append(waits.min())
            yield pa.record_batch(
                {
                    "fit": list(fits),
                    "time": times,
                    "point": batch["point"].take(winners),
                }
            )

    finishers = points.mapInArrow(race, "fit long, time double, point array<double>")
    return finishers.groupBy("fit").agg(min_by("point", "time"))


def _aggregate_cluster_totals(
    points: DataFrame, fits: list[np.ndarray]
) -> list[np.ndarray]:
    """The `_totals` of every fit, from one pass over all points."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = _to_coordinate_matrix(batch)
            values = np.vstack(
                [_compute_cluster_totals(some, centres) for centres in fits]
            ).ravel()
            yield pa.record_batch({"place": np.arange(len(values)), "value": values})

    sums = (
        points.mapInArrow(add_up, "place long, value double")
        .groupBy("place")
        .sum("value")
    )
    table = (
        sums.toArrow().sort_by("place")[1].to_numpy().reshape(sum(map(len, fits)), -1)
    )
    return np.split(table, np.cumsum([len(centres) for centres in fits])[:-1])


def _to_coordinate_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["point"].flatten().to_numpy().reshape(len(batch), -1)


def _compute_cluster_totals(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """For each centre: the number, squared distances and coordinates of its points, summed."""
    distances = _squared_distances(points, centres)
    amounts = np.ones(len(points)), distances.min(axis=1), *points.T
    nearest = distances.argmin(axis=1)
    return np.column_stack(
        [np.bincount(nearest, amount, len(centres)) for amount in amounts]
    )


def _update_centres(centres: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.where(
        totals[:, :1] > 0, totals[:, 2:] / np.maximum(totals[:, :1], 1), centres
    )


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)

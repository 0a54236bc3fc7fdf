"""Whitening of vectors with eigenvectors found by contour integration (FEAST).

Integrating the covariance's resolvent along a circle in the complex plane
keeps just the eigenvectors whose eigenvalues lie inside. A quadrature of
solves with complex shifts stands for the integral, and Rayleigh-Ritz takes
the eigenvectors from the space that comes out. The spectrum is cut into
intervals of a few eigenvalues each. How many an interval holds is known
beforehand from the inertia of the shifted covariance, so none is missed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.vectors import matrix, usable_vectors

#: Eigenvalues that one contour surrounds, if they are far enough apart to be told from each other; points on its upper half.
INSIDE, POINTS = 8, 8
_PIVOT = (1 + math.sqrt(17)) / 8


def count_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``: the positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    rest, found = symmetric - shift * np.eye(len(symmetric)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        p = int(diagonal.argmax())
        beside = np.abs(rest - np.diag(np.diag(rest)))
        if diagonal[p] == 0 and beside.max() == 0:
            break
        if diagonal[p] >= _PIVOT * beside.max():
            pivot = [p]
            found += rest[p, p] > 0
        else:  # a block of two, whose determinant is negative: one eigenvalue on either side
            pivot = list(np.unravel_index(beside.argmax(), beside.shape))
            found += 1
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - across.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across)
        rest = (rest + rest.T) / 2
    return int(found)


def _intervals(symmetric: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """(low, high, eigenvalues inside) of intervals that together hold the ``wanted`` largest eigenvalues."""
    size = np.abs(symmetric).sum(1).max()
    open_ones, done = [(-1.01 * size, 1.01 * size, len(symmetric), 0)] if size else [], []
    while open_ones:
        low, high, above_low, above_high = open_ones.pop()
        inside = above_low - above_high
        if not inside or above_high >= wanted:
            continue
        cuts = low + (high - low) * np.array([0.5, 0.4, 0.6, 0.3, 0.7, 0.45, 0.55, 0.35, 0.65])
        margin = (high - low) / 200
        clear = None
        if inside > INSIDE and high - low > 1e-9 * size:
            # A cut close to an eigenvalue would slow the contours on both sides of it.
            clear = next((c for c in cuts if count_above(symmetric, c - margin) == count_above(symmetric, c + margin)), cuts[0])
        if clear is None:
            done.append((low, high, inside))
        else:
            above = count_above(symmetric, clear)
            open_ones += [(low, clear, above_low, above), (clear, high, above, above_high)]
    return done


def _inside(symmetric: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns."""
    n, scale = len(symmetric), np.abs(symmetric).sum(1).max()
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turn = np.exp(1j * np.pi * (nodes + 1) / 2)
    shifts = (low + high) / 2 + (high - low) / 2 * turn
    width = min(n, count + count // 2 + 4)
    while True:
        space, last = np.random.default_rng(3).normal(size=(n, width)), np.inf
        for _ in range(12):
            solved = np.linalg.solve(shifts[:, None, None] * np.eye(n) - symmetric, space.astype(complex)[None])
            space = np.linalg.qr((weights[:, None, None] * turn[:, None, None] * solved).sum(0).real)[0]
            values, inner = np.linalg.eigh(space.T @ symmetric @ space)
            own = (values > low) & (values < high)
            vectors = space @ inner[:, own]
            error = np.abs(symmetric @ vectors - vectors * values[own]).max(initial=0)
            if own.sum() == count and last / 4 <= error <= 8 * n * np.finfo(float).eps * scale:  # as exact as it gets
                return values[own], vectors
            last = error
        if width == n:  # the space is the whole one, so only rounding keeps values out of the interval
            nearest = np.argsort(np.abs(values - (low + high) / 2), kind="stable")[:count]
            return values[nearest], (space @ inner)[:, nearest]
        width = min(n, 2 * width)


def largest_eigenpairs(symmetric: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns; fewer if there are no more, none of zeros."""
    pairs = [_inside(symmetric, *interval) for interval in _intervals(symmetric, count)]
    if not pairs:
        return np.zeros(0), np.zeros((len(symmetric), 0))
    values, vectors = np.concatenate([v for v, _ in pairs]), np.concatenate([v for _, v in pairs], 1)
    order = np.argsort(-values, kind="stable")[:count]
    return values[order], vectors[:, order]


@dataclass
class Whitening:
    """Component k maps a vector x to (x - mean) @ directions[:, k]; ``explained`` is its share of the whole variance."""

    n: int
    sums: list
    mean: np.ndarray
    directions: np.ndarray
    explained: np.ndarray


def _products(rows: DataFrame, width: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all rows of the outer product of ``change(vectors)``, a matrix of ``size`` by ``size``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            changed = change(matrix(batch.column(0), width))
            total += changed.T @ changed
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["place", "part"])

    parts = rows.select("vector").mapInArrow(add, "place long, part double").groupBy("place").agg(F.sum("part").alias("total"))
    total = np.zeros(size * size)
    for row in parts.collect():
        total[row["place"]] = row["total"]
    return total.reshape(size, size)


def fit_whitening(rows: DataFrame, width: int, components: int) -> Whitening:
    """The whitening of all ``rows``, whose ``vector`` has ``width`` sound entries.

    Directions without variance can't be scaled to one and are left out.
    """
    n, *sums = rows.agg(F.count("*"), *[F.sum(F.get("vector", F.lit(k))) for k in range(width)]).first()
    if not n:
        return Whitening(0, [], np.zeros(width), np.zeros((width, 0)), np.zeros(0))
    # Centred at whole numbers, products of whole numbers add up exactly, in any order; the fraction is taken off afterwards.
    near = [round(s / n) for s in sums]
    off = np.array([(s - n * c) / n for s, c in zip(sums, near, strict=True)], float)
    near = np.array(near, float)
    covariance = _products(rows, width, lambda x: x - near, width) / n - np.outer(off, off)
    values, vectors = largest_eigenpairs(covariance, components)
    some = values > width * np.finfo(float).eps * np.trace(covariance)
    values, vectors = values[some], vectors[:, some]
    return Whitening(n, sums, near + off, vectors / np.sqrt(values), values / np.trace(covariance) if len(values) else values)


def identity_error(rows: DataFrame, width: int, fitted: Whitening) -> float:
    """The largest absolute entry of the whitened rows' covariance minus the identity, measured over all ``rows``."""
    size = len(fitted.explained)
    covariance = _products(rows, width, lambda x: (x - fitted.mean) @ fitted.directions, size) / max(fitted.n, 1)
    return float(np.abs(covariance - np.eye(size)).max(initial=0))


def whitened_vectors(
    rows: DataFrame, components: int = 32, key: str = "vec_id", vector: str = "embedding", entry: Callable[[Column], Column] | None = None
) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of each vector and component, numbered from 1.

    ``entry`` changes each entry first. ``deviation`` is the sum over all
    entries of (n * entry - total)**2, exact for whole numbers and null beyond
    64 bits. Null vectors and keys, and vectors with null or non-finite entries
    or another length than most, are left out, also from the fit. Repeated rows
    count, and are returned, each time. Directions without variance have no
    component, so equal vectors, a single one among them, give an empty result,
    as an empty table does. Other columns are not read.
    """
    rows, width = usable_vectors(rows, key, vector)
    if entry is not None:
        rows = rows.withColumn("vector", F.transform("vector", entry))
    fitted = fit_whitening(rows, width, components)
    error = identity_error(rows, width, fitted)
    number = rows.schema["vector"].dataType.elementType
    totals = F.array(*[F.lit(s).cast(number) for s in fitted.sums]).cast(rows.schema["vector"].dataType)
    apart = F.zip_with("vector", totals, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(fitted.n).cast(number)), s))
    deviation = F.aggregate(apart, F.lit(0).cast(number), lambda total, d: F.try_add(total, F.try_multiply(d, d)))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (matrix(batch.column("vector"), width) - fitted.mean) @ fitted.directions
            offsets = np.arange(0, values.size + 1, max(1, values.shape[1]), dtype=np.int32)
            if not values.size:
                continue
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("deviation"), lists], ["key", "deviation", "whitened"])

    shape = f"key {rows.schema['key'].dataType.simpleString()}, deviation {number.simpleString()}, whitened array<double>"
    done = rows.select("key", "vector", deviation.alias("deviation")).mapInArrow(project, shape)
    done = done.select("key", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(x)) for x in fitted.explained]).cast("array<double>")
    return done.select(
        F.col("key").alias(key),
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )

"""Whitening of integer vectors by the singular values of a bidiagonal matrix, with no covariance matrix formed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eavlake.llm.search import as_matrix
from eavlake.session import materialize

ROWS = 4096
FACTORS = 64  # triangular factors that one task or the driver merges
EPS = np.finfo(float).eps


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right transform of a square matrix, by Householder reflections from both sides."""
    rest, size = matrix.astype(float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = reflector(rest[i:, i])
        rest[i:, i:] -= 2 * np.outer(v, v @ rest[i:, i:])
        if i < size - 2:
            v = reflector(rest[i, i + 1:])
            rest[i:, i + 1:] -= 2 * np.outer(rest[i:, i + 1:] @ v, v)
            right[:, i + 1:] -= 2 * np.outer(right[:, i + 1:] @ v, v)
    return np.diag(rest).copy(), np.diag(rest, 1).copy(), right


def quotient_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One differential quotient-difference step; also gives its differences."""
    new_q, new_e, d = q.copy(), e.copy(), np.empty(len(q))
    d[0] = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d[i] + e[i]
        part = q[i + 1] / new_q[i]
        new_e[i] = e[i] * part
        d[i + 1] = d[i] * part - shift
    new_q[-1] = d[-1]
    return new_q, new_e, d


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, small ones as accurate as large ones (dqds).

    The differences of an unshifted step are the inverse diagonal of the inverse, whose trace gives a
    shift that never passes the smallest value. Where an off-diagonal entry has vanished, the matrix
    is split.
    """
    floor = np.finfo(float).tiny ** 0.5 * max((diagonal ** 2).max(), 1e-100)
    open_, found = [(np.maximum(diagonal ** 2, floor), upper ** 2, 0.0)], []
    while open_:
        q, e, moved = open_.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS ** 2 * (np.minimum(q[:-1], q[1:]) + moved))
            if len(small):
                cut = small[-1]
                open_.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] < q[-1]:
                q, e = q[::-1], e[::-1]  # small values leave at the end
            shift = (1 - 8 * EPS * len(q)) / np.sum(1 / np.maximum(quotient_step(q, e, 0.0)[2], floor))
            while True:
                new_q, new_e, d = quotient_step(q, e, shift)
                if d.min() >= 0 or shift == 0:
                    break
                shift = shift / 2 if shift > floor else 0.0
            q, e, moved = np.maximum(new_q, floor), new_e, moved + shift
        found.append(q[0] + moved)
    return np.sort(np.array(found))[::-1]


def twisted_vector(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Right singular vector of an unbroken bidiagonal matrix for a squared singular value.

    The shifted product is factorised from the top and from the bottom. Where the two meet with the
    least remainder, the vector starts, and it is filled in both ways by products alone.
    """
    size, q = len(diagonal), np.maximum(diagonal ** 2, np.finfo(float).tiny ** 0.5)
    ratio, tiny = upper / np.where(diagonal == 0, np.sqrt(q), diagonal)[:-1], EPS * EPS * max(value, q.max())
    guard = lambda x: x if abs(x) > tiny else tiny
    down, up, top, bottom = np.zeros(size), np.zeros(size), np.zeros(size - 1), np.zeros(size - 1)
    down[0], up[-1] = -value, q[-1] - value
    for i in range(size - 1):
        top[i] = q[i] * ratio[i] / guard(down[i] + q[i])
        down[i + 1] = top[i] * ratio[i] * down[i] - value
    for i in range(size - 2, -1, -1):
        part = q[i] / guard(q[i] * ratio[i] ** 2 + up[i + 1])
        bottom[i] = ratio[i] * part
        up[i] = up[i + 1] * part - value
    start = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(size)
    z[start] = 1
    for i in range(start - 1, -1, -1):
        z[i] = -top[i] * z[i + 1]
    for i in range(start, size - 1):
        z[i + 1] = -bottom[i] * z[i]
    return z / np.linalg.norm(z)


def shared_directions(diagonal: np.ndarray, upper: np.ndarray, value: float, number: int) -> np.ndarray:
    """Orthogonal right singular vectors of ``number`` values too close to be told apart, by inverse iteration."""
    matrix = np.diag(diagonal) + np.diag(upper, 1)
    shifted = matrix.T @ matrix - np.eye(len(matrix)) * value * (1 + 1e-13)
    found = np.random.default_rng(0).normal(size=(len(matrix), number))
    for _ in range(3):
        found = np.linalg.qr(np.linalg.solve(shifted, found))[0]
    return found


def principal_directions(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared singular values, falling, and right singular vectors (columns) of a square matrix; zero values are left out."""
    diagonal, upper, right = bidiagonal(factor)
    scale = max(np.abs(diagonal).max(), np.abs(upper).max(initial=0))
    breaks = np.flatnonzero(np.abs(upper) <= 4 * EPS * scale) + 1
    values, vectors = [np.zeros(0)], [np.zeros((len(diagonal), 0))]
    for start, end in zip([0, *breaks], [*breaks, len(diagonal)], strict=True):
        a, b = diagonal[start:end], upper[start:end - 1]
        own = squared_singular_values(a, b) if len(a) > 1 else a ** 2
        own = own[own > (len(diagonal) * EPS * scale) ** 2]
        groups = np.split(own, np.flatnonzero(own[:-1] - own[1:] > 1e-8 * own[:-1]) + 1)
        for group in groups if len(own) else []:
            block = np.zeros((len(diagonal), len(group)))
            many = len(group) > 1
            block[start:end] = shared_directions(a, b, group.mean(), len(group)) if many else twisted_vector(a, b, group[0])[:, None]
            values.append(group)
            vectors.append(right @ block)
    values, vectors = np.concatenate(values), np.concatenate(vectors, 1)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


@dataclass(frozen=True)
class Whitening:
    """Mean (``sums`` over ``count``), directions (columns) and their variances, over distinct vectors.

    ``identity_error`` is the largest entry by which the whitened vectors' covariance differs from the
    identity.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return centred(vectors, self.count, self.sums) @ (self.directions / np.sqrt(self.variances))

    def whitened(self, vector: Column) -> Column:
        """One value per direction, as an array."""
        def batch(vectors: pd.Series) -> pd.Series:
            return pd.Series([w for at in range(0, len(vectors), ROWS) for w in self.apply(np.stack(vectors.iloc[at:at + ROWS]))], dtype="object")

        return F.pandas_udf(batch, "array<double>")(vector)


def centred(vectors: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Distance from the mean, rounded only once: count times a vector less the sums is a whole number."""
    return (count * vectors - sums) / count


def per_task(vectors: DataFrame, start: np.ndarray, step: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Folds the vectors of each task into one array of the type of ``start``, as bytes."""
    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                state = step(state, as_matrix(batch.slice(at, ROWS)["x"]))
        yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary())], names=["state"])

    return vectors.mapInArrow(fold, "state binary")


def merged(states: DataFrame, start: np.ndarray, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """All tasks' arrays merged into one; ``FACTORS`` at a time, so that no task or driver holds more."""
    def fold(values: Iterator[bytes]) -> np.ndarray:
        state = start
        for value in values:
            state = merge(state, np.frombuffer(value, start.dtype).reshape(-1, *start.shape[1:]))
        return state

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = fold(v.as_py() for batch in batches for v in batch["state"])
        yield pa.RecordBatch.from_arrays([pa.array([state.tobytes()], pa.binary())], names=["state"])

    states = materialize(states, "whitening")
    while (number := states.count()) > FACTORS:
        states = materialize(states.repartition(-(-number // FACTORS)).mapInArrow(run, "state binary"), "whitening")
    return fold(row.state for row in states.collect())


def fit_whitening(vectors: DataFrame, vector: Column, components: int = 16) -> Whitening | None:
    """Whitening of the distinct vectors among the rows, by up to ``components`` directions of most variance.

    ``vector`` is an array of longs of one length, without nulls. Each task reduces its centred rows
    to a triangular factor, block by block; these are merged to one factor, which is made bidiagonal.
    Directions without variance are left out. Without rows there is nothing to fit, which gives None.
    """
    distinct = materialize(vectors.select(vector.alias("x")).distinct(), "whitening")
    first = distinct.select(F.size("x").alias("size")).first()
    if first is None:
        return None
    size, count = first["size"], distinct.count()
    add = lambda a, b: a + b
    sums = merged(per_task(distinct, np.zeros(size, np.int64), lambda s, x: s + x.sum(0)), np.zeros(size, np.int64), add)
    triangle = lambda above, below: np.linalg.qr(np.concatenate([above, below]), mode="r")
    no_rows = np.zeros((0, size))
    factor = merged(per_task(distinct, no_rows, lambda r, x: triangle(r, centred(x, count, sums))), no_rows, triangle)
    factor = np.concatenate([factor, np.zeros((size - len(factor), size))])
    values, directions = principal_directions(factor)
    model = Whitening(count, sums, directions[:, :components], values[:components] / count, float((factor ** 2).sum()) / count)

    width = len(model.variances)
    if not width:
        return model
    zero = np.zeros((width + 1, width))
    products = merged(per_task(distinct, zero, lambda s, x: s + with_sum(model.apply(x))), zero, add) / count
    error = np.abs(products[1:] - np.outer(products[0], products[0]) - np.eye(width)).max(initial=0)
    return Whitening(**{**vars(model), "identity_error": float(error)})


def with_sum(rows: np.ndarray) -> np.ndarray:
    """Sum of the rows, then their products summed."""
    return np.concatenate([rows.sum(0, keepdims=True), rows.T @ rows])

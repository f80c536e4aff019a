"""Whiten embeddings with the principal components of their exact integer covariance."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.characteristic import eigenvectors, lifted, polynomial_modulo, positive_roots, primes_beyond

#: Bits of the signed digits that values are cut into, so that sums of their products stay exact.
DIGIT_BITS = 12
#: Values beyond this are taken as this.
LARGEST = 4e18
USABLE = "embedding is not null and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"


def _matrix(column: pa.Array, width: int, fill: int) -> np.ndarray:
    """One row per vector; shorter ones are filled up."""
    lengths, values = column.value_lengths().to_numpy(zero_copy_only=False), column.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(-1, width)
    out = np.full((len(lengths), width), fill, np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _digits(y: np.ndarray, count: int) -> list[np.ndarray]:
    """Signed digits of integers, the lowest first."""
    out, half = [], 1 << DIGIT_BITS - 1
    for _ in range(count):
        digit = ((y + half) & (2 * half - 1)) - half
        out.append(digit.astype(np.float64))
        y = (y - digit) >> DIGIT_BITS
    return out


def _summed(vectors: DataFrame, products: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """Sum over all rows of an array that ``products`` makes of each batch of vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = products(batch.column(0)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    out = [0] * width
    for cell, value in cells.collect():
        out[cell] = value
    return out


def whiten(vectors: DataFrame, components: int = 32, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """Project vectors (vec_id, embedding) on their principal components, each with variance 1.

    Every entry c becomes the integer x = floor(scale * c) + shift. The integers' covariance is
    summed exactly in Spark; its characteristic polynomial is computed modulo one prime per row of a
    table and put together by Chinese remainders. What reaches the driver has the size of the
    covariance matrix, whatever the number of vectors.

    Returns vec_id; ``n``, the number of vectors; ``deviation``, the exact sum of squares of n * x
    minus the sum of x (null beyond 38 digits); ``whitened`` and ``explained``, an entry per component, the strongest first:
    the vector's value and the component's share of all variance; ``identity_error``, how far the
    covariance of the whitened vectors is from the identity at most.

    Vectors that are null or hold null or non-finite entries are left out. Missing entries at the end
    of shorter vectors count as 0. Components without variance are left out, so equal vectors have
    none. Repeated rows count each time. Other columns are ignored; an empty table gives no rows. The
    polynomial's cost grows with about the fourth power of the vectors' length.
    """
    spark = vectors.sparkSession
    grid = f"transform(embedding, c -> cast(floor(greatest(least({scale} * cast(c as double), {LARGEST}D), -{LARGEST}D)) as long) + {shift}L)"
    ready = vectors.filter(USABLE).select("vec_id", F.expr(grid).alias("x"))
    sums = (
        ready.select(F.posexplode_outer("x").alias("at", "v")).groupBy("at")
        .agg(F.count("*").alias("n"), F.sum(F.col("v").cast("decimal(38,0)")).alias("sum"), F.min("v").alias("low"), F.max("v").alias("high"))
        .collect()
    )
    by_place = {r["at"]: r for r in sums if r["at"] is not None}
    width = len(by_place)
    n = sum(r["n"] for r in sums if not r["at"])
    total = [int(by_place[i]["sum"]) + (n - by_place[i]["n"]) * shift for i in range(width)]
    middle = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)
    reach = max((max(abs(v - int(m)) for v in (by_place[i]["low"], by_place[i]["high"], shift)) for i, m in enumerate(middle)), default=0)
    digits = reach.bit_length() // (DIGIT_BITS - 1) + 1

    def centred(column: pa.Array) -> np.ndarray:
        return _matrix(column, width, shift) - middle

    def scatter(column: pa.Array) -> np.ndarray:
        parts = _digits(centred(column), digits)
        return np.array([[a.T @ b for b in parts] for a in parts]).astype(np.int64)

    cells = np.array(_summed(ready, scatter, (digits * width) ** 2, "long"), object).reshape(digits, digits, width, width)
    squares = sum(cells[a, b] << DIGIT_BITS * (a + b) for a in range(digits) for b in range(digits)) if width else np.zeros((0, 0), object)
    rest = np.array([s - n * int(m) for s, m in zip(total, middle)], object)
    covariance = n * squares - np.outer(rest, rest)  # n squared times the covariance
    trace = sum(covariance[i, i] for i in range(width))

    kept = min(components, width)
    weights, shares = np.zeros((width, 0)), []
    if trace:
        roots = positive_roots(_characteristic_polynomial(spark, covariance, trace))
        strengths = [r for r, times in roots for _ in range(times)][:kept]
        shares = [float(s / trace) for s in strengths]
        deviations = np.array([float(s / n**2) for s in strengths]) ** 0.5
        weights = (eigenvectors(covariance, roots, len(strengths)) / deviations).astype(np.float64)
    offset = np.array([float(Fraction(int(s), n)) for s in rest]) if n else np.zeros(0)

    def project(column: pa.Array) -> np.ndarray:
        return (centred(column) - offset) @ weights

    def gram(column: pa.Array) -> np.ndarray:
        projected = project(column)
        return projected.T @ projected

    error = None
    if shares:
        covered = np.array(_summed(ready, gram, len(shares) ** 2, "double")).reshape(len(shares), -1) / n
        error = float(np.abs(covered - np.eye(len(shares))).max())
    exact = np.int64 if width * (2 * n * reach) ** 2 < 2**63 else object

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = centred(batch.column(1)).astype(exact) * n - rest.astype(exact)
            far = (away * away).sum(axis=1)
            yield pa.record_batch(
                [batch.column(0), pa.array([str(v) for v in far.tolist()], pa.string()), pa.array(list(project(batch.column(1))), pa.list_(pa.float64()))],
                ["vec_id", "deviation", "whitened"],
            )

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return ready.mapInArrow(transform, f"vec_id {kind}, deviation string, whitened array<double>").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").try_cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.lit(shares).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _characteristic_polynomial(spark, matrix: np.ndarray, trace: int) -> list[int]:
    """Exact coefficients of a covariance matrix's polynomial, the constant first; a Spark task for some primes each."""
    size = len(matrix)
    primes = primes_beyond(2 * (2 + trace // size) ** size)  # twice the largest sum of products of roots

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            yield pa.record_batch([batch.column(0), pa.array([polynomial_modulo(matrix, p) for p in own], pa.list_(pa.int64()))], ["p", "residues"])

    table = spark.createDataFrame([(p,) for p in primes], "p long").repartition("p")
    return lifted(dict(map(tuple, table.mapInArrow(solve, "p long, residues array<long>").collect())))

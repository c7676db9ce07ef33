"""Whitening of embeddings through Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X of all vectors are never multiplied into a covariance matrix.
Each step multiplies them by a direction v, and their transpose by the result u.
Both happen in one pass over blocks of rows, since a row's part of u is all that
its block needs. Each new u and v is made orthogonal to all earlier ones. A u is
as long as the table, so it stays there implicitly: u = X a, with one short
vector a per step. What comes out is a bidiagonal matrix no larger than the
number of dimensions, whose singular value decomposition gives the components and
their deviations.

A task returns a few numbers per dimension to the driver, however many rows it has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.scratch import Scratch

SCALE, SHIFT, COMPONENTS = 64, 1_000_000, 32
_BLOCK = 4096
_EXACT = 2.0**53
_OUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")


def whole_vectors(vectors: DataFrame, scale: int = SCALE, shift: int = SHIFT) -> DataFrame:
    """vec_id and floor(scale * x) + shift of each component, as doubles that hold whole numbers.

    Left out are null and empty vectors, those with a null, non-finite or huge
    (2**53 or more after scaling) component, and those whose length is not the
    most common one (of equally common ones, the largest).
    """
    fine = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _EXACT - abs(shift), F.lit(False)) & ~F.isnan(x))
    kept = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & fine)
    common = kept.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return kept.where(F.size("embedding") == (common["size"] if common else 0)).select(
        "vec_id", F.transform("embedding", lambda x: (F.floor(x.cast("double") * scale) + shift).cast("double")).alias("x"))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), _BLOCK):
            part = batch.slice(at, _BLOCK)
            ids = part.column(0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([ids.fill_null(0).to_numpy(zero_copy_only=False).tobytes()]), pa.array([ids.is_null().to_numpy(zero_copy_only=False).tobytes()]),
                 pa.array([part.column(1).flatten().to_numpy(zero_copy_only=False).tobytes()])], ["ids", "no_id", "x"])


@dataclass
class Centre:
    """How many rows there are, and the exact sum of each dimension."""

    n: int
    sums: list[int]

    def scaled(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """x less the whole part of the mean, and the rest of the mean as numerators over n."""
        whole = np.array([s // self.n for s in self.sums], np.float64)
        return x - whole, np.array([s % self.n for s in self.sums], np.float64)

    def centred(self, x: np.ndarray) -> np.ndarray:
        near, rest = self.scaled(x)
        return near - rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """The sum over dimensions of (n x - sum)**2, exactly; null beyond 64 bits."""
        near, rest = self.scaled(x)
        size = ((self.n * near - rest) ** 2).sum(1)
        exact = ((self.n * near.astype(np.int64) - rest.astype(np.int64)) ** 2).sum(1) if size.max(initial=0) < 2.0**62 else None
        if exact is not None:
            return exact.tolist()
        slow = [sum((self.n * int(a) - int(b)) ** 2 for a, b in zip(row, rest, strict=True)) for row in near]
        return [v if v < 2**63 else None for v in slow]


def _rows(block: bytes, dim: int) -> np.ndarray:
    return np.frombuffer(block, np.float64).reshape(-1, dim)


class Blocks:
    """Rows of equal length, stored in blocks of a few thousand."""

    def __init__(self, table: DataFrame, dim: int):
        self.table, self.dim = table, dim

    def total(self, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of ``part(rows)``: added up in each task, then over the tasks."""
        dim = self.dim

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for x in batch.column("x"):
                    now = part(_rows(x.as_py(), dim))
                    total = now if total is None else total + now
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([np.ascontiguousarray(total, np.float64).tobytes()])], ["part"])

        parts = self.table.select("x").mapInArrow(add, "part binary").collect()
        return np.sum([np.frombuffer(p["part"], np.float64) for p in parts], axis=0)


def _orthogonal(v: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """v without its parts along the rows of ``earlier``; the second pass removes what rounding left."""
    for _ in range(2):
        v = v - earlier.T @ (earlier @ v)
    return v


def bidiagonalise(blocks: Blocks, centre: Centre, wanted: int, tolerance: float = 1e-14) -> tuple[np.ndarray, np.ndarray]:
    """Components (rows, unit length) and singular values of the centred rows, largest first.

    Stops once ``wanted`` of them no longer change, at the latest after as many
    steps as there are dimensions, when all are exact. Where a direction leads
    nowhere new, as with repeated singular values, a fresh one goes on.
    """
    dim, random = blocks.dim, np.random.default_rng(7)
    directions, coefficients, images = np.zeros((0, dim)), np.zeros((0, dim)), np.zeros((0, dim))
    alphas: list[float] = []
    betas: list[float] = []
    v = random.standard_normal(dim)
    v /= np.linalg.norm(v)
    while True:
        directions = np.vstack([directions, v])
        # u = X v - beta * (the u before) = X a
        a = v - betas[-1] * coefficients[-1] if betas else v
        for _ in range(2):
            earlier = coefficients

            def products(x: np.ndarray, a: np.ndarray = a, earlier: np.ndarray = earlier) -> np.ndarray:
                x = centre.centred(x)
                u = x @ a
                return np.concatenate([x.T @ u, (x @ earlier.T).T @ u, [u @ u]])

            both = blocks.total(products)
            image, along, square = both[:dim], both[dim:-1], both[-1]
            a, image = a - along @ coefficients, image - along @ images
            # Only where much was taken away does rounding call for another pass.
            if along @ along <= 1e-20 * square:
                break
        alpha = float(np.sqrt(max(square - along @ along, 0.0)))
        largest = max([alpha, *alphas])
        if alpha <= 1e-13 * largest or alpha == 0:
            alpha, a, image = 0.0, np.zeros(dim), np.zeros(dim)
        else:
            a, image = a / alpha, image / alpha
        alphas.append(alpha)
        coefficients, images = np.vstack([coefficients, a]), np.vstack([images, image])
        left, values, right = np.linalg.svd(np.diag(alphas) + np.diag(betas, 1))
        if len(alphas) == dim:
            break
        v = _orthogonal(image, directions)
        beta = float(np.linalg.norm(v))
        if beta <= 1e-13 * largest:
            beta, v = 0.0, _orthogonal(random.standard_normal(dim), directions)
        elif len(values) >= wanted and (beta * np.abs(left[-1, :wanted]) <= tolerance * values[0]).all():
            break
        betas.append(beta)
        v = v / np.linalg.norm(v)
    return right @ directions, values


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Each vector along the ``components`` widest directions of all vectors, in units of their deviation.

    ``vectors`` has vec_id and x (whole numbers, all of one length; repeated rows
    each count). Per vector and component: vec_id, component (from 1), n (vectors),
    deviation (the vector's exact squared distance from the mean, times n**2),
    whitened, explained (the component's share of the variance) and
    identity_error (how far the covariance of all whitened rows is from the
    identity, at most). Directions without variance are left out, so equal vectors
    give no rows.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession)
    table = scratch.keep(vectors.select(F.col("vec_id").cast("bigint"), "x").mapInArrow(_packed, "ids binary, no_id binary, x binary"), "vectors")
    first = table.select((F.octet_length("x") / F.octet_length("no_id") / 8).cast("int").alias("dim")).first()
    if first is None:
        return spark.createDataFrame([], _OUT)
    blocks = Blocks(table, first["dim"])
    # Sums stay exact: a block's sums are split into a high and a low part of 26 bits.
    parts = blocks.total(lambda x: np.concatenate([[len(x)], np.floor_divide(x, 2.0**26).sum(0), np.mod(x, 2.0**26).sum(0)]))
    high, low = parts[1 : 1 + blocks.dim], parts[1 + blocks.dim :]
    centre = Centre(int(parts[0]), [int(a) * 2**26 + int(b) for a, b in zip(high, low, strict=True)])
    variance = blocks.total(lambda x: np.array([(centre.centred(x) ** 2).sum()]))[0]
    axes, values = bidiagonalise(blocks, centre, components)
    some = min(components, int((values > 1e-12 * values[0]).sum()))
    if not some or not variance:
        return spark.createDataFrame([], _OUT)
    explained = values[:some] ** 2 / variance
    turn = (axes[:some] / values[:some, None] * np.sqrt(centre.n)).T

    def spread(x: np.ndarray) -> np.ndarray:
        w = centre.centred(x) @ turn
        return np.concatenate([w.sum(0), (w.T @ w).ravel()])

    moments = blocks.total(spread) / centre.n
    mean, second = moments[:some], moments[some:].reshape(some, some)
    error = float(np.abs(second - np.outer(mean, mean) - np.eye(some)).max())

    dim = blocks.dim

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                x = _rows(block["x"], dim)
                ids = pa.array(np.repeat(np.frombuffer(block["ids"], np.int64), some), mask=np.repeat(np.frombuffer(block["no_id"], bool), some))
                deviations = pa.array(centre.deviations(x), pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), some)))
                columns = [ids, pa.array(np.tile(np.arange(1, some + 1, dtype=np.int32), len(x))), pa.array(np.full(len(x) * some, centre.n)), deviations,
                           pa.array((centre.centred(x) @ turn).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(x) * some, error))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return table.mapInArrow(project, _OUT)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their 32 widest directions."""
    return whiten(whole_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))

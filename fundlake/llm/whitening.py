"""Whiten embedding vectors: uncorrelated components of variance 1, largest variance first.

Centred rows are indexed and cut into the blocks of a distributed
``BlockMatrix``.  The transpose times the matrix gives the scatter, whose
eigenvectors are found on the driver, for it only has a row for each
dimension.  A second multiplication projects the rows.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.vectors import is_complete, whole_numbers

#: Rows of a block; with 64 dimensions it takes 4 MB.
BLOCK_ROWS = 1 << 13
#: Pairs of blocks that one task multiplies.
BLOCKS_A_TASK = 8
#: Eigenvalues below this share of the largest are rounding errors of zero.
LEAST_VARIANCE = 1e-12


def _numbered(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows with an ``index`` from 0 without gaps, and their number."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    placed = rows.withColumns({"part": F.spark_partition_id(), "place": place}).checkpoint()
    sizes = sorted((r["part"], r["count"]) for r in placed.groupBy("part").count().collect())
    ends = list(accumulate(size for _, size in sizes))
    firsts = rows.sparkSession.createDataFrame([(part, end - size) for (part, size), end in zip(sizes, ends)], "part int, first long")
    numbered = placed.join(F.broadcast(firsts), "part").withColumn("index", F.col("first") + F.col("place"))
    return numbered.drop("part", "place", "first"), ends[-1] if ends else 0


def _blocks(rows: DataFrame, n: int, means: np.ndarray) -> BlockMatrix:
    """The vectors x less their means, by index."""
    centre = F.array(*(F.lit(float(m)) for m in means))
    centred = rows.select("index", array_to_vector(F.zip_with("x", centre, lambda c, m: c - m)).alias("row"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "row"), n, len(means)).toBlockMatrix(BLOCK_ROWS, len(means))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix.

    Python's ``multiply`` would send all blocks to the one task that makes the
    result; the JVM method also takes the number of tasks that add up parts.
    """
    tasks = max(1, -(-matrix.numRowBlocks // BLOCKS_A_TASK))
    across = matrix.transpose()
    product = across._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, across.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, onto: np.ndarray) -> BlockMatrix:
    spark = matrix.blocks.context
    block = Matrices.dense(*onto.shape, onto.ravel(order="F").tolist())
    return matrix.multiply(BlockMatrix(spark.parallelize([((0, 0), block)], 1), *onto.shape))


def whiten_vectors(vectors: DataFrame, components: int = 16, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    Entries are multiplied by ``scale`` and rounded down.  Means and
    covariance are those of the ``n`` different vectors, so copies carry no
    weight.  Components count from 1 by falling variance; ``explained`` is
    their share of it.  ``deviation`` is the exact squared distance from the
    mean times n squared, a decimal.  ``identity_error`` is the largest
    difference of the whitened vectors' measured covariance from the identity.

    Missing vectors and those with a missing or infinite entry have no row,
    nor have those of another width than most.  Repeated rows come out each
    time.  Components without variance are left out, so a table of equal
    vectors gives no rows.
    """
    complete = vectors.where(is_complete(vector_column) & (F.size(vector_column) > 0))
    common = complete.groupBy(F.size(vector_column).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    id_type = vectors.schema[id_column].dataType.simpleString()
    none = vectors.sparkSession.createDataFrame([], f"id {id_type}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if common is None:
        return none
    width = common["width"]
    kept = complete.where(F.size(vector_column) == width).select(F.col(id_column).alias("id"), whole_numbers(vector_column, scale).alias("x"))

    fit, n = _numbered(kept.select("x").distinct())
    sums = [int(s) for s in fit.agg(*(F.sum(F.col("x")[i]) for i in range(width))).first()]
    means = np.array([s / n for s in sums])
    matrix = _blocks(fit, n, means)
    variances, axes = np.linalg.eigh(_scatter(matrix) / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    total = float(variances.sum())
    found = min(components, int(np.count_nonzero(variances > max(variances[0], 0) * LEAST_VARIANCE)))
    if not found:
        return none
    whitening = axes[:, :found] / np.sqrt(variances[:found])
    error = float(np.abs(_scatter(_projected(matrix, whitening)) / n - np.eye(found)).max())

    rows, n_rows = _numbered(kept)
    whitened = _projected(_blocks(rows, n_rows, means), whitening).toIndexedRowMatrix()
    by_index = callMLlibFunc("getIndexedRows", whitened._java_matrix_wrapper._java_model)

    exact = "decimal(38,0)"
    squares = F.aggregate("x", F.lit(0).cast("long"), lambda s, c: s + c.cast("long") * c)
    with_sums = F.aggregate(F.zip_with("x", F.array(*(F.lit(s).cast("long") for s in sums)), lambda c, s: c.cast(exact) * s), F.lit(0).cast(exact), lambda s, c: (s + c).cast(exact))
    n_exact, rest = F.lit(n).cast(exact), F.lit(str(sum(s * s for s in sums))).cast(exact)
    deviation = (n_exact * n_exact * squares.cast(exact) - F.lit(2).cast(exact) * n_exact * with_sums + rest).cast(exact)
    joined = rows.select("id", "index", deviation.alias("deviation")).join(by_index.select("index", vector_to_array("vector").alias("values")), "index")
    exploded = joined.select("id", "deviation", F.posexplode("values").alias("at", "whitened"))
    shares = F.array(*(F.lit(float(v / total)) for v in variances[:found]))
    return exploded.select("id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened", shares[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))

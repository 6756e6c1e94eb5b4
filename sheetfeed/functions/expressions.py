"""Small helpers for building expressions over cell arrays."""

import json
from collections.abc import Callable, Hashable, Mapping
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

Built = TypeVar("Built")


def reusable(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions that ``build`` creates from specs, per SparkContext.

    Building the cleaning rules takes thousands of JVM calls, which every job and every
    streaming trigger would otherwise repeat.
    """

    @lru_cache(maxsize=64)
    def cached_build(_spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def collection_literal(value: object, data_type: str) -> Column:
    """Build an array or map literal in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def case_when(
    column: Column, cases: Mapping[str | int, Column], default: Column
) -> Column:
    """Build ``CASE column WHEN key THEN value ... ELSE default END``."""
    result = F.when(F.lit(False), default)
    for key, value in cases.items():
        result = result.when(column == key, value)
    return result.otherwise(default)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions in array lambdas, where the cleaning rules run.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def select_cells(cells: Column, positions: Column) -> Column:
    """Return the cells at zero-based ``positions``; null for a null or out-of-bounds position."""
    return F.transform(positions, lambda position: F.get(cells, position))


def resize_array(cells: Column, width: Column) -> Column:
    """Truncate or null-pad ``cells`` to exactly ``width`` elements."""
    padding = F.array_repeat(F.lit(None).cast("string"), width - F.size(cells))
    return F.slice(F.concat(cells, padding), 1, width)


def sha256_digest(value: Column) -> Column:
    """Return the hex SHA-256 of an array or struct. Null and ``''`` elements hash differently."""
    return F.sha2(F.to_json(value), 256)


def set_digest(member_digest: Column) -> Column:
    """Aggregate the digests of a set's distinct members into a fingerprint of the set.

    XORs 240 bits of each digest, so it is order-independent and supports map-side aggregation.
    """
    words = [
        F.conv(F.substring(member_digest, 1 + 15 * i, 15), 16, 10) for i in range(4)
    ]
    return F.array(*[F.bit_xor(word.cast("bigint")) for word in words])

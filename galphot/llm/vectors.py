"""Tables of vectors with whole-number components, for exact sums and products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galphot.llm.components import stored

#: Larger components, of either sign, count as this, so that products of whole vectors fit in 64 bits.
LARGEST = 1 << 24


def whole_vectors(rows: DataFrame, vector: str, scale: int, *others: Column) -> tuple[DataFrame, int]:
    """(`others`, x) per row with a usable vector, stored, and the number of components.

    x has floor(scale * component). A vector that is NULL or empty, holds a NULL or
    non-finite component, or has fewer components than the longest, takes no part.
    """
    v = F.col(f"`{vector}`")
    finite = F.forall(v, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    x = F.transform(v, lambda c: F.greatest(F.least(F.floor(c.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    found = stored(rows.filter(v.isNotNull() & (F.size(v) > 0)).filter(finite).select(*others, x.alias("x")), "vectors")
    size = found.agg(F.max(F.size("x"))).first()[0] or 0
    return found.filter(F.size("x") == size), size


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """An Arrow column of lists with `size` numbers each, as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)

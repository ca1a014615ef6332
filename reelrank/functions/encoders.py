"""Lexical text vectors by signed feature hashing.

The vectors measure shared words, not meaning, and need no model files.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VECTOR_SIZE = 384
WORD = r"[\p{L}\p{N}_]+"


def lexical_vector(text: Column, size: int = VECTOR_SIZE) -> Column:
    """Unit-length ``array<float>``: each word adds 1 or -1 to the slot that its hash picks.

    A text without words, or a null text, gives zeros.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), 0)
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    slots = F.transform(hashes, lambda h: F.when(h < 0, -1 - F.pmod(h, F.lit(size))).otherwise(F.pmod(h, F.lit(size))))
    sums = F.transform(
        F.sequence(F.lit(0), F.lit(size - 1)),
        lambda i: F.size(F.filter(slots, lambda s: s == i)) - F.size(F.filter(slots, lambda s: s == -1 - i)),
    )
    # One-element arrays make Spark evaluate the sums and the norm once per text.
    scaled = F.transform(
        F.array(sums),
        lambda v: F.transform(
            F.array(F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))),
            lambda norm: F.transform(v, lambda x: F.coalesce(F.try_divide(x.cast("double"), norm), F.lit(0.0)).cast("float")),
        ),
    )
    return scaled[0][0]

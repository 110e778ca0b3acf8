"""Column expressions for embedding vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null, empty or all zeros, and has no null, NaN or infinite components."""
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def binary_quantize(vector: Column) -> Column:
    """Quantize to one bit per component (1 if positive), most significant bit first. Invalid vectors return null."""

    def encode_nibble(index: Column) -> Column:
        bits = [
            F.when(F.get(vector, 4 * index + bit) > 0, 8 >> bit).otherwise(0)
            for bit in range(4)
        ]
        return F.hex(sum(bits))

    hex_digits = F.transform(
        F.sequence(F.lit(0), 2 * F.ceil(F.size(vector) / 8).cast("int") - 1),
        encode_nibble,
    )
    return F.when(is_valid_vector(vector), F.unhex(F.array_join(hex_digits, "")))

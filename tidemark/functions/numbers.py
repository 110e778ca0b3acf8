"""Column expressions for monetary totals and human-readable byte sizes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal precision, including the two fractional digits, of totals in business reports and audits.
REPORT_PRECISION = 14
AUDIT_PRECISION = 20

# Size units in powers of 1024, and the threshold for switching to the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB")
SIZE_UNIT_LIMIT = 10240


def to_money(total: Column | str, precision: int = REPORT_PRECISION) -> Column:
    """Cast a total to ``decimal(precision, 2)``, failing on overflow regardless of ANSI mode."""
    total = F.col(total) if isinstance(total, str) else total
    overflow_error = F.raise_error(f"a total does not fit decimal({precision},2)")
    return F.when(F.abs(total) >= 10 ** (precision - 2), overflow_error).otherwise(
        total.cast(f"decimal({precision},2)")
    )


def to_money_or_zero(total: Column | str) -> Column:
    """Cast a total to a decimal with audit precision, treating null (such as an empty sum) as 0."""
    return to_money(F.coalesce(total, F.lit(0)), AUDIT_PRECISION)


def format_size(size_bytes: Column) -> Column:
    """Format a byte count as a string such as ``9731 kB`` or ``23 MB``, rounded half up."""
    candidates = []
    for power, unit in enumerate(SIZE_UNITS):
        unit_bytes = 1024**power
        rounded_size = F.call_function(
            "div", size_bytes + unit_bytes // 2, F.lit(unit_bytes)
        )
        formatted = F.concat(rounded_size.cast("string"), F.lit(f" {unit}"))
        candidates.append(
            formatted
            if unit == SIZE_UNITS[-1]
            else F.when(rounded_size < SIZE_UNIT_LIMIT, formatted)
        )
    return F.coalesce(*candidates)

"""Column expressions. All run inside whole-stage codegen; none is a Python UDF."""

from strainline.functions.parsing import (
    coerce_date,
    coerce_number,
    fits_value,
    quantize,
    valid_date,
    valid_number,
)
from strainline.functions.periods import reporting_quarter, reporting_year

__all__ = [
    "coerce_date",
    "coerce_number",
    "fits_value",
    "quantize",
    "reporting_quarter",
    "reporting_year",
    "valid_date",
    "valid_number",
]

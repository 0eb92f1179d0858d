"""Column expressions shared by the staging, cleaning and mart jobs.

Each function takes and returns a :class:`pyspark.sql.Column`, so it stays
inside whole-stage code generation; none of them runs Python per row.
"""

from carelake.functions.codes import code_to_string, pad_code, zero_fill, zip5
from carelake.functions.providers import provider_name, provider_type
from carelake.functions.measures import load_timestamp, percentage

__all__ = [
    "code_to_string", "pad_code", "zero_fill", "zip5",
    "provider_name", "provider_type", "load_timestamp", "percentage",
]

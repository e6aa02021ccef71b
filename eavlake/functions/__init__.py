"""Column expressions shared by the operators (no UDFs: all JVM-side)."""

from eavlake.functions.columns import with_computed
from eavlake.functions.numbers import beyond_float32, js_number_text, narrow_float32, to_decimal
from eavlake.functions.timestamps import format_rfc3339_millis, is_rfc3339, key_instant, parse_rfc3339

__all__ = [
    "beyond_float32", "format_rfc3339_millis", "is_rfc3339", "js_number_text", "key_instant",
    "with_computed", "narrow_float32", "parse_rfc3339", "to_decimal",
]

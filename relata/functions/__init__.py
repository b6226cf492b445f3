"""Column-level helpers. All are built-in Spark expressions (JVM side, inside
whole-stage codegen); none is a Python UDF."""

from relata.functions.text import full_name
from relata.functions.numeric import exact_avg, round_half_up, guarded_ratio
from relata.functions.dates import completed_years, calendar_day
from relata.functions.json import json_array_items, json_decimal, json_text, json_object_fields

__all__ = [
    "full_name", "exact_avg", "round_half_up",
    "guarded_ratio", "completed_years", "calendar_day", "json_array_items",
    "json_decimal", "json_text", "json_object_fields",
]

from relata.functions.money import (convert, latest_rates, rates_from, rates_into,
                                    register_functions, with_rate)

__all__ += ["convert", "latest_rates", "rates_from", "rates_into", "register_functions", "with_rate"]

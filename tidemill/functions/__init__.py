"""``Column`` builders. All of them are native Spark expressions, so they stay
inside whole-stage code generation and run on the executors."""

from tidemill.functions.keys import surrogate_key
from tidemill.functions.money import discounted_amount
from tidemill.functions.time import as_date, local_time, run_stamp
from tidemill.functions.units import kelvin_to_fahrenheit

__all__ = [
    "surrogate_key",
    "discounted_amount",
    "as_date",
    "local_time",
    "run_stamp",
    "kelvin_to_fahrenheit",
]

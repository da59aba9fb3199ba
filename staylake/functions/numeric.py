"""Literals, rounding, deterministic random values and confidence intervals."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

DEFAULT_SEED = 17

# The 0.975 quantiles of the standard normal distribution, and of Student's t for 1 to 29 degrees
# of freedom.
NORMAL_975 = 1.959963985
STUDENT_T_975 = (
    12.706204736,
    4.302652730,
    3.182446305,
    2.776445105,
    2.570581836,
    2.446911851,
    2.364624252,
    2.306004135,
    2.262157163,
    2.228138852,
    2.200985160,
    2.178812830,
    2.160368656,
    2.144786688,
    2.131449546,
    2.119905299,
    2.109815578,
    2.100922040,
    2.093024054,
    2.085963447,
    2.079613845,
    2.073873068,
    2.068657610,
    2.063898562,
    2.059538553,
    2.055529439,
    2.051830516,
    2.048407142,
    2.045229642,
)


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a literal from a Python list or dict in a single call, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def round_half_even(value: Column, places: int = 0) -> Column:
    """Round half to even at ``places`` decimal places using double-precision arithmetic.

    Unlike ``bround``, which uses the decimal representation, this rounds 1.015 to 1.01.
    """
    scale = 10.0**places
    return F.rint(value * scale) / scale if places else F.rint(value)


def uniform_draw(salt: str, seed: int, *key_cols: Column | str) -> Column:
    """Hash the arguments to a uniform pseudorandom value in [0, 1).

    The result is deterministic across reruns, retries and partitionings. Different salts produce
    independent values, even with the same seed and key.
    """
    hashed = F.xxhash64(F.lit(f"{salt}:{seed}"), *key_cols)
    return F.shiftrightunsigned(hashed, 11) / float(1 << 53)


def margin_of_error(stddev: Column, n: Column) -> Column:
    """Return the 95% margin of error of a mean, using Student's t for n <= 30 and z otherwise."""
    t_critical = F.get(
        collection_literal(STUDENT_T_975, "array<double>"), (n - 2).try_cast("int")
    )
    critical_value = F.when(n > 30, NORMAL_975).otherwise(t_critical)
    return F.coalesce(critical_value * stddev / F.sqrt(n), F.lit(0.0))

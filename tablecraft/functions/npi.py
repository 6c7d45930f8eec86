"""National provider identifiers: ten digits, the last of which is a check digit.

Both functions are vectorised: they take and return whole batches of a column or of records.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

#: What the prefix '80840' of every identifier adds to the sum that the check digit completes.
PREFIX_SUM = 24


def check_digits(first_nine: pd.Series) -> pd.Series:
    """The check digit for the first nine digits of each identifier; missing unless it starts with nine digits 0-9.

    From the right, every second digit counts double, less 9 above 9; the check digit makes the sum a multiple of 10.
    """
    text = first_nine.fillna("").str.slice(0, 9)
    fits = text.str.fullmatch("[0-9]{9}").to_numpy(dtype=bool)
    digits = np.frombuffer("".join(text[fits]).encode(), dtype=np.uint8).reshape(-1, 9).astype(int) - ord("0")
    doubled = 2 * digits[:, ::2]
    total = PREFIX_SUM + digits[:, 1::2].sum(axis=1) + np.where(doubled > 9, doubled - 9, doubled).sum(axis=1)
    found = pd.Series(pd.NA, index=first_nine.index, dtype="Int32")
    found[fits] = -total % 10
    return found


def check_records(providers: pd.DataFrame) -> pd.DataFrame:
    """The status and the expected check digit of provider records with an ``npi``."""
    npi = providers["npi"].fillna("").str.strip(" ")
    well_formed = npi.str.fullmatch("[0-9]{10}")
    expected = check_digits(npi.where(well_formed))
    right = well_formed & (npi.str.slice(9) == expected.astype("string").fillna("-"))
    status = np.select([npi == "", ~well_formed, right], ["missing", "malformed", "valid"], "bad_check_digit")
    return pd.DataFrame({"npi_status": status, "expected_digit": expected})


def register(spark: SparkSession) -> None:
    """Offer both functions in SQL: ``npi_check_digit(npi)`` and ``check_npi(record)`` for records with an ``npi``."""
    spark.udf.register("npi_check_digit", F.pandas_udf(_digits, "int"))
    spark.udf.register("check_npi", F.pandas_udf(_records, "npi_status string, expected_digit int"))


def _digits(npi: pd.Series) -> pd.Series:
    return check_digits(npi)


def _records(providers: pd.DataFrame) -> pd.DataFrame:
    return check_records(providers)

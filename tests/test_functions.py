"""SQL functions and the CSV file reader."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal

from natalstar.functions import sql as S


def test_sql_functions(spark):
    S.register(spark)
    row = spark.sql(
        "SELECT is_leap(1900) a, is_leap(2000) b, is_leap(2016) c, gender_label('f') d, "
        "gender_label('M') e, age_int(28.5) f, age_int(29.5) g, weight_kg(3000.4999999999995) h, "
        "weight_kg(100000.0) i"
    ).first()
    assert (row.a, row.b, row.c) == (False, True, True)
    assert row.d is None and row.e == "Male"
    assert (row.f, row.g) == (28, 30)
    assert row.h == Decimal("3.001") and row.i is None

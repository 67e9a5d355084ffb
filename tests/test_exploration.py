"""Feature-table summaries and tests against reference SQL, NumPy and hand cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from martlake.plans import exploration_sql as sql
from martlake.schemas import NUMERIC_FEATURES


def test_upper_tails_match_known_values():
    from martlake.functions.distributions import chi2_sf, t_two_sided_p
    assert abs(chi2_sf(3.841458820694124, 1) - 0.05) < 1e-12 and abs(chi2_sf(18.307038053275146, 10) - 0.05) < 1e-12
    for dof in (6e7, 1e9):  # near the normal tail at -0.5
        assert abs(chi2_sf(dof - 0.5 * (2 * dof) ** 0.5, dof) - 0.69146) < 5e-5
    assert abs(t_two_sided_p(2.2281388519649385, 10) - 0.05) < 1e-9


def test_sample_ignores_the_last_digits_of_sums(spark):
    from martlake.operators.sampling import sample_n
    rows = [(f"p{i}", 0.1 * i) for i in range(500)]
    other = [(p, v + 1e-13) for p, v in reversed(rows)]
    picked = [{r.person for r in sample_n(spark.createDataFrame(x, "person string, spent double").repartition(n), 50).collect()} for n, x in ((3, rows), (13, other))]
    assert picked[0] == picked[1] and len(picked[0]) == 50

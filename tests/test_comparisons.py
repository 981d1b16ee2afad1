"""Comparisons of runs, tables and columns against pandas and hand-made cases."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from rankfeat.plans import jobs


def test_runs_are_compared_on_common_searches(spark, sf_tiny):
    got = jobs.compare_runs(spark, sf_tiny).toPandas().set_index(["segment", "run_a", "run_b"])
    ndcg = jobs.ndcg_at_k(spark, sf_tiny).toPandas().pivot(index="srch_id", columns="run_id", values="ndcg")
    log = pd.read_parquet(os.path.join(sf_tiny, "search_impressions.parquet"), columns=["srch_id", "random_bool"])
    mixed = log.groupby("srch_id").random_bool.max().reindex(ndcg.index) == 1
    parts = {"all": ndcg, "randomised": ndcg[mixed], "ordered": ndcg[~mixed]}
    assert len(got) == 3 * len(list(combinations(sorted(ndcg), 2)))
    for (segment, a, b), row in got.iterrows():
        both = parts[segment][[a, b]].dropna()
        gain = both[b] - both[a]
        assert row.searches == len(both) == row.better_a + row.better_b + row.ties
        assert row.better_b == (gain > 1e-9).sum()
        if len(both) > 1:
            np.testing.assert_allclose([row.mean_a, row.mean_b, row.mean_gain, row.std_error],
                                       [both[a].mean(), both[b].mean(), gain.mean(), gain.sem()], atol=1e-12)

"""Worker-neutral standard times against a dense least-squares fit."""

import numpy as np
import pytest

from loomline.plans.standard_times import neutral_times


def test_times_match_a_dense_fit(spark):
    rng = np.random.default_rng(5)
    # Two groups of operations that share no worker, and one operation with a worker of its own.
    links = [("a", 1), ("b", 1), ("b", 2), ("c", 2), ("c", 3), ("a", 3), ("d", 3), ("x", 8), ("y", 8), ("y", 9), ("z", 7)]
    logs = [(op, w, float(np.exp(rng.normal()))) for op, w in links for _ in range(rng.integers(1, 5))]
    got = {r.codiceoperazione_code: r for r in neutral_times(spark.createDataFrame(logs, "operation string, worker long, minutes double")).collect()}
    assert len(got) == 7
    for group in ("abcd", "xy", "z"):
        rows = [r for r in logs if r[0] in group]
        workers = sorted({w for _, w, _ in rows})
        design = np.array([[op == o for o in group] + [w == v for v in workers] for op, w, _ in rows], float)
        logs_of = np.log([m for _, _, m in rows])
        fit = np.linalg.lstsq(design, logs_of, rcond=None)[0]
        levels = fit[: len(group)] + (design[:, len(group) :] @ fit[len(group) :]).mean()
        for op, level in zip(group, levels):
            mine = [(w, m) for o, w, m in rows if o == op]
            assert (got[op].n_logs, got[op].n_workers, got[op].comparable_group) == (len(mine), len({w for w, _ in mine}), group[0])
            assert got[op].neutral_minutes == pytest.approx(np.exp(level), rel=1e-7)
            assert got[op].plain_minutes == pytest.approx(np.exp(np.mean(np.log([m for _, m in mine]))))


def test_no_logs_give_no_times(spark):
    assert neutral_times(spark.createDataFrame([], "operation string, worker long, minutes double")).isEmpty()

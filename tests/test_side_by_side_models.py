"""Boosted trees fitted side by side, and the jobs that validate, tune and renew classifiers with them."""

import numpy as np
import pyarrow as pa
import pytest
from payrisk.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from payrisk.operators.model import BoostParams
from payrisk.plans import retraining
from payrisk.sources.tables import load_payments


def _inputs(n, seed):
    """Made-up model inputs whose label follows one number and one category, with nulls."""
    rng = np.random.default_rng(seed)
    table = {c: rng.normal(size=n) for c in NUMERIC_FEATURES}
    table |= {c: rng.choice(["a", "b", "c"], n) for c in CATEGORICAL_FEATURES}
    label = ((table["ltv"] > 0.3) & (table["device"] == "b")).astype(np.int32)
    table = {k: pa.array(v, mask=rng.random(n) < 0.05 if k != "device" else None) for k, v in table.items()}
    return pa.table({**table, "label": label, "weight": np.ones(n)})


def _auc(score, label):
    order = np.argsort(np.argsort(score))[label == 1]
    return (order.mean() - (len(order) - 1) / 2) / (label == 0).sum()


def test_retraining_promotes_only_better_models_and_resumes(spark, data_root, scratch, monkeypatch):
    folder, registry, params = f"{data_root}/sf0.01", f"{scratch}/registry", BoostParams(rounds=15, learning_rate=0.1)
    times = ["2025-03-01 00:00:00", "2025-03-15 00:00:00", "2025-03-22 00:00:00"]
    save = retraining.save_trees

    def stop(*args):
        save(*args)
        raise InterruptedError

    run = lambda wanted: {str(r.run_at): r for r in retraining.retraining_run(spark, folder, wanted, params=params, registry=registry).collect()}
    first = run(times[:2])
    assert first[times[0]].candidate_auc is None and not first[times[0]].promoted and first[times[0]].train_rows == 0
    assert first[times[1]].promoted and first[times[1]].champion_ap is None
    champion = retraining.champion(spark, registry)
    with monkeypatch.context() as patch:
        patch.setattr(retraining, "save_trees", stop)
        with pytest.raises(InterruptedError):
            run(times)
    assert retraining.champion(spark, registry) == champion
    found = run(times)
    assert {t: found[t] for t in times[:2]} == first
    last = found[times[2]]
    payments = load_payments(spark, folder)
    assert last.train_rows == payments.where("adjusted_pmt_created_at < timestamp_ntz'2025-03-15'").count()
    assert last.promoted == (last.candidate_ap > last.champion_ap)
    assert (retraining.champion(spark, registry) != champion) == last.promoted

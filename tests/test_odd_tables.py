"""The SQL-stated models, checks and the launch batch on tables with NULLs,
repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from marketlens.operators import lift
from marketlens.plans.models import ExportModels
from tests.helpers import assert_matches_sql, lift_per_launch
from tests.plain_models import AS_OF


@pytest.fixture(scope="module")
def models(spark, sf_odd):
    return ExportModels(spark, sf_odd, as_of=AS_OF)


@pytest.mark.parametrize(
    "name", ["stg_events", "stg_sessions", "stg_purchases", "stg_traffic_touches"]
)
def test_staging_models(models, sf_odd, name):
    assert_matches_sql(models.models[name], sf_odd, name)


def test_launch_batch_matches_one_regression_per_launch(models):
    calendar_rows = [tuple(r[c] for c in lift.LAUNCH_COLUMNS) for r in models.launch_calendar.collect()]
    got = {
        (r.launch_id, r.variable): tuple(r)[2:]
        for r in lift.did_launch_batch(models.clean, models.launch_calendar).collect()
    }
    expected = lift_per_launch(models.clean, calendar_rows)
    assert set(got) == set(expected)
    for key, want in expected.items():
        for a, b in zip(got[key], want):
            assert (a is None and b is None) or a == pytest.approx(b, rel=1e-9, abs=1e-9), key

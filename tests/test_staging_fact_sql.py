"""Staging models and the campaign fact against the DuckDB reference SQL."""

from __future__ import annotations

import pytest
from marketlens.plans.models import ExportModels
from tests.helpers import assert_matches_sql
from tests.plain_models import AS_OF


@pytest.fixture(scope="module")
def pipe(spark, sf_medium):
    return ExportModels(spark, sf_medium, as_of=AS_OF)


@pytest.mark.parametrize(
    "name", ["stg_events", "stg_sessions", "stg_purchases", "stg_traffic_touches"]
)
def test_staging_models(pipe, sf_medium, name):
    assert_matches_sql(pipe.models[name], sf_medium, name)

"""Lineage traversal gives the same result whether or not the graph is small enough to broadcast."""

from __future__ import annotations

import pytest

from martwright.operators.joins import BROADCAST_LIMIT_SETTING
from martwright.operators.lineage import ModelGraph
from martwright.session import session_settings
from tests.helpers import multiset


@pytest.mark.parametrize(
    "limit", ["1000", "-1"], ids=["last walks broadcast", "all salted"]
)
def test_high_fan_in_model_propagates_all_sources(spark, frame, limit):
    sources = range(100, 2_100)
    refs = (
        [(1, source) for source in sources]
        + [(2, 1)]
        + [(n + 1, n) for n in range(10, 16)]
    )
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lineage_df = ModelGraph(
            frame(refs, "model_id bigint, parent_id bigint")
        ).sources_by_model()
    hub_lineage = [(model, source, model) for model in (1, 2) for source in sources]
    assert multiset(lineage_df) == multiset(
        hub_lineage + [(n, 10, n - 10) for n in range(11, 17)]
    )

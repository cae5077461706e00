"""Merging sightings into properties moves each state of a URL once."""

from __future__ import annotations

import re

from estatelens.operators.properties import consolidate_properties
from estatelens.sources.tables import raw_listings


def test_states_are_not_folded_before_they_are_shuffled(spark, sf0001):
    merged = consolidate_properties(raw_listings(spark, sf0001))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(url_key#\d+, ", plan)
    assert not re.search(r"hashpartitioning\(property_key#\d+, url_key#\d+, ", plan)

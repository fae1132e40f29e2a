"""Chains of role assumptions, on a made-up table of grants."""

from trailscope.jobs import _written
from trailscope.plans import credentials


def test_chains_lead_to_their_first_caller(spark):
    rows = [(f"k{i}", f"caller{i}", f"k{i - 1}" if i else "user-key") for i in range(11)]
    rows += [("a", "x", "b"), ("b", "y", "a"), ("c", "z", "a"), ("own", "w", "own"), ("alone", None, None)]
    granted = spark.createDataFrame(rows, "issued_key string, caller string, parent string")
    found = {r.issued_key: (r.origin, r.hops) for r in credentials.origins(granted, _written).collect()}
    assert found == {f"k{i}": ("caller0", i + 1) for i in range(11)} | {"alone": (None, 1)}

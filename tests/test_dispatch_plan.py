"""The dispatch plan against taking the best pair again and again."""

import os
import random

import pytest
from haulmark.plans import dispatch
from tests.compare import duck
from tests.conftest import data_dir

CARRIERS = "carrier_id long, equipment_type string, home_latitude double, home_longitude double, status string"
LOADS = (
    "load_id string, broker_id long, status string, score double, equipment_required string, "
    "origin_latitude double, origin_longitude double, total_rate double"
)


def best_first(pairs):
    carriers, loads, plan = set(), set(), set()
    for carrier, load in pairs:
        if carrier not in carriers and load not in loads:
            carriers.add(carrier)
            loads.add(load)
            plan.add((carrier, load))
    return plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_plan_takes_the_best_pairs_first(spark, name):
    root = os.path.join(data_dir(), name)
    expected = best_first(duck(root).execute(dispatch.SUITABLE_PAIRS_SQL).fetchall())
    rows = dispatch.dispatch_plan(spark, root).collect()
    assert len(rows) == len(expected) and {(r.carrier_id, r.load_id) for r in rows} == expected

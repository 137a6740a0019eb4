"""Submit independent Spark actions from the driver at the same time.

Independent writes of one logical step (for example a quarantine table and
the accepted rows of the same micro-batch) are separate Spark jobs; issuing
them from parallel driver threads lets the scheduler run their tasks side by
side instead of one job after the other.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_all(*actions: Callable[[], object]) -> list[object]:
    """Run the actions concurrently; return their results in order, re-raising errors."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]

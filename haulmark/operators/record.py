"""The golden record as stored tables that follow changes of their inputs.

Beside the record itself, a store keeps what the record is made of in a form
that changes can be added to: invoice counts and sums per broker and lane,
distinct origins of loads, and the latest weather per city. A change rebuilds
the rows of the brokers that it concerns and no others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmark.config import DEFAULT, RiskRules
from haulmark.operators.geo import cell_density, origin_cells
from haulmark.operators.golden import assemble_golden
from haulmark.operators.invoices import InvoiceState, invoice_state, merge_state, profile_from_state, without
from haulmark.operators.weather import LATEST_COLUMNS, latest_weather
from haulmark.sources.buckets import Change
from haulmark.sources.concurrent import run_all

GOLDEN, PAYMENTS, ORIGINS, WEATHER = "golden", "payments", "origins", "weather"


def build_record(
    change: Change, brokers: DataFrame, invoices: DataFrame, loads: DataFrame, weather: DataFrame, rules: RiskRules = DEFAULT.risk
) -> None:
    """Start the record and its parts from whole tables."""
    run_all(
        lambda: change.create(PAYMENTS, "broker_id", invoice_state(invoices, rules).cells),
        lambda: change.create(ORIGINS, "broker_id", origin_cells(loads).distinct()),
        lambda: change.create(WEATHER, "city_name", latest_weather(weather)),
    )
    parts = profile_from_state(InvoiceState(change.read(PAYMENTS))), cell_density(change.read(ORIGINS)), change.read(WEATHER)
    change.create(GOLDEN, "broker_id", assemble_golden(brokers, *parts, rules))


def change_record(
    change: Change,
    brokers: DataFrame,
    added: DataFrame,
    removed: DataFrame | None = None,
    loads: DataFrame | None = None,
    weather: DataFrame | None = None,
    rules: RiskRules = DEFAULT.risk,
) -> None:
    """Bring the record up to date with invoices added and removed, new loads and new weather.

    Loads and weather rows that arrive again change nothing. Each part reads
    and writes the buckets of its own changes only; new weather also scans the
    record's brokers for those that start from a city whose weather changed.
    """
    touched = [_change_payments(change, added, removed, rules)]
    if loads is not None:
        touched.append(_change_origins(change, loads))
    if weather is not None:
        touched.append(_change_weather(change, weather))
    names = reduce(DataFrame.unionAll, touched).distinct().persist()
    buckets = change.buckets_of(GOLDEN, names)
    if buckets:
        rows = assemble_golden(
            brokers.join(names, "broker_id", "left_semi"),
            profile_from_state(InvoiceState(change.read(PAYMENTS, buckets)).restrict(names)),
            cell_density(change.read(ORIGINS, buckets).join(names, "broker_id", "left_semi")),
            change.read(WEATHER),
            rules,
        )
        kept = change.read(GOLDEN, buckets).join(names, "broker_id", "left_anti")
        change.replace(GOLDEN, buckets, kept.unionByName(rows))
    names.unpersist()


def _change_payments(change: Change, added: DataFrame, removed: DataFrame | None, rules: RiskRules) -> DataFrame:
    """Add and take away invoices; return the brokers concerned."""
    both = added.select("broker_id") if removed is None else added.select("broker_id").unionAll(removed.select("broker_id"))
    names = both.where("broker_id is not null").distinct()
    buckets = change.buckets_of(PAYMENTS, names)
    if buckets:
        state = merge_state(InvoiceState(change.read(PAYMENTS, buckets)), invoice_state(added, rules))
        if removed is not None:
            state = without(state, invoice_state(removed, rules))
        change.replace(PAYMENTS, buckets, state.cells)
    return names


def _change_origins(change: Change, loads: DataFrame) -> DataFrame:
    """Add origins that a broker had no load from before; return the brokers concerned."""
    cells = origin_cells(loads).distinct()
    fresh = cells.join(change.read(ORIGINS, change.buckets_of(ORIGINS, cells)), cells.columns, "left_anti").persist()
    buckets = change.buckets_of(ORIGINS, fresh)
    change.replace(ORIGINS, buckets, change.read(ORIGINS, buckets).unionByName(fresh.hint("rebalance")))
    return fresh.select("broker_id")


def _change_weather(change: Change, weather: DataFrame) -> DataFrame:
    """Take later observations; return the brokers that mostly start from a city with a new one."""
    latest = latest_weather(weather)
    stored = change.read(WEATHER, change.buckets_of(WEATHER, latest))
    fresh = latest_weather(stored.unionByName(latest)).exceptAll(stored).select(*LATEST_COLUMNS).persist()
    buckets = change.buckets_of(WEATHER, fresh)
    kept = change.read(WEATHER, buckets).join(fresh, "city_name", "left_anti")
    change.replace(WEATHER, buckets, kept.unionByName(fresh.hint("rebalance")))
    city = F.split_part("primary_origin", F.lit(","), F.lit(1)).alias("city_name")
    return change.read(GOLDEN).select("broker_id", city).join(fresh, "city_name", "left_semi").select("broker_id")

"""Run the streaming monitors alongside a refresh, reading from the tables it maintains."""

from collections.abc import Collection
from contextlib import ExitStack
from datetime import timedelta

from axlewatch.fleet.rules import DEFAULT_BOUNDS, Bounds
from axlewatch.plans.flows import read_raw_stream
from axlewatch.plans.vehicle_history import VehicleUploads
from axlewatch.plans.warehouse import FleetWarehouse
from axlewatch.sources.landing import LandingArea
from axlewatch.storage.streams import QueryGroup
from axlewatch.streaming import windows
from axlewatch.streaming.alerts import AlertLeadUpMonitor, NotificationMonitor
from axlewatch.streaming.latest_state import LatestState
from axlewatch.streaming.validate_first import ValidateFirstFlow

MONITORS = (
    "trips",
    "offline_events",
    "depot_health",
    "message_quality",
    "latest_state",
    "notifications",
    "alert_lead_ups",
    "strict_cleaning",
)


def watch(
    warehouse: FleetWarehouse,
    landing: LandingArea,
    monitor_names: Collection[str] = MONITORS,
    bounds: Bounds = DEFAULT_BOUNDS,
    every: timedelta | None = None,
) -> QueryGroup:
    """Update the vehicle history, then start the monitors in ``monitor_names`` from their checkpoints.

    ``warehouse`` must have been refreshed at least once. If ``every`` is None, the returned queries process
    all available input and stop; otherwise they trigger at that interval until stopped.
    """
    if unknown_names := set(monitor_names) - set(MONITORS):
        raise ValueError(
            f"there is no monitor named {', '.join(sorted(unknown_names))}"
        )
    readings = warehouse.clean.read_stream()
    messages = read_raw_stream(warehouse)
    uploads = VehicleUploads(warehouse)
    load_vehicles = uploads.history.lines.read
    query_factories = {
        "trips": lambda: [windows.TRIPS.start(warehouse, readings, every=every)],
        "offline_events": lambda: [
            windows.OFFLINE_EVENTS.start(warehouse, readings, every=every)
        ],
        "depot_health": lambda: windows.start_depot_health(
            warehouse, load_vehicles, every
        ),
        "message_quality": lambda: [
            windows.MESSAGE_QUALITY.start(warehouse, messages, bounds, every=every)
        ],
        "latest_state": lambda: [LatestState(warehouse).start(readings, every)],
        "notifications": lambda: [
            NotificationMonitor(warehouse).start(load_vehicles, every)
        ],
        "alert_lead_ups": lambda: [
            AlertLeadUpMonitor(warehouse).start(load_vehicles, every)
        ],
        "strict_cleaning": lambda: ValidateFirstFlow(warehouse, bounds)
        .start(messages, every)
        .queries,
    }
    with ExitStack() as cleanup_stack:
        query_group = cleanup_stack.enter_context(
            QueryGroup(uploads.start(landing, every))
        )
        query_group.catch_up()
        for name in dict.fromkeys(monitor_names):
            query_group.queries += query_factories[name]()
        cleanup_stack.pop_all()
    return query_group


def reset_monitors(warehouse: FleetWarehouse) -> None:
    """Reset the monitor tables. Call this before a ``rebuild``, which makes the monitors reprocess every reading."""
    window_monitors = (
        windows.TRIPS,
        windows.OFFLINE_EVENTS,
        windows.DEPOT_HEALTH,
        windows.MESSAGE_QUALITY,
    )
    strict_flow = ValidateFirstFlow(warehouse)
    tables = [monitor.table(warehouse) for monitor in window_monitors]
    tables += [
        monitor_cls(warehouse).table
        for monitor_cls in (LatestState, NotificationMonitor, AlertLeadUpMonitor)
    ]
    tables += [
        NotificationMonitor(warehouse).last_sent,
        windows.depot_period_table(warehouse),
    ]
    for table in (*tables, strict_flow.clean, strict_flow.quarantine):
        table.start_over()

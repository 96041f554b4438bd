"""The per-sensor geofence step of the streaming job.

Runs inside ``groupBy('sensor_id').applyInPandasWithState``: Spark routes all
records of a sensor in a micro-batch to one call, with the sensor's state from
earlier batches: its newest ``KEPT_PINGS`` pings.  The step gives every new ping
the zone of the ping before it; events follow from that in Spark expressions.

A ping that arrives after newer ones of its sensor goes to its place among the
kept pings, and the ping after it is passed on again with the zones before it
then and now.  A redelivered copy finds itself there and is dropped.  A ping
older than all kept ones is passed on marked ``old``; the job places it by the
stored pings.  A call never holds more than about ``PIECE_ROWS`` new rows: a
sensor with more in one micro-batch is taken in pieces.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pandas as pd
from pyspark import cloudpickle

# The step runs in Python workers; shipping this module's code with the task
# means executors need no copy of the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PING_COLUMNS = ["seq", "part", "event_us", "zone"]
PLACED_SCHEMA = ("sensor_id string, seq bigint, part int, event_us bigint, zone string, "
                 "prev_zone string, known boolean, old_prev_zone string, old boolean, piece int")
STATE_SCHEMA = ("seq array<bigint>, part array<int>, event_us array<bigint>, zone array<string>, "
                "full boolean")
KEPT_PINGS = 100
PIECE_ROWS = 500_000

Ping = tuple[int, int, int, str | None]


def place_pings(pings: Iterable[Ping], kept: list[Ping], full: bool) -> tuple[list[tuple], list[Ping]]:
    """Place a sensor's new pings among the ``kept`` ones, which are in order.

    Returns a row for every new ping and for every kept one with another zone
    before it now: the ping, ``prev_zone``, whether it was ``known``, the zone
    before it until now, and whether it is ``old``.  Also returns all pings but
    the old ones in order.  ``full`` says that older pings were given up."""
    known = {ping[:2] for ping in kept}
    fresh, rows = {}, []
    for ping in pings:
        if full and ping[:2] < kept[0][:2]:
            rows.append((*ping, None, False, None, True))
        elif ping[:2] not in known:
            fresh[ping[:2]] = ping
    merged = sorted([*kept, *fresh.values()], key=itemgetter(0, 1))
    before = before_then = None
    for ping in merged:
        if ping[:2] in fresh:
            rows.append((*ping, before, False, None, False))
        else:
            if before != before_then:
                rows.append((*ping, before, True, before_then, False))
            before_then = ping[3]
        before = ping[3]
    return rows, merged


def pieces(pdfs: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The frames joined into pieces of at least ``rows`` rows (the last may be shorter)."""
    held, n = [], 0
    for pdf in pdfs:
        held.append(pdf)
        n += len(pdf)
        if n >= rows:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if n:
        yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]


def geofence_step(keep: int = KEPT_PINGS):
    """The ``applyInPandasWithState`` function (one sensor, one micro-batch)
    that keeps the newest ``keep`` pings of a sensor."""
    def step(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        kept, full = [], False
        if state.exists:
            *columns, full = state.get
            kept = list(zip(*columns))
        for number, piece in enumerate(pieces(pdfs, PIECE_ROWS)):
            zones = piece["zone"].astype(object).where(piece["zone"].notna(), None)
            pings = zip(piece["seq"].tolist(), piece["part"].tolist(), piece["event_us"].tolist(),
                        zones.tolist())
            rows, merged = place_pings(pings, kept, full)
            kept, full = merged[-keep:], full or len(merged) > keep
            state.update((*map(list, zip(*kept)), full))
            out = pd.DataFrame(rows, columns=[*PING_COLUMNS, "prev_zone", "known", "old_prev_zone",
                                              "old"])
            yield out.assign(sensor_id=key[0], piece=number)[
                ["sensor_id", *out.columns, "piece"]]
    return step

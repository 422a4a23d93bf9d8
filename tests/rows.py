"""Building small event tables by hand for tests.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tillroll import schemas

UTC = dt.timezone.utc


def event(**kw):
    """A landed-event row as a tuple in schema order; unspecified fields are null."""
    details = kw.pop("details", None)
    geo = kw.pop("geo", None)
    base = {
        "timestamp": "2026-03-10T10:00:00.000000Z", "level": "INFO",
        "service": "ecommerce-platform", "event_type": "purchase", "user_id": "user_1",
        "session_id": "sess_1", "product_id": "prod_00000001", "session_duration": 100,
        "device_type": "mobile", "landed_at": dt.datetime(2026, 3, 10, 10, 0, 5, tzinfo=UTC),
        "source_file": "landing/part-0.json",
    }
    base.update(kw)
    det = None
    if details is not None:
        det = tuple(details.get(f.name) for f in schemas.DETAILS.fields)
    g = None if geo is None else (geo[0], geo[1])
    row = []
    for f in schemas.LANDED_EVENT.fields:
        if f.name == "details":
            row.append(det)
        elif f.name == "geo_location":
            row.append(g)
        else:
            row.append(base.get(f.name))
    return tuple(row)


def items(*quantities, product="prod_00000001"):
    return [(product, q) for q in quantities]


def events_df(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDED_EVENT)

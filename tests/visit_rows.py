"""Visits rows for tests."""

import datetime as dt
from decimal import Decimal

from skymart.schemas import VISITS_SCHEMA


def make_visits(spark, rows):
    """Visits rows from short dicts; unspecified fields take empty defaults."""
    defaults = {
        "clientID": 1,
        "counterUserIDHash": 1,
        "date": dt.date(2024, 10, 1),
        "lastsignTrafficSource": "direct",
        "lastsignAdvEngine": "",
        "UTMMedium": "",
        "UTMSource": "",
        "UTMCampaign": "",
    }
    out = []
    for r in rows:
        full = {f.name: ([] if f.dataType.typeName() == "array" else None) for f in VISITS_SCHEMA.fields}
        full.update(defaults)
        full.update(r)
        for name in ("clientID", "counterUserIDHash", "visitID"):
            full[name] = Decimal(full[name])
        out.append(tuple(full[f.name] for f in VISITS_SCHEMA.fields))
    return spark.createDataFrame(out, VISITS_SCHEMA)

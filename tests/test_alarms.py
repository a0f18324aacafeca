"""Streamed alarms: the limits in force count, and restarts neither lose nor repeat an alarm."""

import os
import uuid

import pytest

from tests.bruteforce import replay
from wafermill.sources.landing import landing
from wafermill.streaming import alarms

ITEMS, READINGS = "item,specLow,specHigh,controlLow,controlHigh", "lot,wafer,x,y,measurement,value"
FILES = [  # made up for the tests
    ("dev", "test_data", [READINGS, "A,1,0,0,m,99"]),
    ("dev", "test_items", [ITEMS, "m,0,1,0,1", "m,0,10,2,8", "n,,,,5"]),
    ("dev", "test_data", [READINGS, "A,1,0,0,m,9", "A,1,1,0,m,11", "A,1,2,0,m,99", "A,1,2,0,m,5", "A,1,0,0,n,6", "A,1,0,0,k,6", "A,1,3,0,m,NaN"]),
    ("other", "test_data", [READINGS, "A,1,0,0,m,99"]),
    ("dev", "test_items", [ITEMS, "m,0,100,,"]),
    ("dev", "test_data", [READINGS, "A,1,0,0,m,9", "A,1,1,0,m,-1"]),
    ("nobody", "test_data", [READINGS, "A,1,0,0,m,999"]),
    ("dev", "test_data", [READINGS, "A,1,0,0,m,9", "A,1,1,0,m,-1"]),
]
WANT = [(102, "A", "1", 0, 0, "m", "within", "above"), (102, "A", "1", 0, 0, "n", "within", "above"), (102, "A", "1", 1, 0, "m", "above", "above"),
        (105, "A", "1", 1, 0, "m", "below", "within"), (107, "A", "1", 1, 0, "m", "below", "within")]


def _got(df):
    return sorted((r["load_id"], r["lot"], r["wafer"], r["x"], r["y"], r["measurement"], r["hard_status"], r["soft_status"]) for r in df.collect())


def _status(v, low, high):
    if v is None or v != v:
        return None
    return "below" if low is not None and v < low else "above" if high is not None and v > high else "within"


def test_alarms_of_a_landing_folder(spark, data_dir):
    want = []
    for key, (row, item) in replay(f"{data_dir}/odd").arrived.items():
        if item:
            status = [_status(row["value"], item[f"{k}_low"], item[f"{k}_high"]) for k in ("hard", "soft")]
            if set(status) & {"below", "above"}:
                want.append((*key, row["value"], *status))
    got = [(r[0], *tuple(r)[1:]) for r in alarms.stream_control_alarms(spark, f"{data_dir}/odd").collect()]
    assert len(want) > 50 and sorted(got) == sorted(want)

"""Mail extraction on mails with hand-written expectations, and mail reports against the records."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pandas as pd
import pytest

from liftlens.operators import mail as ML


def _valid(records):
    return [r for r in records if r[1] is not None and r[2] is not None and r[2] >= 1]


# Made-up mails for the edge cases of the extraction rules.
EDGE_MAILS = [
    ("Lift Support UP-000042 at 2025-03-04.txt",
     "Subject: Lift Support\r\nFrom: Example Dealer\r\nDate: 2025-03-04 10:15:00\r\n\r\nUP-000042\r\n"
     "|E| 0 0 0 6 |W| 0 0 0 16\r\nentry: 3 Clear Warning Identification nr: 13-X\r\n"
     "entry: 2 Set Warning Identification nr: 13-X\r\nentry: 1 Set Warning Identification nr: 4-X\r\n"),
    ("name UP-000007.txt", "From:\nNext Line Co\nDate: unknown\nbody UP-9\n|e| 00\nerror identification nr: 40\n"),
    ("no unit.txt", "Date: 2025-02-30\n|E| 0 128 0 0\nWarning Identification nr: 0\nWarning Identification nr: 04\n"
     "Warning Identification nr: 4\nWarning Identification nr: 40\nSafety  Identification nr: 7\n"),
    ("late header.txt", "x\nDATE:   2024-12-01T08:09\nfrom: A  \n"),
    ("second sixty.txt", "Date: 2025-01-01 10:15:60\nup-0000012 UP-5\nError  Identification nr:03\n|E| 9\n"),
]


EDGE_RECORDS = [
    ("Lift Support UP-000042 at 2025-03-04.txt", dt.datetime(2025, 3, 4, 10, 15), 42, "Example Dealer", ["E6"], ["W13", "W4"], []),
    ("name UP-000007.txt", None, 7, "Next Line Co", ["E0"], [], []),
    ("no unit.txt", None, None, "Unknown", [], ["W0", "W4"], ["S7"]),
    ("late header.txt", dt.datetime(2024, 12, 1, 8, 9), None, "A", [], [], []),
    ("second sixty.txt", None, 12, "Unknown", ["E3"], [], []),
]


def test_edge_mails(spark):
    known = [f"E{i}" for i in range(32)] + [f"W{i}" for i in range(32)]
    df = spark.createDataFrame(EDGE_MAILS, "file_name string, text string")
    actual = [tuple(r) for r in ML.mail_records(df, known).collect()]
    assert sorted(actual) == sorted(EDGE_RECORDS)


def test_blocks_as_bit_masks(spark):
    df = spark.createDataFrame(EDGE_MAILS, "file_name string, text string")
    found = {r.file_name: (r.error_bits, r.warning_bits) for r in ML.bitmask_records(df).collect()}
    assert found["Lift Support UP-000042 at 2025-03-04.txt"] == (["E1", "E2"], ["W4"])
    assert found["no unit.txt"] == (["E23"], None)
    assert found["name UP-000007.txt"] == found["late header.txt"] == (None, None)

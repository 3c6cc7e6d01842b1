"""The receipt CSV reader: typed rows, empty fields as NULL, and bad lines kept in a quarantine."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

from farewise.sources import receipts_csv
from farewise.sources.schemas import RIDE_RECEIPTS

HEADER = ",".join(RIDE_RECEIPTS.fieldNames())


def _line(rideid: str, total: str = "12.5", distance: str = "4200", extra: str = "") -> str:
    # Made-up receipt rows for the test; field order is the table order.
    money = ["10", "1.5", "", "", "", "", "0.3", "0.05", "1", "0.15", "", "", "", "", total]
    money += ["", "", "", "", "", ""][: 20 - len(money)]
    fields = [rideid, "2026-05-01 10:00:00.123"] + money + ["ride", "2026-05-01 10:30:00.000", "", "INV-1"]
    fields += ["2026-05-02 08:00:00.999", "", distance, "900", "2.00", "0.3"]
    assert len(fields) == 32
    return ",".join(fields) + extra


def test_good_lines_parse_and_bad_lines_are_quarantined(spark):
    root = tempfile.mkdtemp(prefix="receipt-csv-")
    src = os.path.join(root, "export.csv")
    short = ",".join(_line("c" * 24).split(",")[:20])
    lines = [
        HEADER,
        _line("a" * 24),
        _line("b" * 24, total="", distance=""),
        _line("d" * 24, total="12.3x"),      # unparseable money
        _line("e" * 24, distance="4.2km"),   # unparseable integer
        short,                               # too few fields
        _line("f" * 24, extra=",surplus"),   # too many fields
    ]
    with open(src, "w") as fh:
        fh.write("\n".join(lines) + "\n")

    table, quarantine = os.path.join(root, "receipts"), os.path.join(root, "bad")
    got = receipts_csv.ingest_receipt_export(spark, src, table, quarantine)
    rows = {r.rideid: r for r in got.collect()}
    assert set(rows) == {"a" * 24, "b" * 24}
    a = rows["a" * 24]
    assert a.created == dt.datetime(2026, 5, 1, 10, 0, 0, 123000)
    assert a.ridevalue == D("10.00") and a.vatonridevalue == D("1.50") and a.surcharge is None
    assert a.totalamountwithtax == D("12.50") and a.distance == 4200 and a.duration == 900
    assert a.waitingcharges == D("2.00") and a.chargebytaximeter is None and a.invoicenumber == "INV-1"
    b = rows["b" * 24]
    assert b.totalamountwithtax is None and b.distance is None

    bad = spark.read.parquet(quarantine).collect()
    assert len(bad) == 4
    texts = {r.line_text for r in bad}
    assert short in texts and _line("d" * 24, total="12.3x") in texts
    assert got.schema == RIDE_RECEIPTS

"""Reading quotes from headered CSV binds columns by name and turns unreadable values into NULL."""

from __future__ import annotations

import math
import os
import tempfile

from optsense.schema import QUOTE_COLUMNS
from optsense.sources.tables import scan_quotes


def test_csv_quotes_bind_by_name_and_null_out_junk(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "quotes.csv")
    # Made-up rows: columns out of file order, one junk number, one junk date, a NaN bid.
    header = "UNDERLYING_SYMBOL,C_BID,QUOTE_DATE,QUOTE_UNIXTIME,C_SIZE,STRIKE"
    rows = [
        "AAA,1.5,2021-03-04,1614891600, 10 x 5 ,100",
        "AAA,abc,not-a-date,16148x,7,100",
        "BBB,NaN,2021-03-05,1614978000,,95",
    ]
    with open(path, "w") as fh:
        fh.write("\n".join([header, *rows]) + "\n")
    df = scan_quotes(spark, path)
    assert df.columns == QUOTE_COLUMNS
    got = df.orderBy("QUOTE_UNIXTIME").collect()
    assert len(got) == 3
    junk = [r for r in got if r["QUOTE_UNIXTIME"] is None][0]
    assert junk["C_BID"] is None and junk["QUOTE_DATE"] is None and junk["STRIKE"] == 100.0
    first = [r for r in got if r["QUOTE_UNIXTIME"] == 1614891600][0]
    assert first["C_BID"] == 1.5 and first["C_SIZE"] == " 10 x 5 " and first["C_ASK"] is None
    nan_row = [r for r in got if r["UNDERLYING_SYMBOL"] == "BBB"][0]
    assert math.isnan(nan_row["C_BID"])

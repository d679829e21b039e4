"""Jobs write in overwrite mode: date-ordered output, a report, and identical content on rerun."""

from __future__ import annotations

import glob
import tempfile

from optsense.plans import jobs
from optsense.plans.oracle import DAILY_SENTIMENT

from conftest import assert_same_rows, duck


def test_daily_sentiment_job_reruns_to_the_same_output(spark, small_dir):
    out = tempfile.mkdtemp(prefix="job-")
    quotes, phases = f"{small_dir}/option_quotes.parquet", f"{small_dir}/market_phases.parquet"
    first = jobs.daily_sentiment_job(spark, quotes, phases, out)
    expected = duck(small_dir, DAILY_SENTIMENT)
    assert_same_rows(first.output, expected)
    assert first.report["raw_rows"] >= first.report["clean_rows"] > 0
    # Part files read in name order hold rows in ascending date order.
    dates = []
    for part in sorted(glob.glob(f"{out}/daily_sentiment/part-*.csv")):
        with open(part) as fh:
            next(fh)
            dates += [line.split(",")[1] for line in fh if line.strip()]
    assert dates == sorted(dates)
    again = jobs.daily_sentiment_job(spark, quotes, phases, out)
    assert_same_rows(again.output, expected)


def test_quote_sample_job_writes_one_file(spark, small_dir):
    out = tempfile.mkdtemp(prefix="job-")
    result = jobs.quote_sample_job(spark, f"{small_dir}/option_quotes.parquet", out)
    assert len(glob.glob(f"{out}/sample/part-*")) == 1
    assert result.output.count() > 0

"""CSV reports read back exactly as text, in both single-file and per-task layouts."""

from __future__ import annotations

import os
import tempfile

import pytest

from marketlens.sources.reports import export_csv, read_report_text

# Made-up labels chosen to stress CSV quoting, not real campaign data.
ROWS = [
    ("google / cpc", "spring, sale", 12),
    ("(none)", 'say "hi"', 0),
    ("", None, None),
    (None, "", -3),
    ("  padded  ", "line one\nline two", 7),
    ("café / référence", "日本", 123456789012),
]


@pytest.mark.parametrize("single_file", [True, False])
def test_round_trip_keeps_text_blanks_and_nulls(spark, single_file):
    df = spark.createDataFrame(ROWS, "channel string, campaign string, revenue bigint").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="reports-"), "report")
    export_csv(df, path, single_file=single_file)
    back = read_report_text(spark, path)
    assert back.columns == ["channel", "campaign", "revenue"]
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    expected = sorted(((c, k, None if v is None else str(v)) for c, k, v in ROWS), key=repr)
    assert got == expected

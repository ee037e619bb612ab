"""Strict parsing of ISO dates."""

from __future__ import annotations

from datetime import date

from safetyloom.functions.dates import strict_date


def test_only_real_days_in_iso_form_are_dates(spark, capsys):
    days = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10), "2023-02-29": None, "2024-13-01": None, "2024-3-05": None,
            "2024-03-05\n": None, " 2024-03-05": None, "2024-03-05T00": None, "2024": None, "": None}
    got = spark.createDataFrame(list(days.items()), "text string, day date").select("text", strict_date("text").alias("day"))
    assert dict(got.collect()) == days
    got.explain()
    assert "gettimestamp" not in capsys.readouterr().out, "each date is parsed by a format, which is slow"

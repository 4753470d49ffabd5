"""Earliest arrivals against one chronological pass over all flights per month."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from tarmac.operators import journeys


def clock(text):
    """Minutes after midnight of HHMM text, None if it is no time of day."""
    digits = (text or "x").rjust(4, "0")[:4]
    if text == "2400":
        return 0
    valid = digits.isascii() and digits.isdigit() and int(digits[:2]) < 24 and int(digits[2:]) < 60
    return int(digits[:2]) * 60 + int(digits[2:]) if valid else None


def expected_arrivals(rows):
    hub = min(Counter(r.ORIGINAIRPORTCODE for r in rows).items(), key=lambda kv: (-kv[1], kv[0]))[0]
    flights = []
    for r in rows:
        leaves, lands = clock(r.CRSDEPTIME), clock(r.CRSARRTIME)
        if r.FLIGHTDATE and leaves is not None and lands is not None:
            day = datetime(r.FLIGHTDATE.year, r.FLIGHTDATE.month, r.FLIGHTDATE.day)
            flights.append((day + timedelta(minutes=leaves), day + timedelta(days=lands <= leaves, minutes=lands),
                            r.ORIGINAIRPORTCODE, r.DESTAIRPORTCODE))
    flights.sort()
    wait, found = timedelta(minutes=30), {}
    for start in {datetime(f[0].year, f[0].month, 1) for f in flights}:
        ready, arrival = {hub: start}, {hub: start}
        for leaves, lands, origin, dest in flights:
            if origin in ready and ready[origin] <= leaves and lands < arrival.get(dest, datetime.max):
                arrival[dest], ready[dest] = lands, lands + wait
        for code in {c for r in rows for c in (r.ORIGINAIRPORTCODE, r.DESTAIRPORTCODE)}:
            found[start.date(), code] = arrival.get(code)
    return found


@pytest.mark.parametrize("folder_name", ["sf_small", "odd_dir"])
def test_arrivals_match_a_chronological_pass(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    rows = spark.read.parquet(f"{folder}/flight_records.parquet").select(
        "ORIGINAIRPORTCODE", "DESTAIRPORTCODE", "FLIGHTDATE", "CRSDEPTIME", "CRSARRTIME").dropna(
            subset=["ORIGINAIRPORTCODE", "DESTAIRPORTCODE"]).collect()
    result = journeys.earliest_arrival_from_hub(spark, folder).collect()
    found = {(r.month, r.airport_code): r.arrival for r in result}
    assert len(found) == len(result) and found == expected_arrivals(rows)
    assert all(r.hours is None or r.hours >= 0 for r in result)

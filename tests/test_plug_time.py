"""Energy, gaps and peaks of plugs in time order, against a plain walk through made-up readings."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from meterworks.operators.plug_time import house_daily_energy, house_peak_load, plug_power_gaps

DAY = 86400


@pytest.fixture(scope="module", params=[7, 600, 10 * DAY])
def slice_s(request):
    """From many slices for each plug to a single one."""
    return request.param


@pytest.fixture(scope="module")
def readings():
    """Plug 0 of house 1 has most readings, several of them in one second."""
    rng = random.Random(9)
    rows = []
    for _ in range(3000):
        plug = (1, 0, 0) if rng.random() < 0.7 else (rng.randrange(1, 4), rng.randrange(2), rng.randrange(2))
        ts = 1_772_000_000 + rng.randrange(0, 3 * DAY, rng.choice([1, 600, 3600]))
        rows.append((plug, ts, rng.randrange(2), float(rng.randrange(40))))
    return rows + rng.sample(rows, 200)


@pytest.fixture(scope="module")
def lines(spark, readings):
    rows = [("f", i, f"{i},{ts},{value},{kind},{p[2]},{p[1]},{p[0]}") for i, (p, ts, kind, value) in enumerate(readings)]
    rows += [("f", -1, "x,noon,1.0,1,0,0,1"), ("f", -2, "x,5,NaN,0,0,0,1"), ("f", -3, "")]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string").repartition(4)


def _by_plug(readings, *kinds):
    plugs = defaultdict(set)
    for plug, ts, kind, value in readings:
        if kind in kinds:
            plugs[plug].add((ts, value))
    return {plug: sorted(own) for plug, own in plugs.items()}


def test_daily_energy(lines, readings, slice_s):
    used, plugs = defaultdict(float), defaultdict(set)
    for plug, own in _by_plug(readings, 0).items():
        for i, (ts, value) in enumerate(own):
            day = plug[0], dt.date(1970, 1, 1) + dt.timedelta(ts // DAY)
            plugs[day].add(plug)
            used[day] += 0 if i == 0 else value - own[i - 1][1] if value >= own[i - 1][1] else value
    got = {(r.house_id, r.day): (r.plugs, r.energy_used) for r in house_daily_energy(lines, slice_s).collect()}
    assert got == {day: (len(plugs[day]), used[day]) for day in used}


def test_power_gaps(lines, readings, slice_s):
    plugs = _by_plug(readings, 0, 1)
    latest, want = max(own[-1][0] for own in plugs.values()), set()
    for plug, own in plugs.items():
        times = [ts for ts, _ in own]
        want |= {(*plug, a, b, b - a, False) for a, b in zip(times, times[1:], strict=False) if b - a > 3600}
        if latest - times[-1] > 3600:
            want.add((*plug, times[-1], latest, latest - times[-1], True))
    got = [tuple(r) for r in plug_power_gaps(lines, 3600, slice_s).collect()]
    assert len(got) == len(want) and set(got) == want


def test_peak_load(lines, readings, slice_s):
    draws, want = defaultdict(dict), {}
    events = sorted((ts, plug, value) for plug, own in _by_plug(readings, 1).items() for ts, value in own)
    loads = defaultdict(dict)
    for ts, plug, value in events:
        draws[plug[0]][plug] = value
        loads[plug[0]][ts] = sum(draws[plug[0]].values())
    want = {house: max(own.values()) for house, own in loads.items()}
    got = {r.house_id: r for r in house_peak_load(lines, slice_s).collect()}
    assert {house: r.peak_load for house, r in got.items()} == want
    assert all(loads[house][int(r.peak_at.replace(tzinfo=dt.UTC).timestamp())] == r.peak_load for house, r in got.items())


def test_no_readings(lines):
    for job in (house_daily_energy, plug_power_gaps, house_peak_load):
        assert job(lines.limit(0)).collect() == []


def test_house_load_forecast(spark):
    """Two days of one house with two plugs: the later day weighs 1, the earlier 0.5."""
    from meterworks.operators.forecast import forecast_house_load

    def at(day, hour):
        return dt.datetime(2026, 3, day, hour, 30, tzinfo=dt.UTC)

    rows = [(1, 0, 0, at(1, 8), 10.0), (1, 0, 0, at(1, 8), 20.0), (1, 0, 1, at(1, 8), 5.0), (1, 0, 0, at(2, 8), 50.0), (1, 0, 0, at(2, 9), 7.0)]
    load = spark.createDataFrame(rows, "house_id long, household_id long, plug_id long, event_time timestamp, value double")
    got = {r.step: (r.forecast_load, r.days_used) for r in forecast_house_load(load, 24, 0.5).collect()}
    assert got[23] == ((50 + 0.5 * 20) / 1.5, 2) and got[24] == (7.0, 1) and got[1] == (None, 0)


def test_hourly_stream_equals_plain_means(spark, lines, readings, tmp_path):
    import pyarrow.parquet as pq

    from meterworks.plans.streams import hourly_load_stream

    pq.write_table(lines.toArrow(), tmp_path / "plug_lines.parquet")
    want = defaultdict(list)
    for plug, ts, kind, value in readings:
        if kind == 1:
            want[plug[0], ts // 3600].append(value)
    got = {(r.house_id, int(r.window_start.replace(tzinfo=dt.UTC).timestamp()) // 3600): (r.n, r.avg_load)
           for r in hourly_load_stream(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == len(v) and abs(got[k][1] - sum(v) / len(v)) < 1e-9 for k, v in want.items())

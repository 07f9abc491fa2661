"""Controller traces against the documented rules, and the blocked scan against one block."""

import datetime as dt

import pytest

from changerelay.functions import controller as K
from changerelay.plans import controller as Cp
from tests.tables import write_tables

DEPLOYED = {"link_id": 1, "company_id": 1, "target_s": 4.0, "min_count": 5, "max_count": 150, "initial_count": 20,
            "decrease": 0.85, "step": 2.0, "threshold": 0.95, "over_ratio": 1.3, "under_ratio": 0.6,
            "speed_alpha": 0.25, "duration_alpha": 0.35}


def sample(seq, kind, **values):
    row = {"link_id": 1, "seq": seq, "ts": dt.datetime(2025, 3, 1) + dt.timedelta(seconds=seq), "kind": kind}
    row.update(values)
    return row


def test_speed_average_and_gate(spark, scratch):
    probes = [sample(1, "probe", bytes=1048576, seconds=1.0, ok=True),
              sample(2, "probe", bytes=1048576, seconds=2.0, ok=True),
              sample(3, "probe", bytes=1048576, seconds=1.0, ok=False),
              sample(4, "probe", bytes=1048576, seconds=1.0, ok=True)]
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED], link_telemetry=probes)
    trace = [r.ema_speed for r in sorted(Cp.speed_ema(spark, folder).collect(), key=lambda r: r.seq)]
    assert trace == pytest.approx([8.0, 7.0, 0.0, 2.0])
    gate = Cp.link_gate(spark, folder).first()
    assert gate.sends and gate.batch_size == 20


def test_batch_size_trace(spark, scratch):
    steps = [(2, 20, 0), (1, 20, 20), (7, 23, 23), (20, 23, 23), (4, 16, 8), (1, 0, 0), (5, 11, 0), (9, 6, 0)]
    rows = [sample(i + 1, "transfer", duration_s=float(d), attempted=a, succeeded=s) for i, (d, a, s) in enumerate(steps)]
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED], link_telemetry=rows)
    trace = sorted(Cp.adaptive_batch_size(spark, folder).collect(), key=lambda r: r.seq)
    assert [r.action for r in trace] == ["no_estimate", "up", "hold", "down_slow", "down_failures", "skip",
                                         "down_failures", "down_failures"]
    assert [r["count"] for r in trace] == [20, 26, 26, 18, 13, 13, 8, 5]
    assert [round(r.ema_duration, 6) for r in trace] == [-1, 0.05, 0.139022, 0.394712, 0.431563, 0.431563,
                                                         0.431563, 0.431563]


def test_fresh_link_reaches_maximum(spark, scratch):
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED],
                          link_telemetry=[sample(1, "transfer", duration_s=0.001, attempted=20, succeeded=20)])
    assert Cp.adaptive_batch_size(spark, folder).first()["count"] == 150


def test_settings_defaults_and_clamps(spark, scratch):
    raw = {"link_id": 2, "company_id": None, "target_s": -1.0, "min_count": 0, "max_count": None, "initial_count": None,
           "decrease": 1.5, "step": 0.2, "threshold": 0.1, "over_ratio": 0.5, "under_ratio": None,
           "speed_alpha": 0.0, "duration_alpha": 3.0}
    folder = write_tables(spark, scratch, link_settings=[raw])
    c = Cp.controller_config(spark, folder).first()
    assert (c.target_s, c.min_count, c.max_count, c.initial_count) == (5.0, 1, 100, 50)
    assert (c.decrease, c.step, c.threshold, c.over_ratio, c.under_ratio) == (0.99, 1.0, 0.5, 1.0, 0.7)
    assert (c.speed_alpha, c.duration_alpha) == (0.01, 1.0)


def test_small_blocks_give_the_same_bits(spark, scratch):
    rows = [sample(i, "probe", bytes=1048576 + 7919 * i, seconds=0.3 + i % 7 / 9, ok=True) if i % 3 == 0 else
            sample(i, "transfer", duration_s=0.7 + i % 11 / 3, attempted=20, succeeded=20 - i % 2) for i in range(1, 400)]
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED], link_telemetry=rows)
    whole, cut = [{r.seq: tuple(r) for r in Cp.trace(Cp.Job(spark, folder), span).collect()} for span in (1000, 90)]
    assert len(whole) == 399 and whole == cut


def test_blocked_scan_equals_single_block(spark, sf_dir):
    one = Cp.adaptive_batch_size(spark, sf_dir).toPandas().set_index("seq").sort_index()
    many = Cp.adaptive_batch_size(spark, sf_dir, span=500).toPandas().set_index("seq").sort_index()
    assert (one["count"] == many["count"]).all() and (one["action"] == many["action"]).all()
    assert (one["ema_duration"] == many["ema_duration"]).all()
    s1 = Cp.link_state(spark, sf_dir).toPandas().set_index("link_id").sort_index()
    s2 = Cp.link_state(spark, sf_dir, span=500).toPandas().set_index("link_id").sort_index()
    assert (s1["count"] == s2["count"]).all() and (s1["ema_speed"] == s2["ema_speed"]).all()


def test_sequential_rules_match_plain_python(spark, sf_dir):
    """The Spark trace equals a plain loop over each link's samples in seq order."""
    tel = spark.read.parquet(f"{sf_dir}/link_telemetry.parquet").toPandas().drop_duplicates("seq")
    cfg = Cp.controller_config(spark, sf_dir).toPandas().set_index("link_id")
    expected = {}
    for link, rows in tel.sort_values("seq").groupby("link_id"):
        if link not in cfg.index:
            continue
        c = cfg.loc[link]
        s = K.Settings(c.target_s, int(c.min_count), int(c.max_count), int(c.initial_count), c.decrease, c.step,
                       c.threshold, c.over_ratio, c.under_ratio, c.speed_alpha, c.duration_alpha)
        count, ema = s.initial_count, K.FRESH
        for r in rows.itertuples():
            if r.kind != "transfer":
                continue
            att = None if r.attempted != r.attempted else int(r.attempted)
            suc = None if r.succeeded != r.succeeded else int(r.succeeded)
            dur = None if r.duration_s != r.duration_s else r.duration_s
            if (att or 0) > 0:
                ema = K.duration_next(ema, K.duration_sample(att, suc, dur), s.duration_alpha)
            count, action = K.count_next(count, att, suc, ema, s)
            expected[r.seq] = (count, action)
    got = {r.seq: (r["count"], r.action) for r in Cp.adaptive_batch_size(spark, sf_dir).collect()}
    assert got == expected

"""Trying settings on recorded transfers, and predicting how long transfers take."""

import os

import pytest

from changerelay.functions import controller as K
from changerelay.plans import controller as Cp
from changerelay.plans import tuning
from tests.tables import write_tables
from tests.test_controller_cases import DEPLOYED, sample


def transfer(seq, seconds, attempted=20, succeeded=None, link=1):
    return sample(seq, "transfer", duration_s=seconds, attempted=attempted, succeeded=attempted if succeeded is None else succeeded) | {"link_id": link}


def test_backtest_equals_a_plain_replay(spark, scratch):
    other = DEPLOYED | {"link_id": 2, "target_s": 9.0, "initial_count": 60, "step": 5.0}
    rows = [transfer(i, 1.0 + i % 4, 20, 20 - i % 3 * 10, 1 + i % 2) for i in range(1, 30)] + [transfer(40, None), transfer(41, 2.0, 0)]
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED, other, DEPLOYED | {"link_id": 3}], link_telemetry=rows + rows[:5])
    got = {(r.link_id, r.settings_of): r for r in tuning.controller_backtest(spark, folder).collect()}
    assert set(got) == {(link, of) for link in (1, 2) for of in (1, 2, 3)}  # link 3 has no transfers to replay
    for (link, of), r in got.items():
        own = {1: DEPLOYED, 2: other, 3: DEPLOYED}
        s = K.Settings(**{k: v for k, v in own[of].items() if k not in ("link_id", "company_id")} | {"target_s": own[link]["target_s"]})
        size, average, sizes, misses = s.initial_count, K.FRESH, [], []
        for t in [t for t in rows if t["link_id"] == link]:
            x = K.duration_sample(t["attempted"], t["succeeded"], t["duration_s"])
            if x is not None:
                sizes.append(size)
                misses.append(abs(size * x - s.target_s))
            average = K.duration_next(average, x, s.duration_alpha)
            size, _ = K.count_next(size, t["attempted"], t["succeeded"], average, s)
        assert (r.measures, r.last_count) == (len(sizes), size)
        assert (r.miss_s, r.avg_count) == pytest.approx((sum(misses) / len(misses), sum(sizes) / len(sizes)))
    state = {r.link_id: r["count"] for r in Cp.link_state(spark, folder).collect()}
    assert all(got[link, link].last_count == state[link] for link in (1, 2))


def test_blocks_give_the_same_backtest(spark, scratch):
    other = DEPLOYED | {"link_id": 2, "target_s": 9.0, "initial_count": 60, "step": 5.0}
    rows = [transfer(i, 0.7 + i % 11 / 3, 20, 20 - i % 2, 1 + i % 2) for i in range(1, 400)]
    folder = write_tables(spark, scratch, link_settings=[DEPLOYED, other], link_telemetry=rows)
    whole, cut = [sorted(tuple(r) for r in tuning.controller_backtest(spark, folder, span).collect()) for span in (1000, 90)]
    assert len(whole) == 4 and cut == [pytest.approx(r, rel=1e-12) for r in whole]


def test_sizes_that_met_go_on_as_one():
    s = K.Settings(**{k: v for k, v in DEPLOYED.items() if k not in ("link_id", "company_id")})
    steps = []
    transfers = [(20, 20 - i % 5 // 4, 0.05 + i % 7 / 90) if i % 9 else (0, 0, None) for i in range(300)]
    for start in range(s.min_count, s.max_count + 1):
        size, average = start, 0.1
        for attempted, succeeded, x in transfers:
            average = K.duration_next(average, x, s.duration_alpha)
            size, _ = K.count_next(size, attempted, succeeded, average, s)
        steps.append(size)
    assert K.count_table(transfers, 0.1, s) == steps
    assert K.count_table([], 0.1, s) == list(range(s.min_count, s.max_count + 1))


def test_forecast_learns_from_earlier_transfers_only(spark, scratch):
    rows = [transfer(i, i % 5 + 1.0, 10 * (i % 5 + 1)) for i in range(1, 9)] + [transfer(9, 500.0, 30), transfer(10, 700.0, 50)]
    rows += [transfer(20, 3.0, 40, link=2), transfer(21, float("inf"), 40, link=2), transfer(22, None, 40, link=2)]
    folder = write_tables(spark, os.path.join(scratch, "tables"), link_telemetry=rows + rows[:3])
    state = os.path.join(scratch, "state")
    got = {r.seq: r for r in tuning.transfer_forecast(spark, folder, state).collect()}
    # Each change took 0.1 s on link 1. Link 2 has a single usable transfer, so it is taken for the usual link.
    assert {seq: round(r.predicted_s, 6) for seq, r in got.items()} == {9: 3.0, 10: 5.0, 20: 4.0}
    assert got[9].duration_s == 500.0
    later = tuning.stored_model(Cp.Job(spark, folder, state))
    assert [(r.link_id, r.change_s) for r in later.collect()] == [(1, 0.1)]


def test_forecast_without_anything_to_learn(spark, scratch):
    folder = write_tables(spark, os.path.join(scratch, "one"), link_telemetry=[transfer(1, 2.0, 10)])
    assert tuning.transfer_forecast(spark, folder).first().predicted_s == pytest.approx(10 * tuning.UNKNOWN_CHANGE_S)
    empty = write_tables(spark, os.path.join(scratch, "none"))
    assert tuning.transfer_forecast(spark, empty).count() == 0 and tuning.controller_backtest(spark, empty).count() == 0


def test_forecast_beats_the_mean_of_each_link(spark, sf_dir):
    transfers = tuning.numbered_transfers(Cp.Job(spark, sf_dir).table("link_telemetry")).toPandas()
    mean = transfers[transfers.number * 5 <= transfers.n * 4].groupby("link_id").duration_s.mean()
    late = tuning.transfer_forecast(spark, sf_dir).toPandas()
    late = late[late.link_id.isin(mean.index)]
    assert (late.predicted_s - late.duration_s).abs().mean() <= 0.75 * (late.link_id.map(mean) - late.duration_s).abs().mean()

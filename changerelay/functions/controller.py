"""Per-sample rules of the adaptive batch-size controller.

These are the small per-row helpers that the Spark jobs in
``changerelay.operators.controller`` run inside each task, over rows that Spark
has already partitioned and ordered.  All arithmetic is IEEE double, in the
order stated, so results match a plain sequential evaluation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Smoothed values start at -1, meaning "no estimate yet".
FRESH = -1.0
BYTES_PER_MEGABIT_FACTOR = 8.0 / 1048576.0


@dataclass(frozen=True)
class Settings:
    target_s: float
    min_count: int
    max_count: int
    initial_count: int
    decrease: float
    step: float
    threshold: float
    over_ratio: float
    under_ratio: float
    speed_alpha: float
    duration_alpha: float


# Default settings when a link gives none: target 5 s, sizes 1 to 100, and the
# tuning values below.
DEFAULTS = {
    "target_s": 5.0, "min_count": 1, "max_count": 100, "decrease": 0.9, "step": 1.0, "threshold": 0.98,
    "over_ratio": 1.2, "under_ratio": 0.7, "speed_alpha": 0.2, "duration_alpha": 0.3,
}


def probe_mbps(ok, seconds, nbytes) -> float:
    """Megabits per second of one download sample, or -1 when it failed."""
    if ok is True and seconds is not None and nbytes is not None and seconds > 0.001 and nbytes > 0:
        return nbytes * 8 / 1048576 / seconds
    return -1.0


def speed_next(ema: float, mbps: float, a: float) -> float:
    """Smoothed speed after one sample; a failed sample (mbps < 0) resets it to 0."""
    if mbps < 0:
        return 0.0
    if ema < 0:
        return mbps
    return mbps * a + ema * (1 - a)


def duration_sample(attempted, succeeded, duration_s):
    """Seconds per successful object of a usable transfer, else None."""
    att = attempted or 0
    suc = succeeded or 0
    dur = duration_s or 0.0
    if att > 0 and suc > 0 and dur > 0:
        return dur / suc
    return None


def duration_next(ema: float, x, b: float) -> float:
    if x is None:
        return ema
    if ema < 0:
        return x
    return x * b + ema * (1 - b)


def count_next(count: int, attempted, succeeded, ema: float, s: Settings) -> tuple[int, str]:
    """Next batch size after one transfer (``ema`` already updated by it), and the action taken."""
    att = attempted or 0
    if att <= 0:
        return count, "skip"
    rate = (succeeded or 0) / att
    if ema <= 0:
        return count, "no_estimate"
    ratio = ema * count / s.target_s
    if rate < s.threshold:
        f = max(1.0, 1 + (1 - rate / s.threshold) * 1.5)
        return max(s.min_count, count - max(1, math.ceil(count * (1 - s.decrease) * f))), "down_failures"
    if ratio > s.over_ratio:
        f = max(1.0, ratio / s.over_ratio)
        return max(s.min_count, count - max(1, math.ceil(count * (1 - s.decrease) * f))), "down_slow"
    if ratio < s.under_ratio:
        f = max(1.0, s.under_ratio / ratio * 1.2)
        return min(s.max_count, count + max(1, math.ceil(s.step * f))), "up"
    return count, "hold"


def count_table_next(counts: np.ndarray, attempted, succeeded, ema: float, s: Settings) -> np.ndarray:
    """``count_next`` applied to every possible incoming count at once (a lookup-table step)."""
    att = attempted or 0
    if att <= 0 or ema <= 0:
        return counts
    rate = (succeeded or 0) / att
    c = counts.astype(np.float64)
    ratio = ema * c / s.target_s
    if rate < s.threshold:
        f = max(1.0, 1 + (1 - rate / s.threshold) * 1.5)
        return np.maximum(s.min_count, counts - np.maximum(1, np.ceil(c * (1 - s.decrease) * f).astype(np.int64)))
    down = ratio > s.over_ratio
    up = ratio < s.under_ratio
    out = counts.copy()
    if down.any():
        f = np.maximum(1.0, ratio[down] / s.over_ratio)
        cd = c[down]
        out[down] = np.maximum(s.min_count, counts[down] - np.maximum(1, np.ceil(cd * (1 - s.decrease) * f).astype(np.int64)))
    if up.any():
        f = np.maximum(1.0, s.under_ratio / ratio[up] * 1.2)
        out[up] = np.minimum(s.max_count, counts[up] + np.maximum(1, np.ceil(s.step * f).astype(np.int64)))
    return out


#: So few sizes are stepped one by one; more are cheaper as an array.
_FEW_SIZES = 24


def count_table(transfers: list[tuple], ema: float, s: Settings) -> list[int]:
    """The size after ``transfers`` for every size before them, from ``min_count`` up.

    ``transfers`` are ``(attempted, succeeded, seconds per object)``, ``ema`` is the smoothed duration before them. Sizes that
    have become equal stay so, and go on as one: soon few are left.
    """
    now = np.arange(s.min_count, s.max_count + 1, dtype=np.int64)
    place = np.arange(len(now))
    for i, (attempted, succeeded, x) in enumerate(transfers):
        ema = duration_next(ema, x, s.duration_alpha)
        if len(now) > _FEW_SIZES:
            now = count_table_next(now, attempted, succeeded, ema, s)
        else:
            now = [count_next(c, attempted, succeeded, ema, s)[0] for c in now]
        if len(now) > 1 and i % 16 == 0:
            now, met = np.unique(now, return_inverse=True)
            place, now = met[place], now if len(now) > _FEW_SIZES else now.tolist()
    return np.asarray(now)[place].tolist()


class AffineSummary:
    """A run of smoothing steps as a map of the incoming state.

    From the fresh state (-1) the run ends at ``fresh_out``; from any other
    state ``e`` it ends at ``c * e + d``.  Summaries of consecutive runs compose,
    which lets long histories be cut into blocks that are summarised in
    parallel.
    """

    __slots__ = ("fresh_out", "c", "d")

    def __init__(self):
        self.fresh_out, self.c, self.d = FRESH, 1.0, 0.0

    def speed(self, mbps: float, a: float) -> None:
        self.fresh_out = speed_next(self.fresh_out, mbps, a)
        if mbps < 0:
            self.c, self.d = 0.0, 0.0
        else:
            self.c, self.d = self.c * (1 - a), self.d * (1 - a) + mbps * a

    def duration(self, x, b: float) -> None:
        if x is None:
            return
        self.fresh_out = duration_next(self.fresh_out, x, b)
        self.c, self.d = self.c * (1 - b), self.d * (1 - b) + x * b


def affine_apply(state: float, fresh_out: float, c: float, d: float) -> float:
    return fresh_out if state < 0 else c * state + d

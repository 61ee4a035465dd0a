"""Signals of price series: moving averages, RSI, momentum, EMA/MACD and returns, for series of any length.

The rows are sorted by series and time and cut into ranges of about equal size, so a
long series spreads over many tasks and many short ones share a task.  A task goes
through its range batch by batch and carries a small state along: the last prices that a
window can still reach, and the running averages.  What a series brings into a range
from the ranges before it is worked out first, from one short summary of each range.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

#: After so many missing prices, the weight of the average before them is 0 in double precision.
LONG_GAP = 5_000


def series_window(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def running_growth(r: Column, w, fill: bool = True) -> Column:
    """Running product of (1 + r) (growth of one unit).

    With ``fill`` a NULL r counts as 0; without it the growth is still carried
    through such rows but the row itself shows NULL.
    """
    growth = F.product(F.lit(1.0) + F.coalesce(r, F.lit(0.0))).over(
        w.rowsBetween(Window.unboundedPreceding, 0))
    return growth if fill else F.when(r.isNotNull(), growth)


@dataclass(frozen=True)
class Wanted:
    """The signals to add and their windows; a missing value is NaN in all arrays below."""

    sma: tuple[int, ...] = ()
    rsi: tuple[int, ...] = ()
    momentum: tuple[int, ...] = ()
    returns: bool = False
    macd: tuple[int, int, int] | None = None

    @property
    def columns(self) -> list[str]:
        return [*(f"sma_{n}" for n in self.sma), *(f"rsi_{n}" for n in self.rsi),
                *(f"momentum_{n}" for n in self.momentum), *(["returns"] if self.returns else []),
                *([f"ema_{self.macd[0]}", f"ema_{self.macd[1]}", "macd", "macd_signal"] if self.macd else [])]

    @property
    def reach(self) -> int:
        """Earlier rows that a window can ask for."""
        return max((*self.sma, *self.rsi, *self.momentum, 1))


@dataclass(frozen=True)
class State:
    """What the rows of a series so far mean for the next one."""

    rows: int = 0
    tail: np.ndarray = field(default_factory=lambda: np.zeros(0))
    last: float = np.nan
    fast: float = np.nan
    slow: float = np.nan
    gap: int = 0
    signal: float = np.nan


def _ema(x: np.ndarray, span: int, before: float, gap: int) -> np.ndarray:
    """Recursive average with weight 2 / (span + 1) for a new value and no warm-up.

    A missing value repeats the average, whose weight decays on: a value k rows after the
    previous one gives ((1-a)^k * y + a * x) / ((1-a)^k + a).
    """
    head = [] if np.isnan(before) else [before] + [np.nan] * min(gap, LONG_GAP)
    return pd.Series(np.concatenate((head, x))).ewm(span=span, adjust=False).mean().to_numpy()[len(head):]


def _averages(x: np.ndarray, state: State, macd: tuple[int, int, int]) -> tuple[list[np.ndarray], State]:
    """EMAs, MACD line and signal line of the next prices, and the state after them."""
    fast = _ema(x, macd[0], state.fast, state.gap)
    slow = _ema(x, macd[1], state.slow, state.gap)
    signal = _ema(fast - slow, macd[2], state.signal, 0)
    priced = np.flatnonzero(~np.isnan(x))
    gap = len(x) - 1 - priced[-1] if len(priced) else state.gap + len(x)
    return [fast, slow, fast - slow, signal], replace(state, fast=fast[-1], slow=slow[-1], signal=signal[-1], gap=gap)


def _passed(x: np.ndarray, state: State, reach: int) -> State:
    """The state after the next prices, but for its averages."""
    priced = x[~np.isnan(x)]
    return replace(state, rows=state.rows + len(x), tail=np.concatenate((state.tail, x))[-reach:],
                   last=priced[-1] if len(priced) else state.last)


def _frames(values: np.ndarray, n: int, rows: int) -> np.ndarray:
    """The last ``n`` values up to each of the last ``rows``; missing before the first one."""
    return np.lib.stride_tricks.sliding_window_view(np.concatenate((np.full(n - 1, np.nan), values)), n)[-rows:]


def _signals(x: np.ndarray, state: State, wanted: Wanted) -> tuple[list[np.ndarray], State]:
    """Values of ``wanted.columns`` for the next prices of a series, and the state after them."""
    rows, prices = len(x), np.concatenate((state.tail, x))
    place = state.rows + 1 + np.arange(rows)
    out = [_frames(prices, n, rows).mean(axis=1) for n in wanted.sma]
    change = np.nan_to_num(np.diff(prices, prepend=np.nan))
    for n in wanted.rsi:
        steps = _frames(change, n, rows)
        gain, loss = np.maximum(steps, 0).mean(axis=1), np.maximum(-steps, 0).mean(axis=1)
        out.append(np.where(place >= n, 100 - 100 / (1 + gain / (loss + 1e-10)), np.nan))
    out += [x - _frames(prices, n + 1, rows)[:, 0] for n in wanted.momentum]
    if wanted.returns:
        known = pd.Series(np.concatenate(([state.last], x))).ffill().to_numpy()
        out.append(known[1:] / np.where(known[:-1] == 0, np.nan, known[:-1]) - 1)
    after = state
    if wanted.macd:
        averages, after = _averages(x, state, wanted.macd)
        out += averages
    return out, _passed(x, after, wanted.reach)


def _runs(batch: pa.RecordBatch, keys: Sequence[str], price: str) -> Iterator[tuple[tuple, int, np.ndarray]]:
    """(series, first row, prices) of each run of rows of one series in a sorted batch."""
    change = np.zeros(batch.num_rows, bool)
    change[:1] = True
    for key in keys:
        codes = batch.column(key).dictionary_encode(null_encoding="encode").indices.to_numpy()
        change[1:] |= codes[1:] != codes[:-1]
    x = batch.column(price).cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.flatnonzero(change)
    for start, end in zip(starts, np.append(starts[1:], batch.num_rows)):
        yield tuple(batch.column(key)[int(start)].as_py() for key in keys), start, x[start:end]


@dataclass
class Summary:
    """How one range changes the state of the series that goes on after it.

    If the range has rows of that series only, its averages depend on what comes in.  They
    do so linearly from the first price on, so four runs tell the outcome for any start:
    both averages at the first price and the signal at 0, and each of the three one higher.
    """

    first: tuple | None = None
    last: tuple | None = None
    state: State = field(default_factory=State)
    missing: int = 0
    price: float = np.nan
    runs: list[State] = field(default_factory=list)

    def add(self, series: tuple, x: np.ndarray, wanted: Wanted) -> None:
        if self.first is None:
            self.first = series
        elif series != self.last:
            self.state = State()
        self.last = series
        macd = wanted.macd
        if macd and series != self.first:
            self.state = _averages(x, self.state, macd)[1]
        elif macd:
            rest = x
            if not self.runs:
                priced = np.flatnonzero(~np.isnan(x))
                self.missing += int(priced[0]) if len(priced) else len(x)
                rest = x[priced[0] + 1:] if len(priced) else x[:0]
                if len(priced):
                    self.price = p = x[priced[0]]
                    self.runs = [State(fast=p + f, slow=p + s, signal=h)
                                 for f, s, h in ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1))]
            if len(rest):
                self.runs = [_averages(rest, run, macd)[1] for run in self.runs]
        self.state = _passed(x, self.state, wanted.reach)

    def leaves(self, incoming: State, wanted: Wanted) -> State:
        """The state after this range, if its last series came in with ``incoming`` (new: an empty one)."""
        if self.first != self.last:
            return self.state
        own = self.state
        out = replace(incoming, rows=incoming.rows + own.rows, last=incoming.last if np.isnan(own.last) else own.last,
                      tail=np.concatenate((incoming.tail, own.tail))[-wanted.reach:])
        if not wanted.macd:
            return out
        if self.missing:
            out = _averages(np.full(min(self.missing, LONG_GAP), np.nan), out, wanted.macd)[1]
        if not self.runs:
            return out
        start = _averages(np.array([self.price]), out, wanted.macd)[1]
        base, moves = self.runs[0], (start.fast - self.price, start.slow - self.price, start.signal)
        end = {name: getattr(base, name) + sum(by * (getattr(run, name) - getattr(base, name))
                                               for by, run in zip(moves, self.runs[1:]))
               for name in ("fast", "slow", "signal")}
        return replace(out, gap=base.gap, **end)


def _summarise(keys, price, wanted, batches):
    summary = Summary()
    for batch in batches:
        for series, _, x in _runs(batch, keys, price):
            summary.add(series, x, wanted)
    if summary.first is not None:
        yield pa.record_batch({"part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                               "summary": pa.array([pickle.dumps(summary)], pa.binary())})


def _apply(keys, price, wanted, incoming, batches):
    series, state = incoming.get(TaskContext.get().partitionId(), (None, State()))
    for batch in batches:
        columns = np.full((len(wanted.columns), batch.num_rows), np.nan)
        for found, start, x in _runs(batch, keys, price):
            if found != series:
                series, state = found, State()
            columns[:, start:start + len(x)], state = _signals(x, state, wanted)
        yield pa.RecordBatch.from_arrays([*batch.columns, *(pa.array(c, from_pandas=True) for c in columns)],
                                         names=[*batch.schema.names, *wanted.columns])


def add_signals(df: DataFrame, price: str, keys: Sequence[str], order: str, sma: Sequence[int] = (),
                rsi: Sequence[int] = (), momentum: Sequence[int] = (), returns: bool = False,
                macd: tuple[int, int, int] | None = None, ranges: int | None = None) -> DataFrame:
    """Add signals of ``price`` for every series (``keys``) in time order (``order``, unique in a series).

    - ``sma_n``: mean of n rows, NULL unless all n exist and are priced.
    - ``rsi_n``: 100 - 100 / (1 + mean gain / (mean loss + 1e-10)) over n rows, NULL on the first n - 1;
      a change from or to a missing price counts as 0.
    - ``momentum_n``: price minus the price n rows earlier.
    - ``returns``: q / previous q - 1 with q the latest known price; NULL on the first row and after 0.
    - ``macd`` = (fast, slow, signal) adds both EMAs, their difference ``macd`` and its EMA ``macd_signal``.

    ``ranges`` sets the number of ranges that the rows are cut into, by default what their size asks
    for.  It changes no result beyond rounding.  One summary a range reaches the driver.
    """
    wanted = Wanted(tuple(sma), tuple(rsi), tuple(momentum), returns, macd)
    by = [*keys, order]
    rows = cut_lineage((df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by))
                       .sortWithinPartitions(*by))
    summaries = (rows.select(*keys, price).mapInArrow(partial(_summarise, keys, price, wanted),
                                                      "part int, summary binary").collect())
    incoming, series, state = {}, None, State()
    for part, packed in sorted((row.part, row.summary) for row in summaries):
        summary = pickle.loads(packed)
        if summary.first == series:
            incoming[part] = series, state
        else:
            state = State()
        series, state = summary.last, summary.leaves(state, wanted)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema),
                        *(f"{name} double" for name in wanted.columns)])
    return rows.mapInArrow(partial(_apply, keys, price, wanted, incoming), schema)


def add_macd(df: DataFrame, price: str, keys: Sequence[str], order: str, fast: int = 12, slow: int = 26,
             signal: int = 9, ranges: int | None = None) -> DataFrame:
    """Add ema_{fast}, ema_{slow}, macd and macd_signal per series."""
    return add_signals(df, price, keys, order, macd=(fast, slow, signal), ranges=ranges)

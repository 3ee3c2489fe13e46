"""Alerts while their condition holds, from monitoring samples as they stream in.

The batch report finds runs of high readings afterwards. Here each series (one rule and
instance) keeps the run it is in as streaming state, and an alert is sent with the first sample
that fills the rule's duration. An event-time timer forgets a series that went silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from carelens.functions.common import MICROS_PER_SECOND, epoch_micros
from carelens.operators.alerts import ALERT_RULES, MAX_GAP_S
from carelens.streaming.runner import append_to_parquet

#: Samples that arrive in another batch than earlier ones may be so much older than the newest.
DISORDER_S = 600

_ALERT = "alert string, severity string, service string, instance string, started long, fired long, reading double"
# The last sample that nothing can come before any more, with the start of its run (-1: none), the
# samples after it, and the runs of the latter for which an alert was sent.
_STATE = ("last long, run long, times array<long>, ids array<long>, readings array<double>, services array<string>, "
          "sent_from array<long>, sent_to array<long>")


def _run_starts(times: np.ndarray, above: np.ndarray, last: int, run: int, max_gap: int) -> np.ndarray:
    """When the run that each sample is in started, -1 for samples that aren't above the limit."""
    before = np.concatenate(([last], times[:-1]))
    held = np.concatenate(([run >= 0], above[:-1]))
    opens = above & (~held | (times - before > max_gap))
    newest = np.maximum.accumulate(np.where(opens, np.arange(len(times)), -1))
    return np.where(above, np.where(newest < 0, run, times[newest]), -1)


def live_alerts(samples: DataFrame, rules: list[tuple] | None = None, max_gap_s: int = MAX_GAP_S,
                disorder_s: int = DISORDER_S) -> DataFrame:
    """One row per run of high readings, sent as soon as it has lasted long enough.

    Rules, series and runs are those of ``operators.alerts.sustained_alerts``. ``fired_at``, ``service``
    and ``reading`` are those of the first sample that fills the duration. Samples of one batch may come
    in any order. A sample that comes in a later batch than newer ones is put in its place if it is
    less than ``disorder_s`` older than the newest of all, and dropped otherwise. A run of which an alert
    was sent gives no other one, whatever arrives later. A task holds one series of a batch at a time: at four
    samples a minute, two million a year.
    """
    rules = rules or ALERT_RULES
    told = {alert: (severity, limit, seconds * MICROS_PER_SECOND) for alert, severity, _, limit, seconds in rules}
    gap, disorder = max_gap_s * MICROS_PER_SECOND, disorder_s * MICROS_PER_SECOND

    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        alert, instance = key
        severity, limit, duration = told[alert]
        last, run, *kept = state.get if state.exists else (-1, -1, [], [], [], [], [], [])
        new = pd.concat([pd.DataFrame(dict(zip(("time", "sample_id", "reading", "service"), kept[:4]))),
                         *[f[["time", "sample_id", "reading", "service"]] for f in frames]])
        new = new[new["time"] > last].sort_values(["time", "sample_id"], kind="stable")
        times, readings, services = new["time"].to_numpy(np.int64), new["reading"].to_numpy(float), new["service"].to_numpy(object)
        if not len(times):
            return
        starts = _run_starts(times, readings > limit, last, run, gap)
        full = (starts >= 0) & (times - starts >= duration)
        first = full & ~np.concatenate(([run >= 0 and last - run >= duration], full[:-1] & (starts[1:] == starts[:-1])))
        sent = list(zip(kept[4], kept[5]))
        fired = [k for k in np.flatnonzero(first) if all(times[k] < a or starts[k] > b for a, b in sent)]
        sent += [(int(starts[k]), int(times[k])) for k in fired]

        # What is older than the disorder allows is settled; the state keeps the rest.
        settled = int(np.searchsorted(times, times[-1] - disorder, "right"))
        if settled:
            last, run = int(times[settled - 1]), int(starts[settled - 1])
        sent = [(a, b) for a, b in sent if b >= last]
        ids = new["sample_id"].to_numpy(np.int64)
        state.update((last, run, *[column[settled:].tolist() for column in (times, ids, readings, services)],
                      [a for a, _ in sent], [b for _, b in sent]))
        silent = (int(times[-1]) + gap) // 1000 + 1
        state.setTimeoutTimestamp(max(silent, state.getCurrentWatermarkMs() + 1))
        yield pd.DataFrame({"alert": alert, "severity": severity, "service": services[fired], "instance": instance,
                            "started": starts[fired], "fired": times[fired], "reading": readings[fired]})

    wanted = samples.sparkSession.createDataFrame([(r[0], r[2]) for r in rules], "alert string, metric string")
    series = (samples.withWatermark("event_time", f"{disorder_s} seconds").join(F.broadcast(wanted), "metric")
              .select("alert", "instance", "event_time", epoch_micros("event_time").alias("time"), "sample_id", "reading", "service"))
    found = series.groupBy("alert", "instance").applyInPandasWithState(follow, _ALERT, _STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return found.select("alert", "severity", "service", "instance", F.timestamp_micros("started").alias("started_at"),
                        F.timestamp_micros("fired").alias("fired_at"), "reading")


def start_alerts(samples: DataFrame, output_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append alerts to a Parquet folder, each once, also across restarts."""
    return append_to_parquet(live_alerts(samples), output_path, checkpoint, available_now=available_now)

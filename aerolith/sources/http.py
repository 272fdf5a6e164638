"""Fetching one HTTP reply per key on executors.

The HTTP client is injected: ``get(key) -> (status, body)``. Requests are spread
over ``partitions`` tasks, which also caps how many calls run at once. A call
that raises gives a row with null status and null body, so failures are data.
Replies should be stored once per sweep before anything is derived from them,
because Spark may run a task again after a failure.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

REPLY_SCHEMA = "sweep_id long, zipcode string, status int, body string, fetched_at timestamp_ntz"


def fetch_each(
    requests: DataFrame,
    get: Callable[[str], tuple[int, str]],
    partitions: int = 8,
    clock: Callable[[], dt.datetime] = dt.datetime.now,
) -> DataFrame:
    """Call ``get`` once per ``(sweep_id, zipcode)`` request row.

    Returns ``sweep_id, zipcode, status, body, fetched_at``; ``fetched_at`` is
    ``clock()`` on the executor at the call (local wall-clock time by default),
    cut to whole seconds.
    """

    def call_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for key in batch["zipcode"]:
                when = clock().replace(microsecond=0)
                try:
                    status, body = get(key)
                except Exception:
                    status, body = None, None
                statuses.append(status)
                bodies.append(body)
                times.append(when)
            yield pd.DataFrame(
                {
                    "sweep_id": batch["sweep_id"].astype("int64"),
                    "zipcode": batch["zipcode"],
                    "status": pd.array(statuses, dtype="Int32"),
                    "body": bodies,
                    "fetched_at": pd.to_datetime(pd.Series(times, dtype="object")),
                }
            )

    spread = requests.select("sweep_id", "zipcode").repartition(partitions, "zipcode")
    return spread.mapInPandas(call_batch, REPLY_SCHEMA)

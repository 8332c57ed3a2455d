"""Purchases credited to the nearest page view while both logs stream in.

A view that arrives late can take over purchases credited before, so each
micro-batch writes the change in credits per page to a ledger; the report is the
ledger summed.  What is needed of earlier batches lives in Spark's keyed state,
in two steps:

1. per hour of a session, the views and purchases by second.  A purchase between
   the hour's first and last view is settled here.
2. per session, one summary of each hour: its first and last view and the
   purchases outside them.  Those go to the nearest view of the hours around.

A micro-batch reads the hours it has rows for and their nearest neighbours,
however long the history is, and a session that never ends is spread over tasks
by hour.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from shoptrail.functions.calendar import SECONDS_PER_HOUR
from shoptrail.functions.validity import SESSION, counted_transactions, counted_views
from shoptrail.streaming.batches import read_batches, write_batch

_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Views as seconds in order with the first page of each, purchases as seconds with their number.
_EVENTS = "view_seconds array<int>, view_pages array<string>, buy_seconds array<int>, buy_counts array<int>"
_HOUR_CHANGE = f"user_id string, session_id string, hour long, {_EVENTS}, pages array<string>, changes array<int>"


def nearest_page(seconds: list[int], pages: list[str], at: int) -> str | None:
    """Page of the view nearest to second ``at``; of two equally near the earlier one, None without views."""
    after = bisect_right(seconds, at)
    if after == 0:
        return pages[0] if pages else None
    if after == len(seconds) or at - seconds[after - 1] <= seconds[after] - at:
        return pages[after - 1]
    return pages[after]


def _credits(views: dict[int, str], purchases: dict[int, int]) -> Counter:
    seconds = sorted(views)
    pages = [views[s] for s in seconds]
    credited = Counter()
    for at, n in purchases.items():
        credited[nearest_page(seconds, pages, at)] += n
    del credited[None]
    return credited


def _add(total: Counter, change: Counter, sign: int = 1) -> None:
    for page, n in change.items():
        total[page] += sign * n


class SessionHours(StatefulProcessor):
    """Keeps each hour of a session; returns its summary and the credits that changed within the hour."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.events = handle.getValueState("events", _EVENTS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        stored = self.events.get()
        views = dict(zip(stored[0], stored[1])) if stored else {}
        purchases = Counter(dict(zip(stored[2], stored[3]))) if stored else Counter()
        changed = Counter()
        _add(changed, self._settled(views, purchases), -1)
        for row in rows:
            if row.page is None:
                purchases[row.timestamp] += 1
            else:
                views[row.timestamp] = min(row.page, views.get(row.timestamp, row.page))
        _add(changed, self._settled(views, purchases))
        changed = {page: n for page, n in changed.items() if n}

        seconds, bought = sorted(views), sorted(purchases)
        self.events.update((seconds, [views[s] for s in seconds], bought, [purchases[s] for s in bought]))
        ends = sorted({seconds[0], seconds[-1]}) if seconds else []
        outside = [s for s in bought if not self._inside(ends, s)]
        yield Row(
            user_id=key[0],
            session_id=key[1],
            hour=key[2],
            view_seconds=ends,
            view_pages=[views[s] for s in ends],
            buy_seconds=outside,
            buy_counts=[purchases[s] for s in outside],
            pages=list(changed),
            changes=list(changed.values()),
        )

    def close(self) -> None:
        pass

    @staticmethod
    def _inside(ends: list[int], at: int) -> bool:
        return bool(ends) and ends[0] <= at <= ends[-1]

    def _settled(self, views: dict[int, str], purchases: dict[int, int]) -> Counter:
        if not views or not purchases:
            return Counter()
        ends = [min(views), max(views)]
        return _credits(views, {at: n for at, n in purchases.items() if self._inside(ends, at)})


class SessionGaps(StatefulProcessor):
    """Credits purchases outside an hour's views to the nearest view of the hours around it."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.summaries = handle.getMapState("summaries", "hour long", _EVENTS)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        hours = sorted(k[0] for k in self.summaries.keys())
        read = {}

        def summary(hour: int):
            if hour not in read:
                read[hour] = self.summaries.getValue((hour,))
            return read[hour]

        changed = Counter()
        for row in rows:
            _add(changed, Counter(dict(zip(row.pages, row.changes))))
            place = bisect_left(hours, row.hour)
            known = place < len(hours) and hours[place] == row.hour
            around = [*self._until_views(reversed(hours[:place]), summary), *self._until_views(hours[place + known :], summary)]
            before = [summary(row.hour)] if known else []
            after = (row.view_seconds, row.view_pages, row.buy_seconds, row.buy_counts)
            gap = self._gap(around, row.hour)
            _add(changed, self._credited([*(s for _, s in around), *before], gap), -1)
            _add(changed, self._credited([*(s for _, s in around), after], gap))
            read[row.hour] = after
            self.summaries.updateValue((row.hour,), after)
            if not known:
                insort(hours, row.hour)
        for page, n in changed.items():
            if n:
                yield Row(page=page, delta=n)

    def close(self) -> None:
        pass

    @staticmethod
    def _until_views(hours, summary) -> Iterator[tuple]:
        """Hours in the given order up to the first one with views."""
        for hour in hours:
            yield hour, summary(hour)
            if summary(hour)[0]:
                return

    @staticmethod
    def _gap(around: list[tuple], hour: int) -> tuple[float, float]:
        """The stretch whose purchases depend on ``hour``: from the last view before it to the first one after it."""
        earlier = [s[0][-1] for h, s in around if h < hour and s[0]]
        later = [s[0][0] for h, s in around if h > hour and s[0]]
        return max(earlier, default=float("-inf")), min(later, default=float("inf"))

    @staticmethod
    def _credited(summaries: list[tuple], gap: tuple[float, float]) -> Counter:
        views = {second: page for s in summaries for second, page in zip(s[0], s[1])}
        purchases = {at: n for s in summaries for at, n in zip(s[2], s[3]) if gap[0] < at < gap[1]}
        return _credits(views, purchases)


@contextmanager
def _disk_backed_state(spark: SparkSession):
    """Streams started inside keep their state in RocksDB, which keyed state needs."""
    before = spark.conf.get(_STORE_CONF, None)
    spark.conf.set(_STORE_CONF, _STORE)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_STORE_CONF)
        else:
            spark.conf.set(_STORE_CONF, before)


def start_nearest_page_attribution(
    views: DataFrame, transactions: DataFrame, root: str, checkpoint: str, available_now: bool = True
):
    """Stream both logs; keep a ledger whose sum per page is the nearest-page attribution."""
    spark = views.sparkSession
    hour = F.floor(F.col("timestamp") / SECONDS_PER_HOUR).alias("hour")
    seen = counted_views(views).select(*SESSION, hour, "timestamp", "page")
    bought = counted_transactions(transactions).select(*SESSION, hour, "timestamp", F.lit(None).cast("string").alias("page"))
    changes = (
        seen.unionByName(bought)
        .groupBy(*SESSION, "hour")
        .transformWithState(SessionHours(), _HOUR_CHANGE, "append", "none")
        .groupBy(*SESSION)
        .transformWithState(SessionGaps(), "page string, delta long", "append", "none")
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        per_page = batch.groupBy("page").agg(F.sum("delta").alias("delta")).where("delta <> 0")
        write_batch(per_page, f"{root}/ledger", batch_id)

    stream = changes.writeStream.foreachBatch(write_changes).option("checkpointLocation", checkpoint)
    stream = stream.trigger(availableNow=True) if available_now else stream.trigger(processingTime="1 minute")
    with _disk_backed_state(spark):
        return stream.start()


def nearest_page_attribution_result(spark: SparkSession, root: str) -> DataFrame:
    """Credited purchases per page: the ledger summed."""
    ledger = read_batches(spark, f"{root}/ledger", "page string, delta long")
    totals = ledger.groupBy("page").agg(F.sum("delta").cast("long").alias("trans_per_page"))
    return totals.where(F.col("trans_per_page") > 0)

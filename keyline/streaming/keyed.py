"""Keyed state for logic of one's own, which sees each record with its position and in event order.

Records of a key are held back in the state store, in pieces of event time, until the
watermark has passed a piece.  A timer then hands the piece's records to the logic, one
after the other, with what the logic kept for the key.  So the result depends neither on the order
in which records land nor on how they are cut into batches.  One piece of one key is in
memory at a time.  What is kept for a key is dropped after a silence.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from keyline.functions.time import micros
from keyline.session import job_folder
from keyline.sources.logs import read_stream
from keyline.streaming.endings import before_end, finish, with_end
from keyline.streaming.run import start

_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

#: Takes what was kept for a key (None at first) and a record; gives what to keep and an output row or None.
Logic = Callable[[tuple | None, tuple], tuple[tuple, tuple | None]]


def _packed(rows: pd.DataFrame) -> bytes:
    table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpacked(packed: bytes) -> pd.DataFrame:
    source, parts = pa.BufferReader(packed), []
    while source.tell() < source.size():
        parts.append(pa.ipc.open_stream(source).read_pandas())
    return pd.concat(parts)


class InEventOrder(StatefulProcessor):
    """Runs ``logic`` over each key's records by ``at`` (event time in microseconds), partition and offset.

    The last field of what the logic keeps must be the event time of the key's newest record.
    """

    def __init__(self, logic: Logic, kept: str, output: list[str], piece_us: int, silence_us: int):
        self.logic, self.kept_schema, self.output = logic, kept, output
        self.piece_us, self.silence_us = piece_us, silence_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.waiting = handle.getMapState("waiting", "piece long", "rows binary")
        self.kept = handle.getValueState("kept", self.kept_schema)

    def _timer(self, piece: int) -> None:
        self.handle.registerTimer((piece + 1) * self.piece_us // 1000)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for frame in rows:
            for piece, part in frame.groupby(frame["at"] // self.piece_us):
                place = (int(piece),)
                before = self.waiting.getValue(place)[0] if self.waiting.containsKey(place) else b""
                self.waiting.updateValue(place, (bytes(before) + _packed(part),))
                self._timer(int(piece))
        return iter([])

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = expiredTimerInfo.getExpiryTimeInMs() * 1000
        place, state, found = (now // self.piece_us - 1,), self.kept.get(), []
        if self.waiting.containsKey(place):
            rows = _unpacked(self.waiting.getValue(place)[0])
            self.waiting.removeKey(place)
            # A record that landed twice counts once.
            for row in rows.drop_duplicates(["partition", "offset"]).sort_values(["at", "partition", "offset"]).itertuples(index=False):
                state, made = self.logic(state, row)
                if made is not None:
                    found.append(made)
            self.kept.update(state)
            self._timer((state[-1] + self.silence_us) // self.piece_us)
        elif state is not None and state[-1] + self.silence_us < now:
            self.kept.clear()
        if found:
            yield pd.DataFrame(found, columns=self.output)


def price_moves(share: float, silence_us: int) -> Logic:
    """An alert for each tick whose price is ``share`` or more away from that of the last alert.

    A key's first tick, and the first one after a silence, only set the price to compare with.
    """

    def step(state: tuple | None, tick: tuple) -> tuple[tuple, tuple | None]:
        if state is None or tick.at - state[1] > silence_us:
            return (tick.price, tick.at), None
        reference = state[0]
        if abs(tick.price - reference) < share * reference:
            return (reference, tick.at), None
        return (tick.price, tick.at), (tick.partition, tick.offset, tick.symbol, tick.at, tick.price, reference)

    return step


_ALERT = "partition int, offset long, symbol string, at long, price double, reference_price double"


def price_move_alerts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    share: float = 1 / 32,
    silence: str = "24h",
    lateness: str = "30 days",
    max_files_per_trigger: int | None = None,
    trigger: str | None = "available_now",
    input_ends: bool = True,
    piece: str = "1d",
) -> DataFrame:
    """Alert whenever a symbol's price has moved by ``share`` since its last alert.

    Ticks may land up to ``lateness`` behind the newest one.  ``input_ends`` tells that nothing more will
    land, so that the ticks still held back are processed too.  Ticks without a positive price don't count.
    """
    folder = folder or job_folder(spark, "price_move_alerts")
    ticks = read_stream(spark, data_dir, "price_ticks", max_files_per_trigger).where("price > 0")
    ticks = with_end(ticks, folder).withWatermark("ts", lateness).where(before_end()).select("symbol", "ts", "partition", "offset", "price", F.unix_micros("ts").alias("at"))
    silence_us = micros(silence)
    names = [column.split()[0] for column in _ALERT.split(", ")]
    logic = InEventOrder(price_moves(share, silence_us), "reference double, newest long", names, micros(piece), silence_us)
    alerts = ticks.groupBy("symbol").transformWithStateInPandas(logic, _ALERT, "Append", "eventTime")

    def run():
        before = spark.conf.get(_STORE_SETTING)
        spark.conf.set(_STORE_SETTING, _ROCKSDB)  # the one store that has timers
        try:
            writer = alerts.writeStream.outputMode("append").format("parquet").option("path", os.path.join(folder, "alerts"))
            return start(writer.option("checkpointLocation", os.path.join(folder, "checkpoint")), trigger)
        finally:
            spark.conf.set(_STORE_SETTING, before)

    run()
    if input_ends:
        finish(spark, folder, run)
    found = spark.read.schema(_ALERT).parquet(os.path.join(folder, "alerts"))
    return found.select("partition", "offset", "symbol", F.timestamp_micros("at").alias("ts"), "price", "reference_price")

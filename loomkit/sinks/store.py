"""A stored per-key totals table that accepts one batch of updates at a time.

A merge writes the batch's per-key partial totals as a delta folder and then
appends one row to a small commit log; the log row is the commit point, so a
merge that dies half-way leaves the table unchanged and can be rerun. Reading
the table combines the latest snapshot with the deltas committed after it
(sum or max per column, grouped by key). Every ``compact_every`` deltas the
combination is written as a new snapshot, so reads stay cheap, and a day's
merge costs work in proportion to that day's rows, not to the whole table.

A batch already in the log is skipped. Ids recorded by committed batches (line
ids, file paths) can be excluded from later batches, so nothing is counted
twice even when rows are delivered again. A snapshot also gathers the ids
recorded so far into one folder, and its log row names all batches up to it, so
opening a store reads at most ``compact_every + 1`` log rows and folders however
many batches have run.

Folders that a snapshot replaces stay until the next snapshot, for readers that
still use them. Then the store that wrote them deletes them.

Layout below the store's root::

    _commits/       one small JSON file per commit: seq, batch, kind, data, seen, batches
    delta-<uuid>/   partial totals of one batch
    staged-<uuid>/  partial totals or ids of several batches, a folder for each
    snap-<uuid>/    a full snapshot
    seen-<uuid>/    the ids merged by one batch, or all ids up to a snapshot
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomkit.sinks import fs

COMBINERS = ("sum", "max")


class TotalsStore:
    """Per-key totals under ``root``, combined column by column with sum or max.

    Without columns to combine it is a set of keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str],
        combine: Mapping[str, str],
        compact_every: int = 8,
    ) -> None:
        bad = {c: how for c, how in combine.items() if how not in COMBINERS}
        if bad:
            raise ValueError(f"unknown combiners: {bad}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.combine = dict(combine)
        self.compact_every = compact_every
        self._log: list[dict] | None = None
        self._written: set[str] = set()
        self._replaced: set[str] = set()

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def refresh(self) -> list[dict]:
        """Reads the commit log again, for example after another process merged."""
        names = [n for n in fs.list_names(self.spark, self._log_path) if n.endswith(".json")]
        log: list[dict] = []
        while names and not (log and log[0]["kind"] == "snapshot"):
            log.insert(0, json.loads(fs.read_text(self.spark, f"{self._log_path}/{names.pop()}")))
        self._log = log
        return log

    def commits(self) -> list[dict]:
        """The commit log from the last snapshot on, oldest first (one small row per commit)."""
        return self._log if self._log is not None else self.refresh()

    def batches(self) -> set[str]:
        """The names of all batches merged so far."""
        return {batch for r in self.commits() for batch in r["batches"]}

    def has_batch(self, batch: str) -> bool:
        return batch in self.batches()

    def _live_parts(self) -> list[str]:
        """The latest snapshot and the deltas committed after it."""
        parts: list[str] = []
        for r in self.commits():
            if r["kind"] == "snapshot":
                parts = [r["data"]]
            else:
                parts.append(r["data"])
        return [part for part in parts if part]

    def current(self) -> DataFrame | None:
        """The totals as of the last commit, or None before the first one."""
        parts = self._live_parts()
        if not parts:
            return None
        rows = self.spark.read.parquet(*parts)
        if not self.combine:
            return rows.select(*self.keys).distinct()
        aggs = []
        for c, how in self.combine.items():
            agg = F.sum(c) if how == "sum" else F.max(c)
            aggs.append(agg.cast(rows.schema[c].dataType).alias(c))
        return rows.groupBy(*self.keys).agg(*aggs)

    def _live_seen(self) -> list[str]:
        """The ids gathered by the latest snapshot and those recorded after it."""
        paths: list[str] = []
        for r in self.commits():
            if not r["seen"]:
                continue
            if r["kind"] == "snapshot":
                paths = [r["seen"]]
            else:
                paths.append(r["seen"])
        return paths

    def seen_ids(self) -> DataFrame | None:
        """Ids recorded by committed batches, or None when there are none."""
        paths = self._live_seen()
        if not paths:
            return None
        return self.spark.read.parquet(*paths)

    def _append_log(self, kind: str, data: str | None, seen: str | None, batches: list[str]) -> None:
        log = self.commits()
        seq = (log[-1]["seq"] + 1) if log else 1
        entry = {"seq": seq, "batch": batches[-1], "kind": kind, "data": data, "seen": seen, "batches": batches}
        fs.create_text(self.spark, f"{self._log_path}/{seq:020d}.json", json.dumps(entry))
        self._log = [entry] if kind == "snapshot" else [*log, entry]

    def _write(self, rows: DataFrame, kind: str) -> str:
        path = f"{self.root}/{kind}-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").parquet(path)
        self._written.add(path)
        return path

    def merge(self, batch: str, partial: DataFrame, seen: DataFrame | None = None) -> bool:
        """Adds one batch's per-key partial totals; returns False if it was already merged."""
        if self.has_batch(batch):
            return False
        data = self._write(partial.select(*self.keys, *self.combine), "delta")
        self._commit(batch, data, None if seen is None else self._write(seen, "seen"))
        return True

    def _commit(self, batch: str, data: str | None, seen: str | None) -> None:
        self._append_log("delta", data, seen, [batch])
        if len(self.commits()) > self.compact_every:
            self.compact()

    def merge_all(self, partials: DataFrame, by: str, batches: Sequence[str], seen: DataFrame | None = None) -> None:
        """Adds several batches in order, each from the rows whose ``by`` column names it.

        All rows are written by one job, a folder for each batch, and each batch
        is then committed from its folder as it is. The write is rebalanced, so
        that a batch holding most rows is split over several tasks.
        """
        new = [batch for batch in batches if not self.has_batch(batch)]
        folders = []
        for rows in (partials.select(by, *self.keys, *self.combine), seen):
            path = f"{self.root}/staged-{uuid.uuid4().hex}"
            if rows is not None:
                rows.hint("rebalance", by).write.mode("errorifexists").partitionBy(by).parquet(path)
            written = set(fs.list_names(self.spark, path))
            folders.append({batch: f"{path}/{by}={batch}" for batch in new if f"{by}={batch}" in written})
            self._written.update(folders[-1].values())
        for batch in new:
            self._commit(batch, folders[0].get(batch), folders[1].get(batch))

    def compact(self) -> None:
        """Writes the current totals as one snapshot that later reads start from."""
        current = self.current()
        if current is None:
            return
        parts, ids = self._live_parts(), self._live_seen()
        data = self._write(current, "snap")
        seen = self._write(self.seen_ids(), "seen") if len(ids) > 1 else next(iter(ids), None)
        self._append_log("snapshot", data, seen, sorted(self.batches()))
        for path in self._replaced:
            fs.delete_folder(self.spark, path)
        self._written -= self._replaced
        self._replaced = ({*parts, *ids} - {seen}) & self._written

"""Assign requests in arrival order, subject to a daily capacity per agent.

Spark ranks each profile once and stores the rankings as arrays of agent indices (the ``seat`` column).
Each assignment depends on all earlier ones that day, so a day's events stream through a single task,
and days run in parallel. The task does no scoring or sorting. It keeps a counter per agent and a cursor
per profile, and reads each ranking lazily, one page at a time.
"""

from __future__ import annotations

import sys
from collections import OrderedDict
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from matchdesk.config import PROFILE_COLUMNS, DEFAULT_WEIGHTS, Weights
from matchdesk.operators.availability import filter_valid_absences
from matchdesk.operators.relational import join_null_safe, union_all, with_summary
from matchdesk.operators.requests import distinct_profiles, deduplicate_requests
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.tiles import (
    Tiling,
    merge_runs,
    expand_run_positions,
    unpack_arrays,
    with_seats,
)
from matchdesk.sources.files import resolve_uri
from matchdesk.sources.scratch import (
    run_in_parallel,
    materialize,
    materialize_lookup,
    output_dir,
    qualify_path,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SEATS = 4096

# Maximum number of entries buffered across all of a task's cursors, at eight bytes per entry.
HELD_SEATS = 24_000_000

_AGENT_INDEX_DTYPE = np.dtype("<i4")
_ASSIGNMENT_SCHEMA = pa.schema(
    {"request_id": pa.int64(), "seat": pa.int32(), "agent_rank": pa.int64()}
)


def assign_in_arrival_order(
    scorebook: Scorebook,
    requests: DataFrame,
    capacity: int,
    weights: Weights = DEFAULT_WEIGHTS,
    assignments: DataFrame | None = None,
    absences: DataFrame | None = None,
    are_distinct: bool = False,
) -> DataFrame:
    """Assign each distinct request, ordered by time and id, to the best agent still under the daily ``capacity``.

    Existing ``assignments`` count toward their day's capacity, and agents are skipped during their ``absences``.
    Requests with no available agent or no timestamp get nulls. Set ``are_distinct`` if request ids are
    already unique, to skip the deduplication shuffle.
    """
    spark = requests.sparkSession
    deduped = (
        requests if are_distinct else deduplicate_requests(requests, "requested_at")
    )
    dated = deduped.selectExpr(
        "request_id",
        *PROFILE_COLUMNS,
        "requested_at",
        "date(requested_at) AS request_date",
    )
    dated, scorebook = run_in_parallel(
        spark, partial(materialize, dated), partial(with_seats, scorebook)
    )
    queue = dated.where("request_date IS NOT NULL")
    agent_indices = scorebook.cards.select("agent_id", "seat")

    folder = qualify_path(spark, output_dir(spark, None)).toUri().toASCIIString()
    rankings = _write_rankings(
        Tiling.of(scorebook, distinct_profiles(queue), weights), folder
    )
    events = [join_null_safe(queue, rankings, PROFILE_COLUMNS).drop(*PROFILE_COLUMNS)]
    days = queue.select("request_date").distinct()
    if assignments is not None:
        events.append(
            _build_used_capacity_events(assignments, days)
            .join(agent_indices, "agent_id")
            .drop("agent_id")
        )
    if absences is not None:
        events.append(
            _build_daily_absence_events(absences, days, capacity)
            .join(agent_indices, "agent_id")
            .drop("agent_id")
        )
    # Non-request events have a null request id, so they sort before requests with the same timestamp.
    sorted_events = (
        union_all(events)
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "request_date"
        )
        .sortWithinPartitions("request_date", "requested_at", "request_id")
        .drop("requested_at")
    )
    assigned = sorted_events.mapInArrow(
        partial(serve_events, folder, scorebook.size, capacity),
        from_arrow_schema(_ASSIGNMENT_SCHEMA),
    )
    scored = scorebook.score(
        assigned.join(dated, "request_id").join(scorebook.cards, "seat"), weights
    )
    matches = scored.select("request_id", "agent_id", "agent_rank", "final_score")
    return dated.select("request_id", "request_date").join(
        matches, "request_id", "left"
    )


def _write_rankings(tiling: Tiling, folder: str) -> DataFrame:
    """Write each profile's agent indices, best first, to ``folder`` and return the profiles with their ``file`` names.

    Each file is a raw array, so readers locate a page by offset and need no page index.
    File names are unique per task attempt, and short because they are shuffled with every request.
    """

    def write_ranking(runs: pa.Table) -> pa.Table:
        runs, (fs, path) = runs.sort_by("block"), resolve_uri(folder)
        file_name = (
            f"{runs['profile_id'][0].as_py():x}-{TaskContext.get().taskAttemptId():x}"
        )
        agent_indices = unpack_arrays(runs["seats"], np.int32)
        ranking = np.empty(len(agent_indices), _AGENT_INDEX_DTYPE)
        ranking[expand_run_positions(*merge_runs(runs))] = agent_indices
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as file:
            file.write(ranking.tobytes())
        return pa.table({"profile_id": runs["profile_id"][:1], "file": [file_name]})

    ranking_files = tiling.map_rankings(write_ranking, "profile_id long, file string")
    return materialize_lookup(
        tiling.profiles.join(ranking_files, "profile_id").drop("profile_id")
    )


def _build_used_capacity_events(assignments: DataFrame, days: DataFrame) -> DataFrame:
    """Build events for the capacity ``used`` per agent and day. They have no timestamp, so they sort first."""
    dated = assignments.selectExpr("agent_id", "date(assigned_at) AS request_date")
    relevant = dated.join(materialize_lookup(days), "request_date", "left_semi")
    return relevant.groupBy("request_date", "agent_id").agg(
        F.count("*").alias("used"), F.lit(0).alias("away")
    )


def _build_daily_absence_events(
    absences: DataFrame, days: DataFrame, capacity: int
) -> DataFrame:
    """Build start and end events for each of ``days`` an absence overlaps. One past midnight uses all capacity."""
    intervals = with_summary(
        filter_valid_absences(absences),
        days.agg(F.collect_list("request_date").alias("days")),
    )
    overlap_sql = "filter(days, day -> day BETWEEN date(starts_at) AND coalesce(date(ends_at), day))"
    return intervals.selectExpr(
        "agent_id", "starts_at", "ends_at", f"explode({overlap_sql}) AS request_date"
    ).selectExpr(
        "agent_id",
        "request_date",
        f"""inline(if(
            date(ends_at) = request_date,
            array(struct(starts_at AS at, 0L AS used, 1 AS away), struct(ends_at AS at, 0L AS used, -1 AS away)),
            array(struct(starts_at AS at, {capacity}L AS used, 0 AS away))
        )) AS (requested_at, used, away)""",
    )


class _RankingCursor:
    """Per-day cursor over a profile's ranking. Buffers the indices and ranks of agents who may have capacity left."""

    def __init__(self, read_page: Callable[[int], np.ndarray], offset: int):
        self.read_from = read_page
        self.read = offset
        self.held = 0
        self.seats = self.ranks = np.zeros(0, np.int32)

    def best(self, remaining: np.ndarray, is_available: np.ndarray) -> tuple[int, int]:
        """Return the first available agent's index and rank. Capacity is never regained, so full agents are dropped."""
        # Fast path: one of the next few agents is almost always available, which avoids scanning the whole buffer.
        while not (
            (mask := is_available.take(self.seats[:64])).any()
            or (mask := is_available.take(self.seats)).any()
        ):
            self._read_on(remaining, is_available)
        position = mask.argmax()
        result = self.seats[position], self.ranks[position]
        if remaining[self.seats[0]] <= 0:
            first_with_capacity = (
                remaining.take(self.seats[: position + 1]) > 0
            ).argmax()
            self.seats, self.ranks = (
                self.seats[first_with_capacity:],
                self.ranks[first_with_capacity:],
            )
        return result

    def _read_on(self, remaining: np.ndarray, is_available: np.ndarray) -> None:
        """Read pages until one has an available agent, keeping only agents with remaining capacity."""
        has_capacity = remaining.take(self.seats) > 0
        agent_indices = [self.seats[has_capacity]]
        ranks = [self.ranks[has_capacity]]
        while not is_available.take(agent_indices[-1]).any():
            if not len(page := self.read_from(self.read)):
                raise LookupError("No seat is free")
            positions = np.flatnonzero(remaining.take(page) > 0)
            agent_indices.append(page[positions])
            ranks.append(self.read + 1 + positions.astype(np.int32))
            self.read += len(page)
        self.seats, self.ranks = np.concatenate(agent_indices), np.concatenate(ranks)
        self.held = len(self.seats)


class _CursorCache:
    """LRU cache of one day's cursors. Each buffers the absent agents it has skipped, so the total can grow large.

    Above ``HELD_SEATS`` entries, the least recently used cursor is evicted. If its profile is requested
    again, it resumes from its first buffered entry, so eviction does not affect the results.
    """

    def __init__(self, read_page: Callable[[str, int], np.ndarray]):
        self.seats_from = read_page
        self.open = OrderedDict()
        self.passed = {}
        self.held = 0

    def best(
        self, file: str, remaining: np.ndarray, is_available: np.ndarray
    ) -> tuple[int, int]:
        """Return the index and rank of the first available agent in the ranking stored in ``file``."""
        cursor = self.open.pop(file, None) or _RankingCursor(
            partial(self.seats_from, file), self.passed.get(file, 0)
        )
        self.open[file], previous_size = cursor, cursor.held
        result = cursor.best(remaining, is_available)
        self.held += cursor.held - previous_size
        while self.held > HELD_SEATS:
            evicted_file, evicted_cursor = self.open.popitem(last=False)
            self.passed[evicted_file] = int(evicted_cursor.ranks[0]) - 1
            self.held -= evicted_cursor.held
        return result


def serve_events(
    folder: str, agents: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Process events sorted by day and time, and yield the agent index and rank for each assigned request."""
    read_page, day = _make_page_reader(folder), None
    for batch in batches:
        assigned = []
        for event in batch.to_pylist():
            if event["request_date"] != day:
                day = event["request_date"]
                cursors = _CursorCache(read_page)
                available_count = agents * (capacity > 0)
                remaining = np.full(agents, capacity)
                active_absences = np.zeros(agents, int)
                is_available = np.full(agents, capacity > 0)
            if event["request_id"] is None:
                idx = event["seat"]
                remaining[idx], active_absences[idx] = (
                    remaining[idx] - event["used"],
                    active_absences[idx] + event["away"],
                )
            elif available_count:
                idx, rank = cursors.best(event["file"], remaining, is_available)
                remaining[idx] -= 1
                assigned.append(
                    {"request_id": event["request_id"], "seat": idx, "agent_rank": rank}
                )
            else:
                continue
            was_available, is_available[idx] = (
                is_available[idx],
                remaining[idx] > 0 and not active_absences[idx],
            )
            available_count += int(is_available[idx]) - int(was_available)
        yield pa.RecordBatch.from_pylist(assigned, _ASSIGNMENT_SCHEMA)


def _make_page_reader(folder: str) -> Callable[[str, int], np.ndarray]:
    """Return a function that reads one page of a stored ranking from a given offset. Pages are not cached."""
    (fs, path), item_size = resolve_uri(folder), _AGENT_INDEX_DTYPE.itemsize

    @lru_cache(256)
    def open_file(file: str) -> pa.NativeFile:
        return fs.open_input_file(f"{path}/{file}")

    def read_page(file: str, offset: int) -> np.ndarray:
        return np.frombuffer(
            open_file(file).read_at(PAGE_SEATS * item_size, offset * item_size),
            _AGENT_INDEX_DTYPE,
        )

    return read_page

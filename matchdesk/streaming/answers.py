"""Rank agents for streaming requests using a stored statistics snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from matchdesk.config import PROFILE_COLUMNS, SCORE_COLUMNS
from matchdesk.operators.folding import normalize_requests
from matchdesk.operators.relational import join_null_safe
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.scorebook import Scorebook
from matchdesk.operators.serving import get_latest_release
from matchdesk.operators.shortlist import (
    RANKING_COLUMNS,
    join_rankings_to_requests,
    get_top_agents,
)
from matchdesk.schemas import ID, INT, TEXT, struct
from matchdesk.sources.scratch import materialize_with_count
from matchdesk.sources.store import StoredTable
from matchdesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    deduplicate_request_stream,
    run_stream,
)

_RANKED_AGENT = struct(
    agent_rank=LongType(),
    agent_id=ID,
    agent_name=TEXT,
    rating=DoubleType(),
    years_of_service=INT,
    **dict.fromkeys(SCORE_COLUMNS, DoubleType()),
)
_SHORTLIST_SCHEMA = StructType(
    [*struct(**dict.fromkeys(PROFILE_COLUMNS, TEXT)), *_RANKED_AGENT]
)
_ANSWER_SCHEMA = StructType(
    [*struct(request_id=ID, customer_name=TEXT, snapshot_version=INT), *_RANKED_AGENT]
)


def answers_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the answers table: each request's top agents and the snapshot version used to rank them."""
    return StoredTable(spark, f"{target}/answers", _ANSWER_SCHEMA)


def answer_requests(
    requests: DataFrame, target: str, k: int, trigger: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Append each streamed request's top ``k`` agents to the answers table exactly once, and return all answers.

    A run uses the latest release in ``target`` at startup. To switch to newer statistics, stop the stream,
    publish another release and restart it; it resumes from its checkpoint. Shortlists are cached
    per profile, so agents are ranked only for profiles not yet seen with this snapshot.
    """
    spark = requests.sparkSession
    release = get_latest_release(spark, target)
    answers = answers_table(spark, target)
    if release is None:
        raise FileNotFoundError(f"No snapshot has been released in {target}")
    scorebook = Scorebook.from_snapshot(release.stats, release.agents)
    shortlists = StoredTable(
        spark,
        f"{target}/shortlists/snapshot-{release.version}-top-{k}",
        _SHORTLIST_SCHEMA,
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        batch = normalize_requests(batch) if release.is_folded else batch
        cached_profiles = (
            shortlists.read().filter("agent_rank = 1").select(*PROFILE_COLUMNS)
        )
        new_profiles, count = materialize_with_count(
            join_null_safe(
                distinct_profiles(batch), cached_profiles, PROFILE_COLUMNS, "left_anti"
            )
        )
        if count:
            shortlists.replace(
                shortlists.read().unionByName(
                    get_top_agents(scorebook, new_profiles, k)
                ),
                version,
            )
        rankings = join_rankings_to_requests(batch, shortlists.read()).select(
            "request_id", *RANKING_COLUMNS
        )
        answers.append(
            rankings.withColumn("snapshot_version", F.lit(release.version)), version
        )

    run_stream(
        deduplicate_request_stream(requests.drop("requested_at")),
        process_batch,
        f"{target}/progress/answers",
        trigger,
    )
    return answers.read()

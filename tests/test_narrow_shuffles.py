"""Check that snapshots and searches shuffle only the data they need and preserve edge-case values."""

import pytest

from matchdesk import read_history
from matchdesk.operators import codes, stats
from matchdesk.operators.requests import distinct_profiles
from matchdesk.operators.search import AgentSearch
from matchdesk.operators.shortlist import build_agent_search, get_top_agents
from matchdesk.plans.sql import load_statement
from matchdesk.sources import scratch
from tests.support import assert_same_rows, run_sql


def test_snapshot_shuffles_facts_without_string_columns(spark, shuffled, messy_dir):
    snapshot_df = scratch.materialize(stats.snapshot(read_history(spark, messy_dir)))
    assert_same_rows(snapshot_df, run_sql(messy_dir, load_statement("stats_snapshot")))
    fact_schemas = [schema for schema in shuffled if "dimension" not in schema]
    assert not any("string" in schema.values() for schema in fact_schemas)
    assert ["assignment_id" in schema for schema in fact_schemas] == [False, True, True]


def test_dictionary_encoding_skips_high_cardinality_columns(
    spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(codes, "MAX_CODED_VALUES", 2)
    history = read_history(spark, messy_dir)
    assert not codes.DictionaryEncoding.of(history.bookings, "destination").lists
    assert_same_rows(
        stats.snapshot(history), run_sql(messy_dir, load_statement("stats_snapshot"))
    )


@pytest.mark.parametrize("count", [0, 14])
def test_dictionary_encoding_round_trips_edge_case_strings(spark, count):
    # The last two strings are synthetic test values and are not valid UTF-8.
    strings_expr = (
        "array(NULL, '', 'Mars', 'mars ', 'Märs', string(X'FF'), string(X'FE'))"
    )
    source_df = spark.range(count).selectExpr(
        "id", f"{strings_expr}[int(id % 7)] AS text", "string(NULL) AS blank"
    )
    encoding = codes.DictionaryEncoding.of(source_df, "text", "blank")
    encoded_df = scratch.materialize(encoding.encode(source_df))
    assert encoded_df.select("text").distinct().count() == min(count, 7)
    assert_same_rows(
        *(
            df.selectExpr("id", "hex(text)", "blank")
            for df in (encoding.decode(encoded_df), source_df)
        )
    )


def test_search_prunes_entries_below_min_threshold_per_list(
    messy_book, messy_requests, monkeypatch
):
    original_reaching = AgentSearch.reaching
    entry_counts = []

    def count_and_search(search, thresholds, **bounds):
        entry_counts.append(search.entries.count())
        return original_reaching(search, thresholds, **bounds)

    monkeypatch.setattr(AgentSearch, "reaching", count_and_search)
    pruned_result = get_top_agents(
        messy_book, distinct_profiles(messy_requests), 1
    ).toArrow()
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", 0)
    assert_same_rows(
        pruned_result, get_top_agents(messy_book, distinct_profiles(messy_requests), 1)
    )
    assert (
        entry_counts[0]
        < entry_counts[1]
        == build_agent_search(messy_book).entries.count()
    )

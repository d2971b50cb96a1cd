"""Tests for loading scripts and base tables. All script lines, including malformed ones, are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from matchdesk import StoredTable
from matchdesk.plans import loading
from matchdesk.plans.sql import load_statement
from matchdesk.sources.tables import SchemaMismatchError
from tests.support import assert_same_rows, records, run_sql, stopping_at, write_tables


def write_script_lines(tmp_path, table: str, lines) -> str:
    rows = [
        dict(line_id=i, script_name="s.sql", target_table=table, line_text=text)
        for i, text in enumerate(lines)
    ]
    return write_tables(tmp_path / "in", script_lines=rows)


def load(
    spark, tmp_path, job, table: str, lines: list[str]
) -> tuple[list[dict], dict[str, str]]:
    """Run a load job and return the loaded rows and the rejection reason for each quarantined line."""
    loaded = records(
        job(spark, write_script_lines(tmp_path, table, lines), tmp_path / "out")
    )
    rejected = records(StoredTable(spark, tmp_path / "out/quarantine" / table).read())
    return loaded, {row["line_text"]: row["reason"] for row in rejected}


def test_tuple_grammar(spark, tmp_path):
    well_formed = {
        "(1)": ["1"],
        " \t( -007.50 ,nUlL, 'NULL' )\r ; \r": ["-007.50", None, "NULL"],
        "('', '''', 'a''''b', ' x ', '),(', 'c:\\', '1, 2'),": [
            "",
            "'",
            "a''b",
            " x ",
            "),(",
            "c:\\",
            "1, 2",
        ],
        "('two\nlines', '🚀')": ["two\nlines", "🚀"],
    }
    malformed = [
        "(",
        "()",
        "(1,)",
        "(1 2)",
        "(1),;",
        "(1.)",
        "(.5)",
        "(+1)",
        "(1e3)",
        "(٣)",
        "(x)",
        "(NULLNULL)",
    ]
    malformed += [
        "('a' 'b')",
        "('a)",
        "('a\\'b')",
        "(1)\n",
        "(1), (2)",
        "(1) -- note",
        "(\u00a01)",
        '("a")',
    ]
    lines = [*well_formed, *malformed, "-- (1)", "", "\n(1)", "VALUES (1)"]
    parsed = {}
    for row in records(
        loading.load_tuple_rows(
            spark, write_script_lines(tmp_path, "any", lines)
        ).orderBy("field_no")
    ):
        assert row["well_formed"] == (row["field_no"] > 0)
        parsed.setdefault(lines[row["line_id"]], []).append(
            row["field_value"] if row["well_formed"] else "malformed"
        )
    assert parsed == {**well_formed, **{line: ["malformed"] for line in malformed}}


def test_long_lines_are_parsed_without_truncation(spark, tmp_path):
    lines = [
        "('" + "it''s " * 200_000 + "')",
        "(" + "1," * 50_000 + "2)",
        "('" + "''" * 200_000,
    ]
    fields_df = loading.load_tuple_rows(
        spark, write_script_lines(tmp_path, "any", lines)
    )
    sizes_df = (
        fields_df.selectExpr("line_id", "length(field_value) AS size")
        .groupBy("line_id")
        .sum("size")
    )
    assert dict(sizes_df.collect()) == {0: 1_000_000, 1: 50_001, 2: None}


def test_assignment_validation_rules_apply_in_order(spark, tmp_path):
    def make_line(key, name="'A'", timestamp="NULL"):
        return f"({key}, 1, {name}, 'Text', NULL, {timestamp}),"

    overlong_name = f"'{'x' * 101}'"
    invalid_timestamps = [
        "2080-02-30 00:00:00",
        "2080-01-01 24:00:00",
        "2080-01-01 00:00:60",
        "0999-01-01 00:00:00",
        "2080-01-01",
    ]
    rejected = {
        "(1, 2": "malformed",
        "(NULL, 'x')": "field_count",
        make_line("NULL", overlong_name, "7"): "bad_type",
        make_line("NULL", overlong_name): "null_key",
        make_line(1, overlong_name): "too_long",
        **{make_line(key): "bad_type" for key in ["1.0", "' 1'", "''", 2**63]},
        **{
            make_line(1, timestamp=f"'{timestamp}'"): "bad_type"
            for timestamp in invalid_timestamps
        },
    }
    accepted = [
        make_line(1, f"'{'🚀' * 100}'"),
        make_line(-(2**63), "42", "'1000-01-01 00:00:00'"),
        make_line("'2'", timestamp="'2081-03-09 02:30:00'"),
    ]
    loaded, reasons = load(
        spark,
        tmp_path,
        loading.load_assignments,
        "assignments",
        [*rejected, *accepted, make_line("'001'")],
    )
    assert reasons == {**rejected, make_line("'001'"): "duplicate_key"}
    assert {
        row["assignment_id"]: (row["customer_name"], row["assigned_at"])
        for row in loaded
    } == {
        1: ("🚀" * 100, None),
        -(2**63): ("42", datetime(1000, 1, 1)),
        2: ("A", datetime(2081, 3, 9, 2, 30)),
    }


def test_rejects_non_finite_ratings_and_years_overflowing_int(spark, tmp_path):
    values = [
        (1, f"4.{'0' * 60}1"),
        (1, "9" * 400),
        (1, "'NaN'"),
        (2**31, 4),
        (-(2**31), "'-3'"),
    ]
    lines = [
        f"({key}, {'NULL, ' * 7}{years}, {rating})"
        for key, (years, rating) in enumerate(values)
    ]
    loaded, reasons = load(spark, tmp_path, loading.load_agents, "agents", lines)
    assert {row["agent_id"]: row["rating"] for row in loaded} == {0: 4, 4: -3}
    assert reasons == dict.fromkeys(lines[1:4], "bad_type")


def test_revenue_is_rounded_before_overflow_check(spark, tmp_path):
    amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        f"0.004{'9' * 60}": "0",
        f"{'0' * 60}7": "7",
        "9999999999.994": "9999999999.99",
    }
    lines = [
        f"({'NULL, ' * 6}{amount}, NULL)"
        for amount in [*amounts, "9999999999.995", "9" * 60]
    ]
    loaded, reasons = load(spark, tmp_path, loading.load_bookings, "bookings", lines)
    assert {row["line_id"]: row["total_revenue"] for row in loaded} == dict(
        enumerate(map(Decimal, amounts.values()))
    )
    assert reasons == dict.fromkeys(lines[-2:], "bad_type")


def test_script_import_preserves_line_order_across_partitions(
    spark, tmp_path, with_settings
):
    with_settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [
        "DROP TABLE IF EXISTS agents;\r",
        "",
        *(f"({key}, 'stray\rreturn'),\r" for key in range(500)),
    ]
    (tmp_path / "agents table.txt").write_bytes("\n".join(lines).encode())
    imported_df = loading.import_scripts(
        spark, tmp_path / "in", agents=tmp_path / "agents table.txt"
    )
    expected = [
        (line_id, "agents table.txt", "agents", text)
        for line_id, text in enumerate(lines, start=1)
    ]
    assert sorted(map(tuple, imported_df.collect())) == expected


@pytest.mark.parametrize("step", ["assignments", "ranking"])
def test_pipeline_recovers_after_interrupted_run(spark, tmp_path, messy_dir, step):
    with stopping_at(tmp_path / step):
        loading.scripts_to_ranking(spark, messy_dir, tmp_path)
    ranking_df = loading.scripts_to_ranking(spark, messy_dir, tmp_path)
    assert_same_rows(
        ranking_df, run_sql(messy_dir, load_statement("ranking_from_scripts"))
    )
    for table in ("agents", "assignments", "bookings"):
        assert_same_rows(
            StoredTable(spark, tmp_path / table).read(),
            run_sql(messy_dir, load_statement(f"loaded_{table}")),
        )
    rejected = [
        row
        for table in (tmp_path / "quarantine").iterdir()
        for row in records(StoredTable(spark, table).read())
    ]
    assert_same_rows(rejected, run_sql(messy_dir, load_statement("script_rejects")))
    assert spark.table("v_agent_overall_stats").count() == ranking_df.count()


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"booking_id": [1]}, "has no column assignment_id"),
        ({"booking_id": ["1"]}, "is string, not bigint"),
    ],
)
def test_no_tables_are_replaced_on_schema_mismatch(spark, tmp_path, columns, complaint):
    data_dir = write_tables(tmp_path / "in")
    pq.write_table(
        pa.table(columns), next((tmp_path / "in/bookings.parquet").iterdir())
    )
    with pytest.raises(SchemaMismatchError, match=complaint):
        loading.replace_base_tables(spark, data_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_missing_column_in_any_file_raises_schema_mismatch(spark, tmp_path, messy):
    data_dir = write_tables(tmp_path / "in", **messy)
    agents_path = tmp_path / "in/agents.parquet"
    pq.write_table(
        pq.read_table(agents_path).drop_columns("rating"),
        agents_path / "z last.parquet",
    )
    with pytest.raises(SchemaMismatchError, match="agents has no column rating"):
        loading.replace_base_tables(spark, data_dir, tmp_path / "out")


def test_each_request_is_stored_once_as_valid_or_invalid(spark, tmp_path, messy_dir):
    checks = records(loading.validate_requests(spark, messy_dir, tmp_path))
    for table, is_valid in [("valid_requests", True), ("quarantine/requests", False)]:
        stored_ids = sorted(
            row.request_id
            for row in StoredTable(spark, tmp_path / table).read().collect()
        )
        assert stored_ids and stored_ids == sorted(
            row["request_id"] for row in checks if row["is_valid"] == is_valid
        )

from datetime import date

from matchdesk import cli
from tests.made_up import golden_tables
from tests.support import write_tables


def test_options_are_passed_to_job(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", **golden_tables())
    output_dir = str(tmp_path / "out")
    cli.main(
        [
            "rank_agents",
            data_dir,
            "--request-launch-location",
            "A",
            "--weights-default-score",
            "0",
            "--output",
            output_dir,
        ]
    )
    scores = {
        row.agent_id: row.final_score
        for row in spark.read.parquet(output_dir).collect()
    }
    assert scores == {1: 83.63, 2: 74.44, 3: 10.5, 4: 5.63, 5: 5.63}


def test_results_are_printed_by_default(spark, tmp_path, capsys):
    cli.main(["baseline_maxima", write_tables(tmp_path, **golden_tables())])
    assert "66.67" in capsys.readouterr().out


def test_every_job_has_subcommand_with_typed_options():
    parser = cli.build_arg_parser()
    assert all(job.__name__ in parser.format_help() for job in cli.iter_jobs())
    args = parser.parse_args(
        [
            "recency_weighted_stats",
            "in",
            "--as-of",
            "2080-02-29",
            "--half-life-days",
            "7.5",
        ]
    )
    assert (args.as_of, args.half_life_days) == (date(2080, 2, 29), 7.5)

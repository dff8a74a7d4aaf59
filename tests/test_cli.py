"""Test the command-line interface."""

import pytest
from wardlight import cli


def test_option_types_match_job_parameters():
    parse = cli.build_parser().parse_args
    assert parse(
        ["tune_logistic_penalty", "in", "out", "--penalties", "1", "2"]
    ).penalties == [1, 2]
    assert (
        parse(["mortality_features", "in", "out", "--no-export-stages"]).export_stages
        is False
    )
    with pytest.raises(SystemExit):
        parse(["refresh_event_features", "in", "out"])


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.discover_jobs())

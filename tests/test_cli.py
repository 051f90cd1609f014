"""End-to-end tests for the command-line interface, using synthetic data."""

import json

import pyarrow.parquet as pq
import pytest
from tests.support import rows
from tillhouse.cli import main
from tillhouse.plans.reports.buyers import stored_buyers
from tillhouse.schema import KEY_CHANGES, LINE_CHANGES, PRICE_UPDATES


def test_export_fails_for_nonexistent_store(spark, tmp_path):
    with pytest.raises(SystemExit, match="nothing has been published"):
        main(["export", str(tmp_path / "stoer"), str(tmp_path / "exports")], spark)


def test_query_command_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    main(
        ["query", "mailing_labels", awkward_dir, "--save", str(tmp_path / "labels")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "labels")).columns == [
        "customer_id",
        "customer_name",
        "line_1",
        "line_2",
    ]

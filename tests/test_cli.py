"""The command line runs a job over a table folder and stores its result in a new folder."""

import pytest

from marketlens.cli import main


def test_runs_a_report_with_a_parameter(spark, data_root, tmp_path):
    out = str(tmp_path / "top3")
    assert main(["top_products", f"{data_root}/sf0.001", out, "--param", "n=3"]) == 0
    stored = spark.read.parquet(out)
    assert stored.count() == 3 and stored.columns[0] == "product_id"


def test_refuses_an_existing_output(spark, data_root, tmp_path):
    out = str(tmp_path / "rows")
    main(["row_counts", f"{data_root}/sf0.001", out, "--format", "csv"])
    with pytest.raises(Exception):
        main(["row_counts", f"{data_root}/sf0.001", out])


def test_boolean_parameters(spark, data_root, tmp_path):
    out = str(tmp_path / "steep")
    assert main(["product_revenue_decline", f"{data_root}/sf0.01", out, "--param", "steepest=false"]) == 0
    mild = [r.product_id for r in spark.read.parquet(out).collect()]
    out2 = str(tmp_path / "steep2")
    main(["product_revenue_decline", f"{data_root}/sf0.01", out2, "--param", "steepest=true"])
    steep = [r.product_id for r in spark.read.parquet(out2).collect()]
    assert mild and steep and set(mild) != set(steep)

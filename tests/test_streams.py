"""Streams: the final tables equal the batch answers whatever the micro-batch sizes, across a restart and a replay."""

import os

import pyarrow.parquet as pq
import pytest
from marketlens.streaming import intake, revenue
from oracle import assert_same_rows, duck


def split_feed(source: str, folder: str, parts: int) -> list[str]:
    """Write the rows of one Parquet table, in stored order, as ``parts`` files with increasing times."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_intake_stream_across_batches(spark, tables, tmp_path):
    landing = str(tmp_path / "landing")
    split_feed(f"{tables}/sale_requests.parquet", landing, 4)
    root = str(tmp_path / "intake")
    intake.start_intake_stream(spark, landing, root).awaitTermination()
    got = intake.read_intake(spark, root)
    assert_same_rows(got, duck(tables), intake.SALE_REQUEST_INTAKE_STREAM_SQL)


def test_daily_revenue_stream_across_batches(spark, tables, tmp_path):
    landing = str(tmp_path / "landing")
    split_feed(f"{tables}/order_items.parquet", landing, 3)
    root = str(tmp_path / "daily")
    revenue.start_daily_revenue_stream(spark, tables, landing, root).awaitTermination()
    got = revenue.read_daily(spark, root)
    assert_same_rows(got, duck(tables), revenue.DAILY_REVENUE_STREAM_SQL)


def _stage(paths, landing):
    for path in paths:
        os.link(path, os.path.join(landing, os.path.basename(path)))


def test_intake_stream_survives_restart(spark, tables, tmp_path):
    staged = split_feed(f"{tables}/sale_requests.parquet", str(tmp_path / "all"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "intake")
    _stage(staged[:2], landing)
    intake.start_intake_stream(spark, str(landing), root).awaitTermination()
    _stage(staged[2:], landing)
    intake.start_intake_stream(spark, str(landing), root).awaitTermination()
    assert_same_rows(intake.read_intake(spark, root), duck(tables), intake.SALE_REQUEST_INTAKE_STREAM_SQL)


def test_daily_revenue_stream_survives_restart(spark, tables, tmp_path):
    staged = split_feed(f"{tables}/order_items.parquet", str(tmp_path / "all"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    root = str(tmp_path / "daily")
    _stage(staged[:1], landing)
    revenue.start_daily_revenue_stream(spark, tables, str(landing), root).awaitTermination()
    _stage(staged[1:], landing)
    revenue.start_daily_revenue_stream(spark, tables, str(landing), root).awaitTermination()
    assert_same_rows(revenue.read_daily(spark, root), duck(tables), revenue.DAILY_REVENUE_STREAM_SQL)


def feed_folder(tables, folder, name, parts):
    """The tables of a folder, with one of them cut into several files."""
    folder.mkdir()
    for file in os.listdir(tables):
        if file != f"{name}.parquet":
            os.symlink(f"{tables}/{file}", folder / file)
    split_feed(f"{tables}/{name}.parquet", f"{folder}/{name}.parquet", parts)
    return str(folder)


def batches_of(monkeypatch, module, method):
    """The last argument, mostly the micro-batch's number, of every call of a stream's batch function."""
    numbers, original = [], getattr(module, method)
    monkeypatch.setattr(module, method, lambda *args: (numbers.append(args[-1]), original(*args)))
    return numbers


def test_stored_lines_are_summed_by_size_not_by_file(spark, tables, tmp_path, monkeypatch):
    source = feed_folder(tables, tmp_path / "tables", "order_items", 4)
    numbers = batches_of(monkeypatch, revenue, "_add_batch")
    assert_same_rows(revenue.daily_revenue_stream(spark, source), duck(tables), revenue.DAILY_REVENUE_STREAM_SQL)
    assert set(numbers) <= {0, 1}  # Spark may add an empty one to clean up its state


def test_stored_requests_are_taken_in_by_size_not_by_file(spark, tables, tmp_path, monkeypatch):
    source = feed_folder(tables, tmp_path / "tables", "sale_requests", 4)
    numbers = batches_of(monkeypatch, intake, "_write_batch")
    assert_same_rows(intake.sale_request_intake_stream(spark, source), duck(tables), intake.SALE_REQUEST_INTAKE_STREAM_SQL)
    assert numbers == [0]

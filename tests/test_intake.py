"""Landed files of mixed format, some of them unusable. All files are made up."""

import pytest

from helpers import assert_same_rows, rows_of_spark
from stablewatch.plans import transfers as TR
from stablewatch.plans.inputs import Inputs
from stablewatch.sources.intake import take_in_files

ISO = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """The transfers as Parquet and two kinds of CSV, next to a CSV without
    amounts, a file that is no Parquet at all, and one that is damaged inside."""
    folder = tmp_path_factory.mktemp("landing")
    inp = Inputs(spark, sf0001)
    raw = TR.extract_transfers(inp.token_transfers, inp.tokens)
    part = lambda n: raw.where(f"block_number % 3 = {n}").coalesce(1)
    part(0).repartition(2).write.parquet(f"{folder}/a.parquet")
    part(1).write.option("header", True).option("timestampFormat", ISO).csv(f"{folder}/b.csv")
    other = part(2).select("block_number", "amount_raw", "to_addr", "from_addr", "log_index", "token_address", "tx_hash", "ts")
    other = other.withColumnsRenamed({"from_addr": "from", "to_addr": "to", "block_number": "block"})
    other.write.option("header", True).option("timestampFormat", ISO).csv(f"{folder}/c.csv")
    part(0).drop("amount_raw").write.option("header", True).csv(f"{folder}/d.csv")
    (folder / "broken.parquet").write_bytes(b"not a table")
    part(1).write.option("compression", "none").parquet(f"{folder}/e.parquet")
    (whole,) = (folder / "e.parquet").glob("part-*.parquet")
    data = bytearray(whole.read_bytes())
    data[4 : len(data) // 2] = b"\xff" * (len(data) // 2 - 4)
    (folder / "damaged.parquet").write_bytes(data)
    for file in (folder / "e.parquet").iterdir():
        file.unlink()
    return str(folder)


def test_flows_of_landed_files_equal_the_batch(spark, sf0001, landing):
    inp = Inputs(spark, sf0001)
    flows, manifest = TR.daily_flows_of_landed(spark, landing, inp.tokens, inp.address_labels)
    expected = TR.daily_flows(TR.classified_chain(inp))
    assert_same_rows(rows_of_spark(flows), rows_of_spark(expected, flows.columns))
    rows = {r.file.split("/landing")[-1].split("/", 1)[1]: r for r in manifest.collect()}
    reasons = {name.split("/")[0]: r.reason for name, r in rows.items() if r.status == "skipped"}
    assert set(reasons) == {"broken.parquet", "damaged.parquet", "d.csv"}
    assert reasons["d.csv"] == "lacks required columns: amount_raw"
    assert reasons["broken.parquet"].startswith("unreadable") and reasons["damaged.parquet"].startswith("unreadable")
    used = [r for r in rows.values() if r.status == "processed"]
    assert len(used) == 4
    assert sum(r.row_count for r in used) == TR.extract_transfers(inp.token_transfers, inp.tokens).count()


def test_same_rows_have_the_same_hash_in_any_format(spark, tmp_path):
    df = spark.createDataFrame([(1, "0x1", None), (2, None, "a,\"b\""), (2, None, "")], "n long, t string, u string")
    df.coalesce(1).write.parquet(f"{tmp_path}/one.parquet")
    df.orderBy("u").coalesce(1).write.option("header", True).csv(f"{tmp_path}/two.csv")
    rows, manifest = take_in_files(spark, str(tmp_path), "n long, t string, u string", ["n"])
    assert rows.count() == 6
    assert len({(r.row_count, r.rows_hash) for r in manifest.collect()}) == 1


def test_an_empty_folder_gives_no_rows(spark, tmp_path):
    rows, manifest = take_in_files(spark, str(tmp_path), "n long", ["n"])
    assert rows.count() == manifest.count() == 0

"""Validation jobs over the landed table: counts add up, samples follow input order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskframe.plans import validation


def test_split_counts_add_up(spark, small):
    judged = validation.judged(spark, small)
    total = judged.count()
    valid, folder = validation.split_and_quarantine(spark, small)
    rejected = spark.read.parquet(f"{folder}/rows").filter(F.col("outcome") == "rejected")
    assert valid.count() + rejected.count() == total
    assert rejected.filter(F.col("error").isNull()).count() == 0
    assert "raw" in rejected.columns


def test_require_labels_moves_unlabelled_rows(spark, small):
    valid, folder = validation.split_and_quarantine(spark, small, require_labels=True)
    assert valid.filter(F.col("is_fraud").isNull()).count() == 0
    summary = spark.read.json(f"{folder}/summary").first()
    assert summary["message"] == f"{summary['rows']} rows are missing is_fraud"


def test_inspection_report(spark, small):
    r = validation.inspect_transactions(spark, small, require_labels=True).first()
    assert r["total_rows"] == r["valid_rows"] + r["invalid_rows"]
    assert len(r["errors"]) == 21 and r["errors"][-1].endswith("rows are missing is_fraud")
    assert all(e.startswith("row ") for e in r["errors"][:20])


def test_error_sample_is_in_input_order(spark, small):
    rows = validation.error_sample(spark, small).collect()
    keys = [(r["source_file"], r["line_no"]) for r in rows]
    assert keys == sorted(keys) and [r["position"] for r in rows] == list(range(1, 21))


def test_csv_scan_returns_text_as_stored(spark, odd):
    scanned = validation.csv_scan(spark, odd)
    assert scanned.count() == spark.read.parquet(f"{odd}/raw_transactions.parquet").count()
    assert scanned.filter(F.col("amount").isNull()).count() == 0


def test_csv_round_trip(spark, small, tmp_path):
    from riskframe import contract
    from riskframe.operators import features as FO
    from riskframe.operators import validation as VO
    from riskframe.sources.csv import read_transaction_csv, write_transaction_csv

    valid = VO.valid_rows(validation.judged(spark, small))
    write_transaction_csv(FO.csv_columns(valid), str(tmp_path / "csv"))
    back = VO.valid_rows(VO.judge(read_transaction_csv(spark, str(tmp_path / "csv"))), extra=())
    cols = list(contract.TRANSACTION_FIELDS)
    assert back.count() == valid.count()
    assert back.select(*cols).exceptAll(valid.select(*cols)).count() == 0
    assert valid.select(*cols).exceptAll(back.select(*cols)).count() == 0


def test_csv_files_with_different_column_orders(spark, tmp_path):
    from riskframe.sources.csv import read_transaction_csv

    # Rows made up for the test.
    (tmp_path / "a.csv").write_text('transaction_id,amount,country\nt1,1.50,DE\nt2,,"F""R"\n')
    (tmp_path / "b.csv").write_text("note,country,transaction_id,amount\nx,US,t3,2\n")
    rows = read_transaction_csv(spark, str(tmp_path)).select("transaction_id", "amount", "country", "currency", F.element_at(F.split("source_file", "/"), -1))
    assert sorted(map(tuple, rows.collect())) == [("t1", "1.50", "DE", "", "a.csv"), ("t2", "", 'F"R', "", "a.csv"), ("t3", "2", "US", "", "b.csv")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_csv_rows_stay_whatever_the_header_holds(spark, tmp_path, multi_line):
    from riskframe.sources.csv import read_transaction_csv

    # Rows made up for the test.
    (tmp_path / "a.csv").write_text("id,amount,country\nt1,1.50,DE\nt2,2,FR\n")
    (tmp_path / "b.csv").write_text(",".join([*(f"x{k}" for k in range(80)), "transaction_id", "amount"]) + "\n" + "," * 80 + "t3,3\n")
    (tmp_path / "c.csv").write_text('\n"a ""note""",transaction_id\nx,transaction_id\ny,t4\n')
    rows = read_transaction_csv(spark, str(tmp_path), multi_line=multi_line).select("transaction_id", "amount", "country")
    assert sorted(map(tuple, rows.collect())) == [("", "1.50", "DE"), ("", "2", "FR"), ("t3", "3", ""), ("t4", "", ""), ("transaction_id", "", "")]


def test_csv_rows_carry_their_line_across_splits(spark, tmp_path):
    from riskframe.sources.csv import read_transaction_csv

    for name, header in (("a.csv", "transaction_id,amount"), ("b.csv", "amount,x,transaction_id")):
        lines = [header, *(f"{name}{k},1" if name == "a.csv" else f'"1,5",,{name}{k}' for k in range(2, 400))]
        lines[7] = ""  # blank lines count, but are no rows
        (tmp_path / name).write_text("\n".join(lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        rows = read_transaction_csv(spark, str(tmp_path)).select("transaction_id", "line_no", "amount").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.transaction_id, r.line_no) for r in rows} == {(f"{name}{k}", k) for name in ("a.csv", "b.csv") for k in range(2, 400) if k != 8}
    assert len(rows) == 2 * 397 and {r.amount for r in rows} == {"1", "1,5"}

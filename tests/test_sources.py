"""Reading raw export files: header alignment, header checks, sheets."""

from __future__ import annotations

import os

import pytest

from costbook.sources import sheets
from costbook.sources.ledger import read_ledger_csv, read_withdrawals_csv


def write(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_ledger_files_align_by_header_name(spark, scratch_dir):
    a = write(
        os.path.join(scratch_dir, "a.csv"),
        "User_ID,UTC_Time,Account,Operation,Coin,Change,Remark\n"
        "1,2024-01-01 10:00:00,Spot,Transaction Buy,ETH,0.5,\n",
    )
    b = write(
        os.path.join(scratch_dir, "b.csv"),
        "Change,Coin,Operation,Account,UTC_Time,User_ID\n-100,BRL,Transaction Spend,Spot,2024-01-01 10:00:00,1\n",
    )
    c = write(
        os.path.join(scratch_dir, "c.csv"),
        "User_ID,UTC_Time,Account,Operation,Coin,Change,Remark\n2,2024-01-02 10:00:00,Spot,Deposit,BRL,7,\n",
    )
    legs = read_ledger_csv(spark, [a, b, c])
    got = sorted((r.operation, r.coin, r.change) for r in legs.collect())
    assert got == [("Deposit", "BRL", 7.0), ("Transaction Buy", "ETH", 0.5), ("Transaction Spend", "BRL", -100.0)]
    # all files are read by one scan, beside the table of their headers
    assert legs._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2


def test_ledger_files_with_quotes_gaps_and_extra_columns(spark, scratch_dir):
    quoted = write(
        os.path.join(scratch_dir, "quoted.csv"),
        '\ufeff"User_ID","UTC_Time","Account","Operation","Coin","Change"\r\n"1","2024-01-01 10:00:00","Spot, main","Deposit","","5"\r\n',
    )
    wide = write(
        os.path.join(scratch_dir, "wide.csv"),
        "Note,Coin,Remark,Operation,Account,UTC_Time,Change,User_ID\ncoin,BRL,,Deposit,Spot,2024-01-02 10:00:00,6,2\n",
    )
    empty = write(os.path.join(scratch_dir, "none.csv"), "User_ID,UTC_Time,Account,Operation,Coin,Change\n")
    got = sorted((r.user_id, r.account, r.coin, r.change) for r in read_ledger_csv(spark, [quoted, wide, empty]).collect())
    assert got == [(1, "Spot, main", None, 5.0), (2, "Spot", "BRL", 6.0)]


def test_ledger_file_missing_a_header_is_an_error(spark, scratch_dir):
    bad = write(os.path.join(scratch_dir, "bad.csv"), "User_ID,UTC_Time,Account,Operation,Change\n1,x,Spot,Deposit,1\n")
    with pytest.raises(ValueError, match="coin"):
        read_ledger_csv(spark, [bad])


def test_withdrawal_export(spark, scratch_dir):
    # made-up addresses and transaction ids for the test
    path = write(
        os.path.join(scratch_dir, "w.csv"),
        "User_ID;Date(UTC+0);Coin;Amount;Fee;Address;TXID;Status\n"
        "1;24-03-22 16:55:50;ETH;1.5;0.01;0xabc;tx1;Completed\n"
        "1;24-03-22 16:55:50;ETH;1.5;0.01;0xabc;tx1;Completed\n"
        "1;24-03-23 08:00:00;BTC;0.1;0;0xdef;;Cancelled\n",
    )
    got = sorted((r.id, str(r.date), r.currency_tax, r.destiny) for r in read_withdrawals_csv(spark, [path]).collect())
    assert got == [("24-03-22 16:55:50", "2024-03-22", "ETH", "0xabc"), ("24-03-23 08:00:00", "2024-03-23", "BTC", "0xdef")]


def test_legacy_sheet_checks_headers(spark):
    df = spark.createDataFrame([(1, "01/02/2017", "AAAA3")], "portfolio_id long, data string, papel string")
    with pytest.raises(ValueError, match="qtde"):
        sheets.read_legacy_sheet(df)


def test_trade_sheet_rejects_with_reasons(spark):
    rows = [
        (1, 1, "05/01/2024", "AAA", 10.0, "R$ 5,00", "R$ -"),
        (1, 1, "05/01/2024", "AAA", 10.0, "R$ 5,00", "R$ -"),
        (1, 2, "31/02/2024", "AAA", 10.0, "5", "0"),
        (1, 3, "06/01/2024", "AAA", None, "5", "0"),
        (1, 4, "07/01/2024", "AAA", 1.0, "5", "0"),
        (1, 4, "07/01/2024", "BBB", 1.0, "5", "0"),
    ]
    raw = spark.createDataFrame(
        rows, "portfolio_id long, sheet_row long, date string, ticker string, quantity double, price string, taxes string"
    )
    trades, rejected = sheets.read_trade_sheet(raw)
    assert [(r.seq, r.price, r.taxes) for r in trades.collect()] == [(1, 5.0, 0.0)]
    assert sorted((r.sheet_row, r.reason) for r in rejected.collect()) == [
        (2, "date"), (3, "quantity"), (4, "duplicate_key"), (4, "duplicate_key")
    ]
    checked = sheets.conform_trade_sheet(raw)
    assert checked.count() == len(rows)

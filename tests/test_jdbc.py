"""The set-based statement that applies a staged batch to a warehouse table."""

from __future__ import annotations

from ferrolake.sources.jdbc import merge_statement


def test_mysql_upsert_statement():
    sql = merge_statement("news", "news_staging", ["link", "title", "summary"], ["link"], ["summary"])
    assert sql == ("INSERT INTO news (link, title, summary) SELECT link, title, summary FROM news_staging "
                   "ON DUPLICATE KEY UPDATE summary = VALUES(summary)")


def test_standard_merge_statement():
    sql = merge_statement("fact", "fact_staging", ["a", "b", "v"], ["a", "b"], ["v"], dialect="ansi")
    assert sql == ("MERGE INTO fact t USING fact_staging s ON (t.a = s.a AND t.b = s.b) "
                   "WHEN MATCHED THEN UPDATE SET v = s.v "
                   "WHEN NOT MATCHED THEN INSERT (a, b, v) VALUES (s.a, s.b, s.v)")


def test_insert_only_statement_keeps_existing_rows():
    sql = merge_statement("time_dim", "time_dim_staging", ["time_key", "year"], ["time_key"], [])
    assert sql.endswith("ON DUPLICATE KEY UPDATE time_key = time_key")

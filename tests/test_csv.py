"""CSV snapshots: decoding, record splitting and round trips."""

import csv
import io
import os


from paylens.plans import files

# Made-up records covering quoting, line ends, edge spaces and empty fields.
ODD_ROWS = [
    (" 数据分析师 ", "15-25K", "南京·江宁区", "数据分析师\r\n-K\n3-5年\n本科\n示例科技\n南京·江宁区"),
    ('说"引号"', "8,000-12,000", None, "a,b\nc"),
    ("", "12K", "  ", "x\ry"),
]


def test_snapshot_files_match_python_csv(spark, small_dir):
    got = files.read_csv_encoding_fallback(spark, small_dir).collect()
    raw = spark.read.parquet(f"{small_dir}/snapshot_files.parquet").select("file_id", "content").collect()
    want = []
    for r in raw:
        b = bytes(r["content"])
        try:
            text, enc = b.decode("utf-8"), "utf-8"
        except UnicodeDecodeError:
            text, enc = b.decode("gbk"), "gbk"
        text = text.removeprefix("\ufeff")
        records = list(csv.reader(io.StringIO(text, newline="")))
        for i, rec in enumerate(records[1:], start=1):
            want.append((r["file_id"], i, enc, *[v if v != "" else None for v in rec]))
    assert sorted(tuple(x) for x in got) == sorted(want)


def test_export_roundtrip_keeps_values(spark, small_dir):
    back = files.export_csv_roundtrip(spark, small_dir)
    from paylens.plans import postings

    want = postings.export_view(spark, small_dir).drop("row_no")
    norm = lambda df: sorted(tuple(None if v == "" else v for v in r) for r in df.collect())
    assert norm(back) == norm(want)


def test_clean_table_roundtrip_names(spark, small_dir):
    back = files.clean_table_roundtrip(spark, small_dir)
    from paylens.plans import postings

    assert back.count() == postings.clean_table(spark, small_dir).count()
    assert "has_machine_learning" in back.columns


def test_empty_table_round_trips(spark, small_dir, scratch):
    from paylens.plans import files

    spark.read.parquet(f"{small_dir}/postings_raw.parquet").limit(0).write.parquet(f"{scratch}/postings_raw.parquet")
    assert files.write_raw_csv_roundtrip(spark, scratch).collect() == []
    assert files.export_csv_roundtrip(spark, scratch).collect() == []

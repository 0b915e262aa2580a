"""Jobs over CSV snapshots: reading the collector's files, writing snapshots and
exports, and storing the clean table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.operators import cleaning, reports
from paylens.plans.postings import clean_table, raw_postings, stored_clean_table
from paylens.session import work_dir
from paylens.sources import csv_files
from paylens.sources.tables import load_clean_table, place_for, read_table, store_clean_table

log = logging.getLogger("paylens")

FILE_KEYS = ("file_id", "record_no")
EXPORT_TYPES = {
    "title": "string",
    "city_clean": "string",
    "degree_label": "string",
    "exp_years": "double",
    "min_salary": "double",
    "max_salary": "double",
    "avg_salary": "double",
    "skill_tags": "string",
    "raw_text": "string",
}


def snapshot_records(spark: SparkSession, data_dir: str, utf8_only: bool = False) -> DataFrame:
    """Every record of every stored snapshot file, decoded by its own encoding."""
    files = read_table(spark, data_dir, "snapshot_files").select("file_id", "content")
    decoded = csv_files.decode_files(spark, files)
    if utf8_only:
        decoded = decoded.where(F.col("encoding") == "utf-8")
    return csv_files.parse_csv_text(decoded, keep=("file_id", "encoding")).select(
        "file_id", "record_no", "encoding", *csv_files.RAW_CSV_COLUMNS
    )


def read_postings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the UTF-8 snapshot files with the declared four-column schema."""
    return snapshot_records(spark, data_dir, utf8_only=True).drop("encoding")


def read_csv_encoding_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every snapshot file, UTF-8 when valid, else GBK."""
    return snapshot_records(spark, data_dir)


def _store_and_report(spark: SparkSession, clean: DataFrame, obs: Observation, path: str, order_cols) -> DataFrame:
    cleaning.to_stored_names(clean).write.parquet(path)
    cleaning.log_clean_funnel(obs)
    stored = load_clean_table(spark, path)
    for r in stored.orderBy(*[F.desc(c) for c in order_cols]).limit(5).select("city_clean", "raw_text").collect():
        log.info("spot check: %s | %s", r["city_clean"], (r["raw_text"] or "").replace("\n", " / ")[:80])
    return stored


def clean_snapshot_files(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Read every snapshot file, clean the records and store them as the newest clean table at ``path``."""
    obs = Observation("clean_snapshot_files")
    clean = cleaning.clean_postings(snapshot_records(spark, data_dir), id_cols=FILE_KEYS, observation=obs)
    stored = _store_and_report(spark, clean, obs, place_for(spark, path, "clean-snapshots"), FILE_KEYS)
    return stored.select(*FILE_KEYS, *cleaning.CLEAN_COLUMNS)


def _write_export(export: DataFrame, path: str) -> None:
    wrote = csv_files.write_csv(cleaning.with_export_headers(export), path)
    log.info("export %s: %s", "written" if wrote else "skipped (no rows)", path)


def snapshot_files_to_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """From snapshot files to the clean table and the readable export (CSV), stored as the
    newest versions at ``path``/clean_table and ``path``/export."""
    clean = clean_snapshot_files(spark, data_dir, path and f"{path}/clean_table")
    export = cleaning.export_view(clean, id_cols=FILE_KEYS)
    _write_export(export, place_for(spark, path and f"{path}/export", "snapshot-export"))
    return export


def export_clean_postings(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Reload the stored clean table, band it again, label it and export it as CSV, the
    newest version at ``path``, reporting the summary, the mean per label and the box statistics."""
    export = cleaning.export_view(stored_clean_table(spark, data_dir))
    _write_export(export, place_for(spark, path, "clean-export"))
    summary = reports.export_summary(export).first()
    log.info("exported %d rows, mean monthly pay %s", summary["n_rows"], summary["mean_salary"])
    for r in reports.salary_by_degree_label(export).collect():
        log.info("mean pay %s: %.2f", r["degree_label"], r["mean_salary"])
    for r in reports.salary_box_stats(export).collect():
        log.info("box %s", r.asDict())
    return export


def write_raw_csv_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the raw postings snapshot as CSV, the newest version at ``path``, and read it back."""
    path = place_for(spark, path, "raw-snapshot")
    raw = raw_postings(spark, data_dir).select(*csv_files.RAW_CSV_COLUMNS)
    if not csv_files.write_csv(raw, path):
        return raw.limit(0)
    return csv_files.read_written_csv(spark, path, csv_files.RAW_CSV_COLUMNS)


def clean_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean table twice (the second write replaces the first) and read it back."""
    path = f"{work_dir(spark, 'clean-roundtrip')}/clean"
    clean = clean_table(spark, data_dir)
    store_clean_table(clean, path)
    store_clean_table(clean, path, replace=True)  # the second write replaces the first
    return load_clean_table(spark, path).select("row_no", *cleaning.CLEAN_COLUMNS)


def export_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export under its Chinese headers and read it back typed."""
    path = f"{work_dir(spark, 'export-roundtrip')}/export"
    export = cleaning.export_view(clean_table(spark, data_dir))
    if not csv_files.write_csv(cleaning.with_export_headers(export), path):
        return export.limit(0).select(*[F.col(c).cast(t).alias(c) for c, t in EXPORT_TYPES.items()])
    headers = [h for _, h in cleaning.vocab.EXPORT_HEADERS]
    back = csv_files.read_written_csv(spark, path, headers)
    return cleaning.from_export_headers(back).select(
        *[F.col(c).cast(t).alias(c) for c, t in EXPORT_TYPES.items()]
    )

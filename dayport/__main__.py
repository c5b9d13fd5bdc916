"""Run one job from the command line, for any scheduler to call.

    python -m dayport daily_parquet_export --tables /data/tables \
        --param run_date=2024-04-11 --param out_root=s3a://bucket/path/to

Jobs over catalog tables and files take no table folder:

    python -m dayport publish_table_day --param schema=sales --param table=orders \
        --param ts_col=updated_at --param out_root=s3a://bucket/exports
    python -m dayport load_files --param storage_root=s3a:// --param bucket=landing \
        --param key=incoming/orders/ --param table=orders --param options=csv

``--param name=value`` passes a keyword argument (numbers are converted);
without ``run_date`` the daily jobs use today in UTC.  With ``--output``
the job's resulting rows are also written there as Parquet; otherwise the
number of rows is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from dayport.plans import approx, csvjobs, delivery, exports, history, ledger, loads, migration, mirror, publishing, quality, runs, storage

JOBS = {
    fn.__name__: fn
    for fn in (
        exports.daily_parquet_export,
        exports.daily_accounts_parquet_export,
        exports.range_export_by_day,
        exports.backfill_missed_days,
        exports.full_snapshot_export,
        csvjobs.daily_csv_export_delivery,
        csvjobs.export_size_capped_csv,
        csvjobs.export_day_manifest,
        csvjobs.export_csv_roundtrip,
        csvjobs.export_load_roundtrip_diff,
        csvjobs.late_rows_catchup_delivery,
        csvjobs.csv_unexportable_columns,
        loads.target_schema_mapping,
        loads.load_spec_resolution,
        loads.load_reject_report,
        loads.landed_file_profile,
        loads.bookings_csv_to_parquet,
        loads.run_bulk_load,
        mirror.booking_mirror_upsert,
        storage.list_export_files,
        storage.orphaned_temporary_objects,
        storage.stale_export_objects,
        storage.storage_usage_by_prefix,
        storage.prefix_tree_usage,
        storage.resent_object_detection,
        delivery.delivery_reconciliation,
        delivery.remote_path_collisions,
        delivery.delivery_retry_stats,
        delivery.delivery_latency_by_day,
        runs.run_freshness,
        runs.missed_run_days,
        runs.run_duration_profile,
        quality.never_exported_rows,
        quality.timestamp_anomalies,
        quality.exact_duplicate_rows,
        quality.latest_booking_versions,
        quality.accounts_current,
        quality.slice_volume_by_day,
        quality.late_rows_missed_by_export,
        quality.export_volume_anomaly,
        approx.approx_distinct_accounts_per_day,
        approx.approx_note_width_quantiles,
        approx.approx_top_accounts,
        approx.sampled_export_preview,
        delivery.delivery_manifest_check,
        history.bookings_with_account_then,
        ledger.load_ledger,
    )
}
#: Jobs whose parameters name all they read.
CATALOG_JOBS = {fn.__name__: fn for fn in (publishing.publish_table_day, loads.load_files, migration.migrate_schema)}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m dayport", description="Run one dayport job.")
    parser.add_argument("job", choices=sorted(JOBS | CATALOG_JOBS))
    parser.add_argument("--tables", help="folder of the Parquet tables the job reads")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--output", help="also write the job's rows here as Parquet")
    args = parser.parse_args(argv)
    if args.job in JOBS and args.tables is None:
        parser.error(f"{args.job} needs --tables")
    return args


def run(spark: SparkSession, argv: list[str]) -> int:
    """Run the job named in ``argv`` on ``spark``; returns its row count."""
    args = parse_args(argv)
    params = {}
    for item in args.param:
        name, sep, value = item.partition("=")
        if not sep:
            raise SystemExit(f"--param needs NAME=VALUE, got {item!r}")
        params[name] = _value(value)
    result = CATALOG_JOBS[args.job](spark, **params) if args.job in CATALOG_JOBS else JOBS[args.job](spark, args.tables, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        return spark.read.parquet(args.output).count()
    return result.count()


def main() -> None:
    spark = SparkSession.builder.appName("dayport").getOrCreate()
    print(run(spark, sys.argv[1:]))


if __name__ == "__main__":
    main()

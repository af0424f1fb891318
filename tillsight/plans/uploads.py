"""Jobs over uploaded sales exports: CSV files (``uploaded_files``) and workbooks (``uploaded_workbooks``).

Each upload is validated and cleaned on its own and, once accepted, treated as a data set of its own: its own snapshot,
customer count, ranks and cohorts. Customer numbers are local to a file, so every per-file job groups by ``path``; the
grouped operators spread even a file holding most of all lines over many tasks.

:func:`ingest` appends accepted uploads to a lines table and can be stopped and rerun at any point without losing or
repeating one.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import cohorts, funnel, reports, targeting
from tillsight.operators.cleaning import (
    BAD_CUSTOMER_ID,
    BAD_DATE,
    BAD_NUMBER,
    KEPT,
    REQUIRED_COLUMNS,
    kept_lines,
    tag_lines,
)
from tillsight.operators.ranking import add_rank
from tillsight.operators.rfm import reported, score_transactions
from tillsight.operators.segments import DEFAULT_EXPORT_SEGMENTS
from tillsight.session import checkpoint_dir
from tillsight.sources.sinks import write_csv_files, written_table
from tillsight.sources.tables import read_table
from tillsight.sources.uploads import EMPTY, MISSING_COLUMN, UNSUPPORTED, raw_upload_lines
from tillsight.sources.workbooks import raw_workbook_lines
from tillsight.streaming.store import BatchLog

CLEANED = ("customer_id string, invoice string, invoice_date timestamp_ntz, quantity decimal(18,4), "
           "price decimal(18,4), revenue decimal(38,8)")
LINES_SCHEMA = f"path string, line_number bigint, {CLEANED}"
SHEET_LINES_SCHEMA = f"path string, sheet string, row_number bigint, {CLEANED}"
REPORT_SCHEMA = "path string, status string, reason string, lines_read bigint, lines_kept bigint"


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploaded_files").select("path", "content")


def read_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "uploaded_workbooks").select("path", "content")


def report_on(tagged: DataFrame, number: str = "line_number") -> DataFrame:
    """Per upload: accepted or rejected, the first failing check, lines read and kept."""
    tag = F.col("clean_tag")
    every_column = (1 << len(REQUIRED_COLUMNS)) - 1
    files = tagged.groupBy("path").agg(
        F.max("unsupported").alias("_unsupported"), F.bit_or("present").alias("_present"),
        F.count(number).alias("lines_read"), F.count_if(tag == KEPT).alias("_kept"),
        *[F.max(tag == bad).alias(bad) for bad in (BAD_CUSTOMER_ID, BAD_NUMBER, BAD_DATE)])
    reason = F.when(F.col("_unsupported"), UNSUPPORTED).when(
        F.coalesce("_present", F.lit(0)) != every_column, MISSING_COLUMN)
    for bad in (BAD_CUSTOMER_ID, BAD_NUMBER, BAD_DATE):
        reason = reason.when(F.col(bad), bad)
    reason = reason.when(F.col("_kept") == 0, EMPTY)
    return files.select(
        "path", F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"), reason.alias("reason"),
        F.when(F.col("_unsupported"), 0).otherwise(F.col("lines_read")).cast("bigint").alias("lines_read"),
        F.when(reason.isNull(), F.col("_kept")).otherwise(0).cast("bigint").alias("lines_kept"))


def validated(raw: DataFrame, place: tuple[str, ...] = ("line_number",)) -> tuple[DataFrame, DataFrame]:
    """The report on all uploads in ``raw`` and the cleaned lines of the accepted ones, repeats kept.

    ``place`` names the columns that say where in its upload a line stands. The tagged lines are written once, so that no
    upload is decoded again for the report.
    """
    kept_fields = ("invoice", "_customer_id", "_quantity", "_price", "_invoice_date", "clean_tag")
    tagged = written_table(tag_lines(raw).select("path", "unsupported", "present", *place, *kept_fields), "tagged-uploads")
    report = written_table(report_on(tagged, place[-1]), "upload-report")
    lines = kept_lines(tagged, passthrough=["path", *place]).join(report.where("status = 'accepted'"), "path", "left_semi")
    return report, lines.select("path", *place, "customer_id", "invoice", "invoice_date", "quantity", "price", "revenue")


def validation_report(uploads: DataFrame) -> DataFrame:
    """Per CSV file: accepted or rejected, the first failing check, lines read and kept."""
    return report_on(tag_lines(raw_upload_lines(uploads)))


def accepted_lines(uploads: DataFrame) -> DataFrame:
    """Cleaned lines of every accepted CSV file, with path and line number; repeats kept."""
    return validated(raw_upload_lines(uploads))[1]


def accepted_sheet_lines(workbooks: DataFrame) -> DataFrame:
    """Cleaned lines of every accepted workbook, with path, sheet and row number; repeats kept."""
    return validated(raw_workbook_lines(workbooks), ("sheet", "row_number"))[1]


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each uploaded file was accepted, why not, and how many lines were read and kept."""
    return validation_report(read_uploads(spark, data_dir))


def ingest(spark: SparkSession, uploads: DataFrame, table_dir: str, read: Callable[[DataFrame], DataFrame] = raw_upload_lines,
           place: tuple[str, ...] = ("line_number",)) -> int:
    """Append the cleaned lines of uploads not yet taken; returns how many uploads were taken.

    A batch holds ``lines`` of accepted uploads, ``quarantine``, the bytes of rejected ones with the reason, and ``files``,
    the report. It counts once its commit marker stands, which comes last. A run stopped before that leaves tables
    that nobody reads, and the next run takes the same uploads again. A log that can't be read stops the run.
    """
    log = BatchLog(spark, table_dir)
    pending = uploads.join(log.read("files", REPORT_SCHEMA), "path", "left_anti")
    taken = pending.count()
    if not taken:
        return 0

    def write(folder: str) -> None:
        report, lines = validated(read(pending), place)
        lines.write.parquet(f"{folder}/lines")
        pending.join(report.where("status = 'rejected'").select("path", "reason"), "path").select(
            "path", "reason", "content").write.parquet(f"{folder}/quarantine")
        report.write.parquet(f"{folder}/files")

    last = log.last()
    log.run_once(0 if last is None else last[0] + 1, write)
    return taken


def _new_table(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def ingest_uploaded_exports(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Append the lines of CSV files not yet taken to the table in ``table_dir`` and return all its lines.

    Without ``table_dir`` the table is new, under the session's shared checkpoint folder.
    """
    table_dir = table_dir or _new_table(spark, "uploaded-lines")
    ingest(spark, read_uploads(spark, data_dir), table_dir)
    return BatchLog(spark, table_dir).read("lines", LINES_SCHEMA)


def ingest_excel_uploads(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """As :func:`ingest_uploaded_exports`, for workbooks: both yearly sheets appended, else the first sheet."""
    table_dir = table_dir or _new_table(spark, "workbook-lines")
    ingest(spark, read_workbooks(spark, data_dir), table_dir, raw_workbook_lines, ("sheet", "row_number"))
    return BatchLog(spark, table_dir).read("lines", SHEET_LINES_SCHEMA)


def _upload_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_lines(read_uploads(spark, data_dir))


def rfm_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers of each accepted file scored as a data set of its own."""
    return reported(score_transactions(_upload_tx(spark, data_dir), ["path"]), ["path"])


def segment_summary_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment overview within each accepted file."""
    return reports.segment_summary(score_transactions(_upload_tx(spark, data_dir), ["path"]), ["path"])


def revenue_at_risk_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and customers at risk within each accepted file."""
    return reports.revenue_at_risk(score_transactions(_upload_tx(spark, data_dir), ["path"]), ["path"])


def dataset_summary_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, customers and date range of each accepted file."""
    return reports.dataset_summary(_upload_tx(spark, data_dir), ["path"])


def funnel_summary_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second-purchase conversion within each accepted file."""
    return funnel.funnel_summary(funnel.second_purchase(_upload_tx(spark, data_dir), ["path"]), ["path"])


def cohort_retention_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed monthly cohort retention within each accepted file."""
    counts = cohorts.cohort_counts(_upload_tx(spark, data_dir), ["path"])
    return cohorts.retention_matrix(counts, ["path"])


def upload_targeting_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every accepted upload's customers by spend, and whether the default targeting list has them; both also as CSV files.

    Each upload, CSV file or workbook, has a folder named by its path, with ``customers.csv`` and the targeting list. Without
    ``out_dir`` the folders are new ones under the session's shared checkpoint folder.
    """
    fields = ("path", "customer_id", "invoice", "invoice_date", "revenue")
    tx = accepted_lines(read_uploads(spark, data_dir)).select(*fields).union(
        accepted_sheet_lines(read_workbooks(spark, data_dir)).select(*fields))
    ranked = add_rank(score_transactions(tx, ["path"]), [F.col("monetary").desc(), F.col("customer_id").asc()], "position", ["path"])
    rows = written_table(ranked.select(
        "path", "position", "customer_id", "segment", "recency", "frequency", targeting.total_spend().alias("total_spend"),
        "r_score", "f_score", "m_score", "rfm_score", F.col("segment").isin(*DEFAULT_EXPORT_SEGMENTS).alias("exported")), "upload-customers")
    out_dir = out_dir or _new_table(spark, "upload-targeting")
    paths = [r.path for r in rows.select("path").distinct().collect()]  # a row per folder to write
    for name, labels, chosen in (("customers.csv", targeting.CUSTOMER_LABELS, rows),
                                 (targeting.targeting_file_name(DEFAULT_EXPORT_SEGMENTS), targeting.EXPORT_LABELS, rows.where("exported"))):
        files = chosen.select(F.concat(F.ltrim(F.col("path"), F.lit("/")), F.lit(f"/{name}")).alias("file"), *targeting.labelled("£", labels), "position")
        write_csv_files(files, out_dir, [f"{path.lstrip('/')}/{name}" for path in paths], [F.col("position")], without=("position",))
    return rows

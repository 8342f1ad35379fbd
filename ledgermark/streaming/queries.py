"""Entry points that run the streaming jobs on a directory of tables.

Each query writes its tables to the store at ``output``, or to a new shared scratch directory, and returns its
final result. Rerunning with the same ``output`` resumes from the checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgermark.sources.store import Store
from ledgermark.sources.tables import read_table, stream_table
from ledgermark.streaming.loading import OrderLoader
from ledgermark.streaming.orders import CurrentOrders, TopLines, WholesaleRevenue
from ledgermark.streaming.runner import Pace, StreamJob
from ledgermark.streaming.students import ExamLeaderboard, ScoreByStudyBand
from ledgermark.streaming.traffic import HourlyPaymentMix, SalesGaps


def stream_load_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load order lines as they arrive, deduplicate by order number, and return line counts per file."""
    return _run_stream_job(
        OrderLoader(Store(spark, output)), spark, data_dir, "order_csv_lines", pace
    )


def stream_current_orders(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each order's latest version from a feed with corrections, duplicates and late messages."""
    return _run_stream_job(
        CurrentOrders(Store(spark, output)), spark, data_dir, "order_feed", pace
    )


def stream_wholesale_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the wholesale revenue report as orders and corrections arrive."""
    return _run_stream_job(
        WholesaleRevenue(Store(spark, output)), spark, data_dir, "order_feed", pace
    )


def stream_top_lines_by_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each warehouse's top three product lines, initialized from the ledger and updated from the feed."""
    job = TopLines(Store(spark, output), read_table(spark, data_dir, "order_ledger"))
    return _run_stream_job(job, spark, data_dir, "order_feed", pace)


def stream_hourly_payment_mix(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Count total and late order messages by hour, client type and payment method."""
    return _run_stream_job(
        HourlyPaymentMix(Store(spark, output)), spark, data_dir, "order_feed", pace
    )


def stream_sales_gaps(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Detect product lines that are inactive in a warehouse for more than three days."""
    return _run_stream_job(
        SalesGaps(Store(spark, output)), spark, data_dir, "order_feed", pace
    )


def stream_score_by_study_band(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the mean exam score per study band as results arrive."""
    return _run_stream_job(
        ScoreByStudyBand(Store(spark, output)), spark, data_dir, "exam_records", pace
    )


def stream_exam_leaderboard(
    spark: SparkSession, data_dir: str, output: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Update the top 30 students as results arrive, omitting their scores."""
    return _run_stream_job(
        ExamLeaderboard(Store(spark, output)), spark, data_dir, "exam_records", pace
    )


def _run_stream_job(
    job: StreamJob, spark: SparkSession, data_dir: str, table: str, pace: Pace
) -> DataFrame:
    return job.run(
        stream_table(spark, data_dir, table, pace.files_per_batch), pace.every
    )

"""Student reports updated incrementally as exam results arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ledgermark.functions.columns import alias_columns
from ledgermark.functions.numbers import safe_divide
from ledgermark.sources.store import STATE_PREFIX, Store
from ledgermark.streaming.runner import StreamJob
from ledgermark.students.reports import (
    HABIT_COLUMNS,
    LEADERBOARD_SIZE,
    exam_leaderboard,
    get_top_students,
    study_band,
)


class ScoreByStudyBand(StreamJob):
    """Maintain the student count and mean score per study band, using four rows of running totals as state."""

    _SUMS, _REPORT = f"{STATE_PREFIX}band_sums", "score_by_study_band"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(study_band(), "exam_score")

    def apply(self, batch_df: DataFrame) -> None:
        agg_exprs = {
            "students": count("*"),
            "scores": count("exam_score"),
            "points": F.sum("exam_score"),
        }
        totals_df = batch_df.groupBy("hours_studied_range").agg(
            *alias_columns(**agg_exprs)
        )
        if self._SUMS in self.store:
            combined_df = totals_df.unionByName(self.store.read(self._SUMS))
            totals_df = combined_df.groupBy("hours_studied_range").agg(
                *[F.sum(name).alias(name) for name in agg_exprs]
            )
        means_df = self.store.replace(self._SUMS, totals_df).withColumn(
            "avg_exam_score", safe_divide("points", "scores")
        )
        self.store.replace(self._REPORT, means_df.drop("points", "scores"))

    def result(self) -> DataFrame:
        return self.store.read(self._REPORT)


class ExamLeaderboard(StreamJob):
    """Maintain the top ``k`` students. A displaced student cannot re-enter, so state holds only ``k`` rows.

    Scores are stored only in the job's internal state, alongside the stream's checkpoint, and never in an output.
    """

    _LEADERS, _BOARD = f"{STATE_PREFIX}leaders", "exam_leaderboard"

    def __init__(self, store: Store, k: int = LEADERBOARD_SIZE):
        super().__init__(store)
        self._k = k

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*HABIT_COLUMNS, "exam_score")

    def apply(self, batch_df: DataFrame) -> None:
        if self._LEADERS in self.store:
            batch_df = batch_df.unionByName(self.store.read(self._LEADERS))
        top_students_df = self.store.replace(
            self._LEADERS, get_top_students(batch_df, self._k)
        )
        self.store.replace(self._BOARD, exam_leaderboard(top_students_df, self._k))

    def result(self) -> DataFrame:
        return self.store.read(self._BOARD)

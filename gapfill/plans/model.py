"""Gap-fill classifier jobs over the report's sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapfill.operators import daily as D
from gapfill.operators import model as M
from gapfill.plans.report import gap_fill_report
from gapfill.session import job_dir
from gapfill.sources import tables as T


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's sessions with labels, written once: fitting reads them several times."""
    sessions = M.labelled_sessions(gap_fill_report(spark, data_dir), D.relative_volume(T.daily_bars(spark, data_dir)))
    path = job_dir(spark, "labelled_sessions")
    sessions.write.parquet(path)
    return spark.read.schema(sessions.schema).parquet(path)


def gap_fill_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(win) of every report session from a model trained on all but the
    last three session dates, which are held out."""
    return M.fit_and_score(M.with_held_out(_sessions(spark, data_dir)))


def gap_fill_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(win) of every report session from a model fitted on earlier dates only."""
    return M.walk_forward(_sessions(spark, data_dir))

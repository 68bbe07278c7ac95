"""Learning the chance that a gap-down session recovers to its target.

Two models over the report's sessions:

- a logistic regression (Spark ML) on the gap, the session's relative
  volume, the company's size and its sector, trained on all but the last
  session dates and scored on every session;
- a walk-forward model that, for each session date, is fitted only on the
  sessions before it, from sums that all dates share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def labelled_sessions(report: DataFrame, rel_volume: DataFrame) -> DataFrame:
    """Report rows with label (1 win, 0 lose) and the model's raw features."""
    return report.join(rel_volume.select("ticker", "date", "relative_volume"), ["ticker", "date"], "left").select(
        "ticker",
        "date",
        (F.col("final_outcome") == "win").cast("int").alias("label"),
        "gap_percent",
        "relative_volume",
        F.log10(F.when(F.col("market_cap") > 0, F.col("market_cap").cast("double"))).alias("log_cap"),
        F.coalesce(F.col("sector"), F.lit("unknown")).alias("sector"),
    )


def with_held_out(sessions: DataFrame, last_dates: int = 3) -> DataFrame:
    """Flag sessions on the last ``last_dates`` session dates present."""
    w = Window.orderBy(F.col("date").desc())
    dates = sessions.select("date").distinct().withColumn("_r", F.dense_rank().over(w))
    held = dates.where(F.col("_r") <= last_dates).select("date", F.lit(True).alias("held_out"))
    return sessions.join(held, "date", "left").withColumn("held_out", F.coalesce("held_out", F.lit(False)))


def fit_and_score(sessions: DataFrame, reg: float = 0.05) -> DataFrame:
    """Train on sessions not held out, score all; p_win is P(label = 1).

    A missing relative volume or company size is filled with a neutral value
    and flagged, so the model can learn from the absence itself; sectors
    unseen in training fall into their own index. Without training rows
    every session gets 0.5.
    """
    if sessions.where(~F.col("held_out")).isEmpty():
        return sessions.select("ticker", "date", "label", "held_out", F.lit(0.5).alias("p_win"))
    num = ["gap_percent", "relative_volume", "log_cap"]
    neutral = {"gap_percent": 0.0, "relative_volume": 1.0, "log_cap": 0.0}
    with_flags = sessions.withColumns(
        {f"{c}_missing": F.col(c).isNull().cast("double") for c in ("relative_volume", "log_cap")}
    ).withColumns({f"{c}_f": F.coalesce(F.col(c), F.lit(neutral[c])) for c in num})
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="sector", outputCol="sector_idx", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCols=["sector_idx"], outputCols=["sector_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=[f"{c}_f" for c in num] + ["relative_volume_missing", "log_cap_missing", "sector_vec"],
                outputCol="features",
            ),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100, standardization=True),
        ]
    )
    model = pipeline.fit(with_flags.where(~F.col("held_out")))
    scored = model.transform(with_flags)
    return scored.select(
        "ticker", "date", "label", "held_out", vector_to_array("probability")[1].alias("p_win")
    )


#: Coefficients of a walk-forward model: one for each of ``_traits``.
TRAITS = ("constant", "gap", "volume", "no_volume", "size", "no_size")
#: Pull of every coefficient but the constant towards 0, in sessions.
RIDGE = 1.0


def _traits() -> dict[str, Column]:
    """What a walk-forward model sees of a session, in steps: so sessions fall into a fixed number of kinds."""

    def steps(value: Column, low: int, high: int) -> Column:
        return F.greatest(F.least(F.round(value), F.lit(high)), F.lit(low)).cast("double")

    volume = steps(F.log2(F.when(F.col("relative_volume") > 0, F.col("relative_volume"))), -4, 4)
    size = steps(F.col("log_cap"), 5, 14)
    return {
        "constant": F.lit(1.0),
        "gap": (steps(2 * F.col("gap_percent"), -16, -4) + 10) / 4,
        "volume": F.coalesce(volume, F.lit(0.0)) / 2,
        "no_volume": volume.isNull().cast("double"),
        "size": (F.coalesce(size, F.lit(9.0)) - 9) / 2,
        "no_size": size.isNull().cast("double"),
    }


def fit_counts(traits: np.ndarray, n: np.ndarray, wins: np.ndarray) -> np.ndarray:
    """Coefficients of a logistic regression on ``n`` sessions of each kind, ``wins`` of them won (Newton's method)."""
    w, pull = np.zeros(traits.shape[1]), np.full(traits.shape[1], RIDGE)
    pull[0] = 1e-3
    for _ in range(50):
        p = 1 / (1 + np.exp(-traits @ w))
        step = np.linalg.solve((traits * (n * p * (1 - p))[:, None]).T @ traits + np.diag(pull), traits.T @ (wins - n * p) - pull * w)
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-10:
            break
    return w


def _fit_dates(counts: pa.Table) -> pa.Table:
    """One model for each date, from running sums of all dates before it."""
    counts = counts.sort_by([("date", "ascending"), *((t, "ascending") for t in TRAITS)])
    traits = np.column_stack([counts[t].to_numpy() for t in TRAITS])
    kinds, kind = np.unique(traits, axis=0, return_inverse=True)
    n, wins, dates = np.zeros(len(kinds)), np.zeros(len(kinds)), counts["date"].to_numpy()
    starts = np.flatnonzero(np.append(True, dates[1:] != dates[:-1]))
    out = []
    for a, b in zip(starts, np.append(starts[1:], len(dates))):
        out.append((counts["date"][int(a)].as_py(), int(n.sum()), fit_counts(kinds, n, wins).tolist()))
        np.add.at(n, kind[a:b], counts["n"].to_numpy()[a:b])
        np.add.at(wins, kind[a:b], counts["wins"].to_numpy()[a:b])
    return pa.table({"date": [o[0] for o in out], "trained_sessions": [o[1] for o in out], "w": pa.array([o[2] for o in out], pa.list_(pa.float64()))})


def walk_forward(sessions: DataFrame) -> DataFrame:
    """Per session, the chance of a win from a model fitted on all earlier session dates.

    Every date has a logistic regression of its own on gap, relative volume and
    company size. A model needs only the sessions and wins of each kind, so all
    of them come from one table of counts by date and kind. Its size depends on
    the calendar, not on the number of sessions, and one task fits them in order
    of date. Before any history the chance is 0.5.
    """
    traits = _traits()
    rows = sessions.withColumns({f"_{t}": c for t, c in traits.items()})
    counts = rows.groupBy("date", *(F.col(f"_{t}").alias(t) for t in TRAITS)).agg(F.count("*").alias("n"), F.sum("label").alias("wins"))
    models = counts.groupBy().applyInArrow(_fit_dates, "date date, trained_sessions long, w array<double>")
    score = sum((F.col(f"_{t}") * F.col("w")[k] for k, t in enumerate(TRAITS)), F.lit(0.0))
    return rows.join(models, "date").select("ticker", "date", "label", "trained_sessions", (1 / (1 + F.exp(-score))).alias("p_win"))

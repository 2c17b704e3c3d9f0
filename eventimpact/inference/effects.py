"""Estimate team and race-date effects on sponsors' share prices with ridge regression.

Given the date effects, each team effect depends only on that team's races. Eliminating the team
effects leaves one equation per date, which is solved by the conjugate gradient method. Each
iteration scans the teams once and collects only one value per race date to the driver, so the
collected size is bounded by the calendar.
"""

import json
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    row_number,
    struct,
)

from eventimpact.errors import NotConvergedError
from eventimpact.inference.association import MAX_PLAUSIBLE_CHANGE_PCT
from eventimpact.scratch import materialize

RIDGE_PENALTY = 10
TOLERANCE = 1e-4
MAX_ITERATIONS = 500


def fit_team_and_date_effects(races: DataFrame) -> DataFrame:
    """Fit a ridge regression of ``race_avg`` on team and date effects, without an intercept."""
    valid_races = races.filter(F.abs("race_avg") <= MAX_PLAUSIBLE_CHANGE_PCT)
    cells = materialize(
        valid_races.groupBy("constructor", "race_date").agg(
            count("*").alias("n"), F.sum("race_avg").alias("total")
        )
    )
    date_index = (row_number().over(Window.orderBy("race_date")) - 1).alias("date_no")
    indexed_dates = cells.select("race_date").distinct().select("race_date", date_index)
    cells = cells.join(broadcast(indexed_dates), "race_date")
    teams = materialize(
        cells.groupBy("constructor").agg(
            F.sum("n").alias("n_rows"),
            F.sum("total").alias("team_total"),
            collect_list(struct("date_no", "race_date", "n", "total")).alias("cells"),
        )
    )
    dates = (
        teams.selectExpr(
            f"n_rows + {RIDGE_PENALTY} AS size", "team_total", "inline(cells)"
        )
        .groupBy("date_no", "race_date")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(total - n * team_total / size) AS target"),
            expr(f"{RIDGE_PENALTY} + sum(n * {RIDGE_PENALTY} / size) AS row_sum"),
        )
    )
    date_stats = sorted(dates.drop("race_date").collect())
    counts, rhs, row_sums = (
        np.array([row[1:] for row in date_stats], dtype=float).reshape(-1, 3).T
    )

    def build_effect_lookup(effects: np.ndarray) -> Callable[[Column], Column]:
        values = from_json(lit(json.dumps(effects.tolist())), "array<double>")
        return lambda date_no: get(values, date_no)

    def date_adjustment(effects: np.ndarray) -> Column:
        """Return the amount to subtract from a team's effect for the given date effects."""
        get_effect = build_effect_lookup(effects)
        total = aggregate(
            "cells", lit(0.0), lambda acc, cell: acc + cell.n * get_effect(cell.date_no)
        )
        return total / (col("n_rows") + RIDGE_PENALTY)

    def matvec(effects: np.ndarray) -> np.ndarray:
        adjustments = teams.withColumn("share", date_adjustment(effects)).selectExpr(
            "share", "inline(cells)"
        )
        sums = sorted(
            adjustments.groupBy("date_no").agg(expr("sum(n * share)")).collect()
        )
        return (counts + RIDGE_PENALTY) * effects - np.array(
            [total for _, total in sums]
        )

    # The matrix is diagonally dominant, so the largest residual-to-row-sum ratio bounds the error.
    effects = _solve_conjugate_gradient(
        matvec, rhs, counts + RIDGE_PENALTY, TOLERANCE * row_sums
    )
    team_effect = expr(f"team_total / (n_rows + {RIDGE_PENALTY})") - date_adjustment(
        effects
    )
    team_rows = teams.select(lit("team"), "constructor", "n_rows", team_effect)
    label = col("race_date").cast("string")
    date_effect = build_effect_lookup(effects)(col("date_no"))
    date_rows = dates.select(lit("date"), label, "n_rows", date_effect)
    return team_rows.union(date_rows).toDF("kind", "label", "n_rows", "effect")


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    residual_tolerance: np.ndarray,
) -> np.ndarray:
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    for _ in range(MAX_ITERATIONS):
        if np.all(np.abs(residual) <= residual_tolerance):
            return solution
        rho = residual @ (residual / diagonal)
        product = matvec(direction)
        step_size = rho / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal + direction * (residual @ (residual / diagonal)) / rho
        )
    raise NotConvergedError(f"the date effects need more than {MAX_ITERATIONS} steps")

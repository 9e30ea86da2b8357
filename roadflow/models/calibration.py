"""Calibration of the rule-based predictor's parameters against observed readings.

Matching expected and observed totals for every hour, every weather class and the weekend is
equivalent to a Poisson regression with a log link. The fit only needs the total volume and row
count of each combination of the three, which Spark aggregates in one pass. There are at most
48 such cells per weather class, so the equations are solved on the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadflow.operators.series import drop_incomplete
from roadflow.schemas import DOUBLE, LONG, STRING, VOLUME, build_schema
from roadflow.sources.storage import create_local_df

REFERENCE_WEATHER = "Clear"
TOLERANCE = 1e-11
MAX_ITERATIONS = 200

FITTED_VALUES_SCHEMA = build_schema(
    kind=STRING, level=STRING, estimate=DOUBLE, records=LONG
)

# A model term as a (kind, level) pair, such as ('hour', '08').
Term = tuple[str, str]


@dataclass(frozen=True)
class Calibration:
    """Fitted parameters, one row per term, with convergence status and iteration count."""

    values: DataFrame
    converged: bool
    steps: int


def calibrate(df: DataFrame) -> Calibration:
    """Fit hourly base volumes, a weekend factor and weather factors to rows with positive volume."""
    keys = ["hour", "is_weekend", "weather_main"]
    valid_df = drop_incomplete(df, keys).filter(col(VOLUME) > 0)
    aggregates = (F.sum(VOLUME).alias("volume"), F.count("*").alias("records"))
    cells = sorted(valid_df.groupBy(*keys).agg(*aggregates).collect())
    if not cells:
        return Calibration(
            create_local_df(df.sparkSession, [], FITTED_VALUES_SCHEMA), True, 0
        )

    terms = sorted({term for cell in cells for term in _terms(cell)})
    design = np.array(
        [[term in _terms(cell) for term in terms] for cell in cells], dtype=int
    )
    volumes, counts = np.array([(cell.volume, cell.records) for cell in cells]).T
    is_free = np.arange(len(terms)) != terms.index(_reference_term(terms))
    coefficients, converged, iterations = _solve(design[:, is_free], volumes, counts)

    estimates = np.ones(len(terms))
    estimates[is_free] = np.exp(coefficients)
    fitted = zip(terms, estimates.tolist(), (counts @ design).tolist())
    rows = [(*term, estimate, count) for term, estimate, count in fitted]
    return Calibration(
        create_local_df(df.sparkSession, rows, FITTED_VALUES_SCHEMA),
        converged,
        iterations,
    )


def _terms(cell: Row) -> list[Term]:
    """Return the multiplicative terms of a cell's expected volume."""
    weekend = [("weekend", "weekend")] if cell.is_weekend else []
    return [("hour", f"{cell.hour:02d}"), ("weather", cell.weather_main), *weekend]


def _reference_term(terms: Sequence[Term]) -> Term:
    """Return the weather term fixed at 1: ``REFERENCE_WEATHER`` if present, else the first by name."""
    classes = [level for kind, level in terms if kind == "weather"]
    return "weather", (
        REFERENCE_WEATHER if REFERENCE_WEATHER in classes else min(classes)
    )


def _solve(
    design: np.ndarray, volumes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, bool, int]:
    """Fit log-scale coefficients by Newton's method, initialized by least squares on log means."""
    coefficients = np.linalg.lstsq(design, np.log(volumes / counts))[0]
    for iteration in range(MAX_ITERATIONS):
        expected = counts * np.exp(design @ coefficients)
        if np.allclose(expected @ design, volumes @ design, rtol=TOLERANCE, atol=0):
            return coefficients, True, iteration
        sqrt_weights = np.sqrt(expected)
        step = np.linalg.lstsq(
            design * sqrt_weights[:, None], (volumes - expected) / sqrt_weights
        )[0]
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients, False, MAX_ITERATIONS

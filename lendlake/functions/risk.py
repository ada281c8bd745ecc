"""Risk rules: probability to score, band, label and decision.

The rules are configuration: band edges, the classification threshold and the
decision per band.  They become one CASE expression each, evaluated inside the
scan that produces the probabilities.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendlake.functions.columns import clamp, col

# Risk bands by default probability, left-closed: Low below 0.30, Medium below 0.60, High from 0.60.
RISK_BANDS: tuple[tuple[str, float | None], ...] = (("Low", 0.30), ("Medium", 0.60), ("High", None))
# Recommended decision per band; any other band gets the Medium decision.
DECISIONS: dict[str, str] = {
    "Low": "Approve / Low Risk",
    "Medium": "Manual Review",
    "High": "High Risk / Reject Recommendation",
}
FALLBACK_DECISION = "Manual Review"
# Probability at or above which an applicant is predicted to default.
THRESHOLD = 0.66
BAND_ORDER: dict[str, int] = {"Low": 1, "Medium": 2, "High": 3}


def risk_band(p: Column | str, null_band: str | None = None) -> Column:
    """Band of a probability; NULL probability gives `null_band`."""
    x = col(p)
    expr = None
    for name, upper in RISK_BANDS:
        if upper is None:
            expr = expr.otherwise(F.lit(name))
        else:
            expr = F.when(x < upper, F.lit(name)) if expr is None else expr.when(x < upper, F.lit(name))
    if null_band is not None:
        expr = F.when(x.isNull(), F.lit(null_band)).otherwise(expr)
    else:
        expr = F.when(x.isNotNull(), expr)
    return expr


def decision(band: Column | str) -> Column:
    b = col(band)
    expr = None
    for name, text in DECISIONS.items():
        expr = F.when(b == name, F.lit(text)) if expr is None else expr.when(b == name, F.lit(text))
    return expr.otherwise(F.lit(FALLBACK_DECISION))


def band_order(band: Column | str) -> Column:
    b = col(band)
    expr = None
    for name, pos in BAND_ORDER.items():
        expr = F.when(b == name, F.lit(pos)) if expr is None else expr.when(b == name, F.lit(pos))
    return expr


def predicted_default(p: Column | str, threshold: float = THRESHOLD) -> Column:
    """1 when p >= threshold, else 0 (NULL p gives 0)."""
    return F.coalesce((col(p) >= F.lit(threshold)).cast("int"), F.lit(0))


def risk_score(p: Column | str, digits: int = 4) -> Column:
    return F.round(F.lit(100.0) * col(p), digits)


def risk_profile(raw_p: Column | str, threshold: float = THRESHOLD) -> list[Column]:
    """Clamped probability, score, band, threshold, label and decision of a raw model output."""
    p = clamp(raw_p, 0.0, 1.0)
    band = risk_band(p)
    return [
        F.round(p, 6).alias("default_probability"),
        F.round(F.lit(100.0) * p, 2).alias("risk_score"),
        band.alias("risk_band"),
        F.lit(threshold).alias("threshold"),
        (p >= F.lit(threshold)).cast("int").alias("predicted_default"),
        decision(band).alias("decision"),
    ]

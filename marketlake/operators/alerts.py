"""Rule-based market alerts.

Rules are data: a metric, a firing threshold, severity bands and a text
template. They compile to Column expressions and are evaluated in one pass
over the input; a row that fires two rules yields two alert rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import percent_text
from marketlake.schemas import ALERTS, names

ALERT_COLUMNS = names(ALERTS)


@dataclass(frozen=True)
class Band:
    """Severity given when ``metric op bound`` holds; bands are tried in order."""

    op: str
    bound: float
    severity: str


@dataclass(frozen=True)
class AlertRule:
    alert_type: str
    metric: str
    op: str  # firing test: metric op threshold
    threshold: float
    bands: tuple[Band, ...]
    default_severity: str
    template: str  # {v}: volatility_7d in percent, {r}: return_30d in percent


_OPS = {
    ">": lambda c, x: c > x,
    ">=": lambda c, x: c >= x,
    "<": lambda c, x: c < x,
    "<=": lambda c, x: c <= x,
}

# Default rules: alert types, thresholds, severity bands and description
# texts (Portuguese, as shown on the dashboard).
DEFAULT_RULES: tuple[AlertRule, ...] = (
    AlertRule(
        alert_type="HIGH_VOLATILITY",
        metric="volatility_7d",
        op=">",
        threshold=0.03,
        bands=(Band(">", 0.10, "HIGH"), Band(">", 0.07, "MEDIUM")),
        default_severity="LOW",
        template="Volatilidade de 7 dias em {v}%, com retorno de 30 dias de {r}%",
    ),
    AlertRule(
        alert_type="STRONG_NEGATIVE_RETURN",
        metric="return_30d",
        op="<",
        threshold=-0.10,
        bands=(Band("<=", -0.20, "HIGH"),),
        default_severity="MEDIUM",
        template="Retorno de 30 dias de {r}%, indicando queda relevante",
    ),
    AlertRule(
        alert_type="STRONG_POSITIVE_RETURN",
        metric="return_30d",
        op=">",
        threshold=0.10,
        bands=(Band(">=", 0.20, "HIGH"),),
        default_severity="MEDIUM",
        template="Retorno de 30 dias de {r}%, indicando alta relevante",
    ),
)

ALERT_TYPES = tuple(r.alert_type for r in DEFAULT_RULES)
SEVERITIES = ("LOW", "MEDIUM", "HIGH")

_PLACEHOLDERS = {"{v}": "volatility_7d", "{r}": "return_30d"}


def _render(template: str) -> Column:
    """The template with placeholders replaced; a NULL metric prints nothing."""
    parts: list[Column] = []
    rest = template
    while rest:
        hits = [(rest.find(p), p) for p in _PLACEHOLDERS if p in rest]
        if not hits:
            parts.append(F.lit(rest))
            break
        at, ph = min(hits)
        if at:
            parts.append(F.lit(rest[:at]))
        parts.append(percent_text(_PLACEHOLDERS[ph]))
        rest = rest[at + len(ph):]
    return F.concat_ws("", *parts)


def _severity(rule: AlertRule) -> Column:
    metric = F.col(rule.metric)
    expr = None
    for band in rule.bands:
        test = _OPS[band.op](metric, band.bound)
        expr = F.when(test, F.lit(band.severity)) if expr is None else expr.when(test, F.lit(band.severity))
    return F.lit(rule.default_severity) if expr is None else expr.otherwise(F.lit(rule.default_severity))


def _fired(rule: AlertRule) -> Column:
    """The alert struct when the rule fires, else NULL (a NULL metric never fires)."""
    return F.when(
        _OPS[rule.op](F.col(rule.metric), rule.threshold),
        F.struct(
            F.lit(rule.alert_type).alias("alert_type"),
            _render(rule.template).alias("alert_description"),
            _severity(rule).alias("severity"),
        ),
    )


def raise_alerts(
    features: DataFrame,
    rules: tuple[AlertRule, ...] = DEFAULT_RULES,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every alert that fires on each input row, in one scan.

    ``keep`` carries extra leading columns (such as a run date) through.
    """
    keep = keep or []
    base = ["symbol", "trade_date", "volatility_7d", "return_30d"]
    exploded = features.select(
        *keep, *base, F.explode(F.array(*[_fired(r) for r in rules])).alias("_alert")
    )
    return exploded.where(F.col("_alert").isNotNull()).select(
        *keep,
        *base,
        F.col("_alert.alert_type").alias("alert_type"),
        F.col("_alert.alert_description").alias("alert_description"),
        F.col("_alert.severity").alias("severity"),
    )


def rule(alert_type: str, rules: tuple[AlertRule, ...] = DEFAULT_RULES) -> tuple[AlertRule, ...]:
    """The one rule with this alert type, as a rule set."""
    found = tuple(r for r in rules if r.alert_type == alert_type)
    if not found:
        raise KeyError(alert_type)
    return found


def alert_summary(alerts: DataFrame) -> DataFrame:
    """Alert rows and distinct non-NULL symbols per (alert_type, severity)."""
    return alerts.groupBy("alert_type", "severity").agg(
        F.count(F.lit(1)).alias("alert_rows"), F.count_distinct("symbol").alias("assets")
    )

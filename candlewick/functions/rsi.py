"""Relative Strength Index arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OVERBOUGHT = 70.0
OVERSOLD = 30.0


def rsi_value(avg_gain: Column, avg_loss: Column) -> Column:
    """RSI = 100 - 100 / (1 + gain / loss), written as 100 * gain / (gain + loss).

    100 when only gains, 0 when only losses, null when neither.
    """
    return (F.when((avg_gain == 0) & (avg_loss == 0), F.lit(None).cast("double"))
            .when(avg_loss == 0, F.lit(100.0))
            .when(avg_gain == 0, F.lit(0.0))
            .otherwise(F.lit(100.0) * avg_gain / (avg_gain + avg_loss)))


def rsi_zone(rsi: Column, upper: float = OVERBOUGHT, lower: float = OVERSOLD) -> Column:
    """'overbought' above ``upper``, 'oversold' below ``lower``, else 'neutral'.

    Comparisons are strict; a null RSI has a null zone.
    """
    return (F.when(rsi > upper, F.lit("overbought"))
            .when(rsi < lower, F.lit("oversold"))
            .when(rsi.isNotNull(), F.lit("neutral")))

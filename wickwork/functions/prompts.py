"""The versioned registry of prompt templates, rendered as column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import format_two_decimals

MAX_WORDS = 100


@dataclass(frozen=True)
class Fact:
    """A prompt sentence with one ``%s`` placeholder per indicator, omitted if any indicator is null."""

    name: str
    sentence: str
    indicators: tuple[str, ...]

    def known(self) -> Column:
        return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in self.indicators))

    def text(self) -> Column:
        values = (format_two_decimals(F.col(name)) for name in self.indicators)
        return F.when(self.known(), F.format_string(self.sentence, *values))


@dataclass(frozen=True)
class Template:
    """A prompt template made of an opening, facts and a request. The opening and request take the product ID as ``%s``."""

    version: str
    description: str
    opening: str
    facts: tuple[Fact, ...]
    request: str

    def render(self) -> Column:
        """Return a struct of the included fact names, the rendered prompt and the template version."""
        fact_names = F.array(
            *(F.when(fact.known(), fact.name) for fact in self.facts)
        ).cast("array<string>")
        prompt = F.concat_ws(
            " ",
            F.format_string(self.opening, "product_id"),
            *(fact.text() for fact in self.facts),
            F.format_string(self.request, "product_id"),
        )
        return F.struct(
            F.array_compact(fact_names).alias("facts"),
            prompt.alias("prompt"),
            F.lit(self.version).alias("template_version"),
        )


TEMPLATES: Mapping[str, Template] = {
    "trend_analysis": Template(
        version="1.0.0",
        description="Asks for a short reading of one product's last 24 hours.",
        opening="This is a briefing on %s.",
        facts=(
            Fact(
                "average",
                "Its 5-period rolling average stands at %s.",
                ("rolling_avg",),
            ),
            Fact("ema", "Its exponential moving average (EMA) stands at %s.", ("ema",)),
            Fact("rsi", "Its relative strength index (RSI) reads %s.", ("rsi",)),
            Fact(
                "bands",
                "Its Bollinger bands lie at %s (upper) and %s (lower).",
                ("bollinger_upper", "bollinger_lower"),
            ),
            Fact("price_change", "The latest price change is %s.", ("price_change",)),
            Fact(
                "volume_change", "The latest volume change is %s.", ("volume_change",)
            ),
            Fact(
                "high_low",
                "The daily high is %s and the daily low is %s.",
                ("daily_high", "daily_low"),
            ),
            Fact(
                "momentum",
                "Buying momentum totals %s against selling momentum of %s.",
                ("buying_momentum", "selling_momentum"),
            ),
        ),
        request=(
            f"Describe the current trend and market sentiment in at most {MAX_WORDS} words, "
            "without an introduction, and name the product %s."
        ),
    )
}

"""The dashboard's four panels: openings, winners and a rating histogram for each colour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.operators.histogram import build_histograms
from boardwatch.operators.reshape import unpivot_fields
from boardwatch.operators.terms import top_terms, with_other_bucket, with_percent
from boardwatch.schemas import RATINGS
from boardwatch.session import cut_lineage

# The source field for each panel, and the number of terms shown in the two term panels.
TERM_PANELS = {"openings": "opening_name", "winners": "winner"}
RATING_PANELS = {rating: rating for rating in RATINGS}
TOP_OPENINGS = 7
TOP_WINNERS = 15

PANEL_FIELDS = (*TERM_PANELS.values(), *RATING_PANELS.values())


def build_term_panels(counts: DataFrame) -> DataFrame:
    """Build the openings and winners panels from rows of `panel`, `term` and `cnt`.

    Only the winners panel rolls up its remaining terms into an "other" bucket.
    """
    is_winners = F.col("panel") == "winners"
    top_counts = top_terms(counts, ["panel"], TOP_WINNERS)
    top_counts = top_counts.filter(is_winners | (F.col("pos") <= TOP_OPENINGS))
    buckets = with_other_bucket(top_counts, counts.filter(is_winners), ["panel"])
    return with_percent(buckets, ["panel"]).select("panel", "pos", "term", "cnt", "pct")


def build_dashboard(documents: DataFrame) -> DataFrame:
    """Build all four panels in one pass over `documents`: `panel`, `pos`, `bucket`, `cnt`, `pct`.

    Null values are excluded. Only the openings panel, shown as a pie chart, has percentages.
    """
    return build_panels_from_counts(cut_lineage(value_counts(documents)))


def value_counts(documents: DataFrame) -> DataFrame:
    """Return the `cnt` per value of each panel field, with the other fields null in each row."""
    grouped = documents.groupingSets([[field] for field in PANEL_FIELDS], *PANEL_FIELDS)
    return grouped.agg(F.count("*").alias("cnt"))


def build_panels_from_counts(counts: DataFrame) -> DataFrame:
    """Build the dashboard from the output of `value_counts`, which is read several times."""
    terms = build_term_panels(
        unpivot_fields(counts, TERM_PANELS, "panel", "term", "cnt")
    ).select(
        "panel",
        "pos",
        F.col("term").alias("bucket"),
        "cnt",
        F.when(F.col("panel") == "openings", F.col("pct")).alias("pct"),
    )
    ratings = unpivot_fields(counts, RATING_PANELS, "panel", "value", "cnt")
    histograms = build_histograms(ratings, ["panel"], few=True).select(
        "panel",
        F.col("pos").cast("int"),
        F.col("bin_start").cast("string").alias("bucket"),
        "cnt",
    )
    return terms.unionByName(histograms, allowMissingColumns=True)

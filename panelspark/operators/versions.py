"""Point-in-time version history of scores per asset and date, with late-arrival and revision statistics."""

from pyspark.sql import DataFrame

from panelspark.columns import KEY_COLUMNS, SIGNAL_COLUMN
from panelspark.functions.frames import aggregate_by, with_columns
from panelspark.functions.scalars import finite_or_null
from panelspark.functions.series import SeriesWindow

VERSION_KEY = (*KEY_COLUMNS, "known_from")
KNOWN_SIGNAL = "known_signal"

_REVISION_SERIES = SeriesWindow(KEY_COLUMNS, "known_from")


def signal_versions(scores_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of scores, each valid from ``known_from`` (inclusive) to ``known_until`` (exclusive).

    The current score at the end of a day is the one with the highest ``seq`` so far, even if it is NULL or non-finite
    and therefore retracts an earlier one. The latest version is open-ended. Rows with a NULL asset, date,
    ``known_from`` or ``seq`` are dropped. Duplicates and re-scores are aggregated per day before the shuffle, so each
    key has at most one version per calendar day.
    """
    latest_exprs = {
        "seq": "max(seq)",
        SIGNAL_COLUMN: f"max_by({finite_or_null(SIGNAL_COLUMN)}, seq)",
    }
    daily_latest_df = aggregate_by(
        scores_df.dropna(subset=[*VERSION_KEY, "seq"]), VERSION_KEY, **latest_exprs
    )
    versions_df = with_columns(
        daily_latest_df, _known=_REVISION_SERIES.earlier("max(seq)")
    ).where("_known IS NULL OR _known < seq")
    return with_columns(
        versions_df.drop("_known"), known_until=_REVISION_SERIES.lead("known_from")
    )


def is_current_as_of(as_of_date: str) -> str:
    """Return a SQL predicate for whether a version was current at the end of ``as_of_date``."""
    return (
        f"(known_from <= {as_of_date} AND coalesce({as_of_date} < known_until, true))"
    )


def with_point_in_time_signal(versions_df: DataFrame) -> DataFrame:
    """Return the latest score and the point-in-time ``known_signal`` for each asset and date.

    ``known_signal`` is the score as of the end of the trade date, or NULL if none had arrived. ``first_known`` and
    ``last_known`` are the dates on which the first and the latest version became current.
    """
    score_exprs = {
        SIGNAL_COLUMN: f"max_by({SIGNAL_COLUMN}, seq)",
        KNOWN_SIGNAL: f"max(IF({is_current_as_of('trade_date')}, {SIGNAL_COLUMN}, NULL))",
    }
    return aggregate_by(
        versions_df,
        KEY_COLUMNS,
        **score_exprs,
        first_known="min(known_from)",
        last_known="max(known_from)",
    )


def daily_revisions(versions_df: DataFrame) -> DataFrame:
    """Return the late and revised score counts, mean absolute revision and last update date for each trade date."""
    is_revised = "first_known <= trade_date AND trade_date < last_known"
    return aggregate_by(
        with_point_in_time_signal(versions_df),
        ["trade_date"],
        score_count="count(*)",
        late_count="count_if(trade_date < first_known)",
        revised_count=f"count_if({is_revised})",
        mean_abs_revision=f"avg(IF({is_revised}, abs({SIGNAL_COLUMN} - {KNOWN_SIGNAL}), NULL))",
        settled_on="max(last_known)",
    )

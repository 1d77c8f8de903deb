"""Screen listings for profile eligibility and normalize their symbols for the profile service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnan, isnull, when

from varve.functions.text import normalize_share_class, trim_white_space
from varve.operators.checks import first_match

INDEX_FEED = "sp500"
KEPT = "kept"

# Screening criteria: markers of securities that aren't operating companies, and thresholds a listing must exceed.
PREFERRED_SHARE_MARK = "^"
DERIVATIVE_WORDS = ("warrant", "rights", "units")
SHELL_INDUSTRY = "Blank Checks"
MIN_MARKET_CAP = 50_000_000
MIN_VOLUME = 10_000


def is_preferred_share() -> Column:
    """Check whether the symbol denotes a preferred share."""
    return col("symbol").contains(PREFERRED_SHARE_MARK)


def screening_result(
    min_market_cap: float = MIN_MARKET_CAP, min_volume: int = MIN_VOLUME
) -> Column:
    """Return the first exclusion reason that matches an exchange listing, or ``kept`` if none does."""
    market_cap = col("market_cap")
    volume = col("volume")
    exclusion_rules = {
        "no_symbol": isnull("symbol"),
        "caret": is_preferred_share(),
        "derivative": col("security_name").rlike("(?i)" + "|".join(DERIVATIVE_WORDS)),
        "blank_check": col("industry") == SHELL_INDUSTRY,
        "small_cap": market_cap.isNull()
        | isnan(market_cap)
        | (market_cap <= min_market_cap),
        "unclassified": isnull("sector") | isnull("industry"),
        "low_volume": volume.isNull() | (volume <= min_volume),
    }
    return first_match(exclusion_rules, otherwise=KEPT)


def requested_symbol() -> Column:
    """Return the symbol to request: dash-separated for the index feed, trimmed for exchange feeds."""
    symbol = col("symbol")
    return when(col("feed") == INDEX_FEED, normalize_share_class(symbol)).otherwise(
        trim_white_space(symbol)
    )


def normalized_symbol() -> Column:
    """Return the symbol in the canonical format used for comparisons across feeds."""
    return normalize_share_class(trim_white_space(col("symbol")))


def screen_exchange_lines(listings: DataFrame) -> DataFrame:
    """Return the screening result for each exchange listing."""
    return listings.where(col("feed") != INDEX_FEED).select(
        "line_id",
        "feed",
        requested_symbol().alias("symbol"),
        screening_result().alias("verdict"),
    )


def split_symbols(listings: DataFrame) -> DataFrame:
    """Normalize non-null symbols and label preferred shares ``removed`` and all others ``kept``."""
    return listings.where(col("symbol").isNotNull()).select(
        "line_id",
        "feed",
        normalized_symbol().alias("clean_symbol"),
        when(is_preferred_share(), "removed").otherwise(KEPT).alias("list_name"),
        (normalized_symbol() != col("symbol")).alias("was_changed"),
    )

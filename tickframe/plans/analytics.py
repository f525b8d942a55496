"""Analytic jobs over the tick collection of a folder of tables.

Each function takes a session and the folder holding the tables and returns
one DataFrame; nothing is collected.  Parameters keep their documented
defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import aggregates as agg
from tickframe.operators import forecast as forecasting
from tickframe.operators import hourly, series, trading
from tickframe.operators.correlation import minute_returns, pairwise_return_correlation
from tickframe.session import work_dir
from tickframe.sources.tables import read_table

SERIES_COLUMNS = ["_id", "company_symbol", "tx_ts", "price"]

ENRICHED_VIEW = "enriched_ticks"

# The filter of the enriched view, answered by Spark SQL.
AVERAGE_ABOVE_SQL = "SELECT * FROM enriched_ticks WHERE movingAverage > :threshold"


def _ticks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ticks")


def centred_moving_average(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Three-row centred mean price per symbol, for every tick."""
    parsed = series.with_parsed_time(_ticks(spark, folder))
    averaged = series.moving_average(parsed, 1, 1, chunk_seconds=chunk_seconds)
    return averaged.select(*SERIES_COLUMNS[:3], "price", "movingAverage")


def trailing_moving_average(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Two-row trailing mean price per symbol (previous and current tick)."""
    parsed = series.with_parsed_time(_ticks(spark, folder))
    averaged = series.moving_average(parsed, 1, 0, chunk_seconds=chunk_seconds)
    return averaged.select(*SERIES_COLUMNS[:3], "price", "movingAverage")


def enriched_ticks(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """All ticks with ``tx_time`` parsed and the centred moving average."""
    return series.enrich_ticks(_ticks(spark, folder), chunk_seconds=chunk_seconds)


def ticks_above_threshold(spark: SparkSession, folder: str, threshold: float = 43.0) -> DataFrame:
    """Enriched ticks whose moving average is strictly above ``threshold``."""
    return series.average_above(series.enrich_ticks(_ticks(spark, folder)), threshold)


def ticks_above_threshold_sql(spark: SparkSession, folder: str, threshold: float = 43.0) -> DataFrame:
    """The same filter, asked as SQL over a named view of the enriched ticks."""
    enriched = series.enrich_ticks(_ticks(spark, folder))
    return agg.sql_view(enriched, ENRICHED_VIEW, AVERAGE_ABOVE_SQL, {"threshold": float(threshold)})


def company_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per exact company name."""
    return agg.max_price(_ticks(spark, folder))


def symbol_maxima(spark: SparkSession, folder: str) -> DataFrame:
    """Highest price per exact symbol."""
    return agg.max_price(_ticks(spark, folder), by="company_symbol", key_alias="company_symbol")


def company_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Company names ranked by highest price, with positions 1..n."""
    return agg.price_leaderboard(agg.max_price(_ticks(spark, folder)))


def company_top20(spark: SparkSession, folder: str) -> DataFrame:
    """The first twenty rows of the company leaderboard."""
    return agg.top_leaderboard(agg.max_price(_ticks(spark, folder)), 20)


def latest_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent price of every symbol.

    Copies of a tick share every value, so ``max_by`` needs no
    de-duplication shuffle first.
    """
    return agg.latest_price(series.valid_ticks(_ticks(spark, folder)))


def minute_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """OHLC bars per symbol and UTC minute."""
    return agg.minute_bars(series.valid_ticks(_ticks(spark, folder)))


def daily_price_bars(spark: SparkSession, folder: str) -> DataFrame:
    """OHLC bars per symbol and UTC day."""
    return agg.daily_bars(series.valid_ticks(_ticks(spark, folder)))


def coverage_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Minutes with ticks per symbol and UTC day, and the share of the day they cover."""
    return agg.daily_coverage(series.valid_ticks(_ticks(spark, folder)))


def daily_close_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Daily close per symbol and its change against the previous trading day.

    The close is a ``max_by``, which copies cannot change: no de-duplication.
    """
    return agg.daily_close_change(series.valid_ticks(_ticks(spark, folder)))


def daily_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten symbols with the largest close-to-close gain per day."""
    return agg.top_gainers(agg.daily_close_change(series.valid_ticks(_ticks(spark, folder))), 10)


def price_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares price trend per symbol, in price per day."""
    return agg.price_trend_slope(series.clean_ticks(_ticks(spark, folder)))


def activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, time span, price range, mean and last price per symbol."""
    return agg.symbol_activity_summary(series.valid_ticks(_ticks(spark, folder)))


def price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile price per symbol."""
    return agg.approx_price_quantiles(series.clean_ticks(_ticks(spark, folder)))


def distinct_symbols_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of active symbols per UTC hour (copies cannot change a
    distinct count, so no de-duplication shuffle)."""
    return agg.approx_distinct_symbols_per_hour(series.valid_ticks(_ticks(spark, folder)))


def heavy_hitter_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols carrying at least one percent of all ticks."""
    return agg.heavy_hitters(_ticks(spark, folder), 0.01)


def name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Company names used by more than one symbol."""
    return agg.company_symbol_conflicts(_ticks(spark, folder))


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return series.valid_ticks(_ticks(spark, folder))


def tick_return_series(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Return of every tick against the previous tick of its symbol."""
    s = series.tick_returns(_valid(spark, folder), chunk_seconds)
    return s.select(*SERIES_COLUMNS, "prev_price", "ret")


def spikes(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Ticks moving more than ten percent from the previous tick of their symbol."""
    return series.price_spikes(_valid(spark, folder), 0.1, chunk_seconds)


def volatility_series(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Twenty-tick rolling standard deviation of returns."""
    s = series.rolling_volatility(_valid(spark, folder), 20, chunk_seconds)
    return s.select("_id", "company_symbol", "tx_ts", "volatility")


def bollinger_series(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Twenty-tick mean price with two-sigma bands."""
    s = series.bollinger_bands(_valid(spark, folder), 20, 2.0, chunk_seconds)
    return s.select(*SERIES_COLUMNS, "mid", "upper", "lower")


def crossover_signals(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Ticks where the five-tick mean crosses the twenty-tick mean."""
    s = series.moving_average_crossover(_valid(spark, folder), 5, 20, chunk_seconds)
    return s.select("_id", "company_symbol", "tx_ts", "short_avg", "long_avg", "direction")


def ema_series(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Exponential moving average of price, span ten ticks."""
    return series.exponential_moving_average(_valid(spark, folder), 10, chunk_seconds)


def sixty_second_average(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Mean price and count over the last sixty seconds of each tick's symbol."""
    s = series.time_range_average(_valid(spark, folder), 60, chunk_seconds)
    return s.select(*SERIES_COLUMNS, "avg_60s", "n_60s")


def drawdowns(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Largest fall from a running peak per symbol."""
    return series.max_drawdown(_valid(spark, folder), chunk_seconds)


def silences(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Gaps of more than five minutes between consecutive ticks of a symbol."""
    return series.tick_gaps(_valid(spark, folder), 300, chunk_seconds)


def sessions(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Active sessions per symbol, split at silences of more than five minutes."""
    return series.tick_sessions(_valid(spark, folder), 300, chunk_seconds)


def frozen_runs(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Runs of ten or more consecutive ticks at one price."""
    return series.frozen_price_runs(_valid(spark, folder), 10, chunk_seconds)


def return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of minute returns for every pair of symbols with 30+ common minutes."""
    bars = agg.minute_bars(series.valid_ticks(_ticks(spark, folder)))
    return pairwise_return_correlation(minute_returns(bars), 30)


def market_level(spark: SparkSession, folder: str) -> DataFrame:
    """Equal-weighted index over all symbols, minute by minute."""
    return trading.market_index(trading.priced_ticks(_ticks(spark, folder)))


def daily_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Volume-weighted average price and volume per symbol and day."""
    return trading.volume_weighted_prices(trading.priced_ticks(_ticks(spark, folder)), read_table(spark, folder, "tick_volumes"))


def bars_by_volume(spark: SparkSession, folder: str, bar_volume: int = trading.BAR_VOLUME, chunk_seconds: int | None = None) -> DataFrame:
    """Price bars that close whenever ``bar_volume`` shares have traded."""
    volumes = read_table(spark, folder, "tick_volumes")
    return trading.volume_bars(trading.priced_ticks(_ticks(spark, folder)), volumes, bar_volume, chunk_seconds)


def crossover_backtest(spark: SparkSession, folder: str, chunk_seconds: int | None = None) -> DataFrame:
    """Growth of each symbol under the crossover rule and when simply held."""
    return trading.backtest_crossover(trading.priced_ticks(_ticks(spark, folder)), chunk_seconds=chunk_seconds)


def next_price_forecasts(spark: SparkSession, folder: str, learn_until: str = "2026-03-23T00:00:00Z") -> DataFrame:
    """Forecast every price from ``learn_until`` on with a model of the ticks before.

    The model is saved and the saved one forecasts.  The errors of the forecast and
    of repeating the last price are written next to it, as ``errors``, over
    symbols with at least 2,000 ticks to learn from."""
    out = work_dir(spark, "forecast_next_price")
    cut = F.to_timestamp(F.lit(learn_until))
    forecasting.steps(trading.priced_ticks(_ticks(spark, folder))).write.parquet(f"{out}/steps")
    steps = spark.read.parquet(f"{out}/steps")
    known = steps.where(F.col(series.TIME) < cut)
    forecasting.learned_moves(known).coalesce(1).write.parquet(f"{out}/model")
    model = spark.read.schema(forecasting.MODEL_SCHEMA).parquet(f"{out}/model")
    later = forecasting.forecast(steps.where(F.col(series.TIME) >= cut), model)
    later.select("_id", series.SYMBOL, series.TIME, "price", "prev_price", "forecast").write.parquet(f"{out}/forecasts")
    forecasts = spark.read.parquet(f"{out}/forecasts")
    busy = known.groupBy(series.SYMBOL).count().where("count >= 1999")  # the first tick has no step
    errors = forecasting.forecast_errors(forecasts, busy)
    spark.createDataFrame([(errors["forecast"], errors["last_price"])], "forecast double, last_price double").coalesce(1).write.json(f"{out}/errors")
    return forecasts


def betas(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each symbol swings with the market, hour by hour."""
    return hourly.market_beta(hourly.hourly_returns(trading.priced_ticks(_ticks(spark, folder))))


def price_outlooks(spark: SparkSession, folder: str, steps: int = 24, seed: int = 7) -> DataFrame:
    """Low, middle and high price of each symbol after ``steps`` simulated hours."""
    return hourly.simulate_outlook(hourly.hourly_returns(trading.priced_ticks(_ticks(spark, folder))), steps, seed)


def symbol_groups(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Groups of symbols whose hourly returns move together."""
    return hourly.cluster_symbols(hourly.hourly_returns(trading.priced_ticks(_ticks(spark, folder))), k)

"""Jobs that build synthetic market data from the word lists and securities.

Sizes follow the input tables: the number of invented securities is the
number of word-list lines, so the work grows with the tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import generator
from tickframe.session import work_dir
from tickframe.sources.tables import read_table

SEED = 20260302
START = int(datetime(2026, 3, 2, tzinfo=timezone.utc).timestamp())
TICK_STEPS = 360
GENERATED_STEPS = 60


def invented_securities(spark: SparkSession, folder: str, n: int = 10, seed: int = SEED) -> DataFrame:
    """``n`` securities drawn from the word lists."""
    return generator.build_securities(spark, read_table(spark, folder, "name_words"), n, seed)


def listed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest free symbol of every listed security, in id order."""
    return generator.assign_symbols(read_table(spark, folder, "securities"))


def price_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Cents after every stored move of every security."""
    return generator.compound_prices(read_table(spark, folder, "price_moves"), read_table(spark, folder, "securities"))


def random_walk_ticks(
    spark: SparkSession, folder: str, steps: int = TICK_STEPS, start_seconds: int = START, seed: int = SEED
) -> DataFrame:
    """A seeded random-walk tick table over the securities that have a symbol."""
    listed = read_table(spark, folder, "securities").where("company_symbol IS NOT NULL")
    return generator.build_ticks(listed, steps, start_seconds, seed)


def ticks_from_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Tick documents from the stored moves, one second per step from 2026-03-02."""
    return generator.moves_to_ticks(read_table(spark, folder, "price_moves"), read_table(spark, folder, "securities"), START)


def generated_stock_data(
    spark: SparkSession,
    folder: str,
    n: int = 10,
    steps: int = GENERATED_STEPS,
    start_seconds: int = START,
    seed: int = SEED,
) -> DataFrame:
    """Invent securities, give them symbols, write a random-walk tick table and read it back."""
    out = work_dir(spark, "generate_stock_data")
    words = read_table(spark, folder, "name_words")
    generator.generate_stock_data(spark, words, n, steps, start_seconds, seed).write.parquet(out)
    return spark.read.schema("_id string, company_symbol string, company_name string, price double, tx_time string").parquet(out)

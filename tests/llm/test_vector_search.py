"""Nearest vectors by inner product."""

from tickframe.llm import vector_search


def test_repeated_rows_lose_no_neighbours(spark):
    rows = [(i, [float(i % 7), float(i % 5), 1.0]) for i in range(40)]
    table = "vec_id long, embedding array<double>"
    once = spark.createDataFrame(rows, table)
    often = spark.createDataFrame(rows + rows[:1] * 9 + rows[34:35] * 3, table)
    expected = vector_search.top_inner_products(once, once.where("vec_id = 0")).collect()
    found = vector_search.top_inner_products(often, often.where("vec_id = 0")).collect()
    assert len({r["vec_id"] for r in found}) == 10
    assert sorted(found) == sorted(expected)

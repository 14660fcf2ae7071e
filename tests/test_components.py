"""Connected components of links in a table."""

from pairsim.operators.components import connected_components


def test_components_of_chains_stars_and_nulls(spark):
    chain = [(i, i + 1) for i in range(1, 40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (None, 3), (5, 4), (5, 4)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {100 + i: 100 for i in range(60)}
    assert connected_components(links.limit(0)).count() == 0

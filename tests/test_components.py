"""Connected groups of links."""

from gruppetto.operators.components import connected_components


def test_chain_star_and_pair(spark):
    links = [(i, i + 1) for i in range(12)] + [(50, k) for k in range(51, 70)] + [(90, 80), (80, 90), (7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    expected = {i: 0 for i in range(13)} | {i: 50 for i in range(50, 70)} | {80: 80, 90: 80}
    rows = found.collect()
    assert {r.node: r.component for r in rows} == expected and len(rows) == len(expected)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

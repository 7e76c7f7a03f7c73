"""Components of made-up links, long chains included."""

from scoutlens.operators.graph import components


def test_long_chain_is_one_component(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (99, 98)], "a long, b long")
    roots = {r.node: r.root for r in components(links).collect()}
    assert roots == {**{k: 0 for k in range(1, 61)}, 99: 98, 100: 98}

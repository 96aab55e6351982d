"""Connected components against known answers."""

from vigil.operators.components import components


def test_components_of_chains_and_rings(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 103), (103, 101), (101, 100), (200, 200)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, 101: 100, 103: 100}

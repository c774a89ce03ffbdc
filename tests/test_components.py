"""Connected components on long chains, which need far fewer rounds than links."""

import random

from dimforge.operators.graph import connected_components


def test_long_chain_with_the_smallest_nodes_at_its_ends(spark):
    middle = list(range(2, 5000))
    random.Random(1).shuffle(middle)
    chain = [0, *middle, 1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in [*chain, 9999]], "node long")
    found = connected_components(nodes, edges).groupBy("component").count().collect()
    assert {(r.component, r["count"]) for r in found} == {(0, 5000), (9999, 1)}

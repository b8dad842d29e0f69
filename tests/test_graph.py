"""Connected components on a long chain beside a star, in two scopes."""

from horaire.operators import graph


def test_long_chain_is_one_component(spark):
    chain = [("a", i, i + 1) for i in range(200)]
    star = [("b", 50, i) for i in range(51, 60)] + [("b", 7, 7)]
    edges = spark.createDataFrame(chain + star, "scope string, src long, dst long")
    nodes = spark.createDataFrame([("a", i) for i in range(201)] + [("b", i) for i in (7, 9, *range(50, 60))], "scope string, node long")
    got = {(r.scope, r.node): r.component for r in graph.connected_components(nodes, edges, "scope").collect()}
    assert got == {**{("a", i): 0 for i in range(201)}, **{("b", i): 50 for i in range(50, 60)}, ("b", 7): 7, ("b", 9): 9}

"""Graph operators against brute-force walks over small, hand-made edge lists."""

from __future__ import annotations

from layerflow.operators.graph import connected_components, resolve_functional


def brute_resolve(edges: dict[str, str]) -> dict[str, tuple[str, int]]:
    out = {}
    for start in edges:
        path = [start]
        seen = {start: 0}
        node = start
        while node in edges:
            node = edges[node]
            if node in seen:
                cycle = path[seen[node]:]
                survivor = min(cycle)
                out[start] = (survivor, path.index(survivor))
                break
            seen[node] = len(path)
            path.append(node)
        else:
            out[start] = (node, len(path) - 1)
    return out


def test_resolve_functional_chains_and_cycles(spark):
    # Made-up merge links: a chain, a 3-cycle with a tail, a self-link and a long chain.
    edges = {"B": "A", "C": "B", "D": "C", "X": "Y", "Y": "Z", "Z": "X", "T": "Z", "S": "T", "Q": "Q"}
    edges.update({f"L{i:03d}": f"L{i + 1:03d}" for i in range(40)})
    df = spark.createDataFrame(list(edges.items()), "src string, dst string")
    got = {r.node: (r.survivor, r.hops) for r in resolve_functional(df).collect()}
    assert got == brute_resolve(edges)


def test_connected_components(spark):
    pairs = [("B", "A"), ("C", "B"), ("E", "D"), ("F", "F"), ("G", "E"), ("H", "C")]
    df = spark.createDataFrame(pairs, "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(df).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "H": "A", "D": "D", "E": "D", "G": "D", "F": "F"}

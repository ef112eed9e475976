"""Connected components in rounds of joins."""

from offerlens.llm.components import connected_components, merged_components


def test_components_merge_with_new_links(spark):
    """A long chain, a star, and links between known and unknown nodes."""
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3)]
    groups = connected_components(spark.createDataFrame(pairs, "a long, b long"))
    got = {r.node: r.component for r in groups.collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in (7, *range(20, 60))}}
    links = spark.createDataFrame([(130, 25), (900, 901), (901, 40), (5, 6), (21, 22)], "a long, b long")
    merged = {r.node: r.component for r in merged_components(groups, links).collect()}
    assert merged == {**{i: 7 for i in (*got, 900, 901)}, 5: 5, 6: 5}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0

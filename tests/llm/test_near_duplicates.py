"""Groups of linked texts."""

from parcelframe.llm.near_duplicates import connected


def test_edges_are_computed_once(spark):
    pairs, computed = [(5, 4), (4, 3), (3, 2), (9, 8), (4, 5)], spark.sparkContext.accumulator(0)

    def counted(pair):
        computed.add(1)
        return pair

    edges = spark.createDataFrame(spark.sparkContext.parallelize(pairs, 2).map(counted), "a long, b long")
    assert sorted(map(tuple, connected(edges).collect())) == [(2, 2), (3, 2), (4, 2), (5, 2), (8, 8), (9, 8)]
    assert computed.value == len(pairs)

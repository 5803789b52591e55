"""Connected components of a large group that hangs together in many ways."""

from __future__ import annotations

from revlake.llm import graphs


def test_many_ways_through_one_group_leave_few_links(spark, monkeypatch):
    counts, saved = [], graphs.saved

    def counted(rows, name):
        kept = saved(rows, name)
        counts.append(kept.count())
        return kept

    monkeypatch.setattr(graphs, "saved", counted)
    nodes, leads = 2000, 40
    edges = spark.createDataFrame([(lead, node) for node in range(leads, nodes) for lead in range(node % 2, leads, 2)],
                                  "a long, b long").repartition(8)
    found = graphs.connected_components(edges).collect()
    assert sorted(map(tuple, found)) == [(node, node % 2) for node in range(nodes)]
    assert counts[0] < 2 * nodes


def test_nodes_that_hang_from_one_other_take_no_part_in_the_steps(spark, monkeypatch):
    counts, saved = [], graphs.saved

    def counted(rows, name):
        kept = saved(rows, name)
        if name == "links":
            counts.append(kept.count())
        return kept

    monkeypatch.setattr(graphs, "saved", counted)
    links = [(node % 20, node) for node in range(20, 2000)] + [(node, node + 1) for node in range(19)] + [(5001, 5000)]
    found = graphs.connected_components(spark.createDataFrame(links, "a long, b long").repartition(8)).collect()
    assert sorted(map(tuple, found)) == [*((node, 0) for node in range(2000)), (5000, 5000), (5001, 5000)]
    assert sum(counts[1:]) < 400

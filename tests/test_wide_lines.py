"""Trees on lines with slot numbers in the millions."""

import random

import pytest

from sylva.plans import wide


def lines_of(rows, factor):
    return [(" ".join([str(label), *(f"{slot * factor}:{value}" for slot, value in pairs.items())]),) for label, pairs in rows]


@pytest.fixture(scope="module")
def rows():
    """The label follows from two of four slots; many values are omitted."""
    draw, rows = random.Random(5), []
    for _ in range(600):
        pairs = {slot: draw.choice(values) for slot, values in ((1, (1, 2, 3)), (4, range(1, 60)), (7, (5, 6)), (9, range(99))) if draw.random() < 0.8}
        rows.append((7 if pairs.get(4, 0) > 30 else 3 if pairs.get(1) == 2 else 5, pairs))
    return rows


def test_rules_in_the_lines_own_slots(spark, rows):
    train, test = rows[:400], [*rows[400:], (7, {2: 8, 4: 50}), (5, {})]

    def trained(factor):
        tables = [spark.createDataFrame(lines_of(part, factor), "value string") for part in (train, test)]
        return sorted(wide.train_and_explain(*tables).collect())

    nodes = trained(10_000_000)
    assert [n.node_id for n in nodes] == list(range(len(nodes))) and 3 < len(nodes) < 64
    strip = lambda found: [(*n[:2], *n[3:]) for n in found]
    assert strip(nodes) == strip(trained(1))
    kids = {n.node_id: [k for k in nodes if k.parent_id == n.node_id] for n in nodes}
    reached = {n.node_id: [[], []] for n in nodes}
    for part, table in enumerate((train, test)):
        for label, pairs in table:
            node = nodes[0]
            while True:
                reached[node.node_id][part].append(label)
                if node.slot is None:
                    break
                value = pairs.get(node.slot // 10_000_000, 0)
                left = value <= node.threshold if node.left_values is None else value in node.left_values
                node = kids[node.node_id][0 if left else 1]
    for node in nodes:
        own, tried = reached[node.node_id]
        assert (node.n_train, node.n_test, node.n_correct) == (len(own), len(tried), tried.count(node.label))
        assert own.count(node.label) == max(map(own.count, own))


def test_no_valid_training_line(spark):
    lines = spark.createDataFrame([("x",), ("",)], "value string")
    assert wide.train_and_explain(lines, lines).collect() == []


def test_lines_without_pairs(spark):
    lines = spark.createDataFrame([("1",), ("1",), ("2",)], "value string")
    (root,) = wide.train_and_explain(lines, lines).collect()
    assert (root.label, root.n_train, root.n_test, root.n_correct) == (1.0, 3, 3, 2)

"""Links between word sets and the groups they form, against brute force on sets made up for the test."""

import random

from sprintlake.operators.groups import alike_word_sets, components


def _groups(ids, links):
    group = {i: i for i in ids}
    while True:
        before = dict(group)
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_alike_word_sets_of_all_sizes(spark):
    chance = random.Random(2)
    sets = set()
    for size in (3, 4, 5, 8, 9, 10, 12, 13, 14, 15, 16, 20, 30):
        original = [f"w{size}_{i}" for i in range(size)]
        for _ in range(25):
            changed = set(original) - set(chance.sample(original, chance.randint(0, size // 6 + 1)))
            changed |= {f"v{chance.randrange(40)}" for _ in range(chance.randint(0, size // 6 + 1))}
            sets.add((chance.choice([1, 1, 2]), tuple(sorted(changed))))
    rows = [(i, scope, list(words)) for i, (scope, words) in enumerate(sorted(sets))]
    alike = [(i, j) for i, s, x in rows for j, t, y in rows
             if i > j and s == t and 5 * len({*x} & {*y}) >= 4 * len({*x} | {*y})]
    links = [tuple(r) for r in alike_word_sets(spark.createDataFrame(rows, "id long, scope long, words array<string>"), "scope").collect()]
    assert {(max(x), min(x)) for x in links if x[0] != x[1]} <= set(alike)
    ids = range(len(rows))
    wanted = _groups(ids, alike)
    assert _groups(ids, links) == wanted
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: found.get(i, i) for i in ids} == wanted


def test_many_variants_of_a_wording_give_few_links(spark):
    rows = [(i, 1, sorted(["cannot", "open", "the", "page", f"n{i}"])) for i in range(500)] + [(500, 1, ["cannot", "open", "page", "the"])]
    sets = spark.createDataFrame(rows, "id long, scope long, words array<string>")
    assert alike_word_sets(sets, "scope").where("a <> b").count() == 500

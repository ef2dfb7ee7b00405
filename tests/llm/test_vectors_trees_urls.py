"""Hard negatives, the tree of conversation beginnings and URL judging, against plain versions on rows made up for the tests."""

import collections
import hashlib
import random

import pytest

from dimloom.llm import conversation_tree, hard_negatives, url_filter

VECTORS = "vec_id long, label int, vector array<long>, score string"


def embedded(n=400, seed=5):
    draw = random.Random(seed)
    centres = [[draw.randrange(-90, 90) for _ in range(6)] for _ in range(4)]
    rows = [(i, i % 3, [c + draw.randrange(-30, 30) for c in centres[i % 4]], "extra") for i in range(n)]
    copies = [(n + i, i % 2, rows[8][2], None) for i in range(40)]
    odd = [(None, 1, [1] * 6, ""), (n + 50, None, [1] * 6, ""), (n + 51, 1, None, ""), (n + 52, 1, [5], ""), (n + 60, 2, [0] * 6, ""), rows[0], rows[0]]
    return rows + copies + odd


@pytest.mark.parametrize("part_rows, block_rows", [(1024, 8192), (7, 100)])
def test_hard_negatives_match_all_products(spark, part_rows, block_rows):
    rows = embedded()
    table = spark.createDataFrame(rows, VECTORS).repartition(3)
    anchors = table.filter("vec_id % 20 = 0")
    known = {i: (label, (v + [0] * 6)[:6]) for i, label, v, _ in rows if None not in (i, label, v)}
    expected = set()
    for a in (i for i in known if i % 20 == 0):
        scores = {i: sum(x * y for x, y in zip(known[a][1], v)) for i, (_, v) in known.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if known[i][0] == known[a][0]][:5]:
            hard = [i for i in ranked if known[i][0] != known[a][0] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(a, p, rank + 1, i, scores[p], scores[i]) for rank, i in enumerate(hard[:5])}
    found = hard_negatives.mine_hard_negatives(anchors, table, part_rows=part_rows, block_rows=block_rows).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert hard_negatives.mine_hard_negatives(anchors.filter("false"), table).count() == 0
    assert hard_negatives.mine_hard_negatives(anchors, table.filter("false")).count() == 0


def test_tree_of_beginnings_matches_a_plain_count(spark):
    # Made-up chat turns.
    draw = random.Random(3)
    talks = {c: [(draw.choice(["user", None]), draw.choice(["hello", "good day to you", "", None])) for _ in range(draw.randrange(1, 6))] for c in range(0, 9000, 90)}
    talks |= {c: [("user", "same start"), ("bot", "and same end")] for c in range(20_000, 20_300)}
    turns = [(c, None if t == 0 and c % 4 == 0 else t, role, text, "x") for c, talk in talks.items() for t, (role, text) in enumerate(talk)]
    table = spark.createDataFrame(turns + [(None, 0, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string").repartition(4)
    bare = spark.createDataFrame([(7, [])], "conv_id long, turns array<string>")
    nodes, ends = conversation_tree.beginnings_tree(conversation_tree.marked_conversations(table).unionByName(bare))
    digests = {r.ends: r.sha256 for r in conversation_tree.id_list_digests(ends, "ends", "conv_id").collect()}

    members, last = collections.defaultdict(list), collections.defaultdict(list)
    for c, talk in [*talks.items(), (7, [])]:
        talk = tuple((role or "", text or "") for role, text in talk)
        last[talk].append(c)
        for depth in range(len(talk) + 1):
            members[talk[:depth]].append(c)
    children = collections.Counter(node[:-1] for node in members if node)
    leaves, saved = collections.Counter(), collections.Counter()
    for node, inside in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(inside) - 1) * len(node[-1][1].split()) if node else 0
    expected = {(min(m), len(n)): (min(members[n[:-1]]) if n else None, len(m), children[n], leaves[n], saved[n],
                                   hashlib.sha256(",".join(map(str, sorted(last[n]))).encode()).hexdigest() if last[n] else None) for n, m in members.items()}
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, digests.get(r.ends)) for r in nodes.collect()}
    assert found == expected
    assert conversation_tree.beginnings_tree(conversation_tree.marked_conversations(table.filter("false")))[0].count() == 0


RULES = [url_filter.Rule(True, "org", "/"), url_filter.Rule(False, "shop.org", "/buy"), url_filter.Rule(False, "com", "/")]


def test_urls_are_judged_by_the_longest_rule_or_the_models(spark):
    draw = random.Random(9)
    urls = [f"https://{draw.choice(['read', 'learn'])}-{draw.randrange(99)}.org/essay/{k}" for k in range(300)]
    urls += [f"http://win-{draw.randrange(99)}.com/casino/{k}?ref=1" for k in range(300)]
    urls += ["https://SHOP.org/buy/1", "https://my.shop.org/about#x", "https://org/", "https://org", "http://xorg/", "no address", "", None, "://", "http://é\U0001F600.net/" + "long" * 50_000]
    urls += ["https://learn-5.net/essay/12", "http://win-3.net/casino/12", "http://win-3.net/casino/12"]
    pages = spark.createDataFrame([(i, url, "extra") for i, url in enumerate(urls)], "page_id long, url string, host string").repartition(4)
    found = {r.page_id: r for r in url_filter.judge_urls(pages, RULES).collect()}
    assert len(found) == len(urls)
    said = [(found[i].host, found[i].path, found[i].rule) for i in range(600, 609)]
    assert said == [("shop.org", "/buy/1", "shop.org/buy"), ("my.shop.org", "/about", "org/"), ("org", "/", "org/"), ("org", "", None),
                    ("xorg", "/", None), ("", "", None), ("", "", None), ("", "", None), ("", "", None)]
    assert found[600].verdict == "block" and found[0].verdict == "allow" and found[300].verdict == "block"
    assert [found[i].verdict for i in (610, 611, 612)] == ["allow", "block", "block"]
    assert url_filter.judge_urls(pages.filter("false"), RULES).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_character_chances_match_a_plain_model(spark):
    rows = [("aab", 3, 0), ("bab", 1, 2), ("abb", 0, 4), ("bbb", 0, 0)]
    found = {r.gram: r.ratio for r in url_filter.log_ratios(spark.createDataFrame(rows, "gram string, accepted long, rejected long"), 2).collect()}

    def chance(gram, side):
        if not gram:
            return 1 / 256
        after = collections.Counter()
        for row in rows:
            if row[0][-len(gram):-1] == gram[:-1] and len(gram) > 1 or len(gram) == 1:
                after[row[0][-1]] += row[side]
        total, kinds = sum(after.values()), sum(n > 0 for n in after.values())
        return (after[gram[-1]] + kinds * chance(gram[1:], side)) / (total + kinds) if total else chance(gram[1:], side)

    import math
    assert found == pytest.approx({g: math.log(chance(g, 1) / chance(g, 2)) for g, _, _ in rows})

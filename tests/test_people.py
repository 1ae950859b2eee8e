"""Communities against a plain Louvain method, and identities of invented people."""

import random
from collections import defaultdict

from mailframe import jobs
from mailframe.operators import communities, identities
from mailframe.sources.tables import EMAILS, PERSONS, RECIPIENTS


def louvain(weights):
    """Modularity that the sequential method reaches on {(u, v): weight}."""
    total, near = sum(weights.values()), defaultdict(lambda: defaultdict(float))
    for (u, v), w in weights.items():
        near[u][v] += w
        near[v][u] += w
    loops, home = defaultdict(float), {u: u for u in near}
    while True:
        degree = {u: sum(near[u].values()) + 2 * loops[u] for u in near}
        place, held, moved, again = {u: u for u in near}, dict(degree), False, True
        while again:
            again = False
            for u in sorted(near):
                to = defaultdict(float)
                for v, w in near[u].items():
                    to[place[v]] += w
                held[place[u]] -= degree[u]
                best = max([place[u], *sorted(to)], key=lambda c: to[c] - degree[u] * held[c] / (2 * total))
                if to[best] - degree[u] * held[best] / (2 * total) > to[place[u]] - degree[u] * held[place[u]] / (2 * total) + 1e-12:
                    place[u], again, moved = best, True, True
                held[place[u]] += degree[u]
        if not moved:
            return sum(loops.values()) / total - sum((d / (2 * total)) ** 2 for d in degree.values())
        home = {p: place[c] for p, c in home.items()}
        merged, kept = defaultdict(lambda: defaultdict(float)), defaultdict(float)
        for u in near:
            kept[place[u]] += loops[u]
            merged[place[u]]
            for v, w in near[u].items():
                if place[u] == place[v]:
                    kept[place[u]] += w / 2
                else:
                    merged[place[u]][place[v]] += w
        near, loops = merged, kept


def check_communities(edges, groups):
    """Everyone once, connected, named after the least member; and as good as the plain method, less a tenth."""
    weights = {(r.u, r.v): r.w for r in communities.undirected(edges).collect()}
    found = {r.person_id: r.community_id for r in groups.collect()}
    assert len(found) == groups.count() and set(found) == {x for pair in weights for x in pair}
    reached = {c: {c} for c in found.values()}
    near = defaultdict(set)
    for u, v in weights:
        if found[u] == found[v]:
            near[u].add(v)
            near[v].add(u)
    for c, seen in reached.items():
        todo = [c]
        while todo:
            todo += [v for v in near[todo.pop()] - seen if not seen.add(v)]
    members = defaultdict(set)
    for person, c in found.items():
        members[c].add(person)
    assert reached == dict(members) and all(min(m) == c for c, m in members.items())
    assert communities.modularity(edges, groups) >= 0.9 * louvain(weights)


def test_communities_of_an_invented_graph(spark):
    rng = random.Random(8)
    edges = [(10 * g + rng.randrange(10), 10 * (g if rng.random() < 0.85 else rng.randrange(30)) + rng.randrange(10), rng.randint(1, 9)) for g in range(30) for _ in range(60)]
    df = spark.createDataFrame(edges + [(5, 5, 100), (900, 901, 1)], "src long, dst long, messages long").groupBy("src", "dst").sum("messages").toDF("src", "dst", "messages").cache()
    check_communities(df, communities.communities(df).cache())
    assert communities.communities(df.limit(0)).count() == 0


def test_communities_of_stored_mail(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    check_communities(jobs.correspondence_edges(spark, folder).cache(), jobs.person_communities(spark, folder).cache())


def test_identities_of_invented_people(spark):
    """Made-up people: Ann with three addresses, two namesakes at one firm, a namesake elsewhere, a repeated row."""
    people = [(1, "Ann Lee", "ann.lee@work.test"), (2, None, "lee_ann7@home.test"), (3, "", "alee@club.test"), (4, "Ann Lee", "ann.lee2@work.test"),
              (5, "Lee, Ann", "ann@far.test"), (6, "Bob Ray", "bob@work.test"), (7, "Bob Ray", " BOB@work.test"), (8, "Ann Lee", "alee@partner.test")]
    people += [(i, f"Friend {'abcdefghij'[i - 20] * 3}", f"f{i}@work.test") for i in range(20, 30)]
    friends, others = range(20, 25), range(25, 28)
    sent = [(1, f) for f in friends] + [(2, f) for f in (20, 21, 22)] + [(3, f) for f in friends] + [(4, f) for f in (22, 23, 28, 29)] + [(5, f) for f in others] + [(6, 20), (8, 20)]
    emails = [(n, f"<{n}>", who, None, None, None, None, None, None, "", "", "", "", "", None, False, None) for n, (who, _) in enumerate(sent)]
    to = [(n, whom, None, "to") for n, (_, whom) in enumerate(sent)]
    # Ann (1) and the other firm's Ann (8) are often addressed together
    both = range(100, 110)
    emails += [(n, f"<{n}>", 21, None, None, None, None, None, None, "", "", "", "", "", None, False, None) for n in both]
    to += [(n, who, None, "to") for n in both for who in (1, 8)]
    got = identities.identities(spark.createDataFrame(people, PERSONS), spark.createDataFrame(emails, EMAILS), spark.createDataFrame(to, RECIPIENTS))
    found = {r.person_id: (r.identity_id, r.addresses) for r in got.collect()}
    assert found == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1), 6: (6, 2), 7: (6, 2), 8: (8, 1)} | {i: (i, 1) for i in range(20, 30)}


def test_identities_of_stored_people(spark, data_dir):
    rows = jobs.person_identities(spark, str(data_dir / "odd")).collect()
    people = spark.read.parquet(str(data_dir / "odd/stored_persons.parquet"))
    assert len(rows) == people.count() and all(r.identity_id <= r.person_id for r in rows)

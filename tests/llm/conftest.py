import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented_documents(n=260, seed=5):
    """Made-up documents for these tests: copies, near copies, shared passages, long and odd texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéèst", k=rng.randint(2, 9))) for _ in range(900)]

    def prose(k):
        return " ".join(w + rng.choice(["", "", "", ",", ".", ".\n"]) for w in rng.choices(words, k=k))
    shared = prose(45)
    texts = []
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.15:
            texts.append(rng.choice(texts))
        elif texts and kind < 0.4:  # near copies, some of which are just under or over the threshold
            parts = rng.choice(texts).split(" ")
            for _ in range(rng.randint(1, 1 + len(parts) // 40)):
                parts[rng.randrange(len(parts))] = rng.choice(words)
            texts.append(" ".join(parts))
        elif kind < 0.5:
            texts.append(prose(rng.randint(5, 60)) + " " + shared + " " + prose(rng.randint(5, 60)))
        else:
            texts.append(prose(rng.choice([1, 3, 5, 12, 60, 150, 300])))
    texts += ["", None, " \n ", "ab" * 400, "ab" * 400 + "c", "x" * 3000, "ß\0€ 漢字 <|endoftext|>  \r\n  end ", prose(9000), "A b C d", "a B c D"]
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["s1", "s2", "s3", None, "S"]), len(t or "")) for i, t in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def invented():
    return invented_documents()


@pytest.fixture(scope="session")
def docs(spark, invented):
    return spark.createDataFrame(invented, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def odd_docs(spark, invented):
    """Repeated rows and ids, NULL ids, and columns named like those that operators make."""
    rows = invented[:60] + invented[:20] + [(3, "another text under a used id " * 5, None, None, None), (None, "no id " * 30, "en", "s1", 1), (None, None, None, None, None)]
    extra = ["id", "mark", "size", "shard", "slot", "node", "g", "c", "x0", "u", "v", "component", "kept", "ids", "part", "target", "copies", "row"]
    schema = SCHEMA + "".join(f", {name} string" for name in extra)
    return spark.createDataFrame([r + ("clash",) * len(extra) for r in rows], schema)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)

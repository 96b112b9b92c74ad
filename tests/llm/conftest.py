import random

import pytest

COMMON = "the of and to in a is that for it on was with be as by are from this which or an at have not".split()


def prose(rng, n):
    """Made-up sentences of common words and invented ones."""
    return " ".join(rng.choice(COMMON) if rng.random() < 0.5 else "".join(rng.choices("aeioulnrstd", k=rng.randint(4, 9)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def texts():
    """Made-up texts by id: prose, copies, near copies, shared passages, junk and odd values."""
    rng = random.Random(7)
    out = {k: prose(rng, rng.randint(60, 160)) for k in range(40)}
    passage = prose(rng, 30)
    for k in range(40, 52):
        words = out[k % 6].split()
        words[rng.randrange(len(words))] = "changed"
        out[k] = " ".join(words) if k % 3 else out[k % 6]
    for k in range(52, 60):
        out[k] = f"{prose(rng, 20)}\n{passage} {prose(rng, 15)}"
    odd = [None, "", " \n\t ", "word", "WORD", "é" * 70, "naïve café " * 30, "a" * 3000, "x y " * 400, passage,
           out[3] + "\n" + out[3], "<|endoftext|> we'll  see <|endoftext|>", prose(rng, 60_000)]
    out.update({60 + k: t for k, t in enumerate(odd)})
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves, and a row without an id."""
    rows = [(k, t, "en" if k % 2 else None, "c", "k", 1) for k, t in texts.items()]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None, None)],
                                 "doc_id long, text string, lang string, id string, kept string, block int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)

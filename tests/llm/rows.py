"""Small made-up documents shared by the tests, odd rows included."""

import random

SCHEMA = "doc_id bigint, text string, lang string, doc string, found string, score string"


def prose(seed: int, words: int, alphabet: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(words))


def odd_documents(spark, empty: bool = False):
    """Null and empty texts, a null id, repeated rows, ties and columns with clashing names."""
    shared = prose(1, 40)
    texts = [(1, shared), (2, "Intro.\n" + shared + "\nend of it"), (3, None), (4, ""), (5, " \n\t "),
             (None, shared), (6, prose(2, 60)), (6, prose(2, 60)), (7, "é ß 東京 " + shared),
             (8, shared), (9, "\n".join([prose(3, 8)] * 3)), (10, prose(3, 8).upper() + "\nx"),
             (11, prose(4, 3000))]
    rows = [] if empty else [(i, t, "xx", "doc", "found", "score") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)

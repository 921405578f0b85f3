"""Small corpora that the tests make up: random words, copies, edits and odd rows."""

import random

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "x " * 300), (905, "a b c d e f g h i j " * 30),
       (906, "it's, 'tis <|endoftext|> don't; À é 漢字 ≮"), (907, "\x00 \x01 nul"), (908, "z" * 5000)]


def corpus(n: int = 60, seed: int = 1) -> list[tuple[int, str | None]]:
    rnd = random.Random(seed)
    words = [f"{rnd.choice('abcdefgh')}{k}" for k in range(150)]
    base = [[rnd.choice(words) for _ in range(rnd.choice([3, 8, 15, 40, 90, 400]))] for _ in range(n)]
    passage = [rnd.choice(words) for _ in range(45)]
    rows = []
    for k, text in enumerate(base):
        text = list(text)
        if k % 5 == 0:
            text[len(text) // 2:len(text) // 2] = passage
        rows.append((k, " ".join(text)))
        if k % 3 == 0:  # a near copy
            for _ in range(len(text) // 40):
                text[rnd.randrange(len(text))] = "edit"
            rows.append((k + 300, "  ".join(text)))
        if k % 7 == 0:
            rows.append((k + 600, rows[-1][1]))
    rnd.shuffle(rows)
    return rows + ODD


def frame(spark, rows, extra: bool = True):
    """Documents with columns whose names operators also use within."""
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if extra:
        docs = docs.selectExpr("*", "'en' AS lang", "concat('s', doc_id % 3) AS source", "length(text) AS n_chars",
                               "doc_id AS _id", "doc_id AS start", "'x' AS ids", "1 AS score", "2 AS bucket")
    return docs.repartition(3)

"""Small tables the tests build; all texts are made up for the tests."""

import random

WHITE = " \t\n\v\f\r"
DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words_of(text):
    return [w.decode() for w in (text or "").encode().split()]


def prose(rng, n, vocabulary=400):
    return " ".join(f"w{int(rng.random() ** 2 * vocabulary)}" for _ in range(n))


def corpus(seed=1, n=60):
    """Documents with copies, near copies, shared passages, odd white space, empty and missing texts."""
    rng = random.Random(seed)
    shared = [prose(rng, k) for k in (13, 20, 45)]
    texts = []
    for i in range(n):
        kind = rng.random()
        if kind < 0.15 and texts:
            texts.append(rng.choice(texts))
        elif kind < 0.35 and texts:
            ws = words_of(rng.choice(texts))
            if ws:
                ws[rng.randrange(len(ws))] = "changed"
            texts.append("\n".join(ws))
        elif kind < 0.6:
            texts.append(f"{prose(rng, rng.randrange(30))}\n\n{rng.choice(shared)}  {prose(rng, rng.randrange(30))}")
        else:
            texts.append(prose(rng, rng.randrange(120)))
    texts += [None, "", " \n\t ", "é ü  x", "a b", "same " * 300, "x" * 5000, "one two three four"]
    rng.shuffle(texts)
    return [(7 * i - 20, t, rng.choice(["en", "fr", None]), f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]

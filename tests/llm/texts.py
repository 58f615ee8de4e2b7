"""Documents invented for the tests, with copies, edits and odd rows."""

import random

SCHEMA = "doc_id long, text string, source string, size string, component_id long"


def invented(seed: int = 5, count: int = 60) -> list[tuple]:
    """Rows whose last two columns have names that operators also use."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=70))
    texts = []
    for _ in range(count):
        lines = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(rng.randint(1, 6))]
        if rng.random() < 0.3:
            lines.insert(rng.randrange(len(lines) + 1), passage)
        texts.append("\n".join(lines))
    for _ in range(count):  # copies, some with a few words or letters changed
        copy = list(rng.choice(texts[:count]))
        for _ in range(rng.choice((0, 0, 1, 2, 5))):
            copy[rng.randrange(len(copy))] = "x"
        texts.append("".join(copy))
    texts += [None, "", " \n\t ", "one", "One", "one two three", "\n\n", " ".join(rng.choices(words, k=20_000))]
    rng.shuffle(texts)
    return [(k, text, rng.choice(["a", "b", "ü", None]), "kept", -1) for k, text in enumerate(texts)]

"""Small made-up documents for the corpus operators' tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_documents(seed: int = 0, n: int = 60) -> list[tuple]:
    """Random word strings with null, empty, blank, long and repeated texts, null columns and shared passages."""
    pick = random.Random(seed)
    vocabulary = [pick.choice("abcdé") * pick.randint(1, 3) + pick.choice(["", "x", "Y", "ß", "."]) for _ in range(60)]
    shared = " ".join(pick.choices(vocabulary, k=40))
    texts = [None, "", "  \n\t ", "one", "One", shared, shared, shared.upper(), " ".join(pick.choices(vocabulary, k=5000))]
    while len(texts) < n:
        words = pick.choices(vocabulary, k=pick.randint(1, 60))
        at = pick.randint(0, len(words))
        texts.append(" ".join(words[:at] + ([shared] if pick.random() < 0.4 else []) + words[at:]) + pick.choice(["", " ", "\n"]))
    return [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "a", "a", "b", "c", "é", None]), len(t or "")) for i, t in enumerate(texts)]

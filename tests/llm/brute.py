"""Plain single-process versions of what the corpus operators return."""

import random
import re

SPACE_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def made_up_texts(seed=7, n=60):
    """Made-up texts with copies, near copies, shared passages and odd rows; ids are not in order."""
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "naïve", "x.y", "A-B"]
    texts = [" ".join(rnd.choices(vocabulary, k=rnd.randint(1, 300))) for _ in range(n)]
    passage = " ".join(rnd.choices(vocabulary, k=70))
    texts += [texts[i] for i in range(8)]  # copies
    for i in range(8, 24):  # near copies
        words = texts[i].split()
        words[rnd.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [" ".join(rnd.choices(vocabulary, k=20)) + "\n" + passage + "\t" + rnd.choice(vocabulary) for _ in range(6)]
    texts += [None, "", " \n ", "one", "a b c", "same line\nsame line\nother", "w1 " * 5000, "long " + "x" * 50_000]
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts))

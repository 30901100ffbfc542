"""Made-up findings for a secret scan to learn from, each with its true label.

None of the credentials is real. Secrets are random strings, as programs and
people make them, put where secrets usually stand. Harmless strings look alike
but carry a meaning: numbers, checksums, dates, paths and names made of words, also
behind a secret's name, where settings and placeholders stand. Both kinds come
with and without a telling neighbour, so no single sign decides.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator

ROWS = 8000
NAMES = "password passwd secret token api_key apikey access_key private_key credential DB_PASSWORD AUTH_TOKEN clientSecret".split()
HARMLESS = "commit revision sha256 checksum digest order invoice card account id uuid phone serial version file path build request".split()
# Used until the documents have a dictionary of their own.
WORDS = "report meeting notes final summary project market station order customer river garden window letter music history".split()
SETTINGS = "required none null true false changeme optional string enabled disabled default empty hidden".split()
PATHS = "src/app/settings.py web forum docs/readme.md tests/test_login.py deploy/prod.yaml news".split()


def _random_string(rng: random.Random) -> str:
    """What a program issues as a secret."""
    kind = rng.randrange(6)
    if kind == 0:
        return "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 32, 40, 64])))
    if kind == 1:
        return rng.choice(["AKIA", "ASIA"]) + "".join(rng.choices(string.ascii_uppercase + string.digits, k=16))
    if kind == 2:
        return rng.choice(["ghp_", "gho_"]) + "".join(rng.choices(string.ascii_letters + string.digits, k=36))
    letters = string.ascii_letters + string.digits + ("+/" if kind == 3 else "-_" if kind == 4 else "")
    return "".join(rng.choices(letters, k=rng.randint(16, 64)))


def _password(rng: random.Random, words: list[str]) -> str:
    """What people choose: a short random string, or a word with digits and signs in it or behind it."""
    kind, word = rng.randrange(3), rng.choice(words)[:10]
    if kind == 0:
        return "".join(rng.choices(string.ascii_letters + string.digits + "!#$%*", k=rng.randint(1, 15))) + str(rng.randrange(10))
    if kind == 1:
        word = "".join({"a": "4", "e": "3", "o": "0"}.get(c, c) for c in word)
    word = word if rng.random() < 0.5 else word.capitalize()
    return f"{word}{rng.choice(['', '', '!', '&'])}{rng.randrange(10 ** rng.randint(1, 4))}"


def _harmless_string(rng: random.Random, words: list[str]) -> str:
    """A long string with a digit that carries a meaning."""
    few = rng.choices(words, k=rng.randint(3, 5))
    day = f"20{rng.randrange(10, 30)}-{rng.randrange(1, 13):02}-{rng.randrange(1, 29):02}"
    return [
        "".join(rng.choices(string.digits, k=rng.randint(16, 24))),
        "-".join("".join(rng.choices(string.digits, k=4)) for _ in range(4)),
        str(uuid.UUID(int=rng.getrandbits(128), version=4)),
        f"{day}T{rng.randrange(24):02}-{rng.randrange(60):02}-00Z",
        f"{rng.choice('-_/').join(few)}-{rng.choice([day, str(rng.randrange(1, 3000)), f'v{rng.randrange(1, 20)}'])}",
        "".join(word.capitalize() for word in few) + str(rng.randrange(1, 100)),
        "".join(few) + str(rng.randrange(1, 1000)),
    ][rng.randrange(7)]


def made_up_findings(words: list[str], seed: int = 29) -> Iterator[tuple[int, str, str, str, float]]:
    """Rows of doc_id, text, source, the value planted in the text, and its label: 1 for secrets, else 0.

    ``words`` are common words of the documents to be scanned.
    """
    rng = random.Random(seed)
    words = [*words, *WORDS]
    for row in range(ROWS):
        secret = row % 2 == 0
        before, after = (" ".join(rng.choices(words, k=4)) for _ in range(2))
        quote = rng.choice(["", '"', "'"])
        sign = rng.choice(["=", " = ", ": "])
        if secret:
            where = rng.random()
            value = _random_string(rng)
            if where < 0.35:
                value = _password(rng, words)
            text = f"{rng.choice(NAMES)}{sign}{quote}{value}{quote}" if where < 0.75 else value
            if where < 0.15:  # the neighbours of a named secret can be any words
                before = f"{before} {rng.choice(HARMLESS)}"
        else:
            where = rng.random()
            value = _harmless_string(rng, words)
            if where < 0.15:  # a setting or placeholder behind a secret's name
                value = rng.choice([rng.choice(SETTINGS), rng.choice(words), "x" * rng.randint(3, 40), "-".join(rng.choices(words, k=3))])
                text = f"{rng.choice(NAMES)}{sign}{quote}{value}{quote}"
            elif where < 0.25:
                text = f"{rng.choice(NAMES)}{sign}{quote}{value}{quote}"
            elif where < 0.45:  # a checksum, told from a key by its name only
                value = "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40, 64])))
                text = f"{rng.choice(HARMLESS)}{rng.choice([' ', ': '])}{value}"
            else:
                text = rng.choice([value, f"{rng.choice(HARMLESS)}{rng.choice([' ', ': ', '='])}{value}"])
        yield row, f"{before} {text} {after}", rng.choice(PATHS), value, float(secret)

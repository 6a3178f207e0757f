"""Seed training examples for the secret scanner. All are randomly generated; none is a real credential."""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

_DIGITS = string.digits
_HEX = "0123456789abcdef"
_BASE32 = string.ascii_uppercase + "234567"
_BASE62 = string.ascii_letters + string.digits

# Common and technical words used to generate long, benign identifiers.
_WORDS = """
    about account and application build cache client config connection context controller create data default
    document error event example factory file format function get government handler image index information
    input international item json key library list local main manager message model name network number object
    of output page project query read request resource response result school search server service set
    size source state string support system test the thread time to update user value view window work write
""".split()


def generate_seed_examples(
    n_per_format: int, seed: int = 0
) -> Iterator[tuple[str, bool, str]]:
    """Yield `(format, is_secret, value)` rows for common credential formats and benign strings that resemble them."""
    rng = random.Random(seed)

    def rand_str(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def sample_words() -> list[str]:
        return rng.choices(_WORDS, k=rng.randint(3, 6))

    def rand_word() -> str:
        return rand_str(string.ascii_lowercase, *range(2, 12))

    def rand_number() -> str:
        return rand_str(_DIGITS, 1, 2, 3, 4)

    def perturb(word: str) -> str:
        return rng.choice(
            [word, word, word, word.title(), word + rand_number(), rand_number()]
        )

    # Publicly documented formats of widely used credentials.
    secret_generators = {
        "aws_access_key": lambda: rng.choice(["AKIA", "ASIA"]) + rand_str(_BASE32, 16),
        "github_token": lambda: f"gh{rand_str('pousr', 1)}_{rand_str(_BASE62, 36)}",
        "google_api_key": lambda: "AIza" + rand_str(_BASE62 + "_-", 35),
        "slack_token": lambda: f"xox{rand_str('bp', 1)}-{rand_str(_DIGITS, 12)}-{rand_str(_DIGITS, 13)}-{rand_str(_BASE62, 24)}",
        "stripe_key": lambda: f"{rand_str('sr', 1)}k_{rng.choice(['live', 'test'])}_{rand_str(_BASE62, 24)}",
        "web_token": lambda: f"eyJ{rand_str(_BASE62, 33)}.eyJ{rand_str(_BASE62, 40, 70)}.{rand_str(_BASE62 + '_-', 43)}",
        "hex_key": lambda: rand_str(_HEX, 32, 40, 64),
        "upper_hex_key": lambda: rand_str(_HEX.upper(), 32, 40, 64),
        "base64_key": lambda: rand_str(
            _BASE62 + rng.choice(["+/", "_-"]), *range(20, 70)
        )
        + rand_str("=", 0, 0, 1, 2),
    }
    benign_generators = {
        "number": lambda: rand_str(_DIGITS, *range(16, 70)),
        "grouped_number": lambda: rand_str(".-/", 1).join(
            rand_number() for _ in range(rng.randint(4, 7))
        ),
        "uuid": lambda: "-".join(rand_str(_HEX, length) for length in (8, 4, 4, 4, 12)),
        "upper_uuid": lambda: "-".join(
            rand_str(_HEX.upper(), length) for length in (8, 4, 4, 4, 12)
        ),
        "letters": lambda: rng.choice([str.lower, str.title])(
            rand_str(string.ascii_lowercase, *range(16, 70))
        ),
        "capitals": lambda: rand_str(string.ascii_uppercase, *range(16, 70)),
        "foreign_name": lambda: "".join(
            perturb(rand_word()) + rand_str("/._-+", 0, 1, 1) for _ in sample_words()
        )
        + rand_word(),
        "camel_case": lambda: rng.choice(["", *_WORDS])
        + "".join(word.title() for word in sample_words()),
        "constant": lambda: "_".join(map(perturb, sample_words())).upper(),
        "path": lambda: "".join(
            perturb(word) + rand_str("/._-", 1) for word in sample_words()
        )
        + rng.choice(_WORDS),
        # The automata model string length, so detecting short credentials requires short negative examples.
        "short_number": lambda: rand_str(_DIGITS, *range(6, 16)),
        "short_grouped_number": lambda: rand_str(".-/", 1).join(
            rand_number() for _ in range(rng.randint(2, 4))
        ),
        "short_name": lambda: perturb(rand_word())
        + rand_str("/._-", 0, 1, 1)
        + perturb(rand_word()[:5]),
        "short_camel_case": lambda: rng.choice([str.lower, str.title])(rand_word()[:6])
        + rand_word().title(),
        "short_constant": lambda: (
            rand_word()[:7] + rand_str("_-", 0, 1) + perturb(rand_word()[:5])
        ).upper(),
    }
    for is_secret, generators in (
        (True, secret_generators),
        (False, benign_generators),
    ):
        for name, generate in generators.items():
            yield from ((name, is_secret, generate()) for _ in range(n_per_format))

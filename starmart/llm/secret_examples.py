"""Synthetic training data for the secret classifier, for teams that have no reviewed findings yet.

All values are generated from a seed: fake credentials in well-known formats, and similar-looking hard negatives.
"""

from __future__ import annotations

import random
import string
import uuid
from collections.abc import Iterator
from typing import NamedTuple

ALPHANUMERIC = string.ascii_letters + string.digits
BASE64 = ALPHANUMERIC + "+/"
HEX = "0123456789abcdef"
SEPARATORS = (" ", " ", " ", ", ", ". ", "\n")

# Service token prefixes, and common variable names for secrets and other long strings.
TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
    "eyJ",
    "",
)
SECRET_NAMES = (
    "password passwd pwd passphrase secret client_secret secret_key token auth_token api_key apikey access_key "
    "private_key credentials"
).split()
HARMLESS_NAMES = "commit sha256 md5 checksum etag id uuid request_id trace revision digest order build".split()
HARMLESS_KEYS = "sort_key cache_key primary_key partition_key".split()
PLACEHOLDERS = "your_{}_here YOUR-{}-GOES-HERE ${{{}}} <insert_{}> settings.{} os.environ.{} example_{}".split()
ASSIGNMENT_TEMPLATES = (
    '{} = "|"',
    "{}=|",
    "{}: |",
    '"{}": "|",',
    "{} = '|'",
    "export {}=|",
    "--{}=|",
)
SECRET_TEMPLATES = (
    "Authorization: Bearer |",
    "postgres://{}:|@db.example.com/",
    "https://{}:|@example.org",
)
PRIVATE_KEY_TEMPLATE = (
    "-----BEGIN {0}PRIVATE KEY-----\n{1}\n-----END {0}PRIVATE KEY-----"
)


class LabeledLine(NamedTuple):
    """A line of text, the span of its candidate value, and whether that value is a secret."""

    text: str
    start: int
    end: int
    is_secret: bool


def generate_synthetic_lines(count: int, seed: int = 0) -> Iterator[LabeledLine]:
    """Yield `count` labeled lines, alternating between secrets and hard negatives."""
    generator = _ExampleGenerator(seed)
    for index in range(count):
        is_secret = index % 2 == 0
        template, value = generator.secret() if is_secret else generator.look_alike()
        prefix, suffix = template.split("|")
        left_context = generator.prose() + prefix
        text = f"{left_context}{value}{suffix}{generator.choice(SEPARATORS)}{generator.prose()}"
        yield LabeledLine(
            text, len(left_context), len(left_context) + len(value), is_secret
        )


class _ExampleGenerator(random.Random):
    """Generates (template, value) pairs, where `|` in the template is the placeholder for the value."""

    def drawn(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def word(self) -> str:
        syllables = (
            self.choice("bcdfghlmnprstvz") + self.choice("aaeeeiioouéü")
            for _ in range(self.randint(1, 4))
        )
        return "".join(syllables) + self.choice(["", "", "n", "r", "s", "t"])

    def plain_words(self, min_words: int, max_words: int) -> list[str]:
        return [
            self.word().encode("ascii", "ignore").decode()
            for _ in range(self.randint(min_words, max_words))
        ]

    def prose(self) -> str:
        words = (
            self.word() + self.choice(SEPARATORS) for _ in range(self.randint(0, 7))
        )
        return "".join(word.title() if self.random() < 0.15 else word for word in words)

    def assignment(self, names: list[str]) -> str:
        name = self.choice(["", "", f"{self.plain_words(1, 1)[0]}_"]) + self.choice(
            names
        )
        return self.choice(ASSIGNMENT_TEMPLATES).format(
            self.choice([name, name, name.upper()])
        )

    def secret(self) -> tuple[str, str]:
        token = self.choice(TOKEN_PREFIXES) + self.drawn(
            self.choice([ALPHANUMERIC, BASE64]), 24, 48
        )
        access_key = "AKIA" + self.drawn(string.ascii_uppercase + string.digits, 16, 16)
        password = self.drawn(ALPHANUMERIC + "!#%*_", 10, 20)
        passphrase = (
            "".join(self.plain_words(2, 2)).title()
            + self.drawn(string.digits, 2, 4)
            + self.drawn("!#*", 0, 1)
        )
        pem_body = "\n".join(
            self.drawn(BASE64, 64, 64) for _ in range(self.randint(1, 3))
        )
        options = [
            (
                self.assignment(SECRET_NAMES),
                self.choice(
                    [token, access_key, password, passphrase, self.drawn(HEX, 32, 64)]
                ),
            ),
            ("|", self.choice([token, token, access_key])),
            (
                self.choice(SECRET_TEMPLATES).format(self.plain_words(1, 1)[0]),
                self.drawn(ALPHANUMERIC, 10, 40),
            ),
            (
                "|",
                PRIVATE_KEY_TEMPLATE.format(
                    self.choice(["", "RSA ", "EC ", "OPENSSH "]), pem_body
                ),
            ),
        ]
        return self.choices(options, weights=[20, 12, 6, 1])[0]

    def look_alike(self) -> tuple[str, str]:
        name = self.choice(SECRET_NAMES)
        words = self.plain_words(4, 7)
        number = self.drawn(string.digits, 1, 4)
        identifiers = [
            self.drawn(HEX, 16, 64),
            self.drawn(string.digits, 16, 22),
            str(uuid.UUID(int=self.getrandbits(128))),
        ]
        compounds = [
            self.choice("/-_").join(self.sample([*words, number], len(words) + 1)),
            "".join(map(str.title, words)) + self.choice(["", number]),
            "".join(words) + number,
        ]
        placeholders = [
            self.choice(PLACEHOLDERS).format(
                self.choice([name, name.upper(), f"{words[0]}_{name}"])
            ),
            self.choice("xX*.") * self.randint(8, 32),
        ]
        options = [
            (
                self.choice(["|", self.assignment(HARMLESS_NAMES)]),
                self.choice(identifiers),
            ),
            (
                self.choice(["|", "|", self.assignment(HARMLESS_NAMES)]),
                self.choice(compounds),
            ),
            (
                self.assignment(SECRET_NAMES),
                self.choices(placeholders, weights=[4, 1])[0],
            ),
            (self.assignment(HARMLESS_KEYS), "_".join(words[:3])),
            (
                self.choice(SECRET_TEMPLATES).format("user"),
                self.choice([*placeholders, "password"]),
            ),
        ]
        return self.choices(options, weights=[6, 6, 5, 2, 1])[0]

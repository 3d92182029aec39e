"""Synthetic training data for the secret tagger. All secrets are randomly generated, not real."""

import random
import string
from collections.abc import Iterator

Example = tuple[str, list[tuple[int, int]]]

# Key-value assignments as they appear in prose, config files and code.
ASSIGNMENT_TEMPLATES = (
    "{name}={value}",
    "{name} = {value}",
    '{name} = "{value}"',
    "{name}: {value}",
    "{name}: '{value}'",
    '"{name}": "{value}",',
    "export {name}={value}",
    'connect(host, {name}="{value}");',
    "--{name} {value}",
    "the {name} is {value}",
    "https://example.org/v1/items?{name}={value}&page=2",
)
SECRET_NAMES = (
    """password Password passwd pwd db_pass DB_PASSWORD passphrase secret client_secret
    SECRET_KEY token access_token AUTH_TOKEN api_key apikey API_KEY private_key
    credentials""".split()
)
SECRET_LOOKALIKE_NAMES = (
    "commit checksum sha256 md5 digest hash uuid request_id build order_id".split()
)
GENERIC_CONFIG_NAMES = (
    "host user port name path timeout version region mode title".split()
)
PLACEHOLDERS = (
    "null None true false <your_key_here> ${ENV_VALUE} os.environ[name] ******".split()
)
SEPARATORS = [" ", " ", ". ", ", ", "\n"]
COMMON_WORDS = "the is is of and your order".split()

# Contexts in which an API key appears without a variable name.
KEY_CONTEXT_TEMPLATES = (
    "{value}",
    "{value}",
    "use {value} to sign in",
    "Authorization: Bearer {value}",
)
KEY_PREFIXES = ("ghp_", "sk-", "sk_live_", "xoxb-", "glpat-", "AIza", "npm_", "hf_")

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = "0123456789abcdef"


def generate_labelled_examples(count: int = 1500, seed: int = 0) -> Iterator[Example]:
    """Yield short texts and their secret spans, with non-secret look-alikes as hard negatives."""
    generator = _ExampleGenerator(seed)
    for _ in range(count):
        text, spans = "", []
        is_prose = generator.random() < 0.6
        for _ in range(1 if is_prose else 3):
            text += generator.prose() if is_prose else ""
            template, value, is_secret = generator.finding()
            prefix, suffix = template.split("{value}")
            if is_secret:
                spans.append((len(text + prefix), len(text + prefix + value)))
            text += prefix + value + suffix
            text += (
                generator.choice(SEPARATORS) + generator.prose() if is_prose else "\n"
            )
        yield text.rstrip(), spans


class _ExampleGenerator(random.Random):
    def finding(self) -> tuple[str, str, bool]:
        """Return a random template, a value for it, and whether the value is a secret there."""
        return self.choice(
            [
                (self.assignment(SECRET_NAMES), self.key(), True),
                (self.assignment(SECRET_NAMES), self.password(), True),
                (self.assignment(SECRET_NAMES), self.digest(), True),
                (self.choice(KEY_CONTEXT_TEMPLATES), self.key(), True),
                (
                    "postgres://admin:{value}@db.example.org/app",
                    self.word() + self.digits(),
                    True,
                ),
                (self.assignment(SECRET_NAMES), self.choice(PLACEHOLDERS), False),
                (self.assignment(SECRET_LOOKALIKE_NAMES), self.digest(), False),
                (self.assignment(GENERIC_CONFIG_NAMES), self.look_alike(), False),
                (
                    "{value}",
                    self.choice(SECRET_NAMES) + self.choice(["", " is"]),
                    False,
                ),
                ("{value}", self.look_alike(), False),
                ("{value}", self.look_alike(), False),
            ]
        )

    def assignment(self, names: list[str]) -> str:
        return self.choice(ASSIGNMENT_TEMPLATES).replace("{name}", self.choice(names))

    def key(self) -> str:
        return self.choice(
            [
                self.run(_ALPHANUMERIC, 20, 48),
                self.choice(KEY_PREFIXES) + self.run(_ALPHANUMERIC, 20, 40),
                self.run(string.ascii_uppercase + string.digits, 20, 24),
                self.run(_ALPHANUMERIC + "+/", 40, 64)
                + self.choice(["A", "A=", "A=="]),
                ".".join("eyJ" + self.run(_ALPHANUMERIC, 16, 40) for _ in range(3)),
            ]
        )

    def password(self) -> str:
        word = self.choice([str.lower, str.title])(
            self.run(string.ascii_lowercase, 4, 9)
        )
        with_symbol = word + self.choice("!@#$%_-") + self.run(_ALPHANUMERIC, 2, 6)
        return self.choice(
            [word + self.digits(), with_symbol, self.run(_ALPHANUMERIC, 8, 16)]
        )

    def digest(self) -> str:
        uuid = "-".join(self.run(_HEX, length, length) for length in (8, 4, 4, 4, 12))
        return self.choice([self.run(_HEX, 12, 24), self.run(_HEX, 32, 64), uuid])

    def look_alike(self) -> str:
        words = [
            self.run(string.ascii_lowercase, 3, 9) for _ in range(self.randint(2, 5))
        ]
        return self.choice(
            [
                f"{words[0]}.{self.digits()}@{words[1]}{self.digits()}.example.com",
                f"+1 ({self.randint(200, 999)}) 555-{self.randint(1000, 9999)}",
                ".".join(str(self.randrange(256)) for _ in range(4)),
                f"20{self.randint(10, 30)}-11-{self.randint(10, 28)}T12:30:00Z",
                f"https://example.org/{'/'.join(words)}.html",
                f"v{self.digits()}.{self.digits()}-rc1",
                words[0] + "".join(map(str.title, words[1:])),
                "_".join(words).upper(),
                self.choice([str.lower, str.upper])(words[0]) + self.digits(),
                self.digits(),
                self.word(),
            ]
        )

    def prose(self) -> str:
        """Generate random filler text, occasionally in uppercase or with symbol noise."""
        apply_case = self.choices([str, str.upper], [9, 1])[0]
        noise = self.choices(
            ["", self.choice("!#*$%&|=-") * self.randint(1, 3)], [9, 1]
        )[0]
        endings = ["", "", "", "", "", ",", ".", ".\n"]
        words = (self.word() for _ in range(self.randint(0, 4 if noise else 12)))
        return "".join(
            f"{apply_case(word)}{self.choice(endings)}{noise} " for word in words
        )

    def word(self) -> str:
        letters = string.ascii_lowercase + self.choice(["aeio", "aeio", "äéñü"])
        random_word = self.run(letters, 1, self.choice([4, 8, 8, 12, 36]))
        word = self.choice(COMMON_WORDS) if self.random() < 0.25 else random_word
        return word.title() if self.random() < 0.2 else word

    def digits(self) -> str:
        return self.run(string.digits, 1, 4)

    def run(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

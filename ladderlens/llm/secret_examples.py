"""Synthetic training data for the secret tagger, made by injecting random credentials into unlabelled corpus text.

All credentials are randomly generated and grant no access.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

Span = tuple[int, int]

_ALPHANUMERIC = string.ascii_letters + string.digits
_PASSWORD_SYMBOLS = "!#$%&*?@^~+-_"
_HEX = "0123456789abcdef"
_ALPHABETS = (
    _ALPHANUMERIC,
    _ALPHANUMERIC,
    _ALPHANUMERIC + "+/",
    _ALPHANUMERIC + "-_",
    _HEX,
    _HEX.upper(),
)
# API key prefixes used by well-known services.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk_live_",
    "sk_test_",
    "sk-",
    "xoxb-",
    "xoxp-",
    "hf_",
    "npm_",
    "AIza",
)
_KEY_NAMES = (
    "key",
    "secret",
    "token",
    "auth",
    "credential",
    "access_key",
    "client_secret",
    "private_key",
    "apiKey",
)
_PASSWORD_NAMES = ("password", "passwd", "pwd", "passphrase", "db_pass")
_OTHER_NAMES = (
    "name",
    "path",
    "version",
    "host",
    "user",
    "title",
    "date",
    "mode",
    "port",
    "handler",
    "file_name",
)
_ASSIGNMENT_TEMPLATES = (
    "{}={}",
    "{} = {}",
    '{} = "{}"',
    "{}='{}'",
    "{}: {}",
    '"{}": "{}",',
    "--{} {}",
    "the {} is {}",
)
_SEGMENT_PATTERN = re.compile(r".{1,400}\S*", re.DOTALL)


def inject_synthetic_secrets(
    text: str, known_spans: Iterable[Span], rng: Random
) -> tuple[str, list[Span]]:
    """Insert a secret or a hard negative about every 400 characters, and return the new text and all secret spans.

    ``known_spans`` locates the secrets already in ``text``. They must not contain whitespace.
    """
    known_spans, parts, spans, output_length = list(known_spans), [], [], 0
    for segment in _SEGMENT_PATTERN.finditer(text):
        shift = output_length - segment.start()
        spans += [
            (start + shift, end + shift)
            for start, end in known_spans
            if segment.start() <= start < segment.end()
        ]
        phrase, secret = (
            _random_secret_phrase(rng)
            if rng.random() < 0.5
            else (_random_non_secret_phrase(rng), "")
        )
        preceding_text = segment[0] + rng.choice(" \n")
        if secret:
            start = output_length + len(preceding_text) + phrase.rindex(secret)
            spans.append((start, start + len(secret)))
        parts += [preceding_text, phrase]
        output_length += len(preceding_text) + len(phrase)
    return "".join(parts), spans


def _random_secret_phrase(rng: Random) -> tuple[str, str]:
    key = _random_string(rng, rng.choice(_ALPHABETS), 20, 64)
    unknown_prefix = rng.choice("-_").join(
        [*(_random_word(rng)[:4] for _ in range(rng.randint(1, 3))), ""]
    )
    prefixed_key = rng.choice([rng.choice(_PREFIXES), unknown_prefix]) + _random_string(
        rng, _ALPHANUMERIC, 20, 48
    )
    jwt = ".".join(
        prefix + _random_string(rng, _ALPHANUMERIC, 20, 60)
        for prefix in ("eyJ", "eyJ", "")
    )
    password = _random_password(rng)
    any_key = rng.choice([key, key, prefixed_key, jwt])
    return rng.choice(
        [
            (_random_assignment(rng, _KEY_NAMES, key), key),
            (_random_assignment(rng, _KEY_NAMES, any_key), any_key),
            *[(_random_assignment(rng, _PASSWORD_NAMES, password), password)] * 3,
            (f"Authorization: {rng.choice(['Bearer', 'Basic'])} {any_key}", any_key),
            (
                f"{rng.choice(['postgres', 'mysql', 'https'])}://{_random_word(rng)}:{password}@example.com",
                password,
            ),
            (prefixed_key, prefixed_key),
            (any_key, any_key),
        ]
    )


def _random_password(rng: Random) -> str:
    """Generate an alphanumeric password, usually with a few symbols inserted at random positions."""
    characters = list(_random_string(rng, _ALPHANUMERIC, 7, 17))
    for extra in (
        str(rng.randrange(100)),
        *_random_string(rng, _PASSWORD_SYMBOLS, 0, 4),
    ):
        characters.insert(rng.randint(0, len(characters)), extra)
    return "".join(characters)


def _random_non_secret_phrase(rng: Random) -> str:
    words = [_random_word(rng) for _ in range(rng.randint(2, 5))]
    numbers = [str(rng.randrange(10 ** rng.randint(1, 4))) for _ in range(4)]
    value = rng.choice(
        [
            words[0],
            words[0] + numbers[0],
            "_".join(words).upper(),
            "".join(word.title() for word in words),
            words[0] + "".join(word.title() for word in words[1:]),
            f"/{'/'.join(words)}.txt",
            f"https://{words[0]}.example.com/{words[1]}/{numbers[0]}?page={numbers[1]}",
            f"{words[0]}.{numbers[0]}@{words[1]}{rng.randrange(10)}.example.com",
            rng.choice(".-: ").join(numbers),
            "".join(numbers),
            "-".join(
                _random_string(rng, _HEX, size, size) for size in (8, 4, 4, 4, 12)
            ),
        ]
    )
    placeholder = rng.choice([words[0], "None", "_".join(words).upper()])
    placeholder_assignment = _random_assignment(
        rng, _KEY_NAMES + _PASSWORD_NAMES, placeholder
    )
    return rng.choice(
        [
            value,
            value,
            _random_assignment(rng, _OTHER_NAMES, value),
            placeholder_assignment,
        ]
    )


def _random_assignment(rng: Random, names: tuple[str, ...], value: str) -> str:
    name = rng.choice(names)
    return rng.choice(_ASSIGNMENT_TEMPLATES).format(
        rng.choice([name, name, name.upper()]), value
    )


def _random_word(rng: Random) -> str:
    return _random_string(rng, string.ascii_lowercase, 2, 9)


def _random_string(rng: Random, alphabet: str, min_length: int, max_length: int) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

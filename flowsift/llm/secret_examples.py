"""Synthetic labelled findings to bootstrap a secret model, for teams without reviewed findings of their own.

Credentials and hard negatives are randomly generated, so none of them is real. Each is inserted into a passage
from the corpus, and the passage's own words are used as additional negative values.
"""

from __future__ import annotations

import re
import string
import uuid
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowsift.functions.batches import Columns, map_batches
from flowsift.llm.learning import SEED
from flowsift.llm.tables import select_id_and_text, sample_by_hash

PASSAGE_CHARACTERS = 160
HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
BASE64 = BASE62 + "+/"

# Key names for credentials, key names for harmless random-looking values, and credential placeholders.
SECRET_NAMES = (
    "password",
    "passwd",
    "passphrase",
    "db_pass",
    "pwd",
    "secret",
    "client_secret",
    "secret_key",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "access_key",
    "private_key",
    "auth",
    "credentials",
)
HARMLESS_NAMES = (
    "id",
    "request_id",
    "commit",
    "sha256",
    "checksum",
    "etag",
    "digest",
    "build",
    "file",
    "key",
)
PLACEHOLDER_FORMATS = (
    "${%s}",
    "<your-%s>",
    "{{%s}}",
    "os.environ[%s]",
    "your_%s_here",
    "config.get_%s()",
    "example-%s",
)
# Publicly documented access token prefixes, each with the alphabet and length of the token body.
TOKEN_FORMATS = (
    ("AKIA", string.ascii_uppercase + string.digits, 16),
    ("AIza", BASE62 + "_-", 35),
    ("eyJ", BASE62 + "_-", 60),
    ("ghp_", BASE62, 36),
    ("glpat-", BASE62, 20),
    ("sk-", BASE62, 48),
    ("sk_live_", BASE62, 24),
    ("xoxb-", BASE62 + "-", 42),
)


def _random_string(random: Random, alphabet: str, length: int) -> str:
    return "".join(random.choices(alphabet, k=length))


def _generate_assignment(
    random: Random, names: tuple[str, ...], value: str
) -> tuple[str, str, str]:
    name = random.choice([str, str, str.upper])(random.choice(names))
    quote = random.choice(["", '"', "'"])
    return name + random.choice(["=", " = ", ": ", f"{quote}: "]) + quote, value, quote


def _generate_secret(random: Random, words: list[str]) -> tuple[str, str, str]:
    prefix, alphabet, length = random.choice(TOKEN_FORMATS)
    token = prefix + _random_string(random, alphabet, length)
    key = _random_string(
        random,
        random.choice([HEX, HEX, BASE62, BASE64]),
        random.choice([16, 24, 32, 40, 40, 64]),
    )
    password = random.choice(
        [
            _random_string(random, BASE62 + "!#$%&*", random.randint(8, 20)),
            random.choice(words).title()
            + _random_string(random, string.digits + "!#$", random.randint(3, 6)),
        ]
    )
    return random.choice(
        [
            ("", token, ""),
            ("Authorization: Bearer ", key, ""),
            (
                f"{random.choice(['https', 'postgres', 'redis'])}://{random.choice(words)}:",
                password,
                "@",
            ),
            _generate_assignment(random, SECRET_NAMES, random.choice([key, token])),
            _generate_assignment(random, SECRET_NAMES, key),
            _generate_assignment(random, SECRET_NAMES, password),
        ]
    )


def _generate_hard_negative(random: Random, words: list[str]) -> tuple[str, str, str]:
    cased_words = map(
        random.choice([str, str, str.title, str.upper]),
        random.choices(words, k=random.randint(2, 8)),
    )
    phrase = random.choice(["", "", "_", "-", "/"]).join(cased_words)
    digest = _random_string(random, HEX, random.choice([20, 32, 40, 64]))
    identifier = random.choice(
        [
            digest,
            str(uuid.UUID(int=random.getrandbits(128))),
            _random_string(random, string.digits, 22),
        ]
    )
    placeholder = random.choice(PLACEHOLDER_FORMATS) % random.choice([str, str.upper])(
        random.choice(SECRET_NAMES)
    )
    encoded = _random_string(random, BASE64, 43) + "="
    filler = random.choice("x*0-_") * random.randint(8, 40)
    return random.choice(
        [
            ("", phrase, ""),
            ("", random.choice([identifier, filler]), ""),
            (
                f"https://{random.choice(words)}.",
                f"org/{phrase}/{random.randrange(10**5)}",
                "",
            ),
            _generate_assignment(
                random,
                HARMLESS_NAMES,
                random.choice([identifier, phrase, random.choice(words), encoded]),
            ),
            _generate_assignment(
                random, SECRET_NAMES, random.choice([placeholder, placeholder, filler])
            ),
        ]
    )


def generate_synthetic_findings(
    docs: DataFrame, n_findings: int = 20_000, seed: int = SEED
) -> DataFrame:
    """Generate about ``n_findings`` rows with columns ``before``, ``value``, ``after`` and ``is_secret``.

    An empty corpus produces no rows.
    """
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    start = 1 + F.pmod(
        doc_hash, F.greatest(F.length("text") - PASSAGE_CHARACTERS, F.lit(1))
    ).cast("int")
    passages = select_id_and_text(docs).select(
        doc_hash.alias("draw"), F.substring("text", start, PASSAGE_CHARACTERS)
    )
    n_passages = min(docs.count(), n_findings // 2)

    def generate_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        rows = []
        for passage_seed, passage in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            random = Random(passage_seed)
            words = re.findall("[A-Za-z]{2,}", passage) or list(HARMLESS_NAMES)
            for is_secret in (False, True) * (n_findings // (2 * n_passages)):
                before, value, after = (
                    _generate_secret if is_secret else _generate_hard_negative
                )(random, words)
                offset = random.randint(0, len(passage))
                sep = random.choice(" \n")
                left, right = (
                    ("", "")
                    if random.random() < 0.1
                    else (passage[:offset] + sep, sep + passage[offset:])
                )
                rows.append((left + before, value, after + right, is_secret))
        yield dict(
            zip(
                ("before", "value", "after", "is_secret"),
                map(list, zip(*rows, strict=True)),
                strict=True,
            )
        )

    sampled_passages = sample_by_hash(passages, F.col("draw"), n_passages)
    return map_batches(
        sampled_passages,
        generate_batch,
        "before string, value string, after string, is_secret boolean",
    )

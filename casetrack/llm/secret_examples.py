"""Synthetic training data for the secret tagger, generated from an unlabelled corpus.

Corpus excerpts provide ordinary text, and the regex patterns label any secrets they recognise in
it. Random credentials in their published formats are injected between words, as are benign
lookalike values that serve as hard negatives.
"""

from collections.abc import Sequence
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, length, lit, pmod, substring, xxhash64

from casetrack.llm.frames import select_id_and_text
from casetrack.llm.secret_patterns import find_pattern_matches
from casetrack.llm.secret_tagger import TrainingExample

MAX_EXAMPLES = 3000
EXCERPT_CHARS = 160

_HEX = digits + "abcdef"
_ALNUM = ascii_letters + digits
_BASE64, _URL_SAFE = _ALNUM + "+/", _ALNUM + "-_"

# A format is a list of literal strings and (alphabet, min_length, max_length) random parts.
_VENDOR_KEYS = [
    ["AKIA", (ascii_uppercase + digits, 16, 16)],
    ["gh", ("pousr", 1, 1), "_", (_ALNUM, 36, 36)],
    ["glpat-", (_URL_SAFE, 20, 20)],
    [
        "xox",
        ("bp", 1, 1),
        "-",
        (digits, 10, 13),
        "-",
        (digits, 10, 13),
        "-",
        (_ALNUM, 24, 24),
    ],
    ["sk_live_", (_ALNUM, 24, 48)],
    ["AIza", (_URL_SAFE, 35, 35)],
    ["npm_", (_ALNUM, 36, 36)],
    [
        "eyJh",
        (_URL_SAFE, 16, 40),
        ".eyJz",
        (_URL_SAFE, 30, 90),
        ".",
        (_URL_SAFE, 43, 43),
    ],
]
_SECRET_VALUE_FORMATS = [
    [(_HEX, 32, 32)],
    [(_HEX, 40, 40)],
    [(_HEX, 16, 64)],
    [(_ALNUM, 10, 48)],
    [(_BASE64, 24, 88)],
    [(_ALNUM, 4, 9), ("!#$%&*^~", 1, 1), (_ALNUM, 3, 8)],
    [(ascii_letters, 1, 1), (ascii_lowercase, 4, 9), (digits, 1, 4)],
]
_KEY_BODY = [*[(_BASE64, 64, 64), "\n"] * 4, (_BASE64, 8, 60)]
_BENIGN_VALUE_FORMATS = [
    [(_HEX, 8, 8), *["-", (_HEX, 4, 4)] * 3, "-", (_HEX, 12, 12)],
    [(digits, 1, 20)],
    [(digits, 1, 3), *[".", (digits, 1, 3)] * 3],
    [
        "+",
        (digits, 1, 2),
        " (",
        (digits, 3, 3),
        ") ",
        (digits, 3, 3),
        "-",
        (digits, 4, 4),
    ],
    [
        "20",
        (digits, 2, 2),
        *["-", (digits, 2, 2)] * 2,
        "T",
        (digits, 2, 2),
        ":",
        (digits, 2, 2),
    ],
    [(ascii_lowercase, 3, 9), (digits, 0, 3), "@", (ascii_lowercase, 4, 9), ".example"],
    [
        "https://",
        (ascii_lowercase, 4, 9),
        ".example",
        *["/", (ascii_lowercase, 2, 12)] * 3,
    ],
    ["get", *[(ascii_uppercase, 1, 1), (ascii_lowercase, 3, 9)] * 3, "()"],
    [(ascii_uppercase, 3, 12), *["_", (ascii_uppercase, 2, 9)] * 2],
    [(ascii_letters, 1, 1), (ascii_lowercase, 12, 45)],
    [(ascii_letters, 1, 1), (ascii_lowercase, 1, 8), (digits, 1, 4)],
]

_SECRET_NAMES = (
    "password passwd pwd pass DB_PASSWORD secret client_secret SECRET_KEY token access_token "
    "api_key apikey apiKey access_key private_key credentials"
).split()
_BENIGN_NAMES = (
    "id request_id commit sha256 md5 checksum etag user name host version path".split()
)
_PLACEHOLDER_VALUES = (
    "None null true required getpass() os.environ ${PASSWORD} <your-token> xxxx".split()
)
_ASSIGNMENT_TEMPLATES = [
    'N = "V"',
    "N = 'V'",
    "N=V",
    "\nN=V\n",
    "\nN: V\n",
    '"N": "V",',
    "--N V",
    "?N=V&",
]
_SECRET_CONTEXT_TEMPLATES = [
    "Authorization: Bearer V",
    "Authorization: Basic V",
    "X-Api-Key: V",
    "postgres://admin:V@db.example",
    "the password is V",
]
_PEM_DELIMITERS = "\n-----BEGIN {0}-----\n", "\n-----END {0}-----\n"


def generate_training_examples(
    documents: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> list[TrainingExample]:
    """Generate `max_examples` examples from up to that many excerpts, sampled uniformly by hash."""
    texts = select_id_and_text(documents)
    sample_hash = pmod(xxhash64("doc_id", lit(seed)), lit(2**53))
    fraction = min(1, 2 * max_examples / max(texts.count(), 1))
    start = sample_hash % greatest(length("text") - EXCERPT_CHARS, lit(1)) + 1
    sampled = (
        texts.where(sample_hash < fraction * 2**53)
        .select(
            sample_hash.alias("lot"),
            substring("text", start, EXCERPT_CHARS).alias("excerpt"),
        )
        .orderBy("lot", "excerpt")
    )
    excerpts = [row.excerpt for row in sampled.take(max_examples)] or [""]
    rng = Random(seed)
    return [
        generate_example(excerpts[i % len(excerpts)], rng) for i in range(max_examples)
    ]


def generate_example(excerpt: str, rng: Random) -> TrainingExample:
    """Inject a synthetic value into the excerpt, or occasionally generate only synthetic lines.

    An excerpt that already matches a secret pattern is labelled with those matches instead.
    """
    words = excerpt.split(" ")[1:-1]
    if matched_spans := [
        match.span(match.lastindex or 0)
        for _, match in find_pattern_matches(" ".join(words))
    ]:
        return TrainingExample(" ".join(words), matched_spans)
    if rng.random() < 0.15:
        parts = [
            part
            for _ in range(4)
            for part in (*_generate_injected_parts(rng), ("\n", False))
        ]
    else:
        insert_index = rng.randint(0, len(words))
        prefix = " ".join([*words[:insert_index], ""])
        suffix = " ".join(["", *words[insert_index:]])
        parts = [(prefix, False), *_generate_injected_parts(rng), (suffix, False)]
    text, secret_spans = "", []
    for part, is_secret in parts:
        secret_spans += [(len(text), len(text) + len(part))] * is_secret
        text += part
    return TrainingExample(text, secret_spans)


def _generate_injected_parts(rng: Random) -> list[tuple[str, bool]]:
    """Generate a prefix, a value and a suffix, each as a (text, is_secret) pair."""

    def sample_assignment_context(names: Sequence[str]) -> list[str]:
        prefix, suffix = rng.choice(_ASSIGNMENT_TEMPLATES).split("V")
        return [prefix.replace("N", rng.choice(names)), suffix]

    def sample_pem_context(*labels: str) -> list[str]:
        label = rng.choice(labels)
        return [line.format(label) for line in _PEM_DELIMITERS]

    def render_part(part: str | tuple) -> str:
        if isinstance(part, str):
            return part
        return "".join(rng.choices(part[0], k=rng.randint(*part[1:])))

    # Each case is (sampling weight, [prefix, suffix], value formats, is_secret).
    cases = [
        (5, sample_assignment_context(_SECRET_NAMES), _SECRET_VALUE_FORMATS, True),
        (
            1,
            sample_assignment_context(_SECRET_NAMES + _BENIGN_NAMES),
            _VENDOR_KEYS,
            True,
        ),
        (3, ["", ""], _VENDOR_KEYS, True),
        (
            2,
            rng.choice(_SECRET_CONTEXT_TEMPLATES).split("V"),
            _SECRET_VALUE_FORMATS + _VENDOR_KEYS[-1:],
            True,
        ),
        (
            1,
            sample_pem_context("PRIVATE KEY", "RSA PRIVATE KEY", "OPENSSH PRIVATE KEY"),
            [_KEY_BODY],
            True,
        ),
        (1, sample_pem_context("CERTIFICATE", "PUBLIC KEY"), [_KEY_BODY], False),
        (
            3,
            sample_assignment_context(_BENIGN_NAMES),
            _BENIGN_VALUE_FORMATS + _SECRET_VALUE_FORMATS[:3] * 2,
            False,
        ),
        (
            1,
            sample_assignment_context(_SECRET_NAMES),
            [[value] for value in _PLACEHOLDER_VALUES],
            False,
        ),
        (
            1,
            ["the ", rng.choice(["", " is"])],
            [[name] for name in _SECRET_NAMES],
            False,
        ),
        (4, ["", ""], _BENIGN_VALUE_FORMATS, False),
    ]
    _, (prefix, suffix), formats, is_secret = rng.choices(
        cases, [case[0] for case in cases]
    )[0]
    return [
        (prefix, False),
        ("".join(map(render_part, rng.choice(formats))), is_secret),
        (suffix, False),
    ]

"""Regex patterns for secrets that can be detected without a model."""

import re
from collections.abc import Iterator

# Maps each kind to (regex, minimum value length). The value is the last group, or else the full match.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 16),
    "hex": (r"[0-9a-f]{32,}", 32),
}
ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())


def find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield each kind's leftmost non-overlapping matches, skipping values that are too short."""
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.lastindex or 0]) >= min_length:
                yield kind, match

"""Regex rules for detecting secrets in text."""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A detection rule that finds the leftmost, non-overlapping matches of a Java regex.

    ``pattern`` must never match the empty string. The capture ``group`` holds the secret and must
    end where the match ends. Matches whose secret is shorter than ``min_length`` are discarded.
    ``marker`` is a literal prefilter: texts that do not contain it are skipped.
    """

    kind: str
    pattern: str
    marker: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Return a hash of the rule definition, so that changing a rule triggers a full rescan."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]


# Values assigned to credential keywords, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,10}-----[A-Za-z0-9+/=\s]+"
        r"-----END [A-Z ]{1,40}-----",
        "-----BEGIN ",
    ),
    SecretRule("session_access", r"\bASIA[A-Z0-9]{16}\b", "ASIA"),
    SecretRule("github", r"\b(?:gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,})", "_"),
    SecretRule("gitlab", r"\bglpat-[\w-]{20,}", "glpat-"),
    SecretRule("slack", r"\bxox[abeprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}", "k_"),
    SecretRule("google", r"\bAIza[\w-]{35}", "AIza"),
    SecretRule("npm", r"\bnpm_[A-Za-z0-9]{36}", "npm_"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", ".eyJ"),
    SecretRule("bearer", r"\bBearer +([\w.~+/-]{20,}=*)", "Bearer ", group=1),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s:/@\[]{3,})(?=@)", "://", group=1),
)

# Values that the "assign" rule truncates or misses: quoted values with punctuation (unless they
# start like a template placeholder) and values under nested keys ("secret: token: ...").
_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*"""
)
VALUE_RULES = (
    SecretRule(
        "quoted",
        _ASSIGNMENT_PATTERN
        + r"""(["'])(?![\[<{*]|[$%][{(])([\w+/.=-]*+[^\s"']++)(?=\1)""",
        group=2,
        min_length=6,
    ),
    SecretRule(
        "nested",
        r"""[:=]\x20*+["']?(?i:token)["']?\x20*[:=]\x20*["']?([\w+/.=-]{6,})""",
        group=1,
    ),
)

RULES = (*BASE_RULES, *FORMAT_RULES, *VALUE_RULES)

"""Allow or block URLs using glob rules, all evaluated in a single pass over each URL.

Globs must match the entire *canonical URL*: the ASCII-lowercased host followed by the path, without
scheme, query or fragment. ``?`` matches one character and ``*`` any sequence of characters, both
excluding ``/``; ``**`` matches any sequence, and a backslash escapes the next character.
"""

import re
import string
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecover.llm.columns import pack, unpack, sanitize_text

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\\.|\*\*|.", re.DOTALL)
_STATE_WORDS = 1 << 16


class UrlRule(NamedTuple):
    """A named rule that applies a verdict to URLs matching any of its globs."""

    name: str
    globs: Sequence[str]
    verdict: str


def build_site_rules(sites: Iterable[tuple[str, str, str]]) -> list[UrlRule]:
    """Build rules from ``(host, path, verdict)``, longest first so the most specific has priority.

    Each rule matches its host and all subdomains when the URL path starts with the rule's path.
    """
    rules = []
    for host, path, verdict in sites:
        escaped = re.sub(r"[\\*?]", r"\\\g<0>", host + path)
        prefixes = [f"{escaped}**"] if path else [escaped, f"{escaped}/**"]
        globs = [subdomain + prefix for prefix in prefixes for subdomain in ("", "*.")]
        rules.append(UrlRule(host + path, globs, verdict))
    return sorted(rules, key=lambda rule: -len(rule.name))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the first matching ``rule``, and its ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A null URL, or one without
    ``://``, has an empty host and path. URLs are never truncated. Rows are evaluated independently
    without a shuffle, so duplicates are preserved and empty input gives empty output. Existing
    columns with any of the four names are overwritten.
    """
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    outcomes = pa.array(
        [
            *((rule.name, rule.verdict) for rule in rules for _ in rule.globs),
            (None, default),
        ],
        pa.struct({"rule": pa.string(), "verdict": pa.string()}),
    )

    @F.arrow_udf("rule string, verdict string")
    def match_rules(urls: pa.Array) -> pa.Array:
        encoded_urls = urls.dictionary_encode()
        matches = automaton.first_matches(encoded_urls.dictionary.to_pylist())
        return outcomes.take(matches).take(encoded_urls.indices)

    host, path = (
        F.regexp_extract(sanitize_text("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on the verdict.
    outcome = match_rules.asNondeterministic()(F.concat("host", "path"))
    classified_df = pack(pages, host=host, path=path).withColumn("outcome", outcome)
    return unpack(
        classified_df.select("*", "outcome.*"), "host", "path", "rule", "verdict"
    )


class GlobAutomaton:
    """A bit-parallel Shift-And matcher for multiple globs, packed contiguously into 64-bit words.

    Each glob has a start bit plus one bit per literal or ``?``. Each input character shifts every
    set bit left by one where the ``advance`` mask allows it; stars add self-loops via ``stay``.
    """

    def __init__(self, globs: Sequence[str]):
        tokenized_globs = [_GLOB_TOKEN_PATTERN.findall(glob) for glob in globs]
        self._alphabet = np.unique(_to_code_points("/" + "".join(globs)))
        char_to_symbol = {
            chr(code_point): symbol for symbol, code_point in enumerate(self._alphabet)
        }
        # The last symbol represents every character that does not appear in any glob.
        any_symbol = np.ones(len(self._alphabet) + 1, bool)
        non_slash = np.arange(len(any_symbol)) != char_to_symbol["/"]

        n_bits = 64 * (sum(len(tokens) + 1 for tokens in tokenized_globs) // 64 + 1)
        advance, stay = np.zeros((2, len(any_symbol), n_bits), bool)
        start_mask, accept_mask = np.zeros((2, n_bits), bool)
        bit = 0
        for tokens in tokenized_globs:
            start_mask[bit] = True
            for token in tokens:
                if token in ("*", "**"):
                    stay[:, bit] |= non_slash if token == "*" else any_symbol
                else:
                    bit += 1
                    advance[
                        non_slash if token == "?" else char_to_symbol[token[-1]], bit
                    ] = True
            accept_mask[bit] = True
            bit += 1
        self._end_bits = np.flatnonzero(accept_mask)
        self._advance, self._stay, self._starts, self._ends = (
            np.packbits(mask, axis=-1, bitorder="little").view("<u8")
            for mask in (advance, stay, start_mask, accept_mask)
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return each text's first matching glob index, or the number of globs if none match."""
        longest_first = np.argsort([-len(text) for text in texts])
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._starts))
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            accepted = self._run([texts[i] for i in batch_indices]) & self._ends
            word_index = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(batch_indices)), word_index]
            lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
            matches[batch_indices] = np.where(
                bits, self._end_bits.searchsorted(lowest_set_bit), len(self._end_bits)
            )
        return matches

    def _run(self, texts: list[str]) -> np.ndarray:
        """Process all texts in lockstep and return their final states. Input must be longest first."""
        code_points = _to_code_points("".join(texts))
        in_alphabet = np.isin(code_points, self._alphabet)
        symbols = np.where(
            in_alphabet, self._alphabet.searchsorted(code_points), len(self._alphabet)
        )
        lengths = np.array([len(text) for text in texts])
        offsets = np.cumsum(lengths) - lengths
        states = np.tile(self._starts, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            state = states[:n_active]
            symbol = symbols[offsets[:n_active] + position]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> 63
            state[:] = shifted & self._advance[symbol] | state & self._stay[symbol]
        return states


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

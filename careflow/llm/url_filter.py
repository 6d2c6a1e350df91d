"""Allow or block URLs with glob rules, using bit-parallel multi-pattern matching.

The patterns are concatenated into a Shift-And state with one bit per pattern position, spanning as
many 64-bit words as needed. Each URL byte advances every pattern with one shift and two masks, and
each task processes URLs in vectorized batches. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.runtime import Columns, add_computed_columns, text_or_empty
from careflow.llm.words import get_text_buffer

ALLOW, BLOCK = "allow", "block"

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_GLOB_TOKEN_PATTERN = re.compile(r"\*\*|\\.|.", re.DOTALL)
_STATE_WORDS = 1 << 16


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs whose concatenated host and path match one of the ``globs``.

    ``*`` matches any text without a slash, ``**`` any text, and ``?`` one non-slash character.
    A backslash escapes the next character.
    """

    name: str
    verdict: str
    globs: tuple[str, ...]

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


def build_site_rules(verdicts: dict[str, str]) -> list[UrlRule]:
    """Rules like ``example.net/en/`` for a host, its subdomains and a path; longest first."""
    rules = []
    for site in sorted(verdicts, key=len, reverse=True):
        host, _, path = re.sub(r"[*?\\]", r"\\\g<0>", site).partition("/")
        prefix_glob = f"{host.lower()}/{path}**"
        rules.append(UrlRule(site, verdicts[site], (prefix_glob, f"*.{prefix_glob}")))
    return rules


def build_host_word_rules(words: Sequence[str], verdict: str = BLOCK) -> list[UrlRule]:
    """Build rules for hosts with one of ``words``, delimited by dots or hyphens, before the TLD."""
    rules = []
    for word in words:
        hosts = [
            f"{prefix}{word}{suffix}"
            for prefix in ("", "*.", "*-")
            for suffix in (".*", "-*")
        ]
        rules.append(
            UrlRule(
                f"host:{word}", verdict, (*hosts, *(f"{host}/**" for host in hosts))
            )
        )
    return rules


class GlobAutomaton:
    """A Shift-And automaton that matches multiple globs at once.

    Each glob has a start bit plus one bit per byte it consumes. An input byte keeps a bit set if a
    wildcard follows that position (``_stay``), and advances it if the next position accepts it.
    """

    def __init__(self, globs: Sequence[str]) -> None:
        byte_values = np.arange(256)
        is_non_slash = byte_values != ord("/")
        is_continuation = byte_values >> 6 == 0b10
        no_match = np.zeros(256, bool)
        enter_masks = [no_match]
        stay_masks = [no_match]
        start_bits = []
        final_bits = []
        for glob in globs:
            start_bits.append(len(enter_masks))
            enter_masks.append(no_match)
            stay_masks.append(no_match)
            for token in _GLOB_TOKEN_PATTERN.findall(glob):
                if token in ("*", "**"):
                    stay_masks[-1] = stay_masks[-1] | is_non_slash | (token == "**")
                elif token == "?":
                    enter_masks.append(is_non_slash & ~is_continuation)
                    stay_masks.append(is_continuation)
                else:
                    enter_masks.extend(
                        byte_values == value for value in token[-1].encode()
                    )
                    stay_masks.extend([no_match] * (len(enter_masks) - len(stay_masks)))
            final_bits.append(len(enter_masks) - 1)
        positions = np.arange(len(enter_masks))
        self._enter = _pack_bits(np.array(enter_masks).T)
        self._stay = _pack_bits(np.array(stay_masks).T)
        self._start = _pack_bits(np.isin(positions, start_bits))
        self._final = _pack_bits(np.isin(positions, final_bits))
        self._last = np.array(final_bits)

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first glob that fully matches each text, or -1 if none does."""
        data, bounds = get_text_buffer(texts)
        matches = np.empty(len(texts), np.int64)
        batch_size = max(1, _STATE_WORDS // len(self._start))
        for start in range(0, len(texts), batch_size):
            accepted = self._run(
                np.frombuffer(data, np.uint8), bounds[start : start + batch_size + 1]
            )
            bits = np.unpackbits(accepted.view(np.uint8), axis=1, bitorder="little")
            glob_indices = np.searchsorted(self._last, bits.argmax(axis=1))
            matches[start : start + batch_size] = np.where(
                accepted.any(axis=1), glob_indices, -1
            )
        return matches

    def _run(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the accepting-state bits that are set at the end of each text."""
        order = np.argsort(np.diff(bounds))
        starts = bounds[order]
        lengths = np.diff(bounds)[order]
        states = np.tile(self._start, (len(order), 1))
        for offset, n_finished in enumerate(
            np.searchsorted(lengths, np.arange(lengths[-1]), "right")
        ):
            state = states[n_finished:]
            input_bytes = data[starts[n_finished:] + offset]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (
                shifted & self._enter[input_bytes] | state & self._stay[input_bytes]
            )
        return states[np.argsort(order)] & self._final


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words, least significant bit first."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    packed = np.packbits(np.pad(bits, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def url_host(url: str | Column = "url") -> Column:
    """Extract the host (from the first ``://`` up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    host = F.regexp_extract(text_or_empty(url), _URL_PATTERN, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: str | Column = "url") -> Column:
    """Extract the path after the host, excluding the query string and fragment."""
    return F.regexp_extract(text_or_empty(url), _URL_PATTERN, 2)


def filter_urls(
    pages_df: DataFrame, rules: Sequence[UrlRule], default: str = ALLOW
) -> DataFrame:
    """Classify each ``url`` by the first rule that matches its concatenated host and path.

    All rows are preserved and evaluated independently, with ``host``, ``path``, ``rule`` (the rule
    name) and ``verdict`` added or replaced. If no rule matches, ``rule`` is null and ``verdict`` is
    ``default``. A URL that is null or lacks ``://`` has an empty host and path.
    """
    rule_by_glob = [rule for rule in rules for _ in rule.globs]
    rule_names = np.array([*(rule.name for rule in rule_by_glob), None], object)
    verdicts = np.array([*(rule.verdict for rule in rule_by_glob), default], object)
    automaton = GlobAutomaton([glob for rule in rules for glob in rule.globs])
    broadcast_automaton = pages_df.sparkSession.sparkContext.broadcast(automaton)

    def classify_urls(urls: pa.Array) -> Columns:
        glob_indices = broadcast_automaton.value.first_match(urls)
        return rule_names[glob_indices], verdicts[glob_indices]

    parsed_df = pages_df.withColumns({"host": url_host(), "path": url_path()})
    return add_computed_columns(
        parsed_df,
        classify_urls,
        "rule string, verdict string",
        F.concat("host", "path"),
    )

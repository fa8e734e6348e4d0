"""Multi-pattern glob matching with a bit-parallel automaton (Shift-And).

``**`` matches any sequence of characters, ``*`` any sequence without ``/``, and ``?`` any single character
except ``/``. A backslash escapes the next character. A pattern must match the entire string.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from earshot.llm.batches import to_code_points

ELEMENT_PATTERN = re.compile(r"\\.|\*+|.", re.DOTALL)
STATE_WORDS = 1 << 16
MAX_TABLE_BYTES = 256 << 20


def escape(text: str) -> str:
    """Escape wildcards and backslashes so that the text matches literally."""
    return re.sub(r"[\\*?]", r"\\\g<0>", text)


@dataclass(frozen=True)
class WildcardAutomaton:
    """Shift-And automaton with all patterns concatenated into one bit vector of 64-bit words.

    Each pattern has a start bit and one bit per character it consumes. For each input character, active
    bits shift forward where the ``advances`` mask is set, and remain active where ``stays`` marks a star.
    Both tables have one row per character of the sorted ``alphabet``, plus a final row for all others.
    """

    alphabet: np.ndarray
    advances: np.ndarray
    stays: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    end_bits: np.ndarray

    @classmethod
    def compile(cls, patterns: Sequence[str]) -> "WildcardAutomaton":
        """Compile patterns given in priority order. The transition tables are limited to ``MAX_TABLE_BYTES``."""
        literal_bits: dict[str, list[int]] = {"/": []}
        wildcard_bits: dict[str, list[int]] = {"?": [], "*": [], "**": []}
        start_bits, end_bits, bit = [], [], -1
        for pattern in patterns:
            start_bits.append(bit := bit + 1)
            for element in ELEMENT_PATTERN.findall(pattern):
                bit += element[0] != "*"
                (
                    wildcard_bits[element[:2]]
                    if element[0] in "*?"
                    else literal_bits.setdefault(element[-1], [])
                ).append(bit)
            end_bits.append(bit)

        n_words = max(bit, 0) // 64 + 1
        alphabet = sorted(literal_bits)
        if 2 * 8 * n_words * (len(alphabet) + 1) > MAX_TABLE_BYTES:
            raise ValueError(
                "Too many patterns for one automaton; apply them in several passes"
            )

        def to_mask(bits: list[int]) -> np.ndarray:
            flags = np.zeros(64 * n_words, bool)
            flags[bits] = True
            return np.packbits(flags, bitorder="little").view("<u8")

        not_slash = np.array([char != "/" for char in [*alphabet, None]])[:, None]
        advances = (
            np.array([*(to_mask(literal_bits[char]) for char in alphabet), to_mask([])])
            | to_mask(wildcard_bits["?"]) * not_slash
        )
        stays = to_mask(wildcard_bits["**"]) | to_mask(wildcard_bits["*"]) * not_slash
        code_points = to_code_points("".join(alphabet))
        return cls(
            code_points,
            advances,
            stays,
            to_mask(start_bits),
            to_mask(end_bits),
            np.array(end_bits, np.int64),
        )

    def first_matches(self, texts: Sequence[str]) -> np.ndarray:
        """Return the index of the first matching pattern for each text, or -1 if none matches."""
        pattern_indices = np.full(len(texts), -1)
        batch_size = max(1, STATE_WORDS // len(self.starts))
        longest_first = np.argsort([-len(text) for text in texts])
        for start in range(0, len(texts), batch_size):
            batch_indices = longest_first[start : start + batch_size]
            pattern_indices[batch_indices] = self._first_accepted(
                self._run([texts[index] for index in batch_indices])
            )
        return pattern_indices

    def _run(self, texts: list[str]) -> np.ndarray:
        """Return each text's final state vector. Texts are processed in lockstep and must be sorted longest first."""
        lengths = np.array([len(text) for text in texts])
        code_points = to_code_points("".join(texts))
        alphabet_indices = np.searchsorted(self.alphabet, code_points)
        symbols = np.where(
            self.alphabet.take(alphabet_indices, mode="clip") == code_points,
            alphabet_indices,
            len(self.alphabet),
        )
        text_offsets = np.cumsum(lengths) - lengths
        states = np.tile(self.starts, (len(texts), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths, -np.arange(lengths[0]))
        ):
            active_states = states[:n_active]
            current_symbols = symbols[text_offsets[:n_active] + position]
            shifted = active_states << 1
            shifted[:, 1:] |= active_states[:, :-1] >> 63
            active_states[:] = (
                shifted & self.advances[current_symbols]
                | active_states & self.stays[current_symbols]
            )
        return states

    def _first_accepted(self, states: np.ndarray) -> np.ndarray:
        accepted = states & self.ends
        word_index = (accepted != 0).argmax(axis=1)
        bits = accepted[np.arange(len(states)), word_index]
        lowest_set_bit = 64 * word_index + np.bitwise_count(~bits & (bits - 1))
        return np.where(bits != 0, np.searchsorted(self.end_bits, lowest_set_bit), -1)

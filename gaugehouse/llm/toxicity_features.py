"""Dense features for the toxicity classifier: lexicon hits, second-person words, capitalization and obfuscation."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugehouse.llm.arrays import (
    extend_hashes,
    hash_strings,
    lookup_sorted,
    segment_max,
    segment_sum,
    string_bytes,
)
from gaugehouse.llm.texts import TokenizedTexts, split_words

# Common English insults, used as a seed lexicon that helps when few documents are labelled.
INSULTS = """
    asshole bastard bitch clown coward cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag stupid trash ugly vermin worthless
""".split()

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves you're
    du dich dir dein deine euch
    tu toi ton tes vous votre
    tú usted ustedes vosotros
""".split()

# Maps leetspeak digits and symbols to the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Prefix lengths for stemming, since a word's inflections and compounds share its prefix.
STEM_LENGTHS = (4, 6)

# Minimum evidence, in nats, for each tier of a learned lexicon.
EVIDENCE_THRESHOLDS = (24.0, 12.0, 6.0, 3.0)

# A flagged word counts as targeting the reader if a second-person word is at most this many words away.
CONTEXT_WINDOW_WORDS = 4

_PUNCTUATION = string.punctuation + "¡¿«»“”‘’„…–—"


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the words and stems that indicate toxicity, with an evidence score for each."""

    terms: np.ndarray
    evidence: np.ndarray


@dataclass(frozen=True)
class ReadTexts:
    """Tokenized texts, with each vocabulary entry's normalized form (``plain``), ``obfuscated`` flag and ``terms``.

    The first row of ``terms`` holds the hashes of the normalized forms; the remaining rows hold the stem hashes.
    """

    words: TokenizedTexts
    plain: pa.Array
    obfuscated: np.ndarray
    terms: np.ndarray


def tokenize_and_normalize(texts: pa.Array) -> ReadTexts:
    """Tokenize, lowercase, trim punctuation, and deobfuscate spellings such as ``1d10t`` and ``i.d.i.o.t``."""
    words = split_words(texts)
    trimmed = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    obfuscated = ~np.asarray(pc.utf8_is_alpha(trimmed))
    obfuscation_pattern = (
        r"\pL[0-9@$!*]+\pL|^[013457]\pL{3}|\pL{3}[013457]$|^\pL([-._]\pL){2,}$"
    )
    obfuscated[obfuscated] = np.asarray(
        pc.match_substring_regex(trimmed.filter(obfuscated), obfuscation_pattern)
    )
    char_map = str.maketrans(LEETSPEAK_MAP | dict.fromkeys("-._"))
    deobfuscated = pa.array(
        [word.translate(char_map) for word in trimmed.filter(obfuscated).to_pylist()],
        trimmed.type,
    )
    normalized = pc.replace_with_mask(trimmed, obfuscated, deobfuscated)
    stem_hashes = (
        extend_hashes(
            hash_strings(pc.utf8_slice_codeunits(normalized, 0, length)),
            np.array([length]),
        )
        for length in STEM_LENGTHS
    )
    return ReadTexts(
        words,
        normalized,
        obfuscated,
        np.array([hash_strings(normalized), *stem_hashes]),
    )


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one feature vector per text. All features are 0 for a text with no words."""
    normalized = tokenize_and_normalize(texts)
    words = normalized.words
    length_norm = 1 / np.maximum(words.counts, 1)

    word_evidence, *stem_evidence = (
        lookup_sorted(lexicon.terms, lexicon.evidence, terms, 0.0)
        for terms in normalized.terms
    )
    combined_evidence = np.maximum.reduce([word_evidence, *stem_evidence])
    is_insult = np.asarray(pc.is_in(normalized.plain, pa.array(INSULTS)))
    tier_masks = [
        is_insult | (scores >= threshold)
        for scores in (word_evidence, combined_evidence)
        for threshold in EVIDENCE_THRESHOLDS
    ]

    # Lexicon matches are sparse, so count hits over the matching words only.
    positions = np.flatnonzero(tier_masks[-1][words.codes])
    flagged = TokenizedTexts(
        words.vocabulary,
        words.codes[positions],
        np.searchsorted(positions, words.offsets),
    )
    hits = [flagged.total(mask) for mask in (*tier_masks, is_insult)]
    max_scores = [
        segment_max(scores[flagged.codes], flagged.offsets)
        for scores in (word_evidence, combined_evidence)
    ]

    is_second_person = np.asarray(pc.is_in(normalized.plain, pa.array(SECOND_PERSON)))
    proximity = _compute_proximity(
        positions, np.flatnonzero(is_second_person[words.codes]), words.offsets
    )
    targeted_hits = segment_sum(
        proximity >= 1 / (1 + CONTEXT_WINDOW_WORDS), flagged.offsets
    )

    counts = [
        *hits,
        targeted_hits,
        words.total(is_second_person),
        words.total(normalized.obfuscated),
        *_count_style_features(words),
    ]
    features = [
        *hits,
        *max_scores,
        targeted_hits,
        segment_max(proximity, flagged.offsets),
        *(n * length_norm for n in counts),
    ]
    return np.stack(features, axis=1, dtype=float)


def _compute_proximity(
    positions: np.ndarray, targets: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return 1 / (1 + distance) from each position to the nearest target in the same text, or 0 if there is none."""
    text_end_indices = np.searchsorted(offsets, positions, side="right")
    padded_targets = np.concatenate([[-1], targets, offsets[-1:]])
    next_indices = np.searchsorted(padded_targets, positions)
    prev_targets = padded_targets[next_indices - 1]
    next_targets = padded_targets[next_indices]
    prev_proximity = (prev_targets >= offsets[text_end_indices - 1]) / (
        1 + positions - prev_targets
    )
    return np.maximum(
        prev_proximity,
        (next_targets < offsets[text_end_indices]) / (1 + next_targets - positions),
    )


def _count_style_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Count all-caps words, uppercase letters, exclamation marks, question marks and all punctuation per text."""
    data, offsets = string_bytes(words.vocabulary)
    char_classes = (string.ascii_uppercase, "!", "?", string.punctuation)
    is_all_caps = np.asarray(pc.utf8_is_upper(words.vocabulary)) & (
        np.diff(offsets) > 2
    )
    return [
        words.total(is_all_caps),
        *(
            words.total(segment_sum(np.isin(data, list(chars.encode())), offsets))
            for chars in char_classes
        ),
    ]

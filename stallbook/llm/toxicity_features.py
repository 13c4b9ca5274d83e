"""Dense text features for the toxicity classifier."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stallbook.llm.texts import EncodedWords

# Small English seed lexicons. Terms in the corpus's own languages are learned from labels.
SEED_LEXICONS = {
    "insult": """
        clown cretin disgusting dumb dumbass fool freak idiot idiotic idiots imbecile jerk loser
        losers moron morons pathetic scum scumbag stupid trash ugly useless vile worthless
    """,
    "profanity": """
        arse ass asshole bastard bitch bollocks bullshit crap damn dick fuck fucked fucker fucking
        piss prick shit shitty wanker
    """,
    "threat": "choke destroy die hang hurt kill murder punch shoot slaughter stab strangle",
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton ta tes vous votre
    tú te ti tus usted ustedes
"""

# Digits and symbols substituted for letters to evade word filters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

STEM_LENGTHS = (4, 5, 6, 7)
STRENGTH_LEVELS = (0.4, 0.6, 0.8, 0.9)
NEAR_WORDS, PASSAGE_WORDS = 5, 200

_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!_]+\pL|(\pL[.*_-]){3}"


@dataclass(frozen=True)
class Lexicon:
    """Learned `terms` and their `strengths` from 0 to 1, with one column per lexicon variant."""

    terms: pa.Array
    strengths: np.ndarray

    def look_up(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term strength for each normalized word and lexicon variant."""
        table = np.vstack(
            [self.strengths, np.zeros(self.strengths.shape[1], np.float32)]
        )
        indices = pc.index_in(extract_terms(words), self.terms).fill_null(-1).to_numpy()
        return table[indices.reshape(1 + len(STEM_LENGTHS), len(words))].max(axis=0)


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words, strip surrounding punctuation and decode leetspeak."""
    words = pc.ascii_trim(pc.utf8_lower(words), string.punctuation.replace("$", ""))
    has_leetspeak = pc.match_substring_regex(words, f"[{''.join(LEETSPEAK_MAP)}]")
    decoded = words.filter(has_leetspeak)
    for symbol, letter in LEETSPEAK_MAP.items():
        decoded = pc.replace_substring(decoded, symbol, letter)
    return pc.replace_with_mask(words, has_leetspeak, decoded)


def extract_terms(words: pa.Array) -> pa.Array:
    """Return all normalized words, followed by their stems (prefixes) of each length.

    A trailing space marks a whole word.
    """
    space, empty = (pa.scalar(text, words.type) for text in (" ", ""))
    padded = pc.binary_join_element_wise(words, space, empty)
    return pa.concat_arrays(
        [padded, *(pc.utf8_slice_codeunits(padded, 0, n) for n in STEM_LENGTHS)]
    )


def build_feature_matrix(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> np.ndarray:
    """Stack the output of `features` into a matrix with one row per text."""
    return np.stack(
        list(features(texts, lexicon, variants).values()), axis=1, dtype=np.float64
    )


def features(
    texts: pa.Array, lexicon: Lexicon, variants: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute per-text features, keyed by name. Text `i` uses lexicon variant `variants[i]`."""
    words = EncodedWords.split(texts)
    raw_words = words.distinct
    normalized = normalize_words(words.distinct)
    doc_idx = words.owners
    lengths = np.maximum(words.counts, 1)

    def expand_to_words(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)[words.codes]

    def match_words(word_list: str) -> np.ndarray:
        return expand_to_words(
            pc.is_in(normalized, pa.array(word_list.split(), normalized.type))
        )

    def density(values: np.ndarray) -> np.ndarray:
        return words.per_text(values) / lengths

    def match_rate(pattern: str) -> np.ndarray:
        return density(expand_to_words(pc.match_substring_regex(raw_words, pattern)))

    seed_hits = {
        name: match_words(word_list) for name, word_list in SEED_LEXICONS.items()
    }
    strength = lexicon.look_up(normalized)[words.codes, variants[doc_idx]]
    flagged = (
        (strength >= STRENGTH_LEVELS[-2]) | seed_hits["insult"] | seed_hits["profanity"]
    )
    is_second_person = match_words(SECOND_PERSON_PRONOUNS)
    is_obfuscated = pc.match_substring_regex(raw_words, _OBFUSCATION_PATTERN)

    def count_nearby(mask: np.ndarray, radius: int) -> np.ndarray:
        """For each flagged word, count the `mask` hits within `radius` words in the same text."""
        positions = np.flatnonzero(flagged)
        hit_positions = np.flatnonzero(mask)
        start = np.maximum(positions - radius, words.bounds[doc_idx[positions]])
        stop = np.minimum(positions + radius + 1, words.bounds[doc_idx[positions] + 1])
        counts = np.zeros(len(flagged), np.int32)
        counts[positions] = hit_positions.searchsorted(
            stop
        ) - hit_positions.searchsorted(start)
        return counts

    return {
        "flagged_density": density(flagged),
        "worst_passage": words.per_text(
            count_nearby(flagged, PASSAGE_WORDS // 2), np.maximum
        ),
        **{f"{name}_density": density(hits) for name, hits in seed_hits.items()},
        **{
            f"learned_density_{level}": density(strength >= level)
            for level in STRENGTH_LEVELS
        },
        "weighted_density": density(np.square(np.square(strength))),
        "strongest_term": words.per_text(strength, np.maximum),
        "second_person_rate": density(is_second_person),
        "addressed_density": density(count_nearby(is_second_person, NEAR_WORDS) > 0),
        "capitals_rate": density(expand_to_words(pc.utf8_is_upper(raw_words))),
        "punctuation_rate": match_rate("[[:punct:]]"),
        "exclamation_rate": match_rate("[!?]"),
        "obfuscation_rate": density(expand_to_words(is_obfuscated)),
        "obfuscated_density": density(expand_to_words(is_obfuscated) & flagged),
        "log_words": np.log1p(words.counts),
    }

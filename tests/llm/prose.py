"""Generate synthetic test text from random syllables."""

import random

SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(count: int, seed, syllables=SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed, syllables=SYLLABLES) -> str:
    return " ".join(words(count, seed, syllables))


def apply_random_edits(original: list[str], num_edits: int, seed) -> list[str]:
    """Return a copy of the word list with `num_edits` random substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    result = list(original)
    for index in sorted(rng.sample(range(len(result)), num_edits), reverse=True):
        result[index : index + 1] = rng.choice(
            [[f"new{index}"], [], [result[index], f"new{index}"]]
        )
    return result

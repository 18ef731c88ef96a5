"""Learn cues (words and stems that indicate unwanted documents) from labelled data and extract features from them.

A long text can contain almost any word by chance, so the features measure cue density and surprise. They are
pooled across all cues, which lets low-resource languages benefit from training examples in high-resource ones.
"""

import math
from collections import Counter
from collections.abc import Mapping

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SHORTEST_STEM, _LONGEST_STEM = 3, 9
# A cue must pass a G-test at a p-value of about 1e-5 and be several times more frequent in unwanted documents.
# Weaker associations only reflect the language and topic distribution of those documents.
_LEAST_SIGNIFICANCE, _LEAST_RATIO = 20.0, 6.0
# Saturation points of the density features, as fractions of a text's word count.
_DENSITY_LEVELS = (0.01, 0.1)
# Smoothing term added to the word count to avoid extreme values for very short texts.
_DAMPING_WORDS = 20
LEXICON_FEATURES = len(_DENSITY_LEVELS) + 1


class Lexicon:
    """Cues and their base rates among the distinct words of good texts. A trailing space marks a whole-word cue."""

    def __init__(self, rates: Mapping[str, float]):
        self.rates = dict(rates)
        self._automaton = ahocorasick.Automaton()
        for cue in rates:
            self._automaton.add_word(f" {cue}", cue)
        self._automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.rates,)

    def features(self, text: str) -> list[float]:
        """Compute cue density (excluding the first match) and Poisson surprise for space-separated words."""
        padded = f" {text} "
        matches = self._automaton.iter(padded) if self.rates else ()
        if not (
            hits := [
                (cue, padded[end : padded.index(" ", end)]) for end, cue in matches
            ]
        ):
            return [0.0] * LEXICON_FEATURES
        words = text.split(" ")
        form_counts = Counter(cue for cue, _ in set(hits))
        exposure = len(set(words)) + _DAMPING_WORDS
        density = (len(hits) - 1) / (len(words) + _DAMPING_WORDS)
        surprise = math.fsum(
            max(n * math.log(n / (self.rates[cue] * exposure)), 0)
            for cue, n in form_counts.items()
        )
        return [
            *(min(density / level, 1) for level in _DENSITY_LEVELS),
            math.log1p(surprise / 10),
        ]


def learn_lexicon(sample: DataFrame, max_cues: int) -> Lexicon:
    """Learn up to `max_cues` cues for unwanted documents from (doc_id, good, words) rows. No word matches two cues."""
    rates = {}
    for cue, rate in _rank_discriminative_stems(sample).take(max_cues):
        if not any(
            cue.startswith(selected) or selected.startswith(cue) for selected in rates
        ):
            rates[cue] = rate
    return Lexicon(rates)


def _rank_discriminative_stems(sample: DataFrame) -> DataFrame:
    """Rank stems in at least two unwanted documents by descending G statistic, counting each word once per document."""
    docs = sample.select(
        "doc_id", "good", F.array_distinct(F.split("words", " ")).alias("words")
    )
    good_total, bad_total = docs.selectExpr(
        "sum(size(words) * INT(good))", "sum(size(words) * INT(NOT good))"
    ).first()
    occurrences = docs.selectExpr(
        "explode(words) AS word", "good", "IF(good, NULL, doc_id) AS bad_id"
    )
    word_counts = occurrences.groupBy("word").agg(
        F.count_if("good").alias("in_good"),
        F.count("bad_id").alias("in_bad"),
        F.min("bad_id").alias("first_id"),
        F.max("bad_id").alias("last_id"),
    )
    padded = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array(
            padded,
            *(padded.substr(1, n) for n in range(_SHORTEST_STEM, _LONGEST_STEM + 1)),
        )
    )
    stem_counts = (
        word_counts.withColumn("cue", F.explode(stems))
        .groupBy("cue")
        .agg(
            F.sum("in_good").alias("in_good"),
            F.sum("in_bad").alias("in_bad"),
            (F.min("first_id") < F.max("last_id")).alias("is_shared"),
        )
    )
    good_count = F.col("in_good")
    bad_count = F.col("in_bad")
    base_rate = (good_count + 0.5) / good_total
    pooled_rate = (good_count + bad_count) / (good_total + bad_total)
    cells = [
        (good_count, good_total * pooled_rate),
        (bad_count, bad_total * pooled_rate),
    ]
    g_statistic = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0.0) for n, expected in cells
    )
    overrepresented = stem_counts.filter("is_shared").filter(
        bad_count / bad_total >= _LEAST_RATIO * base_rate
    )
    significant = overrepresented.filter(g_statistic >= _LEAST_SIGNIFICANCE)
    return significant.orderBy(
        g_statistic.desc(), F.length("cue").desc(), "cue"
    ).select("cue", base_rate.alias("rate"))

"""Language identification using unigram models over a fixed public vocabulary.

Each language has its own probability for every subword piece in the vocabulary. A text's
likelihood is summed over all segmentations, which avoids bias towards any one language's
tokenization. Text is lowercased and only letters are used. Pieces never cross word boundaries, so
the likelihood factorizes over words and each distinct word in a batch is scored only once.

The best language can optionally be compared with a uniform background model that represents
unknown languages. Text in an unknown language then gets the closest match with a low score.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from tallyhouse.llm import vocabulary
from tallyhouse.llm.batches import broadcast_model, iter_slices, apply_text_udf
from tallyhouse.llm.columns import text_or_empty
from tallyhouse.llm.segmentations import Lattice, PieceTrie
from tallyhouse.plans.joins import broadcast_if_small
from tallyhouse.plans.lineage import checkpoint

UNDETERMINED = "und"
SAMPLE_SIZE = 5_000
ITERATIONS = 4
MIN_SCORE = 0.5
# Longer runs of letters are split into several words to bound the steps of the forward algorithm.
MAX_WORD_LETTERS = 200
# To handle unseen words, each language reserves probability mass for every piece that occurs
# inside its training words (back-off), and a little for all pieces uniformly (smoothing).
BACK_OFF = 0.1
SMOOTHING = 0.01
# Prior odds of an unknown language, low enough that a rare word or two do not get a text rejected.
UNKNOWN_LANGUAGE_ODDS = 1e-9
# Size limit for the broadcast model. With 50,000 pieces, this allows over 600 languages.
MAX_MODEL_BYTES = 256 << 20

# Round off negligible unknown-language penalties so that a two-way tie scores exactly 0.5.
_DECIMALS = 6
_TEXT_SLICE_BYTES = 8 << 20
_LATTICE_BYTES = 128 << 10
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model with a log prior and a row of piece log probabilities per language."""

    trie: PieceTrie
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def guess(self, texts: pa.Array, unlearned_odds: float) -> list[tuple[str, float]]:
        """Return the most likely language and its posterior probability for each text."""
        words, text_ids = _tokenize(texts)
        if not self.languages or not len(words):
            return [(UNDETERMINED, 0.0)] * len(texts)
        unique_words = words.dictionary
        word_ids = words.indices.to_numpy()
        vocab_size = self.log_probabilities.shape[1]
        candidates = [*self.log_probabilities, np.full(vocab_size, -np.log(vocab_size))]
        word_loglik = np.empty((len(candidates), len(unique_words)), np.float32)
        for part in iter_slices(unique_words, _LATTICE_BYTES):
            lattice = Lattice(unique_words[part], self.trie)
            word_loglik[:, part] = [lattice.log_likelihoods(row) for row in candidates]
        log_joint = np.array(
            [
                np.bincount(text_ids, row[word_ids], len(texts))
                for row in word_loglik[:-1]
            ]
        )
        log_joint += self.log_priors[:, None]
        best_lang_ids = log_joint.argmax(axis=0)
        scores = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        if unlearned_odds > 0:
            # Count each word once per text, so repeating a rare word does not increase the penalty.
            unique_pairs = pc.unique(
                pa.array(text_ids * len(unique_words) + word_ids)
            ).to_numpy()
            text_idx, word_idx = np.divmod(unique_pairs, len(unique_words))
            log_ratios = (
                word_loglik[-1, word_idx]
                - word_loglik[best_lang_ids[text_idx], word_idx]
            )
            log_odds = np.bincount(text_idx, log_ratios, len(texts)) + np.log(
                unlearned_odds
            )
            scores *= np.exp(-np.logaddexp(0, log_odds)).round(_DECIMALS)
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        return [
            (self.languages[lang_id], score) if has_letter else (UNDETERMINED, 0.0)
            for lang_id, score, has_letter in zip(
                best_lang_ids, scores.tolist(), letter_mask
            )
        ]


def fit_languages(
    labelled_docs: DataFrame,
    vocabulary_path: str = vocabulary.MULTILINGUAL,
    sample_size: int = SAMPLE_SIZE,
    iterations: int = ITERATIONS,
) -> LanguageModel:
    """Fit a model on `(doc_id, text, lang)` by expectation maximisation over all segmentations.

    Languages with more than `sample_size` rows are downsampled to about that many, using a hash of
    id and text. Word counts and expected counts are aggregated on the cluster; only one count per
    language and piece is collected. Rows with null text or a null or `und` label are ignored, and
    duplicate rows each count. Empty input produces a model with no languages.
    """
    spark = labelled_docs.sparkSession
    trie = PieceTrie(list(vocabulary.read_ranks(vocabulary_path)))
    valid_docs = labelled_docs.select(
        "doc_id", *(col(c).cast("string") for c in ("text", "lang"))
    )
    valid_docs = valid_docs.filter(
        col("text").isNotNull() & (col("lang") != UNDETERMINED)
    )
    lang_counts = checkpoint(valid_docs.groupBy("lang").count())
    max_languages = MAX_MODEL_BYTES // (8 * len(trie.pieces))
    count_by_lang = dict(lang_counts.orderBy("lang").take(max_languages + 1))
    if len(count_by_lang) > max_languages:
        raise ValueError(
            f"a model over this vocabulary holds at most {max_languages} languages"
        )
    priors = np.array(list(count_by_lang.values())) / max(
        sum(count_by_lang.values()), 1
    )
    # Initially, all segmentations of a word are equally likely.
    model = LanguageModel(
        trie,
        list(count_by_lang),
        np.log(priors),
        np.zeros((len(count_by_lang), len(trie.pieces))),
    )
    if not count_by_lang:
        return model

    is_sampled = pmod(xxhash64("doc_id", "text"), col("count")) < sample_size
    sample = (
        valid_docs.join(broadcast_if_small(lang_counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
    )
    word_counts = checkpoint(
        sample.mapInArrow(_count_words, "lang string, word string, times long")
        .groupBy("lang", "word")
        .agg(F.sum("times").alias("times"))
        .repartition(spark.sparkContext.defaultParallelism)
    )
    model = backoff_model = _reestimate(model, word_counts)
    for _ in range(iterations - 1):
        model = _reestimate(model, word_counts)
    probs = np.exp(model.log_probabilities)
    backoff_probs = np.exp(backoff_model.log_probabilities)
    return replace(
        model,
        log_probabilities=np.log((1 - BACK_OFF) * probs + BACK_OFF * backoff_probs),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, unlearned_odds: float = 0.0
) -> DataFrame:
    """Return each row's `doc_id`, predicted language `lang_pred` and its probability `score`.

    If the corpus may contain languages the model was not trained on, pass their prior odds, such as
    `UNKNOWN_LANGUAGE_ODDS`. A text unlike any trained language then gets the closest one, with a
    score near 0.

    Predictions use the full text and nothing else. Null texts and texts without letters get `und`
    with score 0, as does every text if the model has no languages. Ties are broken by language
    name. Duplicate rows and null ids are preserved, empty input gives empty output, and other
    columns are ignored.
    """
    predictions = docs.select(
        "doc_id",
        _predict_language(docs.sparkSession, model, unlearned_odds).alias("guess"),
    )
    return predictions.select("doc_id", "guess.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    unlearned_odds: float = 0.0,
) -> DataFrame:
    """Return the rows of `docs`, unchanged, with a detected language scoring `min_score` or more."""
    prediction = _predict_language(docs.sparkSession, model, unlearned_odds)
    return docs.filter(
        (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, unlearned_odds: float
) -> Column:
    model_bc = broadcast_model(spark, model)
    return apply_text_udf(
        text_or_empty(),
        lambda texts: model_bc.value.guess(texts, unlearned_odds),
        _PREDICTION_TYPE,
        _TEXT_SLICE_BYTES,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all lowercased runs of letters, and the index of the source text for each."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    word_lists = pc.ascii_split_whitespace(normalized)
    if pc.any(
        pc.greater(pc.binary_length(word_lists.flatten()), MAX_WORD_LETTERS)
    ).as_py():
        normalized = pc.replace_substring_regex(
            normalized, f"[^ ]{{{MAX_WORD_LETTERS}}}", r"\0 "
        )
        word_lists = pc.ascii_split_whitespace(normalized)
    words = word_lists.flatten()
    text_ids = pc.list_parent_indices(word_lists)
    non_empty = pc.not_equal(words, "")
    return (
        words.filter(non_empty).dictionary_encode(),
        text_ids.filter(non_empty).to_numpy(),
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for part in iter_slices(batch["text"], _TEXT_SLICE_BYTES):
            words, _ = _tokenize(batch["text"][part])
            counts = np.bincount(words.indices.to_numpy())
            labels = pa.repeat(language, len(counts))
            yield pa.record_batch(
                {"lang": labels, "word": words.dictionary, "times": counts}
            )


def _reestimate(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM step, updating piece probabilities from their expected counts under `model`."""
    model_bc = broadcast_model(word_counts.sparkSession, model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_model = model_bc.value
        counts = np.zeros_like(current_model.log_probabilities)
        for language, batch in _split_by_language(batches):
            lang_id = current_model.languages.index(language)
            for part in iter_slices(batch["word"], _LATTICE_BYTES):
                counts[lang_id] += Lattice(
                    batch["word"][part], current_model.trie
                ).expected_counts(
                    current_model.log_probabilities[lang_id],
                    batch["times"][part].to_numpy(),
                )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": flat_indices, "times": counts.flat[flat_indices]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_expected_counts, "cell long, times double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    model_bc.unpersist()
    counts = np.zeros_like(model.log_probabilities)
    counts.flat[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothed = (1 - SMOOTHING) * probs + SMOOTHING / counts.shape[1]
    return replace(model, log_probabilities=np.log(smoothed))
